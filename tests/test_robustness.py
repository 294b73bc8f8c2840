"""No stored row is lost between runs, and no single value stops a job."""

import datetime

import pytest
from pyspark.sql import functions as F

from topicflow.functions.text import analyze
from topicflow.functions.time import epoch_to_timestamp, parse_timestamp, utc_date
from topicflow.streaming.classify import read_serving


def test_an_unreadable_serving_table_is_not_an_empty_one(spark, scratch):
    assert read_serving(spark, f"{scratch}/none").count() == 0
    with open(f"{scratch}/broken.parquet", "w") as out:
        out.write("deliberately no Parquet, made up for this test")
    with pytest.raises(Exception, match="broken.parquet"):
        read_serving(spark, f"{scratch}/broken.parquet")


def test_very_long_texts_without_spaces_are_analyzed(spark):
    """Made-up text: one Thai letter, and letters alternating with digits."""
    texts = spark.createDataFrame([("ก" * 40_000,), ("a1" * 20_000,)], "text string")
    assert [[len(t) for t in r.terms] for r in texts.select(analyze("text").alias("terms")).collect()] == [[40_000]] * 2


@pytest.mark.parametrize("text", ["9300000000000000", "1704067200000\n", "2024-01-01T00:00:00.000Z\n", "99999999999999999999"])
def test_text_that_is_no_time_gives_null(spark, text):
    assert spark.range(1).select(parse_timestamp(F.lit(text)).isNull()).first()[0]


def test_far_times_neither_fail_nor_lose_their_day(spark):
    row = spark.range(1).select(
        epoch_to_timestamp(F.lit(1e18)).isNull().alias("beyond"),
        utc_date(parse_timestamp(F.lit("300000000000000"))).cast("string").alias("year_11476"),
        utc_date(F.timestamp_seconds(F.lit(-1))).alias("before_1970"),
    ).first()
    assert row.beyond and row.year_11476.startswith("+11476-") and row.before_1970 == datetime.date(1969, 12, 31)
