"""Column functions on small rows built here, including odd ones."""

import datetime
import math

from pyspark.ml.feature import HashingTF
from pyspark.sql import functions as F

from topicflow.functions.media import decode_payload, encode_payload, fit_within, media_filename, url_extension
from topicflow.functions.text import STOP_WORDS, all_text, analyze, classifier_tokens, post_terms, training_text
from topicflow.functions.time import epoch_to_timestamp, format_timestamp, parse_timestamp
from topicflow.functions.values import finite_or_null, keyword_value, sanitize_non_finite
from topicflow.operators.features import hashed_term_counts
from topicflow.operators.taxonomy import attach_label, category_name, default_taxonomy


def one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"c {dtype}")


def test_classifier_tokens_keep_inner_and_drop_trailing_empties(spark):
    df = one_col(spark, ["Hi,  There ", "", "  ", None, "a\tb\n", "\x0bx"])
    got = [r[0] for r in df.select(classifier_tokens("c")).collect()]
    assert got == [["hi,", "", "there"], [""], [], [], ["a", "b"], ["", "x"]]


def test_classifier_tokens_match_mllib_tokenizer(spark):
    from pyspark.ml.feature import Tokenizer
    texts = ["Don't STOP  the U.S.A. ", "  lead", "x", "", "a \t b\r\n"]
    df = one_col(spark, texts).withColumn("mine", classifier_tokens("c"))
    theirs = Tokenizer(inputCol="c", outputCol="words").transform(df)
    for row in theirs.collect():
        assert row["mine"] == row["words"]


def test_analyzer_words_and_stop_words(spark):
    df = one_col(spark, ["Don't STOP the U.S.A. 3.14 e-mail", "!!!", None])
    keep, drop = df.select(analyze("c"), analyze("c", STOP_WORDS)).collect()[0]
    assert keep == ["don't", "stop", "the", "u.s.a", "3.14", "e", "mail"]
    assert drop == ["don't", "stop", "u.s.a", "3.14", "e", "mail"]
    assert df.select(analyze("c")).collect()[1][0] == []
    assert df.select(analyze("c")).collect()[2][0] is None


def test_terms_count_a_post_once_and_ignore_case(spark):
    df = one_col(spark, ["goal goal GOAL", "GOAL"])
    rows = [r[0] for r in df.select(post_terms("c")).collect()]
    assert rows == [["goal"], ["goal"]]


def test_all_text_skips_null_and_keeps_empty(spark):
    df = spark.createDataFrame([("a", None, "b", None), ("a", "", "b", None), (None, None, None, None)],
                               "title string, selftext string, ocr_text string, caption_text string")
    assert [r[0] for r in df.select(all_text()).collect()] == ["a b", "a  b", ""]
    assert [r[0] for r in df.select(training_text()).collect()] == ["a  b", "a  b", ""]


def test_epoch_to_timestamp_truncates_and_formats_in_utc(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = one_col(spark, [1726754704.9, float("nan"), float("inf"), None, -1.5], "double")
        rows = df.select(format_timestamp(epoch_to_timestamp("c"))).collect()
        assert [r[0] for r in rows] == ["2024-09-19T14:05:04.000+0000", None, None, None, "1969-12-31T23:59:59.000+0000"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_parse_timestamp_accepts_serving_text_or_millis(spark):
    df = one_col(spark, ["2023-09-18T12:34:56.789Z", "2024-09-19T14:05:04.000+0000", "1726754704000",
                         "n/a", None, " 2024-09-19T14:05:04.000+0000", "2024-09-19T16:05:04.000+0200"])
    got = [r[0] for r in df.select(parse_timestamp("c")).collect()]
    assert got[0] == datetime.datetime(2023, 9, 18, 12, 34, 56, 789000)
    assert got[1] == got[2] == got[6] == datetime.datetime(2024, 9, 19, 14, 5, 4)
    assert got[3] is None and got[4] is None and got[5] is None


def test_hashing_buckets_match_mllib(spark):
    tf = HashingTF(numFeatures=1 << 16)
    assert (tf.indexOf("goal"), tf.indexOf("the"), tf.indexOf("")) == (3121, 30353, 52572)
    docs = spark.createDataFrame([("a", "goal the goal"), ("b", ""), ("c", None), ("d", "  ")], "id string, all_text string")
    rows = {(r.id, r.bucket): r.tf for r in hashed_term_counts(docs).collect()}
    assert rows == {("a", 3121): 2.0, ("a", 30353): 1.0, ("b", 52572): 1.0}


def test_media_filename_extension_rules(spark):
    urls = ["https://x.org/a/b.c.jpg?x=1.png", "https://x.org/gallery/abc", "https://x.org/a/",
            "https://x.org/a.jpg;v=1", "https://x.org/a b.PNG#frag", None, "https://x.org"]
    df = spark.createDataFrame([("p", u) for u in urls], "id string, url string")
    rows = df.select(url_extension("url"), media_filename("id", "url")).collect()
    assert [r[0] for r in rows] == ["jpg", "abc", "", "jpg", "PNG", None, ""]
    assert rows[0][1] == "p.jpg" and rows[2][1] == "p." and rows[5][1] is None


def test_payload_round_trip_has_no_line_breaks(spark):
    df = spark.createDataFrame([(bytes(range(100)),), (b"",), (None,)], "c binary")
    rows = df.select(encode_payload("c").alias("p")).select("p", decode_payload("p")).collect()
    assert len(rows[0][0]) == 136 and "\n" not in rows[0][0]
    assert bytes(rows[0][1]) == bytes(range(100))
    assert rows[1][0] == "" and bytes(rows[1][1]) == b""
    bad = one_col(spark, ["!AEC", "A"]).select(decode_payload("c")).collect()
    assert [r[0] for r in bad] == [None, None]


def test_fit_within_examples(spark):
    df = spark.createDataFrame([(1600, 1200), (640, 480), (1078, 100), (5000, 1), (800, 800)], "w int, h int")
    tw, th = fit_within("w", "h")
    assert [tuple(r) for r in df.select(tw, th).collect()] == [(800, 600), (640, 480), (799, 74), (800, 1), (800, 800)]


def test_non_finite_to_null_including_nested(spark):
    df = spark.createDataFrame(
        [(float("nan"), (float("inf"), 1.0)), (float("-inf"), None), (0.5, (0.25, float("nan")))],
        "x double, s struct<a: double, b: double>",
    )
    assert [r[0] for r in df.select(finite_or_null("x")).collect()] == [None, None, 0.5]
    rows = sanitize_non_finite(df).collect()
    assert rows[0]["s"]["a"] is None and rows[0]["s"]["b"] == 1.0
    assert rows[1]["s"] is None
    assert rows[2]["s"]["b"] is None and rows[2]["x"] == 0.5


def test_keyword_values_left_out_not_cut(spark):
    df = one_col(spark, ["é" * 256, "é" * 257, None])
    assert [r[0] for r in df.select(keyword_value("c")).collect()] == ["é" * 256, None, None]


def test_labels_are_exact_with_default(spark):
    df = spark.createDataFrame([("GymMemes",), ("gymmemes",), (None,), (" HistoryMemes",)], "subreddit string")
    rows = attach_label(df, default_taxonomy(spark)).collect()
    assert [(r.category_id, r.label, r.category) for r in rows] == [
        (0, 0.0, "sport"), (3, 3.0, "oth"), (3, 3.0, "oth"), (3, 3.0, "oth")]
    names = one_col(spark, [9, 2, None], "int").select(category_name("c")).collect()
    assert [r[0] for r in names] == ["oth", "pol", "oth"]


def test_nan_is_kept_by_plain_copies(spark):
    row = one_col(spark, [float("nan")], "double").select(F.col("c")).first()
    assert math.isnan(row[0])
