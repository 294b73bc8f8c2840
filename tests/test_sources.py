"""Archive storage: the strict CSV dialect, the empty archive, and idempotent appends."""

import os

import pytest
from pyspark.sql import functions as F

from topicflow.operators.curate import to_archive_columns
from topicflow.schemas import ARCHIVE_COLUMNS
from topicflow.sources import archive as AR


def sample_rows(spark):
    # Made-up archive rows with awkward text: line breaks, quotes, commas, blanks.
    rows = [
        ("a1", 'say "hi", ok', " HistoryMemes", 1, 2, 1726754704.9, None, 0.5, "a1.jpg",
         "line one\nline two", "https://x.org/a1.jpg", "", "./dataset/images/a1.jpg", None),
        ("a2", "日本 🔥", "Animemes", None, 0, float("nan"), "u", None, "a2.", "", None, None, None, "cap"),
    ]
    return to_archive_columns(spark.createDataFrame(rows, [
        "id", "title", "subreddit", "score", "num_comments", "created_utc", "author", "upvote_ratio",
        "img_filename", "ocr_text", "url", "selftext", "img_url", "caption_text"]))


def test_csv_round_trip_reads_blank_as_null(spark, scratch):
    path = f"{scratch}/archive-csv"
    AR.write_archive_csv(sample_rows(spark), path, single_file=True)
    back = {r.id: r for r in AR.read_archive_csv(spark, path).collect()}
    assert back["a1"].title == 'say "hi", ok' and back["a1"].ocr_text == "line one\nline two"
    assert back["a1"].subreddit == " HistoryMemes" and back["a1"].selftext is None
    assert back["a2"].ocr_text is None and back["a2"].title == "日本 🔥"
    assert back["a1"].created_utc == 1726754704.9


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_csv_is_read_in_parts_that_respect_quotes(spark, scratch, end):
    """Made-up rows whose line breaks, commas and stray quotes fall on every kind of split."""
    texts = ['"one\n\n,"" two\n"', 'bare " quote', '"shut" early', '","', "plain", '"' + "long\n" * 40 + '"']
    with open(f"{scratch}/parts.csv", "w", newline="") as out:
        out.write(",".join(ARCHIVE_COLUMNS) + end)
        for i in range(60):
            out.write(f"p{i},{texts[i % 6]},c,1,2,3.0,u,0.5,f,{texts[i // 6 % 6]},url,s,img,cap{end}")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100")
    try:
        read = AR.read_archive_csv(spark, f"{scratch}/parts.csv")
        assert read.rdd.getNumPartitions() > 20
        rows = {r.id: (r.title, r.ocr_text, r.caption_text) for r in read.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    values = ['one\n\n," two\n', 'bare " quote', '"shut" early', ",", "plain", "long\n" * 40]
    assert rows == {f"p{i}": (values[i % 6], values[i // 6 % 6], "cap") for i in range(60)}


def test_csv_short_row_fails_a_count_too(spark, scratch):
    with open(f"{scratch}/short.csv", "w") as out:
        out.write(",".join(ARCHIVE_COLUMNS) + "\na,b,c\n")
    with pytest.raises(Exception):
        AR.read_archive_csv(spark, f"{scratch}/short.csv").count()


def test_csv_short_row_fails_the_scan(spark, scratch):
    path = f"{scratch}/short.csv"
    with open(path, "w") as fh:
        fh.write(",".join(ARCHIVE_COLUMNS) + "\n")
        fh.write("a,b,c,1,2,3.0,u,0.5,f,o,url,s,img,cap\n")
        fh.write("a,b,c\n")
    with pytest.raises(Exception):
        AR.read_archive_csv(spark, path).collect()


def test_csv_without_caption_column_reads_it_as_null(spark, scratch):
    path = f"{scratch}/old.csv"
    with open(path, "w") as fh:
        fh.write(",".join(ARCHIVE_COLUMNS[:-1]) + "\n")
        fh.write("a,b,c,1,2,3.0,u,0.5,f,o,url,s,img\n")
    rows = AR.read_archive_csv(spark, path).collect()
    assert len(rows) == 1 and rows[0].caption_text is None and rows[0].img_url == "img"


def test_missing_archive_opens_empty(spark, scratch):
    df = AR.open_archive(spark, f"{scratch}/nothing-here")
    assert df.columns == ARCHIVE_COLUMNS and df.count() == 0


def test_retried_append_adds_nothing(spark, scratch):
    root = f"{scratch}/archive"
    rows = sample_rows(spark)
    AR.append_archive(rows, root, 1)
    AR.append_archive(rows, root, 1)
    AR.append_archive(rows.limit(1), root, 2)
    table = AR.read_archive_table(spark, root)
    assert table.count() == 3 and table.columns == ARCHIVE_COLUMNS
    assert AR.read_archive_table(spark, root, exclude_batch=2).count() == 2
    assert table.where(F.col("id") == "a1").count() == 2


def test_retry_keeps_the_earlier_attempt_on_disk(spark, scratch):
    root = f"{scratch}/kept"
    rows = sample_rows(spark)
    first = AR.append_archive(rows, root, 7)
    second = AR.append_archive(rows.limit(1), root, 7)
    assert first != second and os.path.isdir(first.replace("file:", ""))
    assert AR.read_archive_table(spark, root).count() == 1


def test_archive_batches_with_and_without_caption_read_together(spark, scratch):
    root = f"{scratch}/mixed"
    rows = sample_rows(spark)
    rows.drop("caption_text").write.parquet(f"{root}/batch=old/attempt=a0")
    AR.append_archive(rows, root, "new")
    table = AR.read_archive_table(spark, root)
    assert table.columns == ARCHIVE_COLUMNS and table.count() == 4
    assert table.where(F.col("caption_text") == "cap").count() == 1


def test_write_archive_in_both_forms(spark, scratch):
    from topicflow.session import preview

    rows = sample_rows(spark)
    AR.write_archive(rows, f"{scratch}/as-csv", fmt="csv", batch_id=1)
    assert AR.read_archive_csv(spark, f"{scratch}/as-csv").count() == 2
    AR.write_archive(rows, f"{scratch}/as-table", batch_id=3)
    assert AR.read_archive_table(spark, f"{scratch}/as-table").count() == 2
    with pytest.raises(Exception):
        AR.write_archive(rows, f"{scratch}/as-csv", fmt="csv", batch_id=1)
    assert preview(rows, n=1) is None


def test_csv_binds_by_position_and_checks_every_file(spark, scratch):
    folder = f"{scratch}/csv"
    os.makedirs(folder)
    names = ",".join(f"c{i}" for i in range(14))
    row = "a,title,memes,1,2,3.5,me,0.5,a.png,,https://x/a.png,,./a.png,a cat"
    with open(f"{folder}/1.csv", "w") as out:
        out.write(f"{names}\n{row}\n")
    assert AR.read_archive_csv(spark, folder).first().caption_text == "a cat"
    with open(f"{folder}/2.csv", "w") as out:
        out.write(f"{names}\n{row.rsplit(',', 1)[0]}\n")
    with pytest.raises(Exception):
        AR.read_archive_csv(spark, folder).select("id").collect()
