"""The live dashboard against the reports over the same rows, after every batch."""

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from topicflow.functions.text import post_terms
from topicflow.functions.time import format_timestamp
from topicflow.operators import reports as R
from topicflow.operators.served import current_posts
from topicflow.streaming import dashboard

COLUMNS = "id string, batch_id long, msg_offset long, predicted_category string, created_timestamp string, all_text string"


def recomputed(served):
    """All panels from the whole table."""
    posts = current_posts(served, ["predicted_category", "created_timestamp", "all_text"]).withColumn("terms", post_terms("all_text")).persist()
    cells = {("cloud", r.category, r.term): r.posts for r in R.top_terms(posts).collect()}
    cells |= {("cloud", r.category, "Other"): r.other_posts for r in R.top_terms_other(posts).collect()}
    cells |= {("share", r.category, "rest" if r.category == "Other" else "topic"): r.posts for r in R.category_share(posts).collect()}
    for r in R.auto_timeline(posts).select(format_timestamp("bucket_start").alias("start"), *R.TOPICS).collect():
        cells |= {("timeline", t, r.start[:19] + "Z"): r[t] for t in R.TOPICS}
    return cells


def shown(spark, root):
    rows = dashboard.read_dashboard(spark, root).collect()
    cells = {(r.panel, r.category, r.item): r.posts for r in rows}
    assert len(cells) == len(rows)
    return cells


def advance(spark, landing, root):
    stream = spark.readStream.schema(COLUMNS).parquet(f"{landing}/part-*")
    dashboard.dashboard_stream(stream, root, available_now=True).awaitTermination()


def test_parts_cover_every_batch_once():
    for n in range(1, 70):
        spans = [range((m & (m - 1)) + 1, m + 1) for m in dashboard._parts(n)]
        assert sorted(b for s in spans for b in s) == list(range(1, n + 1))


def test_panels_equal_a_full_count_after_every_batch(spark, scratch, data_dir, monkeypatch):
    """Odd rows in any order, with a stop between two writes of the third batch."""
    served = spark.read.parquet(f"{data_dir}/odd/served.parquet").select(*[c.split()[0] for c in COLUMNS.split(", ")])
    # Made-up rows: a post that moves to another topic, one that loses its topic and time, and a late old row.
    extra = spark.createDataFrame([
        ("moves", 1, 1, "pol", "2024-03-01T00:00:00.000+0000", "vote vote law"), ("moves", 900, 1, "ent", "2031-03-01T00:00:00.000Z", "film"),
        ("leaves", 1, 2, "gone", "1999-01-01T00:00:00.000Z", "words"), ("leaves", 900, 2, None, "never", None),
    ], COLUMNS)
    rows = served.unionByName(extra).unionByName(served.limit(20)).withColumn("part", F.pmod(F.hash("id", "msg_offset"), F.lit(4))).persist()
    landing, root = f"{scratch}/served", f"{scratch}/dashboard"
    for part in range(4):
        rows.where(F.col("part") == part).drop("part").coalesce(1).write.parquet(f"{landing}/part-{part}")
        if part == 2:
            whole = dashboard.write_batch

            def stops(df, folder, *rest):
                if folder.endswith("panels"):
                    raise RuntimeError("stopped for the test")
                return whole(df, folder, *rest)

            before = shown(spark, root)
            with monkeypatch.context() as broken, pytest.raises(StreamingQueryException):
                broken.setattr(dashboard, "write_batch", stops)
                advance(spark, landing, root)
            assert shown(spark, root) == before
        advance(spark, landing, root)
        assert shown(spark, root) == recomputed(rows.where(F.col("part") <= part))


def test_panels_are_counted_by_many_tasks(spark, scratch, monkeypatch):
    """One task writes the panels, but only after a shuffle has brought it the finished cells."""
    plans, whole = [], dashboard.write_batch

    def noted(df, folder, *rest):
        if folder.endswith("panels"):
            plans.append(df._jdf.queryExecution().optimizedPlan().toString().splitlines()[0])
        return whole(df, folder, *rest)

    monkeypatch.setattr(dashboard, "write_batch", noted)
    spark.createDataFrame([("a", 1, 1, "pol", "2024-03-01T00:00:00.000Z", "vote law")], COLUMNS).write.parquet(f"{scratch}/served/part-0")
    advance(spark, f"{scratch}/served", f"{scratch}/dashboard")
    assert plans == ["Repartition 1, true"]
