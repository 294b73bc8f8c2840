"""A dashboard that follows the serving table, at a cost that grows with the new rows.

Each post's current row is kept as state. A newer row puts out two changes: the old row
with sign -1 and the new one with +1. All panels are sums over these changes, so a batch
adds its own to what is known. Stored under one root folder:

* `changes`: the changes of each batch.
* `counts`: posts per topic, per topic and term, and per topic and second. Batch n stores the
  sum over the last 2^j batches, 2^j being the largest power of two that divides n. So the
  counts up to any batch are the sum of at most log2(n) parts, and none is ever rewritten.
* `panels`: what the dashboard shows after each batch, in one file that appears as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from topicflow.functions.text import post_terms
from topicflow.functions.time import epoch_seconds, format_timestamp, parse_timestamp
from topicflow.operators import reports as R
from topicflow.session import broadcast_if_small
from topicflow.sources.batches import ATTEMPT_COLUMN, newest_attempts, write_batch
from topicflow.streaming.captions import STATE_STORE

BATCH = "batch"
POST_SCHEMA = "batch_id long, msg_offset long, category string, second long, terms array<string>"
CHANGE_SCHEMA = "sign int, category string, second long, terms array<string>"
PANEL_COLUMNS = ["panel", "category", "item", "posts"]


class ReplaceCurrent(StatefulProcessor):
    """Keeps the current row of one post and puts out what a newer one takes away and adds."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.current = handle.getValueState("current", POST_SCHEMA)

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        newest = max(rows, key=lambda r: (r["batch_id"], r["msg_offset"]))
        version = (newest["batch_id"], newest["msg_offset"])
        before = tuple(self.current.get()) if self.current.exists() else None
        if before is not None and before[:2] >= version:
            return
        after = (newest["category"], newest["second"], newest["terms"])
        self.current.update((*version, *after))
        if before is not None:
            yield Row(sign=-1, category=before[2], second=before[3], terms=before[4])
        yield Row(sign=1, category=after[0], second=after[1], terms=after[2])

    def close(self) -> None:
        pass


def post_changes(served: DataFrame) -> DataFrame:
    """Signed changes of the current posts, from a stream of served rows in any order."""
    rows = served.select(
        "id", F.col("batch_id").cast("long").alias("batch_id"), F.col("msg_offset").cast("long").alias("msg_offset"),
        F.col("predicted_category").alias("category"), epoch_seconds(parse_timestamp("created_timestamp")).alias("second"),
        F.coalesce(post_terms("all_text"), F.array().cast("array<string>")).alias("terms"),
    )
    return rows.groupBy("id").transformWithState(ReplaceCurrent(), CHANGE_SCHEMA, "Append", "None")


def _parts(n: int) -> list[int]:
    """The batches whose stored counts add up to all batches from 1 to n."""
    found = []
    while n:
        found.append(n)
        n &= n - 1
    return found


def _add_up(counts: DataFrame) -> DataFrame:
    """(category, term, second, n) without what has been taken back."""
    return counts.groupBy("category", "term", "second").agg(F.sum("n").alias("n")).where("n != 0")


def _count(changes: DataFrame) -> DataFrame:
    """Signed posts per topic (no term, no second), per topic and term, and per topic and second."""
    no_term, no_second = F.lit(None).cast("string"), F.lit(None).cast("long")
    post = F.array(F.struct(no_term.alias("term"), no_second.alias("second")))
    terms = F.transform("terms", lambda t: F.struct(t.alias("term"), no_second.alias("second")))
    time = F.filter(F.array(F.struct(no_term.alias("term"), F.col("second").alias("second"))), lambda t: t["second"].isNotNull())
    items = changes.select("category", F.col("sign").cast("long").alias("n"), F.inline(F.concat(post, terms, time)))
    return _add_up(items)


def _other_posts(topics: DataFrame, top: DataFrame, before: DataFrame, new: DataFrame, log: DataFrame) -> DataFrame:
    """(category, posts): posts with terms of which none is a top term of their topic.

    While a topic's top terms stay the same, only the new changes are added to the last
    count. Otherwise that topic is counted again from the log of changes.
    """
    none = F.array().cast("array<string>")
    lists = top.groupBy("category").agg(F.array_sort(F.collect_list("term")).alias("top"))
    is_other = F.col("item") == "Other"
    last = before.where("panel = 'cloud'").groupBy("category").agg(
        F.array_sort(F.collect_list(F.when(~is_other, F.col("item")))).alias("last_top"), F.max(F.when(is_other, F.col("posts"))).alias("last")
    )
    known = topics.select("category").join(lists, "category", "left").join(last, "category", "left").select(
        "category", F.coalesce("top", none).alias("top"), F.when(F.col("last_top") == F.coalesce("top", none), F.col("last")).alias("last")
    ).persist()
    try:
        rows = [changes.join(broadcast_if_small(known.where(some), 10_000), "category")
                for changes, some in ((new, F.col("last").isNotNull()), (log, F.col("last").isNull()))]
        outside = (F.size("terms") > 0) & ~F.arrays_overlap("terms", "top")
        found = rows[0].unionByName(rows[1]).groupBy("category").agg(F.sum(F.when(outside, F.col("sign"))).alias("more"))
        posts = F.coalesce("last", F.lit(0)) + F.coalesce("more", F.lit(0))
        return known.join(found, "category", "left").select("category", posts.alias("posts")).persist()
    finally:
        known.unpersist()


def _share(topics: DataFrame) -> DataFrame:
    """The largest topics and the sum of all others, ranked over one row per topic."""
    rank = F.row_number().over(Window.orderBy(F.col("posts").desc(), "category"))
    named = topics.withColumn("own", rank <= R.SHARE_K)
    return named.groupBy(
        F.when(F.col("own"), F.col("category")).otherwise("Other").alias("category"), F.when(F.col("own"), "topic").otherwise("rest").alias("item")
    ).agg(F.sum("posts").alias("posts"))


def _timeline(seconds: DataFrame) -> DataFrame:
    """Posts per topic and bucket, as wide as the range of all times asks for."""
    width = R.auto_interval(seconds, "second").scalar()
    bucket = (F.floor(F.col("second") / width) * width).cast("long")
    counts = seconds.groupBy(bucket.alias("_bucket")).agg(
        *[F.coalesce(F.sum(F.when(F.col("category") == t, F.col("n"))), F.lit(0)).alias(t) for t in R.TOPICS]
    )
    cells = R.fill_spine(counts, width, R.TOPICS).unpivot("bucket_start", R.TOPICS, "category", "posts")
    start = F.concat(F.substring_index(format_timestamp("bucket_start"), ".", 1), F.lit("Z"))
    return cells.select("category", start.alias("item"), "posts")


def dashboard_stream(served: DataFrame, root: str, available_now: bool = False) -> StreamingQuery:
    """Keep the panels under `root` up to date with a stream of served rows.

    `served` has id, batch_id, msg_offset, predicted_category, created_timestamp (text) and
    all_text; its rows may come in any order and more than once. The checkpoint lies under
    `root` too, as the stored counts belong to it. A micro-batch that is repeated after a
    restart starts from what the batches before it stored, so nothing counts twice.
    """

    def stored(spark: SparkSession, table: str, batches: list[int], schema: str) -> DataFrame:
        if not batches:
            return spark.createDataFrame([], schema)
        folder = f"{root.rstrip('/')}/{table}"
        found = spark.read.option("basePath", folder).schema(f"{schema}, {BATCH} long, {ATTEMPT_COLUMN} string")
        return newest_attempts(found.parquet(*[f"{folder}/{BATCH}={n}" for n in batches]), BATCH).drop(BATCH)

    def update(batch: DataFrame, batch_id: int) -> None:
        spark, n = batch.sparkSession, batch_id + 1
        counts, panels = "category string, term string, second long, n long", "panel string, category string, item string, posts long"
        write_batch(batch, f"{root}/changes", BATCH, n)
        new = stored(spark, "changes", [n], CHANGE_SCHEMA)
        merged = [m for m in _parts(n - 1) if m > n & (n - 1)]
        write_batch(_add_up(_count(new).unionByName(stored(spark, "counts", merged, counts))), f"{root}/counts", BATCH, n)

        totals = _add_up(stored(spark, "counts", _parts(n), counts)).persist()
        topics = totals.where("category IS NOT NULL AND term IS NULL AND second IS NULL").select("category", F.col("n").alias("posts"))
        top = R.rank_terms(totals.where("category IS NOT NULL AND term IS NOT NULL").select("category", "term", F.col("n").alias("posts")), R.TOP_K).persist()
        log = newest_attempts(spark.read.schema(f"{CHANGE_SCHEMA}, {BATCH} long, {ATTEMPT_COLUMN} string").parquet(f"{root}/changes"), BATCH).drop(BATCH)
        other = _other_posts(topics, top, stored(spark, "panels", [n - 1] if n > 1 else [], panels), new, log)
        shown = {
            "cloud": top.select("category", F.col("term").alias("item"), "posts").unionByName(other.select("category", F.lit("Other").alias("item"), "posts")),
            "share": _share(topics),
            "timeline": _timeline(totals.where("second IS NOT NULL")),
        }
        # A row without a panel marks the batch, so that one with empty panels is seen too.
        result = spark.createDataFrame([(None, None, None, None)], panels)
        for panel, rows in shown.items():
            result = result.unionByName(rows.select(F.lit(panel).alias("panel"), "category", "item", F.col("posts").cast("long").alias("posts")))
        # Only finished cells go to the one task that writes them.
        write_batch(result.repartition(1), f"{root}/panels", BATCH, n)
        for kept in (totals, top, other):
            kept.unpersist()

    spark = served.sparkSession
    setting = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(setting)
    spark.conf.set(setting, STATE_STORE)
    try:
        writer = post_changes(served).writeStream.foreachBatch(update).option("checkpointLocation", f"{root}/checkpoint")
        return (writer.trigger(availableNow=True) if available_now else writer).start()
    finally:
        spark.conf.set(setting, before)


def read_dashboard(spark: SparkSession, root: str) -> DataFrame:
    """(panel, category, item, posts) as they stood after the newest finished batch.

    cloud: a topic's top terms and, as item Other, its posts without any of them. share: the
    largest topics (item topic) and the sum of the others (item rest). timeline: posts per
    topic and bucket, NULL where there are none.
    """
    log = spark.read.parquet(f"{root.rstrip('/')}/panels")
    newest = log.agg(F.max(F.struct(BATCH, ATTEMPT_COLUMN))).first()[0]
    return log.where((F.col(BATCH) == newest[0]) & (F.col(ATTEMPT_COLUMN) == newest[1]) & F.col("panel").isNotNull()).select(*PANEL_COLUMNS)
