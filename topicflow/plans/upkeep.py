"""Upkeep of the stored posts: publish lost ones again, and erase those of deleted accounts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topicflow.functions.media import path_basename
from topicflow.operators.curate import latest_polls, to_archive_columns
from topicflow.operators.messages import parse_envelopes, to_messages
from topicflow.operators.versions import latest_by
from topicflow.plans.messaging import DECODED_SQL
from topicflow.session import broadcast_if_small, fresh_location, read_table
from topicflow.sources.streams import write_messages


def lost_posts(archive: DataFrame, messages: DataFrame, served: DataFrame) -> DataFrame:
    """(id, archived, published, rejected) for every known post id that was never served.

    `rejected` means that a message without a readable post id has it as its key.
    The flags are combined before the shuffle, so redelivered posts cost little.
    """
    no, yes = F.lit(False), F.lit(True)
    readable = F.col("_m.document.id")
    seen = archive.select("id", yes.alias("archived"), no.alias("published"), no.alias("rejected")).union(
        parse_envelopes(messages).select(
            F.coalesce(readable, F.col("key").cast("string")), no, readable.isNotNull(), readable.isNull()
        )
    )
    flags = seen.where(F.col("id").isNotNull()).groupBy("id").agg(
        *(F.bool_or(c).alias(c) for c in ("archived", "published", "rejected"))
    )
    return flags.join(served.select("id"), "id", "left_anti")


def republish(lost: DataFrame, archive: DataFrame, messages: DataFrame) -> DataFrame:
    """One keyed message for each lost post that can be restored.

    That is its latest readable message as it was sent, else the archived post in wire form.
    """
    sent = parse_envelopes(messages).select(F.col("_m.document.id").alias("id"), "offset", "partition", "value")
    again = latest_by(sent.join(lost.where("published").select("id"), "id", "left_semi"), ["id"], ["offset", "partition"])
    unsent = to_archive_columns(archive).join(lost.where("archived AND NOT published").select("id"), "id", "left_semi")
    return again.select(F.col("id").alias("key"), F.col("value").cast("string").alias("value")).union(
        to_messages(latest_by(unsent, ["id"], ["created_utc"]))
    )


def repair(archive: DataFrame, messages: DataFrame, served: DataFrame, sink: str | None, report: str,
           fmt: str = "parquet", options: dict | None = None) -> DataFrame:
    """Write the lost posts to `report`, publish them again to `sink`, and return the report."""
    lost_posts(archive, messages, served).write.parquet(report)
    lost = archive.sparkSession.read.parquet(report)
    write_messages(republish(lost, archive, messages), sink, fmt, options)
    return lost


def repair_lost_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts that never reached the serving table and where they got stuck; publishes them again."""
    archive, messages, served = (read_table(spark, tables_dir, t) for t in ("archive", "messages", "served"))
    return repair(archive, messages, served, fresh_location(spark, "repaired-messages"), fresh_location(spark, "lost-posts"))


def _file_post(name: Column) -> Column:
    """Post id of a stored file: its name up to the last dot; NULL for a name without one."""
    ending = F.length(F.substring_index(name, ".", -1))
    return F.when(F.contains(name, F.lit(".")), F.substring(name, F.lit(1), F.length(name) - ending - 1))


#: Each store and how its rows name their post.
STORES = {
    "archive": lambda: F.col("id"),
    "served": lambda: F.col("id"),
    "images": lambda: _file_post(path_basename("path")),
    "enrichments": lambda: _file_post(F.col("image_name")),
}


def erase(stores: dict[str, DataFrame], erased: DataFrame, target: str) -> DataFrame:
    """Write each store without the posts in `erased` (id) to `<target>/<store>.parquet`.

    Returns (store, id, rows) of what was left out. The stores that were read stay as
    they are, so a run that breaks off is repeated with a new target; delete the old
    stores once readers use the new ones. Image bytes are not shuffled as long as the
    list of ids is short enough to broadcast.
    """
    ids = broadcast_if_small(erased.select(F.col("id").alias("_erased")))
    counts = []
    for store, rows in stores.items():
        post = STORES[store]()
        rows.join(ids, post == F.col("_erased"), "left_anti").write.parquet(f"{target}/{store}.parquet")
        held = rows.select(post.alias("id")).join(ids, F.col("id") == F.col("_erased"), "left_semi")
        counts.append(held.groupBy("id").agg(F.count("*").alias("rows")).select(F.lit(store).alias("store"), "id", "rows"))
    report = counts[0]
    for more in counts[1:]:
        report = report.union(more)
    return report


def erase_deleted_authors(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Rows per store and post removed because the post's latest poll has no author any more."""
    polls = read_table(spark, tables_dir, "submissions").select("id", "fetched_at", "author")
    listed = fresh_location(spark, "deleted-posts")
    latest_polls(polls).where(F.col("author.name").isNull()).select("id").write.parquet(listed)
    stores = {store: read_table(spark, tables_dir, store) for store in STORES}
    return erase(stores, spark.read.parquet(listed), target or fresh_location(spark, "stores"))


# Result SQL (DuckDB, over the tables as views of the same names) stating
# what the jobs above return; the tests compare each job with it.

REPAIR_LOST_POSTS_SQL = (
    "SELECT id, bool_or(place = 'archive') AS archived, bool_or(place = 'topic') AS published, "
    "bool_or(place = 'reject') AS rejected FROM (SELECT id, 'archive' AS place FROM archive UNION ALL "
    f"SELECT coalesce(id, decode(key)), CASE WHEN id IS NULL THEN 'reject' ELSE 'topic' END FROM ({DECODED_SQL})) "
    "WHERE id IS NOT NULL AND id NOT IN (SELECT id FROM served) GROUP BY id"
)

_FILE_POST = r"CASE WHEN contains({n}, '.') THEN regexp_replace({n}, '\.[^.]*$', '') END"
ERASE_DELETED_AUTHORS_SQL = (
    "SELECT store, id, count(*) AS rows FROM (SELECT 'archive' AS store, id FROM archive UNION ALL "
    "SELECT 'served', id FROM served UNION ALL "
    f"SELECT 'images', {_FILE_POST.format(n='name')} FROM (SELECT string_split(path, '/')[-1] AS name FROM images) UNION ALL "
    f"SELECT 'enrichments', {_FILE_POST.format(n='image_name')} FROM enrichments) WHERE id IN ("
    "SELECT id FROM submissions GROUP BY id HAVING arg_max(coalesce(author.name, chr(0)), fetched_at) = chr(0)) "
    "GROUP BY store, id"
)
