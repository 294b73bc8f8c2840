"""Live classification: post topic -> decode -> label -> classify -> serving table.

Every micro-batch writes its rows into a new attempt folder under its own
`batch_id=` folder; a retried batch writes exact copies of its rows, which the
resolution of the current row per id (greatest (batch_id, msg_offset))
collapses, so a retry changes nothing and nothing is deleted. Messages without a post id go
to a reject folder per batch. The model is loaded once when the query starts
and applied inside `foreachBatch` (a fitted one-vs-rest pipeline cannot be
applied to a streaming DataFrame directly).

A served row has a version of two parts: first the message it comes from, then the model
that classified it. So posts can be classified again after retraining: the new rows
replace those of the same message, and a message delivered later still replaces both.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from topicflow.functions.text import all_text
from topicflow.functions.time import epoch_to_timestamp
from topicflow.operators.classifier import classify, load_version
from topicflow.operators.messages import parse_envelopes, split_rejects
from topicflow.operators.taxonomy import attach_label
from topicflow.operators.versions import latest_by, merge_newer
from topicflow.schemas import SERVING_COLUMNS, SERVING_SCHEMA
from topicflow.sources.batches import (
    ATTEMPT_COLUMN,
    first_batch_number,
    new_attempt,
    newest_attempts,
    stream_name,
    write_batch,
)

BATCH_COLUMN = "batch_id"
#: What makes one row of an id newer than another: its message, then its model.
VERSION = [BATCH_COLUMN, "msg_offset", "model"]


def serving_rows(decoded: DataFrame, model: PipelineModel, taxonomy: DataFrame) -> DataFrame:
    """Serving rows (15 fields plus msg_offset) of decoded messages that carry an id.

    Redeliveries inside the batch resolve to the greatest offset.
    """
    latest = latest_by(decoded, ["id"], ["offset", "partition"])
    labelled = attach_label(latest, taxonomy)
    rows = labelled.select(
        "id",
        epoch_to_timestamp("created_utc").alias("created_timestamp"),
        "title", "selftext", "caption_text", "ocr_text", "score",
        F.col("upvote_ratio").cast("float").alias("upvote_ratio"),
        "subreddit", "img_url", "num_comments", "img_filename",
        F.col("category").alias("ground_truth_category"),
        all_text().alias("all_text"),
        F.col("offset").alias("msg_offset"),
    )
    scored = classify(model, rows)
    return scored.select(*SERVING_COLUMNS, "msg_offset")


def process_batch(batch: DataFrame, batch_id: int, model: PipelineModel, taxonomy: DataFrame,
                  serving_root: str, reject_root: str, stream: str = "", version: str = "") -> None:
    """One micro-batch: rejects to their folder, served rows to the serving table.

    `version` names the model's version and is kept with the rows.
    """
    parsed = parse_envelopes(batch).persist()
    good, bad = split_rejects(parsed)
    try:
        write_batch(bad, reject_root, BATCH_COLUMN, batch_id, stream)
        rows = serving_rows(good, model, taxonomy).withColumn("model", F.lit(version))
        write_batch(rows, serving_root, BATCH_COLUMN, batch_id, stream)
    finally:
        parsed.unpersist()


def classify_stream(messages: DataFrame, model_path: str, taxonomy: DataFrame, serving_root: str,
                    reject_root: str, checkpoint: str, available_now: bool = False,
                    processing_time: str | None = None,
                    open_batch: Callable[[DataFrame], DataFrame] | None = None) -> StreamingQuery:
    """Start the classification stream; progress is checkpointed so a restart
    resumes after the last committed batch without loss or duplicates.

    `open_batch` turns a micro-batch into message records where the stream only names
    them, as `MessageLog.open_commits` does.
    """
    model, version = load_version(model_path)
    taxonomy = taxonomy.persist()
    first = first_batch_number(
        messages.sparkSession, checkpoint, {serving_root: BATCH_COLUMN, reject_root: BATCH_COLUMN}
    )

    stream = stream_name(messages.sparkSession, checkpoint)

    def run(batch: DataFrame, batch_id: int) -> None:
        records = open_batch(batch) if open_batch else batch
        process_batch(records, first + batch_id, model, taxonomy, serving_root, reject_root, stream, version)

    writer = messages.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def _open_log(spark: SparkSession, root: str) -> DataFrame | None:
    """All rows at `root` with their model's version, empty where an older writer did not keep it."""
    try:
        schema = spark.read.parquet(root).schema
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc):
            return None
        raise
    if "model" not in schema.fieldNames():
        schema = schema.add("model", "string")
    return spark.read.schema(schema).parquet(root).withColumn("model", F.coalesce("model", F.lit("")))


def rescored_root(serving_root: str) -> str:
    """Where a serving table keeps rows that were classified again."""
    return f"{serving_root.rstrip('/')}-rescored"


def compacted_root(serving_root: str) -> str:
    """Where a serving table keeps its compacted versions."""
    return f"{serving_root.rstrip('/')}-compacted"


def _compacted(spark: SparkSession, serving_root: str) -> tuple[DataFrame | None, set[str]]:
    """The newest complete compacted table and the log folders that it holds."""
    try:
        versions = spark.read.schema("version string").parquet(f"{compacted_root(serving_root)}/complete").collect()
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc):
            return None, set()
        raise
    newest = f"{compacted_root(serving_root)}/{max(r['version'] for r in versions)}"
    return spark.read.parquet(f"{newest}/rows"), {r["folder"] for r in spark.read.parquet(f"{newest}/folders").collect()}


def _new_rows(spark: SparkSession, serving_root: str, held: set[str]) -> tuple[DataFrame | None, set[str]]:
    """Served rows outside the folders `held`, classified again or not, and the folders they are in.

    Folders are picked by name, so those already held are not read.
    """
    found, folders = None, set()
    for root, column in ((serving_root, ATTEMPT_COLUMN), (rescored_root(serving_root), "run")):
        log = _open_log(spark, root)
        if log is None:
            continue
        if column in log.columns:
            names = {r[0] for r in log.select(column).distinct().collect()} - held
            log = log.where(F.col(column).isin(list(names)))
            folders |= names
        if column == ATTEMPT_COLUMN:
            log = newest_attempts(log, BATCH_COLUMN)
        rows = log.select(*SERVING_COLUMNS, *VERSION)
        found = rows if found is None else found.unionByName(rows)
    return found, folders


def current_versions(spark: SparkSession, serving_root: str) -> DataFrame | None:
    """The current row of each id with its version; None if there is no table yet.

    After `compact_serving` only rows written since are shuffled; they replace rows of the
    compacted table in place.
    """
    base, held = _compacted(spark, serving_root)
    rows, folders = _new_rows(spark, serving_root, held)
    if base is None:
        return None if rows is None else latest_by(rows, ["id"], VERSION)
    return merge_newer(base, rows, ["id"], VERSION) if folders else base


def compact_serving(spark: SparkSession, serving_root: str) -> None:
    """Bring the compacted table up to date with what was served since; readers then start from it.

    It is a new version, listed once complete, so readers and streams go on meanwhile.
    """
    base, held = _compacted(spark, serving_root)
    rows, folders = _new_rows(spark, serving_root, held)
    if not folders:
        return
    version = new_attempt()
    target = f"{compacted_root(serving_root)}/{version}"
    merged = latest_by(rows, ["id"], VERSION) if base is None else merge_newer(base, rows, ["id"], VERSION)
    merged.write.parquet(f"{target}/rows")
    spark.createDataFrame([(f,) for f in sorted(held | folders)], "folder string").coalesce(1).write.parquet(f"{target}/folders")
    spark.createDataFrame([(version,)], "version string").coalesce(1).write.mode("append").parquet(f"{compacted_root(serving_root)}/complete")


def read_serving(spark: SparkSession, serving_root: str) -> DataFrame:
    """Current serving rows: one per id, the greatest version wins. No rows if there is no table yet."""
    current = current_versions(spark, serving_root)
    return spark.createDataFrame([], SERVING_SCHEMA) if current is None else current.select(*SERVING_COLUMNS)


def rescore_serving(spark: SparkSession, serving_root: str, model_path: str) -> DataFrame:
    """Classify all current posts with the newest model and write the new rows back.

    Only rows that an older model classified are written, each with its message's version,
    so running again changes nothing, and a run that breaks off can be repeated. Returns
    the table as read afterwards, with what was predicted before in `previous_category`.
    """
    model, version = load_version(model_path)
    current = current_versions(spark, serving_root)
    if current is None:
        return spark.createDataFrame([], T.StructType([*SERVING_SCHEMA.fields, T.StructField("previous_category", T.StringType())]))
    stale = current.where(F.col("model") < version)
    texts = stale.withColumn("previous_category", F.col("predicted_category")).withColumn(
        "_text", F.col("all_text")).withColumn("all_text", F.coalesce("all_text", F.lit("")))
    scored = classify(model, texts).withColumn("all_text", F.col("_text")).withColumn("model", F.lit(version))
    target = f"{rescored_root(serving_root)}/run={new_attempt()}"
    scored.select(*SERVING_COLUMNS, *VERSION, "previous_category").write.parquet(target)
    written = spark.read.parquet(target).select("id", F.lit(True).alias("_written"), "previous_category")
    current = read_serving(spark, serving_root).join(written, "id", "left")
    before = F.when(F.col("_written"), F.col("previous_category")).otherwise(F.col("predicted_category"))
    return current.select(*SERVING_COLUMNS, before.alias("previous_category"))


def new_serving_table(spark: SparkSession, root: str) -> str:
    """Start an empty serving table (the 15 typed served fields) at a new location
    under `root` and return it; earlier tables are left in place."""
    target = f"{root.rstrip('/')}/serving-{new_attempt()}"
    empty = spark.createDataFrame([], SERVING_SCHEMA).withColumn("msg_offset", F.lit(None).cast("long")).withColumn("model", F.lit(""))
    write_batch(empty, target, BATCH_COLUMN, -1)
    return target


def read_rejects(spark: SparkSession, reject_root: str) -> DataFrame:
    """Rejected messages of all batches (newest attempt of each)."""
    return newest_attempts(spark.read.parquet(reject_root), BATCH_COLUMN)


def compact_stream_table(spark: SparkSession, serving_root: str, target: str) -> DataFrame:
    """Compact a streamed serving table (the current row per id) into a new location
    partitioned by UTC creation date."""
    from topicflow.plans.curation import compact_served

    return compact_served(current_versions(spark, serving_root).drop("model"), target)
