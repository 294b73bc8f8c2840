"""The archive: strict CSV exchange form and the append-only columnar table.

CSV binds columns by position: header row, comma separator, double quote as
quote and escape, NULL written as an empty field, line breaks kept inside quoted
fields. A short row fails the whole scan rather than yielding a partial row.
A large file is read by many tasks, which first find out where its records end.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from topicflow.operators.curate import to_archive_columns
from topicflow.schemas import ARCHIVE_COLUMNS, ARCHIVE_SCHEMA
from topicflow.sources.batches import newest_attempts, without_batch, write_batch
from topicflow.sources.records import read_records

CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "multiLine": "true",
    # Spark's CSV writer trims white space by default; values must round-trip.
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Partition column that separates appended batches inside the archive table.
BATCH_COLUMN = "batch"


def _width(spark: SparkSession, path: str) -> int:
    """Fields in the first line; all rows of all files must then have as many."""
    first = spark.read.options(**CSV_OPTIONS | {"header": "false"}).csv(path).limit(1)
    return len(first.columns)


def read_archive_csv(spark: SparkSession, path: str, partitions: int | None = None) -> DataFrame:
    """Strict scan of archive CSV files with the fixed archive schema.

    Columns are bound by position, whatever the header calls them. Files without the
    last column (`caption_text`, which older archives lack) read with it NULL. Any row
    with more or fewer fields than the first line, in any file, fails the scan.
    `partitions` repartitions after the scan. Only files whose lines end in carriage
    returns alone are each read by one task.
    """
    missing = len(ARCHIVE_COLUMNS) - _width(spark, path)
    if missing not in (0, 1):
        raise ValueError(f"archive CSV needs {len(ARCHIVE_COLUMNS)} columns, or one less, not {len(ARCHIVE_COLUMNS) - missing}")
    schema = T.StructType(ARCHIVE_SCHEMA.fields[: len(ARCHIVE_COLUMNS) - missing])
    options = CSV_OPTIONS | {"mode": "FAILFAST", "emptyValue": "", "enforceSchema": "true", "columnPruning": "false"}
    records = read_records(spark, path)
    if records is None:
        df = spark.read.schema(schema).options(**options).csv(path)
    else:
        # As a generator the parser also runs, and fails, where no column is used.
        fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema)
        df = records.select(F.inline(F.array(F.from_csv("record", fields, options))))
    if partitions:
        df = df.repartition(partitions)
    return to_archive_columns(df)


def write_archive_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write archive rows in the CSV exchange dialect (empty strings quoted, NULL empty)."""
    out = to_archive_columns(df)
    if single_file:
        out = out.coalesce(1)
    out.write.mode("errorifexists").options(**CSV_OPTIONS).option("emptyValue", '""').option(
        "quoteAll", "false"
    ).csv(path)


def write_archive(df: DataFrame, path: str, fmt: str = "parquet", *, batch_id: str | int) -> str:
    """Save collected posts: an appended batch of the columnar archive, or a new
    CSV export in the exchange dialect. Returns the location written. Writing again with
    the same `batch_id` replaces that batch; a CSV export has no batches."""
    if fmt == "csv":
        write_archive_csv(df, path)
        return path
    return append_archive(df, path, batch_id)


def empty_archive(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], ARCHIVE_SCHEMA)


def _load(spark: SparkSession, path: str, fmt: str) -> DataFrame | None:
    """Read a table with the archive's schema; columns that older files lack are NULL."""
    try:
        return spark.read.schema(ARCHIVE_SCHEMA).format(fmt).load(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc):
            return None
        raise


def open_archive(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The archive at `path`, or an empty table with the archive columns if none exists.

    A location written by `append_archive` yields the newest attempt of each batch.
    """
    if fmt == "csv":
        try:
            return read_archive_csv(spark, path)
        except AnalysisException as exc:
            if "PATH_NOT_FOUND" in str(exc):
                return empty_archive(spark)
            raise
    df = _load(spark, path, fmt)
    if df is None:
        return empty_archive(spark)
    if BATCH_COLUMN in df.columns:
        df = newest_attempts(df, BATCH_COLUMN).drop(BATCH_COLUMN)
    return to_archive_columns(df)


def append_archive(df: DataFrame, root: str, batch_id: str | int, stream: str = "") -> str:
    """Append one batch of archive rows under `root`, in a new attempt of its batch folder.

    Readers keep only the newest attempt of each stream's batch, so a retried batch
    replaces the earlier attempt instead of adding its rows twice, and nothing
    already written is deleted. Returns the folder written.
    """
    return write_batch(to_archive_columns(df), root, BATCH_COLUMN, batch_id, stream)


def read_archive_table(spark: SparkSession, root: str, exclude_batch: str | int | None = None, stream: str = "") -> DataFrame:
    """All batches appended under `root` (empty if none), optionally without one batch of a stream."""
    if exclude_batch is None:
        return open_archive(spark, root)
    raw = _load(spark, root, "parquet")
    if raw is None:
        return empty_archive(spark)
    if BATCH_COLUMN not in raw.columns:
        return to_archive_columns(raw)
    return to_archive_columns(newest_attempts(without_batch(raw, BATCH_COLUMN, exclude_batch, stream), BATCH_COLUMN))
