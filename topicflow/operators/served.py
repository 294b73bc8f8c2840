"""The serving table: an append log resolved to one current row per post id.

Every micro-batch appends its rows under its own batch id; the current row of
an id is the one with the greatest (batch_id, msg_offset). Resolving first and
filtering after keeps superseded rows from reappearing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicflow.functions.time import parse_timestamp
from topicflow.operators.versions import latest_by
from topicflow.schemas import SERVING_COLUMNS

VERSION = ["batch_id", "msg_offset"]


def latest_served_rows(served: DataFrame) -> DataFrame:
    """Current row per id of the served log; all columns copied, time stays text."""
    return latest_by(served, ["id"], VERSION)


def current_posts(served: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Current served posts in serving form, creation time parsed (a log that
    already stores it as a timestamp, such as a compacted table, is taken as is).

    `columns` limits the result to those serving fields (plus id); they are
    projected before the resolution, so the scan reads only what is needed.
    """
    wanted = [c for c in (columns or SERVING_COLUMNS) if c != "id"]
    current = latest_served_rows(served.select("id", *VERSION, *wanted))
    if "created_timestamp" in wanted and dict(current.dtypes)["created_timestamp"] == "string":
        current = current.withColumn("created_timestamp", parse_timestamp("created_timestamp"))
    return current.select("id", *wanted)


def filter_posts(posts: DataFrame, category: str | None = None, start=None, end=None,
                 category_col: str = "predicted_category", time_col: str = "created_timestamp") -> DataFrame:
    """Dashboard filter: exact topic and a half-open time range [start, end).

    Apply to resolved rows. NULL times fall outside any range.
    """
    out = posts
    if category is not None:
        out = out.where(F.col(category_col) == F.lit(category))
    if start is not None:
        out = out.where(F.col(time_col) >= F.lit(start).cast("timestamp"))
    if end is not None:
        out = out.where(F.col(time_col) < F.lit(end).cast("timestamp"))
    return out


def accuracy(posts: DataFrame, predicted: str = "predicted_category", truth: str = "ground_truth_category") -> DataFrame:
    """rows, correct, accuracy and test error of predictions against labels (NULLs left out)."""
    both = posts.where(F.col(predicted).isNotNull() & F.col(truth).isNotNull())
    agg = both.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col(predicted) == F.col(truth)).alias("correct"),
    )
    acc = F.when(F.col("rows") > 0, F.col("correct") / F.col("rows"))
    return agg.select("rows", "correct", acc.alias("accuracy"), (F.lit(1.0) - acc).alias("test_error"))
