"""Keyed tables: the current row per key under a version order.

Resolution is an aggregate, `max(struct(version..., payload...))` grouped by the
key, not a window: the aggregate combines map-side, so a key that holds a large
share of all rows is reduced inside every map task before the shuffle instead of
landing whole in one task. Exact repeats collapse; ties between different rows
with equal versions resolve deterministically on the remaining columns.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicflow.session import broadcast_if_small


def latest_by(df: DataFrame, key: Sequence[str], version: Sequence[str]) -> DataFrame:
    """One row per `key`: the row with the greatest `version` tuple; columns kept in order."""
    key, version = list(key), list(version)
    rest = [c for c in df.columns if c not in key and c not in version]
    packed = F.struct(*[F.col(c) for c in version + rest])
    return df.groupBy(*key).agg(F.max(packed).alias("_latest")).select(
        *key, *[F.col(f"_latest.{c}").alias(c) for c in version + rest]
    ).select(*df.columns)


def first_by(df: DataFrame, key: Sequence[str], version: Sequence[str]) -> DataFrame:
    """One row per `key`: the row with the smallest `version` tuple."""
    key, version = list(key), list(version)
    rest = [c for c in df.columns if c not in key and c not in version]
    packed = F.struct(*[F.col(c) for c in version + rest])
    return df.groupBy(*key).agg(F.min(packed).alias("_first")).select(
        *key, *[F.col(f"_first.{c}").alias(c) for c in version + rest]
    ).select(*df.columns)


def merge_newer(base: DataFrame, changes: DataFrame, key: Sequence[str], version: Sequence[str],
                max_broadcast_keys: int = 1_000_000) -> DataFrame:
    """`latest_by` of both tables, where `base` has one row per key already.

    Only `changes` is shuffled to find its latest rows. Their keys are counted and, if few,
    broadcast to `base`, whose rows stay where they are. On equal versions the row of `base` stays.
    """
    key, version = list(key), list(version)
    latest = latest_by(changes.select(*base.columns), key, version)
    marks = latest.select(*(F.col(k).alias(f"_{k}") for k in key), F.struct(*version).alias("_version"))
    marks = broadcast_if_small(marks, max_broadcast_keys)
    same = reduce(and_, (base[k] == marks[f"_{k}"] for k in key))
    replaced = F.coalesce(F.col("_version") > F.struct(*(base[v] for v in version)), F.lit(False))
    kept = base.join(marks, same, "left").where(~replaced).select(base["*"])
    outdated = base.join(marks, same).where(~replaced).select(*(base[k] for k in key))
    return kept.unionByName(latest.join(broadcast_if_small(outdated, max_broadcast_keys), key, "left_anti"))


def distinct_keys(df: DataFrame, *cols: str) -> DataFrame:
    """Distinct key values of a lookup side, deduplicated map-side before any join."""
    return df.select(*cols).where(F.coalesce(*[F.col(c).isNotNull() for c in cols])).distinct()
