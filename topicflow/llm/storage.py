"""Cut lineage through the cluster's shared folder, and guard broadcasts by size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicflow.session import work_root

#: Lookups of more rows than this are joined by shuffling instead of broadcasting.
BROADCAST_ROWS = 50_000


def settled(df: DataFrame) -> DataFrame:
    """The rows of `df`, computed once and kept in the shared checkpoint folder.

    They outlive the executors that computed them.
    """
    root = work_root(df.sparkSession)
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(root)
    return df.checkpoint()


def row_hash(df: DataFrame) -> Column:
    """Tells rows apart that share an id or have none; equal rows get equal values. Maps don't count."""
    columns = [df[name] for name, kind in df.dtypes if "map<" not in kind and "variant" not in kind]
    return F.xxhash64(*columns, *(c.isNull() for c in columns))


def pick_rows(docs: DataFrame, picked: DataFrame) -> DataFrame:
    """Rows of `docs` as often as `picked` (doc_id, row, n_rows, copies) says, all columns kept.

    `row` is the row's `row_hash`, and `n_rows` how many equal rows there are. Those count as
    one, so only they are gathered; all other rows are just joined.
    """
    picked = settled(picked).withColumnsRenamed({"doc_id": "of_id", "row": "of_row"})
    rows = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("doc"), docs["doc_id"], row_hash(docs).alias("row"))

    def matching(some: DataFrame) -> DataFrame:
        return rows.join(some, (rows["row"] == some["of_row"]) & rows["doc_id"].eqNullSafe(some["of_id"]))

    found = matching(picked.where("n_rows = 1"))
    if not picked.where("n_rows > 1").isEmpty():
        found = found.union(matching(picked.where("n_rows > 1")).dropDuplicates(["doc_id", "row"]))
    return found.select("doc", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("doc.*")


def lookup(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """A settled table of short rows, marked for broadcast only if it has few of them."""
    df = settled(df)
    return F.broadcast(df) if len(df.limit(max_rows + 1).select(F.lit(1)).take(max_rows + 1)) <= max_rows else df
