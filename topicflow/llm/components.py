"""Connected components of a graph that no single machine holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicflow.llm.storage import settled


def _both_ways(links: DataFrame) -> DataFrame:
    return links.union(links.select(F.col("low").alias("high"), F.col("high").alias("low")))


def _hook(links: DataFrame, to_larger: bool) -> DataFrame:
    """Replace each node's links by links from its neighbours to the smallest of them.

    `to_larger` re-links only neighbours above the node, else only those below it
    and the node itself. Minima are combined before the shuffle, and the join can
    split a node with very many neighbours.
    """
    around = _both_ways(links) if to_larger else links
    least = around.groupBy(F.col("high").alias("node")).agg(F.least(F.min("low"), F.col("node")).alias("root"))
    joined = around.join(least, around["high"] == least["node"])
    if to_larger:
        moved = joined.where(F.col("low") > F.col("high")).select(F.col("low").alias("high"), F.col("root").alias("low"))
    else:
        moved = joined.select(F.col("low").alias("high"), F.col("root").alias("low")).union(
            least.select(F.col("node").alias("high"), F.col("root").alias("low"))
        )
    return moved.where(F.col("high") != F.col("low")).distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node with a link to another one.

    `links` has two integer columns; order, repeats and links of a node to itself
    do not matter, and rows with a NULL are ignored. The component is the smallest
    node that can be reached. Alternately hooking larger and smaller neighbours to
    the smallest one turns every component into a star in a number of steps that
    grows with the logarithm of its size. Each step is kept in the shared folder.
    """
    a, b = links.columns
    current = settled(
        links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
        .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("high") != F.col("low")))
        .distinct()
    )
    before = None
    while True:
        state = current.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            return current.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
                current.select("low", "low").distinct()
            )
        before = state
        current = settled(_hook(_hook(current, to_larger=True), to_larger=False))
