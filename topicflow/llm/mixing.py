"""Mix sources to target weights by balanced sampling with the cube method.

Each source gets a share of all words by its weight. Its documents are then taken a
whole number of times, plus once more with a fractional probability. The flight
phase moves these probabilities, three documents at a time, along the one direction
that changes neither the words nor the documents taken in total, until one of them
is 0 or 1. Flights run in blocks of similar document size. What is left, at most two
documents a size class, is settled by the landing phase, which searches the choice
that comes closest to the source's target.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topicflow.llm.storage import lookup, pick_rows, row_hash, settled

#: Documents in one block of the flight phase.
BLOCK = 5_000
#: Partial choices that the landing phase keeps in view.
LANDING_WIDTH = 512
_EDGE = 1e-9


def word_count(text: Column) -> Column:
    """Words between ASCII white space; NULL has none."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(" \t\n\x0b\f\r"))
    return F.when(trimmed == "", 0).otherwise(F.size(F.split(trimmed, r"[\x20\x09-\x0D]+"))).cast("long")


def source_targets(sized: DataFrame, weights: Sequence[float] = (5, 2, 1), max_repeats: float = 3.0) -> DataFrame:
    """(source, source_size, target) from rows (source, size).

    Sources in code point order, NULL last, take the weights in turn. Their shares add
    up to all words. No share exceeds `max_repeats` times its source; what is above is
    shared among the others by weight. So a target is the smaller of that limit and of
    a common level times the weight, and the level follows from running sums over the
    sources in the order in which they reach their limits.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    sources = sized.groupBy("source").agg(F.sum("size").cast("double").alias("source_size")).withColumn(
        "weight", F.element_at(F.array(*(F.lit(float(w)) for w in weights)), turn + 1)
    )
    limit = F.col("source_size") * max_repeats
    by_limit = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(1))
    full = F.coalesce(F.sum(limit).over(before), F.lit(0.0))
    open_weight = F.sum("weight").over(by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    levelled = sources.withColumn("level", (F.sum("source_size").over(everything) - full) / open_weight)
    fits = F.col("level") * F.col("weight") <= limit
    # Levels fall from the first that fits onwards, so the highest is the one that all open sources share.
    level = F.max(F.when(fits, F.col("level"))).over(everything)
    target = F.least(limit, F.coalesce(level * F.col("weight"), limit))
    return levelled.select("source", F.col("source_size").cast("long").alias("source_size"), target.alias("target"))


def fly(units: list[list], luck: float) -> None:
    """Move the chances of two or three units ([size, chance, ...]) until one is 0 or 1.

    With three, the totals of words and of documents both stay. `luck` decides the
    direction so that each chance is kept on average.
    """
    x = [u[0] for u in units]
    along = [x[1] - x[2], x[2] - x[0], x[0] - x[1]] if len(units) == 3 else [1, -1]
    if not any(along):
        along = [1, -1, 0]
    ahead = min((1 - u[1]) / a if a > 0 else u[1] / -a for u, a in zip(units, along) if a)
    back = min(u[1] / a if a > 0 else (1 - u[1]) / -a for u, a in zip(units, along) if a)
    step = ahead if luck * (ahead + back) < back else -back
    for u, a in zip(units, along):
        u[1] += step * a
        if u[1] < _EDGE or u[1] > 1 - _EDGE:
            u[1] = float(round(u[1]))


def land(units: list[list]) -> None:
    """Set each chance to 0 or 1 so that the words taken come closest to what they promise.

    Looks at larger documents first and keeps the partial choices nearest to the
    promise so far. Among equally close choices the number of documents decides.
    """
    units.sort(key=lambda u: -u[0])
    states: list[tuple[float, float, tuple[int, ...]]] = [(0.0, 0.0, ())]
    for size, chance, *_ in units:
        states = [(w + size * (s - chance), n + s - chance, (*taken, s)) for w, n, taken in states for s in (0, 1)]
        states = sorted(states, key=lambda s: (abs(s[0]), abs(s[1]), s[2]))[:LANDING_WIDTH]
    for unit, taken in zip(units, states[0][2]):
        unit[1] = float(taken)


def _flight(rows: DataFrame, group: list[str], last: bool) -> DataFrame:
    """Fly all rows of a group; if `last`, also land what the groups of a source leave."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, flying, waiting, done = None, [], [], []

        def settle(unit: list) -> None:
            done.append((*unit[2], unit[1]))

        def close(new: tuple | None) -> None:
            """End a group; landing waits until its source ends."""
            waiting.extend(flying)
            flying.clear()
            if waiting and (not last or new is None or new[0] != keys[0]):
                if last:
                    land(waiting)
                for unit in waiting:
                    settle(unit)
                waiting.clear()

        def flush(schema: pa.Schema) -> pa.RecordBatch:
            columns = list(zip(*done)) or [()] * len(schema)
            done.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

        schema = None
        for batch in batches:
            schema = batch.schema
            names = schema.names
            size, luck = names.index("size"), names.index("luck")
            of = [names.index(g) for g in group]
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                new = tuple(row[i] for i in of)
                if new != keys:
                    if keys is not None:
                        close(new)
                    keys = new
                flying.append([row[size], row[-1], row[:-1]])
                if len(flying) == 3:
                    fly(flying, row[luck])
                    for unit in [u for u in flying if u[1] in (0.0, 1.0)]:
                        settle(unit)
                        flying.remove(unit)
            yield flush(schema)
        if schema is not None:
            close(None)
            yield flush(schema)

    placed = rows.repartition(*(group[:1] if last else group)).sortWithinPartitions(*group, "luck", "id", "row")
    return placed.mapInArrow(run, placed.schema)


def mix(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), max_repeats: int = 3, seed: int = 7) -> DataFrame:
    """(doc_id, size, source_size, target, copies) for every document, also for those without an id.

    `copies` says how often the mix takes the document, from 0 to `max_repeats`. The
    same documents and seed give the same mix, however they are partitioned. Texts
    that are NULL or hold no word have size 0 and are taken as often as their source
    gives at least. NULL is a source of its own.
    """
    return _mixed(docs, weights, max_repeats, seed).drop("row")


def _mixed(docs: DataFrame, weights: Sequence[float], max_repeats: int, seed: int) -> DataFrame:
    """The mix with each row's hash in the column `row`."""
    sized = settled(docs.select(
        F.col("doc_id").alias("id"), row_hash(docs).alias("row"), "source", word_count(F.col("text")).alias("size")
    ))
    drawn = lambda s: F.when(F.col("id").isNull(), F.xxhash64("row", F.lit(s))).otherwise(F.xxhash64("id", F.lit(s)))
    targets = lookup(source_targets(sized, weights, max_repeats)).withColumnRenamed("source", "of")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    whole = F.floor(rate + _EDGE)
    rows = sized.join(targets, sized["source"].eqNullSafe(targets["of"])).select(
        "source",
        F.floor(F.log2(F.greatest("size", F.lit(1)))).alias("class"),
        F.pmod(drawn(seed), F.lit(1 << 20)).alias("block"),
        "id", "row", "size", "source_size", "target",
        whole.alias("whole"),
        (F.pmod(drawn(seed + 1), F.lit(1 << 52)) / float(1 << 52)).alias("luck"),
        F.greatest(rate - whole, F.lit(0.0)).alias("chance"),
    )
    counts = lookup(rows.groupBy("source", "class").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))).withColumnsRenamed(
        {"source": "of", "class": "in"}
    )
    same = rows["source"].eqNullSafe(counts["of"]) & (rows["class"] == counts["in"])
    rows = rows.join(counts, same).select(*(F.pmod("block", "blocks").alias(c) if c == "block" else rows[c] for c in rows.columns))
    open_ = (F.col("chance") > _EDGE) & (F.col("chance") < 1 - _EDGE) & (F.col("size") > 0)
    flown = settled(_flight(rows.where(open_), ["source", "class", "block"], last=False))
    between = (F.col("chance") > 0) & (F.col("chance") < 1)
    landed = _flight(flown.where(between), ["source", "class"], last=True)
    decided = rows.where(~open_).withColumn("chance", F.lit(0.0)).union(flown.where(~between)).union(landed)
    return decided.select(
        F.col("id").alias("doc_id"), "row", "size", "source_size", "target", (F.col("whole") + F.col("chance")).cast("int").alias("copies")
    )


def apply_mix(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), max_repeats: int = 3, seed: int = 7) -> DataFrame:
    """The mixed corpus: each document as many times as the mix takes it, all columns kept.

    Rows that share a doc_id or have none are taken each by its own number of copies.
    """
    taken = _mixed(docs, weights, max_repeats, seed).groupBy("doc_id", "row").agg(
        F.count("*").alias("n_rows"), F.sum("copies").alias("copies")
    )
    return pick_rows(docs, taken.where("copies > 0"))
