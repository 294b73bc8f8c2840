"""What each of several filters removes, in any order and shared out fairly.

Each document is reduced to the set of filters that it fails. A few counts per set then
tell how many documents any coalition of filters removes, and everything else follows
from those 32 numbers: what a step of an order removes is the difference of two
coalitions, and a filter's fair share is its Shapley value. That value is the exact
solution of a least squares problem: the shares whose sums come nearest to what every
coalition removes, weighted by the Shapley kernel, and that add up to what all remove.
"""

from __future__ import annotations

import string
from fractions import Fraction
from itertools import permutations
from math import comb, factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicflow.llm.storage import settled

SEPARATORS = r"[\x20\x09-\x0D]+"
#: The filters, in the order of their bits in a set.
FILTERS = "ABCDE"
#: The filter that looks at other documents: repeats of an earlier text.
REPEATED = 1 << FILTERS.index("E")
COALITIONS = 1 << len(FILTERS)


def failed_filters(text: Column) -> Column:
    """The set of filters A to D that a text fails, as bits.

    A: fewer than 100 words. B: fewer than 80 in 100 words are different. C: more than 10 in
    100 characters are A-Z. D: it holds one of `#$%&*|`.
    """
    words = F.array_remove(F.split(text, SEPARATORS), "")
    capitals = F.length(text) - F.length(F.translate(text, string.ascii_uppercase, ""))
    failures = (
        F.size(words) < 100,
        100 * F.size(F.array_distinct(words)) < 80 * F.size(words),
        100 * capitals > 10 * F.length(text),
        text.rlike("[#$%&*|]"),
    )
    return sum((F.when(fails, 1 << k).otherwise(0) for k, fails in enumerate(failures)), F.lit(0))


def fair_shares(players: int) -> list[list[int]]:
    """For each player, what its Shapley value times `players`! takes from each coalition's value.

    Row i holds one whole number per coalition (a set of bits). The numbers solve the
    weighted normal equations, bordered by the condition that all shares add up, in
    fractions, once for every possible coalition value.
    """
    everyone = (1 << players) - 1
    weights = {
        s: Fraction(players - 1, comb(players, s.bit_count()) * s.bit_count() * (players - s.bit_count()))
        for s in range(1, everyone)
    }
    rows = []
    for i in range(players):
        left = [sum(w for s, w in weights.items() if s >> i & s >> j & 1) for j in range(players)]
        rows.append([*left, Fraction(1), *(weights.get(s, Fraction(0)) * (s >> i & 1) for s in range(everyone + 1))])
    rows.append([*([Fraction(1)] * players), Fraction(0), *(Fraction(s == everyone) for s in range(everyone + 1))])
    for k in range(players + 1):
        pivot = next(r for r in range(k, players + 1) if rows[r][k])
        rows[k], rows[pivot] = rows[pivot], rows[k]
        rows[k] = [x / rows[k][k] for x in rows[k]]
        for r in range(players + 1):
            if r != k and rows[r][k]:
                rows[r] = [x - rows[r][k] * y for x, y in zip(rows[r], rows[k])]
    scaled = [[x * factorial(players) for x in row[players + 1 :]] for row in rows[:players]]
    return [[int(x) for x in row] for row in scaled]


def count_failures(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(part, failed, docs, good, toxic): documents per part and set of failed filters.

    `part` is the language; `good` and `toxic` count documents with those labels. A text
    fails E if a document with a smaller id has it too, in any part. Copies are counted per
    text and part before they are shuffled, and the first one is then moved to those that
    pass E. NULL texts are empty ones, a NULL language is an empty name, a document without
    an id comes after all others, and of rows that share an id and a text one is the first.
    """
    marks = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    text = F.coalesce("text", F.lit(""))
    measured = docs.select(
        "doc_id", F.coalesce("lang", F.lit("")).alias("part"), F.sha2(text, 256).alias("digest"), failed_filters(text).alias("failed")
    )
    marked = measured.join(marks, "doc_id", "left").select(
        "*", *(F.coalesce(mark, F.lit(False)).cast("long").alias(f"is_{mark}") for mark in ("good", "toxic"))
    )
    cell = ["part", "failed", "is_good", "is_toxic"]
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id")
    cells = settled(marked.groupBy("digest", *cell).agg(F.count("*").alias("n"), F.min(order).alias("first")))
    first = cells.groupBy("digest").agg(F.min(F.struct("first", *cell)).alias("c")).select("c.*")
    repeated = F.col("failed").bitwiseOR(REPEATED).alias("failed")
    rest = [c for c in cell if c != "failed"]
    moved = (
        cells.select(*rest, repeated, "n")
        .unionByName(first.select(*rest, repeated, F.lit(-1).alias("n")))
        .unionByName(first.select(*rest, "failed", F.lit(1).alias("n")))
    )
    return moved.groupBy("part", "failed").agg(
        F.sum("n").alias("docs"), F.sum(F.col("n") * F.col("is_good")).alias("good"), F.sum(F.col("n") * F.col("is_toxic")).alias("toxic")
    )


def tabulate_coalitions(failures: DataFrame) -> DataFrame:
    """(part, docs, removed): all documents of a part, and what each coalition of filters removes.

    `removed` has one entry (docs, good, toxic) per coalition, whose bits are its place.
    """
    hits = F.col("failed").bitwiseAND(F.col("coalition")) != 0
    sums = [F.sum(F.when(hits, F.col(c)).otherwise(0)).alias(c) for c in ("docs", "good", "toxic")]
    each = failures.select("*", F.explode(F.sequence(F.lit(0), F.lit(COALITIONS - 1))).alias("coalition"))
    removed = each.groupBy("part", "coalition").agg(F.sum("docs").alias("all"), F.struct(*sums).alias("sums"))
    listed = F.sort_array(F.collect_list(F.struct("coalition", "sums")))["sums"]
    return removed.groupBy("part").agg(F.max("all").alias("docs"), listed.alias("removed"))


def audit_steps(failures: DataFrame) -> DataFrame:
    """Every step of every order of the filters, per part, with what it removes.

    `kept` documents are left after the step and `removed` ones go in it, among them
    `good_lost` and `toxic_lost`; `redundant` ones fail its filter but went before, and
    `unique_fails` fail no other. `shapley` is what the filter removes in all orders together.
    """
    shares = fair_shares(len(FILTERS))
    steps = []
    for number, order in enumerate(permutations(range(len(FILTERS)))):
        before = 0
        for step, k in enumerate(order, 1):
            steps.append((number, "".join(FILTERS[i] for i in order), step, before, before | 1 << k, 1 << k, shares[k]))
            before |= 1 << k
    schema = "number int, filter_order string, step int, before int, after int, alone int, shares array<long>"
    plan = F.broadcast(failures.sparkSession.createDataFrame(steps, schema))
    parts = tabulate_coalitions(failures).withColumn("number", F.explode(F.sequence(F.lit(0), F.lit(factorial(len(FILTERS)) - 1))))
    value = lambda coalition: F.col("removed")[coalition]
    here = {c: value(F.col("after"))[c] - value(F.col("before"))[c] for c in ("docs", "good", "toxic")}
    everyone = F.lit(COALITIONS - 1)
    share = F.aggregate(F.zip_with("shares", "removed", lambda w, r: w * r["docs"]), F.lit(0).cast("long"), lambda a, b: a + b)
    return parts.join(plan, "number").select(
        "part", "filter_order", "step",
        (F.col("docs") - value(F.col("after"))["docs"]).alias("kept"),
        here["docs"].alias("removed"),
        (value(F.col("alone"))["docs"] - here["docs"]).alias("redundant"),
        (value(everyone)["docs"] - value(everyone - F.col("alone"))["docs"]).alias("unique_fails"),
        here["good"].alias("good_lost"),
        here["toxic"].alias("toxic_lost"),
        share.alias("shapley"),
    )
