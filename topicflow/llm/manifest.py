"""A dataset manifest: one root digest for a table, and a proof for each of its rows.

The rows of each language, ordered by id, are the leaves of a tree in which every eight
neighbours have one parent, whose digest covers theirs. The languages' own roots are the
leaves of one more tree. A row's proof holds the digests beside its path to the root, so
anyone who knows the root can check the row without the rest of the table.

Proofs are built by pointer jumping: each inner node starts with the segment up to its
parent and repeatedly takes over the segment of the node where its own one ends. That
doubles the distance each time. Leaves share the segments of their parent.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicflow.llm.storage import lookup, settled

#: Neighbours under one parent are 2 to the power of this.
SHIFT = 3
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
#: No join key of the proofs holds more than one in so many of all rows.
SPLITS = 64


def digest(*values: Column) -> Column:
    """The SHA-256 of the values, each marked by its length in bytes; `-` stands for NULL."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def numbered(rows: DataFrame, *order: str) -> DataFrame:
    """The rows with `at`: 0, 1, 2 ... in the given order.

    Ranges of rows are sorted in tasks of their own. The driver sees one number per range.
    """
    ranked = settled(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_row", F.monotonically_increasing_id()))
    piece = F.shiftright("_row", 33)
    starts, before = [], 0
    for r in ranked.groupBy(piece.alias("piece")).count().orderBy("piece").collect():
        starts.append((r["piece"], before - (r["piece"] << 33)))
        before += r["count"]
    moves = F.broadcast(rows.sparkSession.createDataFrame(starts, "_piece long, _move long"))
    return ranked.join(moves, piece == F.col("_piece")).withColumn("at", F.col("_row") + F.col("_move")).drop("_row", "_piece", "_move")


def _height() -> Column:
    """How many levels of parents a tree of `n` leaves has; a lone leaf counts as its own parent."""
    return sum(((F.col("n") > (1 << SHIFT * k)).cast("int") for k in range(1, 21)), F.lit(1))


def _step(members: Column, place: Column) -> Column:
    """The digests to the left and to the right of one member."""
    return F.struct(
        F.array_join(F.slice(members, F.lit(1), place), "").alias("before"),
        F.array_join(F.slice(members, place + 2, F.lit(1 << SHIFT)), "").alias("after"),
    )


def _jump(nodes: DataFrame, total: int) -> DataFrame:
    """Each node takes over the segment of the node where its own ends.

    Many nodes end at the few near the top, so those are copied in proportion to the share
    of leaves below them, and each copy serves a part of the nodes.
    """
    copies = "cast(ceil({} * least(shiftleft(1L, {} * ({})), n) / {}) as int)"
    level = "level + up"
    is_open = F.col("level") + F.col("up") < F.col("height")
    asking = nodes.where(is_open).select(
        "*", F.expr(level).alias("end_level"), F.expr(f"shiftright(at, {SHIFT} * up)").alias("end_at"),
        F.expr(f"cast(pmod(at, {copies.format(SPLITS, SHIFT, level, total)}) as int)").alias("copy"),
    )
    ends = nodes.where("level > 1").select(
        F.col("tree").alias("of_tree"), F.col("level").alias("of_level"), F.col("at").alias("of_at"), F.col("up").alias("more"),
        F.col("steps").alias("next_steps"), F.explode(F.expr(f"sequence(0, {copies.format(SPLITS, SHIFT, 'level', total)} - 1)")).alias("of_copy"),
    )
    meet = (
        (F.col("tree") == F.col("of_tree")) & (F.col("end_level") == F.col("of_level"))
        & (F.col("end_at") == F.col("of_at")) & (F.col("copy") == F.col("of_copy"))
    )
    moved = asking.join(ends, meet).select(
        "tree", "n", "height", "level", "at", (F.col("up") + F.col("more")).alias("up"), F.concat("steps", "next_steps").alias("steps")
    )
    return nodes.where(~is_open).unionByName(moved)


def grow(leaves: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Trees over leaves (tree, n, at, digest), `at` counting from 0 to n - 1 in each tree.

    Gives (tree, top), the digest of each tree, and (tree, at, members, steps): every eight
    neighbouring leaves with the digests beside the path from their parent to the top.
    """
    most, total = leaves.agg(F.max("n"), F.count("*")).first()
    nodes, level, found, groups = leaves.withColumn("height", _height()), 0, [], None
    height = next(k for k in range(1, 22) if (most or 0) <= 1 << SHIFT * k)
    while level < height:
        level += 1
        members = F.sort_array(F.collect_list(F.struct("at", "digest")))["digest"]
        above = settled(
            nodes.where(F.col("height") >= level)
            .groupBy("tree", "n", "height", F.shiftright("at", SHIFT).alias("at")).agg(members.alias("members"))
            .withColumn("digest", F.when(F.col("n") == 1, F.col("members")[0]).otherwise(F.sha2(F.array_join("members", ""), 256)))
        )
        if level == 1:
            groups = above.select("tree", "at", "members")
        else:
            place = above.select("tree", "n", "height", "at", "members", F.posexplode("members").alias("place", "member"))
            found.append(place.select(
                "tree", "n", "height", F.lit(level - 1).alias("level"), (F.shiftleft("at", SHIFT) + F.col("place")).alias("at"),
                F.lit(1).alias("up"), F.array(_step(F.col("members"), F.col("place"))).alias("steps"),
            ))
        nodes = above.drop("members")
        found.append(nodes.where(F.col("height") == level).select("tree", "n", "height", F.lit(level).alias("level"), "at", "digest"))
    tops = [f for f in found if "digest" in f.columns]
    top = tops[0]
    for more in tops[1:]:
        top = top.unionByName(more)
    no_steps = F.array().cast("array<struct<before: string, after: string>>").alias("steps")
    linked = top.select("tree", "n", "height", "level", "at", F.lit(0).alias("up"), no_steps)
    for segments in (f for f in found if "steps" in f.columns):
        linked = linked.unionByName(segments)
    reached = 1
    while reached < height - 1:
        linked = settled(_jump(linked, total))
        reached *= 2
    paths = groups.join(linked.where("level = 1").select("tree", "at", "steps"), ["tree", "at"])
    return top.select("tree", F.col("digest").alias("top")), paths


@dataclass(frozen=True)
class Manifest:
    """`leaves`: one row per document with its place in its language's tree; `paths`: the digests
    beside the way up, shared by eight leaves; `trees`: each language's own root, the root of the
    whole table and the steps between them."""

    leaves: DataFrame
    paths: DataFrame
    trees: DataFrame


def build(docs: DataFrame) -> Manifest:
    """The manifest of a table of documents.

    Leaves are ordered by id, then by digest, so repeated rows are leaves of their own. NULL
    is a language like any other and comes first, as do rows without an id. An empty table
    has no root. Columns other than the five of a document don't count.
    """
    hashed = settled(docs.select("doc_id", "lang", digest(*(F.col(c) for c in FIELDS)).alias("leaf")))
    ordered = settled(numbered(hashed, "lang", "doc_id", "leaf"))
    sizes = ordered.groupBy("lang").agg(F.min("at").alias("tree"), F.count("*").alias("n"))
    known = lookup(sizes.withColumnRenamed("lang", "of_lang"))
    leaves = settled(ordered.join(known, ordered["lang"].eqNullSafe(known["of_lang"])).select(
        "tree", "n", (F.col("at") - F.col("tree")).alias("at"), "doc_id", "leaf"
    ))
    tops, paths = grow(leaves.select("tree", "n", "at", F.col("leaf").alias("digest")))
    subroots = settled(numbered(tops, "tree"))
    n_trees = subroots.count()
    upper = subroots.select(F.lit(0).cast("long").alias("tree"), F.lit(n_trees).cast("long").alias("n"), "at", F.col("top").alias("digest"))
    root, upper_paths = grow(upper)
    above = subroots.withColumn("n", F.lit(n_trees)).join(
        upper_paths.select(F.col("at").alias("group"), "members", F.col("steps").alias("rest")), F.shiftright("at", SHIFT) == F.col("group")
    )
    whole = root.first()
    trees = above.select(
        "tree", F.col("top").alias("subroot"), F.lit(whole and whole["top"]).alias("root"), _with_own_step("rest").alias("steps_to_root")
    )
    return Manifest(leaves, paths, trees)


def _with_own_step(rest: str) -> Column:
    """All steps of a leaf at `at` among `n`: the one past its neighbours, then those in `rest`."""
    place = F.col("at").bitwiseAND((1 << SHIFT) - 1).cast("int")
    return F.when(F.col("n") == 1, F.col(rest)).otherwise(F.concat(F.array(_step(F.col("members"), place)), F.col(rest)))


def verify(manifest: Manifest, docs: DataFrame) -> DataFrame:
    """Check documents against a manifest by folding their digests up to the root.

    Per document: its stored `leaf`, the `subroot` of its language and the `root`, the digest
    `proof_sha256` of all digests beside its path, the root that the document as given leads
    to, and whether that is the stored one. A document is matched by its id; where the
    manifest lacks the id or has it more than once, nothing is stored and `verified` is false.
    """
    stored = manifest.leaves.where(F.col("doc_id").isNotNull()).groupBy(F.col("doc_id").alias("of_id")).agg(
        F.count("*").alias("times"), F.min(F.struct("tree", "n", "at", "leaf")).alias("s")
    ).where("times = 1").select("of_id", "s.*")
    given = docs.select("doc_id", digest(*(F.col(c) for c in FIELDS)).alias("given"))
    placed = given.join(stored, given["doc_id"] == stored["of_id"], "left").drop("of_id")
    paths = manifest.paths.select(F.col("tree").alias("of_tree"), F.col("at").alias("group"), "members", "steps")
    trees = lookup(manifest.trees.withColumnRenamed("tree", "top_tree"))
    joined = placed.join(
        paths, (placed["tree"] == F.col("of_tree")) & (F.shiftright(placed["at"], SHIFT) == F.col("group")), "left"
    ).join(trees, F.col("tree") == F.col("top_tree"), "left")
    steps = joined.select("doc_id", "given", "leaf", "subroot", "root", F.concat(_with_own_step("steps"), "steps_to_root").alias("steps"))
    folded = F.aggregate("steps", F.col("given"), lambda h, s: F.sha2(F.concat(s["before"], h, s["after"]), 256))
    beside = F.array_join(F.transform("steps", lambda s: F.concat(s["before"], s["after"])), "")
    return steps.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(beside, 256).alias("proof_sha256"), folded.alias("folded_root")
    ).withColumn("verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)))
