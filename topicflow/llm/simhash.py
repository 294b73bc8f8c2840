"""Near-duplicate texts by SimHash fingerprints and multi-index hashing.

Two fingerprints that differ in few bits differ in at most one bit inside at least
one of a few segments. So each segment is a table of its own: every fingerprint
looks up its segment's value and all values one bit away, and whatever it meets
there is compared over all 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from topicflow.llm.components import components
from topicflow.llm.storage import pick_rows, row_hash, settled

BITS = 64
#: Fingerprints that one lookup table should hold, so that it fits into a task.
TABLE_ROWS = 50_000
#: Runs of equal segments with more pairs than this are searched by spreading from one to the next.
PAIRS_AT_ONCE = 4096


def fingerprint(text: str | None, shingle: int, seed: int = 42) -> int:
    """Each bit is 1 if more than half of the shingles' XXH64 hashes have it set.

    Words are separated by ASCII white space and lower-cased in A-Z. Shorter texts
    count as one shingle, texts without a word have fingerprint 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    n = max(1, len(words) - shingle + 1)
    starts = np.concatenate(([0], ends[: n - 1] + 1))
    ends = ends[-n:]
    ones = np.zeros(BITS, np.int64)
    for at in range(0, n, 1 << 16):
        parts = [joined[s:e] for s, e in zip(starts[at : at + (1 << 16)].tolist(), ends[at : at + (1 << 16)].tolist())]
        hashes = np.fromiter(map(xxh64_intdigest, parts, repeat(seed)), np.uint64, len(parts))
        bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 4, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, fingerprint) per row, the fingerprint as a signed 64-bit integer."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), shingle) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], [id_column, "fingerprint"])

    rows = docs.select(id_column, text_column)
    return rows.mapInArrow(compute, rows.select(id_column).schema.add("fingerprint", "long"))


def _spread(prints: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that connect whatever is connected, found by spreading from one to the next.

    Each fingerprint is compared only with those not reached yet, so a dense group
    costs little more than its size.
    """
    links: list[tuple[int, int]] = []
    left = np.arange(len(prints))
    while len(left):
        waiting, left = [int(left[0])], left[1:]
        while waiting and len(left):
            at = waiting.pop()
            near = np.bitwise_count(prints[left] ^ prints[at]) <= max_bits
            reached = left[near].tolist()
            links += [(at, r) for r in reached]
            waiting += reached
            left = left[~near]
    return links


def _root(parent: dict[int, int], x: int) -> int:
    while (up := parent.setdefault(x, x)) != x:
        parent[x] = x = parent[up]
    return x


def _table_links(prints: np.ndarray, home: np.ndarray, shift: int, low_bits: int, max_bits: int) -> list[tuple[int, int]]:
    """Links between rows at home in this table and all rows, without those that close a circle."""
    segment = (prints >> np.uint64(shift)) & np.uint64((1 << low_bits) - 1)
    owners = np.flatnonzero(home)
    owners = owners[np.argsort(segment[owners], kind="stable")]
    values, first, size = np.unique(segment[owners], return_index=True, return_counts=True)
    parent: dict[int, int] = {}
    links: list[tuple[int, int]] = []

    def add(pairs: Iterator[tuple[int, int]]) -> None:
        for a, b in pairs:
            ra, rb = _root(parent, a), _root(parent, b)
            if ra != rb:
                parent[ra] = rb
                links.append((a, b))

    def look_up(rows: np.ndarray, wanted: np.ndarray) -> None:
        order = np.argsort(wanted, kind="stable")
        rows, wanted = rows[order], wanted[order]
        asked, start, count = np.unique(wanted, return_index=True, return_counts=True)
        at = np.searchsorted(values, asked)
        hit = at < len(values)
        hit[hit] = values[at[hit]] == asked[hit]
        at, start, count = at[hit], start[hit], count[hit]
        pairs = count * size[at]
        for k in np.flatnonzero(pairs > PAIRS_AT_ONCE):
            group = np.union1d(rows[start[k] : start[k] + count[k]], owners[first[at[k]] : first[at[k]] + size[at[k]]])
            add((int(group[a]), int(group[b])) for a, b in _spread(prints[group], max_bits))
        few = np.flatnonzero(pairs <= PAIRS_AT_ONCE)
        for part in np.array_split(few, 1 + int(pairs[few].sum()) // (1 << 22)):
            n = pairs[part]
            within = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            of = np.repeat(part, n)
            a = rows[start[of] + within // size[at[of]]]
            b = owners[first[at[of]] + within % size[at[of]]]
            near = (a != b) & (np.bitwise_count(prints[a] ^ prints[b]) <= max_bits)
            add(zip(a[near].tolist(), b[near].tolist()))

    look_up(np.arange(len(prints)), segment)
    for bit in range(low_bits):
        flip = np.uint64(1 << bit)
        # A pair that differs in this bit is found from its row that has it unset.
        asking = owners[(segment[owners] & flip) == 0]
        look_up(asking, segment[asking] | flip)
    return links


def near_links(prints: DataFrame, max_bits: int = 4) -> DataFrame:
    """(a, b) nodes that connect all fingerprints within `max_bits` of each other.

    `prints` holds distinct rows (node, fingerprint). Tables are cut by the leading
    bits of a segment so that each fits into a task however many rows there are; a
    row also visits the tables whose leading bits are one away. Links that would
    only close a circle are left out, so the output stays within the input's order.
    """
    n = prints.count()
    segments = max_bits // 2 + 1
    edges = [BITS * k // segments for k in range(segments + 1)]
    width = min(b - a for a, b in zip(edges, edges[1:]))
    lead = next((t for t in range(width) if n * (t + 1) <= TABLE_ROWS << t), width - 1)

    def tables(value: Column) -> Column:
        found = []
        for k, top in enumerate(edges[1:]):
            own = F.shiftrightunsigned(value, top - lead).bitwiseAND((1 << lead) - 1) if lead else F.lit(0).cast("long")
            for flip in [0, *(1 << b for b in range(lead))]:
                found.append(F.struct(F.lit(k).alias("segment"), own.bitwiseXOR(flip).alias("lead"), F.lit(flip == 0).alias("home")))
        return F.array(*found)

    def search(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        k = key[0].as_py()
        nodes = table.column("node").to_numpy()
        values = table.column("fingerprint").to_numpy().view(np.uint64)
        home = table.column("home").to_numpy()
        links = _table_links(values, home, edges[k], edges[k + 1] - edges[k] - lead, max_bits)
        pairs = np.array(links, np.int64).reshape(-1, 2)
        return pa.table({"a": nodes[pairs[:, 0]], "b": nodes[pairs[:, 1]]})

    placed = prints.select("node", "fingerprint", F.explode(tables(F.col("fingerprint"))).alias("t")).select(
        "node", "fingerprint", "t.*"
    )
    return placed.groupBy("segment", "lead").applyInArrow(search, "a long, b long")


def near_duplicates(
    docs: DataFrame, shingle: int = 4, max_bits: int = 4, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """(id, fingerprint, component_id) for every row.

    The component is the smallest id that can be reached over fingerprints at most
    `max_bits` apart. Rows with equal fingerprints are gathered first, so thousands
    of copies enter the search as one. Texts without words all have fingerprint 0 and
    link like any others. A row without an id keeps its NULL and belongs to the
    component of its fingerprint.
    """
    rows = settled(fingerprints(docs, shingle, id_column, text_column))
    groups = settled(rows.groupBy("fingerprint").agg(F.min(id_column).alias("node")))
    joined = components(near_links(groups.where(F.col("node").isNotNull()), max_bits))
    named = groups.join(joined, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return rows.join(named, "fingerprint").select(id_column, "fingerprint", "component_id")


def keep_one(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """The document with the smallest id of each group of near copies, all columns kept.

    Exactly one row of each group stays, also if rows share an id or have none. A row
    without an id stays only if no row of its group has one.
    """
    keyed = docs.select(F.struct("doc_id", row_hash(docs).alias("row")).alias("key"), "text")
    rows = settled(fingerprints(keyed, shingle, "key").groupBy("key", "fingerprint").agg(F.count("*").alias("n_rows")))
    groups = settled(rows.select("fingerprint", F.col("fingerprint").alias("node")).distinct())
    joined = components(near_links(groups, max_bits))
    named = rows.join(joined, rows["fingerprint"] == joined["node"], "left")
    order = F.struct(F.col("key.doc_id").isNull().alias("no_id"), "key.doc_id", "key.row", "n_rows")
    first = named.groupBy(F.coalesce("component", "fingerprint").alias("group")).agg(F.min(order).alias("first"))
    return pick_rows(docs, first.select("first.doc_id", "first.row", "first.n_rows", F.lit(1).alias("copies")))
