"""Near-duplicate vectors by products of quantised tiles.

Vectors of one label are dealt into tiles and every two tiles meet in one task.
There, 8-bit forms are multiplied first. Each vector's exact quantisation error
bounds how far such a product can be from the true cosine, so only pairs whose
bounds lie on both sides of the threshold are multiplied again in full precision.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicflow.llm.components import components
from topicflow.llm.storage import lookup, settled

#: Vectors in a tile, and in the blocks that are multiplied at once.
TILE = 8192
BLOCK = 1024


def quantise(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Whole numbers from -127 to 127, the step of each row, and the length of its error."""
    step = np.abs(unit).max(axis=1) / 127
    whole = np.rint(unit / step[:, None]).astype(np.int8)
    return whole, step, np.linalg.norm(unit - whole * step[:, None], axis=1)


def close_pairs(a: np.ndarray, b: np.ndarray, qa: tuple, qb: tuple, threshold: float) -> np.ndarray:
    """Matrix that is true where rows of `a` and `b` (of length 1) have the least cosine or more."""
    (wa, sa, ea), (wb, sb, eb) = qa, qb
    # Sums of products of 8-bit numbers stay exact in single precision up to 1040 dimensions.
    kind = np.float32 if a.shape[1] <= 1040 else np.float64
    near = (wa.astype(kind) @ wb.astype(kind).T).astype(np.float64) * (sa[:, None] * sb[None, :])
    doubt = ea[:, None] + eb[None, :] + ea[:, None] * eb[None, :] + 1e-9
    close = near - doubt >= threshold
    i, j = np.nonzero(~close & (near + doubt >= threshold))
    for at in range(0, len(i), 1 << 16):
        x, y = i[at : at + (1 << 16)], j[at : at + (1 << 16)]
        close[x, y] = np.einsum("ij,ij->i", a[x], b[y]) >= threshold
    return close


def _trees(close: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and column pairs that connect what the matrix connects, without circles."""
    rows, columns = [], []
    new_rows, new_columns = close.any(axis=1), close.any(axis=0)
    while new_rows.any():
        front = np.array([new_rows.argmax()])
        new_rows[front] = False
        while len(front):
            reached = np.flatnonzero(new_columns & close[front].any(axis=0))
            rows.append(front[close[np.ix_(front, reached)].argmax(axis=0)])
            columns.append(reached)
            new_columns[reached] = False
            front = np.flatnonzero(new_rows & close[:, reached].any(axis=1))
            rows.append(front)
            columns.append(reached[close[np.ix_(front, reached)].argmax(axis=1)] if len(front) else front)
            new_rows[front] = False
    return (np.concatenate(rows), np.concatenate(columns)) if rows else (np.array([], int), np.array([], int))


def near_duplicates(
    vectors: DataFrame,
    threshold: float = 0.93,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
) -> DataFrame:
    """(id, n_links, component_id) for every row.

    Two rows link if their labels are equal and not NULL and the cosine of their
    vectors is `threshold` or more. Vectors that are NULL, empty, zero or hold a NULL
    or non-finite component link with nothing; nor do vectors of different lengths, or
    rows without an id, whose component is NULL.
    The component is the smallest id that can be reached. Equal vectors are gathered
    first and count as often as they occur. Tasks return a count and at most one
    tree of links per block, never all pairs.
    """
    rows = vectors.select(
        F.col(id_column).alias("id"), F.col(label_column).alias("label"), F.col(vector_column).cast("array<double>").alias("v")
    )
    fit = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("v", lambda x: x != 0)
    usable = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("v").isNotNull() & fit)
    groups = settled(usable.groupBy("label", "v").agg(F.min("id").alias("node"), F.count("*").alias("copies")))
    sizes = groups.groupBy("label", F.size("v").alias("width")).agg(F.ceil(F.count("*") / TILE).cast("int").alias("tiles"))
    sizes = lookup(sizes)
    same = (groups["label"] == sizes["label"]) & (F.size(groups["v"]) == sizes["width"])
    tiled = groups.join(sizes, same).select(
        groups["label"], "width", "node", "copies", "v", "tiles", F.pmod(F.xxhash64("node"), "tiles").cast("int").alias("tile")
    )
    met = tiled.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))).select(
        "label", "width", "node", "copies", "v", "tile", F.least("tile", "other").alias("one"), F.greatest("tile", "other").alias("two")
    )

    def compare(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        one, two = key[2].as_py(), key[3].as_py()
        tile = table.column("tile").to_numpy()
        nodes, copies = table.column("node").to_numpy(), table.column("copies").to_numpy()
        v = table.column("v").combine_chunks().flatten().to_numpy().reshape(len(nodes), -1)
        v = v / np.abs(v).max(axis=1, keepdims=True)
        v /= np.linalg.norm(v, axis=1, keepdims=True)
        sides = [np.flatnonzero(tile == t) for t in (one, two)]
        parts = [[(p, quantise(v[p])) for p in np.array_split(s, 1 + len(s) // BLOCK) if len(p)] for s in sides]
        linked = np.zeros(len(nodes), np.int64)
        a, b = [], []
        for i, (p, qp) in enumerate(parts[0]):
            for q, qq in parts[1][i:] if one == two else parts[1]:
                close = close_pairs(v[p], v[q], qp, qq, threshold)
                if p is q or (one == two and p[0] == q[0]):
                    np.fill_diagonal(close, False)
                else:
                    linked[q] += copies[p] @ close
                linked[p] += close @ copies[q]
                x, y = _trees(close)
                a.append(p[x])
                b.append(q[y])
        a, b = (np.concatenate(x) if x else np.array([], int) for x in (a, b))
        some = np.flatnonzero(linked)
        return pa.table({
            "node": np.concatenate((nodes[some], nodes[a])),
            "links": np.concatenate((linked[some], np.zeros(len(a), np.int64))),
            "near": pa.array(np.concatenate((nodes[some], nodes[b]))),
        })

    found = settled(met.groupBy("label", "width", "one", "two").applyInArrow(compare, "node long, links long, near long"))
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    joined = components(found.where("node != near").select("node", "near"))
    named = groups.join(counts, "node", "left").join(joined, "node", "left").select(
        groups["label"], groups["v"], (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component", "node").alias("component_id")
    )
    match = rows["id"].isNotNull() & (rows["label"] == named["label"]) & (rows["v"] == named["v"])
    return rows.join(named, match, "left").select(
        rows["id"].alias(id_column), F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", rows["id"]).alias("component_id")
    )
