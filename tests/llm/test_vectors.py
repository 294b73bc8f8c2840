"""Near-duplicate vectors and connected components against brute force."""

import random

import numpy as np

from topicflow.llm import vectors
from topicflow.llm.components import components


def _smallest_reachable(n, pairs):
    label = list(range(n))
    while True:
        before = list(label)
        for a, b in pairs:
            label[a] = label[b] = min(label[a], label[b])
        if label == before:
            return label


def test_components_of_chains_stars_and_odd_links(spark):
    rng = random.Random(4)
    pairs = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(200, 200)]
    pairs += [(rng.randrange(300, 500), rng.randrange(300, 500)) for _ in range(90)]
    rng.shuffle(pairs)
    want = _smallest_reachable(500, pairs)
    nodes = {x for a, b in pairs if a != b for x in (a, b)}
    found = components(spark.createDataFrame([*pairs, pairs[0], (None, 3)], "x long, y long")).collect()
    assert {r.node: r.component for r in found} == {i: want[i] for i in nodes}
    assert len(found) == len(nodes)


def test_vectors_equal_brute_force(spark, monkeypatch):
    """Tight groups, pairs around the threshold, copies, and vectors that link with nothing."""
    monkeypatch.setattr(vectors, "TILE", 60)
    monkeypatch.setattr(vectors, "BLOCK", 16)
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(12, 16))
    rows = [(centres[i % 12] + rng.normal(size=16) * (0.15, 0.3)[i % 2]).astype(np.float32).tolist() for i in range(300)]
    rows += [rows[0]] * 6 + [[0.0] * 16, None, [float("nan")] * 16, [None, *[1.0] * 15], [1.0] * 3, [float("inf")] * 16, []]
    labels = [(None, 0, 1, 1)[i % 4] for i in range(len(rows))]
    table = [(i, v, l, 1, 2) for i, (v, l) in enumerate(zip(rows, labels))]
    df = spark.createDataFrame(table, "vec_id long, embedding array<float>, label int, node int, copies int")
    usable = [i for i in range(306) if labels[i] is not None]
    v = np.array([rows[i] for i in usable])
    v /= np.linalg.norm(v, axis=1, keepdims=True)
    close = (v @ v.T >= 0.93) & np.equal.outer([labels[i] for i in usable], [labels[i] for i in usable])
    np.fill_diagonal(close, False)
    pairs = [(usable[a], usable[b]) for a, b in zip(*np.nonzero(close))]
    want = _smallest_reachable(len(rows), pairs)
    count = dict(zip(usable, close.sum(axis=1).tolist()))
    found = {r.vec_id: (r.n_links, r.component_id) for r in vectors.near_duplicates(df).collect()}
    assert found == {i: (count.get(i, 0), want[i]) for i in range(len(rows))}
    assert len(pairs) > 1000
    assert vectors.near_duplicates(df.limit(0)).collect() == []


def test_rows_without_an_id_link_with_nothing(spark):
    rows = [(1, [1.0, 0.0]), (2, [1.0, 0.0]), (None, [1.0, 0.0]), (None, [1.0, 0.01]), (3, [1.0, 0.01])]
    df = spark.createDataFrame([(*r, 0) for r in rows], "vec_id long, embedding array<float>, label int")
    found = sorted(map(tuple, vectors.near_duplicates(df).collect()), key=str)
    assert found == [(1, 2, 1), (2, 2, 1), (3, 2, 1), (None, 0, None), (None, 0, None)]
