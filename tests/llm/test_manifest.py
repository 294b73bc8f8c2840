"""The dataset manifest against trees that are built node by node."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from topicflow.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, tree int, at int, n int"


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def plain_tree(digests):
    """The root and, per leaf, the digests beside its path, from the leaf up."""
    paths, nodes = [[] for _ in digests], [(d, [i]) for i, d in enumerate(digests)]
    while len(nodes) > 1:
        above = []
        for k in range(0, len(nodes), 8):
            run = nodes[k : k + 8]
            for place, (_, below) in enumerate(run):
                for i in below:
                    paths[i].append(([d for d, _ in run[:place]], [d for d, _ in run[place + 1 :]]))
            above.append((h(*(d for d, _ in run)), [i for _, below in run for i in below]))
        nodes = above
    return nodes[0][0], paths


def plain_manifest(rows):
    """doc_id -> (leaf, subroot, root, digest of the proof, steps)."""
    langs = sorted({r[2] for r in rows}, key=lambda v: (v is not None, (v or "").encode()))
    parts = {lang: sorted((r for r in rows if r[2] == lang), key=lambda r: r[0]) for lang in langs}
    trees = {lang: plain_tree([leaf(r) for r in part]) for lang, part in parts.items()}
    root, upper = plain_tree([trees[lang][0] for lang in langs])
    found = {}
    for lang, up in zip(langs, upper):
        for r, path in zip(parts[lang], trees[lang][1]):
            steps = path + up
            found[r[0]] = (leaf(r), trees[lang][0], root, h(*(d for before, after in steps for d in before + after)), steps)
    return found


def made_up_rows(sizes):
    rows, i = [], 0
    for lang, size in sizes.items():
        for _ in range(size):
            i += 7
            rows.append((i * 31 % 10_007, None if i % 3 else "src", lang, None if i % 4 else i, (None, "", "Ab é\n", "x" * 999)[i % 4], 1, 2, 3))
    return rows


@pytest.mark.parametrize("sizes", [{"en": 600, None: 65, "": 8, "é": 9, "z": 1}, {"en": 1}, {f"l{i:02}": 1 + i % 3 for i in range(20)}], ids=str)
def test_manifest_and_proofs_equal_plain_trees(spark, sizes):
    rows = made_up_rows(sizes)
    expected = plain_manifest(rows)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    changed = docs.withColumn("text", F.when(F.col("doc_id") % 2 == 0, F.lower("text")).otherwise(F.col("text")))
    found = manifest.verify(manifest.build(docs), changed).collect()
    assert len(found) == len(rows)
    given = {r[0]: leaf((*r[:4], r[4] if r[0] % 2 or r[4] is None else r[4].lower())) for r in rows}
    for r in found:
        stored, subroot, root, proof, steps = expected[r.doc_id]
        folded = given[r.doc_id]
        for before, after in steps:
            folded = h(*before, folded, *after)
        assert tuple(r) == (r.doc_id, stored, subroot, root, proof, folded, folded == root)
    assert all(r.verified for r in found if r.doc_id % 2)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, "s", "en", 1, "a"), (1, "s", "en", 1, "a"), (None, "s", "en", 1, "b"), (2, None, None, None, None)], SCHEMA[: SCHEMA.index(", tree")])
    built = manifest.build(docs)
    assert built.leaves.count() == 4
    new = spark.createDataFrame([(3, "s", "en", 1, "a")], docs.schema)
    checked = {(r.doc_id, r.verified) for r in manifest.verify(built, docs.union(new)).collect()}
    assert checked == {(1, False), (None, False), (2, True), (3, False)}
    assert manifest.verify(manifest.build(docs.limit(0)), docs).where("verified").count() == 0
