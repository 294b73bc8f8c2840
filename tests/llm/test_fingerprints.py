"""Fingerprints against a plain count of votes, and the table search against all pairs."""

import random

from pyspark.sql import functions as F
from pyspark.sql import types as T

from topicflow.llm import fingerprints


def signed(bits):
    return bits - (1 << 64) if bits >> 63 else bits


def flip(high, low, bits):
    both = (high & (1 << 64) - 1) << 64 | low & (1 << 64) - 1
    for b in bits:
        both ^= 1 << b
    return signed(both >> 64), signed(both & (1 << 64) - 1)


def made_up_prints():
    """Random fingerprints, and some groups of near ones."""
    rng = random.Random(5)
    found = [(signed(rng.getrandbits(64)), signed(rng.getrandbits(64))) for _ in range(60)] + [(0, 0), (-1, -1)]
    for start in found[:12]:
        found += [flip(*start, rng.sample(range(128), rng.randint(1, 9))) for _ in range(12)]
    return sorted(set(found))


def test_search_finds_all_near_fingerprints_once(spark):
    prints = made_up_prints()
    table = spark.createDataFrame([((h, l),) for h, l in prints], T.StructType().add("fingerprint", fingerprints.PRINT_TYPE)).repartition(3)
    found = [(tuple(r.asked), tuple(r.found), r.bits) for r in fingerprints.find_near(table, table).collect()]
    far = lambda a, b: sum(((x ^ y) & (1 << 64) - 1).bit_count() for x, y in zip(a, b))
    expected = {(a, b, far(a, b)) for a in prints for b in prints if far(a, b) <= 6}
    assert len(found) == len(set(found)) and set(found) == expected
    assert len(expected) > len(prints) + 50


def test_equal_texts_count_each_other(spark):
    texts = ["a b c d e"] * 4 + ["", None, " \n", "one", "ONE", "quite another text"]
    docs = spark.createDataFrame([(i, t, 9, 9) for i, t in enumerate(texts)], "doc_id long, text string, bits int, n_rows int")
    rows = docs.select("doc_id", fingerprints.fingerprint_of("text").alias("fingerprint"))
    near = fingerprints.count_near(rows, F.lit(True))
    counts = {r.doc_id: r.n_near for r in rows.join(near, "fingerprint").collect()}
    assert [counts[i] for i in range(len(texts))] == [4, 4, 4, 4, 3, 3, 3, 2, 2, 1]
    assert fingerprints.count_near(rows.limit(0), F.lit(True)).collect() == []


def test_likeness_follows_the_shared_part(spark):
    rng = random.Random(1)
    words = [f"w{rng.randrange(10**6)}" for _ in range(60_000)]
    texts = [" ".join(words[:2000]), " ".join(words[:1000] + words[3000:4000]), " ".join(words[5000:7000]), " ".join(words), " ".join(words[:54_000])]
    printed = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string").select("i", fingerprints.fingerprint_of("text").alias("p"))
    a, b = printed.alias("a"), printed.alias("b")
    like = {(r.x, r.y): r.v for r in a.join(b, F.col("a.i") <= F.col("b.i")).select(
        F.col("a.i").alias("x"), F.col("b.i").alias("y"), fingerprints.likeness(F.col("a.p"), F.col("b.p")).alias("v")).collect()}
    assert like[0, 0] == 1 and 0.3 < like[0, 1] < 0.7 and like[0, 2] < 0.25 and like[3, 4] > 0.75
    assert {len(r.h) for r in printed.select(fingerprints.as_hex(F.col("p")).alias("h")).collect()} == {32}
