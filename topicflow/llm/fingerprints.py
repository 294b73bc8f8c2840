"""Fingerprints of whole texts, how alike they are, and a search for near ones.

Every pair of neighbouring words is hashed to 128 bits, and each bit of the fingerprint
takes the side on which most of the pairs' weight lies. The share of bits in which two
fingerprints differ tells the angle between the texts' weighted pairs.

Near fingerprints are found in tables: two that differ in at most 6 bits agree in at
least two of their eight blocks of 16 bits. So there is a table for each two blocks, which
come first in its keys, and equal keys are compared over all bits.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh64_intdigest

BITS = 128
BLOCK_BITS = 16
#: The largest distance at which two blocks are sure to agree.
MAX_BITS = BITS // BLOCK_BITS - 2
#: Tasks over which the rows of one key are dealt.
SPLITS = 8
PRINT_TYPE = T.StructType().add("high", "long").add("low", "long")


def _mixed(values: np.ndarray, seed: int) -> np.ndarray:
    """Spread every bit of the values over all bits."""
    values = (values ^ np.uint64(seed)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(29))


def fingerprint(text: str | None) -> tuple[int, int]:
    """Both halves of a text's fingerprint, as signed 64-bit numbers.

    Words are separated by ASCII white space, and A-Z count as lower case. A pair of words
    that occurs n times weighs as much as n has binary digits, so repetition counts, but
    not in full. A single word stands for itself; a text without words gives zeros.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0, 0
    hashes = np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words))
    pairs = hashes[:-1] * np.uint64(3) + hashes[1:] if len(words) > 1 else hashes
    terms, times = np.unique(pairs, return_counts=True)
    weights = np.frexp(times)[1].astype(np.float32)
    votes = np.zeros(BITS, np.int64)
    for at in range(0, len(terms), 1 << 16):
        some = np.stack([_mixed(terms[at : at + (1 << 16)], seed) for seed in (1, 2)], axis=1)
        bits = np.unpackbits(some.view(np.uint8), axis=1, bitorder="little")
        votes += (weights[at : at + (1 << 16)] @ bits.astype(np.float32)).astype(np.int64)
    high, low = np.packbits(2 * votes > int(weights.sum(dtype=np.int64)), bitorder="little").view("<i8")
    return int(high), int(low)


@F.arrow_udf(PRINT_TYPE)
def fingerprint_of(texts: pa.Array) -> pa.Array:
    """The fingerprint of each text; NULL counts as an empty text."""
    found = np.array([fingerprint(t.as_py()) for t in texts], np.int64).reshape(-1, 2)
    return pa.StructArray.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], ["high", "low"])


def as_hex(printed: Column) -> Column:
    """A fingerprint as 32 lower-case hexadecimal digits."""
    return F.lower(F.concat(*(F.lpad(F.hex(printed[half]), 16, "0") for half in ("high", "low"))))


def distance(a: Column, b: Column) -> Column:
    """The number of bits in which two fingerprints differ."""
    return F.bit_count(a["high"].bitwiseXOR(b["high"])) + F.bit_count(a["low"].bitwiseXOR(b["low"]))


def likeness(a: Column, b: Column) -> Column:
    """The cosine that two fingerprints suggest for their texts: 1 if equal, near 0 if unrelated."""
    return F.greatest(F.lit(0.0), F.cos(distance(a, b) * F.lit(np.pi / BITS)))


def _blocks(printed: Column) -> list[Column]:
    return [
        F.shiftrightunsigned(printed[half], shift).bitwiseAND((1 << BLOCK_BITS) - 1)
        for half in ("high", "low")
        for shift in range(0, 64, BLOCK_BITS)
    ]


def _keys(printed: Column) -> Column:
    """The keys of a fingerprint in all tables: which two blocks, then their values."""
    tables = combinations(enumerate(_blocks(printed)), 2)
    return F.array(*(
        F.lit((1 << i | 1 << j) << 2 * BLOCK_BITS) + F.shiftleft(a, BLOCK_BITS) + b for (i, a), (j, b) in tables
    ))


def _first_table(a: Column, b: Column) -> Column:
    """Which two blocks are the first that two fingerprints agree in, as in a key."""
    both = F.struct(a["high"].bitwiseXOR(b["high"]).alias("high"), a["low"].bitwiseXOR(b["low"]).alias("low"))
    agree = sum((F.when(block == 0, 1 << k).otherwise(0) for k, block in enumerate(_blocks(both))), F.lit(0))
    rest = agree.bitwiseAND(agree - 1)
    return agree.bitwiseAND(-agree) + rest.bitwiseAND(-rest)


def find_near(asked: DataFrame, prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """(asked, found, bits, ...): each asked fingerprint with all of `prints` at most `max_bits` away.

    Both tables hold distinct values in a column `fingerprint`, so copies of a text enter
    as one; a fingerprint finds itself if `prints` holds it. Other columns of `prints`
    follow. A pair that meets in several tables is taken from the first. The rows of one
    key are dealt over several tasks, as the near copies of one text agree in most blocks.
    """
    if max_bits > MAX_BITS:
        raise ValueError(f"fingerprints more than {MAX_BITS} bits apart need not meet in any table")
    rows = prints.select(
        F.col("fingerprint").alias("found"), *(c for c in prints.columns if c != "fingerprint"),
        F.explode(_keys(F.col("fingerprint"))).alias("_key"), F.pmod(F.hash("fingerprint"), F.lit(SPLITS)).alias("_part"),
    )
    asking = asked.select(F.col("fingerprint").alias("asked"), F.explode(_keys(F.col("fingerprint"))).alias("_key")).select(
        "*", F.explode(F.sequence(F.lit(0), F.lit(SPLITS - 1))).alias("_part")
    )
    bits = distance(F.col("asked"), F.col("found"))
    table = F.shiftright("_key", 2 * BLOCK_BITS)
    met = asking.join(rows, ["_key", "_part"]).where((bits <= max_bits) & (table == _first_table(F.col("asked"), F.col("found"))))
    return met.select("asked", "found", bits.alias("bits"), *(c for c in prints.columns if c != "fingerprint"))


def count_near(rows: DataFrame, asks: Column, max_bits: int = MAX_BITS) -> DataFrame:
    """(fingerprint, n_near) for the fingerprints of those rows for which `asks` holds.

    `n_near` is the number of all rows at most `max_bits` away, the row itself included.
    """
    prints = rows.groupBy("fingerprint").agg(F.count("*").alias("n_rows"), F.max(asks).alias("asks"))
    near = find_near(prints.where("asks"), prints.select("fingerprint", "n_rows"), max_bits)
    return near.groupBy(F.col("asked").alias("fingerprint")).agg(F.sum("n_rows").alias("n_near"))
