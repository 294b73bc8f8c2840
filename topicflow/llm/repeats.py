"""Remove passages that an earlier document already has, by sorting suffixes.

A string of 50 bytes that starts anywhere in two documents is a common prefix of two
suffixes of the corpus. Sorting every suffix would multiply the data, so three steps
narrow it down:

1. Each string is filed under its anchor, the 16 bytes inside it with the smallest
   hash. Equal strings have equal anchors, and neighbouring strings mostly share one.
   Only hashes of anchors are shuffled, to find those that more than one document has.
2. The stretches of text around shared anchors are range-partitioned by the leading
   bytes of the suffix at the anchor, at splitters sampled from the corpus. Each
   bucket sorts all its 50-byte suffixes eight bytes at a time, going on only with
   those still equal. A splitter never separates equal anchors, so no comparison
   across a border between buckets is missed.
3. What an earlier document has is cut from each text.

Documents are dealt into chunks of a few megabytes. A chunk sends each distinct
stretch once, for its earliest document, so a passage in every document costs one
stretch a chunk.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LENGTH = 50
ANCHOR = 16
#: Bytes of text in one chunk, and in one bucket of sorted suffixes.
CHUNK_BYTES = 8 << 20
#: Bytes of text that splitters are sampled from.
SAMPLE_BYTES = 4 << 20
_PLACE_BITS = np.uint64(20)
_BLOCK = 1 << 18


def _words(data: bytes, offset: int, n: int, kind: str = "<u8") -> np.ndarray:
    """The eight bytes at each of `n` successive places; `data` must reach that far."""
    return np.ndarray((n,), kind, data, offset, (1,))


class Chunk:
    """The texts of some documents in order of doc_id, as one string of bytes."""

    def __init__(self, ids: list, texts: list[bytes | None]):
        order = sorted(range(len(ids)), key=lambda i: (ids[i] is None, ids[i] or 0, texts[i] or b""))
        self.ids = [ids[i] for i in order]
        parts = [texts[i] or b"" for i in order]
        self.bounds = np.concatenate(([0], np.cumsum([len(p) for p in parts]))).astype(np.int64)
        self.size = int(self.bounds[-1])
        self.data = b"".join([*parts, bytes(LENGTH + 8)])
        numbers = np.array([np.iinfo(np.int64).max if i is None else i for i in self.ids], np.int64)
        # Rows with one doc_id are one document.
        self.numbers, self.document = np.unique(numbers, return_inverse=True)

    def runs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Runs of successive strings with the same anchor: first string, number of
        strings, place of the anchor and its hash. No string crosses texts."""
        found = []
        span = LENGTH - ANCHOR + 1
        for at in range(0, self.size - LENGTH + 1, _BLOCK):
            n = min(_BLOCK, self.size - LENGTH + 1 - at) + span - 1
            h = _words(self.data, at, n) * np.uint64(0x9E3779B97F4A7C15)
            h ^= h >> np.uint64(29)
            h += _words(self.data, at + 8, n)
            h *= np.uint64(0xBF58476D1CE4E5B9)
            h ^= h >> np.uint64(32)
            h *= np.uint64(0x94D049BB133111EB)
            # The place in the low bits makes the leftmost of equal anchors the smallest.
            least = (h >> _PLACE_BITS << _PLACE_BITS) | np.arange(n, dtype=np.uint64)
            reach = 1
            while reach < span:
                step = min(reach, span - reach)
                least = np.minimum(least[:-step], least[step:])
                reach += step
            change = np.flatnonzero(np.concatenate(([True], least[1:] != least[:-1])))
            anchor = least[change]
            place = (anchor & np.uint64((1 << 20) - 1)).astype(np.int64) + at
            found.append((change + at, place, anchor >> _PLACE_BITS))
        if not found:
            none = np.array([], np.int64)
            return none, none, none, none.astype(np.uint64)
        first, place, value = (np.concatenate(x) for x in zip(*found))
        last = np.append(first[1:], self.size - LENGTH + 1)
        # Cut the runs at the ends of texts: the last string of a text starts LENGTH before its end.
        text = np.searchsorted(self.bounds, place, "right") - 1
        first = np.maximum(first, self.bounds[text])
        last = np.minimum(last, self.bounds[text + 1] - LENGTH + 1)
        some = last > first
        return first[some], (last - first)[some], place[some], (value[some] + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)

    def document_at(self, place: np.ndarray) -> np.ndarray:
        """Index into `numbers` of the document that each place belongs to."""
        return self.document[np.searchsorted(self.bounds, place, "right") - 1]


def _chunk_of(table: pa.Table) -> Chunk:
    return Chunk(table.column("doc_id").to_pylist(), table.column("text").cast(pa.binary()).to_pylist())


def _split(order_by: np.ndarray, buckets: int) -> np.ndarray:
    return np.searchsorted(order_by, np.arange(buckets + 1))


def _anchors(chunk: Chunk, bits: int) -> tuple[tuple, np.ndarray, np.ndarray, np.ndarray]:
    """The chunk's runs, distinct anchors in order, each run's anchor, and where buckets begin."""
    runs = chunk.runs()
    distinct, of = np.unique(runs[3], return_inverse=True)
    bucket = (distinct >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(len(distinct), np.int64)
    return runs, distinct, of, _split(bucket, 1 << bits)


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for each of several ranges."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - sizes), sizes)


def equal_suffixes(data: bytes, starts: np.ndarray) -> np.ndarray:
    """A group number for each suffix, equal where the first LENGTH bytes are.

    Sorts by eight bytes, then sorts only the suffixes that are still tied by the
    next eight, and so on.
    """
    group = np.zeros(len(starts), np.int64)
    tied = np.arange(len(starts))
    for offset in [*range(0, LENGTH - 8, 8), LENGTH - 8]:
        words = _words(data, 0, len(data) - 7, ">u8")[starts[tied] + offset].astype(np.uint64)
        order = np.lexsort((words, group[tied]))
        tied, words = tied[order], words[order]
        new = np.concatenate(([True], (words[1:] != words[:-1]) | (group[tied][1:] != group[tied][:-1])))
        # A group is numbered by where it begins among all suffixes, so numbers never clash.
        group[tied] = tied[np.flatnonzero(new)][np.cumsum(new) - 1]
        size = np.diff(np.append(np.flatnonzero(new), len(tied)))
        tied = tied[np.repeat(size > 1, size)]
        if not len(tied):
            break
    return group


def _pack(*arrays: np.ndarray) -> list[bytes]:
    return [np.ascontiguousarray(a).tobytes() for a in arrays]


def _stretches(chunk: Chunk, runs: tuple, shared: np.ndarray, splitters: np.ndarray, number: int) -> pa.Table:
    """Rows for the buckets: distinct stretches, their earliest document, and where it has them.

    Other documents of the chunk need no answer: `done` says that all of their strings
    in the stretch go.
    """
    first, count, place, _ = (r[shared] for r in runs)
    document = chunk.document_at(first)
    lead = _words(chunk.data, 0, chunk.size + 1, ">u8")[place]
    bucket = np.searchsorted(splitters, lead, "right")
    known: dict[bytes, tuple[int, int]] = {}
    texts, owner, target, done, uses = [], [], [], [], []
    data = chunk.data
    for i, (a, n, d, b) in enumerate(zip(first.tolist(), count.tolist(), document.tolist(), bucket.tolist())):
        text = data[a : a + n + LENGTH - 1]
        at, earliest = known.setdefault(text, (len(texts), d))
        if at == len(texts):
            texts.append(text)
            owner.append(d)
            target.append(b)
        if d == earliest:
            uses.append((at, a))
        else:
            done.append(i)
    rows = []
    target, used = np.array(target, np.int64), np.array(uses, np.int64).reshape(-1, 2)
    owner = chunk.numbers[np.array(owner, np.int64)]
    used = used[np.argsort(target[used[:, 0]], kind="stable")]
    order = np.argsort(target, kind="stable")
    renumbered = np.empty(len(order), np.int64)
    renumbered[order] = np.arange(len(order))
    of_use = target[used[:, 0]]
    for b in np.unique(target).tolist():
        mine = order[np.searchsorted(target[order], b) : np.searchsorted(target[order], b, "right")]
        use = used[np.searchsorted(of_use, b) : np.searchsorted(of_use, b, "right")]
        parts = [texts[i] for i in mine.tolist()]
        sizes = np.array([len(p) for p in parts], np.int32)
        which = (renumbered[use[:, 0]] - renumbered[mine[0]]).astype(np.int32)
        rows.append((b, number, b"".join(parts), *_pack(sizes, owner[mine], which, use[:, 1]), b""))
    gone = np.stack((first[done], count[done]), axis=1) if done else np.empty((0, 2), np.int64)
    rows.append((number % (len(splitters) + 1), number, b"", b"", b"", b"", b"", _pack(gone.astype(np.int64))[0]))
    names = ["bucket", "chunk", "texts", "sizes", "owners", "which", "places", "done"]
    kinds = [pa.int64(), pa.int64(), *[pa.binary()] * 6]
    return pa.table([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)


def _sorted_bucket(table: pa.Table) -> pa.Table:
    """For each chunk, runs of strings (first, number) that an earlier document has."""
    rows = table.to_pylist()
    known: dict[bytes, int] = {}
    parts: list[bytes] = []
    least: list[int] = []
    asked = []
    for row in rows:
        sizes, owners = np.frombuffer(row["sizes"], np.int32), np.frombuffer(row["owners"], np.int64)
        ids, at = [], 0
        for size, owner in zip(sizes.tolist(), owners.tolist()):
            text = row["texts"][at : at + size]
            at += size
            i = known.setdefault(text, len(parts))
            if i == len(parts):
                parts.append(text)
                least.append(owner)
            elif owner < least[i]:
                least[i] = owner
            ids.append(i)
        which = np.frombuffer(row["which"], np.int32)
        asked.append((np.array(ids, np.int64)[which], owners[which], np.frombuffer(row["places"], np.int64)))
    out = [(row["chunk"], row["done"]) for row in rows if row["done"]]
    if parts:
        sizes = np.array([len(p) for p in parts], np.int64)
        begin = np.cumsum(sizes) - sizes
        strings = sizes - LENGTH + 1
        owner = np.array(least, np.int64)
        group = equal_suffixes(b"".join([*parts, bytes(8)]), _ranges(begin, strings))
        order = np.argsort(group, kind="stable")
        new = np.flatnonzero(np.concatenate(([True], group[order][1:] != group[order][:-1])))
        owners = np.repeat(owner, strings)
        first_owner = np.empty(len(order), np.int64)
        first_owner[order] = np.repeat(np.minimum.reduceat(owners[order], new), np.diff(np.append(new, len(order))))
        offset = np.cumsum(strings) - strings
        for row, (ids, document, places) in zip(rows, asked):
            if not len(ids):
                continue
            n = strings[ids]
            goes = first_owner[_ranges(offset[ids], n)] < np.repeat(document, n)
            place = _ranges(places, n)[goes]
            if len(place):
                place.sort()
                start = np.flatnonzero(np.concatenate(([True], place[1:] != place[:-1] + 1)))
                runs = np.stack((place[start], np.diff(np.append(start, len(place)))), axis=1)
                out.append((row["chunk"], runs.astype(np.int64).tobytes()))
    return pa.table([pa.array([r[0] for r in out], pa.int64()), pa.array([r[1] for r in out], pa.binary())], ["chunk", "runs"])


def _cut(chunk: Chunk, runs: np.ndarray) -> Iterator[tuple]:
    """Each document without the bytes that the runs of strings cover."""
    edges = np.zeros(chunk.size + LENGTH + 1, np.int32)
    np.add.at(edges, runs[:, 0], 1)
    np.add.at(edges, runs[:, 0] + runs[:, 1] + LENGTH - 1, -1)
    covered = np.cumsum(edges[: chunk.size]) > 0
    data = np.frombuffer(chunk.data, np.uint8)
    for doc_id, a, b in zip(chunk.ids, chunk.bounds.tolist(), chunk.bounds[1:].tolist()):
        gone = covered[a:b]
        removed = int(gone.sum())
        spans = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum()) if removed else 0
        yield doc_id, b - a, removed, spans, data[a:b][~gone].tobytes() if removed else chunk.data[a:b]


def _sample_splitters(docs: DataFrame, total: int, buckets: int) -> np.ndarray:
    """Leading words of anchors that cut the corpus into buckets of about equal size."""
    if buckets == 1:
        return np.array([], np.uint64)
    share = max(1, total // SAMPLE_BYTES)

    def leads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunk = _chunk_of(pa.Table.from_batches([batch]))
            places = chunk.runs()[2][::8]
            found = _words(chunk.data, 0, chunk.size + 1, ">u8")[places].astype(np.uint64)
            yield pa.RecordBatch.from_arrays([pa.array([found.tobytes()], pa.binary())], ["leads"])

    sample = docs.where(F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(share)) == 0).select("doc_id", "text")
    found = np.sort(np.frombuffer(b"".join(r.leads for r in sample.mapInArrow(leads, "leads binary").collect()), np.uint64))
    return np.unique(found[np.arange(1, buckets) * len(found) // buckets]) if len(found) else found


def remove_repeats(docs: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) for every row of `docs`.

    Every byte goes that lies in a string of LENGTH bytes which also starts in a
    document with a smaller doc_id. Texts count as UTF-8, so `kept` is binary: a cut
    may fall inside a character. NULL texts are empty; texts shorter than LENGTH stay.
    Rows with equal doc_ids are one document and keep what they share. Rows without a
    doc_id come after all others.
    """
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    chunks = math.ceil(total / CHUNK_BYTES) or 1
    bits = max(0, math.ceil(math.log2(chunks)))
    splitters = _sample_splitters(docs, total, chunks)
    dealt = docs.select(F.pmod(F.xxhash64("doc_id"), F.lit(chunks)).alias("chunk"), "doc_id", "text")

    def list_anchors(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        _, distinct, _, begin = _anchors(_chunk_of(table), bits)
        short = ((distinct << np.uint64(bits)) >> np.uint64(32)).astype(np.uint32)
        rows = [(b, key[0].as_py(), short[begin[b] : begin[b + 1]].tobytes()) for b in np.flatnonzero(np.diff(begin)).tolist()]
        columns = list(zip(*rows)) or [(), (), ()]
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.binary()))], ["bucket", "chunk", "anchors"])

    def find_shared(table: pa.Table) -> pa.Table:
        lists = [np.frombuffer(a, np.uint32) for a in table.column("anchors").to_pylist()]
        ordered = np.sort(np.concatenate(lists))
        twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
        flags = [np.packbits(np.isin(x, twice)).tobytes() for x in lists]
        return pa.table([table.column("bucket"), table.column("chunk"), pa.array(flags, pa.binary())], ["bucket", "chunk", "shared"])

    def send_stretches(key: tuple[pa.Scalar, ...], table: pa.Table, answers: pa.Table) -> pa.Table:
        chunk = _chunk_of(table)
        runs, distinct, of, begin = _anchors(chunk, bits)
        shared = np.zeros(len(distinct), bool)
        for b, flags in zip(answers.column("bucket").to_pylist(), answers.column("shared").to_pylist()):
            n = begin[b + 1] - begin[b]
            shared[begin[b] : begin[b + 1]] = np.unpackbits(np.frombuffer(flags, np.uint8), count=n).astype(bool)
        document = chunk.document_at(runs[0])
        seen = np.full(len(distinct), -1)
        seen[of] = document
        shared[of[seen[of] != document]] = True
        return _stretches(chunk, runs, shared[of], splitters, key[0].as_py())

    def cut(key: tuple[pa.Scalar, ...], table: pa.Table, answers: pa.Table) -> pa.Table:
        runs = np.frombuffer(b"".join(answers.column("runs").to_pylist()), np.int64).reshape(-1, 2)
        columns = zip(*_cut(_chunk_of(table), runs))
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
        return pa.table([pa.array(c, k) for c, k in zip(columns, kinds)], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    by_chunk = dealt.groupBy("chunk")
    anchors = by_chunk.applyInArrow(list_anchors, "bucket long, chunk long, anchors binary")
    shared = anchors.groupBy("bucket").applyInArrow(find_shared, "bucket long, chunk long, shared binary")
    stretches = by_chunk.cogroup(shared.groupBy("chunk")).applyInArrow(
        send_stretches,
        "bucket long, chunk long, texts binary, sizes binary, owners binary, which binary, places binary, done binary",
    )
    runs = stretches.groupBy("bucket").applyInArrow(_sorted_bucket, "chunk long, runs binary")
    return by_chunk.cogroup(runs.groupBy("chunk")).applyInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    )
