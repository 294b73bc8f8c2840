"""Count byte-pair tokens without producing them.

Merging a piece is a loop that pops the lowest-ranked adjacent pair from a heap
and joins it in a linked list of symbols. The number of tokens is the number of
initial symbols minus the number of merges, so no identifiers are looked up.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame

from topicflow.llm.vocabulary import SharedVocabulary, Vocabulary

#: Counts remembered per Python process, and the longest chunk worth remembering.
CACHED_CHUNKS = 1_000_000
CACHED_LENGTH = 64


def count_merged(symbols: list[str], ranks: dict[tuple[str, str], int]) -> int:
    """Symbols left after every possible merge, lowest rank first, leftmost on ties."""
    n = len(symbols)
    heap = [
        (rank, i, left, right)
        for i, (left, right) in enumerate(zip(symbols, symbols[1:]))
        if (rank := ranks.get((left, right))) is not None
    ]
    if not heap:
        return n
    heapify(heap)
    at: list[str | None] = list(symbols)
    following = [*range(1, n), -1]
    previous = [*range(-1, n - 1)]
    merges = 0
    while heap:
        _, i, left, right = heappop(heap)
        j = following[i]
        if j < 0 or at[i] != left or at[j] != right:
            continue
        merges += 1
        joined = at[i] = left + right
        at[j] = None
        after = following[i] = following[j]
        if after >= 0:
            previous[after] = i
            if (rank := ranks.get((joined, at[after]))) is not None:
                heappush(heap, (rank, i, joined, at[after]))
        before = previous[i]
        if before >= 0 and (rank := ranks.get((at[before], joined))) is not None:
            heappush(heap, (rank, before, at[before], joined))
    return n - merges


class TokenCounter(dict):
    """Token counts by chunk of text; missing ones are computed on first use."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.vocabulary = vocabulary

    def __missing__(self, chunk: str) -> int:
        v = self.vocabulary
        n = sum(count_merged(v.symbols(p), v.ranks) for p in v.pieces(chunk))
        if len(chunk) <= CACHED_LENGTH:
            self[chunk] = n
        return n

    def count(self, text: str | None) -> int:
        """Tokens of a whole text; added tokens inside it count as one each."""
        total = 0
        for part, special in self.vocabulary.sections(text or ""):
            if special:
                total += 1
            else:
                total += sum(map(self.__getitem__, self.vocabulary.chunks(self.vocabulary.normalize(part))))
        if len(self) > CACHED_CHUNKS:
            self.clear()
        return total


def count_tokens(docs: DataFrame, vocabulary_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, n_tokens) for each row: the tokens of its whole text.

    A NULL or empty text has 0 tokens. Repeated rows are counted each on its own;
    other columns are not read. Rows never move, so skew does not matter.
    """
    shared = SharedVocabulary(docs.sparkSession, vocabulary_path)

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(shared.get())
        for batch in batches:
            n = pa.array((counter.count(t.as_py()) for t in batch.column(1)), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), n], [id_column, "n_tokens"])

    rows = docs.select(id_column, text_column)
    schema = rows.select(id_column).schema.add("n_tokens", "long")
    return rows.mapInArrow(counts, schema)
