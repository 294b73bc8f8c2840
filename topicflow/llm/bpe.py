"""Encode text to byte-pair token ids as a stream, and decode ids back.

A sequence of tokens is what merging gives exactly when every two neighbours
are: merging their joined text again leaves the same two tokens. So each prefix
of a piece has one last token, found from the tokens that end there and the last
tokens of shorter prefixes. A later token starts at most `lookahead` characters
back, where `lookahead` is the length of the longest symbol in the merge list.
Whatever the prefixes within that distance agree on can no longer change and is
emitted, so memory does not grow with the length of a piece.
"""

from __future__ import annotations

import codecs
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from topicflow.llm.vocabulary import SharedVocabulary, Vocabulary, byte_alphabet

#: Chunks and token pairs remembered per Python process.
CACHED_CHUNKS = 250_000
CACHED_LENGTH = 64
CACHED_PAIRS = 300_000


class Encoder(dict):
    """Encoded chunks (32-bit ids as bytes); missing ones are encoded on first use."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.vocabulary = vocabulary
        self.lookahead = max(len(a) + len(b) for a, b in vocabulary.ranks)
        self._parts = {a + b: (a, b, rank) for (a, b), rank in vocabulary.ranks.items()}
        self._neighbours: dict[tuple[str, str], bool] = {}

    def stays_apart(self, left: str, right: str) -> bool:
        """Whether merging the joined text of two tokens gives these two again.

        Takes both tokens apart again, latest merge first. At each step the two
        symbols that touch across the border existed until the merge just undone;
        had their own merge come earlier, it would have crossed the border.
        """
        key = (left, right)
        known = self._neighbours.get(key)
        if known is not None:
            return known
        until = float("inf")
        apart = True
        while True:
            rank = self.vocabulary.ranks.get((left, right))
            if rank is not None and rank < until:
                apart = False
                break
            in_left, in_right = self._parts.get(left), self._parts.get(right)
            if in_left is None and in_right is None:
                break
            # Equal ranks are equal pairs, of which the leftmost merges first.
            if in_right is None or (in_left is not None and in_left[2] > in_right[2]):
                left, until = in_left[1], in_left[2]
            else:
                right, until = in_right[0], in_right[2] + 0.5
        if len(self._neighbours) > CACHED_PAIRS:
            self._neighbours.clear()
        self._neighbours[key] = apart
        return apart

    def _last(self, text: str, end: int, last: dict[int, tuple[str, int]], before: str) -> tuple[str, int] | None:
        """Last token, and where it starts, of the prefix of `text` that ends at `end`.

        `before` is the token in front of `text`, if any. None: no symbol ends here.
        """
        ids, known = self.vocabulary.ids, self._neighbours
        for start in range(max(0, end - self.lookahead), end):
            token = text[start:end]
            if token not in ids:
                continue
            if start:
                found = last[start] if start in last else self._last(text, start, last, before)
                if found is None:
                    continue
                neighbour = found[0]
            else:
                neighbour = before
            if neighbour:
                apart = known.get((neighbour, token))
                if apart is None:
                    apart = self.stays_apart(neighbour, token)
                if not apart:
                    continue
            last[end] = found = (token, start)
            return found
        last[end] = None
        return None

    def stream(self, piece: str) -> Iterator[str]:
        """Tokens of one piece, each as soon as no further symbol can change it."""
        text, before = "", ""
        for at in range(0, len(piece), self.lookahead):
            text += piece[at : at + self.lookahead]
            if len(text) > 2 * self.lookahead:
                for token in self._settled(text, before):
                    yield token
                    before, text = token, text[len(token) :]
        yield from self._path(text, len(text), {}, before)

    def _path(self, text: str, end: int, last: dict[int, tuple[str, int]], before: str) -> list[str]:
        """Tokens of the prefix of `text` that ends at `end`."""
        tokens = []
        while end:
            token, end = last.get(end) or self._last(text, end, last, before)
            tokens.append(token)
        return tokens[::-1]

    def _settled(self, text: str, before: str) -> list[str]:
        """The tokens that all prefixes within the lookahead begin with."""
        last: dict[int, tuple[str, int]] = {}
        common: list[str] | None = None
        for end in range(len(text) - self.lookahead, len(text) + 1):
            if self._last(text, end, last, before) is None:
                continue
            path = self._path(text, end, last, before)
            if common is None:
                common = path
            same = 0
            while same < min(len(common), len(path)) and common[same] == path[same]:
                same += 1
            common = common[:same]
        return common or []

    def __missing__(self, chunk: str) -> bytes:
        v = self.vocabulary
        found = []
        for p in v.pieces(chunk):
            # A piece within the lookahead is settled only by its end.
            tokens = self._path(p, len(p), {}, "") if len(p) <= self.lookahead else self.stream(p)
            found.extend(map(v.ids.__getitem__, tokens))
        encoded = np.array(found, np.int32).tobytes()
        if len(chunk) <= CACHED_LENGTH:
            self[chunk] = encoded
        return encoded

    def encode(self, text: str | None) -> bytes:
        """Ids of a whole text as 32-bit integers; added tokens inside it keep their id."""
        v, parts = self.vocabulary, []
        for part, special in v.sections(text or ""):
            if special:
                parts.append(np.int32(v.special[part]).tobytes())
            else:
                parts.extend(map(self.__getitem__, v.chunks(v.normalize(part))))
        if len(self) > CACHED_CHUNKS:
            self.clear()
        return b"".join(parts)


class Decoder:
    """Turns ids into text one at a time, holding back only an unfinished character.

    A file without a decoder prints its tokens as they stand, one space between
    them. Otherwise tokens are bytes; those that form no character become U+FFFD.
    """

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        values = {c: b for b, c in enumerate(byte_alphabet())}
        special = set(vocabulary.special.values())
        self._bytes = {
            i: t.encode() if i in special or any(c not in values for c in t) else bytes(values[c] for c in t)
            for i, t in vocabulary.tokens.items()
        }
        self._printed = pa.array(map(vocabulary.tokens.get, range(max(vocabulary.tokens) + 1)), pa.string())
        self._utf8 = codecs.getincrementaldecoder("utf-8")("replace")
        self._started = False

    def feed(self, token_id: int) -> str:
        """The text that this token completes."""
        if self.vocabulary.joins_with_space:
            gap, self._started = " " if self._started else "", True
            return gap + self.vocabulary.tokens[token_id]
        return self._utf8.decode(self._bytes[token_id])

    def finish(self) -> str:
        """The text of what was held back; afterwards a new sequence can begin."""
        self._started = False
        rest = self._utf8.decode(b"", True)
        self._utf8.reset()
        return rest

    def decode(self, ids: Iterable[int]) -> str:
        """Text of a whole sequence."""
        if self.vocabulary.joins_with_space:
            return " ".join(map(self.vocabulary.tokens.__getitem__, ids))
        return "".join(map(self.feed, ids)) + self.finish()

    def decode_lists(self, lists: pa.ListArray) -> pa.Array:
        """Texts of many sequences; a NULL one gives an empty text."""
        if not self.vocabulary.joins_with_space:
            return pa.array((self.decode(ids.values.to_numpy().tolist() if ids.is_valid else ()) for ids in lists), pa.string())
        tokens = self._printed.take(lists.flatten())
        ends = pa.array(np.cumsum([0, *pc.fill_null(pc.list_value_length(lists), 0).to_pylist()]), pa.int64())
        return pc.binary_join(pa.LargeListArray.from_arrays(ends, tokens), " ")


def encode_documents(docs: DataFrame, vocabulary_path: str, text_column: str = "text", ids_column: str = "ids") -> DataFrame:
    """All columns but the text, and the token ids of the whole text (array<int>).

    A NULL or empty text has an empty array. A column already called like the ids
    is replaced. Each row is encoded where it is, so neither repeated rows nor
    skewed keys matter.
    """
    shared = SharedVocabulary(docs.sparkSession, vocabulary_path)
    kept = [c for c in docs.columns if c not in (text_column, ids_column)]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(shared.get())
        for batch in batches:
            encoded = [encoder.encode(t.as_py()) for t in batch.column(len(kept))]
            ends = np.cumsum([0, *(len(e) // 4 for e in encoded)]).astype(np.int32)
            values = pa.array(np.frombuffer(b"".join(encoded), np.int32))
            ids = pa.ListArray.from_arrays(pa.array(ends), values)
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(kept)], ids], [*kept, ids_column])

    rows = docs.select(*(docs[c] for c in kept), docs[text_column])
    schema = T.StructType([*rows.schema.fields[:-1], T.StructField(ids_column, T.ArrayType(T.IntegerType()))])
    return rows.mapInArrow(encode, schema)


def decode_documents(encoded: DataFrame, vocabulary_path: str, ids_column: str = "ids", text_column: str = "decoded") -> DataFrame:
    """All columns and the text that the ids stand for; NULL or no ids give an empty text."""
    shared = SharedVocabulary(encoded.sparkSession, vocabulary_path)
    kept = [c for c in encoded.columns if c != text_column]
    at = kept.index(ids_column)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = Decoder(shared.get())
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, decoder.decode_lists(batch.column(at))], [*kept, text_column])

    rows = encoded.select(*(encoded[c] for c in kept))
    return rows.mapInArrow(decode, T.StructType([*rows.schema.fields, T.StructField(text_column, T.StringType())]))
