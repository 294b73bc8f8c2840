"""Read a byte-pair vocabulary file and cut text into the pieces it merges within.

Reads the JSON form of a tokenizer: vocabulary, merge list, added tokens and the
pattern that splits text into pieces. Merges never cross a piece, and a piece
never holds white space.
"""

from __future__ import annotations

import hashlib
import json
import unicodedata
from functools import lru_cache

import regex
from pyspark.sql import SparkSession

#: Stands for the end of a piece inside symbols, in place of the file's suffix.
END = "\x00"
#: Characters that Python's str.split treats as white space and vocabularies do not.
_SPLIT_ONLY = regex.compile("[\x1c-\x1f]")
_SPACE = regex.compile(r"\p{White_Space}+")
#: The split pattern that a byte-level pre-tokenizer applies when it names none.
_BYTE_LEVEL_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def byte_alphabet() -> list[str]:
    """The printable character that stands for each byte value in vocabulary files."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    shifted = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(shifted)) for b in range(256)]


class Vocabulary:
    """Token ids, merge ranks and splitting rules of one vocabulary file."""

    def __init__(self, raw: bytes):
        spec = json.loads(raw)
        model = spec["model"]
        if model["type"] != "BPE" or model.get("dropout") or model.get("byte_fallback"):
            raise ValueError("only plain byte-pair vocabularies are supported")
        self.suffix = model.get("end_of_word_suffix") or ""
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        if any(t["lstrip"] or t["rstrip"] or t["single_word"] or t["normalized"] for t in spec["added_tokens"]):
            raise ValueError("added tokens with matching options are not supported")
        self.ids = {self._symbol(t): i for t, i in model["vocab"].items()}
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.ranks = {(self._symbol(a), self._symbol(b)): r for r, (a, b) in enumerate(pairs)}
        self.tokens = {i: t for t, i in model["vocab"].items()} | {i: t for t, i in self.special.items()}
        self.joins_with_space = spec.get("decoder") is None
        self._alphabet = str.maketrans({chr(b): c for b, c in enumerate(byte_alphabet())})
        self._special_pattern = (
            regex.compile("|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))))
            if self.special
            else None
        )
        steps = spec["pre_tokenizer"].get("pretokenizers", [spec["pre_tokenizer"]])
        split = next((s["pattern"]["Regex"] for s in steps if s["type"] == "Split"), _BYTE_LEVEL_PATTERN)
        self.keeps_space = split == _BYTE_LEVEL_PATTERN
        self._pieces = regex.compile(split.replace(r"\s", r"\p{White_Space}").replace(r"\S", r"\P{White_Space}"))
        rules = (spec.get("normalizer") or {}).get("normalizers", [])
        self._normal = {r["type"] for r in rules}

    def _symbol(self, token: str) -> str:
        if self.suffix and token.endswith(self.suffix):
            return token[: -len(self.suffix)] + END
        return token

    def sections(self, text: str) -> list[tuple[str, bool]]:
        """Text between added tokens, and the added tokens themselves (marked True)."""
        if self._special_pattern is None or not self._special_pattern.search(text):
            return [(text, False)]
        found, at = [], 0
        for m in self._special_pattern.finditer(text):
            found += [(text[at : m.start()], False), (m.group(), True)]
            at = m.end()
        return [*found, (text[at:], False)]

    def normalize(self, text: str) -> str:
        """Composed form and lower case, as far as the file asks for them."""
        if "NFC" in self._normal:
            text = unicodedata.normalize("NFC", text)
        if "Lowercase" in self._normal:
            text = text.replace("Σ", "σ").lower()
        return text

    def chunks(self, text: str) -> list[str]:
        """Parts of normalized text that can be encoded on their own."""
        if self.keeps_space:
            return self._pieces.findall(text)
        if _SPLIT_ONLY.search(text):
            return [c for c in _SPACE.split(text) if c]
        return text.split()

    def pieces(self, chunk: str) -> list[str]:
        """A chunk's pieces, in symbols: one character a byte, then END if the file marks it."""
        end = END if self.suffix else ""
        return [
            p.encode("utf-8", "replace").decode("latin-1").translate(self._alphabet) + end
            for p in self._pieces.findall(chunk)
        ]

    def symbols(self, piece: str) -> list[str]:
        """The units that merging starts from; END belongs to the last byte."""
        if piece.endswith(END):
            return [*piece[:-2], piece[-2:]]
        return list(piece)


@lru_cache(maxsize=4)
def _parse(digest: str, holder: "_Raw") -> Vocabulary:
    return Vocabulary(holder.raw)


class _Raw:
    """File content that takes no part in cache keys."""

    def __init__(self, raw: bytes):
        self.raw = raw

    def __hash__(self) -> int:
        return 0

    def __eq__(self, other: object) -> bool:
        return isinstance(other, _Raw)


class SharedVocabulary:
    """A vocabulary file read once and sent to every executor (a few MB, fixed size)."""

    def __init__(self, spark: SparkSession, path: str):
        with open(path, "rb") as f:
            raw = f.read()
        self._digest = hashlib.sha256(raw).hexdigest()
        self._raw = spark.sparkContext.broadcast(raw)

    def get(self) -> Vocabulary:
        """The parsed vocabulary; each Python process parses it once."""
        return _parse(self._digest, _Raw(self._raw.value))
