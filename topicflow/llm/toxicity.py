"""Score toxicity with a weighted lexicon found by an Aho-Corasick automaton.

The lexicon holds word beginnings, learned from labelled texts. Before matching, full-width,
mathematical and accented letters become plain ones, invisible characters go, and letters that
only look Latin and digits written for letters are folded. A hit counts
only where a word begins and outside of phrases known to be harmless. The sum of the
weights is divided by the logarithm of the text's length.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Look-alike letters and the digits and signs written for letters, with what they stand for.
LOOKALIKES = {
    "а": "a", "е": "e", "о": "o", "р": "p", "с": "c", "у": "y", "х": "x", "і": "i", "ј": "j", "ѕ": "s", "к": "k",
    "м": "m", "т": "t", "в": "b", "н": "h", "α": "a", "ο": "o", "ρ": "p", "ι": "i", "κ": "k", "ν": "v", "υ": "u",
}
SUBSTITUTES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t"}
#: Labelled texts of each class that the lexicon is learned from; those with the smallest hashes.
SAMPLE = 3000
SHORTEST, LONGEST = 4, 16
#: Texts a word beginning must occur in, the share of them that must be toxic, and how many entries a toxic text should meet.
MIN_TEXTS, MIN_SHARE, ENTRIES_PER_TEXT = 3, 0.75, 3
CUTOFF = 0.3
_FOLD = str.maketrans(LOOKALIKES | SUBSTITUTES)
#: The digit 1 stands for i or l: it stays until a hit tells which, and all three are looked up as i.
_FOLD_BUT_1 = str.maketrans(LOOKALIKES | SUBSTITUTES | {"1": "1"})
_LOOK_UP = str.maketrans("1l", "ii")
_SIGN = re.compile(r"[@$!](?=[^\W\d_])")
_SIGNS = {"@": "a", "$": "s", "!": "i"}
_WORD = re.compile(r"[^\W\d_]+")
#: Accents and other marks, and characters that are not seen.
_HIDDEN = regex.compile(r"[\p{M}\p{Cf}]+")


def fold(text: str, table: dict[int, str | int] = _FOLD) -> str:
    """Lower case with look-alikes and substitutes replaced and all that hides a letter removed."""
    if not text.isascii():
        text = _HIDDEN.sub("", unicodedata.normalize("NFKD", text))
    if "@" in text or "$" in text or "!" in text:
        text = _SIGN.sub(lambda m: _SIGNS[m[0]], text)
    return text.lower().translate(table)


@dataclass
class Lexicon:
    """Word beginnings with weights, harmless phrases, and the rate that scores as CUTOFF."""

    weights: dict[str, float]
    exceptions: Sequence[str] = field(default_factory=tuple)
    middle: float = 1.0

    def matcher(self) -> "Matcher":
        return Matcher(self)


class Matcher:
    """An automaton over a lexicon's entries and exceptions."""

    def __init__(self, lexicon: Lexicon):
        self.middle = lexicon.middle
        self.found = ahocorasick.Automaton()
        alike: dict[str, dict[str, float]] = {}
        for entry, weight in (lexicon.weights | dict.fromkeys(map(fold, lexicon.exceptions), 0.0)).items():
            alike.setdefault(entry.translate(_LOOK_UP), {})[entry] = weight
        for key, entries in alike.items():
            self.found.add_word(key, list(entries.items()))
        self.empty = not len(self.found)
        if not self.empty:
            self.found.make_automaton()

    def rate(self, text: str) -> float:
        """Weight of all hits over the logarithm of the length."""
        if self.empty or not text:
            return 0.0
        written = fold(text, _FOLD_BUT_1)
        folded = written.translate(_LOOK_UP)
        hits, harmless = [], []
        for end, entries in self.found.iter(folded):
            start = end - len(entries[0][0]) + 1
            if start and folded[start - 1].isalpha():
                continue
            there = written[start : end + 1]
            fits = [w for entry, w in entries if entry == there or "1" in there and all(a == b or b == "1" and a in "il" for a, b in zip(entry, there))]
            if fits:
                weight = max(fits)
                (hits if weight else harmless).append((start, end, weight))
        total = sum(w for a, b, w in hits if not any(x <= a and b <= y for x, y, _ in harmless))
        return total / math.log(math.e + len(text) / 6)

    def score(self, text: str | None) -> float:
        """0 to 1; CUTOFF at the rate between harmless and toxic texts."""
        away = 3 * (self.rate(text or "") / self.middle - 1)
        return 1 / (1 + (1 / CUTOFF - 1) * math.exp(-min(away, 50)))


def _beginnings(text: str) -> set[str]:
    """The beginnings of all words of a text, within the lengths that entries may have."""
    words = set(_WORD.findall(fold(text)))
    return {w[:n] for w in words for n in range(SHORTEST, min(len(w), LONGEST) + 1)}


def learn(toxic: Iterable[str], clean: Iterable[str]) -> Lexicon:
    """The lexicon that separates two lists of texts.

    Of word beginnings that occur in the same texts, the longest counts. Entries are
    taken by how many toxic texts they help that meet fewer than ENTRIES_PER_TEXT
    others so far; so a word that only copies of one text share adds nothing. Words
    beside an entry that only harmless texts have become exceptions.
    """
    toxic, clean = sorted(set(toxic)), sorted(set(clean))
    counted: Counter[str] = Counter()
    for t in toxic:
        counted.update(_beginnings(t))
    support = {p: n for p, n in counted.items() if n >= MIN_TEXTS}
    longer: dict[str, int] = {}
    for prefix, n in support.items():
        if len(prefix) > SHORTEST:
            longer[prefix[:-1]] = max(longer.get(prefix[:-1], 0), n)
    entries = {p: n for p, n in support.items() if longer.get(p, 0) < 0.9 * n}
    harmless: Counter[str] = Counter()
    for t in clean:
        harmless.update(_beginnings(t) & entries.keys())
    scale = len(toxic) / max(1, len(clean))
    entries = {p: n for p, n in entries.items() if n >= MIN_SHARE * (n + scale * harmless[p])}

    having: dict[str, list[int]] = {p: [] for p in entries}
    for i, t in enumerate(toxic):
        for p in _beginnings(t) & entries.keys():
            having[p].append(i)
    needs = [ENTRIES_PER_TEXT] * len(toxic)
    weights: dict[str, float] = {}
    while having:
        gains = {p: sum(needs[i] > 0 for i in found) for p, found in having.items()}
        having = {p: having[p] for p, g in gains.items() if g >= MIN_TEXTS}
        best = max(having, key=lambda p: (gains[p], p), default=None)
        if best is None:
            break
        for i in having.pop(best):
            needs[i] -= 1
        rate = (harmless[best] + 0.5) / (len(clean) + 1)
        weights[best] = max(0.1, math.log((entries[best] + 0.5) / (len(toxic) + 1) / rate))

    lexicon = Lexicon(weights, _exceptions(weights, toxic, clean))
    rates = [list(map(lexicon.matcher().rate, side)) for side in (toxic, clean)]
    lexicon.middle = _middle(*rates)
    return lexicon


def _middle(toxic: list[float], clean: list[float]) -> float:
    """The rate that best tells two lists of rates apart, halfway between its neighbours."""
    rates = sorted([(r, 1) for r in toxic] + [(r, 0) for r in clean])
    best, middle, caught, wrong = -1.0, 1.0, len(toxic), len(clean)
    for (rate, is_toxic), (above, _) in zip(rates, rates[1:]):
        caught, wrong = caught - is_toxic, wrong - (1 - is_toxic)
        agreement = 2 * caught / (caught + wrong + len(toxic))
        if above > rate and agreement > best:
            best, middle = agreement, (rate + above) / 2
    return middle


def _exceptions(weights: dict[str, float], toxic: Iterable[str], clean: Iterable[str]) -> tuple[str, ...]:
    """Pairs of neighbouring words with an entry that several harmless and no toxic texts have."""

    def pairs(text: str) -> set[str]:
        folded = fold(text)
        if not any(w in folded for w in weights):
            return set()
        words = _WORD.findall(folded)
        marked = [any(w.startswith(e) for e in weights) for w in words]
        return {f"{a} {b}" for a, b, x, y in zip(words, words[1:], marked, marked[1:]) if x or y}

    if not weights:
        return ()
    seen = Counter(p for t in clean for p in pairs(t))
    common = {p for p, n in seen.items() if n >= MIN_TEXTS}
    return tuple(sorted(common - {p for t in toxic for p in pairs(t)})) if common else ()


def learn_lexicon(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Lexicon:
    """Learn from texts (doc_id, text) and labels (doc_id, toxic), at most `sample` of each class.

    The sample is the labels with the smallest hashes of doc_id, so it does not depend on
    how rows are stored. Only its ids are sent to the texts, which stay where they are.
    Labels without a text teach nothing. With one class alone the lexicon is empty or has
    no contrast, and all texts score low.
    """
    chosen = [
        (row.doc_id, side)
        for side in (1, 0)
        for row in labels.where(F.col("toxic") == side).select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").take(sample)
    ]
    ids = docs.sparkSession.createDataFrame(chosen, "doc_id long, toxic int")
    rows = docs.select("doc_id", "text").where(F.col("text").isNotNull()).join(F.broadcast(ids), "doc_id").collect()
    return learn(*([r.text for r in rows if r.toxic == side] for side in (1, 0)))


def score_texts(docs: DataFrame, lexicon: Lexicon, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, score) for every row; only the text decides.

    NULL and empty texts score lowest. Repeated rows each get the same score. Texts are read
    whole, in time that grows with their length.
    """

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = lexicon.matcher()
        for batch in batches:
            found = pa.array((matcher.score(t.as_py()) for t in batch.column(1)), pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column(0), found], [id_column, "score"])

    rows = docs.select(id_column, text_column)
    return rows.mapInArrow(scores, rows.select(id_column).schema.add("score", "double"))
