"""Replace personal data by surrogates that keep its type, format, gender and script.

A surrogate is the value's place in a secret order of all values of the same form,
moved on by one. So equal values get equal surrogates everywhere, different values
never share one, and no table of replacements is needed. Each surrogate is checked
by moving back; one that did not lead to its original would be a collision.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: Titles in front of names.
TITLES = ["Mrs", "Ms", "Miss", "Mr", "Mister", "Dr", "Prof", "Frau", "Herr", "Señora", "Señor", "Sra", "Sr", "Madame", "Mme",
          "Monsieur", "Госпожа", "Господин", "Κυρία", "Κύριος"]
#: Common given names by gender. They tell a name from other words without a title, and a gender that the ending hides.
GIVEN_NAMES = {
    "f": ["Mary", "Elizabeth", "Jennifer", "Susan", "Margaret", "Karen", "Helen", "Sharon", "Carol", "Ruth", "Alice", "Judith", "Anne",
          "Jane", "Emily", "Rachel", "Sarah", "Deborah", "Isabel", "Carmen", "Ingrid", "Maria", "Anna", "Laura", "Barbara", "Linda"],
    "m": ["James", "John", "Robert", "Michael", "William", "David", "Richard", "Joseph", "Thomas", "Charles", "Daniel", "Matthew",
          "Anthony", "Paul", "Andrew", "Joshua", "Kevin", "Brian", "George", "Edward", "Peter", "Luca", "Nikita", "Ilya", "Hans", "José"],
}
#: Letters that names may hold in each script, and consonants and vowels that surrogates are made of.
SCRIPTS = (
    ("abcdefghijklmnopqrstuvwxyzàáâãäåæçèéêëìíîïñòóôõöøùúûüýßœšžčćłńśźżąęěřůğışőűđțșăāēīūņļķģ", "bdfgklmnprstvz", "aeiou"),
    ("абвгдежзийклмнопрстуфхцчшщъыьэюяёіїєґ", "бвгдзклмнпрст", "аеиоу"),
    ("αβγδεζηθικλμνξοπρσςτυφχψωάέήίόύώϊϋΐΰ", "βγδζκλμνπρστ", "αειου"),
)
#: What surrogates for names of each gender, and for all others, end in, by script.
ENDINGS = {"f": ("na", "на", "να"), "m": ("do", "дор", "δος"), "": ("n", "н", "ν")}
_GENDERS = {name.lower(): gender for gender, names in GIVEN_NAMES.items() for name in names}
_PATTERN = regex.compile(
    r"""
    (?P<ip>(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\d))
    | (?P<phone>\+\d{1,3}[ .-]?\(\d{2,4}\)[ .-]?\d{2,4}(?:[ .-]\d{2,4}){1,3}(?!\d)
        | \(\d{3}\)[ ]?\d{3}[ .-]\d{4}(?!\d) | (?<![\d.-])(?:1[ .-])?\d{3}[.-]\d{3}[.-]\d{4}(?![.-]?\d)
        | (?<![\d.-])(?<!\d[ ])(?:1[ .-])?[2-9]\d{2}[ ]\d{3}[ .-]\d{4}(?![ .-]?\d) | \+\d{1,3}(?:[ .-]?\d{2,4}){3,5}(?!\d))
    | (?P<card>(?<![\d.-])\d(?:[ -]?\d){12,18}(?!\d))
    | (?P<ssn>(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-]))
    | (?i:token|api[_-]?key|secret|password|passwd)["']?\s*[:=]\s*["']?(?P<secret>[A-Za-z0-9+/_.-]{8,})
    """,
    regex.VERBOSE,
)
_HINT = regex.compile(r"[0-9=:]")
#: Characters of a value that are moved together.
PIECE = 64
#: What stands before and after the @ of an address, within the longest that mail allows.
_LOCAL, LOCAL_LENGTH = regex.compile(r"[\w.+%-]*+(?<=[^\W_])$"), 64
_DOMAIN, DOMAIN_LENGTH = regex.compile(r"(?:[A-Za-z0-9-]+\.)+[A-Za-z]{2,}"), 255
#: A capitalised word, with capitals or an apostrophe inside, or an initial.
_WORD = r"\p{Lu}(?:['’]?\p{L}){1,39}+(?!['’]?\p{L})"
_INITIAL = r"\p{Lu}(?:\.|(?=\s+\p{Lu}))"
#: Small words inside names.
_BETWEEN = "von|van|der|den|zu|de|del|della|di|da|dos|du|la|le|bin|ibn|al|el"
_PERSON = regex.compile(
    rf"\b(?:(?i:{'|'.join(TITLES)})\b\.?\s+|(?=(?:{'|'.join(n for names in GIVEN_NAMES.values() for n in names)})\s+\p{{Lu}}))"
    rf"(?P<name>(?:{_WORD}|{_INITIAL})(?:[\s-]+(?:(?:{_BETWEEN})\s+){{0,3}}(?:{_WORD}|{_INITIAL}))*)"
)
_PART = regex.compile(r"\p{Lu}[\p{L}'’]*")
_RESERVED = regex.compile(r"(?:^|\.)(?:example\.(?:com|org|net)|[A-Za-z]+)$")
_DIGITS, _LOWER, _UPPER, _HEX = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789abcdef"


@dataclass(frozen=True)
class Entity:
    """A found value: where it stands, what it is, and what replaces it."""

    start: int
    end: int
    kind: str
    surrogate: str


class Surrogates:
    """Surrogates under one secret key."""

    def __init__(self, key: bytes):
        self.key = key

    def _scramble(self, x: int, size: int, form: str, back: bool) -> int:
        """A keyed permutation of 0 to size - 1: a Feistel network, repeated until it stays in range."""
        half = max(1, (size - 1).bit_length() + 1 >> 1)
        mask = (1 << half) - 1
        while True:
            left, right = x >> half, x & mask
            for i in reversed(range(8)) if back else range(8):
                data = b"%d|%d|" % (i, left if back else right) + form.encode()
                mixed = int.from_bytes(hashlib.shake_128(self.key + data).digest(half // 8 + 1)) & mask
                left, right = (right ^ mixed, left) if back else (right, left ^ mixed)
            x = left << half | right
            if x < size:
                return x

    def _move(self, x: int, size: int, form: str) -> int:
        """The value after `x` in the secret order; never `x` itself if there is another."""
        moved = self._scramble((self._scramble(x, size, form, False) + 1) % size, size, form, True)
        if (self._scramble(moved, size, form, False) - 1) % size != self._scramble(x, size, form, False):
            raise ValueError("two values share a surrogate")
        return moved

    def same_shape(self, text: str, kind: str, alphabets: tuple[str, ...] = (_DIGITS, _LOWER, _UPPER)) -> str:
        """Another text with a character of the same class at each place; signs stay.

        A long text is taken in pieces, each moved in an order of its own that depends on the
        pieces before it, so texts that differ anywhere still get different surrogates.
        """
        pieces, before = [], hashlib.sha256()
        for at in range(0, len(text), PIECE):
            piece = text[at : at + PIECE]
            pieces.append(self._piece(piece, kind + (before.hexdigest() if at else ""), alphabets))
            before.update(piece.encode("utf-8", "replace"))
        return "".join(pieces)

    def _piece(self, text: str, kind: str, alphabets: tuple[str, ...]) -> str:
        classes = [next((a for a in alphabets if c in a), c) for c in text]
        x, size = 0, 1
        for c, a in zip(text, classes):
            x, size = x * len(a) + a.index(c), size * len(a)
        if size == 1:
            return text
        x = self._move(x, size, kind + "".join(a[0] if len(a) > 1 else a for a in classes))
        out = []
        for a in reversed(classes):
            x, i = divmod(x, len(a))
            out.append(a[i])
        return "".join(reversed(out))

    def email(self, text: str) -> str:
        """Same shape; the top level and domains reserved for examples stay."""
        local, domain = text.rsplit("@", 1)
        kept = _RESERVED.search(domain).start()
        return f"{self.same_shape(local, 'local')}@{self.same_shape(domain[:kept], 'domain') if kept else ''}{domain[kept:]}"

    def phone(self, text: str) -> str:
        """Same layout, country code and leading trunk prefix."""
        code = regex.match(r"\+\d{1,3}(?=\D)|\+\d|1(?=[ .-])|", text).end()
        return text[:code] + self.same_shape(text[code:], "phone")

    def card(self, text: str) -> str:
        """Same layout and first digit; a valid check digit stays valid, a wrong one wrong."""
        moved = text[0] + self.same_shape(text[1:-1], "card")
        return moved + str((int(text[-1]) - _check_digit(text[:-1]) + _check_digit(moved)) % 10)

    def ip(self, text: str) -> str:
        """Another address."""
        x = int.from_bytes(bytes(map(int, text.split("."))))
        return ".".join(map(str, self._move(x, 1 << 32, "ip").to_bytes(4)))

    def secret(self, text: str) -> str:
        """Same shape; hexadecimal stays hexadecimal."""
        return self.same_shape(text, "secret", (_HEX,) if set(text) <= set(_HEX) else (_DIGITS, _LOWER, _UPPER))

    def ssn(self, text: str) -> str:
        """Same layout."""
        return self.same_shape(text, "ssn")

    def name(self, word: str) -> str:
        """A pronounceable name of the same script, gender and case; an initial stays one.

        The word alone decides, so a name has one surrogate in all texts. Numbers all words
        over the script's letters, and all words made of syllables, by length, and pairs them
        within each length of syllables.
        """
        low = word.lower()
        if len(word) == 1:
            return self.same_shape(word, "initial", tuple(s for letters, *_ in SCRIPTS for s in (letters, letters.upper())))
        for mark in "'’":
            if mark in word:
                return mark.join(self.name(part) if part else "" for part in word.split(mark))
        gender = _GENDERS.get(low, "f" if low[-1] in "aаα" else "")
        at = next((i for i, s in enumerate(SCRIPTS) if set(low) <= set(s[0])), None)
        if at is None:
            return self.same_shape(word, "name", tuple(s for letters, *_ in SCRIPTS for s in (letters, letters.upper())))
        letters, consonants, vowels = SCRIPTS[at]
        syllables = [c + v for c in consonants for v in vowels]
        x = 0
        for c in low:
            x = x * len(letters) + letters.index(c) + 1
        first, size, n = 1, len(syllables), 1
        while x >= first + size:
            first, size, n = first + size, size * len(syllables), n + 1
        x = self._move(x - first, size, f"name{at}{gender}")
        parts = []
        for _ in range(n):
            x, i = divmod(x, len(syllables))
            parts.append(syllables[i])
        moved = "".join(parts) + ENDINGS[gender][at]
        return moved.upper() if word.isupper() else moved.capitalize()


def _check_digit(digits: str) -> int:
    """The Luhn digit that completes a card number."""
    values = [int(c) for c in digits if c.isdigit()]
    doubled = (2 * d - 9 * (d > 4) for d in values[::-2])
    return -(sum(doubled) + sum(values[-2::-2])) % 10


def _find_emails(text: str) -> Iterator[tuple[int, int, str]]:
    """Addresses around each @; only what surrounds the sign is looked at."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = max(done, at - LOCAL_LENGTH)
        local, domain = _LOCAL.search(text[start:at]), _DOMAIN.match(text[at + 1 : at + 1 + DOMAIN_LENGTH])
        if local and local[0] and domain:
            yield start + local.start(), at + 1 + domain.end(), "email"
        done, at = at + 1, text.find("@", at + 1)


def _find_names(text: str) -> Iterator[tuple[int, int, str]]:
    """Names after a title or that begin with a common given name, and the same words elsewhere."""
    names = set()
    for m in _PERSON.finditer(text):
        for part in _PART.finditer(m["name"]):
            if len(part[0]) > 1:
                names.add(part[0])
            else:
                yield m.start("name") + part.start(), m.start("name") + part.end(), "name"
    if names:
        for m in regex.finditer(r"\b(?:\L<names>)\b", text, names=list(names)):
            yield *m.span(), "name"


def find_entities(text: str, surrogates: Surrogates) -> list[Entity]:
    """All personal data in a text, in order and without overlap.

    People are recognised by a title or a common given name in front; their names are then
    replaced wherever they stand in the text. Where two finds overlap, the one that starts
    first counts, then the longer one, and the rest of the other is still replaced.
    """
    found = [*_find_emails(text), *_find_names(text)]
    if _HINT.search(text):
        found += ((*m.span(m.lastgroup), m.lastgroup) for m in _PATTERN.finditer(text))
    kept, done, known = [], 0, {}
    for start, end, kind in sorted(found, key=lambda f: (f[0], -f[1])):
        if end <= done:
            continue
        value = text[max(start, done) : end]
        whole = start >= done or kind == "email"
        if (value, kind, whole) not in known:
            known[value, kind, whole] = getattr(surrogates, kind)(value) if whole else surrogates.same_shape(value, kind)
        kept.append(Entity(max(start, done), end, kind, known[value, kind, whole]))
        done = end
    return kept


def replace_entities(text: str, entities: list[Entity]) -> str:
    """The text with each entity's surrogate in its place."""
    parts, at = [], 0
    for e in entities:
        parts += [text[at : e.start], e.surrogate]
        at = e.end
    return "".join([*parts, text[at:]])


def pseudonymize(docs: DataFrame, key: str, text_column: str = "text", entities_column: str | None = "entities") -> DataFrame:
    """All columns, with surrogates in the text, and a list of what was replaced.

    The list holds start and end in the original text, kind and surrogate; leave it out
    with `entities_column=None`. NULL texts stay NULL with an empty list, repeated rows get
    equal results, and the work grows with a text's length alone, whatever it holds. Keep
    the key secret and stable: it and the value alone decide a surrogate.
    """
    names = [c for c in docs.columns if c != entities_column]
    at = names.index(text_column)
    found_type = T.ArrayType(T.StructType.fromDDL("start int, end int, kind string, surrogate string"))
    arrow_type = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string()), ("surrogate", pa.string())]))

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        surrogates = Surrogates(key.encode())
        for batch in batches:
            texts, lists = [], []
            for value in batch.column(at):
                text = value.as_py()
                entities = find_entities(text, surrogates) if text else []
                texts.append(replace_entities(text, entities) if entities else text)
                lists.append([vars(e) for e in entities])
            columns = list(batch.columns)
            columns[at] = pa.array(texts, pa.string())
            out = names
            if entities_column:
                columns.append(pa.array(lists, arrow_type))
                out = [*names, entities_column]
            yield pa.RecordBatch.from_arrays(columns, out)

    rows = docs.select(*(docs[c] for c in names))
    schema = T.StructType(list(rows.schema.fields))
    return rows.mapInArrow(replace, schema.add(entities_column, found_type) if entities_column else schema)
