"""Text columns: the combined post text and the two tokenizers.

The classifier splits on single white-space characters and keeps punctuation;
reports use a word analyzer (lower-case, Unicode word runs, English stop words).
Both are native column expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Word runs of the report analyzer: letters with inner . : ' ’, digits with
# inner . , ; ' ’, or underscores / combining marks; adjacent runs join.
# Possessive repeats keep the matcher from going back, so texts of any length are safe.
TERM_PATTERN = r"(?:\p{L}++(?:[.:'’]\p{L}++)*+|\p{N}++(?:[.,;'’]\p{N}++)*+|[_\p{M}]++)++"

# English stop words the analyzer removes from every text field except the title.
STOP_WORDS = (
    "a an and are as at be but by for if in into is it no not of on or such "
    "that the their then there these they this to was will with"
).split()

# The white-space characters the classifier splits on, one at a time.
WHITESPACE_CLASS = "[ \\t\\n\\x0B\\f\\r]"

TEXT_FIELDS = ["title", "selftext", "ocr_text", "caption_text"]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def all_text(*cols) -> Column:
    """Space-join the parts, skipping NULLs and keeping empty strings.

    All parts NULL gives the empty string.
    """
    parts = cols or TEXT_FIELDS
    return F.concat_ws(" ", *[_col(c) for c in parts])


def training_text(title="title", selftext="selftext", ocr="ocr_text", caption="caption_text") -> Column:
    """The classifier's training text: like `all_text`, but a NULL selftext counts as ''."""
    return F.concat_ws(" ", _col(title), F.coalesce(_col(selftext), F.lit("")), _col(ocr), _col(caption))


def analyze(col, stop_words: list[str] | None = None) -> Column:
    """Report tokens: lower-cased word runs in order, repeats kept, stop words dropped.

    NULL input gives NULL; an empty or punctuation-only value gives [].
    """
    tokens = F.regexp_extract_all(F.lower(_col(col)), F.lit(TERM_PATTERN), 0)
    if stop_words:
        stop = F.array(*[F.lit(w) for w in stop_words])
        tokens = F.filter(tokens, lambda t: ~F.array_contains(stop, t))
    return tokens


def post_terms(col) -> Column:
    """Distinct report terms of a text, stop words removed: what term clouds count."""
    return F.array_distinct(analyze(col, STOP_WORDS))


def classifier_tokens(col) -> Column:
    """Lower-case and split at each single white-space character.

    Leading and inner empty tokens are kept and trailing ones dropped: cutting
    trailing white space before the split drops exactly those. A text with no
    white space is one token (so '' gives ['']); an all-white-space text gives
    []; NULL gives [].
    """
    text = F.lower(_col(col))
    trimmed = F.regexp_replace(text, WHITESPACE_CLASS + "+$", "")
    parts = F.split(trimmed, WHITESPACE_CLASS, -1)
    empty = F.array().cast("array<string>")
    return F.when(text.isNull(), empty).when((text != "") & (trimmed == ""), empty).otherwise(parts)


def join_fragments(col) -> Column:
    """Space-join a list of text fragments, skipping NULL elements; NULL or [] gives ''."""
    return F.coalesce(F.array_join(_col(col), " "), F.lit(""))
