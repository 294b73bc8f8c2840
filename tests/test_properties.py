"""Tokenizers against plain-Python implementations on generated text."""

import re

import regex
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from topicflow.functions.text import STOP_WORDS, TERM_PATTERN, analyze, classifier_tokens

ALPHABET = "abcXYZéÜ019.,;:'’_- \t\n\r\x0b\f!?#"
texts = st.lists(st.text(alphabet=ALPHABET, max_size=40), min_size=1, max_size=60)


def split_like_java(text):
    """String.split on one white-space character: trailing empties dropped,
    a text without a match is itself the only token."""
    parts = re.split(r"[ \t\n\x0b\f\r]", text.lower())
    if len(parts) == 1:
        return parts
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def words(text, stop=None):
    found = [m.group(0) for m in regex.finditer(TERM_PATTERN, text.lower())]
    return [w for w in found if not stop or w not in stop]


@settings(max_examples=40, deadline=None, derandomize=True,
          suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=texts)
def test_tokenizers_match_plain_python(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, t string")
    rows = df.select("i", classifier_tokens("t").alias("c"), analyze("t").alias("a"),
                     analyze("t", STOP_WORDS).alias("s")).collect()
    for r in rows:
        text = values[r.i]
        assert r.c == split_like_java(text), text
        assert r.a == words(text), text
        assert r.s == words(text, set(STOP_WORDS)), text
