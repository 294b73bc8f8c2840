"""Surrogates for personal data. All people, numbers, addresses and credentials here are made up."""

import random
import re
import time
from collections import Counter

import pytest

from topicflow.llm import pii

def test_surrogates_keep_type_distinctness_and_coreference():
    """The people, numbers and credentials here are made up."""
    surrogates = pii.Surrogates(b"key")
    text = (
        'Ms. Maria Lopez, maria@mail.example.com, +1 (743) 555-3824, 227.5.221.1, 4111 1111 1111 1111, token = "04dbebab91ab85"; '
        "Dr. Lopez and Maria agree. Госпожа Анна Иванова. Version 2.0.1"
    )
    found = pii.find_entities(text, surrogates)
    assert Counter(e.kind for e in found) == {"name": 6, "email": 1, "phone": 1, "ip": 1, "card": 1, "secret": 1}
    by_value = {}
    for e in found:
        value = text[e.start : e.end]
        assert e.surrogate != value and by_value.setdefault(value, e.surrogate) == e.surrogate
    assert len(set(by_value.values())) == len(by_value)
    assert re.fullmatch(r"\+1 \(\d{3}\) \d{3}-\d{4}", by_value["+1 (743) 555-3824"])
    assert re.fullmatch("[а-я]+", by_value["Анна"].lower()) and by_value["Maria"].endswith("na")
    card = by_value["4111 1111 1111 1111"]
    assert pii._check_digit(card[:-1]) == int(card[-1])
    assert pii.replace_entities(text, found).endswith("Version 2.0.1")


@pytest.mark.parametrize("number", ["555 123 4567", "1-800-555-1234", "1 800 555 1234", "800-555-1234"])
def test_phone_numbers_without_a_country_code_are_replaced(number):
    """Made-up numbers."""
    surrogates = pii.Surrogates(b"key")
    (found,) = pii.find_entities(f"call {number}, or not", surrogates)
    assert (found.kind, found.start, found.end) == ("phone", 5, 5 + len(number))
    assert found.surrogate != number and re.sub(r"\d", "0", found.surrogate) == re.sub(r"\d", "0", number)
    assert number[:2] not in ("1-", "1 ") or found.surrogate[:2] == number[:2]
    assert not pii.find_entities("rows 120 340 5600 and 4 555 123 4567", surrogates)


def test_surrogates_never_collide():
    surrogates = pii.Surrogates(b"key")
    words = [f"{a}{b}" for a in "abcdefghij" for b in "abcdefghijklmnopqrstuvwxyz"] + list("abcdefghijklmnopqrstuvwxyz")
    assert len({surrogates.name(w) for w in words}) == len(words)
    assert len({surrogates.same_shape(f"{n:03}", "x") for n in range(1000)}) == 1000


PLANTED = {
    "email": ["maria.lopez@mail.example.com", "x_1%a@y.co.uk", "Bob-7@shop.de"],
    "phone": ["+1 (743) 555-3824", "555 123 4567", "1-800-555-1234"],
    "ip": ["227.5.221.1"],
    "card": ["4111 1111 1111 1111"],
    "ssn": ["219-09-9999"],
}
PEOPLE = ["Mr. {McDonald}", "Ms. {O'Brien}", "Dr. {J}. {Smith}", "MR. {SMITH}", "Mr. {John} {F}. {Kennedy}", "{Susan} {Miller}",
          "Frau {Anna}-{Lena} von {Berg}", "Prof. {Ana} {Maria} {Ruiz} {Vega} {Soto}", "Господин {Иванов}"]


def made_up_texts(surrogates):
    """Texts put together from plain words and planted values, each with what it should become."""
    rng = random.Random(4)
    for _ in range(300):
        given, expected = [], []
        for _ in range(rng.randint(1, 12)):
            what = rng.random()
            if what < 0.5:
                word = rng.choice(["the", "plain", "3.5", "words", "2024-01-05", "é日本", "a@b", "@", "x = 1", "\n\n"])
                given.append(word), expected.append(word)
            elif what < 0.8:
                kind = rng.choice(list(PLANTED))
                value = rng.choice(PLANTED[kind])
                given.append(f"({value})"), expected.append(f"({getattr(surrogates, kind)(value)})")
            else:
                person = rng.choice(PEOPLE)
                given.append(re.sub("[{}]", "", person)), expected.append(re.sub("{(.*?)}", lambda m: surrogates.name(m[1]), person))
        yield " ; ".join(given), " ; ".join(expected)


def test_a_table_gets_the_surrogates_of_its_planted_values(spark):
    texts = [*made_up_texts(pii.Surrogates(b"key")), (None, None), ("", ""), ("word " * 50_000, "word " * 50_000)]
    rows = [(i, t, 1) for i, (t, _) in enumerate(texts)] * 2
    found = pii.pseudonymize(spark.createDataFrame(rows, "doc_id int, text string, start int").repartition(4), "key").collect()
    assert len(found) == len(rows)
    for r in found:
        given, expected = texts[r.doc_id]
        assert r.text == expected, (given, r.text, expected)
        assert all(a.end <= b.start for a, b in zip(r.entities, r.entities[1:]))


def test_overlapping_finds_leave_nothing_behind():
    surrogates = pii.Surrogates(b"key")
    for text in ("Ms. Maria Lopez, Maria.Lopez@mail.example.com", "555 123 4567.bob@x.com", "password: Maria.Lopez@x.com, Dr. Maria"):
        changed = pii.replace_entities(text, pii.find_entities(text, surrogates))
        assert not re.search("Maria|Lopez|bob|4567", changed) and len(changed.split()) == len(text.split())


@pytest.mark.parametrize("unit", ["a", "1-", "a@", "a.", "+1", "Ab1/", "O'", "Mr. ", "token=", "A b"])
def test_time_grows_with_length_alone(unit):
    surrogates = pii.Surrogates(b"key")
    began = time.process_time()
    for text in (unit * (1_000_000 // len(unit)), "Mr. " + unit * (1_000_000 // len(unit)) + "@x.de", "token=" + unit * (1_000_000 // len(unit))):
        pii.find_entities(text, surrogates)
    assert time.process_time() - began < 60


def test_long_values_that_differ_anywhere_get_different_surrogates():
    surrogates = pii.Surrogates(b"key")
    value = "Ab1" * 100
    others = [value[:i] + "z" + value[i + 1 :] for i in (0, 70, 299)]
    assert len({surrogates.secret(v) for v in [value, *others]}) == 4
