"""The filter audit against filters that are really applied one after another."""

import re
from itertools import permutations

from topicflow.llm import audit

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def fails(text, earlier):
    words = WORD.findall(text)
    return {
        "A": len(words) < 100,
        "B": 100 * len(set(words)) < 80 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
        "D": bool(re.search(r"[#$%&*|]", text)),
        "E": text in earlier,
    }


def made_up_texts():
    long = " ".join(f"w{i}" for i in range(120))
    texts = [long, long + " #", "word " * 130, "SHOUT " * 110, "short", None, "", "short", long, "A B", "é|" * 40, "\x1c \x85é"]
    return texts + [f"{long} {i % 7}" for i in range(30)] + ["word " * 130, "x" * 50_000]


def plain_audit(rows, labels):
    """All counts by removing documents step by step."""
    seen, checked = set(), []
    for doc_id, text, lang in sorted(rows, key=lambda r: r[0]):
        checked.append((doc_id, lang or "", fails(text or "", seen)))
        seen.add(text or "")
    expected, taken = {}, {}
    for part in {c[1] for c in checked}:
        docs = [c for c in checked if c[1] == part]
        for order in permutations("ABCDE"):
            left = docs
            for step, f in enumerate(order, 1):
                gone = [d for d in left if d[2][f]]
                left = [d for d in left if not d[2][f]]
                taken[part, f] = taken.get((part, f), 0) + len(gone)
                expected[part, "".join(order), step] = (
                    len(left), len(gone), sum(d[2][f] for d in docs) - len(gone),
                    sum(d[2][f] and sum(d[2].values()) == 1 for d in docs),
                    sum(labels.get(d[0], (0, 0))[0] == 1 for d in gone), sum(labels.get(d[0], (0, 0))[1] == 1 for d in gone),
                )
    return {key: (*value, taken[key[0], key[1][key[2] - 1]]) for key, value in expected.items()}


def test_audit_equals_applying_the_filters(spark):
    rows = [(i * 3, t, ("en", None, "", "de")[i % 4]) for i, t in enumerate(made_up_texts())]
    labels = {i: ((i // 3) % 2, int(i % 5 == 0)) for i, _, _ in rows if i % 4}
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], "doc_id long, text string, lang string, part int, failed int").repartition(4)
    marks = spark.createDataFrame([(i, *m) for i, m in labels.items()], "doc_id long, quality int, toxic int")
    found = audit.audit_steps(audit.count_failures(docs, marks)).collect()
    assert {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in found} == plain_audit(rows, labels)
    assert len(found) == 3 * 600


def test_empty_table_and_rows_without_id(spark):
    marks = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    docs = spark.createDataFrame([(None, "a", "x"), (5, "a", "x"), (5, "a", "x"), (None, None, "x")], "doc_id long, text string, lang string")
    assert audit.audit_steps(audit.count_failures(docs.limit(0), marks)).collect() == []
    failed = {r.failed: r.docs for r in audit.count_failures(docs, marks).collect() if r.docs}
    assert failed == {1: 2, 1 | audit.REPEATED: 2}


def test_shares_are_the_mean_over_all_orders():
    players = 4
    values = [(s * 37 + 11) % 101 if s else 0 for s in range(1 << players)]
    for i, weights in enumerate(audit.fair_shares(players)):
        total = 0
        for order in permutations(range(players)):
            before = sum(1 << k for k in order[: order.index(i)])
            total += values[before | 1 << i] - values[before]
        assert sum(w * v for w, v in zip(weights, values)) == total
