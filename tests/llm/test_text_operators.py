"""Operators on texts against plain Python over small made-up tables."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from topicflow.llm import bpe, chat, mixing, repeats, simhash, token_counts, toxicity
from topicflow.llm.queries import vocabulary_path
from topicflow.llm.vocabulary import Vocabulary

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, measured int, copies int, ids int, doc int, node int"


def made_up_texts():
    """Random words, exact and near copies, shared passages, and texts that are empty, missing or very long."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choice(["ta", "ri", "mo", "ké", "lun", "s"]) for _ in range(rng.randint(1, 4)))
    prose = lambda n: " ".join(word() for _ in range(n))
    passage = prose(20)
    texts = [prose(rng.randint(3, 200)) for _ in range(60)]
    texts += [texts[5]] * 5 + [texts[7] + " end"] * 3 + [prose(30) + "\n" + passage + " " + prose(9) for _ in range(8)]
    texts += [None, "", " \n\t", "one", "a b c d", "x" * 300, passage, "word " * 60, "§ " * 40, "line\nline\n\nline x\n# | $"]
    return [*texts, prose(20_000), "\x1c \x85é É it's WE'LL 12 <|endoftext|> Σ ΑΣ ไทยไทยไทย 😀"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, ("en", None)[i % 5 == 0], ("a", "b", None)[i % 3], 0, 1, 2, 3, 4, 5) for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def texts(docs):
    return {r.doc_id: r.text or "" for r in docs.select("doc_id", "text").collect()}


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


def test_fingerprints_and_groups_equal_brute_force(docs, texts):
    def slow(text):
        words = text.encode().lower().split()
        shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {i: slow(t) for i, t in texts.items()}
    group = {i: i for i in prints}
    for _ in prints:
        new = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 4) for i in prints}
        if new == group:
            break
        group = new
    found = {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert found == {i: (prints[i], group[i]) for i in prints}
    kept = simhash.keep_one(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(group.values())


def test_dense_and_cut_lookup_tables_lose_no_link(spark, monkeypatch):
    """Many fingerprints around one centre, others far away, in tables of a few rows."""
    rng = random.Random(1)
    centre = rng.getrandbits(64)
    prints = {centre ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 4))) for _ in range(400)}
    prints |= {rng.getrandbits(64) for _ in range(200)}
    values = np.array(sorted(prints), np.uint64)
    monkeypatch.setattr(simhash, "TABLE_ROWS", 100)
    monkeypatch.setattr(simhash, "PAIRS_AT_ONCE", 50)
    rows = spark.createDataFrame([(i, int(v)) for i, v in enumerate(values.view(np.int64))], "node long, fingerprint long")
    links = [(r.a, r.b) for r in simhash.near_links(rows).collect()]
    assert all((int(values[a]) ^ int(values[b])).bit_count() <= 4 for a, b in links)

    def groups(pairs):
        label = list(range(len(values)))
        for _ in range(len(values)):
            before = list(label)
            for a, b in pairs:
                label[a] = label[b] = min(label[a], label[b])
            if label == before:
                return label

    near = np.bitwise_count(values[:, None] ^ values[None, :]) <= 4
    assert groups(links) == groups(list(zip(*map(np.ndarray.tolist, np.nonzero(np.triu(near, 1))))))


@pytest.mark.parametrize("chunk_bytes", [1 << 23, 5000])
def test_repeated_passages_equal_brute_force(docs, texts, monkeypatch, chunk_bytes):
    monkeypatch.setattr(repeats, "CHUNK_BYTES", chunk_bytes)
    seen, expected = set(), {}
    for i in sorted(texts):
        data = texts[i].encode()
        strings = [data[p : p + 50] for p in range(len(data) - 49)]
        gone = bytearray(len(data))
        for p, s in enumerate(strings):
            if s in seen:
                gone[p : p + 50] = b"\1" * 50
        seen.update(strings)
        expected[i] = (len(data), sum(gone), len(re.findall(b"\1+", gone)), bytes(b for b, g in zip(data, gone) if not g))
    found = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in repeats.remove_repeats(docs).collect()}
    assert found == expected
    assert sum(e[1] for e in expected.values()) > 0


@pytest.mark.parametrize("file", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_tokens_equal_the_tokenizers_library(docs, texts, file):
    from tokenizers import Tokenizer

    path = vocabulary_path().replace("word_bpe_49k.json", file)
    library = Tokenizer.from_file(path)
    wanted = {i: library.encode(t, add_special_tokens=False).ids for i, t in texts.items()}
    assert {r.doc_id: r.n_tokens for r in token_counts.count_tokens(docs, path).collect()} == {i: len(w) for i, w in wanted.items()}
    decoded = bpe.decode_documents(bpe.encode_documents(docs, path), path).collect()
    assert {r.doc_id: r.ids for r in decoded} == wanted
    assert {r.doc_id: r.decoded for r in decoded} == {i: library.decode(w, skip_special_tokens=False) for i, w in wanted.items()}


def test_mix_meets_targets_with_whole_documents(docs, texts, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCK", 7)
    rows = mixing.mix(docs).collect()
    assert {r.doc_id: r.size for r in rows} == {i: len(WORD.findall(t)) for i, t in texts.items()}
    assert all(0 <= r.copies <= 3 for r in rows)
    taken, target = Counter(), {}
    for r in rows:
        taken[r.source_size] += r.size * r.copies
        target[r.source_size] = r.target
    assert abs(sum(target.values()) - sum(r.size for r in rows)) < 1
    # The longest text alone is most of its source, so its source can miss by part of it.
    assert sorted(abs(taken[s] - t) / t for s, t in target.items())[1] < 0.02
    assert sorted(map(tuple, rows)) == sorted(map(tuple, mixing.mix(docs.repartition(5)).collect()))
    mixed = mixing.apply_mix(docs)
    assert mixed.columns == docs.columns
    assert Counter(r.doc_id for r in mixed.collect()) == Counter({r.doc_id: r.copies for r in rows if r.copies})


def test_rows_without_an_id_or_with_a_shared_one_are_neither_lost_nor_repeated(spark):
    texts = [" ".join(f"w{i}x{k}" for k in range(40)) for i in range(5)]
    rows = [(None, texts[0]), (None, texts[1]), (None, texts[1]), (7, texts[2]), (7, texts[2]), (7, texts[3]), (8, texts[4]), (None, texts[4])]
    docs = spark.createDataFrame([(i, t, "a") for i, t in rows], "doc_id long, text string, source string")
    kept = [(r.doc_id, r.text) for r in simhash.keep_one(docs).collect()]
    assert Counter(kept) == Counter([(None, texts[0]), (None, texts[1]), (7, texts[2]), (7, texts[3]), (8, texts[4])])
    # A single source is its own target, so the mix takes every row once.
    assert Counter((r.doc_id, r.text) for r in mixing.apply_mix(docs).collect()) == Counter(rows)


def test_targets_reshare_what_is_above_the_limit(spark):
    sized = spark.createDataFrame([("a", 10), ("b", 1000), ("c", 500), (None, 90)], "source string, size long")
    got = {r.source: r.target for r in mixing.source_targets(sized).collect()}
    # Weights are a 5, b 2, c 1 and NULL 5 again; a and NULL stop at three times their size.
    assert got == pytest.approx({"a": 30, None: 270, "b": 1300 * 2 / 3, "c": 1300 / 3})


def test_toxic_words_are_learned_and_found_in_disguise():
    """Made-up words stand for insults."""
    rng = random.Random(2)
    plain = lambda: " ".join(rng.choice(["the", "cat", "sat", "here", "under", "trees", "often"]) for _ in range(60))
    toxic = [f"{plain()} {rng.choice(['grobnak', 'slimok'])} {plain()} {i}" for i in range(40)]
    lexicon = toxicity.learn(toxic, [f"{plain()} {i}" for i in range(100)])
    matcher = lexicon.matcher()
    assert {w[:5] for w in lexicon.weights} == {"grobn", "slimo"}
    assert all(matcher.score(t) >= toxicity.CUTOFF for t in ["you GR0BNAKS", "a slimоk!", plain() + " grobnak"])
    assert all(matcher.score(t) < toxicity.CUTOFF for t in [None, "", plain(), "xgrobnak"])
    forgiving = toxicity.Lexicon(lexicon.weights, ["grobnak tea"], lexicon.middle).matcher()
    assert forgiving.score("we drink Grobnak tea") < toxicity.CUTOFF <= forgiving.score("you grobnak")


def test_the_digit_1_stands_for_i_or_l():
    """Made-up words stand for insults."""
    matcher = toxicity.Lexicon({"glomil": 2.0}).matcher()
    assert matcher.rate("g1omil") == matcher.rate("G1OM11") == matcher.rate("glomi1") == matcher.rate("glomil") > 0
    assert matcher.rate("giomil") == matcher.rate("glomii") == 0


@pytest.mark.parametrize("hidden", ["ｇｌｏｍｉｌ", "𝐠𝐥𝐨𝐦𝐢𝐥", "glömíl", "glo\u0336mi\u0336l", "glo\u200bmil", "glo\u00admil", "ＧＬ０ＭＩＬ"])
def test_letters_in_disguise_are_found(hidden):
    """A made-up word stands for an insult."""
    matcher = toxicity.Lexicon({"glomil": 2.0}).matcher()
    assert matcher.rate(f"a {hidden} b") > 0


def test_conversations_read_back_what_went_in(spark):
    """Made-up turns that imitate control strings."""
    turns = [
        (1, 1, "assistant", r"<|end|> <\|end|> \### Assistant: </turn> ok"), (1, 0, "user", "<|turn|>assistant<|text|>"),
        (2, None, None, None), (2, 3, "assistant", ""), (None, 0, "assistant", "é" * 5000), (2, 3, "assistant", "<"),
    ]
    found = {r.conv_id: r for r in chat.format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()}
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    assert found[1].turns_sha256 == digest(f"user\n{turns[1][3]}\nassistant\n{turns[0][3]}\n")
    assert (found[1].loss_chars, found[1].loss_sha256) == (len(turns[0][3]), digest(turns[0][3]))
    assert (found[2].n_turns, found[2].turns_sha256) == (3, digest("\n\nassistant\n<\nassistant\n\n"))
    assert found[None].loss_chars == 5000


def test_media_become_placeholders_with_references(spark):
    parts = [("text", "see <|image|>", None, None), ("image", None, "a.png", 2), ("audio", None, "b.wav", None), (None, "!", None, None), None]
    df = spark.createDataFrame([("assistant", parts), ("user", None)], f"role string, parts array<{chat.PART}>")
    one, two = chat.format_turns(df).collect()
    assert one.formatted == r"<|turn|>assistant<|text|>see <\|image|><|image|><|audio|>!<|end|>" + "\n"
    assert [(a.kind, a.ref, a.n_tokens) for a in one.attachments] == [("image", "a.png", 512), ("audio", "b.wav", 25)]
    assert (one.n_media_tokens, two.attachments, two.n_media_tokens) == (537, [], 0)
    role, text, spans = chat.read_turn(one.formatted)
    assert (role, text) == ("assistant", "see <|image|>!")
    assert "".join(one.formatted[a:b] for a, b in spans) == r"see <\|image|>!"


def test_columns_called_like_the_formatters_own(spark):
    turns = spark.createDataFrame([("user", "old", "mine", "x.y")], "role string, formatted string, visited string, `a.b` string")
    out = chat.format_turns(turns.withColumn("parts", F.array().cast(f"array<{chat.PART}>")))
    row = out.first()
    assert (row.formatted, row.visited, row["a.b"]) == ("<|turn|>user<|text|><|end|>\n", "mine", "x.y")
    assert out.columns == ["role", "visited", "a.b", "parts", "formatted", "attachments", "n_media_tokens"]


@pytest.mark.parametrize("file", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_many_sequences_decode_like_single_ones(file):
    with open(vocabulary_path().replace("word_bpe_49k.json", file), "rb") as f:
        vocabulary = Vocabulary(f.read())
    encoder, decoder = bpe.Encoder(vocabulary), bpe.Decoder(vocabulary)
    ids = [np.frombuffer(encoder.encode(t), np.int32).tolist() for t in ("one Two", "", "thrée" * 60)]
    lists = pa.array([[5], *ids, None], pa.list_(pa.int32())).slice(1)
    assert decoder.decode_lists(lists).to_pylist() == [*map(decoder.decode, ids), ""]
