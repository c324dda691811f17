"""Operators that look at one text at a time, against plain versions on small rows."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from reachlab.llm import decontamination, language_model, repeated_text, toxicity
from reachlab.llm.hash_arrays import pack, shared_folder, unpack

ODD_TEXTS = [None, "", " ", "word", "word", "\x00 é ﬁ 漢字", "a b " * 30_000]


def odd_documents(spark):
    """Nulls, empty and very long texts, repeated rows, and a column named like an output."""
    rows = [(i if i != 3 else None, t, "mine") for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, score string")


# Benchmark passages

def plain_contamination(text, items):
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    words, hit, names = split(text), set(), set()
    for item, passage in items:
        own = split(passage)
        for i in range(max(len(own) - 9, 1) if own else 0):
            window = own[i : i + 10]
            for at in range(len(words) - len(window) + 1):
                if words[at : at + len(window)] == window:
                    hit |= set(range(at, at + len(window)))
                    names.add(str(item))
    return len(words), len(hit), len(names), hashlib.sha256(",".join(sorted(names)).encode()).hexdigest(), bool(hit)


@pytest.mark.parametrize("limit", [decontamination.BROADCAST_BYTES, 0])
def test_contamination_equals_plain_search(spark, limit):
    r = random.Random(3)
    text = lambda n: "".join(r.choice(["Ab", "c", "dé", "9"]) + r.choice([" ", ", ", "\n"]) for _ in range(n))
    items = [(10, text(12)), (9, text(3)), (2, text(25)), (7, ""), (8, None)]
    docs = [(i, text(40)) for i in range(30)]
    docs += [(100 + i, f"{text(5)}{p}{text(5)}") for i, (_, p) in enumerate(items) if p] + [(200, None), (201, "")]
    found = decontamination.find_contamination(spark.createDataFrame(docs, "doc_id long, text string"),
                                               spark.createDataFrame(items, "item_id long, text string"), broadcast_bytes=limit)
    got = {r["row"]["doc_id"]: tuple(r)[1:6] for r in found.collect()}
    assert got == {i: plain_contamination(t, items) for i, t in docs}


def test_passages_are_cut_from_texts(spark):
    passage = "one two three four five six seven eight nine ten eleven"
    docs = spark.createDataFrame([(1, f"Before it. {passage.upper()}! After.")], "doc_id long, text string")
    items = spark.createDataFrame([(1, passage)], "item_id long, text string")
    assert decontamination.find_contamination(docs, items, keep_text=True).first()["clean_text"] == "Before it. ! After."


def test_contamination_of_odd_rows(spark):
    items = spark.createDataFrame([(None, "word")], "item_id long, text string")
    rows = decontamination.find_contamination(odd_documents(spark), items, ["doc_id", "score"]).collect()
    assert sorted(r["n_hit"] for r in rows) == [0, 0, 0, 0, 0, 1, 1]
    assert all(r["row"]["score"] == "mine" for r in rows)
    assert decontamination.find_contamination(odd_documents(spark).limit(0), items).count() == 0
    assert not any(r["n_hit"] for r in decontamination.find_contamination(odd_documents(spark), items.limit(0)).collect())


# Repeated strings

def test_repeats_equal_plain_search(spark):
    r = random.Random(8)
    shared = ["".join(r.choices("abé \n", k=n)) for n in (70, 90, 150, 300)]
    texts = ["".join(r.choice([*shared, "".join(r.choices("xyz", k=50))]) for _ in range(r.randint(0, 6))) for _ in range(50)]
    texts += [None, "", "q" * 500, shared[2]]
    length, raw = 80, [(t or "").encode() for t in texts]
    count = Counter(t[i : i + length] for t in raw for i in range(len(t) - length + 1))
    want = []
    for t in raw:
        keep = bytearray(b"\x01" * len(t))
        for i in range(len(t) - length + 1):
            if count[t[i : i + length]] > 1:
                keep[i : i + length] = bytes(length)
        want.append((len(t), len([x for x in bytes(keep).split(b"\x01") if x]), bytes(b for b, k in zip(t, keep) if k)))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = repeated_text.remove_repeats(docs, length=length).orderBy("row.doc_id").collect()
    assert [(g["n_bytes"], len(g["spans"]), bytes(g["kept"])) for g in got] == want
    assert repeated_text.remove_repeats(docs.limit(0)).count() == 0


def test_long_texts_are_read_in_pieces(monkeypatch):
    monkeypatch.setattr(repeated_text, "PIECE", 64)
    text = bytes(random.Random(1).choices(range(256), k=700))
    found = [bytes(p.content[at : at + 100]) for p in repeated_text.pieces_of([text, b"short"], 100) for at in repeated_text.inside(p, 100)]
    assert found == [text[i : i + 100] for i in range(601)]


# Language model

def plain_model(train, texts, order):
    """Interpolated modified Kneser-Ney, written with dictionaries."""
    split = lambda t: [*(t or "").lower().split(), "</s>"]

    def grams(text):
        tokens = ["<s>"] * (order - 1) + split(text)
        return [tuple(tokens[i : i + order]) for i in range(len(tokens) - order + 1)]

    def discounts(values):
        n = [sum(v == k for v in values) for k in (1, 2, 3, 4)]
        if 0 in n:
            return [0, 0.5, 1, 1.5]
        y = n[0] / (n[0] + 2 * n[1])
        return [0, *(min(max(k - (k + 1) * y * n[k] / n[k - 1], 0.1 * k), 0.95 * k) for k in (1, 2, 3))]

    counts = [Counter(g for t in train for g in grams(t))]  # longest first
    while len(counts) < order:
        counts.append(Counter(g[1:] for g in counts[-1]))
    after = [defaultdict(list) for _ in counts]
    for level, found in zip(after, counts):
        for gram, n in found.items():
            level[gram[:-1]].append(n)
    cut = [discounts(c.values()) for c in counts]
    words = len({w for t in train for w in split(t)})

    def chance(gram, level=0):
        if level == order:
            return 1 / (words + 1)
        lower, others, n = chance(gram[1:], level + 1), after[level][gram[:-1]], counts[level][gram]
        d = cut[level]
        return (n - d[min(n, 3)] + sum(d[min(v, 3)] for v in others) * lower) / sum(others) if others else lower
    return [sum(math.log10(chance(g)) for g in grams(t)) for t in texts]


@pytest.mark.parametrize("order", [2, 3])
def test_model_equals_plain_version(spark, order):
    r = random.Random(4)
    texts = [" ".join(r.choices(["A", "b", "c", "dd", "e", "f", "g" * r.randint(1, 9)], k=r.randint(0, 40))) for _ in range(80)]
    train, other = [*texts[:60], "c " * 700], [*texts[60:], None, "unseen words only", "x " * 5000]
    model = language_model.train(spark.createDataFrame([(t,) for t in train], "text string"), shared_folder(spark), order)
    found = language_model.score(spark.createDataFrame(list(enumerate(train + other)), "doc_id long, text string"), model)
    rows = found.orderBy("row.doc_id").collect()
    assert np.allclose([x["score"] for x in rows], plain_model(train, train + other, order))
    assert model.tokens == sum(len(t.split()) + 1 for t in train)
    assert [x["n_tokens"] for x in rows] == [len((t or "").split()) + 1 for t in train + other]


def test_model_of_odd_rows(spark):
    docs = odd_documents(spark)
    model = language_model.train(docs, shared_folder(spark))
    rows = language_model.score(docs, model, ["score"]).collect()
    assert len(rows) == len(ODD_TEXTS) and all(r["score"] < 0 and r["row"]["score"] == "mine" for r in rows)
    nothing = language_model.train(docs.limit(0), shared_folder(spark))
    assert {r["score"] for r in language_model.score(docs, nothing).collect()} == {0.0}
    assert language_model.score(docs.limit(0), model).count() == 0


def test_pair_keys_can_be_reversed():
    left, right = np.random.default_rng(0).integers(0, (1 << 32) - 1, (2, 1000))
    assert [x.tolist() for x in language_model.pair_words(language_model.pair_keys(left, right))] == [left.tolist(), right.tolist()]
    assert (unpack(pack(left)) == left).all()


# Toxicity; all insults and texts are made up for the test.

def labelled(spark, n=400):
    r = random.Random(2)
    rows, labels = [], []
    for i in range(n):
        words = r.choices(["gora", "melu", "tiko", "sanu", "pelo", "niva"], k=r.randint(20, 60))
        bad = i % 4 == 0
        if bad:
            for _ in range(3):
                words.insert(r.randrange(len(words)), r.choice(["blarg", "Blargest", "bl4rg", "blаrg"]))
        elif i % 40 == 5:
            words.insert(r.randrange(len(words)), "blarg festival")
        rows.append((i, " ".join(words)))
        labels.append((i, int(bad)))
    return spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, toxic int")


def test_held_out_accuracy(spark):
    docs, labels = labelled(spark)
    model = toxicity.learn(docs, labels.where("doc_id % 5 <> 1"))
    found = toxicity.score(docs.where("doc_id % 5 = 1"), model).select("row.doc_id", "predicted").join(labels, "doc_id")
    assert found.where("predicted = toxic").count() >= 0.95 * found.count() > 0


def test_harmless_phrases_take_the_weight_back():
    weights = {" blarg": 5.0}
    toxicity.add_exceptions(weights, [" blarg festival ", " the blarg festival "])
    known = toxicity.automaton(weights)
    assert toxicity.density(toxicity.fold("the Blarg festival"), known) == 0
    assert toxicity.density(toxicity.fold("you Bl4rgest!"), known) > 0


def test_toxicity_of_odd_rows(spark):
    docs, labels = labelled(spark)
    rows = toxicity.score(odd_documents(spark), toxicity.learn(docs, labels), ["score"]).collect()
    assert len(rows) == len(ODD_TEXTS) and {r["predicted"] for r in rows} == {0}
    none = toxicity.learn(docs, labels.where("doc_id < 0"))
    assert none.weights == {} and toxicity.score(docs, none).where("predicted = 0").count() == docs.count()
    assert toxicity.score(docs.limit(0), none).count() == 0


def test_matched_weight_equals_plain_search():
    """Made-up words stand for insults."""
    r = random.Random(9)
    weights = {" grol": 3.0, " snib": 2.5, " snibbet": 4.0, " old grol ": -3.0, " grolhat ": -3.0}
    patterns = toxicity.automaton(weights)
    for _ in range(300):
        words = r.choices(["grol", "gr0l", "ѕnib", "SNIBBETS", "old", "grolhat", "ingrol", "fine", "a-b", "7"], k=r.randrange(12))
        folded = toxicity.fold(r.choice([" ", "  ", ", "]).join(words))
        total = sum(w for at in range(len(folded)) for p, w in weights.items() if folded.startswith(p, at))
        assert toxicity.density(folded, patterns) == pytest.approx(math.log1p(max(total, 0) * 100 / max(len(folded.split()), 1)))
