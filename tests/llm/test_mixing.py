"""Mixtures against targets worked out in plain Python."""

import random
from collections import Counter

import pytest

from reachlab.llm.mixing import mix


def plain_targets(sizes, share, most):
    """Words per source: shares by weight, the excess of full sources dealt out again."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[k % 3] for k, s in enumerate(names)}
    target, left, free = {}, share * sum(sizes.values()), set(names)
    while free:
        unit = left / sum(weight[s] for s in free)
        full = {s for s in free if unit * weight[s] >= most * sizes[s]}
        if not full:
            return target | {s: unit * weight[s] for s in free}
        for s in full:
            target[s] = most * sizes[s]
            left -= target[s]
        free -= full
    return target


@pytest.fixture(scope="module")
def corpus():
    r = random.Random(11)
    rows = [(k, " ".join(["wörd"] * r.randrange(60)), r.choice(["web", "web", "web", "books", "Code", "é", None])) for k in range(900)]
    return rows + [(901, "one " * 5000, "books"), (902, None, "web"), (903, " \t\n", "empty"), (None, "no id", "web"), (7, "twice", "web"), (7, "twice", "web")]


@pytest.mark.parametrize("block", [16, 1000])
def test_sources_reach_their_targets_and_blocks_cover_documents_in_turn(spark, corpus, block):
    documents, taken = mix(spark.createDataFrame(corpus, "doc_id long, text string, source string").repartition(5), block=block)
    documents, taken = documents.collect(), taken.collect()
    sizes = Counter()
    for _, text, source in corpus:
        sizes[source] += len((text or "").split())
    targets = plain_targets(sizes, 1.5, 2)
    assert len(documents) == len(corpus)
    source_of, words = {d.row_no: d.source for d in documents}, Counter()
    covered = {d.row_no: [0] * d.size for d in documents}
    for t in taken:
        words[source_of[t.row_no]] += t.n_words
        for k in range(t.first_word, t.first_word + t.n_words):
            covered[t.row_no][k] += 1
    for d in documents:
        assert d.target == pytest.approx(targets[d.source]) and d.source_size == sizes[d.source]
        assert abs(words[d.source] - d.target) <= 1
        assert all(n in (int(d.target / max(d.source_size, 1)), int(d.target / max(d.source_size, 1)) + 1) for n in covered[d.row_no])


def test_every_stretch_of_the_schedule_keeps_the_proportions(spark, corpus):
    documents, taken = mix(spark.createDataFrame(corpus, "doc_id long, text string, source string"), block=16)
    source_of = {d.row_no: d.source for d in documents.collect()}
    slots = sorted({(t.slot, source_of[t.row_no]) for t in taken.collect()}, key=lambda s: s[0])
    assert len({slot for slot, _ in slots}) == len(slots)
    whole = Counter(source for _, source in slots)
    for at in range(0, len(slots) - 200, 100):
        part = Counter(source for _, source in slots[at : at + 200])
        assert all(abs(part[s] - 200 * n / len(slots)) <= 12 for s, n in whole.items())


def test_reruns_agree_and_an_empty_table_gives_an_empty_mix(spark, corpus):
    docs = spark.createDataFrame(corpus[:300], "doc_id long, text string, source string")
    first, again = (sorted(map(tuple, mix(d, block=50)[1].collect())) for d in (docs, docs.repartition(7)))
    assert first == again and first
    assert [df.count() for df in mix(docs.limit(0))] == [0, 0]
