"""SimHash and lattice hashing against comparisons of all pairs."""

import random

import numpy as np
import xxhash

from reachlab.llm import embeddings, simhash
from reachlab.operators.components import connected_components


def components(ids, linked):
    """Smallest id that each id reaches."""
    group = {i: i for i in ids}
    for _ in ids:
        for a in ids:
            for b in ids:
                if linked(a, b):
                    group[a] = group[b] = min(group[a], group[b])
    return group


def test_components_of_a_long_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(7, i) for i in range(200, 260)]
    links = spark.createDataFrame([*chain, *star, (5, 5), (None, 3)], "a long, b long")
    got = {r["id"]: r["component_id"] for r in connected_components(links).collect()}
    assert got == {**{i: 100 for i in range(101, 161)}, **{i: 7 for i in range(200, 260)}}
    assert connected_components(links.limit(0)).count() == 0


def plain_fingerprint(text):
    words = [w for w in "".join(c.lower() if c.isascii() else c for c in text or "").split(" ") if w]
    shingles = [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_equals_comparison_of_all_pairs(spark):
    r = random.Random(6)
    base = [r.choices(["Uno", "dos", "très", "four"], k=300) for _ in range(6)]
    texts = [None, "", "one", "one two", "ONE two"]
    for _ in range(60):
        words = list(r.choice(base))
        if r.random() < 0.8:
            words[r.randrange(300)] = "x"
        texts.append(" ".join(words))
    rows = [(i * 3 % 67, t) for i, t in enumerate(texts)]
    prints = {i: plain_fingerprint(t) for i, t in rows}
    want = components(sorted(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2)
    got = simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in got} == {i: (f"{prints[i]:016x}", want[i]) for i in prints}


def test_large_buckets_are_dealt_out_in_tiles(spark):
    """Many values share pieces; small tiles must find the same components as one."""
    r = random.Random(9)
    values = {sum(1 << b for b in r.sample(range(20), r.randint(0, 6))) for _ in range(150)}
    nodes = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    want = {r["id"]: r["component_id"] for r in connected_components(simhash.link_fingerprints(nodes)).collect()}
    got = {r["id"]: r["component_id"] for r in connected_components(simhash.link_fingerprints(nodes, tile=8)).collect()}
    plain = components(sorted(values), lambda a, b: (a ^ b).bit_count() <= 2)
    assert got == want == {a: b for a, b in plain.items() if a != b}


def test_one_document_of_each_group_stays(spark):
    rows = [(2, "a b c", "x"), (1, "a b c", "y"), (3, "other text", "z"), (None, "a b c", "w"), (4, None, "v"), (5, "", "u")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    kept = simhash.keep_one_of_each(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(r["component_id"] for r in kept.collect()) == ["v", "w", "y", "z"]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def vectors():
    rng = np.random.default_rng(3)
    rows = []
    for center in rng.normal(size=(12, 16)):
        for k in range(15):
            v = center + rng.normal(size=16) * rng.choice([0.0, 0.12, 0.25])
            rows.append((len(rows), int(k % 3 == 0), (v * 10.0 ** rng.integers(-3, 4)).tolist()))
    return rows


def check_embeddings(spark, monkeypatch, tile):
    monkeypatch.setattr(embeddings, "TILE", tile)
    rows = vectors()
    x = np.array([v for *_, v in rows], np.float32).astype(float)
    x /= np.linalg.norm(x, axis=1)[:, None]
    labels = np.array([lab for _, lab, _ in rows])
    near = (x @ x.T >= 0.93) & (labels[:, None] == labels)
    np.fill_diagonal(near, False)
    want = components(range(len(rows)), lambda a, b: near[a, b])
    got = embeddings.near_duplicates(spark.createDataFrame(rows, "vec_id long, label int, embedding array<float>")).collect()
    links = {r["vec_id"]: r["n_links"] for r in got}
    assert all(links[i] <= near[i].sum() for i in links) and sum(links.values()) >= 0.97 * near.sum()
    same = [r["component_id"] == want[r["vec_id"]] for r in got]
    assert sum(same) >= 0.97 * len(rows) == 0.97 * len(got)
    assert all(r["kept"] == (r["vec_id"] == r["component_id"]) for r in got)


def test_embeddings_against_all_pairs(spark, monkeypatch):
    check_embeddings(spark, monkeypatch, 2048)


def test_large_cells_are_dealt_out_in_tiles(spark, monkeypatch):
    check_embeddings(spark, monkeypatch, 4)


def test_vectors_that_link_with_nothing(spark):
    rows = [(1, 1, [1.0, 2.0]), (2, 1, [2.0, 4.0]), (3, None, [1.0, 2.0]), (4, 1, None), (5, 1, []), (6, 1, [0.0, 0.0]),
            (7, 1, [1.0, None]), (8, 1, [1.0, float("nan")]), (9, 1, [float("inf"), 1.0]), (10, 2, [1.0, 2.0]), (11, 1, [1.0, 2.0, 0.0]),
            (None, 1, [1.0, 2.0])]
    docs = spark.createDataFrame(rows, "vec_id long, label int, embedding array<float>")
    got = {r["vec_id"]: tuple(r)[1:] for r in embeddings.near_duplicates(docs).collect()}
    assert got == {1: (1, 1, True), 2: (1, 1, False), None: (0, None, True), **{i: (0, i, True) for i in range(3, 12)}}
    assert embeddings.near_duplicates(docs.limit(0)).count() == 0


def test_nearest_lattice_point():
    y = np.random.default_rng(1).normal(size=(500, 8)) * 2
    near = embeddings.nearest_point(y)
    gap = ((y - near) ** 2).sum(axis=1)
    assert len(embeddings.NEIGHBOURS) == 240 and (gap <= 1 + 1e-9).all()
    assert all((((y - near - v) ** 2).sum(axis=1) >= gap - 1e-9).all() for v in embeddings.NEIGHBOURS)


def test_cells_get_finer_and_still_hold_near_pairs():
    r = np.random.default_rng(3)
    a, b = r.normal(size=(2, 1500, 64))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b -= (a * b).sum(axis=1, keepdims=True) * a
    b = 0.93 * a + np.sqrt(1 - 0.93 ** 2) * b / np.linalg.norm(b, axis=1, keepdims=True)
    shared = []
    for points in (1, 2, 3):
        x, y = (np.split(embeddings.lattice_cells(v, points), embeddings.TABLES, axis=1) for v in (a, b))
        assert np.mean(np.any([(p[:, :, None] == q[:, None]).any(axis=(1, 2)) for p, q in zip(x, y)], axis=0)) >= 0.97
        shared.append(sum((n * (n - 1)).sum() for n in (np.unique(t, return_counts=True)[1] for t in x)))
    assert shared[1] < shared[0] / 20 and shared[2] < shared[1] / 5
