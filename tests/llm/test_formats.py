"""Round trips: pieces, token trees and web archives."""

import base64
import hashlib
import itertools
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from reachlab.llm import pieces, token_trees, web_archives
from reachlab.session import run_dir

TEXTS = [None, "", " ", "The  cat\n\nsat.", "▁ under ▁score", "naïve ﬁ ２², ²./ 漢字 \U0001f600\t", "x" * 3000, "The cat"]


@pytest.fixture(scope="module")
def model():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE), "rb") as file:
        return file.read()


def all_segmentations(encoder, text):
    """Costs of all ways to cut a text into pieces."""
    if not text:
        return [0.0]
    costs = []
    for end in range(1, len(text) + 1):
        piece = encoder.piece[encoder.prefixes.get(text[:end], 0)]
        own = encoder.cost[piece] if piece >= 0 else encoder.unknown if end == 1 else None
        if own is not None:
            costs += [own + c for c in all_segmentations(encoder, text[end:])]
    return costs


def test_n_best_equal_all_segmentations(model):
    for n in (1, 2, 5):
        encoder = pieces.Pieces(model, n)
        for text in ["there", "a b", "the cat.", "漢é!", "in\non  it"]:
            [(score, best, others)] = encoder.encode([text])
            found = [(score, best), *((s, pieces.changed(best, x)) for s, x in others)]
            assert [-s for s, _ in found] == pytest.approx(sorted(all_segmentations(encoder, " " + text))[:n])
            assert len({tuple(ids) for _, ids in found}) == len(found)
            assert all(encoder.decode(ids) == text for _, ids in found)


def test_parts_searched_together_equal_single_searches(model):
    """The joint forward pass finds the costs that the A-star search finds for each part alone."""
    encoder, r = pieces.Pieces(model, 2), random.Random(3)
    parts = [" " + "".join(r.choices("etaoinshrdlué漢", k=r.randint(1, 30))) for _ in range(500)] + ["\0", " ", "\ud800"]
    ids, sizes, gaps = encoder._search_together(parts)
    for part, own, gap in zip(parts, np.split(ids, np.cumsum(sizes)[:-1]), gaps):
        found = encoder.search(part, 2)
        assert b"".join(encoder.text[i] for i in own) == part.encode("utf-8", "surrogatepass")
        assert encoder.cost[own].sum() == found[0][0]
        assert gap == (found[1][0] - found[0][0] if len(found) > 1 else pieces.INFINITE)


def test_parts_are_forgotten_when_too_many(model, monkeypatch):
    monkeypatch.setattr(pieces, "KEPT_CHARACTERS", 10)
    encoder = pieces.Pieces(model)
    for text in ["some words here", "other words there", "y" * 100 + " some"]:
        [(_, ids, _)] = encoder.encode([text])
        assert encoder.decode(ids) == text and encoder.characters == len(text) + 1


def test_texts_survive_encoding(spark, model):
    docs = spark.createDataFrame([(i, t, "mine") for i, t in enumerate(TEXTS)], "doc_id long, text string, ids string")
    encoded = pieces.encode(docs, model, ["doc_id", "ids"])
    rows = encoded.orderBy("row.doc_id").collect()
    assert [r["row"]["ids"] for r in rows] == ["mine"] * len(TEXTS) and rows[0]["ids"] == rows[1]["ids"] == []
    back = pieces.decode(encoded.select("row.doc_id", "ids"), model).orderBy("row.doc_id").collect()
    assert [r["text"] for r in back] == [t or "" for t in TEXTS]
    assert pieces.encode(docs.limit(0), model).count() == 0


def test_counts_follow_edits():
    counter, r = token_trees.Counter(token_trees.read_ranks()), random.Random(1)
    bits = ["a", "the", " ", "  ", "\n", "\t", "'s", "'", "re", "12", "é", "!", "?!", " x", "　", "\r\n", "ll"]
    for _ in range(300):
        text = "".join(r.choices(bits, k=r.choice([0, 1, 5, 50, 900])))
        tree = token_trees.build(text, counter)
        for _ in range(5):
            start, put = r.randint(0, len(text) + 2), "".join(r.choices(bits, k=r.choice([0, 1, 3, 300])))
            end = start + r.choice([0, 1, 30, 400])
            want = text[:start] + put + text[end:]
            tree, text, _ = token_trees.edit(tree, text, start, end, put, counter)
            assert text == want
            assert (tree.chars[1], tree.tokens[1]) == (len(text), len(counter.encoding.encode_ordinary(text)))


def test_an_edit_encodes_little(spark):
    ranks, text = token_trees.read_ranks(), "some words in a row, " * 5000
    docs = spark.createDataFrame([(1, text), (2, None), (3, "")], "doc_id long, text string")
    counted = token_trees.count_tokens(docs, ranks, ["doc_id", "text"]).select("row.*", "leaves")
    edits = F.expr("array(named_struct('start', 50000, 'end', 50004, 'text', 'new'), null, named_struct('start', 0, 'end', null, 'text', 'x'))")
    rows = token_trees.apply_edits(counted.withColumn("edits", edits), ranks).orderBy("row.doc_id").collect()
    new = "x" + text[:50000] + "new" + text[50004:]
    counter = token_trees.Counter(ranks)
    assert (rows[0]["text"], rows[0]["n_tokens"]) == (new, len(counter.encoding.encode_ordinary(new)))
    assert rows[0]["n_encoded"] < 2000
    assert [r["text"] for r in rows[1:]] == ["xnew", "xnew"]
    assert token_trees.count_tokens(docs.limit(0), ranks).count() == 0


def arc(version, records):
    """An ARC file of made-up records."""
    fields = "URL IP-address Archive-date Content-type " + ("Result-code Checksum Location Offset Filename " if version == 2 else "") + "Archive-length"
    block = f"{version} 0 Test\n{fields}\n".encode()
    more = b"200 - - 0 x.arc " if version == 2 else b""
    out = b"filedesc://x.arc 0.0.0.0 20000101000000 text/plain " + more + b"%d\n" % len(block) + block + b"\n"
    for url, content in records:
        out += f"{url} 192.0.2.7 20010203040506 text/html ".encode() + more + b"%d\n" % len(content) + content + b"\n"
    return out


def test_archives_survive_conversion(spark, tmp_path):
    head = b"HTTP/1.0 200 OK\r\nServer: x\r\n\r\n"
    payloads = [b"", b"same", b"\xff\x00\r\n\r\nWARC/1.0\r\n", b"same", b"", "é".encode() * 9000]
    records = [(f"http://example.com/{i}", head + p) for i, p in enumerate(payloads)] + [("dns:example.com", b"192.0.2.7\n")]
    (tmp_path / "one.arc").write_bytes(arc(1, records[:4]))
    (tmp_path / "two.arc").write_bytes(arc(2, records[4:]))
    (tmp_path / "none.arc").write_bytes(arc(1, []))
    out = run_dir(spark, "warc")
    web_archives.write_warc(web_archives.mark_revisits(web_archives.read_arc(spark, str(tmp_path)), F.col("url")), out)
    rows = {r["url"]: r for r in web_archives.read_warc(spark, out).collect()}
    assert [rows[u]["type"] for u, _ in records] == ["response", "response", "response", "revisit", "revisit", "response", "resource"]
    for (url, content), payload in itertools.zip_longest(records, payloads):
        row, payload = rows[url], content if payload is None else payload
        assert row["payload_digest"] == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert row["date"] == "2001-02-03T04:05:06Z"
        assert bytes(row["payload"]) == (b"" if row["type"] == "revisit" else payload)
    assert rows[records[3][0]]["refers_to"] == rows[records[1][0]]["record_id"]
    assert rows[records[4][0]]["refers_to"] == rows[records[0][0]]["record_id"]


def test_broken_archive_raises():
    with pytest.raises(ValueError, match="ends inside"):
        list(web_archives.parse_arc(arc(1, [("http://example.com/", b"content")])[:-4]))
