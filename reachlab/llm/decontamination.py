"""Benchmark decontamination: find passages of test items in training documents.

The windows of every benchmark item (runs of WINDOW words, or the whole item
where it is shorter) form a hash set that is sent to all workers. A document is
scanned with that set: a run of words that all occur in the benchmark is the
only place where a window can begin, and each such place is verified word by
word. A benchmark too large to send is dealt out instead: the windows of
documents and items meet in a join on a 128-bit digest of their words.

Null and empty texts have no words, and so no hits. Every input row gives one
output row, repeated rows included. An item without an id counts as an item
with an empty id.
"""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict
from collections.abc import Iterator, Sequence

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachlab.llm.batches import add_columns, packed, utf8
from reachlab.sources.tables import read_table

WINDOW = 10
#: Text bytes of a benchmark up to which its windows are sent to every worker.
BROADCAST_BYTES = 4 << 20
#: Digits, a-z and the bytes of characters outside ASCII stay; all else parts words.
_WORD_BYTES = bytes(b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))

#: (window words, joined by a space) -> ids of the items that hold it
Windows = dict[bytes, set[str]]


def words(text: str | None) -> list[bytes]:
    """Lower-cased words: runs of a-z, 0-9 and characters outside ASCII."""
    return utf8(text).lower().translate(_WORD_BYTES).split()


def windows(item: list[bytes]) -> set[bytes]:
    """All runs of WINDOW words, or the whole item if it has fewer."""
    last = max(len(item) - WINDOW, 0)
    return {b" ".join(item[i : i + WINDOW]) for i in range(last + 1)} if item else set()


def find_passages(doc: list[bytes], vocabulary: set[bytes], sizes: list[int], known: Windows) -> tuple[list, set]:
    """Merged (first, end) word spans of a document that benchmark windows cover, and the items they are from."""
    spans, items = [], set()
    shared = bytes(map(vocabulary.__contains__, doc))
    for size in sizes:
        run = b"\x01" * size
        at = shared.find(run)
        while at >= 0:
            if found := known.get(b" ".join(doc[at : at + size])):
                spans.append((at, at + size))
                items |= found
            at = shared.find(run, at + 1)
    return merge_spans(spans), items


def merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for first, end in sorted(spans):
        if merged and first <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((first, end))
    return merged


def cut_words(text: str | None, spans: list[tuple[int, int]]) -> str | None:
    """The text without the given word spans."""
    if not spans:
        return text
    raw = utf8(text)
    at = [m.span() for m in re.finditer(rb"[0-9a-z\x80-\xff]+", raw.lower())]
    kept, done = [], 0
    for first, end in spans:
        kept.append(raw[done : at[first][0]])
        done = at[end - 1][1]
    return b"".join([*kept, raw[done:]]).decode("utf-8", "surrogatepass")


_RESULT = "n_words long, n_hit long, n_items long, items_sha256 string, contaminated boolean, clean_text string"


def _result(texts: list, found: Iterator[tuple[list, list, set]], keep_text: bool) -> list[tuple]:
    rows = []
    for text, (doc, spans, items) in zip(texts, found):
        hit = sum(end - first for first, end in spans)
        ids = hashlib.sha256(",".join(sorted(items)).encode()).hexdigest()
        rows.append((len(doc), hit, len(items), ids, hit > 0, cut_words(text, spans) if keep_text else None))
    return list(zip(*rows)) or [()] * 6


def _scan(docs: DataFrame, known: Windows, keep_text: bool) -> DataFrame:
    sent = docs.sparkSession.sparkContext.broadcast(known)

    def make():
        vocabulary = {w for x in sent.value for w in x.split(b" ")}
        sizes = sorted({x.count(b" ") + 1 for x in sent.value})

        def scan(texts):
            split = map(words, texts)
            return _result(texts, ((d, *find_passages(d, vocabulary, sizes, sent.value)) for d in split), keep_text)
        return scan
    return add_columns(docs, make, _RESULT)


def _scan_joined(docs: DataFrame, items: DataFrame, keep_text: bool) -> DataFrame:
    """The same result for a benchmark of any size: windows meet in a join."""
    def item_rows(batches):
        for batch in batches:
            for item, text in zip(batch["item_id"].to_pylist(), batch["text"].to_pylist()):
                found = windows(words(text))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([xxhash.xxh3_128_digest(x) for x in found], pa.binary()),
                     pa.array([x.count(b" ") + 1 for x in found], pa.int32()),
                     pa.array(["" if item is None else str(item)] * len(found), pa.string())],
                    names=["key", "size", "item"])

    item_windows = items.mapInArrow(item_rows, "key binary, size int, item string").distinct()
    sizes = [r[0] for r in item_windows.select("size").distinct().collect()]

    def doc_rows(batches):
        for batch in batches:
            for digest, text in zip(batch["digest"].to_pylist(), batch["text"].to_pylist()):
                doc = words(text)
                for size in sizes:
                    n = max(len(doc) - size + 1, 0)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([xxhash.xxh3_128_digest(b" ".join(doc[i : i + size])) for i in range(n)], pa.binary()),
                         pa.array([digest] * n, pa.binary()), pa.array(range(n), pa.int32())],
                        names=["key", "digest", "first"])

    docs = docs.withColumn("digest", F.unhex(F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)))
    texts = docs.groupBy("digest").agg(F.first("text").alias("text"))
    hits = (texts.mapInArrow(doc_rows, "key binary, digest binary, first int").join(item_windows, "key")
            .groupBy("digest").agg(F.collect_set(F.struct("first", "size")).alias("hits"),
                                   F.collect_set("item").alias("items")))

    def make():
        def finish(texts, hits, items):
            spans = (merge_spans([(h["first"], h["first"] + h["size"]) for h in x or []]) for x in hits)
            return _result(texts, zip(map(words, texts), spans, (set(x or []) for x in items)), keep_text)
        return finish
    return add_columns(docs.join(hits, "digest", "left").select("row", "text", "hits", "items"), make, _RESULT)


def find_contamination(docs: DataFrame, items: DataFrame, carry: Sequence[str] = ("doc_id",), keep_text: bool = False,
                       broadcast_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Report for each document how much of it occurs in the benchmark.

    `docs` has a text, `items` an item_id and a text. Returns `row` (a struct of
    the columns to carry), n_words, n_hit (words inside a window of any item),
    n_items, items_sha256 (of the sorted, comma-joined item ids), contaminated,
    and clean_text: with `keep_text`, the text without the passages.
    """
    docs, items = packed(docs, carry, "text"), items.select("item_id", "text")
    if (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) > broadcast_bytes:
        return _scan_joined(docs, items, keep_text)
    known: Windows = defaultdict(set)
    for item, text in items.collect():
        for x in windows(words(text)):
            known[x].add("" if item is None else str(item))
    return _scan(docs, dict(known), keep_text)


def contaminated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with the number of its words that benchmark items hold too."""
    docs, items = read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark")
    return find_contamination(docs, items).select("row.*", "n_words", "n_hit", "n_items", "items_sha256", "contaminated")


def drop_contaminated(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents without any benchmark passage; those with one are removed whole."""
    items = read_table(spark, base_dir, "benchmark")
    return find_contamination(docs, items, docs.columns).where("NOT contaminated").select("row.*")
