"""SimHash near-duplicates: 64-bit fingerprints of word shingles, linked at a few differing bits.

Equal fingerprints are one node from the start. Two fingerprints that differ in
at most RADIUS bits agree in two of four 16-bit pieces, so the distinct
fingerprints are dealt into buckets by each pair of pieces and compared exactly
inside a bucket: tile against tile with exclusive-or and bit counts, leaving
out tile pairs whose numbers of set bits differ by more than the radius. A
bucket larger than a tile is dealt out as pairs of tiles, so no task meets an
unbounded bucket. A task reports a spanning forest of what it linked, never all
pairs; the forests are joined by connected components.

A text without words has fingerprint zero and is linked like any other. A
component is named after its smallest id that is not null (null if it has
none). Repeated rows, and rows that repeat an id with another text, are judged
each by its own text.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachlab.llm.batches import add_columns, packed, roots, sorted_groups, utf8
from reachlab.operators.components import connected_components
from reachlab.session import stored
from reachlab.sources.tables import read_table

SHINGLE = 3
RADIUS = 2
SEED = 42
TILE = 2048


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """Majority of the bits of the XXH64 values of all word shingles, as a signed 64-bit number."""
    words = utf8(text).lower().split()
    if not words:
        return 0
    joined = memoryview(b" ".join(words))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    last = max(len(words) - shingle, 0)
    starts = np.concatenate([[0], ends[:last] + 1]).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts, ends[len(words) - 1 - last :].tolist())], np.uint64)
    votes = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):  # bounded memory for very long texts
        bits = np.unpackbits(hashes[at : at + (1 << 16)].view(np.uint8), bitorder="little")
        votes += bits.reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """(row, fingerprint) for each document; `row` holds doc_id."""
    def make():
        return lambda texts: [[fingerprint(t, shingle) for t in texts]]
    return add_columns(packed(docs, ["doc_id"], "text"), make, "fingerprint long")


def close_pairs(values: np.ndarray, radius: int = RADIUS, tile: int = TILE) -> tuple[np.ndarray, np.ndarray]:
    """Indices of all pairs of 64-bit values that differ in at most `radius` bits."""
    ones = np.bitwise_count(values)
    order = np.argsort(ones, kind="stable")
    left, right = [], []
    for a in range(0, len(order), tile):
        one = order[a : a + tile]
        for b in range(a, len(order), tile):
            other = order[b : b + tile]
            if int(ones[other[0]]) - int(ones[one[-1]]) > radius:
                break
            i, j = np.nonzero(np.bitwise_count(values[one][:, None] ^ values[other][None, :]) <= radius)
            keep = (i < j) if a == b else slice(None)
            left.append(one[i[keep]])
            right.append(other[j[keep]])
    return np.concatenate(left or [order]), np.concatenate(right or [order])


def _link_buckets(radius: int):
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, ["pieces", "key", "low", "high"]):
            if group.num_rows < 2:
                continue
            values = group["fingerprint"].to_numpy()
            root = roots(len(values), *close_pairs(values.view(np.uint64), radius))
            moved = np.flatnonzero(root != np.arange(len(root)))
            if len(moved):
                yield pa.RecordBatch.from_arrays([pa.array(values[moved]), pa.array(values[root[moved]])], names=["a", "b"])
    return link


def link_fingerprints(nodes: DataFrame, radius: int = RADIUS, tile: int = TILE) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints of `nodes` that lie within `radius` bits."""
    count = radius + 2
    cuts = [64 * i // count for i in range(count + 1)]
    piece = [F.shiftrightunsigned(F.col("fingerprint"), a).bitwiseAND((1 << (b - a)) - 1) for a, b in zip(cuts, cuts[1:])]
    keys = [F.struct(F.lit(n).alias("pieces"), F.shiftleft(piece[i], 32).bitwiseOR(piece[j]).alias("key"))
            for n, (i, j) in enumerate(combinations(range(count), 2))]
    dealt = nodes.select("fingerprint", F.inline(F.array(*keys)))
    # One row for each bucket that holds any pair, with the number of hash
    # classes that cut a large one into tiles of about equal size.
    sizes = (dealt.groupBy("pieces", "key").count().where("count > 1")
             .select("pieces", "key", F.when(F.col("count") > tile, F.ceil(F.col("count") / tile)).alias("classes")))
    dealt = dealt.join(sizes, ["pieces", "key"])
    whole = dealt.where("classes IS NULL").select("*", F.lit(0).alias("low"), F.lit(0).alias("high"))
    # In a large bucket a tile is (set bits, hash class); it meets the tiles
    # with up to `radius` more set bits, and is met by those with fewer.
    ones, own = F.bit_count("fingerprint"), F.pmod(F.xxhash64("fingerprint"), F.col("classes")).cast("int")
    tiles = (dealt.where("classes IS NOT NULL")
             .withColumn("own", (ones * F.col("classes") + own).cast("int"))
             .withColumn("other", F.explode(F.sequence(
                 (F.greatest(ones - radius, F.lit(0)) * F.col("classes")).cast("int"),
                 ((ones + radius + 1) * F.col("classes") - 1).cast("int"))))
             .withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other"))
             .drop("own", "other"))
    order = ["pieces", "key", "low", "high"]
    return (whole.unionByName(tiles).repartition(*order).sortWithinPartitions(*order)
            .select("fingerprint", *order).mapInArrow(_link_buckets(radius), "a long, b long"))


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, radius: int = RADIUS) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id, the smallest doc_id that links lead to."""
    rows = stored(fingerprints(docs, shingle).select("row.doc_id", "fingerprint"), "fingerprints")
    nodes = stored(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")), "nodes")
    found = connected_components(link_fingerprints(nodes, radius))
    placed = (nodes.join(found, nodes["fingerprint"] == found["id"], "left")
              .select("fingerprint", "doc_id", F.coalesce("component_id", "fingerprint").alias("root")))
    first = placed.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    named = placed.join(first, "root").select("fingerprint", "component_id")
    return (rows.join(named, "fingerprint")
            .select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"))


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with its fingerprint and near-duplicate group."""
    return near_duplicates(read_table(spark, base_dir, "documents"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate group.

    Rows without an id stay. A repeated id goes with all its rows if one of them is a copy.
    """
    repeats = near_duplicates(docs).where("component_id <> doc_id").select("doc_id").distinct()
    return docs.join(repeats, "doc_id", "left_anti").select(*docs.columns)
