"""Exact removal of long repeated strings, wherever in the corpus they start.

A byte goes if a string of LENGTH bytes that covers it starts at any other
place too. All suffixes of the corpus are compared by their first LENGTH bytes,
but only those that can have an equal get that far:

1. Short strings, chosen by their own content, are counted over the corpus. A
   long string can only repeat if all chosen strings inside it do.
2. The suffixes that pass are counted by a rolling hash of their first LENGTH
   bytes. Counts meet in shards of the hash, added up by each task before, so a
   string that fills a third of the corpus is one entry per task.
3. Each text looks up its own suffixes and loses what the repeated ones cover.

Chosen strings and repeated suffixes are sorted hash arrays in the shared
folder. Very long texts are read in overlapping pieces. Null texts are empty.
Repeated rows are texts like others, so they remove each other. Strings count
as equal if their 64-bit hashes are: a chance of one in 10^8 for a suffix among
10^11 others.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reachlab.llm.batches import packed, utf8
from reachlab.llm.hash_arrays import SENT, Arrays, merge_shards, save, send, shard_of, shared_folder
from reachlab.sources.tables import read_table

LENGTH = 400
#: Length of the short strings, and how many places there are for each that is chosen.
SHORT, EVERY = 64, 64
#: Bytes that a task looks at together.
PIECE = 2 << 20
_BASE = 0x5851F42D4C957F2D
_VALUES = np.random.default_rng(400).integers(1, 1 << 63, 256, np.int64).astype(np.uint64)


class Pieces(NamedTuple):
    """Texts, or parts of long ones, in one buffer."""

    content: np.ndarray
    row: np.ndarray  # of the text, for each piece
    place: np.ndarray  # where the piece starts in its text
    start: np.ndarray  # where it starts in the buffer, and at last the end of the buffer


class RollingHash:
    """Hashes of all strings of a given length in a buffer."""

    def __init__(self, content: np.ndarray) -> None:
        size = len(content)
        power = np.full(size, _BASE, np.uint64)
        power[:1] = 1
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_VALUES[content] * np.cumprod(power), dtype=np.uint64)])
        power[1:] = pow(_BASE, -1, 1 << 64)
        self.inverse = np.cumprod(power)

    def at(self, places: np.ndarray, length: int) -> np.ndarray:
        x = (self.sums[places + length] - self.sums[places]) * self.inverse[places]
        x = (x ^ x >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
        return x ^ x >> np.uint64(32)


def pieces_of(texts: Sequence[bytes], length: int) -> Iterator[Pieces]:
    """Buffers of about PIECE bytes that hold each string of `length` bytes of each text exactly once."""
    parts, row, place, size = [], [], [], 0

    def joined() -> Pieces:
        return Pieces(np.frombuffer(b"".join(parts), np.uint8), np.array(row), np.array(place),
                      np.cumsum([0, *map(len, parts)]))
    for k, text in enumerate(texts):
        for at in range(0, len(text) - length + 1, PIECE):
            parts.append(text[at : at + PIECE + length - 1])
            row.append(k)
            place.append(at)
            size += len(parts[-1])
            if size >= PIECE:
                yield joined()
                parts, row, place, size = [], [], [], 0
    if parts:
        yield joined()


def inside(pieces: Pieces, length: int) -> np.ndarray:
    """Places where a string of `length` bytes ends in the same piece."""
    fits = np.ones(len(pieces.content), bool)
    for end in pieces.start[1:].tolist():
        fits[max(end - length + 1, 0) : end] = False
    return np.flatnonzero(fits)


def chosen(hashes: RollingHash, pieces: Pieces) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the short strings that their own content chooses."""
    places = inside(pieces, SHORT)
    keys = hashes.at(places, SHORT)
    some = keys % np.uint64(EVERY) == 0
    return places[some], keys[some]


def candidates(pieces: Pieces, repeated: Arrays, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the strings of `length` bytes whose chosen short strings all repeat."""
    hashes = RollingHash(pieces.content)
    places, keys = chosen(hashes, pieces)
    single = np.zeros(len(pieces.content) + 1, np.int64)
    single[places[repeated.find(keys)[0] < 0] + 1] = 1
    single = np.cumsum(single)
    at = inside(pieces, length)
    at = at[single[at + length - SHORT + 1] == single[at]]
    return at, hashes.at(at, length)


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[list[bytes]]:
    for batch in batches:
        yield [utf8(t.as_py()) for t in batch["text"]]


def _repeated_keys(texts: DataFrame, folder: str, kind: str, keys_of) -> Arrays:
    """Count the keys that a function finds in texts, and save those that occur more than once."""
    shards = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def count(batches):
        for found in keys_of(batches):
            keys, counts = np.unique(found, return_counts=True)
            yield send(keys, shard_of(keys, shards), [np.minimum(counts, 2)])

    def finish(shard, keys, sums, _):
        keys = keys[sums[0] > 1]
        save(folder, f"{kind}-keys-{shard}", keys)
        return pa.RecordBatch.from_arrays([pa.array([shard]), pa.array([len(keys)])], names=["shard", "keys"])

    found = merge_shards(texts.mapInArrow(count, SENT), shards, finish, "shard long, keys long").collect()
    sizes = dict.fromkeys(range(shards), 0) | {r["shard"]: r["keys"] for r in found}
    return Arrays(folder, kind, tuple(sizes.values()))


def _gathered(arrays: Iterator[np.ndarray], size: int = 4 * PIECE) -> Iterator[np.ndarray]:
    """Join arrays up to a size, so that repeats among them are sent once."""
    held, n = [], 0
    for a in arrays:
        held.append(a)
        n += len(a)
        if n >= size:
            yield np.concatenate(held)
            held, n = [], 0
    if held:
        yield np.concatenate(held)


def covered(starts: np.ndarray, length: int) -> list[tuple[int, int]]:
    """Maximal runs of bytes covered by strings that start at the given, sorted places."""
    if not len(starts):
        return []
    cut = np.flatnonzero(np.diff(starts) > length)
    return list(zip(starts[np.concatenate([[0], cut + 1])].tolist(), (starts[np.concatenate([cut, [-1]])] + length).tolist()))


def remove_repeats(docs: DataFrame, carry: Sequence[str] = ("doc_id",), length: int = LENGTH) -> DataFrame:
    """`row` (a struct of the columns to carry), n_bytes, n_removed, the removed spans in bytes, and the kept bytes.

    `length` is at least SHORT.
    """
    folder = shared_folder(docs.sparkSession)
    texts, docs = docs.select("text"), packed(docs, carry, "text")
    short = _repeated_keys(texts, folder, "short", lambda batches: _gathered(
        chosen(RollingHash(p.content), p)[1] for t in _texts(batches) for p in pieces_of(t, length)))
    long = _repeated_keys(texts, folder, "long", lambda batches: _gathered(
        candidates(p, short, length)[1] for t in _texts(batches) for p in pieces_of(t, length)))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            (texts,) = _texts([batch])
            starts: list[list[np.ndarray]] = [[] for _ in texts]
            for pieces in pieces_of(texts, length):
                at, keys = candidates(pieces, short, length)
                at = at[long.find(keys)[0] >= 0]
                ends = np.searchsorted(at, pieces.start)
                for k in np.flatnonzero(np.diff(ends)):
                    starts[pieces.row[k]].append(at[ends[k] : ends[k + 1]] - pieces.start[k] + pieces.place[k])
            spans = [covered(np.concatenate(s), length) if s else [] for s in starts]
            kept = [b"".join(t[a:b] for a, b in zip([0, *(e for _, e in s)], [*(a for a, _ in s), len(t)])) if s else t
                    for t, s in zip(texts, spans)]
            yield pa.RecordBatch.from_arrays(
                [batch["row"], pa.array(map(len, texts), pa.int64()), pa.array((len(t) - len(k) for t, k in zip(texts, kept)), pa.int64()),
                 pa.array([[{"first": a, "end": b} for a, b in s] for s in spans], pa.list_(pa.struct([("first", pa.int64()), ("end", pa.int64())]))),
                 pa.array(kept, pa.binary())], names=["row", "n_bytes", "n_removed", "spans", "kept"])

    made = StructType.fromDDL("n_bytes long, n_removed long, spans array<struct<first:long,end:long>>, kept binary")
    return docs.mapInArrow(cut, StructType([docs.schema["row"], *made]))


def documents_without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document without its long repeated strings, as a digest."""
    return remove_repeats(read_table(spark, base_dir, "documents")).select(
        "row.*", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
