"""Sorted hash arrays: numbers by 64-bit key, made by Spark and searched by its workers.

Tasks send packed rows, one for each shard (a range of keys); each shard is
merged in one task and saved as NumPy files in the shared folder. Workers map
the files into memory and search them by bisection, so they may be far larger
than the memory of any worker. The folder must be a path that every worker can
open: a local file system in tests, a mounted one on a cluster. Files appear
under their names when complete, so tasks can be repeated.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession

from reachlab.llm.batches import sorted_groups
from reachlab.session import run_dir

#: What tasks send: the shard, and its keys and values as packed arrays.
SENT = "shard int, data array<binary>"


def pack(values: np.ndarray) -> bytes:
    """Compressed bytes of an array: kind, then its columns of bytes, which compress better than its values."""
    raw = np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T.tobytes()
    return values.dtype.str.encode().ljust(4) + zstandard.compress(raw, 1)


def unpack(data: bytes) -> np.ndarray:
    kind = np.dtype(data[:4].decode().strip())
    raw = np.frombuffer(zstandard.decompress(data[4:]), np.uint8)
    return np.ascontiguousarray(raw.reshape(kind.itemsize, -1).T).view(kind).ravel()


def narrow(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(int(values.max(initial=0))))


def shard_of(keys: np.ndarray, shards: int) -> np.ndarray:
    """Equal ranges of 64-bit keys."""
    return ((keys >> np.uint64(32)) * np.uint64(shards)) >> np.uint64(32)


def send(keys: np.ndarray, shard: np.ndarray, values: Sequence[np.ndarray]) -> pa.RecordBatch:
    """Sorted keys and their values as one row for each shard."""
    cuts = [0, *(np.flatnonzero(np.diff(shard)) + 1).tolist(), len(keys)] if len(keys) else [0]
    data = []
    for a, b in zip(cuts, cuts[1:]):
        gaps = np.diff(keys[a:b], prepend=keys.dtype.type(0))
        data.append([pack(gaps), *(pack(narrow(v[a:b])) for v in values)])
    return pa.RecordBatch.from_arrays([pa.array(shard[cuts[:-1]], pa.int32()), pa.array(data, pa.list_(pa.binary()))],
                                      names=["shard", "data"])


def add_up(group: pa.Table) -> tuple[np.ndarray, list[np.ndarray]]:
    """Merge the rows of one shard: distinct sorted keys with the sums of their values."""
    parts = [[unpack(x) for x in data] for data in group["data"].to_pylist()]
    keys = np.concatenate([np.cumsum(p[0], dtype=p[0].dtype) for p in parts])
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[first], [np.add.reduceat(np.concatenate([p[k] for p in parts]).astype(np.int64)[order], first)
                         for k in range(1, len(parts[0]))]


def add_up_followers(group: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge the rows of one shard that hold keys, a 32-bit number that follows each, and counts.

    Returns the distinct keys, the distinct followers as (place of the key << 32 | number), and their counts.
    """
    parts = [[unpack(x) for x in data] for data in group["data"].to_pylist()]
    keys, at = np.unique(np.concatenate([np.cumsum(p[0], dtype=p[0].dtype) for p in parts]), return_inverse=True)
    both = at.astype(np.uint64) << np.uint64(32) | np.concatenate([p[1] for p in parts]).astype(np.uint64)
    order = np.argsort(both, kind="stable")
    both = both[order]
    first = np.flatnonzero(np.concatenate([[True], both[1:] != both[:-1]]))
    return keys, both[first], np.add.reduceat(np.concatenate([p[2] for p in parts]).astype(np.int64)[order], first)


def save(folder: str, name: str, values: np.ndarray) -> None:
    os.makedirs(folder, exist_ok=True)
    part = f"{folder}/{uuid.uuid4().hex}.part"
    with open(part, "wb") as file:
        np.save(file, values)
    os.replace(part, f"{folder}/{name}.npy")


def save_counts(folder: str, kind: str, name: str, shard: int, values: np.ndarray) -> None:
    """Save numbers that are mostly small: a byte for each, and those above 254 once more, with their places."""
    large = np.flatnonzero(values > 254)
    save(folder, f"{kind}-{name}_large-{shard}", np.stack([large, values[large]]).astype(np.int64))
    save(folder, f"{kind}-{name}-{shard}", np.minimum(values, 255).astype(np.uint8))


def load(folder: str, name: str) -> np.ndarray:
    return np.load(f"{folder}/{name}.npy", mmap_mode="r")


def search_ranges(values: np.ndarray, start: np.ndarray, size: np.ndarray, sought: np.ndarray) -> np.ndarray:
    """Place of the last value up to each sought one, where each has its own sorted range of at least one value to lie in."""
    at, left = start.copy(), size.copy()
    wide = np.flatnonzero(left > 1)
    while len(wide):
        half = left[wide] // 2
        up = values[at[wide] + half] <= sought[wide]
        at[wide] += half * up
        left[wide] = np.where(up, left[wide] - half, half)
        wide = wide[left[wide] > 1]
    return at


class Arrays:
    """Searches the sorted arrays of a model; each is mapped when first needed."""

    def __init__(self, folder: str, kind: str, sizes: Sequence[int]) -> None:
        self.folder, self.kind, self.shards = folder, kind, len(sizes)
        self.offset = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
        self.open: dict[str, np.ndarray] = {}

    def values(self, name: str, shard: int) -> np.ndarray:
        name = f"{self.kind}-{name}-{shard}"
        if name not in self.open:
            self.open[name] = load(self.folder, name)
        return self.open[name]

    def numbers(self, name: str, shard: int, at: np.ndarray) -> np.ndarray:
        """Values at some places of a shard; arrays of single bytes are those of `save_counts`."""
        stored = self.values(name, shard)
        found = stored[at].astype(np.int64)
        if stored.dtype == np.uint8:
            large = np.flatnonzero(found == 255)
            if len(large):
                places, values = self.values(f"{name}_large", shard)
                found[large] = values[np.searchsorted(places, at[large])]
        return found

    def find(self, keys: np.ndarray, *names: str, shard: np.ndarray | None = None) -> tuple[np.ndarray, list[np.ndarray]]:
        """Place of each key over all shards, -1 if it is missing, and its values (0 if missing).

        `shard` says where each key lies if that does not follow from the key.
        """
        order = np.argsort(keys)
        if shard is not None:
            order = order[np.argsort(narrow(shard)[order], kind="stable")]
        keys, places, values = keys[order], np.full(len(keys), -1), [np.zeros(len(keys), np.int64) for _ in names]
        shard = shard_of(keys, self.shards) if shard is None else shard[order].astype(np.uint64)
        cuts = np.searchsorted(shard, np.arange(self.shards + 1, dtype=np.uint64))
        for s in np.flatnonzero(np.diff(cuts)):
            if self.offset[s] == self.offset[s + 1]:
                continue
            own, here = self.values("keys", s), keys[cuts[s] : cuts[s + 1]]
            at = np.minimum(np.searchsorted(own, here), len(own) - 1)
            hit = own[at] == here
            to = order[cuts[s] : cuts[s + 1]][hit]
            places[to] = at[hit] + self.offset[s]
            for name, out in zip(names, values):
                out[to] = self.numbers(name, s, at[hit])
        return places, values


def merge_shards(sent: DataFrame, shards: int, finish: Callable, ddl: str, merge_rows: Callable = add_up) -> DataFrame:
    """Merge each shard in one task; `finish` gets its number, what `merge_rows` made of it, and its rows, and reports."""
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, ["shard"]):
            yield finish(group["shard"][0].as_py(), *merge_rows(group), group)
    return sent.repartition(shards, "shard").sortWithinPartitions("shard").mapInArrow(merge, ddl)


def shared_folder(spark: SparkSession) -> str:
    """A new folder in the shared checkpoint folder, as a path that workers can open."""
    path = run_dir(spark, "arrays")
    scheme, colon, rest = path.partition(":")
    if colon and scheme != "file":
        raise ValueError(f"workers map these files into memory, so {path} must be a mounted folder (file:/...)")
    return "/" + (rest if colon else path).lstrip("/")
