"""Near-duplicate embeddings by lattice hashing.

Unit vectors are projected at random to eight dimensions and decoded to the nearest
point of the E8 lattice. A cell of a table is made of one such point, or of several
from projections of their own: one more for each factor of VECTORS_PER_POINT in the
number of vectors, so that cells get finer as the collection grows and a vector meets
about as many unrelated ones at any size. Its own cell and the neighbouring cells
closest to it are probed, and all vectors of one label that share a cell are compared
by their cosine in double precision.

Equal vectors are one node from the start, weighted by their number. A cell
with more than TILE nodes is dealt out as pairs of tiles. A linked pair counts
only in the first table in which the two meet, so links are counted exactly
once without listing pairs; tasks report sums and spanning forests.

Vectors that are null, empty or zero, that hold null or non-finite components,
or whose label or id is null link with nothing: they have no links and are
their own component. Repeated rows count as vectors of their own. Vectors of
different lengths never link.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructType

from reachlab.llm.batches import roots, sorted_groups
from reachlab.operators.components import connected_components
from reachlab.session import stored
from reachlab.sources.tables import read_table

COSINE = 0.93
#: At these settings 99 % of the pairs at the least cosine share a cell, and of unrelated
#: pairs 5 %, 0.05 % or 0.001 % with cells of one, two or three points.
TABLES = 8
#: Length of the projection of a unit vector, in units of the lattice.
SCALE = 1.6
#: Points from which cells are made: the nearest one and its neighbours closest to the vector.
CLOSE = 4
VECTORS_PER_POINT = 1000
TILE = 2048
SEED = 8


def _minimal_vectors() -> np.ndarray:
    """The 240 shortest lattice vectors: two entries of +-1, or eight of +-1/2 with an even number of minus signs."""
    pairs = [[s if k == i else t if k == j else 0 for k in range(8)]
             for i, j in combinations(range(8), 2) for s, t in product((1, -1), repeat=2)]
    halves = [[x / 2 for x in signs] for signs in product((1, -1), repeat=8) if signs.count(-1) % 2 == 0]
    return np.array(pairs + halves, float)


NEIGHBOURS = _minimal_vectors()


def _even_point(y: np.ndarray) -> np.ndarray:
    """Nearest point with whole coordinates of even sum."""
    near = np.rint(y)
    off = y - near
    odd = np.flatnonzero(near.sum(axis=1) % 2 != 0)
    worst = np.abs(off[odd]).argmax(axis=1)
    near[odd, worst] += np.where(off[odd, worst] >= 0, 1, -1)
    return near


def nearest_point(y: np.ndarray) -> np.ndarray:
    """Nearest point of the E8 lattice to each row."""
    whole, half = _even_point(y), _even_point(y - 0.5) + 0.5
    closer = ((y - half) ** 2).sum(axis=1) < ((y - whole) ** 2).sum(axis=1)
    return np.where(closer[:, None], half, whole)


def lattice_cells(units: np.ndarray, points: int) -> np.ndarray:
    """Keys of the cells that hold each unit vector, as many for each of TABLES tables: CLOSE, and from three points on CLOSE times more for each."""
    random, cells, keys = np.random.default_rng([SEED, units.shape[1]]), CLOSE ** max(points - 1, 1), []
    for _ in range(TABLES):
        found, far = np.zeros((len(units), 1), np.int64), np.zeros((len(units), 1))
        for _ in range(points):
            y = units @ random.normal(size=(units.shape[1], 8)) * SCALE / np.sqrt(8)
            own = nearest_point(y)
            toward = np.argpartition((own - y) @ NEIGHBOURS.T, CLOSE - 1, axis=1)[:, : CLOSE - 1]
            near = np.concatenate([own[:, None], own[:, None] + NEIGHBOURS[toward]], axis=1)
            mix = random.integers(1, 1 << 62, size=8, dtype=np.int64) * 2 + 1
            found = (found[:, :, None] + ((near * 2).astype(np.int64) * mix).sum(axis=2)[:, None]).reshape(len(units), -1)
            far = (far[:, :, None] + ((near - y[:, None]) ** 2).sum(axis=2)[:, None]).reshape(len(units), -1)
            if found.shape[1] > cells:
                closest = np.argpartition(far, cells - 1, axis=1)[:, :cells]
                found, far = np.take_along_axis(found, closest, axis=1), np.take_along_axis(far, closest, axis=1)
        keys.append(found)
    return np.concatenate(keys, axis=1)


def _vectors(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Unit vectors in double precision, from lists of equal length."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)
    rows /= np.abs(rows).max(axis=1, keepdims=True)  # else squares of very large components overflow
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _add_cells(points: int):
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch["size"].to_numpy()
            for size in np.unique(sizes):  # vectors of one length at a time
                part = batch.filter(pa.array(sizes == size))
                cells = lattice_cells(_vectors(part["embedding"]), points)
                lists = pa.ListArray.from_arrays(np.arange(len(cells) + 1, dtype=np.int32) * cells.shape[1], cells.ravel())
                yield pa.RecordBatch.from_arrays([*part.columns, lists], names=[*part.schema.names, "cells"])
    return add


def first_shared(cells: np.ndarray, a: np.ndarray, b: np.ndarray, here: int) -> np.ndarray:
    """Which of the pairs a[i], b[i] meet first in the cell `here`: the smallest they share in their first common table."""
    mine, left = np.zeros(len(a), bool), np.arange(len(a))
    for own in np.split(cells, TABLES, axis=1):
        x, y = own[a[left]], own[b[left]]
        shared = (x[:, :, None] == y[:, None, :]).any(axis=2)
        met = shared.any(axis=1)
        least = np.where(shared, x, np.iinfo(np.int64).max).min(axis=1)
        mine[left[met & (least == here)]] = True
        left = left[~met]
    return mine


def _link_cells(least: float):
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, ["label", "size", "cell", "low", "high"]):
            if group.num_rows < 2:
                continue
            units, nodes, copies, tile = _vectors(group["embedding"]), *(group[c].to_numpy() for c in ("node", "copies", "own"))
            here, low, high = (group[c][0].as_py() for c in ("cell", "low", "high"))
            rows, others = np.flatnonzero(tile == low), np.flatnonzero(tile == high)
            i, j = np.nonzero(units[rows] @ units[others].T >= least)
            i, j = rows[i], others[j]
            if low == high:
                i, j = i[i < j], j[i < j]
            if not len(i):
                continue
            cells = group["cells"].combine_chunks().flatten().to_numpy().reshape(len(nodes), -1)
            root, mine = roots(len(nodes), i, j), first_shared(cells, i, j, here)
            links = (np.bincount(i[mine], copies[j[mine]], len(nodes)) + np.bincount(j[mine], copies[i[mine]], len(nodes)))
            some = np.flatnonzero((links > 0) | (root != np.arange(len(nodes))))
            yield pa.RecordBatch.from_arrays(
                [pa.array(nodes[some]), pa.array(nodes[root[some]]), pa.array(links[some].astype(np.int64))],
                names=["a", "b", "links"])
    return link


def _links(nodes: DataFrame, least: float) -> DataFrame:
    """(a, b, links): spanning links between nodes, and parts of each node's number of links."""
    place = ["label", "size", "cell"]
    held = nodes.select("node", "label", "size", F.explode("cells").alias("cell"))
    sizes = held.groupBy(*place).count().where("count > 1").withColumn("tiles", F.ceil(F.col("count") / TILE).cast("int"))
    own = F.pmod(F.xxhash64("node"), F.col("tiles")).cast("int")
    dealt = (held.join(sizes, place).select(*place, "node", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("other"))
             .select(*place, "node", "own", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
             .join(nodes.select("node", "copies", "embedding", "cells"), "node"))
    order = [*place, "low", "high"]
    return dealt.repartition(*order).sortWithinPartitions(*order).mapInArrow(_link_cells(least), "a long, b long, links long")


def near_duplicates(vectors: DataFrame, least: float = COSINE) -> DataFrame:
    """For each row of `vectors` (vec_id, label, embedding): n_links, component_id and kept.

    n_links counts the other vectors of the same label with a cosine of
    `least` or more, component_id is the smallest vec_id that links lead to,
    and kept marks the vector of that id.
    """
    usable = (F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.exists("embedding", lambda x: x != 0)
              & F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))))
    # A 64-bit hash of label and components names each distinct vector.
    rows = vectors.select("vec_id", "label", "embedding", F.when(usable, F.xxhash64("label", "embedding")).alias("node"))
    nodes = (rows.where("node IS NOT NULL").groupBy("node")
             .agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"), F.first("label").alias("label"),
                  F.first("embedding").alias("embedding")).withColumn("size", F.size("embedding")))
    points = math.ceil(math.log(max(vectors.count(), 2), VECTORS_PER_POINT))
    nodes = stored(nodes.mapInArrow(_add_cells(points), StructType([*nodes.schema]).add("cells", ArrayType(LongType()))), "cells")
    found = stored(_links(nodes, least), "found")
    links = found.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    component = connected_components(found.select("a", "b")).select(F.col("id").alias("node"), F.col("component_id").alias("root"))
    placed = (nodes.select("node", "vec_id", "copies").join(links, "node", "left").join(component, "node", "left")
              .select("node", "vec_id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                      F.coalesce("root", "node").alias("root")))
    named = (placed.join(placed.groupBy("root").agg(F.min("vec_id").alias("component_id")), "root")
             .select("node", "n_links", "component_id"))
    return (rows.select("vec_id", "node").join(named, "node", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))


def near_duplicate_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every embedding with its links and near-duplicate group."""
    return near_duplicates(read_table(spark, base_dir, "embeddings"))
