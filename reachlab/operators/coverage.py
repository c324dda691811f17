"""How many polygons of each kind cover a point, without a row for every pair.

Where both points and polygons are dense, pairs grow with their product. Here
polygons are cut into cells of a fine grid. A cell wholly inside a polygon
counts for all points in it at once; only polygons whose outline crosses a
point's own cell are tested against the point. Each point ends as one row with
an array of counts, or points are summed by what covers them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reachlab.functions.geometry import list_items, points_held
from reachlab.operators.spatial_join import STEP, Grid, choose_grid, divide_cells, polygon_cells
from reachlab.session import stored

#: Square root of the number of polygons for which the cells of the join are fine enough. Finer
#: cells mean fewer tests of a point, but more rows along outlines.
FEW = 32
#: Polygons that one task cuts into cells, hundreds for each.
CUT_AT_ONCE = 100
#: Points that are tested together against the outlines in their cells, hundreds of edges for each.
TESTED_AT_ONCE = 1000


def fine_grid(polygons: DataFrame, number: int, coords: str = "coords") -> Grid:
    """A grid whose finest cells shrink with the square root of the number of polygons.

    That keeps both the cells along outlines and the outlines in a cell from
    growing in proportion to the polygons.
    """
    grid, root = choose_grid(polygons, coords), number ** 0.5
    deeper = 1
    while FEW * STEP ** deeper < root:
        deeper += 1
    return Grid(grid.cell / STEP ** deeper, grid.levels + deeper)


def _cut(polygons: DataFrame, keys: list[str], grid: Grid | None, coords: str) -> tuple[DataFrame, Grid]:
    """The stored cells of polygons, those along outlines of the finest width, and their grid."""
    number = polygons.count()
    grid = grid or fine_grid(polygons, number, coords)
    dealt = polygons.repartition(1 + number // CUT_AT_ONCE)
    return stored(divide_cells(polygon_cells(dealt, keys, grid, coords), keys, grid), "cells"), grid


def _place(c: str, grid: Grid) -> Column:
    return F.floor(F.col(c) / F.lit(float(grid.cell))).cast("long")


def _sums(slots: pa.ListArray, amounts: np.ndarray, width: int) -> np.ndarray:
    """Per row, the amounts summed by slot."""
    rows = np.repeat(np.arange(len(slots)), np.diff(slots.offsets.to_numpy()))
    at = rows * width + slots.flatten().to_numpy()
    return np.bincount(at, weights=amounts, minlength=len(slots) * width).astype(np.int32)


def _lists(values: np.ndarray, width: int) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.arange(0, len(values) + 1, width, dtype=np.int32)), pa.array(values))


def _holding(batches: Iterator[pa.RecordBatch], inner: bool, outline: bool) -> Iterator[tuple[pa.RecordBatch, pa.ListArray]]:
    """Parts of the batches, each with the `key` of those polygons in `crossing` that hold the point (_px, _py).

    `inner` and `outline` say whether points inside and on the outline are held.
    """
    for batch in batches:
        for start in range(0, batch.num_rows, TESTED_AT_ONCE):
            b = batch.slice(start, TESTED_AT_ONCE)
            polygons, row, _ = list_items(b["crossing"])
            x, y = (b[c].to_numpy(zero_copy_only=False)[row] for c in ("_px", "_py"))
            inside, on = points_held(x, y, polygons.field("edges"))
            held = inside & ~on & inner | on & outline
            ends = np.concatenate([[0], np.cumsum(np.bincount(row[held], minlength=b.num_rows))])
            yield b, pa.ListArray.from_arrays(pa.array(ends, pa.int32()), polygons.field("key").filter(pa.array(held)))


def _with_counts(df: DataFrame, columns: list[str], width: int) -> DataFrame:
    """`columns` and `counts`: by slot, the amounts of `slots`."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            if b.num_rows:
                sums = _sums(b["slots"], b["amounts"].flatten().to_numpy(), width)
                yield pa.RecordBatch.from_arrays([*[b[c] for c in columns], _lists(sums, width)], names=[*columns, "counts"])
    return df.mapInArrow(add, df.select(*columns, F.array(F.lit(0)).alias("counts")).schema)


def _with_crossing(df: DataFrame, columns: list[str], width: int) -> DataFrame:
    """`columns` and `counts`: by slot, `counts` plus one for each time that a polygon in `crossing` which covers the point has the slot."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b, slots in _holding(batches, inner=True, outline=True):
            rows = np.repeat(np.arange(len(slots)), np.diff(slots.offsets.to_numpy()))
            places, polygon, _ = list_items(slots.flatten())
            sums = np.bincount(rows[polygon] * width + places.to_numpy(), minlength=b.num_rows * width).astype(np.int32)
            sums += b["counts"].flatten().to_numpy()
            yield pa.RecordBatch.from_arrays([*[b[c] for c in columns], _lists(sums, width)], names=[*columns, "counts"])
    return df.mapInArrow(add, df.select(*columns, "counts").schema)


def count_covering(points: DataFrame, polygons: DataFrame, width: int, point_cols: list[str],
                   x: str = "ctr_x", y: str = "ctr_y", grid: Grid | None = None, coords: str = "coords") -> DataFrame:
    """Per point: point_cols and `counts`, an array of `width` numbers, all 0 for a point without a place.

    polygons: coords and `slots`, the places in `counts` to which a polygon adds
    one for each point that it covers, boundary included; a slot may repeat.
    """
    cells, grid = _cut(polygons, ["slots"], grid, coords)
    placed = points.select(*point_cols, F.col(x).alias("_px"), F.col(y).alias("_py"), _place(x, grid).alias("cx"), _place(y, grid).alias("cy"))

    inner = (cells.where("interior").select("level", "cx", "cy", F.explode("slots").alias("slot"))
             .groupBy("level", "cx", "cy", "slot").agg(F.count("*").cast("int").alias("n"))
             .groupBy("level", "cx", "cy").agg(F.collect_list(F.struct("slot", "n")).alias("inner")))
    above = F.inline(F.array(*[F.struct(F.lit(k).alias("level"), F.floor(F.col("fx") / STEP ** k).alias("cx"),
                                        F.floor(F.col("fy") / STEP ** k).alias("cy")) for k in range(grid.levels)]))
    used = placed.select(F.col("cx").alias("fx"), F.col("cy").alias("fy")).distinct().select("fx", "fy", above)
    summed = (used.join(inner, ["level", "cx", "cy"]).groupBy(F.col("fx").alias("cx"), F.col("fy").alias("cy"))
              .agg(F.flatten(F.collect_list("inner")).alias("inner"))
              .select("cx", "cy", F.col("inner.slot").alias("slots"), F.col("inner.n").alias("amounts")))
    whole = _with_counts(summed, ["cx", "cy"], width)
    crossed = (cells.where("NOT interior").groupBy("cx", "cy")
               .agg(F.collect_list(F.struct(F.col("slots").alias("key"), "edges")).alias("crossing")))
    found = (placed.join(crossed, ["cx", "cy"], "left").join(whole, ["cx", "cy"], "left")
             .select(*point_cols, "_px", "_py", "crossing", F.coalesce("counts", F.array_repeat(F.lit(0), width)).alias("counts")))
    return _with_crossing(found, point_cols, width)


def _pack(batches: Iterator[pa.RecordBatch], by: str, amount: str) -> Iterator[pa.RecordBatch]:
    """Per batch and value of `by`, one row: the amounts of its points, and their counts place by place, compressed.

    Points that lie together differ in few places, so little is left of their counts.
    """
    for b in batches:
        if not b.num_rows:
            continue
        values, counts = b[by].dictionary_encode(), b["counts"].flatten().to_numpy().reshape(b.num_rows, -1)
        codes = values.indices.to_numpy()
        order, ends = np.argsort(codes, kind="stable"), np.concatenate([[0], np.cumsum(np.bincount(codes, minlength=len(values.dictionary)))])
        packed = [pa.compress(counts[order[i:j]].T.tobytes(), codec="zstd", asbytes=True) for i, j in zip(ends, ends[1:])]
        amounts = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), b[amount].take(pa.array(order)))
        yield pa.RecordBatch.from_arrays([values.dictionary, amounts, pa.array(packed, pa.binary())], names=[by, "amounts", "packed"])


def _sum_packed(amounts: pa.Array, packed: bytes, width: int) -> pa.Table:
    """Per place and number found there: the summed amounts (w) and the points (n) of one packed row."""
    counts = np.frombuffer(pa.decompress(packed, len(amounts) * width * 4, codec="zstd", asbytes=True), np.int32).reshape(width, -1)
    least, known = counts.min(axis=1), amounts.is_valid().to_numpy(zero_copy_only=False)
    first = np.concatenate([[0], np.cumsum(counts.max(axis=1) - least + 1)])
    key = (counts - least[:, None] + first[:-1, None]).ravel()
    n = np.bincount(key, minlength=first[-1])
    w = np.bincount(key, np.tile(amounts.fill_null(0).to_numpy(), width), first[-1])
    some = n if known.all() else np.bincount(key, np.tile(known, width), first[-1])
    slot = np.repeat(np.arange(width), np.diff(first))
    k = np.arange(first[-1]) - first[slot] + least[slot]
    return pa.table({"slot": slot.astype(np.int32), "k": k, "w": pa.array(w, mask=some == 0), "n": n}).filter(pa.array(n > 0))


def tally(counted: DataFrame, by: str, amount: str, width: int) -> DataFrame:
    """Per value of `by`, place in `counts` and number found there: the summed `amount` (w) and the points (n).

    The points of a value travel packed to one task, which sums them batch by
    batch, so no row is made for each point and place.
    """
    def add(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = None
        for b in batches:
            parts = [_sum_packed(amounts.values, packed.as_py(), width) for amounts, packed in zip(b["amounts"], b["packed"])]
            sums = (pa.concat_tables([*([] if sums is None else [sums]), *parts]).group_by(["slot", "k"], use_threads=False)
                    .aggregate([("w", "sum"), ("n", "sum")]).rename_columns(["slot", "k", "w", "n"]))
        for b in sums.to_batches():
            yield pa.RecordBatch.from_arrays([pa.repeat(key[0], b.num_rows), *b.columns], names=[by, *b.schema.names])
    packed = (counted.where(F.col(by).isNotNull()).select(by, amount, "counts")
              .mapInArrow(lambda batches: _pack(batches, by, amount), f"{by} string, amounts array<double>, packed binary"))
    return packed.groupBy(by).applyInArrow(add, f"{by} string, slot int, k long, w double, n long")


def _above(least: int, grid: Grid, names: list[str]) -> Column:
    """The cells, `least` or more levels up, in which a cell lies."""
    return F.inline(F.array(*[F.struct((F.col("level") + k).alias(names[0]), F.floor(F.col("cx") / STEP ** k).alias(names[1]),
                                       F.floor(F.col("cy") / STEP ** k).alias(names[2])) for k in range(least, grid.levels + 1)]))


def sum_inside(points: DataFrame, polygons: DataFrame, keys: list[str], amounts: list[str], boundary: bool = False,
               x: str = "ctr_x", y: str = "ctr_y", grid: Grid | None = None, coords: str = "coords") -> DataFrame:
    """Per `keys`, the summed amounts of the points strictly inside any of its polygons, each point once.

    With `boundary`, points on an outline belong to its polygon too.
    Cells wholly inside a polygon take the sums of all their points. Of cells
    that lie in each other the widest counts, so polygons of equal keys may overlap.
    """
    cells, grid = _cut(polygons, keys, grid, coords)
    cell, up = [*keys, "level", "cx", "cy"], ["_level", "_x", "_y"]
    inner = cells.where("interior").select(*cell).distinct()
    wider = inner.withColumnsRenamed(dict(zip(cell[-3:], up)))

    def uncovered(part: DataFrame, least: int) -> DataFrame:
        within = part.select(*cell, _above(least, grid, up)).join(wider, [*keys, *up], "left_semi").select(*cell).distinct()
        return part.join(within, cell, "left_anti")
    placed = (points.where(F.col(x).isNotNull() & F.col(y).isNotNull())
              .select(*amounts, F.col(x).alias("_px"), F.col(y).alias("_py"), F.lit(0).alias("level"), _place(x, grid).alias("cx"), _place(y, grid).alias("cy")))
    sums = [F.sum(a).alias(a) for a in amounts]
    by_cell = (placed.groupBy("level", "cx", "cy").agg(*sums).select(*amounts, _above(0, grid, up))
               .groupBy(*up).agg(*sums).withColumnsRenamed(dict(zip(up, cell[-3:]))))
    whole = uncovered(inner, 1).join(by_cell, cell[-3:]).select(*keys, *amounts)

    crossed = (uncovered(cells.where("NOT interior"), 0).groupBy("cx", "cy")
               .agg(F.collect_list(F.struct(F.struct(*keys).alias("key"), "edges")).alias("crossing")))

    def hold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b, held in _holding(batches, inner=True, outline=boundary):
            yield pa.RecordBatch.from_arrays([*[b[a] for a in amounts], held], names=[*amounts, "held"])
    near = placed.join(crossed, ["cx", "cy"]).select(*amounts, "_px", "_py", "crossing")
    met = (near.mapInArrow(hold, near.select(*amounts, F.col("crossing.key").alias("held")).schema)
           .select(*amounts, F.explode(F.array_distinct("held")).alias("key")).select("key.*", *amounts))
    return whole.unionByName(met).groupBy(*keys).agg(*sums)
