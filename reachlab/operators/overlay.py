"""Polygons against polygons: shared area and shared boundary.

Pairs whose bounding boxes meet are found with an equi-join on the grid of the
point join. A box is listed on its own level and on all coarser ones, so boxes of
any two sizes meet on the level of the larger one, and a pair counts only in the
cell that holds the lower left corner of what the two boxes share. Exact measures
are then taken for each pair on its own, over Arrow batches.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reachlab.functions.geometry import bbox, shape_edges
from reachlab.operators.spatial_join import SPAN, STEP, Grid, choose_grid

#: Numbers that one step of a measure may hold.
CELLS_AT_ONCE = 1 << 20


def _boxes(polygons: DataFrame, key: str, coords: str, side: str, margin: float) -> DataFrame:
    b = bbox(coords)
    ends = {"x0": b["xmin"] - margin, "y0": b["ymin"] - margin, "x1": b["xmax"] + margin, "y1": b["ymax"] + margin}
    return polygons.select(F.col(key).alias(f"{side}_key"), *[c.alias(f"{side}_{name}") for name, c in ends.items()]).where(f"{side}_x0 IS NOT NULL")


def _cells(boxes: DataFrame, side: str, grid: Grid) -> DataFrame:
    """Every cell that each box touches, on its own level and the coarser ones."""
    x0, y0, x1, y1 = (F.col(f"{side}_{c}") for c in ("x0", "y0", "x1", "y1"))
    own = sum(((F.greatest(x1 - x0, y1 - y0) > SPAN * grid.cell * STEP ** k).cast("int") for k in range(grid.levels - 1)), F.lit(0))
    width = F.lit(grid.cell) * F.pow(F.lit(STEP), F.col("level"))

    def touched(low: Column, high: Column) -> Column:
        return F.explode(F.sequence(F.floor(low / width), F.floor(high / width)))
    return (boxes.withColumn(f"{side}_level", own).withColumn("level", F.explode(F.sequence(f"{side}_level", F.lit(grid.levels - 1))))
            .withColumn("cx", touched(x0, x1)).withColumn("cy", touched(y0, y1)))


def meeting_boxes(left: DataFrame, right: DataFrame, left_key: str, right_key: str, coords: str = "coords", margin: float = 0.0) -> DataFrame:
    """(left_key, right_key) of every pair whose bounding boxes, widened by `margin`, share a point. Keys are unique."""
    grids = [choose_grid(left, coords), choose_grid(right, coords)]
    cell = min(g.cell for g in grids)
    grid, widest = Grid(cell), max(g.cell * STEP ** (g.levels - 1) for g in grids)
    while cell * STEP ** (grid.levels - 1) < widest:
        grid = Grid(cell, grid.levels + 1)
    pairs = (_cells(_boxes(left, left_key, coords, "a", margin), "a", grid)
             .join(_cells(_boxes(right, right_key, coords, "b", margin), "b", grid), ["level", "cx", "cy"]))
    width = F.lit(grid.cell) * F.pow(F.lit(STEP), F.col("level"))
    return (pairs.where((F.col("level") == F.greatest("a_level", "b_level"))
                        & (F.floor(F.greatest("a_x0", "b_x0") / width) == F.col("cx")) & (F.floor(F.greatest("a_y0", "b_y0") / width) == F.col("cy"))
                        & (F.greatest("a_x0", "b_x0") <= F.least("a_x1", "b_x1")) & (F.greatest("a_y0", "b_y0") <= F.least("a_y1", "b_y1")))
            .select(F.col("a_key").alias(left_key), F.col("b_key").alias(right_key)))


def _crossings(slope: np.ndarray, start: np.ndarray, low: np.ndarray, high: np.ndarray) -> list[np.ndarray]:
    """Heights at which two edges cross; x of an edge is start + slope * y."""
    found, step = [], max(1, CELLS_AT_ONCE // len(slope))
    for k in range(0, len(slope), step):
        part = slice(k, k + step)
        with np.errstate(divide="ignore", invalid="ignore"):
            y = (start - start[part, None]) / (slope[part, None] - slope)
        found.append(y[(y > np.maximum(low, low[part, None])) & (y < np.minimum(high, high[part, None]))])
    return found


def shared_area(a: np.ndarray, b: np.ndarray) -> float:
    """Area that lies inside both shapes by the even-odd rule; a and b are edges as rows x1, y1, x2, y2.

    The plane is cut into bands at every vertex and crossing. No edges cross
    within a band, so the area of what lies between two of them is the width
    at half height times the height.
    """
    if not a.shape[1] or not b.shape[1]:
        return 0.0
    (bottom, top), (_, right) = ((max(x.min() for x in (a[k::2], b[k::2])), min(x.max() for x in (a[k::2], b[k::2]))) for k in (1, 0))
    edges, of_a = np.concatenate([a, b], axis=1), np.arange(a.shape[1] + b.shape[1]) < a.shape[1]
    edges = np.where(edges[1] <= edges[3], edges, edges[[2, 3, 0, 1]])
    near = (edges[1] < edges[3]) & (edges[1] < top) & (edges[3] > bottom) & (np.minimum(edges[0], edges[2]) <= right)
    if top <= bottom or not near.any():
        return 0.0
    of_a, origin = of_a[near], np.array([[right], [bottom]])  # small numbers keep their precision
    x1, low, x2, high = edges[:, near] - np.tile(origin, (2, 1))
    slope = (x2 - x1) / (high - low)
    start = x1 - slope * low
    heights = np.unique(np.clip(np.concatenate([low, high, *_crossings(slope, start, low, high)]), 0, top - bottom))
    middle, thick, total = (heights[1:] + heights[:-1]) / 2, np.diff(heights), 0.0
    step = max(1, CELLS_AT_ONCE // len(slope))
    for k in range(0, len(middle), step):
        y = middle[k : k + step, None]
        spans = (low < y) & (y < high)
        x = np.where(spans, start + slope * y, np.inf)
        order = np.argsort(x, axis=1)
        x, spans, own = (np.take_along_axis(m, order, axis=1) for m in (x, spans, np.broadcast_to(of_a, x.shape)))
        both = (np.cumsum(spans & own, axis=1) % 2 == 1) & (np.cumsum(spans & ~own, axis=1) % 2 == 1)
        ends = np.where(np.isfinite(x), x, 0.0)
        total += float((np.where(both[:, :-1], np.diff(ends, axis=1), 0.0).sum(axis=1) * thick[k : k + step]).sum())
    return total


def shared_boundary(a: np.ndarray, b: np.ndarray, apart: float = 1e-9) -> float:
    """Length of the edges of a along which an edge of b runs, at most `apart` away."""
    way = a[2:] - a[:2]
    length = np.hypot(*way)
    a, way, length = a[:, length > 0], way[:, length > 0], length[length > 0]
    along, across = [], []
    for x, y in (b[:2], b[2:]):
        dx, dy = x - a[0][:, None], y - a[1][:, None]
        along.append((dx * way[0][:, None] + dy * way[1][:, None]) / length[:, None])
        across.append(np.abs(dx * way[1][:, None] - dy * way[0][:, None]) / length[:, None])
    run = np.minimum(np.maximum(*along), length[:, None]) - np.maximum(np.minimum(*along), 0)
    return float(np.where(np.maximum(*across) <= apart, np.maximum(run, 0), 0).sum())


def _edges(column: pa.Array) -> list[np.ndarray]:
    """The edges of each row as an array with the rows x1, y1, x2, y2."""
    flat = column.flatten()
    values = np.array([pc.struct_field(flat, c).to_numpy(zero_copy_only=False) for c in ("x1", "y1", "x2", "y2")], float).reshape(4, -1)
    return np.split(values, np.cumsum(pc.list_value_length(column).to_numpy(zero_copy_only=False))[:-1].astype(int), axis=1)


def measured_pairs(left: DataFrame, right: DataFrame, left_key: str, right_key: str, measure: Callable[[np.ndarray, np.ndarray], float],
                   name: str, coords: str = "coords", margin: float = 0.0) -> DataFrame:
    """(left_key, right_key, measure) of every pair of polygons whose bounding boxes meet. Keys are unique."""
    pairs = (meeting_boxes(left, right, left_key, right_key, coords, margin)
             .join(left.select(left_key, shape_edges(coords).alias("_a")), left_key)
             .join(right.select(right_key, shape_edges(coords).alias("_b")), right_key).select(left_key, right_key, "_a", "_b"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [measure(a, b) for a, b in zip(_edges(batch["_a"]), _edges(batch["_b"]))]
            yield pa.RecordBatch.from_arrays([batch[left_key], batch[right_key], pa.array(found, pa.float64())], names=[left_key, right_key, name])

    return pairs.mapInArrow(run, StructType([pairs.schema[left_key], pairs.schema[right_key]]).add(name, "double"))
