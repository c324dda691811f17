"""Partition-based spatial join of points against polygons.

A range condition alone would plan as a nested-loop join costing points x
polygons. Instead (after Patel and DeWitt, "Partition Based Spatial-Merge
Join", 1996) both sides get grid-cell keys and meet in an ordinary equi-join:

1. the grid has levels, each with cells four times as wide as the one before;
   a polygon uses the finest level on which it spans at most SPAN cells, so
   no polygon, however wide, has more than (SPAN + 1) ** 2 cells;
2. each point gets its one cell on every level,
   `(floor(x / cell), floor(y / cell))`;
3. each polygon is exploded to the cells its bounding box touches, keeping
   for every cell only the edges that can matter there: edges in the cell's
   row band that reach the cell or lie to its right (a ray towards +x can
   cross no others);
4. a cell that no edge touches lies wholly inside or wholly outside; it is
   decided once (outside cells are dropped, inside cells carry no edges);
5. remaining pairs are classified exactly (Hormann and Agathos 2001, via
   cross products): `boundary` when the point is on an edge or vertex,
   `inside` when the crossing count is odd.

A point has one cell on the level of a polygon, so no pair appears twice. The join is a plain equi-join:
adaptive execution broadcasts the cell table when its measured size is small
and otherwise shuffles both sides on the cell, splitting dense cells.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reachlab.functions.geometry import bbox, point_position, shape_edges

# Relative slack when deciding that no edge touches a cell, so float rounding
# in the cell arithmetic can only send a cell down the exact path.
_EPS = 1e-9
#: Cells that a polygon spans at most in each direction, but for one more at an end.
SPAN = 16
#: Width of a cell in cells of the level before.
STEP = 4


class Grid(NamedTuple):
    """Width of the finest cells, and the number of levels."""

    cell: float
    levels: int = 1


def _extent(coords: str) -> Column:
    b = bbox(coords)
    return F.greatest(b["xmax"] - b["xmin"], b["ymax"] - b["ymin"])


def choose_grid(polygons: DataFrame, coords: str = "coords") -> Grid:
    """A grid on which the median polygon spans half of SPAN cells and the widest no more than SPAN.

    Runs one small aggregate over the polygon side (returns one row).
    """
    median, widest = polygons.select(_extent(coords).alias("ext")).agg(F.percentile_approx("ext", 0.5), F.max("ext")).first()
    cell = 2 * median / SPAN if median else 0.01
    levels = 1
    while widest and widest > SPAN * cell * STEP ** (levels - 1):
        levels += 1
    return Grid(cell, levels)


def polygon_cells(polygons: DataFrame, keys: list[str], grid: Grid, coords: str = "coords") -> DataFrame:
    """Explode polygons to (keys..., level, cx, cy, interior, edges) grid rows.

    `interior` rows lie wholly inside the polygon and carry no edges; cells
    wholly outside are dropped.
    """
    b = bbox(coords)
    level = sum(((_extent(coords) > SPAN * grid.cell * STEP ** k).cast("int") for k in range(grid.levels - 1)), F.lit(0))
    base = (polygons.select(*keys, shape_edges(coords).alias("edges"), level.alias("level"),
                            b["xmin"].alias("_x0"), b["ymin"].alias("_y0"),
                            b["xmax"].alias("_x1"), b["ymax"].alias("_y1"))
            .where(F.col("_x0").isNotNull() & (F.size("edges") > 0))
            .withColumn("_cell", _cell_width(grid, F.col("level"))))
    cell, eps = F.col("_cell"), F.col("_cell") * _EPS
    rows = (base
            .withColumn("cy", F.explode(F.sequence(F.floor(F.col("_y0") / cell), F.floor(F.col("_y1") / cell))))
            .withColumn("row_edges", F.filter(
                "edges", lambda e: (F.greatest(e["y1"], e["y2"]) >= F.col("cy") * cell - eps)
                & (F.least(e["y1"], e["y2"]) <= (F.col("cy") + 1) * cell + eps)))
            .drop("edges")
            .withColumn("cx", F.explode(F.sequence(F.floor(F.col("_x0") / cell), F.floor(F.col("_x1") / cell)))))
    lo_x, hi_x = F.col("cx") * cell - eps, (F.col("cx") + 1) * cell + eps
    near = F.filter("row_edges", lambda e: F.greatest(e["x1"], e["x2"]) >= lo_x)
    touched = F.exists(near, lambda e: F.least(e["x1"], e["x2"]) <= hi_x)
    centre = point_position((F.col("cx") + 0.5) * cell, (F.col("cy") + 0.5) * cell, F.col("row_edges"))
    return (rows
            .withColumn("_touched", touched)
            .where(F.col("_touched") | centre["inside"])
            .select(*keys, "level", F.col("cx").cast("long").alias("cx"), F.col("cy").cast("long").alias("cy"),
                    (~F.col("_touched")).alias("interior"),
                    F.when(F.col("_touched"), near).alias("edges")))


def divide_cells(cells: DataFrame, keys: list[str], grid: Grid) -> DataFrame:
    """Divide the cells that edges touch, level by level, until all of them have the finest width.

    Cells wholly inside a polygon stay as wide as they are, so that the rows
    grow with the length of its outline and not with its area.
    """
    for level in range(grid.levels - 1, 0, -1):
        width = F.lit(float(grid.cell * STEP ** (level - 1)))
        parts = F.sequence(F.lit(0), F.lit(STEP - 1))
        whole = cells.select("*", (F.col("interior") | (F.col("level") != level)).alias("_whole"))
        rows = whole.select("*", F.explode(F.when(F.col("_whole"), F.array(F.lit(0))).otherwise(parts)).alias("_y"))
        cy = F.col("cy") * STEP + F.col("_y")
        low, high = cy * width - width * _EPS, (cy + 1) * width + width * _EPS
        band = F.filter("edges", lambda e: (F.greatest(e["y1"], e["y2"]) >= low) & (F.least(e["y1"], e["y2"]) <= high))
        rows = (rows.withColumn("edges", F.when(F.col("_whole"), F.col("edges")).otherwise(band))
                .withColumn("cy", F.when(F.col("_whole"), F.col("cy")).otherwise(cy))
                .select("*", F.explode(F.when(F.col("_whole"), F.array(F.lit(0))).otherwise(parts)).alias("_x"))
                .withColumn("cx", F.when(F.col("_whole"), F.col("cx")).otherwise(F.col("cx") * STEP + F.col("_x"))))
        lo_x, hi_x = F.col("cx") * width - width * _EPS, (F.col("cx") + 1) * width + width * _EPS
        near = F.filter("edges", lambda e: F.greatest(e["x1"], e["x2"]) >= lo_x)
        touched = F.exists("edges", lambda e: (F.greatest(e["x1"], e["x2"]) >= lo_x) & (F.least(e["x1"], e["x2"]) <= hi_x))
        centre = point_position((F.col("cx") + 0.5) * width, (F.col("cy") + 0.5) * width, F.col("edges"))
        state = F.when(F.col("_whole"), F.lit("whole")).when(touched, F.lit("touched")).when(centre["inside"], F.lit("inside"))
        cells = (rows.withColumn("_state", state).where(F.col("_state").isNotNull())
                 .select(*keys, F.when(F.col("_whole"), F.col("level")).otherwise(F.lit(level - 1)).alias("level"), "cx", "cy",
                         F.when(F.col("_whole"), F.col("interior")).otherwise(F.col("_state") == "inside").alias("interior"),
                         F.when(F.col("_whole"), F.col("edges")).when(F.col("_state") == "touched", near).alias("edges")))
    return cells


def _cell_width(grid: Grid, level: Column) -> Column:
    return F.get(F.array(*[F.lit(float(grid.cell * STEP ** k)) for k in range(grid.levels)]), level)


def point_cells(points: DataFrame, x: str, y: str, grid: Grid) -> DataFrame:
    """Each point with its cell on every level: level, cx, cy."""
    def cell(k: int) -> Column:
        width = float(grid.cell * STEP ** k)
        return F.struct(F.lit(k).alias("level"), F.floor(F.col(x) / width).cast("long").alias("cx"),
                        F.floor(F.col(y) / width).cast("long").alias("cy"))
    return points.select("*", F.inline(F.array(*map(cell, range(grid.levels)))))


def locate_points(points: DataFrame, polygons: DataFrame, point_cols: list[str], polygon_keys: list[str],
                  x: str = "ctr_x", y: str = "ctr_y", grid: Grid | None = None, coords: str = "coords") -> DataFrame:
    """Every (point, polygon) pair whose polygon covers the point.

    Output: point_cols, polygon_keys, `inside` (strictly inside) and
    `boundary` (on an edge or vertex). Pairs with neither are dropped, so
    `intersects` is every row and `contains` is `inside & ~boundary`.
    """
    grid = grid or choose_grid(polygons, coords)
    pts = point_cells(points.select(*point_cols, x, y).where(F.col(x).isNotNull() & F.col(y).isNotNull()), x, y, grid)
    pairs = pts.join(polygon_cells(polygons, polygon_keys, grid, coords), ["level", "cx", "cy"])
    pos = point_position(F.col(x), F.col(y), F.col("edges"))
    return (pairs
            .withColumn("boundary", F.when(F.col("interior"), F.lit(False)).otherwise(pos["boundary"]))
            .withColumn("inside", F.col("interior") | (~F.col("boundary") & pos["inside"]))
            .where(F.col("inside") | F.col("boundary"))
            .select(*point_cols, *polygon_keys, "inside", "boundary"))
