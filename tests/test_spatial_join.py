import random

import pytest

from reachlab.operators.spatial_join import SPAN, Grid, choose_grid, locate_points, polygon_cells
from tests.conftest import SHAPE, square


def py_position(px, py, polys):
    """Brute force: (inside, boundary) of a point against one shape."""
    boundary, crossings = False, 0
    for poly in polys:
        for ring in poly:
            pts = ring if ring[0] == ring[-1] else ring + [ring[0]]
            for (x1, y1), (x2, y2) in zip(pts, pts[1:]):
                d = (x2 - x1) * (py - y1) - (px - x1) * (y2 - y1)
                if d == 0 and min(x1, x2) <= px <= max(x1, x2) and min(y1, y2) <= py <= max(y1, y2):
                    boundary = True
                if (y1 > py) != (y2 > py) and (d > 0) == (y2 > y1):
                    crossings += 1
    return (crossings % 2 == 1) and not boundary, boundary


def random_shape(rnd):
    cx, cy = rnd.randint(10, 90), rnd.randint(10, 90)
    n = rnd.randint(3, 9)
    import math
    ring = []
    for i in range(n):
        a = 2 * math.pi * i / n
        r = rnd.randint(3, 12)
        ring.append((float(cx + round(r * math.cos(a))), float(cy + round(r * math.sin(a)))))
    shape = [[ring]]
    if rnd.random() < 0.3:
        shape[0].append(square(cx - 1, cy - 1, cx + 1, cy + 1))
    if rnd.random() < 0.3:
        shape.append([square(cx + 15, cy, cx + 18, cy + 3)])
    return shape


@pytest.mark.parametrize("cell", [1.0, 3.0, 7.5, 40.0])
def test_grid_join_equals_brute_force(spark, cell):
    rnd = random.Random(11)
    shapes = [random_shape(rnd) for _ in range(12)]
    points = [(i, float(rnd.randint(0, 110)), float(rnd.randint(0, 110))) for i in range(1500)]
    # points on vertices and on edges of the first shapes
    for j, shape in enumerate(shapes[:5]):
        (x1, y1), (x2, y2) = shape[0][0][0], shape[0][0][1]
        points.append((2000 + 2 * j, x1, y1))
        points.append((2001 + 2 * j, (x1 + x2) / 2, (y1 + y2) / 2))
    polys = spark.createDataFrame([(k, s) for k, s in enumerate(shapes)], f"pid long, coords {SHAPE}")
    pts = spark.createDataFrame(points, "id long, ctr_x double, ctr_y double")
    got = {(r.id, r.pid): (r.inside, r.boundary)
           for r in locate_points(pts, polys, ["id"], ["pid"], grid=Grid(cell)).collect()}
    want = {}
    for pid, shape in enumerate(shapes):
        for i, x, y in points:
            inside, boundary = py_position(x, y, shape)
            if inside or boundary:
                want[(i, pid)] = (inside, boundary)
    assert got == want


def test_interior_cells_carry_no_edges(spark):
    polys = spark.createDataFrame([(1, [[square(0, 0, 100, 100)]])], f"pid long, coords {SHAPE}")
    cells = polygon_cells(polys, ["pid"], Grid(10.0)).collect()
    interior = [c for c in cells if c.interior]
    assert interior and all(c.edges is None for c in interior)
    assert len(cells) == 121  # 11 x 11 cells touch the closed box


def test_points_on_hole_edge_and_inside_hole(spark):
    shape = [[square(0, 0, 10, 10), square(4, 4, 6, 6)]]
    polys = spark.createDataFrame([(1, shape)], f"pid long, coords {SHAPE}")
    pts = spark.createDataFrame([(1, 5.0, 5.0), (2, 4.0, 5.0), (3, 0.0, 0.0), (4, 2.0, 2.0), (5, 11.0, 5.0)],
                                "id long, ctr_x double, ctr_y double")
    got = {r.id: (r.inside, r.boundary) for r in locate_points(pts, polys, ["id"], ["pid"], grid=Grid(3.0)).collect()}
    assert got == {2: (False, True), 3: (False, True), 4: (True, False)}


def test_a_very_wide_polygon_has_few_cells_and_the_same_answers(spark):
    rnd = random.Random(5)
    shapes = [random_shape(rnd) for _ in range(9)] + [[[[(-900.0, -700.0), (1500.0, -500.0), (60.0, 1400.0), (-200.0, 300.0)]]]]
    polys = spark.createDataFrame([(k, s) for k, s in enumerate(shapes)], f"pid long, coords {SHAPE}")
    grid = choose_grid(polys)
    assert grid.levels > 2
    cells = polygon_cells(polys, ["pid"], grid).groupBy("pid").count().collect()
    assert max(c["count"] for c in cells) <= (SPAN + 1) ** 2
    points = [(i, float(rnd.randint(-1000, 1600)), float(rnd.randint(-800, 1500))) for i in range(500)]
    points += [(i, float(rnd.randint(0, 110)), float(rnd.randint(0, 110))) for i in range(500, 1000)]
    got = {(r.id, r.pid): (r.inside, r.boundary)
           for r in locate_points(spark.createDataFrame(points, "id long, ctr_x double, ctr_y double"), polys, ["id"], ["pid"]).collect()}
    want = {(i, k): py_position(x, y, shape) for k, shape in enumerate(shapes) for i, x, y in points}
    assert got == {key: found for key, found in want.items() if any(found)}
