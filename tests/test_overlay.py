"""Shared areas and boundaries, with rectangles worked by hand and random polygons against points."""

import numpy as np
import pytest

from reachlab.operators.components import connected_components
from reachlab.operators.overlay import measured_pairs, shared_area, shared_boundary
from tests.conftest import SHAPE, square
from tests.test_spatial_join import py_position


def edges(*rings):
    return np.array([(*p, *q) for ring in rings for p, q in zip(ring, [*ring[1:], ring[0]])], float).T.reshape(4, -1)


def test_rectangles():
    big, hole = square(0, 0, 10, 10), square(4, 4, 6, 6)
    assert shared_area(edges(big), edges(square(5, 5, 15, 15))) == pytest.approx(25)
    assert shared_area(edges(big, hole), edges(square(5, 5, 15, 15))) == pytest.approx(24)
    assert shared_area(edges(big, hole), edges(big, hole)) == pytest.approx(96)
    assert shared_area(edges(big, square(5, 0, 15, 10)), edges(square(-9, -9, 99, 99))) == pytest.approx(100)  # the overlap is outside
    assert shared_area(edges(big), edges(square(10, 0, 12, 10))) == 0 == shared_area(edges(big), edges())
    assert shared_boundary(edges(big), edges(square(10, 4, 12, 20))) == pytest.approx(6)
    assert shared_boundary(edges(big), edges(square(10, 10, 12, 12))) == 0
    assert shared_boundary(edges(big), edges(square(10.001, 0, 12, 10))) == 0


def test_crossing_polygons_equal_a_count_of_points():
    r = np.random.default_rng(7)
    for _ in range(12):
        a, b = (r.uniform(0, 10, (int(r.integers(3, 9)), 2)) for _ in range(2))
        points = r.uniform(0, 10, (3000, 2))
        shapes = [[[[tuple(map(float, p)) for p in s]]] for s in (a, b)]
        share = np.mean([all(py_position(x, y, s)[0] for s in shapes) for x, y in points.tolist()])
        assert shared_area(edges(a.tolist()), edges(b.tolist())) == pytest.approx(100 * share, abs=4)
        assert shared_area(edges(a.tolist()), edges(b.tolist())) == pytest.approx(shared_area(edges(b.tolist()), edges(a.tolist())))


def test_pairs_of_very_different_size(spark):
    r = np.random.default_rng(8)
    corners = [(float(x), float(y), float(w)) for x, y, w in zip(r.uniform(-50, 50, 40), r.uniform(-50, 50, 40), r.choice([0.5, 3, 60], 40))]
    shapes = [(k, [[square(x, y, x + w, y + w)]]) for k, (x, y, w) in enumerate(corners)]
    left, right = (spark.createDataFrame(s, f"{k} long, coords {SHAPE}") for s, k in ((shapes, "a"), (shapes[:25], "b")))
    got = {(p.a, p.b): p.area for p in measured_pairs(left, right, "a", "b", shared_area, "area").collect()}
    for a, (x, y, w) in enumerate(corners):
        for b, (u, v, t) in enumerate(corners[:25]):
            area = max(0, min(x + w, u + t) - max(x, u)) * max(0, min(y + w, v + t) - max(y, v))
            assert got.get((a, b), 0) == pytest.approx(area, abs=1e-9)


def test_components_of_texts(spark):
    links = spark.createDataFrame([("c", "b"), ("b", "a"), ("x", "y"), ("z", "z"), (None, "a")], "a string, b string")
    assert {tuple(r) for r in connected_components(links).collect()} == {("b", "a"), ("c", "a"), ("y", "x")}
    assert connected_components(links.limit(0)).count() == 0
