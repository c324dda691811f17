import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reachlab.functions import geometry as G
from reachlab.operators import geometry as GO
from tests.conftest import SHAPE, floats, square

ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"


def shapes_df(spark, shapes):
    return spark.createDataFrame([(i, floats(s)) for i, s in enumerate(shapes)], f"feature_id long, coords {SHAPE}")


def py_geohash(lon, lat, n=20):
    x0, x1, y0, y1 = -180.0, 180.0, -90.0, 90.0
    bits = []
    for b in range(n * 5):
        if b % 2 == 0:
            m = (x0 + x1) / 2
            bits.append(1 if lon > m else 0)
            x0, x1 = (m, x1) if lon > m else (x0, m)
        else:
            m = (y0 + y1) / 2
            bits.append(1 if lat > m else 0)
            y0, y1 = (m, y1) if lat > m else (y0, m)
    return "".join(ALPHABET[int("".join(map(str, bits[i * 5:i * 5 + 5])), 2)] for i in range(n))


@pytest.mark.parametrize("clockwise", [False, True])
def test_area_and_centroid_of_square_with_hole(spark, clockwise):
    shell = square(0, 0, 4, 4, clockwise)
    hole = square(1, 1, 2, 2, not clockwise)
    df = shapes_df(spark, [[[shell, hole]]])
    c = G.centroid("coords")
    row = df.select(G.area("coords").alias("a"), c["ctr_x"].alias("x"), c["ctr_y"].alias("y")).first()
    assert row.a == pytest.approx(15.0)
    assert row.x == pytest.approx(30.5 / 15)
    assert row.y == pytest.approx(30.5 / 15)


def test_area_of_empty_null_and_unclosed_shapes(spark):
    open_ring = [(0, 0), (2, 0), (2, 2), (0, 2)]
    df = shapes_df(spark, [[], None, [[open_ring]], [[square(0, 0, 1, 1)], [square(5, 5, 7, 6)]]])
    got = [r.area for r in GO.measure_parcels(df).orderBy("feature_id").collect()]
    assert got == [0.0, None, pytest.approx(4.0), pytest.approx(3.0)]


def test_screening_reasons(spark):
    bow_tie = [(0, 0), (2, 2), (2, 0), (0, 2), (0, 0)]          # symmetric: zero area
    lopsided_tie = [(0, 0), (4, 3), (4, 0), (0, 1), (0, 0)]    # crossing, non-zero area
    collinear = [(0, 0), (1, 1), (2, 2), (0, 0)]
    repeated = [(0, 0), (0, 0), (3, 0), (3, 3), (3, 3), (0, 3)]
    df = shapes_df(spark, [None, [], [[bow_tie]], [[lopsided_tie]], [[collinear]], [[repeated]]])
    rows = {r.feature_id: r for r in GO.screen_geometry(df, keys=["feature_id"]).collect()}
    assert rows[0].reason == "empty" and rows[1].reason == "empty"
    assert rows[2].reason == "degenerate"
    assert rows[3].reason == "self_crossing"
    assert rows[4].reason == "degenerate"
    assert rows[5].reason is None and rows[5].status == "ok"
    cleaned = [(p.x, p.y) for p in rows[5].coords[0][0]]
    assert cleaned == [(0, 0), (3, 0), (3, 3), (0, 3), (0, 0)]
    assert rows[2].coords is None


def test_standardize_is_idempotent(spark):
    df = shapes_df(spark, [[[[(0, 0), (1, 0), (1, 1)]]], None, []])
    once = GO.standardize_geometry(df)
    twice = GO.standardize_geometry(once.select("feature_id", "coords"))
    assert once.orderBy("feature_id").collect() == twice.orderBy("feature_id").collect()
    first = once.orderBy("feature_id").first()
    assert first.geom_type == "MultiPolygon" and len(first.coords[0][0]) == 4
    assert (first.xmin, first.ymin, first.xmax, first.ymax) == (0, 0, 1, 1)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.floats(-179.9, 179.9), st.floats(-89.9, 89.9)), min_size=1, max_size=20))
def test_geohash_matches_bisection(spark, pts):
    df = spark.createDataFrame(pts, "x double, y double")
    got = [r.g for r in df.select(G.geohash(F.col("x"), F.col("y")).alias("g")).collect()]
    assert got == [py_geohash(x, y) for x, y in pts]


def test_bbox_geohash_is_common_prefix(spark):
    rnd = random.Random(7)
    shapes = []
    for _ in range(50):
        x, y = rnd.uniform(-98, -97), rnd.uniform(27, 28)
        w = 10 ** rnd.uniform(-6, -1)
        shapes.append([[square(x, y, x + w, y + w)]])
    df = shapes_df(spark, shapes)
    for r in GO.geohash_parcels(df).orderBy("feature_id").collect():
        ring = shapes[r.feature_id][0][0]
        lo = py_geohash(min(p[0] for p in ring), min(p[1] for p in ring))
        hi = py_geohash(max(p[0] for p in ring), max(p[1] for p in ring))
        k = 0
        while k < 20 and lo[k] == hi[k]:
            k += 1
        assert r.geohash == lo[:k]


def test_lambert_round_trip(spark):
    params = {"lat_1": 30.28333, "lat_2": 28.38333, "lat_0": 27.83333, "lon_0": -99.0,
              "x_0": 600000.0, "y_0": 4000000.0}
    df = spark.createDataFrame([(-97.7, 27.8), (-99.0, 27.83333), (-95.3, 29.9)], "lon double, lat double")
    x, y = GO.lcc_forward(F.col("lon"), F.col("lat"), params)
    proj = df.select("lon", "lat", x.alias("x"), y.alias("y"))
    lon, lat = GO.lcc_inverse(F.col("x"), F.col("y"), params)
    for r in proj.select("lon", "lat", "x", "y", lon.alias("lon2"), lat.alias("lat2")).collect():
        assert r.lon2 == pytest.approx(r.lon, abs=1e-9)
        assert r.lat2 == pytest.approx(r.lat, abs=1e-9)
    origin = proj.collect()[1]
    assert origin.x == pytest.approx(600000.0, abs=1e-3)
    assert origin.y == pytest.approx(4000000.0, abs=1e-3)


def test_large_and_small_rings_are_screened_alike(spark):
    import math
    n = 300
    circle = [(math.cos(2 * math.pi * i / n) * 10, math.sin(2 * math.pi * i / n) * 10) for i in range(n)]
    crossed = list(circle)
    crossed[10], crossed[150] = crossed[150], crossed[10]            # two far vertices swapped
    touching = circle[:200] + [circle[50]] + circle[200:]            # revisits a vertex
    hole = [(x / 5, y / 5) for x, y in circle]
    shapes = [[[circle]], [[crossed]], [[touching]], [[circle, hole]], [[[(0, 0), (2, 2), (2, 0), (0, 3)]]],
              [[[(0, 0), (2, 0), (0, 2)]]]]
    reasons = {r.feature_id: r.reason for r in GO.screen_geometry(shapes_df(spark, shapes), keys=["feature_id"]).collect()}
    assert reasons == {0: None, 1: "self_crossing", 2: "self_crossing", 3: None, 4: "self_crossing", 5: None}


def test_rings_without_area_up_to_rounding_are_degenerate(spark):
    """Points on a line at real coordinates: the computed area is tiny, not zero."""
    x, y = -95.3698028, 29.7604267
    line = [(x + t * 0.0013, y + t * 0.0007) for t in (0, 0.3, 1)]
    small = [(x, y), (x + 1e-6, y), (x, y + 1e-6)]                    # a tenth of a metre wide
    shapes = [[[line]], [[small]], [[small]], [[]], None, [[[(x, y), (x + 1, y)]]]]
    rows = GO.screen_geometry(shapes_df(spark, shapes), keys=["feature_id"])
    assert "Join" not in rows._jdf.queryExecution().toString()
    got = {r.feature_id: r for r in rows.collect()}
    assert [got[i].reason for i in (0, 2, 3, 4, 5)] == ["degenerate", None, "degenerate", "empty", "degenerate"]
    assert got[0].coords is None and got[0].set_aside is not None and got[2].set_aside is None


def test_reproject_layer_round_trip_on_parcels(spark, sf_small):
    from reachlab.sources.tables import read_table
    params = {"lat_1": 30.283333333333333, "lat_2": 28.383333333333333, "lat_0": 27.833333333333333,
              "lon_0": -99.0, "x_0": 600000.0, "y_0": 4000000.0}
    shapes = read_table(spark, sf_small, "parcel_shapes").select("feature_id", "src", "coords")
    projected = GO.project_layer(shapes, params)
    srcs = [r.src for r in shapes.select("src").distinct().collect()]
    back = GO.reproject_layer(projected, {s: params for s in srcs})
    a = {r.feature_id: r.coords for r in shapes.collect()}
    b = {r.feature_id: r.coords for r in back.collect()}
    assert a.keys() == b.keys()
    worst = 0.0
    for k, shape in a.items():
        if shape is None:
            assert b[k] is None
            continue
        for p1, p2 in zip([v for poly in shape for ring in poly for v in ring],
                          [v for poly in b[k] for ring in poly for v in ring]):
            worst = max(worst, abs(p1.x - p2.x), abs(p1.y - p2.y))
    assert worst < 1e-9
    # projected coordinates are metres, far from degrees
    sample = projected.where("coords is not null and size(coords) > 0").first().coords[0][0][0]
    assert sample.x > 1e5 and sample.y > 1e6


def ring_edges(points):
    points = np.array(points, float)
    return np.concatenate([points.T, np.roll(points, -1, axis=0).T])


@settings(max_examples=400, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 5), st.integers(0, 5)), min_size=4, max_size=11))
def test_ordered_sweep_equals_all_pairs_of_edges(points):
    points = [p for k, p in enumerate(points) if p != points[k - 1]]
    if len(points) < 4:
        return
    edges = ring_edges(points)
    i, j = np.triu_indices(len(points), 2)
    apart = j - i < len(points) - 1
    assert G.crosses_itself(edges) == G.edges_touch(edges[:, i[apart]], edges[:, j[apart]]).any()


def test_a_comb_of_many_long_teeth_is_swept_in_order():
    comb = [p for k in range(3000) for p in ((0, 2 * k), (100 + k % 7, 2 * k + 0.2), (100, 2 * k + 1), (1, 2 * k + 1.2))] + [(-5, 6000), (-5, -1)]
    for middle, found in ((comb[2000], []), ((50, 1200), [0])):
        comb[2000] = middle
        edges, n = ring_edges(comb), len(comb)
        assert G.crossing_rings(np.zeros(n, int), np.arange(n), np.full(n, n - 1), edges).tolist() == found
