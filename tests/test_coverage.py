import random
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from reachlab.functions.geometry import points_held
from reachlab.operators import access as A
from reachlab.operators.coverage import count_covering, sum_inside, tally
from reachlab.operators.spatial_join import Grid, divide_cells, polygon_cells
from reachlab.plans.study import Study
from tests.conftest import SHAPE, square
from tests.test_spatial_join import py_position, random_shape


def test_counts_equal_brute_force(spark):
    rnd = random.Random(3)
    shapes = [random_shape(rnd) for _ in range(14)]
    slots = [[k % 3, 3] if k % 4 else [k % 3, 3, 3] for k in range(14)]
    points = [(i, float(rnd.randint(0, 110)), float(rnd.randint(0, 110))) for i in range(800)]
    points += [(800 + k, *shape[0][0][0]) for k, shape in enumerate(shapes)] + [(900, None, 5.0)]
    polygons = spark.createDataFrame(list(zip(slots, shapes)), f"slots array<int>, coords {SHAPE}")
    got = count_covering(spark.createDataFrame(points, "id long, ctr_x double, ctr_y double"), polygons, 5, ["id"], grid=Grid(0.75, 4))
    want = {i: [0] * 5 for i, _, _ in points}
    for i, x, y in points:
        for shape, places in zip(shapes, slots):
            if x is not None and any(py_position(x, y, shape)):
                for place in places:
                    want[i][place] += 1
    assert {r.id: r.counts for r in got.collect()} == want


def test_many_points_are_tested_against_their_own_edges_at_once():
    rnd = random.Random(4)
    rings = [random_shape(rnd)[0][0] for _ in range(2000)]
    points = [ring[0] if k % 5 == 0 else (ring[0][0] - rnd.randint(0, 9), ring[0][1] + rnd.randint(-4, 4)) for k, ring in enumerate(rings)]
    edges = [[dict(x1=a, y1=b, x2=c, y2=d) for (a, b), (c, d) in zip(ring, [*ring[1:], ring[0]])] for ring in rings]
    kind = pa.list_(pa.struct([(c, pa.float64()) for c in ("x1", "y1", "x2", "y2")]))
    inside, on = points_held(*np.array([*points, (1.0, 1.0)], float).T, pa.array([*edges, None], kind))
    assert [*zip(inside & ~on, on)] == [*(py_position(x, y, [[ring]]) for (x, y), ring in zip(points, rings)), (False, False)]
    assert {(False, True), (True, False), (False, False)} <= {*zip(inside & ~on, on)}


def test_divided_cells_grow_with_the_outline(spark):
    polygons = spark.createDataFrame([(1, [[square(0, 0, 64, 64)]])], f"pid long, coords {SHAPE}")
    rows = {n: divide_cells(polygon_cells(polygons, ["pid"], Grid(64 / 4 ** n, n)), ["pid"], Grid(64 / 4 ** n, n)).count() for n in (3, 4)}
    assert rows[4] < 5 * rows[3]


def test_counting_needs_no_row_per_pair(spark, sf_small):
    study = Study(spark, sf_small)
    by_pairs = A.scenario_hits(study.pairs(), study.facilities, ["tract", "tract_pct"]).select(study.hits.columns)
    assert study.hits.exceptAll(by_pairs).isEmpty() and by_pairs.exceptAll(study.hits).isEmpty()
    settings = A.count_settings(study.apportioned, study.polygons, study.facilities, study.domain)
    listed = A.count_reachable(study.apportioned, study.pairs(), study.facilities).select(settings.columns)
    assert settings.exceptAll(listed).isEmpty() and settings.count() == listed.count()
    assert settings.agg(F.sum("institution_count")).first()[0] > 0


def test_summary_sums_what_pairs_give(spark, sf_small):
    study, keys = Study(spark, sf_small), [*A.SCENARIO, "tract", "institution_count"]
    by_pairs = A.access_summary(study.apportioned, A.scenario_hits(study.pairs(), study.facilities, ["tract", "tract_pct"]), study.domain)
    rows = [{tuple(r[k] for k in keys): (r.n, round(r.w, 9)) for r in df.collect()} for df in (study.summary, by_pairs)]
    assert rows[0] == rows[1] and any(k[-1] > 0 for k in rows[0])


def test_tally_leaves_few_rows(spark):
    counted = spark.range(1000).selectExpr("if(id < 900, 'a', null) tract", "if(id = 0, null, 0.5D) part", "array(int(id % 2), 7) counts")
    rows = {(r.tract, r.slot, r.k): (r.w, r.n) for r in tally(counted, "tract", "part", 2).collect()}
    assert rows == {("a", 0, 0): (224.5, 450), ("a", 0, 1): (225.0, 450), ("a", 1, 7): (449.5, 900)}


def test_tally_moves_points_packed_and_not_place_by_place(spark):
    counted = spark.range(1000).selectExpr("string(id % 3) tract", "1D part", "transform(sequence(0, 99), i -> int(id % 500)) counts")
    sums = tally(counted, "tract", "part", 100)
    moved = re.findall(r"hashpartitioning\((.*?), \d+\)", sums._jdf.queryExecution().executedPlan().toString())
    assert len(moved) == 1 and re.fullmatch(r"tract#\d+", moved[0])
    assert sums.agg(F.sum("n")).first()[0] == 100_000


def test_points_in_overlapping_polygons_of_a_key_are_summed_once(spark):
    rnd = random.Random(5)
    shapes = [(k % 4, random_shape(rnd)) for k in range(12)] + [(0, [[square(0, 0, 90, 90)]]), (0, [[square(10, 10, 50, 50)]])]
    points = [(1, float(rnd.randint(0, 110)), float(rnd.randint(0, 110))) for _ in range(600)] + [(1, *shape[0][0][0]) for _, shape in shapes] + [(1, None, 5.0)]
    polygons = spark.createDataFrame(shapes, f"key int, coords {SHAPE}")
    frame = spark.createDataFrame(points, "n long, ctr_x double, ctr_y double")
    for boundary in (False, True):
        want = dict.fromkeys(range(4), 0)
        for _, x, y in points:
            for key in want if x is not None else ():
                places = [py_position(x, y, shape) for k, shape in shapes if k == key]
                want[key] += any(inside and not on or boundary and on for inside, on in places)
        got = sum_inside(frame, polygons, ["key"], ["n"], boundary, grid=Grid(0.75, 4))
        assert {r.key: r.n for r in got.collect()} == want
