import pytest
from pyspark.sql import functions as F

from reachlab.operators import parcels as P
from reachlab.operators import reports as R
from reachlab.operators.access import access_summary, scenario_domain, tag_scenarios
from reachlab.operators.spatial_join import Grid
from reachlab.plans.study import Study
from reachlab.sources.config import read_sources
from tests.conftest import SHAPE, square

CONF = [("roll", '{"active": true, "msa": true, "fips": "48001", "shp": {"id_pad": 6}, '
                 '"bldg": {"layout": "tab", "py_args": "x"}}'),
        ("own", '{"active": true, "msa": true, "fips": "48003", "shp": {}}'),
        ("off", '{"active": false, "msa": true, "fips": "48005", "shp": {}, "bldg": {"layout": "csv"}}')]


@pytest.fixture(scope="module")
def sources(spark):
    return read_sources(spark.createDataFrame(CONF, "county string, conf string"))


def shapes(spark, rows):
    return spark.createDataFrame(rows, f"feature_id long, src string, parcel_ref string, land_use string, coords {SHAPE}")


def records(spark, rows):
    return spark.createDataFrame(rows, "src string, file_name string, line_no long, tax_id string, use_code string, units int")


BIG = [[square(0, 0, 0.01, 0.01)]]        # 1e-4 square degrees: over the limit
SMALL = [[square(0, 0, 0.001, 0.001)]]    # 1e-6


def test_load_residential_parcels(spark, sources):
    sh = shapes(spark, [(1, "roll", "12-3", None, SMALL), (2, "roll", "ROW", None, SMALL),
                        (3, "own", "9", " a1 ", SMALL), (4, "own", "8", "C1", SMALL),
                        (5, "off", "7", None, SMALL)])
    rec = records(spark, [("roll", "x", 1, "000123", "A1", 1), ("roll", "x", 2, "000123", "B1", 4),
                          ("off", "x", 1, "000007", "A1", 1)])
    got = sorted((r.feature_id, r.tax_id, r.use_code, r.units)
                 for r in P.load_residential_parcels(sh, rec, sources).collect())
    assert got == [(1, "000123", "A1", 1), (1, "000123", "B1", 4), (3, "00000000000000000009", "A1", 1)]


def test_clean_parcels_dedup_and_size_rule(spark, sources):
    sh = shapes(spark, [(1, "roll", "123", None, SMALL), (2, "roll", "123", None, SMALL),   # duplicates
                        (3, "own", None, "A1", SMALL), (4, "own", None, "A1", SMALL),      # no tax id: both kept
                        (5, "own", "55", "A1", BIG), (6, "own", "56", "B1", BIG),          # size rule
                        (7, "roll", "124", None, None)])                                  # NULL shape, two records
    rec = records(spark, [("roll", "x", 1, "000123", "A1", 1), ("roll", "x", 2, "000123", "A2", 1),
                          ("roll", "x", 3, "000124", "A1", 1), ("roll", "x", 4, "000124", "B1", 1)])
    kept, audit = P.clean_parcels(sh.where(F.lit(True)), rec, sources)
    rows = kept.collect()
    feats = sorted(r.feature_id for r in rows)
    assert feats == [1, 3, 4, 6, 7, 7]
    assert len({r.parcel_id for r in rows}) == len(rows)
    a = {r.src: (r.before, r.after, r.removed) for r in audit.collect()}
    assert a == {"roll": (3, 3, 0), "own": (4, 3, 1)}


def test_drop_oversized_boundaries(spark):
    limit_side = P.MAX_AREA ** 0.5
    rows = [(1, "s", "1", "A1", 1, [[square(0, 0, 0.01, 0.01)]]),
            (2, "s", "2", "B1", 1, [[square(0, 0, 0.01, 0.01)]]),
            (3, "s", "3", None, 1, [[square(0, 0, 0.01, 0.01)]]),
            (4, "s", "4", "A1", 1, [[[(0.0, 0.0), (limit_side, 0.0), (limit_side, limit_side), (0.0, limit_side)]]]),
            (5, "s", "5", "A1", 1, None)]
    df = spark.createDataFrame(rows, f"feature_id long, src string, tax_id string, use_code string, units int, coords {SHAPE}")
    kept = sorted(r.feature_id for r in P.drop_oversized(df, max_area=limit_side * limit_side).collect())
    assert kept == [2, 3, 4, 5]


def test_dedup_parcels_keeps_lowest_feature(spark, sources):
    sh = shapes(spark, [(9, "roll", "123", None, SMALL), (4, "own", "000123", None, SMALL),
                        (5, "roll", None, None, SMALL), (6, "roll", None, None, SMALL), (7, "roll", "1", None, [])])
    got = sorted(r.feature_id for r in P.dedup_parcels(sh, sources).collect())
    # 9 and 4 differ in width (roll pads to 6, own to 20), so both survive
    assert got == [4, 5, 6, 7, 9]


def test_apportion_worked_example(spark):
    tracts = spark.createDataFrame([("T1", [[square(0, 0, 100, 100)]])], f"geoid string, coords {SHAPE}")
    cleaned = spark.createDataFrame(
        [(1, 1, "s", "A1", 20.0, [[square(10, 10, 14, 15)]]), (2, 2, "s", "A1", 10.0, [[square(20, 20, 22, 25)]]),
         (3, 3, "s", "A1", 10.0, [[square(30, 30, 32, 35)]]), (4, 4, "s", "A1", 10.0, [[square(40, 40, 42, 45)]]),
         (5, 5, "s", "A1", 10.0, [[square(200, 200, 202, 205)]])],
        f"parcel_id long, feature_id long, src string, use_code string, area double, coords {SHAPE}")
    app, quarantined, _ = P.apportion_parcels(cleaned, tracts, grid=Grid(10.0))
    w = {r.parcel_id: (r.tract, r.tract_pct) for r in app.collect()}
    assert w[1] == ("T1", pytest.approx(0.4)) and w[2] == ("T1", pytest.approx(0.2))
    assert w[5] == (None, None)
    stats = spark.createDataFrame([("T1", 5.0, 15.0, 0.0, 20.0)],
                                  "tract string, demog_pop_18_to_64_latinx double, demog_pop_18_to_64_white double, "
                                  "demog_pop_18_to_64_black double, demog_pop_18_to_64_all double")
    pops = {r.parcel_id: (r.pop_latinx, r.pop_white) for r in P.allocate_stats(app, stats).collect()}
    assert pops[1] == (pytest.approx(2.0), pytest.approx(6.0))
    assert pops[3] == (pytest.approx(1.0), pytest.approx(3.0)) and 5 not in pops


def test_tract_on_shared_border_takes_lowest_id(spark):
    tracts = spark.createDataFrame([("B", [[square(10, 0, 20, 10)]]), ("A", [[square(0, 0, 10, 10)]])],
                                   f"geoid string, coords {SHAPE}")
    pts = spark.createDataFrame([(1, 10.0, 5.0), (2, 15.0, 5.0), (3, 30.0, 5.0)], "feature_id long, ctr_x double, ctr_y double")
    got = {r.feature_id: r.tract for r in P.assign_tracts(pts, tracts, grid=Grid(4.0)).collect()}
    assert got == {1: "A", 2: "B", 3: None}


def test_accumulate_at_least_example(spark):
    df = spark.createDataFrame([("all", "all", "walk", 30, k, v, v, v, v) for k, v in [(0, 0.5), (1, 0.3), (3, 0.2)]],
                               "sector string, campus_type string, mode string, minutes int, institution_count long, "
                               "pct_pop_18_to_64_latinx double, pct_pop_18_to_64_white double, "
                               "pct_pop_18_to_64_black double, pct_pop_18_to_64_all double")
    got = sorted((r.institution_count, round(r.pct_pop_18_to_64_all, 9)) for r in R.accumulate_at_least(df).collect())
    assert got == [(0, 1.0), (1, 0.5), (3, 0.2)]


def test_tags_and_domain(spark):
    fac = spark.createDataFrame([(1, 10, "pub4y", "main"), (2, 10, "forprofit", None), (3, 11, None, "branch")],
                                "unitid_ipeds long, opeid8 long, sector_code string, campus_type string")
    tags = sorted((r.unitid_ipeds, r.sector_group, r.type_group) for r in tag_scenarios(fac).collect())
    assert tags == [(1, "4yr", "all"), (1, "4yr", "main"), (1, "all", "all"), (1, "all", "main"),
                    (1, "pub4y", "all"), (1, "pub4y", "main"), (2, "all", "all"), (2, "forprofit", "all"),
                    (3, "all", "all"), (3, "all", "branch")]
    dom = scenario_domain(fac)
    assert dom.count() == 4 * 3 * 9
    counts = {(r.sector, r.campus_type): r.campuses_in_scenario for r in dom.where("mode = 'walk' and minutes = 30").collect()}
    assert counts[("all", "all")] == 3 and counts[("4yr", "branch")] == 0 and counts[("all", "main")] == 1


def test_access_summary_zero_rows(spark):
    parcels = spark.createDataFrame([(1, "T", 0.5), (2, "T", 0.5)], "parcel_id long, tract string, tract_pct double")
    dom = spark.createDataFrame([("all", "all", "walk", 30), ("x", "all", "walk", 30)],
                                "sector string, campus_type string, mode string, minutes int")
    hits = spark.createDataFrame([(1, "T", 0.5, "all", "all", "walk", 30, 2), (2, "T", 0.5, "all", "all", "walk", 30, 1)],
                                 "parcel_id long, tract string, tract_pct double, sector string, campus_type string, "
                                 "mode string, minutes int, institution_count long")
    got = sorted((r.sector, r.institution_count, r.n) for r in access_summary(parcels, hits, dom).collect())
    # the fully covered scenario has no k = 0 row; the campus-less one only k = 0
    assert got == [("all", 1, 1), ("all", 2, 1), ("x", 0, 2)]


def test_study_places_parcels_without_moving_their_coordinates(spark, sf_small):
    study = Study(spark, sf_small)
    located, audit = study.located_and_audit
    assert "coords" not in located.columns and "set_aside" not in located.columns
    kept, audit_before = study.cleaned_and_audit
    assert sorted(audit.collect()) == sorted(audit_before.collect())
    for got, want in zip(study.apportion, P.apportion_parcels(kept, study.tract_polygons)):
        rows = [sorted(repr([round(v, 12) if isinstance(v, float) else v for v in r]) for r in df.select(got.columns).collect()) for df in (got, want)]
        assert rows[0] == rows[1] and rows[0]
