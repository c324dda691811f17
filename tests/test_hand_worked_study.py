"""All report families on a study small enough to work by hand.

Tract t1 holds parcels 1 (a quarter of its area) and 2, t2 holds 3 and 4 (half
each). Of two campuses of system 10, both reach parcel 1, and one has parcel 2
on the border of its catchment. The campus of system 11 reaches parcel 4. So 1
reaches two campuses, 2 and 4 reach one, and 3 reaches none.
"""

import pytest

from reachlab.operators import access as A
from reachlab.operators import reports as R
from reachlab.operators.spatial_join import Grid
from tests.conftest import SHAPE, square

GROUPS = ["latinx", "white", "black", "all"]


@pytest.fixture(scope="module")
def study(spark):
    parcels = spark.createDataFrame(
        [(1, "t1", 0.25, 2.0, 2.0), (2, "t1", 0.75, 5.0, 4.0), (3, "t2", 0.5, 17.0, 5.0), (4, "t2", 0.5, 12.0, 5.0)],
        "parcel_id long, tract string, tract_pct double, ctr_x double, ctr_y double")
    facilities = spark.createDataFrame([(1, 10, "pub4y", "main"), (2, 10, "pub2y", "branch"), (3, 11, "forprofit", None)],
                                       "unitid_ipeds long, opeid8 long, sector_code string, campus_type string")
    polygons = spark.createDataFrame(
        [(1, 10, "walk", 30, [[square(0, 0, 5, 5)]]), (2, 10, "walk", 30, [[square(1, 1, 3, 3)]]), (3, 11, "walk", 30, [[square(11, 4, 13, 6)]])],
        f"unitid_ipeds long, opeid8 long, mode string, minutes int, coords {SHAPE}")
    bands = {band: 0.0 for band in R.POVERTY_BANDS}
    first, last = R.POVERTY_BANDS[0], R.POVERTY_BANDS[-1]
    tracts = [("t1", "001", [40, 20, 0, 100], 80, {first: 20, last: 30}, 50, [5, 10, 0, 20]),
              ("t2", "001", [10, 30, 5, 50], 40, {first: 30}, 0, [0, 0, 0, 0]),
              ("t3", "003", [7, 7, 7, 21], 21, {}, 21, [1, 1, 1, 3])]
    names = ["tract", "county_fips", *[f"demog_pop_18_to_64_{g}" for g in GROUPS], "poverty_pop_all", *bands,
             "attainm_pop_25_to_over_all", *R.ATTAINMENT_GROUPS]
    stats = spark.createDataFrame(
        [(t, c, *map(float, [*pop, poor, *(bands | b).values(), adults, *degrees])) for t, c, pop, poor, b, adults, degrees in tracts],
        ", ".join(f"{n} {'string' if n in ('tract', 'county_fips') else 'double'}" for n in names))
    sources = spark.createDataFrame([("near", "001", True), ("far", "003", False)], "county string, fips string, msa boolean")
    pairs = A.reach_pairs(parcels, polygons, ["tract", "tract_pct"], grid=Grid(2.0))
    domain = A.scenario_domain(facilities, {"walk": "otp"}, [30])
    summary = A.access_summary(parcels, A.scenario_hits(pairs, facilities, ["tract", "tract_pct"]), domain)
    return parcels, facilities, pairs, summary.cache(), stats, R.region_totals(stats, sources)


def by_count(report, sector="all", campus_type="all"):
    rows = report.where(f"sector = '{sector}' and campus_type = '{campus_type}'").collect()
    return {r.institution_count: pytest.approx(tuple(r)[5:]) for r in rows}


def test_population(study):
    *_, summary, stats, totals = study
    assert tuple(totals.first()) == (50.0, 50.0, 5.0, 150.0)
    report = R.population_by_access(summary, stats, totals)
    assert by_count(report) == {2: (0.2, 0.1, 0.0, 1 / 6), 1: (0.7, 0.6, 0.5, 2 / 3), 0: (0.1, 0.3, 0.5, 1 / 6)}
    assert by_count(report, "pub4y", "main") == {1: (0.8, 0.4, 0.0, 2 / 3), 0: (0.2, 0.6, 1.0, 1 / 3)}
    assert by_count(R.accumulate_at_least(report)) == {2: (0.2, 0.1, 0.0, 1 / 6), 1: (0.9, 0.7, 0.5, 5 / 6), 0: (1.0, 1.0, 1.0, 1.0)}


def test_poverty(study):
    *_, summary, stats, _ = study
    rows = R.poverty_by_access(summary, stats).where("sector = 'all' and campus_type = 'all'").collect()
    got = {r.institution_count: (r[R.POVERTY_BANDS[0]], r[R.POVERTY_BANDS[-1]], r.pct_totpop) for r in rows}
    assert got == {2: (0.25, 0.375, 1.0), 1: (0.375, 0.281, 1.0), 0: (0.75, 0.0, 1.0)}


def test_attainment_leaves_out_tracts_without_adults(study):
    *_, summary, stats, _ = study
    assert by_count(R.attainment_by_access(summary, stats)) == {2: (0.1, 0.2, 0.0, 0.4), 1: (0.1, 0.2, 0.0, 0.4)}


def test_systems_count_each_parcel_once_and_no_border(study):
    parcels, facilities, pairs, _, stats, totals = study
    rows = R.institution_reach_report(parcels, pairs, facilities, stats, totals, {"walk": "otp"}).collect()
    assert {tuple(r)[:4]: tuple(r)[4:] for r in rows} == {
        ("10", "walk", "otp", 30): (10.0, 5.0, 0.0, 25.0), ("11", "walk", "otp", 30): (5.0, 15.0, 2.5, 25.0),
        ("all", "all", "all", 99999): (50.0, 50.0, 5.0, 150.0)}
