"""Scenarios for other travel times than the usual ones, and reach by county, on a study small enough to check by hand."""

from reachlab.operators import access as A
from reachlab.operators import reports as R


def study(spark):
    """Two tracts with two parcels each; one campus reaches parcel 1 in 15 minutes, and 1 and 3 in 30."""
    parcels = spark.createDataFrame([(1, "t1", 0.25), (2, "t1", 0.75), (3, "t2", 0.5), (4, "t2", 0.5)],
                                    "parcel_id long, tract string, tract_pct double")
    hits = spark.createDataFrame([(1, "t1", 0.25, "all", "all", "walk", 15, 1), (1, "t1", 0.25, "all", "all", "walk", 30, 1),
                                  (3, "t2", 0.5, "all", "all", "walk", 30, 1)],
                                 "parcel_id long, tract string, tract_pct double, sector string, campus_type string, "
                                 "mode string, minutes int, institution_count long")
    domain = spark.createDataFrame([("all", "all", "walk", 15), ("all", "all", "walk", 30)],
                                   "sector string, campus_type string, mode string, minutes int")
    return parcels, hits, domain


def test_every_time_has_parcels_out_of_reach(spark):
    parcels, hits, domain = study(spark)
    rows = {(r.minutes, r.tract, r.institution_count): (r.w, r.n) for r in A.access_summary(parcels, hits, domain).collect()}
    assert rows == {(15, "t1", 1): (0.25, 1), (15, "t1", 0): (0.75, 1), (15, "t2", 0): (1.0, 2),
                    (30, "t1", 1): (0.25, 1), (30, "t1", 0): (0.75, 1), (30, "t2", 1): (0.5, 1), (30, "t2", 0): (0.5, 1)}
    counts = {(r.minutes, r.parcel_id): r.institution_count for r in A.parcel_access_counts(parcels, hits, domain).collect()}
    assert counts == {(15, 1): 1, (15, 2): 0, (15, 3): 0, (15, 4): 0, (30, 1): 1, (30, 2): 0, (30, 3): 1, (30, 4): 0}


def test_reach_by_county(spark):
    parcels, hits, domain = study(spark)
    stats = spark.createDataFrame([("t1", "001", 40.0, 10.0, None, 100.0), ("t2", "001", 60.0, 0.0, None, 100.0), ("t3", "003", 1.0, 1.0, 1.0, 5.0)],
                                  "tract string, county_fips string, demog_pop_18_to_64_latinx double, demog_pop_18_to_64_white double, "
                                  "demog_pop_18_to_64_black double, demog_pop_18_to_64_all double")
    sources = spark.createDataFrame([("near", "001", True), ("unknown", "003", True), ("outside", "005", False)],
                                    "county string, fips string, msa boolean")
    rows = R.reach_by_county(A.access_summary(parcels, hits, domain), stats, sources, domain).collect()
    got = {(r.county, r.minutes): tuple(r)[5:] for r in rows}
    assert got == {("near", 15): (10.0, 2.5, 0.0, 25.0, 0.1, 0.25, None, 0.125), ("near", 30): (40.0, 2.5, 0.0, 75.0, 0.4, 0.25, None, 0.375),
                   ("unknown", 15): (None,) * 8, ("unknown", 30): (None,) * 8}
