"""Analyses of small studies worked by hand. All places and numbers are made up for the tests."""

import math

import pytest
from pyspark.sql import functions as F
from reachlab.operators import parcels as P
from reachlab.sources.config import read_sources
from tests.conftest import SHAPE, square

GROUPS = ["latinx", "white", "black", "all"]


@pytest.fixture(scope="module")
def tracts(spark):
    """Three tracts in a row; the third touches a fourth at a corner only."""
    boxes = {"t1": square(0, 0, 10, 10), "t2": square(10, 0, 20, 10), "t3": square(20, 2, 30, 10), "t4": square(30, 10, 40, 20)}
    return spark.createDataFrame([(g, [[ring]]) for g, ring in boxes.items()], f"geoid string, coords {SHAPE}")


@pytest.fixture(scope="module")
def stats(spark):
    rows = [("t1", 1.0, 2.0, 3.0, 100.0, 0.5), ("t2", 1.0, None, 1.0, 40.0, 0.25), ("t3", 0.0, 0.0, 0.0, None, None), ("t4", 5.0, 5.0, 5.0, 7.0, 0.0)]
    return spark.createDataFrame(rows, ", ".join(["tract string", *[f"demog_pop_18_to_64_{g} double" for g in GROUPS], "pct_no_vehicle double"]))


def rows(df, *columns):
    return {tuple(r) for r in df.select(*columns).collect()}


@pytest.fixture(scope="module")
def hits(spark):
    """Campus 1 reaches parcels 1 to 3 by car, campus 2 only parcel 3; parcel 1 has a bus."""
    return spark.createDataFrame([(1, 1, 9, "drive"), (2, 1, 9, "drive"), (3, 1, 9, "drive"), (3, 2, 9, "drive"), (1, 2, 9, "transit")],
                                 "parcel_id long, unitid_ipeds long, opeid8 long, mode string")


def test_all_codes_of_a_parcel(spark):
    conf = [("r", '{"active": true, "shp": {"id_pad": 3}, "bldg": {"layout": "csv"}}'), ("own", '{"active": true}'), ("off", '{"active": false}')]
    shapes = spark.createDataFrame([(1, "r", "7", None), (2, "r", "8", None), (3, "r", None, None), (4, "own", "1", " a1 "), (5, "own", "1", " "), (6, "off", "7", "A1")],
                                   "feature_id long, src string, parcel_ref string, land_use string").withColumn("coords", F.lit(None).cast(SHAPE))
    codes = spark.createDataFrame([("r", "007", "F1"), ("r", "007", "B1"), ("r", "007", "B1"), ("r", "008", "D1"), ("r", "008", "")], "src string, tax_id string, use_code string")
    got = P.classify_parcels(shapes, codes, codes.where("use_code = 'B1'"), read_sources(spark.createDataFrame(conf, "county string, conf string")))
    assert {(r.feature_id, tuple(r.use_codes), r.residential) for r in got.collect()} == {
        (1, ("B1", "F1"), True), (2, ("D1",), False), (3, (), False), (4, ("A1",), True), (5, (), False)}
