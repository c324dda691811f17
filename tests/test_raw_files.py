"""Files as downloaded, and the checks of report files. All records are made up for the tests."""

import json
import struct

import pytest
from pyspark.sql import functions as F

from reachlab.operators import parcels as P
from reachlab.operators.geometry import project_layer, reproject_layer
from reachlab.sources import catchments, rolls, survey
from reachlab.sources.config import read_sources
from tests.conftest import SHAPE

CONF = {"tabby": {"active": True, "bldg": {"py_args": "building_res.txt gone.txt", "layout": "tab"}},
        "commas": {"active": False, "bldg": {"py_args": "roll.csv", "layout": "csv"}},
        "printed": {"active": True, "bldg": {"py_args": "r.txt", "layout": "report"}}, "own": {"active": True}}
TAB = "\r\n".join("\t".join([account, code, "Peña"] + ["z"] * 28) for account, code in [("7", "a1"), ("8", "C1"), ("9", "b2")])
ROLL = 'QuickRefID,Owner,Size,StateCode\n1,"ROE, JO\nC/O ""POE""",6" PIPE,A1\n2,X,,"B1"\n'
CAMPUSES = ('zip,campus type,Name,unitid_ipeds,opeid8,sector,Address,City,Latitude,Longitude,AccuracyScore\r\n'
            '01234,Main, Añil ,5,6,,"1 ELM\nUNIT ""B""",X,27.5,-97,\r\n\r\n')


def files(spark, content):
    return spark.createDataFrame([(f"d0/{p}", bytearray(c if isinstance(c, bytes) else c.encode())) for p, c in content.items()],
                                 "path string, content binary")


def test_roll_match_report(spark):
    sources = read_sources(spark.createDataFrame([(c, json.dumps(v)) for c, v in CONF.items()], "county string, conf string"))
    head = "R5   ROE   Effective Acres: 1   Imp HS: 1   Market: 2"
    lines = spark.createDataFrame([("printed", "r.txt", 1, head), ("printed", "r.txt", 2, head), ("commas", "roll.csv", 1, "QuickRefID,StateCode"),
                                   ("commas", "roll.csv", 2, "1,"), ("commas", "roll.csv", 3, "2,A1"), ("commas", "roll.csv", 4, "none,A1")],
                                  "src string, file_name string, line_no long, line string")
    accounts = rolls.roll_accounts(lines, sources).withColumn("tax_id", F.lpad("tax_id", 20, "0"))
    shapes = spark.createDataFrame([("commas", "1"), ("commas", "1"), ("commas", None), ("printed", "5"), ("printed", "6"), ("own", "1")],
                                   "src string, parcel_ref string")
    got = {tuple(r) for r in P.roll_match_report(shapes, accounts, sources).collect()}
    assert got == {("commas", 3, 1, 2, 2, 1), ("printed", 2, 0, 1, 1, 1), ("tabby", 0, 0, 0, 0, 0)}


def test_tract_stats_are_attached(spark):
    shapes = spark.createDataFrame([("1", "48", "001"), ("2", "48", "001")], "geoid string, statefp string, countyfp string")
    cells = spark.createDataFrame([("0US1", "$1,234"), ("0US9", "5")], "geo_id string, demog_pop_18_to_64_all string")
    assert {tuple(r) for r in survey.load_tract_stats(cells, shapes).collect()} == {("1", "48001", 1234.0), ("2", "48001", None)}
    with pytest.raises(survey.DuplicateTractError):
        survey.load_tract_stats(cells.union(cells), shapes)


def test_one_provider_per_mode(spark):
    rows = [("otp", "walk", 30), ("otp", "walk", 15), ("bing", "drive", 30), ("mapbox", "drive", 45), ("mapbox", "walk", 30)]
    found = catchments.select_catchments(spark.createDataFrame(rows, "provider string, mode string, minutes int"))
    assert {tuple(r) for r in found.collect()} == {("otp", "walk", 30), ("mapbox", "drive", 45)}


def test_projection_equals_printed_example(spark):
    """Snyder, Map Projections: A Working Manual, page 296."""
    clarke = {"lat_1": 33.0, "lat_2": 45.0, "lat_0": 23.0, "lon_0": -96.0, "x_0": 0.0, "y_0": 0.0, "a": 6378206.4, "inv_f": 294.9786982}
    layer = project_layer(spark.createDataFrame([("s", [[[(-75.0, 35.0)]]])], f"src string, coords {SHAPE}"), clarke)
    assert tuple(layer.first().coords[0][0][0]) == pytest.approx((1894410.9, 1564649.5), abs=0.1)
    assert tuple(reproject_layer(layer, {"s": clarke}).first().coords[0][0][0]) == pytest.approx((-75.0, 35.0))


def shapefile(shapes):
    """Shapes as lists of rings, or None, in the shapefile format."""
    records = b""
    for k, rings in enumerate(shapes, 1):
        body = struct.pack("<i", 0)
        if rings is not None:
            starts = [sum(map(len, rings[:i])) for i in range(len(rings))]
            points = [v for ring in rings for point in ring for v in point]
            body = struct.pack(f"<i4d2i{len(rings)}i{len(points)}d", 5, 0, 0, 0, 0, len(rings), len(points) // 2, *starts, *points)
        records += struct.pack(">2i", k, len(body) // 2) + body
    return struct.pack(">i", 9994).ljust(100, b"\0") + records


def attribute_table(name, values):
    field = name.encode().ljust(11, b"\0") + b"C" + bytes(4) + bytes([8]) + bytes(15)
    return struct.pack("<4xIHH20x", len(values), 65, 9) + field + b"\r" + b"".join(b" " + v.encode().ljust(8) for v in values)
