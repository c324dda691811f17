import pytest
from pyspark.sql import functions as F

from reachlab.functions.text import digits_id, is_residential, sector_code, survey_value
from reachlab.operators.asof import latest_before
from reachlab.sources import rolls
from reachlab.sources.config import read_sources


def one_col(spark, values, expr, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {typ}")
    return [r[0] for r in df.select(expr(F.col("v")).alias("o")).collect()]


def test_digits_id_padding_and_truncation(spark):
    vals = ["R12-34", "1234567", "n/a", None]
    assert one_col(spark, vals, lambda c: digits_id(c, 6)) == ["001234", "1234567", None, None]
    assert one_col(spark, vals, lambda c: digits_id(c, 6, truncate=True)) == ["001234", "123456", None, None]


def test_residential_rules(spark):
    vals = [" a1 ", "F1M", "M2", "F1", "", None, "b2"]
    def norm(c):
        return F.upper(F.trim(c))
    assert one_col(spark, vals, lambda c: is_residential(norm(c), "default")) == [True, True, False, False, False, False, True]
    assert one_col(spark, vals, lambda c: is_residential(norm(c), "abm")) == [True, False, True, False, False, False, True]
    assert one_col(spark, vals, lambda c: is_residential(norm(c), "no_roll")) == [True, False, False, False, False, False, True]


def test_survey_values(spark):
    vals = ["250,000+", "2,500-", "-", "$1,234", "", None, " 42 "]
    assert one_col(spark, vals, survey_value) == [250000.0, 2500.0, None, 1234.0, None, None, 42.0]
    assert one_col(spark, ["12.5%", "-", "40"], lambda c: survey_value(c, percent=True)) == [0.125, None, 0.4]


def test_sector_codes(spark):
    vals = ["Private not-for-profit 4-year", "PUBLIC  2-YEAR", "For-profit", None, "Public 4-year"]
    assert one_col(spark, vals, sector_code) == ["privnonprofit4y", "pub2y", "forprofit", None, "pub4y"]


CONF = {
    "tabby": '{"active": true, "msa": true, "fips": "48001", "shp": {"id_field": "A"}, '
             '"bldg": {"py_args": "building_other.txt building_res.txt", "layout": "tab"}}',
    "commas": '{"active": false, "msa": true, "fips": "48003", "shp": {"id_field": "B", "id_pad": 13}, '
              '"bldg": {"py_args": "roll.csv", "layout": "csv"}}',
    "narrow": '{"active": true, "msa": false, "fips": "48005", "shp": {"id_field": "C"}, '
              '"bldg": {"py_args": "R.DAT", "layout": "fixed_narrow"}, "residential_rule": "abm"}',
    "printed": '{"active": true, "fips": "48007", "shp": {"id_field": "D"}, '
               '"bldg": {"py_args": "r.txt", "layout": "report"}}',
    "noroll": '{"active": true, "msa": true, "fips": "48009", "shp": {"id_field": "E", "use_code_field": "LU"}}',
}


@pytest.fixture(scope="module")
def sources(spark):
    return read_sources(spark.createDataFrame(list(CONF.items()), "county string, conf string"))


def lines_df(spark, rows):
    return spark.createDataFrame([(i, s, f, n, l) for i, (s, f, n, l) in enumerate(rows)],
                                 "line_id long, src string, file_name string, line_no long, line string")


def test_read_sources(sources):
    rows = {r.county: r for r in sources.collect()}
    assert rows["noroll"].has_roll is False and rows["noroll"].layout is None and rows["noroll"].roll_files is None
    assert rows["tabby"].roll_files == ["building_other.txt", "building_res.txt"]
    assert rows["commas"].id_pad == 13 and rows["tabby"].id_pad is None
    assert rows["printed"].msa is None and rows["narrow"].residential_rule == "abm"


def test_tab_layout_widths_and_units(spark, sources):
    f37 = ["0451230000245", "b1"] + ["z"] * 30 + [" 7 "] + ["z"] * 4
    bad_units = ["1-2-3", "A1"] + ["z"] * 30 + ["x"] + ["z"] * 4
    f36 = f37[:36]
    f31 = ["99", "a2"] + ["z"] * 29
    rows = [("tabby", "building_other.txt", 1, "\t".join(f37)),
            ("tabby", "building_other.txt", 2, "\t".join(bad_units)),
            ("tabby", "building_other.txt", 3, "\t".join(f36)),
            ("tabby", "building_res.txt", 1, "\t".join(f31))]
    got = {(r.file_name, r.line_no): r for r in rolls.read_roll_delimited(lines_df(spark, rows), sources).collect()}
    assert set(got) == {("building_other.txt", 1), ("building_other.txt", 2), ("building_res.txt", 1)}
    assert got[("building_other.txt", 1)].units == 7 and got[("building_other.txt", 1)].use_code == "B1"
    assert got[("building_other.txt", 2)].units == 1 and got[("building_other.txt", 2)].tax_id == "0000000000123"
    assert got[("building_res.txt", 1)].tax_id == "0000000000099"


def test_csv_layout_quoting(spark, sources):
    # owner names and addresses are made up for the test
    rows = [("commas", "roll.csv", 1, "QuickRefID,OwnerName,SitusAddress,StateCode"),
            ("commas", "roll.csv", 2, 'R100,"DOE, JANE","12 ""OAK"" ST", a1'),
            ("commas", "roll.csv", 3, "N/A,X,Y,B2")]
    got = {r.line_no: r for r in rolls.read_roll_csv(lines_df(spark, rows), sources).collect()}
    assert got[2].tax_id == "0000000000100" and got[2].use_code == "A1"
    assert got[3].tax_id is None and got[3].use_code == "B2"


def test_fixed_width_short_lines(spark, sources):
    line = "000100006093" + " " * 51 + "A1" + "rest"
    rows = [("narrow", "R.DAT", 1, line), ("narrow", "R.DAT", 2, "0001")]
    got = {r.line_no: r for r in rolls.read_roll_fixed_width(lines_df(spark, rows), sources).collect()}
    assert got[1].tax_id == "0000100006093" and got[1].use_code == "A1"
    assert got[2].use_code == ""


def test_report_layout_first_residential_code(spark, sources):
    # printed-report lines are made up for the test
    rows = [("printed", "r.txt", 1, "Page 1  Appraisal Roll"),
            ("printed", "r.txt", 2, "R10029   DOE   Effective Acres: 1.8   Imp HS: 7   Market: 30"),
            ("printed", "r.txt", 3, "     State Codes: D1   Map ID: 1-1"),
            ("printed", "r.txt", 4, "     State Codes: c2, A1, B2   Map ID: 1-2"),
            ("printed", "r.txt", 5, "R20000   ROE   Effective Acres: 1.0   Imp HS: 1   Market: 2"),
            ("printed", "r.txt", 6, "     State Codes: D1, E1   Map ID: 9-9"),
            ("printed", "r.txt", 7, "R30000   POE   Effective Acres: 1.0   Imp HS: 1   Market: 2"),
            ("printed", "r.txt", 8, "     State Codes: , m1   Map ID: 9-9")]
    got = sorted((r.line_no, r.tax_id, r.use_code) for r in rolls.read_roll_report(lines_df(spark, rows), sources).collect())
    assert got == [(2, "0000000010029", "A1"), (7, "0000000030000", "M1")]


def test_roll_records_apply_county_rule(spark, sources):
    line_m = "000100006093" + " " * 51 + "M2"
    line_f = "000100006094" + " " * 51 + "F1"
    rows = [("narrow", "R.DAT", 1, line_m), ("narrow", "R.DAT", 2, line_f)]
    got = rolls.roll_records(lines_df(spark, rows), sources).collect()
    assert [(r.line_no, r.use_code) for r in got] == [(1, "M2")]


@pytest.mark.parametrize("block", [2, 3, 1000])
def test_latest_before_equals_brute_force(spark, block):
    import random
    rnd = random.Random(block)
    marks = sorted(rnd.sample(range(200), 25))
    events = [p for p in range(200) if p not in marks and rnd.random() < 0.4]
    m = spark.createDataFrame([("f", p, f"m{p}") for p in marks], "k string, pos long, v string")
    e = spark.createDataFrame([("f", p) for p in events], "k string, pos long")
    got = {r.pos: r.v for r in latest_before(e, m, ["k"], "pos", "v", block).collect()}
    want = {p: (f"m{max(x for x in marks if x < p)}" if any(x < p for x in marks) else None) for p in events}
    assert got == want
