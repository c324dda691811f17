"""Appraisal-roll readers: one parser per file layout, all yielding
(src, file_name, line_no, tax_id, use_code, units).

Rolls arrive as physical text lines (`roll_lines`: src, file_name, line_no,
line). Each county's layout comes from its configuration (`read_sources`).
Every parser is a per-line projection except the printed report, whose
records span lines and are assembled with a blocked as-of join, so no file is
ever held by one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachlab.functions.text import digits_id, is_residential, normalize_code, strip
from reachlab.operators.asof import latest_before

# Roll ids are padded to 13 digits.
ROLL_ID_WIDTH = 13

# Tab-separated rolls: exact field count per file, and the 1-based field
# holding the number of units (None: one unit per record).
TAB_FILES = {
    "building_other.txt": {"fields": 37, "units_field": 33},
    "building_res.txt": {"fields": 31, "units_field": None},
}

# Comma-separated rolls: (id column, use-code column) pairs; a file uses the
# pair present in its header.
CSV_COLUMN_PAIRS = [
    ("PropertyNumber", "StateCode"),
    ("Parcel_ID", "Primary_Category_Code"),
    ("QuickRefID", "StateCode"),
    ("ACCOUNT_NUM", "V_LAND_SPTD_CDX"),
]
# A field with the comma before it. Quotes count only where they enclose a whole field.
CSV_FIELD = r',(?:\s*+"(?:[^"]++|"")*+"\s*+(?=,|\z)|[^,]*+)'

# Fixed-width rolls: 1-based (start, length) of the id and the use code.
FIXED_LAYOUTS = {
    "fixed_wide": {"id": (547, 50), "code": (2742, 10)},
    "fixed_narrow": {"id": (1, 12), "code": (64, 2)},
}

# Printed reports: a heading line holds all of these markers and starts with
# the account; a later code line lists use codes between the two labels.
REPORT_HEADING_MARKERS = ["Effective Acres", "Imp HS:", "Market:"]
REPORT_CODES_PATTERN = r"State Codes:(.*?)\s+Map ID:"

OUT_COLS = ["src", "file_name", "line_no", "tax_id", "use_code", "units"]


def _lines_of(roll_lines: DataFrame, sources: DataFrame, layouts: list[str]) -> DataFrame:
    cfg = sources.where(F.col("layout").isin(layouts)).select(F.col("county").alias("src"), "layout")
    return roll_lines.join(cfg, "src")


def _record(df: DataFrame, id_col, code_col, units_col=None) -> DataFrame:
    return df.select("src", "file_name", "line_no",
                     digits_id(strip(id_col), ROLL_ID_WIDTH).alias("tax_id"),
                     normalize_code(code_col).alias("use_code"),
                     (units_col if units_col is not None else F.lit(1)).cast("int").alias("units"))


def read_roll_delimited(roll_lines: DataFrame, sources: DataFrame) -> DataFrame:
    """Tab-separated rolls; lines of the wrong field count are dropped."""
    df = _lines_of(roll_lines, sources, ["tab"]).withColumn("_f", F.split("line", "\t", -1))
    width = F.lit(None).cast("int")
    units = F.lit(1)
    for name, spec in TAB_FILES.items():
        width = F.when(F.col("file_name") == name, F.lit(spec["fields"])).otherwise(width)
        if spec["units_field"]:
            u = strip(F.get("_f", spec["units_field"] - 1))
            units = F.when((F.col("file_name") == name) & u.rlike(r"^[+-]?[0-9]+$"),
                           F.coalesce(u.try_cast("int"), F.lit(1))).otherwise(units)
    df = df.where(F.size("_f") == width)
    return _record(df, F.get("_f", 0), F.get("_f", 1), units)


def _csv_fields(col) -> F.Column:
    """Fields of a CSV line: commas inside quotes do not split; a quoted
    field loses its quotes and a doubled quote becomes one."""
    quoted = r'(?s)^,\s*"(.*)"\s*\z'
    return F.transform(F.regexp_extract_all(F.concat(F.lit(","), col), F.lit(CSV_FIELD), F.lit(0)), lambda f: F.when(
        f.rlike(quoted), F.replace(F.regexp_extract(f, quoted, 1), F.lit('""'), F.lit('"'))).otherwise(F.substr(f, F.lit(2))))


def read_roll_csv(roll_lines: DataFrame, sources: DataFrame) -> DataFrame:
    """Headered comma-separated rolls; the header names the id and code columns."""
    lines = _lines_of(roll_lines, sources, ["csv"]).withColumn("_f", _csv_fields("line"))
    header = lines.where(F.col("line_no") == 1).select(
        "src", "file_name", F.transform("_f", lambda h: strip(h)).alias("_h"))
    id_pos = F.lit(0).cast("long")
    code_pos = F.lit(0).cast("long")
    for id_name, code_name in reversed(CSV_COLUMN_PAIRS):
        both = (F.array_position("_h", id_name) > 0) & (F.array_position("_h", code_name) > 0)
        id_pos = F.when(both, F.array_position("_h", id_name)).otherwise(id_pos)
        code_pos = F.when(both, F.array_position("_h", code_name)).otherwise(code_pos)
    cols = header.select("src", "file_name", id_pos.alias("_id"), code_pos.alias("_code")).where("_id > 0")
    data = lines.where(F.col("line_no") > 1).join(cols, ["src", "file_name"])
    return _record(data, F.get("_f", (F.col("_id") - 1).cast("int")),
                   F.get("_f", (F.col("_code") - 1).cast("int")))


def read_roll_fixed_width(roll_lines: DataFrame, sources: DataFrame) -> DataFrame:
    """Fixed-width rolls: id and code cut from 1-based character positions."""
    df = _lines_of(roll_lines, sources, list(FIXED_LAYOUTS))
    id_col = F.lit(None).cast("string")
    code_col = F.lit(None).cast("string")
    for name, spec in FIXED_LAYOUTS.items():
        (i0, il), (c0, cl) = spec["id"], spec["code"]
        id_col = F.when(F.col("layout") == name, F.substring("line", i0, il)).otherwise(id_col)
        code_col = F.when(F.col("layout") == name, F.substring("line", c0, cl)).otherwise(code_col)
    return _record(df, id_col, code_col)


def _report_heading():
    heading = F.lit(True)
    for marker in REPORT_HEADING_MARKERS:
        heading = heading & F.col("line").contains(marker)
    return heading


def _heading_account():
    return F.split(strip("line"), r"\s+").getItem(0)


def _report_codes(roll_lines: DataFrame, sources: DataFrame, block: int) -> DataFrame:
    """Every use code of the printed reports, with the heading that it stands below."""
    df = _lines_of(roll_lines, sources, ["report"])
    heading = _report_heading()
    headings = df.where(heading).select(
        "src", "file_name", "line_no",
        F.struct(F.col("line_no").alias("h_line"),
                 _heading_account().alias("account")).alias("head"))
    codes = (df.where(~heading & F.col("line").rlike(REPORT_CODES_PATTERN))
             .select("src", "file_name", "line_no",
                     F.split(F.regexp_extract("line", REPORT_CODES_PATTERN, 1), ",").alias("_parts")))
    attached = latest_before(codes, headings, ["src", "file_name"], "line_no", "head", block)
    return (attached.where(F.col("head").isNotNull())
            .select("src", "file_name", "line_no", "head", F.posexplode("_parts").alias("_pos", "_code"))
            .withColumn("_code", normalize_code("_code")).where(F.length("_code") > 0))


def read_roll_report(roll_lines: DataFrame, sources: DataFrame, block: int = 4096) -> DataFrame:
    """Printed reports: a heading gives the account; the first residential code
    on the code lines after it (before the next heading) gives the use code.

    line_no is the heading's; headings with no residential code give nothing.
    """
    candidates = _report_codes(roll_lines, sources, block).where(is_residential("_code", "default"))
    first = (candidates.groupBy("src", "file_name", F.col("head.h_line").alias("line_no"))
             .agg(F.min_by(F.struct(F.col("head.account").alias("account"), F.col("_code").alias("code")),
                           F.struct("line_no", "_pos")).alias("r")))
    return _record(first, F.col("r.account"), F.col("r.code"))


def read_all_layouts(roll_lines: DataFrame, sources: DataFrame) -> DataFrame:
    """Records of every county with a roll, whatever its layout (no filter)."""
    return (read_roll_delimited(roll_lines, sources)
            .unionByName(read_roll_csv(roll_lines, sources))
            .unionByName(read_roll_fixed_width(roll_lines, sources))
            .unionByName(read_roll_report(roll_lines, sources)))


def roll_accounts(roll_lines: DataFrame, sources: DataFrame) -> DataFrame:
    """Distinct accounts (src, tax_id) of every roll, whatever their use; in printed reports those of all headings."""
    headings = _lines_of(roll_lines, sources, ["report"]).where(_report_heading())
    records = (read_roll_delimited(roll_lines, sources)
               .unionByName(read_roll_csv(roll_lines, sources))
               .unionByName(read_roll_fixed_width(roll_lines, sources))
               .unionByName(_record(headings, _heading_account(), F.lit(""))))
    return records.where(F.col("tax_id").isNotNull()).select("src", "tax_id").distinct()


def roll_codes(roll_lines: DataFrame, sources: DataFrame, block: int = 4096) -> DataFrame:
    """(src, tax_id, use_code) of every record of every roll, whatever the use; in printed reports every code below a heading."""
    printed = _record(_report_codes(roll_lines, sources, block), F.col("head.account"), F.col("_code"))
    return (read_roll_delimited(roll_lines, sources).unionByName(read_roll_csv(roll_lines, sources))
            .unionByName(read_roll_fixed_width(roll_lines, sources)).unionByName(printed)
            .where(F.col("tax_id").isNotNull()).select("src", "tax_id", "use_code"))


def roll_records(roll_lines: DataFrame, sources: DataFrame) -> DataFrame:
    """Residential records of every county's roll, under the county's rule."""
    rules = sources.select(F.col("county").alias("src"),
                           F.coalesce("residential_rule", F.lit("default")).alias("_rule"))
    recs = read_all_layouts(roll_lines, sources).join(rules, "src")
    return recs.where(is_residential("use_code", F.col("_rule"))).select(*OUT_COLS)
