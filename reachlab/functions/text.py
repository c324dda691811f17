"""Column expressions for ids, codes and survey values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reachlab.functions.geometry import _c

# Residential use-code rules. Codes are compared trimmed and upper-cased.
# default: prefix A (single family) or B (multifamily), or mobile homes F1M, M1, M3.
# abm: prefix A, B or M. no_roll: prefix A or B (counties coding their own parcels).
RESIDENTIAL_RULES = {
    "default": {"prefixes": ["A", "B"], "exact": ["F1M", "M1", "M3"]},
    "abm": {"prefixes": ["A", "B", "M"], "exact": []},
    "no_roll": {"prefixes": ["A", "B"], "exact": []},
}

# Sector-name rewrites, applied in this order to the lower-cased sector
# ('not-for-profit' must be rewritten before 'for-profit'); spaces are then removed.
SECTOR_REPLACEMENTS = [
    ("private", "priv"),
    ("public", "pub"),
    ("2-year", "2y"),
    ("4-year", "4y"),
    ("not-for-profit", "nonprofit"),
    ("for-profit", "forprofit"),
]

# Sector codes grouped as four-year campuses in the reports.
FOUR_YEAR_SECTORS = ["pub4y", "privnonprofit4y"]


# Characters treated as white space at the ends of fields: ASCII controls
# \t \n \v \f \r, the separators \x1c-\x1f, space, NEL, no-break space and
# the Unicode space separators.
WHITESPACE = ("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
              + "".join(chr(c) for c in range(0x2000, 0x200B))
              + "\u2028\u2029\u202f\u205f\u3000")


def strip(col) -> Column:
    """Trim white space at both ends (the characters of WHITESPACE)."""
    return F.btrim(_c(col), F.lit(WHITESPACE))


def normalize_code(col) -> Column:
    """Use code as compared: trimmed and upper-cased."""
    return F.upper(strip(col))


def digits_id(col, width, truncate: bool = False) -> Column:
    """Digits of an account id, left-padded with zeros to `width`.

    Longer ids are kept whole unless `truncate`, which cuts them to their first
    `width` characters. An id with no digit is NULL, so it matches nothing.
    """
    digits = F.regexp_replace(_c(col), r"[^0-9]", "")
    w = width if isinstance(width, Column) else F.lit(width)
    padded = F.when(F.length(digits) < w, F.lpad(digits, w, "0"))
    if truncate:
        padded = padded.otherwise(F.substring(digits, F.lit(1), w))
    else:
        padded = padded.otherwise(digits)
    return F.when(F.length(digits) > 0, padded)


def is_residential(code, rule: str | Column = "default") -> Column:
    """Whether a (normalized) code passes a residential rule; empty or NULL is false."""
    c = _c(code)

    def test(name):
        spec = RESIDENTIAL_RULES[name]
        cond = F.lit(False)
        for p in spec["prefixes"]:
            cond = cond | c.startswith(p)
        if spec["exact"]:
            cond = cond | c.isin(spec["exact"])
        return F.coalesce(cond & (F.length(c) > 0), F.lit(False))

    if isinstance(rule, str):
        return test(rule)
    out = test("default")
    for name in RESIDENTIAL_RULES:
        if name != "default":
            out = F.when(rule == name, test(name)).otherwise(out)
    return out


def sector_code(col) -> Column:
    """Normalized sector code, e.g. 'Private not-for-profit 4-year' -> 'privnonprofit4y'."""
    out = F.lower(_c(col))
    for old, new in SECTOR_REPLACEMENTS:
        out = F.replace(out, F.lit(old), F.lit(new))
    return F.regexp_replace(out, " ", "")


def survey_value(col, percent: bool = False) -> Column:
    """Parse one survey cell written as text.

    '250,000+' -> 250000, '2,500-' -> 2500, '-', empty or NULL -> NULL,
    '$54,321' -> 54321; percent columns drop '%' and are divided by 100.
    """
    v = strip(col)
    plain = F.when(v.contains("$"), F.regexp_replace(v, r"[$,]", "")).otherwise(v)
    num = (F.when(v == "250,000+", F.lit(250000.0))
           .when(v == "2,500-", F.lit(2500.0))
           .when((v == "-") | (v == "") | v.isNull(), F.lit(None).cast("double"))
           .otherwise(plain.try_cast("double")))
    if percent:
        num = F.when(v.isin("250,000+", "2,500-"), num).otherwise(
            F.regexp_replace(plain, "%", "").try_cast("double") / 100.0)
    return num
