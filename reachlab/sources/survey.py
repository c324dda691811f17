"""Census survey loading: clean text cells, key by tract, attach to tract shapes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachlab.functions.text import survey_value

# Measures of the survey table, as named in the output.
COUNT_MEASURES = (
    [f"demog_pop_18_to_64_{g}" for g in ("latinx", "white", "black", "all")]
    + ["poverty_pop_all"]
    + [f"povertylevel_{b}percent" for b in ("50", "125", "150", "185", "200", "300", "400", "500", "over500")]
    + ["attainm_pop_25_to_over_all"]
    + [f"attainm_bach_to_higher_{g}" for g in ("latinx", "white", "black", "all")]
)
OTHER_MEASURES = ["median_household_income", "pct_below_poverty", "pct_no_vehicle", "median_age"]
MEASURES = COUNT_MEASURES + OTHER_MEASURES


class DuplicateTractError(RuntimeError):
    """Raised when two survey rows share a tract id."""


def survey_tract_id(col="geo_id"):
    """The text after the last 'US' in geo_id."""
    return F.substring_index(F.col(col) if isinstance(col, str) else col, "US", -1)


def duplicate_keys(tract_survey: DataFrame) -> DataFrame:
    """Tract ids held by two or more survey rows, with their count."""
    return (tract_survey.groupBy(survey_tract_id().alias("tract")).agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") > 1))


def clean_survey(tract_survey: DataFrame) -> DataFrame:
    """Survey rows keyed by tract, every measure parsed to a double.

    Columns named percent_* are renamed pct_*; both kinds are scaled from
    percent to a fraction.
    """
    out = [survey_tract_id().alias("tract")]
    for c in tract_survey.columns:
        if c in ("geo_id", "tract"):
            continue
        name = "pct_" + c[len("percent_"):] if c.startswith("percent_") else c
        out.append(survey_value(c, percent=name.startswith("pct_")).alias(name))
    return tract_survey.select(*out)


def attach_tract_stats(tract_shapes: DataFrame, survey: DataFrame) -> DataFrame:
    """One row per tract shape with its survey measures (NULL when none)."""
    tracts = tract_shapes.select(F.col("geoid").alias("tract"),
                                 F.concat("statefp", "countyfp").alias("county_fips"))
    cols = [c for c in MEASURES if c in survey.columns]
    return tracts.join(survey.select("tract", *cols), "tract", "left").select("tract", "county_fips", *cols)


def check_tract_ids(tract_survey: DataFrame) -> None:
    """Raise DuplicateTractError if any tract id repeats (one small aggregate action)."""
    n, first = duplicate_keys(tract_survey).agg(F.count(F.lit(1)), F.min("tract")).first()
    if n:
        raise DuplicateTractError(f"{n} survey tract ids are repeated, the first is {first}")


def load_tract_stats(tract_survey: DataFrame, tract_shapes: DataFrame, check: bool = True) -> DataFrame:
    """Cleaned survey measures attached to tract shapes.

    With `check`, first verifies that no tract id repeats.
    """
    if check:
        check_tract_ids(tract_survey)
    return attach_tract_stats(tract_shapes, clean_survey(tract_survey))


# Reference SQL (DuckDB) for repeated survey tract ids.
REPEATED_TRACT_IDS_SQL = """
SELECT tract, count(*) AS n
FROM (SELECT CASE WHEN strpos(geo_id, 'US') > 0 THEN regexp_extract(geo_id, '^.*US(.*)$', 1)
                  ELSE geo_id END AS tract
      FROM tract_survey)
GROUP BY tract
HAVING count(*) > 1
"""
