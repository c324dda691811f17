"""County configuration: one JSON object per county row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CONF_SCHEMA = (
    "active boolean, msa boolean, fips string, "
    "shp struct<url:string, zip:array<string>, shp:string, id_field:string, id_pad:int, use_code_field:string>, "
    "bldg struct<url:string, zip:array<string>, py_args:string, layout:string>, "
    "residential_rule string"
)

DEFAULT_ID_WIDTH = 20


def read_sources(county_sources: DataFrame) -> DataFrame:
    """One typed row per county, active or not; absent keys give NULL.

    Columns: county, active, msa, fips, id_field, id_pad, use_code_field,
    layout, roll_files, residential_rule, has_roll.
    """
    c = F.from_json("conf", CONF_SCHEMA)
    return (county_sources.select("county", c.alias("c"))
            .select("county",
                    F.col("c.active").alias("active"),
                    F.col("c.msa").alias("msa"),
                    F.col("c.fips").alias("fips"),
                    F.col("c.shp.id_field").alias("id_field"),
                    F.col("c.shp.id_pad").alias("id_pad"),
                    F.col("c.shp.use_code_field").alias("use_code_field"),
                    F.col("c.bldg.layout").alias("layout"),
                    F.when(F.col("c.bldg").isNotNull(),
                           F.split(F.trim(F.col("c.bldg.py_args")), " +")).alias("roll_files"),
                    F.col("c.residential_rule").alias("residential_rule"),
                    F.col("c.bldg").isNotNull().alias("has_roll")))


# Reference SQL (DuckDB) for the typed county configuration.
COUNTY_SOURCES_SQL = """
SELECT county,
       CAST(json_extract_string(conf, '$.active') AS BOOLEAN) AS active,
       CAST(json_extract_string(conf, '$.msa') AS BOOLEAN) AS msa,
       json_extract_string(conf, '$.fips') AS fips,
       json_extract_string(conf, '$.shp.id_field') AS id_field,
       TRY_CAST(json_extract_string(conf, '$.shp.id_pad') AS INTEGER) AS id_pad,
       json_extract_string(conf, '$.shp.use_code_field') AS use_code_field,
       json_extract_string(conf, '$.bldg.layout') AS layout,
       CASE WHEN json_extract(conf, '$.bldg') IS NOT NULL
            THEN regexp_split_to_array(trim(json_extract_string(conf, '$.bldg.py_args')), ' +') END AS roll_files,
       json_extract_string(conf, '$.residential_rule') AS residential_rule,
       json_extract(conf, '$.bldg') IS NOT NULL AS has_roll
FROM county_sources
"""
