"""Campus directory loading."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachlab.functions.text import sector_code

#: Columns of the campus directory and their types.
CAMPUS_COLUMNS = {
    "unitid_ipeds": "bigint", "opeid8": "bigint", "Name": "string", "sector": "string", "campus_type": "string",
    "Address": "string", "City": "string", "zip": "string",
    "Latitude": "double", "Longitude": "double", "AccuracyScore": "double",
}


def load_facilities(campuses: DataFrame) -> DataFrame:
    """Typed facility rows: normalized sector code, campus type, point and zip5.

    One row per input row (copies included). lon/lat are both NULL when
    either is missing.
    """
    has_point = F.col("Longitude").isNotNull() & F.col("Latitude").isNotNull()
    return campuses.select(
        F.col("unitid_ipeds").cast("bigint").alias("unitid_ipeds"),
        F.col("opeid8").cast("bigint").alias("opeid8"),
        F.col("Name").alias("name"),
        sector_code("sector").alias("sector_code"),
        F.lower("campus_type").alias("campus_type"),
        F.when(has_point, F.col("Longitude")).alias("lon"),
        F.when(has_point, F.col("Latitude")).alias("lat"),
        F.substring("zip", 1, 5).alias("zip5"))


# Reference SQL (DuckDB, raw tables as views) for the typed facility table.
FACILITIES_SQL = """
SELECT unitid_ipeds, opeid8, Name AS name,
       replace(replace(replace(replace(replace(replace(replace(lower(sector), 'private', 'priv'), 'public', 'pub'), '2-year', '2y'), '4-year', '4y'), 'not-for-profit', 'nonprofit'), 'for-profit', 'forprofit'), ' ', '') AS sector_code,
       lower(campus_type) AS campus_type,
       CASE WHEN Longitude IS NOT NULL AND Latitude IS NOT NULL THEN Longitude END AS lon,
       CASE WHEN Longitude IS NOT NULL AND Latitude IS NOT NULL THEN Latitude END AS lat,
       substr(zip, 1, 5) AS zip5
FROM campuses
"""
