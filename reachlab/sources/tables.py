"""Access to the raw input tables, stored as Parquet files named after the table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = ("county_sources", "parcel_shapes", "roll_lines", "tract_shapes", "tract_survey",
              "campuses", "catchment_files", "routing_responses")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read `<base_dir>/<name>.parquet`."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")
