"""Incremental loading of catchment files as they arrive.

A file stream over `<root>/<provider>/*.geojson` parses each new file,
keeps the selected provider and times, and upserts by (unitid_ipeds, opeid8,
mode, minutes) into a versioned table: a new key is inserted, a known key is
replaced by the newer file (later modification time, then path). Unreadable
or misnamed files are set aside in a `rejected` folder per micro-batch. The
stream's checkpoint records which files were processed, so a restart
resumes without loss or repeats.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reachlab.functions.geometry import SHAPE_TYPE
from reachlab.sources.catchments import parse_catchment_files, select_catchments
from reachlab.streaming.tables import batch_name, read_latest, upsert_version

KEY = ["unitid_ipeds", "opeid8", "mode", "minutes"]
TABLE_SCHEMA = (f"unitid_ipeds bigint, opeid8 bigint, provider string, mode string, minutes int, "
                f"coords {SHAPE_TYPE}")


def run_catchment_stream(spark: SparkSession, landing_root: str, facilities: DataFrame, table_dir: str,
                         checkpoint_dir: str, providers: dict[str, str] | None = None,
                         minutes: list[int] | None = None, max_files_per_trigger: int | None = None) -> None:
    """Load every catchment file now under landing_root, then stop."""
    reader = (spark.readStream.format("text").option("wholetext", True)
              .option("pathGlobFilter", "*.geojson").option("recursiveFileLookup", True))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = reader.load(landing_root.rstrip("/")).select(
        F.regexp_extract("_metadata.file_path", r"([^/]+/[^/]+)$", 1).alias("path"),
        F.col("value").alias("body"),
        F.col("_metadata.file_modification_time").alias("mtime"))
    campuses = facilities.select("unitid_ipeds", "opeid8").distinct()

    def upsert(batch: DataFrame, epoch: int) -> None:
        good, rejected = parse_catchment_files(batch.select("path", "body"))
        name = batch_name(spark, checkpoint_dir, epoch)
        rejected.write.mode("overwrite").parquet(f"{table_dir}_rejected/batch={name}")
        mtimes = batch.select("path", "mtime")
        chosen = (select_catchments(good, providers, minutes).join(campuses, ["unitid_ipeds", "opeid8"], "left_semi")
                  .join(mtimes, "path"))
        newest = Window.partitionBy(*KEY).orderBy(F.desc("mtime"), F.desc("path"))
        latest = (chosen.withColumn("_rn", F.row_number().over(newest)).where("_rn = 1")
                  .select("unitid_ipeds", "opeid8", "provider", "mode", "minutes", "coords"))
        upsert_version(latest, name, table_dir, KEY, TABLE_SCHEMA)

    q = (files.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint_dir)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def read_catchment_table(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_latest(spark, table_dir, KEY, TABLE_SCHEMA)
