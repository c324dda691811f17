"""Continuous ingestion of routing responses into a catchments table.

Responses arrive as Parquet files in a landing folder. A streaming
aggregation keeps, per (provider, unitid_ipeds, opeid8, mode, minutes), the
usable response with the earliest request time (ties: lowest response id) in
the state store; each micro-batch emits the keys whose best row changed
(update mode) and upserts them into a versioned table. A late row that was
requested earlier wins over the row taken before. Progress and state live
in the checkpoint folder, so a restart resumes without loss or repeats.
State holds one row per key (campus x provider x mode x time), so it is
bounded by the catchment count, not by the number of responses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachlab.functions.geometry import SHAPE_TYPE
from reachlab.sources.catchments import RESPONSE_KEY, usable_responses
from reachlab.streaming.tables import batch_name, read_latest, upsert_version

RESPONSE_SCHEMA = ("response_id bigint, provider string, unitid_ipeds bigint, opeid8 bigint, mode string, "
                   "minutes int, requested_at timestamp, status int, body string")
CATCHMENT_TABLE_SCHEMA = (f"provider string, unitid_ipeds bigint, opeid8 bigint, mode string, minutes int, "
                          f"response_id bigint, coords {SHAPE_TYPE}")


def best_response_stream(responses: DataFrame) -> DataFrame:
    """Streaming (or batch) plan: earliest usable response per key."""
    return (usable_responses(responses).groupBy(*RESPONSE_KEY)
            .agg(F.min_by(F.struct("response_id", "coords"), F.struct("requested_at", "response_id")).alias("r"))
            .select(*RESPONSE_KEY, "r.response_id", "r.coords"))


def run_routing_stream(spark: SparkSession, landing_dir: str, table_dir: str, checkpoint_dir: str,
                       max_files_per_trigger: int | None = None) -> None:
    """Process every response file now in the landing folder, then stop."""
    reader = spark.readStream.schema(RESPONSE_SCHEMA).option("recursiveFileLookup", True)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    best = best_response_stream(reader.parquet(landing_dir))

    def upsert(batch: DataFrame, epoch: int) -> None:
        upsert_version(batch.select(*RESPONSE_KEY, "response_id", "coords"), batch_name(spark, checkpoint_dir, epoch), table_dir,
                       RESPONSE_KEY, CATCHMENT_TABLE_SCHEMA)

    q = (best.writeStream.outputMode("update").foreachBatch(upsert)
         .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())
    q.awaitTermination()


def read_catchment_table(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_latest(spark, table_dir, RESPONSE_KEY, CATCHMENT_TABLE_SCHEMA)
