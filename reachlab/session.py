"""Session settings and the shared working folder.

Every job in this package is a lazy DataFrame plan; the settings below are the
ones those plans rely on: adaptive execution (runtime broadcast decisions,
partition coalescing and skew-join splitting), UTC timestamps, and a shared
folder for stage tables and lineage cuts.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job assumes. Shuffle partitions are sized by the caller
# (cores for local runs, data size / ~128 MB on a cluster).
ENGINE_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "reachlab", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions)))
    for k, v in {**ENGINE_CONF, **(extra or {})}.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    apply_engine_conf(spark)
    return spark


def apply_engine_conf(spark: SparkSession) -> None:
    """Apply the runtime SQL settings to an existing session."""
    for k, v in ENGINE_CONF.items():
        spark.conf.set(k, v)


def work_dir(spark: SparkSession) -> str:
    """The shared folder for stage tables: the cluster's checkpoint folder.

    On a cluster `spark.checkpoint.dir` must name a shared file system
    (HDFS, S3, ...). Only a local-mode session without one gets a fresh
    folder of its own, registered as its checkpoint folder.
    """
    sc = spark.sparkContext
    d = sc.getCheckpointDir()
    if not d:
        d = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
        if not d:
            if not sc.master.startswith("local"):
                raise RuntimeError("set spark.checkpoint.dir to a shared folder")
            d = tempfile.mkdtemp(prefix="reachlab-")
        sc.setCheckpointDir(d)
        d = sc.getCheckpointDir() or d
    return d.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run of a job under the shared folder."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write `df` to a new folder in the shared folder and read it back.

    Cuts the lineage and survives the loss of any executor.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
