"""A small Parquet table of versions for streaming upserts.

A micro-batch adds a version that holds its own rows only; readers take the newest
row of each key. Every SNAPSHOT_EVERY versions one holds the whole table instead, so
readers never open more than that many, and the cost of rewriting is spread over the
batches between. A version names the stream and the epoch it came from: a batch that
is repeated after a failure replaces its own version, and a stream that starts anew
on an existing table goes on after the newest one. Older versions are kept.
"""

from __future__ import annotations

import json
import re
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SNAPSHOT_EVERY = 50
_FOLDER = re.compile(r"v=(\d+)-(rows|whole)-(.+)")


class Version(NamedTuple):
    number: int
    kind: str
    batch: str
    folder: str


def batch_name(spark: SparkSession, checkpoint_dir: str, epoch: int) -> str:
    """The same name whenever a stream repeats a micro-batch: the id in its checkpoint, and the epoch."""
    [row] = spark.read.text(f"{checkpoint_dir.rstrip('/')}/metadata").collect()
    return f"{json.loads(row.value)['id']}-{epoch}"


def _versions(spark: SparkSession, table_dir: str) -> list[Version]:
    """Completely written versions in order."""
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(table_dir)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return []
    found = []
    for status in fs.listStatus(p):
        name = _FOLDER.fullmatch(status.getPath().getName())
        if name and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            found.append(Version(int(name[1]), name[2], name[3], f"{table_dir}/{name[0]}"))
    return sorted(found)


def read_latest(spark: SparkSession, table_dir: str, key: list[str], schema: str, before: int | None = None) -> DataFrame:
    """The newest row of each key (in versions older than `before` when given), or an empty table."""
    versions = [v for v in _versions(spark, table_dir) if before is None or v.number < before]
    first = max((k for k, v in enumerate(versions) if v.kind == "whole"), default=0)
    if not versions:
        return spark.createDataFrame([], schema)
    number = F.regexp_extract("_metadata.file_path", r"v(?:=|%3D)(\d+)-", 1).cast("long")
    rows = spark.read.schema(schema).parquet(*[v.folder for v in versions[first:]]).select("*", number.alias("_version"))
    newest = rows.groupBy(*key).agg(F.max("_version").alias("_version"))
    return rows.join(newest, [*key, "_version"]).select(*rows.drop("_version").columns)


def upsert_version(rows: DataFrame, batch: str, table_dir: str, key: list[str], schema: str) -> None:
    """Add a version in which `rows`, one for each key, replace those of equal key."""
    spark = rows.sparkSession
    versions = _versions(spark, table_dir)
    number = next((v.number for v in versions if v.batch == batch), versions[-1].number + 1 if versions else 0)
    kind = "whole" if number % SNAPSHOT_EVERY == SNAPSHOT_EVERY - 1 else "rows"
    if kind == "whole":
        base = read_latest(spark, table_dir, key, schema, before=number)
        rows = base.join(rows.select(*key), key, "left_anti").select(*base.columns).unionByName(rows.select(*base.columns))
    rows.write.mode("overwrite").parquet(f"{table_dir}/v={number:08d}-{kind}-{batch}")
