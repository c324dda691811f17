"""Running totals over a whole table, without one task that sees all rows.

Rows are dealt out by ranges of the order, each task adds up its own range, and
the total of the ranges before it, one row for each task, is added afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reachlab.session import stored


def _add_totals(values: list[str], names: list[str]):
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, so_far = TaskContext.get().partitionId(), dict.fromkeys(values, 0)
        for batch in batches:
            made = []
            for v in values:
                total = so_far[v] + np.cumsum(batch[v].to_numpy(), dtype=np.int64)
                made.append(pa.array(total - batch[v].to_numpy()))
                so_far[v] = int(total[-1]) if len(total) else so_far[v]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.full(batch.num_rows, part)), *made], names=names)
    return add


def running_totals(df: DataFrame, order: list[str | Column], values: list[str]) -> DataFrame:
    """Add `<value>_before` for each of `values` (long, not null): its sum over all earlier rows in `order`.

    The table is stored in the shared working folder and read back, so the
    totals stay the same however often they are read. Rows that are equal in
    `order` come in any order. A stored or cheap `df` is best: it is read twice.
    """
    schema = StructType([*df.schema]).add("_range", "long")
    for v in values:
        schema = schema.add(f"{v}_before", "long")
    ranges = stored(df.repartitionByRange(*order).sortWithinPartitions(*order)
                    .mapInArrow(_add_totals(values, schema.fieldNames()), schema), "running_totals")
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (ranges.groupBy("_range").agg(*[F.sum(v).alias(v) for v in values])
               .select("_range", *[F.coalesce(F.sum(v).over(earlier), F.lit(0)).alias(f"_{v}") for v in values]))
    return (ranges.join(F.broadcast(offsets), "_range")
            .select(*df.columns, *[(F.col(f"{v}_before") + F.col(f"_{v}")).alias(f"{v}_before") for v in values]))
