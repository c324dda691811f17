"""As-of attachment: give each event the latest marker before it.

Spark has no as-of join. A window over a whole partition key (say, one file
of a printed report) would put that key in one task, so the order axis is cut
into fixed blocks instead:

* inside a block, a window ordered by position finds the latest marker
  before each event (at most `block` lines per window group);
* across blocks, a small dense table of one row per (key, block) carries the
  last marker of all earlier blocks forward (a running `last` over
  len/block rows), and is equi-joined to the events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_before(events: DataFrame, markers: DataFrame, by: list[str], order: str,
                  value: str, block: int = 4096) -> DataFrame:
    """Events with column `value` of the latest marker at or before them.

    `markers` holds `by`, `order` and `value`; `events` holds `by` and `order`
    (plus anything else). Events with no earlier marker get NULL.
    """
    tag = "_is_event"
    m = markers.select(*by, order, F.col(value).alias("_mv")).withColumn("_blk", F.floor(F.col(order) / block))
    e_cols = [c for c in events.columns]
    e = events.withColumn("_blk", F.floor(F.col(order) / block))

    # last marker of each block, then carried forward over a dense block range
    last_in_block = m.groupBy(*by, "_blk").agg(F.max_by(F.struct(order, "_mv"), order).alias("_last"))
    span = (m.select(*by, "_blk").unionByName(e.select(*by, "_blk"))
            .groupBy(*by).agg(F.min("_blk").alias("_b0"), F.max("_blk").alias("_b1")))
    dense = span.select(*by, F.explode(F.sequence("_b0", "_b1")).alias("_blk"))
    w_blocks = Window.partitionBy(*by).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carry = (dense.join(last_in_block, [*by, "_blk"], "left")
             .select(*by, "_blk", F.last(F.col("_last._mv"), ignorenulls=True).over(w_blocks).alias("_carry")))

    # within a block: markers sort before events at the same position
    row_type = e.select(F.struct(*e_cols)).schema[0].dataType
    both = (m.select(*by, "_blk", order, "_mv", F.lit(False).alias(tag), F.lit(None).cast(row_type).alias("_row"))
            .unionByName(e.select(*by, "_blk", order, F.lit(None).cast(m.schema["_mv"].dataType).alias("_mv"),
                                  F.lit(True).alias(tag), F.struct(*e_cols).alias("_row"))))
    w_in = (Window.partitionBy(*by, "_blk").orderBy(order, tag)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    located = (both.withColumn("_in", F.last("_mv", ignorenulls=True).over(w_in))
               .where(F.col(tag)))
    return (located.join(carry, [*by, "_blk"], "left")
            .select("_row.*", F.coalesce("_in", "_carry").alias(value)))
