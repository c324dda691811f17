"""Running totals against a plain loop."""

from itertools import accumulate

from pyspark.sql import functions as F

from reachlab.operators.running import running_totals


def test_totals_before_each_row(spark):
    rows = spark.range(1000).select((F.col("id") * 7919 % 1000).alias("k"), (F.col("id") % 13).alias("v"), F.lit(1).cast("long").alias("one"))
    got = running_totals(rows.repartition(6), ["k"], ["v", "one"]).orderBy("k").collect()
    assert [r.one_before for r in got] == list(range(1000))
    assert [r.v_before for r in got] == [0, *accumulate(r.v for r in got)][:-1]
    assert running_totals(rows.limit(0), ["k"], ["v"]).count() == 0
