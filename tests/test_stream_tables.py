"""Versions of a streamed table, with rows made up for the test."""

from reachlab.session import run_dir
from reachlab.streaming import tables


def test_newest_rows_win_and_repeated_batches_change_nothing(spark, monkeypatch):
    monkeypatch.setattr(tables, "SNAPSHOT_EVERY", 3)
    folder, schema, now = run_dir(spark, "versions"), "k long, v string", {}
    assert tables.read_latest(spark, folder, ["k"], schema).count() == 0
    for n in range(8):
        stream = "first" if n < 5 else "later"  # a new checkpoint on the same table
        rows = [(n % 4, f"{n}"), (10 + n, "x")]
        now |= dict(rows)
        for _ in range(2 if n in (2, 4, 7) else 1):
            tables.upsert_version(spark.createDataFrame(rows, schema), f"{stream}-{n % 5}", folder, ["k"], schema)
        assert dict(map(tuple, tables.read_latest(spark, folder, ["k"], schema).collect())) == now
    assert len(tables._versions(spark, folder)) == 8
