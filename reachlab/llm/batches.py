"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def packed(df: DataFrame, carry: Sequence[str], *inputs: str | Column) -> DataFrame:
    """The columns to `carry` in one struct, `row`, where no name can clash, and beside it the inputs of a step."""
    return df.select(F.struct(*carry).alias("row"), *inputs)


def add_columns(df: DataFrame, make: Callable[[], Callable[..., Sequence]], ddl: str) -> DataFrame:
    """Replace all columns but `row` by those that a Python function computes.

    `make` is called once for each partition and returns the function, which
    gets a list of values for each input column and returns a list of values
    for each column of `ddl`.
    """
    out = StructType.fromDDL(ddl)
    types = list(to_arrow_schema(out).types)
    names = ["row", *out.fieldNames()]
    inputs = [c for c in df.columns if c != "row"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = make()
        for batch in batches:
            made = function(*(batch[c].to_pylist() for c in inputs))
            yield pa.RecordBatch.from_arrays([batch["row"], *(pa.array(c, t) for c, t in zip(made, types))], names=names)

    return df.mapInArrow(run, StructType([df.schema["row"], *out.fields]))


def held_out(id_col: str, folds: int) -> Column:
    """True for rows whose crc32 of the id as text is a multiple of `folds`; ids that are null count as empty text."""
    return F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit(""))) % folds == 0


def utf8(text: str | None) -> bytes:
    """The bytes of a text, null as empty."""
    return b"" if text is None else text.encode("utf-8", "surrogatepass")


def sorted_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Cut a partition that is sorted by `keys` into one table per key.

    Holds one group and one Arrow batch at a time, so groups must have a bounded size.
    """
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        if rest is not None:
            table = pa.concat_tables([rest, table])
        if table.num_rows == 0:
            continue
        change = np.zeros(table.num_rows - 1, dtype=bool)
        for k in keys:
            v = table[k].to_numpy()
            change |= v[1:] != v[:-1]
        cuts = [0, *(np.flatnonzero(change) + 1).tolist()]
        for a, b in zip(cuts, cuts[1:]):
            yield table.slice(a, b - a)
        rest = table.slice(cuts[-1]).combine_chunks()
    if rest is not None and rest.num_rows:
        yield rest


def roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of `n` nodes the smallest node it reaches by the links a[i] - b[i]."""
    label = np.arange(n)
    while len(a):
        low = np.minimum(label[a], label[b])
        np.minimum.at(label, label[a], low)
        np.minimum.at(label, label[b], low)
        while (label[label] != label).any():
            label = label[label]
        open_ = label[a] != label[b]
        a, b = a[open_], b[open_]
    return label
