"""Cleaning of a text corpus for language-model training.

Drops toxic documents, deletes lines that earlier documents held already, keeps
one document of each near-duplicate group, drops documents that hold benchmark
passages, and encodes the rest as ids of vocabulary pieces. Each stage is
written to the shared folder before the next one reads it, so a lost executor
costs no more than its own tasks.

    from corpus_pipeline import run
    run(spark, "/path/to/tables").write.parquet("/path/to/encoded")

The folder holds `documents`, `labels` (toxic or not, for some documents) and
`benchmark` as Parquet; TOKENIZER_DIR names the folder of vocabularies.

Documents with null or empty texts pass all stages but the third, which takes them as
copies of each other and keeps the one with the smallest id. Rows without an id are
kept; of repeated rows one stays if another row of their group has a smaller id, and
all stay or go together otherwise. Other columns are handed on, except that the last
stage puts `ids` in the place of `text`. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reachlab.llm import decontamination, line_dedup, pieces, simhash, toxicity
from reachlab.session import stored
from reachlab.sources.tables import read_table

#: Name and function of (spark, documents, folder of the tables) for each stage, in order.
STAGES = [
    ("toxicity", toxicity.drop_toxic),
    ("line_dedup", line_dedup.without_repeated_lines),
    ("near_dedup", simhash.keep_one_of_each),
    ("decontamination", decontamination.drop_contaminated),
    ("encoding", pieces.encode_kept),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents; returns what the last one does: their other columns and the ids of the text."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base_dir), name)
    return docs
