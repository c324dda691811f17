"""Mixing the documents of several sources to target weights.

The mix is a schedule of slots, each of which takes one block of words of one
source. Which source a slot belongs to follows from its van der Corput point: the
slot's number with its bits reversed, looked up in the cumulated numbers of slots
that the sources need. So every stretch of the schedule holds the sources in
nearly their final proportions, and the whole schedule holds each exactly as often
as it needs. The documents of a source are laid end to end in random order and cut
into blocks of equal length; its slots, ranked by number, take these in turn and
start again after the last.

Sources in order of their code points, null last, weigh 5, 2, 1 and so on again.
Together they give `share` times the words that there are, but none more than
`most` times its own words: the excess goes to the others by weight. A document is
therefore never taken more than `most` times, rounded up.

The random order comes from a hash of id and text, so reruns agree. Null and empty
texts have no words and are in no slot; repeated rows are documents of their own;
an empty table gives an empty mix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachlab.operators.running import running_totals
from reachlab.session import stored
from reachlab.sources.tables import read_table

WEIGHTS = (5, 2, 1)
SHARE, MOST = 1.5, 2
BLOCK_WORDS = 4096
WORD = r"[^\x20\x09-\x0D]+"
#: Slots that one task lists at a time.
SLOTS_AT_ONCE = 8192


def _level(sources: DataFrame, share: float) -> float:
    """Words for each unit of weight, so that the sources reach their share without passing what they can give.

    Only sums over all sources come to the driver.
    """
    level = 0.0
    while True:
        spent = F.col("limit") <= level * F.col("weight")
        words, given, free = sources.agg(F.sum("source_size"), F.sum(F.when(spent, F.col("limit"))), F.sum(F.when(~spent, F.col("weight")))).first()
        if not free:
            return level
        raised = (share * words - (given or 0)) / free
        if raised <= level:
            return level
        level = raised


def _sources(line: DataFrame, weights: tuple[int, ...], share: float, most: int, block: int) -> DataFrame:
    """One row per source: where it starts in the line of all words, its size and target, and the slots that it needs."""
    found = (line.groupBy("source").agg(F.sum("size").alias("source_size"), F.min("size_before").alias("source_start"),
                                        F.min("one_before").alias("source_no")).withColumn("one", F.lit(1).cast("long")))
    ranked = running_totals(found, [F.asc_nulls_last("source")], ["one"])
    weight = F.get(F.array(*map(F.lit, weights)), (F.col("one_before") % len(weights)).cast("int"))
    weighed = stored(ranked.select("source", "source_size", "source_start", "source_no", weight.alias("weight"),
                                   (most * F.col("source_size")).alias("limit")), "sources")
    target = F.least(F.col("limit").cast("double"), _level(weighed, share) * F.col("weight"))
    words, size = F.round("target").cast("long"), F.greatest("source_size", F.lit(1))
    needed = (weighed.withColumn("target", target)
              .withColumn("rounds", F.floor(words / size)).withColumn("rest", words - F.col("rounds") * size)
              .withColumn("blocks", F.ceil(F.col("source_size") / block))
              .withColumn("slots", F.col("rounds") * F.col("blocks") + F.ceil(F.col("rest") / block)))
    return running_totals(needed, ["source_no"], ["slots"])


def _schedule(sources: DataFrame, block: int) -> DataFrame:
    """slot, source_no, block and `till`, the word of the source at which the slot ends."""
    bits = max(1, int(sources.agg(F.sum("slots")).first()[0] or 1).bit_length())
    turned = F.conv(F.reverse(F.lpad(F.bin(F.col("slots_before") + F.col("k")), bits, "0")), 2, 10).cast("long")
    chunks = (sources.where("slots > 0")
              .select("*", F.explode(F.sequence(F.lit(0), F.floor((F.col("slots") - 1) / SLOTS_AT_ONCE))).alias("chunk")).repartition("source_no", "chunk"))
    last = F.least((F.col("chunk") + 1) * SLOTS_AT_ONCE, "slots") - 1
    slots = chunks.select("*", F.explode(F.sequence(F.col("chunk") * SLOTS_AT_ONCE, last)).alias("k"))
    slots = slots.select(turned.alias("slot"), "source_no", "source_size", "rounds", "rest", "blocks", "slots_before", F.lit(1).cast("long").alias("one"))
    rank = F.col("one_before") - F.col("slots_before")
    ranked = running_totals(slots, ["source_no", "slot"], ["one"]).withColumn("block", rank % F.col("blocks"))
    end = F.when(F.floor(rank / F.col("blocks")) == F.col("rounds"), F.col("rest")).otherwise(F.col("source_size"))
    return ranked.select("slot", "source_no", "block", F.least((F.col("block") + 1) * block, end).alias("till"))


def mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE, most: int = MOST,
        block: int = BLOCK_WORDS) -> tuple[DataFrame, DataFrame]:
    """(documents, mix) for documents with doc_id, text and source.

    documents: row_no (unique), doc_id, source, size in words, source_size and
    target, the words that its source should give. mix: slot, row_no, doc_id,
    first_word and n_words; in order of slot and row_no it is the mixed corpus.
    """
    sized = stored(docs.select("doc_id", "source", F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long").alias("size"),
                               F.xxhash64("doc_id", "text").alias("place"), F.lit(1).cast("long").alias("one")), "sized")
    line = running_totals(sized, [F.asc_nulls_last("source"), "place", "doc_id"], ["one", "size"]).drop("place", "one")
    sources = stored(_sources(line, weights, share, most, block), "targets")
    own = sources.select(F.col("source").alias("_source"), "source_no", "source_size", "source_start", "target")
    placed = (line.join(own, F.col("source").eqNullSafe(F.col("_source")))
              .select(F.col("one_before").alias("row_no"), "doc_id", "source", "size", "source_size", "target", "source_no",
                      (F.col("size_before") - F.col("source_start")).alias("at")))
    end = F.col("at") + F.col("size")
    parts = placed.where("size > 0").select("row_no", "doc_id", "source_no", "at", end.alias("end"), F.explode(
        F.sequence(F.floor(F.col("at") / block), F.floor((end - 1) / block))).alias("block"))
    first = F.greatest("at", F.col("block") * block)
    taken = (parts.join(_schedule(sources, block), ["source_no", "block"])
             .select("slot", "row_no", "doc_id", (first - F.col("at")).alias("first_word"), (F.least("end", "till") - first).alias("n_words"))
             .where("n_words > 0"))
    return placed.drop("source_no", "at"), taken


def mixed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's size, its source's size and target, and the words of it that the mix takes, repeats counted."""
    documents, taken = mix(read_table(spark, base_dir, "documents"))
    words = taken.groupBy("row_no").agg(F.sum("n_words").alias("taken"))
    return (documents.join(words, "row_no", "left")
            .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken")))
