"""Line dedup: delete runs of lines that occurred earlier in the corpus.

A run counts when its lines hold at least MIN_WORDS words together, so one long
line is enough and short lines must repeat in sequence. Earlier means a smaller
document id, or a place further up in the same document. A line goes if any run
around it occurred earlier. Winnowing finds the places to compare:

1. Every line starts a window: the fewest following lines that reach MIN_WORDS.
   The line with the smallest hash in a window is its fingerprint, so two equal
   runs always have one in the same place.
2. Each fingerprint is joined with the first place that has the same one, and the
   match is extended line by line, up and down.
3. A fingerprint whose surroundings differ there may still repeat another place.
   The shortest runs around it that the first place lacks are compared by hash,
   each with its own first place.
4. Every run but the first is deleted.

A match is extended over the lines that a window around the fingerprint can reach;
longer runs have several fingerprints, whose matches overlap. So a fingerprint
carries fewer than 3 x MIN_WORDS lines, however long its text is.

All steps are DataFrame operations on hashes; texts are only read and, at the
end, rewritten. Lines are compared without white space around them. Blank
lines are never evidence; they go with a run that they lie in. A text whose lines all go becomes
empty; null stays null. Equal rows (same id and text) are one document and get
the same text; rows that repeat an id with another text are documents of their
own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reachlab.session import stored
from reachlab.sources.tables import read_table

MIN_WORDS = 10


def fingerprints(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Lines that are the least of a window: doc_id, text_hash, no, hash, and the lines `up` and `down` from each, itself first."""
    line = F.btrim("line", F.lit(" \t\r"))
    document = Window.partitionBy("doc_id", "text_hash")
    in_order, by_words = document.orderBy("no"), document.orderBy("start")
    lines = (docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.posexplode(F.split("text", "\n")).alias("no", "line"))
             .select("doc_id", "text_hash", "no", line.alias("line")).where("line <> ''")
             .select("doc_id", "text_hash", "no", F.struct(F.xxhash64("line").alias("h"), F.hash("line").alias("g")).alias("hash"),
                     (F.octet_length("line") - F.octet_length(F.replace("line", F.lit(" "), F.lit(""))) + 1).alias("words"))
             # Equal rows would repeat each line: keep one of each.
             .withColumn("last", F.lag("no").over(in_order)).where("last is null or last <> no")
             .withColumn("end", F.sum("words").over(in_order)).withColumn("start", F.col("end") - F.col("words")))
    # Ordered by the words before a line, this range is the fewest lines with `min_words` words.
    window = by_words.rangeBetween(0, min_words - 1)
    least = F.when(F.max("end").over(window) - F.col("start") >= min_words, F.min(F.struct("hash", "start")).over(window)["start"])
    part = F.struct(F.col("hash.h").alias("h"), "no", "start", "end")
    reached = by_words.rangeBetween(1 - min_words, 0)
    below = F.filter("down", lambda x: (x["start"] - F.col("start") < min_words) | (x["end"] - F.col("end") < min_words))
    return (lines.withColumn("least", least)
            .select("*", F.collect_list("least").over(reached).alias("chosen"), F.collect_list(part).over(reached).alias("up"),
                    F.collect_list(part).over(by_words.rowsBetween(0, min_words)).alias("down"))
            .where(F.array_contains("chosen", F.col("start")))
            .select("doc_id", "text_hash", "no", "hash", F.reverse("up").alias("up"), below.alias("down")))


def _shared(a: Column, b: Column) -> Column:
    """How many lines two lists have in common from their start."""
    same = F.zip_with(a, b, lambda x, y: x["h"].eqNullSafe(y["h"]))
    differs = F.array_position(same, F.lit(False))
    return F.when(differs > 0, differs - 1).otherwise(F.size(same)).cast("int")


def _shortest_runs(min_words: int) -> Column:
    """From each line above the fingerprint down, and from each line below it up: the fewest lines with `min_words` words."""
    def run(top: Column, bottom: Column) -> Column:
        lines = F.concat(F.filter("up", lambda x: x["no"] >= top["no"]), F.filter("down", lambda x: x["no"] <= bottom["no"]))["h"]
        return F.struct(top["no"].alias("top"), bottom["no"].alias("bottom"), F.struct(F.xxhash64(lines).alias("h"), F.hash(lines).alias("g")).alias("content"))

    falling = F.transform("up", lambda x: run(x, F.get(F.filter("down", lambda y: y["end"] - x["start"] >= min_words), F.lit(0))))
    rising = F.transform("down", lambda y: run(F.get(F.filter("up", lambda x: y["end"] - x["start"] >= min_words), F.lit(0)), y))
    return F.array_distinct(F.filter(F.concat(falling, rising), lambda r: r["top"].isNotNull() & r["bottom"].isNotNull()))


def repeated_lines(found: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Lines to delete, as an array `drop` for each document (doc_id, text_hash), from stored fingerprints."""
    place = F.struct("doc_id", "text_hash", "no")
    # Stored, so that both sides of the joins are plain shuffles (or one is
    # sent to all tasks): then a very frequent line can be split over tasks.
    first = stored(found.groupBy("hash").agg(F.min(F.struct("doc_id", "text_hash", "no", "up", "down")).alias("first"), F.count("*").alias("n"))
                   .where("n > 1").drop("n"), "first_places")
    matches = (found.join(first, "hash").where(place != F.struct("first.doc_id", "first.text_hash", "first.no"))
               .select("doc_id", "text_hash", "up", "down", _shared(F.col("up"), F.col("first.up")).alias("above"),
                       _shared(F.col("down"), F.col("first.down")).alias("below"))
               .withColumn("top", F.get("up", F.col("above") - 1)).withColumn("bottom", F.get("down", F.col("below") - 1)))
    runs = (matches.where((F.col("above") < F.size("up")) | (F.col("below") < F.size("down")))
            .select("doc_id", "text_hash", "top", "bottom", F.explode(_shortest_runs(min_words)).alias("run"))
            .where("run.top < top.no or run.bottom > bottom.no").select("doc_id", "text_hash", "run.*"))
    runs = stored(runs, "other_runs")
    own = F.struct("doc_id", "text_hash", "top")
    earliest = stored(runs.groupBy("content").agg(F.min(own).alias("earliest"), F.count("*").alias("n")).where("n > 1").drop("n"), "first_runs")
    later = runs.join(earliest, "content").where(own != F.col("earliest")).select("doc_id", "text_hash", "top", "bottom")
    return (matches.where(F.col("bottom.end") - F.col("top.start") >= min_words)
            .select("doc_id", "text_hash", F.col("top.no").alias("top"), F.col("bottom.no").alias("bottom")).union(later)
            .groupBy("doc_id", "text_hash").agg(F.array_distinct(F.flatten(F.collect_set(F.sequence("top", "bottom")))).alias("drop")))


def dedup_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """`docs` (doc_id, text and any other columns) with later repeated runs of lines deleted from the texts."""
    drop = repeated_lines(stored(fingerprints(docs, min_words), "fingerprints"), min_words)
    row = docs.select(F.struct(*docs.columns).alias("row"), F.xxhash64("text").alias("hash"))
    lines = F.split("row.text", "\n")
    left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "drop")
    kept = F.transform(left, lambda i: F.get(lines, i))
    text = F.when(F.col("drop").isNull(), F.col("row.text")).otherwise(F.array_join(kept, "\n"))
    same = F.col("row.doc_id").eqNullSafe(F.col("doc_id")) & (F.col("hash") == F.col("text_hash"))
    return (row.join(drop, same, "left")
            .select(*(text.alias("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns)))


def deduplicated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document without the lines that earlier documents, or the document itself, held before."""
    return dedup_lines(read_table(spark, base_dir, "documents"))


def without_repeated_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The same documents with later repeated runs of lines deleted, and n_chars brought up to date."""
    kept = dedup_lines(docs)
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else kept
