"""Toxicity scores from a weighted lexicon, matched by Aho-Corasick.

Texts are folded first: lower case, look-alike letters of other scripts and
digits that stand for letters become plain letters, all other signs
become spaces. The lexicon holds stems, matched at the start of a word, each
with the log-odds of its documents being toxic. Phrases in which a stem is
harmless are entries that take its weight back. The sum of the weights per 100
words is turned into a probability by a logistic curve.

Stems, weights, exception phrases and the curve are learned from at most
SAMPLE labelled rows, the ones with the smallest hash of their id; every
document is scored. Null and empty texts have no match and get the score of a
text without matches. Labels that are null are not used, and of repeated
labels for an id the larger counts.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachlab.llm.batches import add_columns, held_out, packed
from reachlab.session import stored
from reachlab.sources.tables import read_table

FOLDS = 5
SAMPLE = 8000
STEM_LENGTHS = range(3, 13)
#: A stem must occur in so many toxic documents, with log-odds of this much.
LEAST_DOCUMENTS, LEAST_WEIGHT = 8, 2.5

#: Cyrillic and Greek letters that look like Latin ones, and digits that stand for letters.
LOOKALIKES = dict(zip(
    "авеікмнорстухуѕј" "αβεικνορτυχ" "0134578",
    "abeikmhopctyxysj" "abeikvoptux" "oieastb", strict=True))


class Folding(dict):
    """Translation table for lower-case text, filled as characters appear."""

    def __missing__(self, code: int) -> str:
        c = chr(code)
        self[code] = new = LOOKALIKES.get(c, c if c.isalpha() else " ")
        return new


FOLDING = Folding()


class Model(NamedTuple):
    """Weights by pattern (a stem after a space, or a phrase between spaces), and the curve's two parameters."""

    weights: dict[str, float]
    intercept: float
    slope: float


def fold(text: str | None) -> str:
    """Folded words, with a space before, between and after them."""
    return f" {' '.join((text or '').lower().translate(FOLDING).split())} "


def automaton(weights: dict[str, float]) -> ahocorasick.Automaton | None:
    found = ahocorasick.Automaton()
    for pattern, weight in weights.items():
        found.add_word(pattern, (len(pattern), weight))
    found.make_automaton()
    return found if weights else None


def density(folded: str, patterns: ahocorasick.Automaton | None) -> float:
    """Matched weight per 100 words, on a logarithmic scale."""
    total = sum(weight for _, (_, weight) in patterns.iter(folded)) if patterns else 0.0
    return math.log1p(max(total, 0.0) * 100 / max(folded.count(" ") - 1, 1))


def probability(x: float, intercept: float, slope: float) -> float:
    return 1 / (1 + math.exp(-max(min(intercept + slope * x, 500), -500)))


def _count(sample: DataFrame, features) -> DataFrame:
    """Number of toxic and of clean documents for each of the features that a function finds in a folded text."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic, clean = Counter(), Counter()
            for text, label in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist()):
                (toxic if label else clean).update(features(fold(text)))
            keys = list(toxic.keys() | clean.keys())
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys, pa.string()), pa.array([toxic[k] for k in keys], pa.int64()),
                 pa.array([clean[k] for k in keys], pa.int64())], names=["feature", "toxic", "clean"])
    return (sample.mapInArrow(count, "feature string, toxic long, clean long")
            .groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))


def stems(folded: str) -> set[str]:
    return {f" {w[:n]}" for w in set(folded.split()) for n in STEM_LENGTHS if n <= len(w)}


def choose_stems(counted: Iterable[tuple[str, int, float]]) -> dict[str, float]:
    """The shortest telling stems, each lengthened for as long as nearly all its documents share the next letter."""
    rows = {stem: (toxic, weight) for stem, toxic, weight in counted}
    longer: dict[str, str] = {}
    for stem, (toxic, _) in rows.items():
        if stem[:-1] in rows and toxic >= 0.9 * rows[stem[:-1]][0]:
            longer[stem[:-1]] = stem
    chosen: dict[str, float] = {}
    for stem in sorted(rows, key=len):
        if not any(stem[:n] in chosen for n in range(2, len(stem) + 1)):
            covered = stem
            while covered in longer:
                covered = longer[covered]
            chosen[stem] = 0.0
            chosen[covered] = rows[covered][1]
    return {s: w for s, w in chosen.items() if w}


def phrases_around(folded: str, patterns: ahocorasick.Automaton) -> set[str]:
    """Each matched word, alone and with the word before or after it, between spaces."""
    found = set()
    for end, (length, _) in patterns.iter(folded):
        start = end - length + 1
        stop = folded.index(" ", end)
        found.add(folded[start : stop + 1])
        found.add(folded[folded.rfind(" ", 0, start) if start else 0 : stop + 1])
        found.add(folded[start : folded.find(" ", stop + 1) + 1 or None])
    return found


def fit_curve(points: Sequence[tuple[float, int]]) -> tuple[float, float]:
    """Logistic regression on one feature by Newton steps, with a weak pull to zero that keeps it finite."""
    a, b = math.log((sum(y for _, y in points) + 0.5) / (len(points) - sum(y for _, y in points) + 1.5)), 0.0
    for _ in range(50 if points else 0):
        ga, gb, haa, hab, hbb = -0.001 * a, -0.001 * b, 0.001, 0.0, 0.001
        for x, y in points:
            p = probability(x, a, b)
            ga, gb, v = ga + y - p, gb + (y - p) * x, p * (1 - p)
            haa, hab, hbb = haa + v, hab + v * x, hbb + v * x * x
        det = haa * hbb - hab * hab
        step = (hbb * ga - hab * gb) / det, (haa * gb - hab * ga) / det
        size = max(1.0, abs(step[0]) / 2, abs(step[1]) / 2)
        a, b = a + step[0] / size, b + step[1] / size
        if max(map(abs, step)) < 1e-6:
            break
    return a, b


def learn(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE) -> Model:
    """Fit a model to at most `sample_rows` rows of `labels` (doc_id, toxic) and their texts, which bounds the size of its lexicon."""
    labelled = (labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
                .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows))
    sample = stored(docs.select("doc_id", "text").join(stored(labelled, "labels"), "doc_id").select("text", "toxic"), "sample")
    totals = {bool(t): n for t, n in sample.groupBy(F.col("toxic") > 0).count().collect()}
    n_toxic, n_clean = totals.get(True, 0), totals.get(False, 0)
    weight = F.log((F.col("toxic") + 0.5) / (n_toxic + 1)) - F.log((F.col("clean") + 0.5) / (n_clean + 1))
    counted = (_count(sample, stems).select("feature", "toxic", weight.alias("weight"))
               .where((F.col("toxic") >= LEAST_DOCUMENTS) & (F.col("weight") >= LEAST_WEIGHT))
               .orderBy(F.desc("toxic"), "feature").collect())
    weights = choose_stems(counted)
    if weights:
        known = weights.copy()
        harmless = (_count(sample, lambda folded: phrases_around(folded, automaton(known)))
                    .where("toxic = 0 AND clean >= 2").orderBy(F.desc("clean"), "feature").collect())
        add_exceptions(weights, [r["feature"] for r in harmless])
    patterns = weights.copy()

    def make():
        known = automaton(patterns)
        return lambda texts, toxic: [[density(fold(t), known) for t in texts], toxic]
    points = add_columns(packed(sample, ["toxic"], "text", "toxic"), make, "x double, y int").select("x", "y").collect()
    return Model(weights, *fit_curve([(x, int(y > 0)) for x, y in points]))


def add_exceptions(weights: dict[str, float], phrases: Iterable[str]) -> None:
    """Enter phrases in which the stems of a lexicon are harmless; of nested ones only the shortest."""
    for phrase in sorted(phrases, key=lambda p: (len(p), p)):
        left = sum(w for _, (_, w) in automaton(weights).iter(phrase))
        if left > 0:
            weights[phrase] = -left


def score(docs: DataFrame, model: Model, carry: Sequence[str] = ("doc_id",)) -> DataFrame:
    """`row` (a struct of the columns to carry), score from 0 to 1, and predicted: 1 from a score of 0.5 on."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def make():
        weights, *curve = sent.value
        patterns = automaton(weights)
        return lambda texts: [[probability(density(fold(t), patterns), *curve) for t in texts]]
    return (add_columns(packed(docs, carry, "text"), make, "score double")
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def _learn_from_tables(spark: SparkSession, base_dir: str, docs: DataFrame) -> Model:
    return learn(docs, read_table(spark, base_dir, "labels").where(~held_out("doc_id", FOLDS)))


def scored_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document, and whether it was held out from learning."""
    docs = read_table(spark, base_dir, "documents")
    return (score(docs, _learn_from_tables(spark, base_dir, docs)).select("row.*", "score", "predicted")
            .select("doc_id", held_out("doc_id", FOLDS).alias("held_out"), "score", "predicted"))


def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that are not predicted to be toxic."""
    return score(docs, _learn_from_tables(spark, base_dir, docs), docs.columns).where("predicted = 0").select("row.*")
