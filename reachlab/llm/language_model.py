"""Interpolated modified Kneser-Ney model of a corpus, of three words (or two).

The counts are made by Spark and kept as sorted hash arrays, which workers map
into memory. Four steps build them:

1. words: how often each occurs; a word's number is its place in the arrays;
2. triples of neighbours: how often each word follows each pair. The 64-bit key of
   a pair holds both numbers, so no two pairs share one;
3. pairs: how many different words come before each, from the distinct triples
   (in a model of order 2, how often each occurs, and there are no triples);
4. per word: how many pairs it begins (by their count: 1, 2, more) and ends.

Tasks add up what they read before they send it, packed by shard, so a frequent
word or pair is one entry per task.

Words are runs of anything but white space, with A-Z in lower case; each text
ends with an end token and starts after as many start contexts as the model looks back. Null texts are empty
texts. Words not seen in training share one place in the vocabulary. Without
any training text, all tokens are unknown and get probability 1.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reachlab.llm.batches import held_out, packed, utf8
from reachlab.llm.hash_arrays import SENT, Arrays, add_up_followers, merge_shards, narrow, save, save_counts, search_ranges, send, shard_of, shared_folder
from reachlab.sources.tables import read_table

FOLDS = 10
#: Words that the model sees at a time, the scored one included: 2 or 3.
ORDER = 3
#: Tokens that a task counts or scores at a time.
CHUNK = 3_000_000
#: The end token; no word can hold it.
END = b"\n"
_MIX = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93
_LOW = np.uint64(0xFFFFFFFF)
#: Of a context: what follows it with a count of 1, 2 and more, and the sum of these counts.
FOLLOWERS = "once", "twice", "more", "total"
#: Contexts for which the start of their triples is stored in full; the others have their distance from it.
BLOCK = 256
#: Of a word: the same as a context, and the pairs it ends.
USES = *FOLLOWERS, "ended"
#: Numbers that hold for a whole shard travel with its first row.
WITH_TOTALS = f"{SENT}, totals array<array<long>>"


class Model(NamedTuple):
    """Where the arrays lie, and the numbers that hold for all of them."""

    folder: str
    words: tuple[int, ...]  # entries of each shard
    tokens: int
    pairs: tuple[int, ...]
    uses: tuple[int, ...]
    discounts: tuple[float, float, float]
    lower_discounts: tuple[float, float, float]
    lower_rest: float  # mass that the discounts leave to the uniform distribution
    triples: tuple[int, ...]  # none in a model of order 2
    top_discounts: tuple[float, float, float]


class Tokens(NamedTuple):
    """Some texts as places in a list of distinct words, each text followed by the end token."""

    places: np.ndarray
    hashes: np.ndarray
    ends: np.ndarray  # place after each text's end token


def split_texts(texts: Iterable[str | None]) -> Tokens:
    flat: list[bytes] = []
    ends = []
    for text in texts:
        flat += utf8(text).lower().split()
        flat.append(END)
        ends.append(len(flat))
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, flat), np.uint64, len(flat))
    return Tokens(*pd.factorize(hashes), np.array(ends, np.int64))


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list]]:
    """Rows and texts of about CHUNK tokens at a time."""
    rows, texts, size = [], [], 0
    for batch in batches:
        for row, text in zip(batch["row"], batch["text"].to_pylist()):
            rows.append(row)
            texts.append(text)
            size += len(text or "") // 6 + 1
            if size >= CHUNK:
                yield rows, texts
                rows, texts, size = [], [], 0
    if rows:
        yield rows, texts


def pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.uint64) << np.uint64(32) | right.astype(np.uint64)


def pair_words(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return (keys >> np.uint64(32)).astype(np.int64), (keys & _LOW).astype(np.int64)


def pair_shards(keys: np.ndarray, shards: int) -> np.ndarray:
    """Spread pairs evenly; the pairs of a frequent word go to all shards."""
    x = keys * np.uint64(_MIX[0])
    return shard_of((x ^ x >> np.uint64(32)) * np.uint64(_MIX[1]), shards)


def send_pairs(keys: np.ndarray, shards: int, values: Sequence[np.ndarray]) -> pa.RecordBatch:
    """Sorted pairs and their values as one row for each shard. Neighbours share their first word, so they pack well."""
    shard = pair_shards(keys, shards)
    order = np.argsort(shard.astype(np.min_scalar_type(shards)), kind="stable")
    return send(keys[order], shard[order], [v[order] for v in values])


def _discounts(n: Sequence[int]) -> tuple[float, float, float]:
    """Discounts for counts of 1, 2 and more, from how many entries have counts 1 to 4."""
    if min(n) == 0:
        return 0.5, 1.0, 1.5
    y = n[0] / (n[0] + 2 * n[1])
    one, two, more = (min(max(k - (k + 1) * y * n[k] / n[k - 1], 0.1 * k), 0.95 * k) for k in (1, 2, 3))
    return one, two, more


def _frequencies(counts: np.ndarray) -> list[int]:
    """How many counts are 1, 2, 3, 4, and how many are 3 or more."""
    return [*np.bincount(np.minimum(counts, 5), minlength=6)[1:5].tolist(), int((counts > 2).sum())]


def before(places: np.ndarray, ends: np.ndarray, start: int) -> np.ndarray:
    """The context of each token: the one before it, or `start` at the beginning of a text."""
    left = np.concatenate([[start], places[:-1]])
    left[ends[:-1]] = start
    return left


def number_keys(numbers: np.ndarray, words: int) -> np.ndarray:
    """Numbers from 0 to `words` as 64-bit keys in the same order, spread over all shards."""
    return numbers.astype(np.uint64) * np.uint64(((1 << 64) - 1) // (words + 1))


def _followers(at: np.ndarray, counts: np.ndarray, contexts: int) -> list[np.ndarray]:
    """FOLLOWERS of each context, from the context and count of each entry."""
    return [*(np.bincount(at[k], minlength=contexts) for k in (counts == 1, counts == 2, counts > 2)),
            np.bincount(at, counts, contexts).astype(np.int64)]


def _totals(group: pa.Table) -> list[list[int]]:
    return [t for row in group["totals"].to_pylist() for t in row or []] if "totals" in group.column_names else []


def _with_totals(batch: pa.RecordBatch, totals: list[list[int]]) -> pa.RecordBatch:
    column = pa.array([totals, *[None] * (batch.num_rows - 1)], pa.list_(pa.list_(pa.int64())))
    return pa.RecordBatch.from_arrays([*batch.columns, column], names=["shard", "data", "totals"])


def _report(names: str, *values) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([v if isinstance(v, pa.Array) else pa.array([v]) for v in values], names=names.split())


def train(texts: DataFrame, folder: str, order: int = ORDER) -> Model:
    """Count a model from the `text` column, and store its arrays in a new folder."""
    if order not in (2, 3):
        raise ValueError(f"order is {order}, not 2 or 3")
    shards = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = texts.select(F.lit(0).alias("row"), "text")

    def count_words(batches):
        for _, chunk in _chunks(batches):
            tokens = split_texts(chunk)
            order = np.argsort(tokens.hashes)
            keys = tokens.hashes[order]
            yield send(keys, shard_of(keys, shards), [np.bincount(tokens.places, minlength=len(keys))[order]])

    def save_words(shard, keys, sums, _):
        save(folder, f"words-keys-{shard}", keys)
        save_counts(folder, "words", "count", shard, sums[0])
        return _report("shard words tokens", shard, len(keys), int(sums[0].sum()))

    found = merge_shards(texts.mapInArrow(count_words, SENT), shards, save_words, "shard long, words long, tokens long").collect()
    sizes = dict.fromkeys(range(shards), 0) | {r["shard"]: r["words"] for r in found}
    words = sum(sizes.values())
    if words >= (1 << 32) - 1:
        raise ValueError(f"{words} distinct words do not fit the 32 bits that a pair has for each")

    def count_pairs(batches):
        vocabulary = Arrays(folder, "words", tuple(sizes.values()))
        for _, chunk in _chunks(batches):
            tokens = split_texts(chunk)
            right = vocabulary.find(tokens.hashes)[0][tokens.places]
            keys, counts = np.unique(pair_keys(before(right, tokens.ends, words), right), return_counts=True)
            yield send_pairs(keys, shards, [counts])

    def count_triples(batches):
        vocabulary = Arrays(folder, "words", tuple(sizes.values()))
        for _, chunk in _chunks(batches):
            tokens = split_texts(chunk)
            right = vocabulary.find(tokens.hashes)[0][tokens.places]
            left = before(right, tokens.ends, words)
            contexts, at = np.unique(pair_keys(before(left, tokens.ends, words), left), return_inverse=True)
            triples, counts = np.unique(at.astype(np.uint64) << np.uint64(32) | right.astype(np.uint64), return_counts=True)
            keys = contexts[triples >> np.uint64(32)]
            yield send_pairs(keys, shards, [triples & _LOW, counts])

    def save_triples(shard, contexts, triples, counts, _):
        at = (triples >> np.uint64(32)).astype(np.int64)
        # The last words of a context's triples lie together, from its `start` on.
        save(folder, f"triples-keys-{shard}", (triples & _LOW).astype(np.uint32))
        save_counts(folder, "triples", "count", shard, counts)
        starts = np.searchsorted(at, np.arange(len(contexts)))
        save(folder, f"contexts-block-{shard}", starts[::BLOCK])
        inside = starts - np.repeat(starts[::BLOCK], BLOCK)[: len(starts)]
        save(folder, f"contexts-start-{shard}", inside.astype(np.promote_types(np.uint16, narrow(inside).dtype)))
        for name, values in zip(FOLLOWERS, _followers(at, counts, len(contexts))):
            save_counts(folder, "contexts", name, shard, values)
        keys, times = np.unique(pair_keys(pair_words(contexts)[1][at], triples & _LOW), return_counts=True)
        return _with_totals(send_pairs(keys, shards, [times]), [[3, shard, len(triples), *_frequencies(counts)]])

    def save_pairs(shard, keys, sums, group):
        save(folder, f"pairs-keys-{shard}", keys)
        save_counts(folder, "pairs", "count", shard, sums[0])
        left, right = pair_words(keys)
        # All pairs but those at the end of a text are contexts, in the same order; that of two starts comes last.
        end = Arrays(folder, "words", tuple(sizes.values())).find(np.array([xxhash.xxh3_64_intdigest(END)], np.uint64))[0][0]
        save(folder, f"pairs-final-{shard}", np.flatnonzero(right == end))
        numbers, at = np.unique(np.concatenate([left, right]), return_inverse=True)
        parts = _followers(at[: len(left)], sums[0], len(numbers))
        out = number_keys(numbers, words)
        batch = send(out, shard_of(out, shards), [*parts, np.bincount(at[len(left) :], minlength=len(numbers))])
        return _with_totals(batch, [[2, shard, len(keys), *_frequencies(sums[0])], *_totals(group)])

    def save_uses(shard, keys, sums, group):
        save(folder, f"uses-keys-{shard}", keys)
        for name, values in zip(USES, sums):
            save_counts(folder, "uses", name, shard, values)
        own = [1, shard, len(keys), *_frequencies(sums[-1])]
        return _report("totals", pa.array([[own, *_totals(group)]], pa.list_(pa.list_(pa.int64()))))

    if order == 3:
        triples = merge_shards(texts.mapInArrow(count_triples, SENT), shards, save_triples, WITH_TOTALS, add_up_followers)
        pairs = merge_shards(triples, shards, save_pairs, WITH_TOTALS)
    else:
        pairs = merge_shards(texts.mapInArrow(count_pairs, SENT), shards, save_pairs, WITH_TOTALS)
    # Entries and frequencies of each shard, by the length of what it holds.
    totals = np.zeros((4, shards, 6), np.int64)
    for row in merge_shards(pairs, shards, save_uses, "totals array<array<long>>").collect():
        for length, shard, *numbers in row["totals"]:
            totals[length, shard] = numbers
    frequencies = totals[:, :, 1:].sum(axis=1).tolist()
    top, middle, lower = (_discounts(frequencies[k][:4]) for k in (3, 2, 1))
    n_pairs = int(totals[2, :, 0].sum())
    rest = lower[0] * frequencies[1][0] + lower[1] * frequencies[1][1] + lower[2] * frequencies[1][4]
    entries = [tuple(x) for x in totals[:, :, 0].tolist()]
    return Model(folder, tuple(sizes.values()), sum(r["tokens"] for r in found), entries[2], entries[1], middle, lower,
                 rest / n_pairs if n_pairs else 1.0, entries[3], top)


def interpolated(times: np.ndarray, backing: np.ndarray, total: np.ndarray, discounts: Sequence[float], lower: np.ndarray) -> np.ndarray:
    """Probability of a word after a context: its own discounted share, and what the discounts leave by the shorter context."""
    direct = times - np.array([0.0, *discounts])[np.minimum(times, 3)]
    return np.where(total > 0, (direct + backing * lower) / np.maximum(total, 1), lower)


class Scorer:
    """Scores texts with a stored model."""

    def __init__(self, model: Model) -> None:
        self.model = model
        self.words, self.pairs, self.uses, self.triples = (
            Arrays(model.folder, k, getattr(model, k)) for k in ("words", "pairs", "uses", "triples"))
        self.contexts = Arrays(model.folder, "contexts", model.pairs)

    def score(self, texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """For each text: tokens, known tokens, log10 probability by word counts alone, and by the model."""
        model, tokens = self.model, split_texts(texts)
        size, n_words, n_pairs = len(tokens.hashes), sum(model.words), max(sum(model.pairs), 1)
        numbers, (count,) = self.words.find(tokens.hashes, "count")
        numbers = np.append(numbers, n_words)  # the start context comes last
        known = np.flatnonzero(numbers >= 0)
        uses = np.zeros((len(USES), size + 1), np.int64)
        uses[:, known] = self.uses.find(number_keys(numbers[known], n_words), *USES)[1]
        discount = np.array([0.0, *model.lower_discounts])
        lower = (uses[4] - discount[np.minimum(uses[4], 3)]) / n_pairs + model.lower_rest / (n_words + 1)

        right = tokens.places
        left = before(right, tokens.ends, size)
        seen = np.flatnonzero((numbers[left] >= 0) & (numbers[right] >= 0))
        times, places = np.zeros(len(right), np.int64), np.full(len(right), -1)
        keys = pair_keys(numbers[left[seen]], numbers[right[seen]])
        places[seen], (times[seen],) = self.pairs.find(keys, "count", shard=pair_shards(keys, self.pairs.shards))
        chance = interpolated(times, (model.discounts @ uses[:3])[left], uses[3][left], model.discounts, lower[right])
        if sum(model.triples):
            chance = self._after_pairs(before(places, tokens.ends, -2), numbers[right], chance)

        starts = np.concatenate([[0], tokens.ends[:-1]])
        base = np.log10((count[:size] + 0.1) / (model.tokens + 0.1 * (n_words + 1)))
        return (np.diff(tokens.ends, prepend=0), np.add.reduceat((count[right] > 0).astype(np.int64), starts),
                np.add.reduceat(base[right], starts), np.add.reduceat(np.log10(chance), starts))

    def _after_pairs(self, places: np.ndarray, words: np.ndarray, lower: np.ndarray) -> np.ndarray:
        """Probability of words after the pairs at `places` (-1: unseen, -2: start of a text); `lower` is that after one word."""
        n_words, offset = sum(self.model.words), self.pairs.offset
        start = pair_shards(pair_keys(np.array([n_words]), np.array([n_words])), self.pairs.shards).astype(np.int64)[0]
        shard = np.where(places == -2, start, np.searchsorted(offset, places, "right") - 1)
        # The context of two starts comes after all pairs of its shard.
        places = np.where(places == -2, offset[start + 1], places)
        seen = np.flatnonzero(places >= 0)
        seen = seen[np.argsort(narrow(shard[seen]), kind="stable")]
        cuts = np.searchsorted(shard[seen], np.arange(self.pairs.shards + 1))
        chance, top = lower.copy(), self.model.top_discounts
        for s in np.flatnonzero(np.diff(cuts)):
            mine = seen[cuts[s] : cuts[s + 1]]
            at = places[mine] - offset[s]
            at -= np.searchsorted(self.pairs.values("final", s), at)
            uses = np.array([self.contexts.numbers(name, s, at) for name in FOLLOWERS])
            begin = self.contexts.values("block", s)[at // BLOCK] + self.contexts.values("start", s)[at]
            own = self.triples.values("keys", s)
            found = search_ranges(own, begin, uses[:3].sum(axis=0), words[mine])
            times = np.where(own[found] == words[mine], self.triples.numbers("count", s, found), 0)
            chance[mine] = interpolated(times, np.array(top) @ uses[:3], uses[3], top, lower[mine])
        return chance


def score(docs: DataFrame, model: Model, carry: Sequence[str] = ("doc_id",)) -> DataFrame:
    """`row` (a struct of the columns to carry), n_tokens, n_known, base_score, score and perplexity of each text."""
    docs = packed(docs, carry, "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(model)
        for rows, texts in _chunks(batches):
            tokens, known, base, own = scorer.score(texts)
            yield pa.RecordBatch.from_arrays([pa.array(rows, rows[0].type), *map(pa.array, (tokens, known, base, own, 10 ** (-own / tokens)))],
                                             names=["row", "n_tokens", "n_known", "base_score", "score", "perplexity"])

    made = StructType.fromDDL("n_tokens long, n_known long, base_score double, score double, perplexity double")
    return docs.mapInArrow(run, StructType([docs.schema["row"], *made]))


def scored_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log10 probability of every document under a model of the documents that were not held out."""
    docs = read_table(spark, base_dir, "documents")
    model = train(docs.where(~held_out("doc_id", FOLDS)), shared_folder(spark))
    return score(docs, model).select("row.doc_id", held_out("row.doc_id", FOLDS).alias("held_out"), "n_tokens", "n_known",
                                     F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score", "perplexity")
