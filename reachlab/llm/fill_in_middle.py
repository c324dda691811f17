"""Fill-in-the-middle transformation of training texts.

A text is cut at two random places into prefix, middle and suffix, and these are
put in another order with a marker before each, so that a model which reads from
left to right learns to fill gaps. Cuts fall between units: a run of the letters
A-Z and a-z, or any other single character.

Units are found without looking at single characters. The UTF-8 bytes of many
texts are viewed as 64-bit words, arithmetic on whole words marks the last byte
of every unit, and counting the marked bits gives the number of units before each
word. The byte where a given unit ends is then found by binary search for its
word and by clearing the lowest marks of that word.

Random numbers come from a hash of the id, so reruns and lost executors change
nothing. Null and empty texts, and texts that hold a marker themselves, stay as
they are ("plain"); rows without an id share one set of random numbers, and
repeated rows are all transformed alike. Columns of the input that have the name
of a result are replaced by it.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reachlab.llm.batches import add_columns, packed
from reachlab.sources.tables import read_table

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Per cent of the texts that are transformed, and of these the share that begins with the suffix.
TRANSFORMED, SUFFIX_FIRST = 90, 20
SEED = 1
#: Texts whose bytes are marked together.
TEXTS_AT_ONCE = 1024

EACH = 0x0101010101010101
TOP = EACH << 7


def _of_next_byte(marks: np.ndarray) -> np.ndarray:
    """Gives each byte the mark of the byte after it."""
    return marks >> 8 | np.append(marks[1:], np.uint64(0)) << 56


def mark_bytes(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The top bit of (bytes that end a unit, bytes that continue a character), for UTF-8 in little-endian words."""
    low = (words | EACH * 0x20) & ~np.uint64(TOP)
    letters = (low + EACH * (0x80 - ord("a"))) & ~(low + EACH * (0x7F - ord("z"))) & ~words & TOP
    continuing = words & ~(words << 1) & TOP
    return ~_of_next_byte(continuing) & ~(letters & _of_next_byte(letters)) & TOP, continuing


class Marks:
    """Counts and finds marked bytes."""

    def __init__(self, words: np.ndarray):
        self.words = np.append(words, np.uint64(0))
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)])

    def count(self, end: np.ndarray) -> np.ndarray:
        """Number of marks in the bytes before `end`."""
        word, byte = np.divmod(end, 8)
        below = (np.uint64(1) << (8 * byte).astype(np.uint64)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & below)

    def find(self, number: np.ndarray) -> np.ndarray:
        """Byte that holds the mark with that number, counted from 0."""
        word = np.searchsorted(self.before, number, side="right") - 1
        marks, skip = self.words[word], number - self.before[word]
        for k in range(7):
            marks = np.where(skip > k, marks & (marks - np.uint64(1)), marks)
        return 8 * word + np.bitwise_count(marks ^ (marks - np.uint64(1))) // 8 - 1


def cut_texts(texts: list[bytes], low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, ...]:
    """For each text: number of units, bytes before the first and the second cut, characters of prefix and middle.

    `low` and `high` are two random numbers for each text; modulo the number
    of places they give the cuts, in any order.
    """
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    end = np.cumsum(sizes)
    start = end - sizes
    words = np.frombuffer(b"".join([*texts, bytes(-int(sizes.sum()) % 8)]), "<u8").astype(np.uint64)
    ends, continuing = mark_bytes(words)
    each = ends.astype("<u8").view(np.uint8)
    each[end[sizes > 0] - 1] = 0x80  # a unit never goes on in the next text
    each[int(sizes.sum()):] = 0
    units, inner = Marks(each.view("<u8").astype(np.uint64)), Marks(continuing)
    first = units.count(start)
    n = units.count(end) - first
    cuts = []
    for unit in np.sort([low % (n + 1), high % (n + 1)], axis=0):
        at = start.copy()
        at[unit > 0] = units.find((first + unit - 1)[unit > 0]) + 1
        cuts.append(at)
    characters = [at - inner.count(at) for at in (start, *cuts)]
    return n, cuts[0] - start, cuts[1] - start, characters[1] - characters[0], characters[2] - characters[1]


def _cutter():
    def cut(texts, low, high):
        parts = [cut_texts(texts[k : k + TEXTS_AT_ONCE], np.array(low[k : k + TEXTS_AT_ONCE]), np.array(high[k : k + TEXTS_AT_ONCE]))
                 for k in range(0, len(texts), TEXTS_AT_ONCE)]
        return [np.concatenate(column) for column in zip(*parts)] or [[]] * 5
    return cut


def fill_in_middle(docs: DataFrame, seed: int = SEED, transformed: int = TRANSFORMED, suffix_first: int = SUFFIX_FIRST) -> DataFrame:
    """Add to documents (doc_id, text): n (units), form, prefix_chars, middle_chars and output.

    form is psm (prefix, suffix, middle), spm (suffix first) or plain, in which
    case output is the text and the two lengths are null.
    """
    made = ["n", "form", "prefix_chars", "middle_chars", "output"]
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long").alias(f"h{k + 1}") for k in range(4)]
    given = docs.select(F.struct(*docs.columns).alias("given"), *draws)
    whole = F.coalesce("given.text", F.lit("")).cast("binary").alias("text")
    cut = add_columns(packed(given, ["given", "h3", "h4"], whole, "h1", "h2"), _cutter,
                      "n long, first long, second long, prefix_chars long, middle_chars long")
    text = F.coalesce("row.given.text", F.lit(""))
    marked = text.contains(PREFIX) | text.contains(SUFFIX) | text.contains(MIDDLE)
    form = (F.when((text == "") | marked | (F.col("row.h3") % 100 >= transformed), "plain")
            .when(F.col("row.h4") % 100 < suffix_first, "spm").otherwise("psm"))
    whole = text.cast("binary")
    prefix = F.substring(whole, F.lit(1), F.col("first").cast("int")).cast("string")
    middle = F.substring(whole, (F.col("first") + 1).cast("int"), (F.col("second") - F.col("first")).cast("int")).cast("string")
    suffix = F.substring(whole, (F.col("second") + 1).cast("int"), F.length(whole)).cast("string")
    before, after = F.concat(F.lit(PREFIX), prefix), F.concat(F.lit(SUFFIX), suffix)
    output = (F.when(F.col("form") == "plain", text)
              .when(F.col("form") == "psm", F.concat(before, after, F.lit(MIDDLE), middle))
              .otherwise(F.concat(after, before, F.lit(MIDDLE), middle)))
    length = {c: F.when(F.col("form") != "plain", F.col(c)).alias(c) for c in ("prefix_chars", "middle_chars")}
    return (cut.withColumn("form", form)
            .select(*[F.col("row.given")[c].alias(c) for c in docs.columns if c not in made], "n", "form", *length.values(), output.alias("output")))


def restored(output: str | Column, form: str | Column) -> Column:
    """The text that an output of that form was made from."""
    output, form = (F.col(c) if isinstance(c, str) else c for c in (output, form))
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    first, second, middle = (F.get(parts, k) for k in (1, 2, 3))
    return (F.when(form == "plain", output).when(form == "psm", F.concat(first, middle, second))
            .otherwise(F.concat(second, middle, first)))


def transformed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's units, form and cut lengths, with digests of the output and of the text rebuilt from it."""
    made = fill_in_middle(read_table(spark, base_dir, "documents").select("doc_id", "text"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(restored("output", "form"), 256).alias("restored_sha256"))
