"""Token counts that follow edits without encoding a document again.

A text is cut into pre-tokens by the tokenizer's split pattern; each is encoded
on its own, so the number of tokens of a text is a sum over pre-tokens. A
document keeps a segment tree over runs of LEAF pre-tokens, whose nodes hold
the characters and tokens below them.

An edit descends by characters to the leaf it touches, steps back far enough
for the pattern to see what it saw before (a match looks at most one character
past its end), and splits the new text from there until it meets an old leaf
boundary behind the edit. Only that stretch is encoded; sums on its path to
the root are updated. Leaves may become empty; where an edit needs more leaves
than it replaces, the tree is built anew from the sums of its leaves.

Null and empty texts have trees of zero tokens. Edits are applied in order,
each to the text that the ones before it left; places past the end of the text
mean its end, a null edit does nothing, and a null replacement deletes.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterable, Sequence

import regex
import tiktoken
from pyspark.sql import DataFrame

from reachlab.llm.batches import add_columns, packed

RANKS_FILE = "byte_bpe_50k.tiktoken"
LEAF = 64
CACHE_TOKENS = 500_000
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A match depends on the text from its start to one character past its end.
LOOKAHEAD = 1


class Counter(dict):
    """Number of tokens by pre-token, encoded when first seen."""

    def __init__(self, ranks: bytes) -> None:
        super().__init__()
        table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
        self.encoding = tiktoken.Encoding("counter", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})
        self.pattern = regex.compile(PATTERN)

    def __missing__(self, token: str) -> int:
        if len(self) >= CACHE_TOKENS:
            self.clear()
        self[token] = n = len(self.encoding.encode_ordinary(token))
        return n


class Tree:
    """Sums of characters and tokens over leaves; node k has the children 2k and 2k + 1."""

    def __init__(self, leaves: Sequence[tuple[int, int]]) -> None:
        self.half = half = 1 << max(len(leaves) - 1, 0).bit_length()
        self.used = len(leaves)
        self.chars = [0] * half + [c for c, _ in leaves] + [0] * (half - len(leaves))
        self.tokens = [0] * half + [t for _, t in leaves] + [0] * (half - len(leaves))
        for k in range(half - 1, 0, -1):
            self._sum(k)

    def _sum(self, k: int) -> None:
        self.chars[k] = self.chars[2 * k] + self.chars[2 * k + 1]
        self.tokens[k] = self.tokens[2 * k] + self.tokens[2 * k + 1]

    @property
    def leaves(self) -> list[tuple[int, int]]:
        end = self.half + self.used
        return list(zip(self.chars[self.half : end], self.tokens[self.half : end]))

    def leaf_at(self, place: int) -> tuple[int, int]:
        """The leaf that holds a character, and the number of characters before it."""
        k, before = 1, 0
        while k < self.half:
            k *= 2
            if place - before >= self.chars[k]:
                before += self.chars[k]
                k += 1
        return k - self.half, before

    def put(self, leaf: int, chars: int, tokens: int) -> None:
        k = leaf + self.half
        self.chars[k], self.tokens[k] = chars, tokens
        while k > 1:
            k //= 2
            self._sum(k)


def _runs(tokens: Sequence[str], counter: Counter, least: int = 1) -> list[tuple[int, int]]:
    """Characters and tokens of each run of LEAF pre-tokens, with empty ones up to the least number."""
    counts = list(map(counter.__getitem__, tokens))
    runs = [(sum(map(len, tokens[i : i + LEAF])), sum(counts[i : i + LEAF])) for i in range(0, len(tokens), LEAF)]
    return runs + [(0, 0)] * (least - len(runs))


def build(text: str, counter: Counter) -> Tree:
    return Tree(_runs(counter.pattern.findall(text), counter))


def edit(tree: Tree, text: str, start: int, end: int, put: str, counter: Counter) -> tuple[Tree, str, int]:
    """Replace text[start:end]. Returns the tree (changed in place if it has room), the new text and how many characters were encoded."""
    start = min(max(start, 0), len(text))
    end = min(max(end, start), len(text))
    new, shift = text[:start] + put + text[end:], len(put) - (end - start)
    first, begin = tree.leaf_at(min(max(start - LOOKAHEAD - 1, 0), max(len(text) - 1, 0)))
    last, bound = first, begin + tree.chars[tree.half + first]
    tokens, at = [], begin
    for match in counter.pattern.finditer(new, begin):
        at = match.end()
        tokens.append(match.group())
        while bound < at - shift and last + 1 < tree.used:
            last += 1
            bound += tree.chars[tree.half + last]
        if bound == at - shift and bound >= end:
            break
    else:  # it ran to the end of the text
        last = tree.used - 1
    runs = _runs(tokens, counter, last - first + 1)
    if len(runs) > last - first + 1:
        leaves = tree.leaves
        tree = Tree(leaves[:first] + runs + leaves[last + 1 :])
    else:
        for leaf, (chars, count) in enumerate(runs, first):
            tree.put(leaf, chars, count)
    return tree, new, at - begin


_COUNTERS: dict[int, Counter] = {}


def _counter(ranks: bytes) -> Counter:
    """The counter of this worker process, with the pre-tokens it knows."""
    if hash(ranks) not in _COUNTERS:
        _COUNTERS.clear()
        _COUNTERS[hash(ranks)] = Counter(ranks)
    return _COUNTERS[hash(ranks)]


_LEAVES = "array<struct<chars:int,tokens:int>>"


def _records(tree: Tree) -> list[dict[str, int]]:
    return [{"chars": c, "tokens": t} for c, t in tree.leaves]


def count_tokens(docs: DataFrame, ranks: bytes, carry: Sequence[str] = ("doc_id",)) -> DataFrame:
    """`row` (a struct of the columns to carry), n_tokens and the leaves of the tree, which can be stored with the document."""
    sent = docs.sparkSession.sparkContext.broadcast(ranks)

    def make():
        counter = _counter(sent.value)

        def count(texts):
            trees = [build(t or "", counter) for t in texts]
            return [t.tokens[1] for t in trees], [_records(t) for t in trees]
        return count
    return add_columns(packed(docs, carry, "text"), make, f"n_tokens int, leaves {_LEAVES}")


def apply_edits(docs: DataFrame, ranks: bytes, carry: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Edit texts and bring their counts up to date.

    `docs` has text, leaves (from `count_tokens`) and edits, an array of
    (start, end, text) in characters. Returns `row`, the new text, n_tokens,
    leaves, and n_encoded: the characters that had to be encoded.
    """
    sent = docs.sparkSession.sparkContext.broadcast(ranks)

    def make():
        counter = _counter(sent.value)

        def update(texts: Iterable, leaves: Iterable, edits: Iterable):
            rows = []
            for text, stored, changes in zip(texts, leaves, edits):
                tree, text, encoded = Tree([(x["chars"], x["tokens"]) for x in stored or []] or [(0, 0)]), text or "", 0
                for x in changes or []:
                    if x is not None:
                        start = x["start"] or 0
                        tree, text, n = edit(tree, text, start, start if x["end"] is None else x["end"], x["text"] or "", counter)
                        encoded += n
                rows.append((text, tree.tokens[1], _records(tree), encoded))
            return list(zip(*rows)) or [()] * 4
        return update
    return add_columns(packed(docs, carry, "text", "leaves", "edits"), make,
                       f"text string, n_tokens int, leaves {_LEAVES}, n_encoded int")


def read_ranks(folder: str | None = None) -> bytes:
    """The vocabulary file, from a folder of tokenizers (by default the one that TOKENIZER_DIR names)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS_FILE), "rb") as file:
        return file.read()
