"""SentencePiece encoding and decoding with N-best segmentations.

All ways to cut a text into pieces of a public vocabulary form a lattice. A
forward Viterbi pass gives the best score of every prefix; a backward A-star
search uses these as exact estimates of what is left, so it reaches the
segmentations in order of their total score and expands nothing in vain.

No piece joins words, or letters with other signs, so the lattice of a text
falls apart into such runs. The forward pass takes all new parts of a group of
texts at once and keeps what it finds for the next time they appear. It also
tells what leaving the best way costs in each part, so the A-star search only
visits the parts where the next segmentations of a text differ. Characters
outside the vocabulary are written as their UTF-8 bytes. Decoding gives back the
text exactly, whatever it holds.

Null is encoded like an empty text, as no pieces. Of segmentations with equal
scores any may come first, but always the same.
"""

from __future__ import annotations

import os
import re
from bisect import insort
from collections.abc import Iterable, Iterator, Sequence
from heapq import nsmallest
from itertools import pairwise, product
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from sentencepiece import SentencePieceProcessor

from reachlab.llm.batches import add_columns, packed
from reachlab.sources.tables import read_table

MODEL_FILE = "piece_bpe_32k.model"
N_BEST = 2
#: Characters of all parts that a worker keeps before it starts anew.
KEPT_CHARACTERS = 8_000_000
#: Longer parts are searched one by one.
LONG_PART = 64
#: Characters of the parts that are searched together.
JOINT_CHARACTERS = 250_000
#: Characters of the texts that are encoded together.
GROUP_CHARACTERS = 4_000_000
#: What a character outside the vocabulary costs beyond the rarest piece.
UNKNOWN_COST = 10.0
#: Pieces with a lower score are place holders of the vocabulary.
LEAST_SCORE = -1e8

#: Letters or other signs, with a space before them, or a line end. The one sign that a piece joins with others is no letter here.
PARTS = re.compile(r" ?[^\W\d_²]+|\n| ?(?:[^\w \n]|[\d_²])+| ")
#: A character's code fits into so many bits.
CHARACTER_BITS = 21
#: Stands between parts that are searched together; no piece holds it.
SEPARATOR = "\0"
INFINITE = float("inf")
#: Ids [first:end] of the best segmentation, and what stands there in another.
Change = tuple[int, int, np.ndarray]


def changed(ids: np.ndarray, changes: Iterable[Change]) -> np.ndarray:
    """The ids of another segmentation, from those of the best one."""
    for first, end, other in sorted(changes, key=itemgetter(0), reverse=True):
        ids = np.concatenate([ids[:first], other, ids[end:]])
    return ids


def _joined(ids: tuple) -> bytes:
    out = []
    while ids:
        own, ids = ids
        out.append(own)
    return b"".join(out)


class Pieces(dict):
    """N-best encoder and decoder for one vocabulary, given as the bytes of its model file.

    As a dictionary it numbers the parts seen so far; what is known of each
    stands at its number in `first` and `size` (where in `ids` its best
    segmentation is) and `gap` (what the next best one costs more).
    """

    def __init__(self, model: bytes, n: int = N_BEST) -> None:
        super().__init__()
        vocabulary = SentencePieceProcessor(model_proto=model)
        self.n = n
        self.text: list[bytes] = []
        self.bytes = np.zeros(256, np.int32)
        #: Every beginning of a piece has a number, and there `piece` tells which piece it is, if any.
        self.prefixes: dict[str, int] = {"": 0}
        whole = {}
        self.length = np.zeros(vocabulary.get_piece_size(), np.int64)
        self.cost = np.zeros(len(self.length))
        for i in range(len(self.length)):
            piece, cost = vocabulary.id_to_piece(i).replace("▁", " "), -vocabulary.get_score(i)
            if vocabulary.is_byte(i):
                self.bytes[int(piece[1:-1], 16)] = i
                self.text.append(bytes([int(piece[1:-1], 16)]))
                continue
            special = vocabulary.is_control(i) or vocabulary.is_unknown(i)
            self.text.append(b"" if special else piece.encode())
            if special or cost > -LEAST_SCORE:
                continue
            if not PARTS.fullmatch(piece) or SEPARATOR in piece:
                raise ValueError(f"piece {piece!r} spans parts of a text")
            self.length[i], self.cost[i] = len(piece), cost
            for end in range(1, len(piece) + 1):
                self.prefixes.setdefault(piece[:end], len(self.prefixes))
            whole[self.prefixes[piece]] = i
        self.piece = np.full(len(self.prefixes), -1)
        self.piece[list(whole)] = list(whole.values())
        steps = sorted((self.prefixes[p[:-1]] << CHARACTER_BITS | ord(p[-1]), to) for p, to in self.prefixes.items() if p)
        self.steps, self.step_to = np.array(steps).T.copy()
        self.unknown = self.cost.max() + UNKNOWN_COST
        # The first byte of a spelled character bears its whole cost.
        self.cost[[i for b, i in enumerate(self.bytes) if not 128 <= b < 192]] = self.unknown
        self._forget()

    def _forget(self) -> None:
        self.clear()
        self.parts: list[str] = []
        self.ids = np.empty(0, np.int32)
        self.first, self.size, self.gap = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
        self.others: dict[int, list[tuple[float, np.ndarray]]] = {}
        self.characters = 0

    def __missing__(self, part: str) -> int:
        self[part] = number = len(self.parts)
        self.parts.append(part)
        self.characters += len(part)
        return number

    def _spelled(self, character: str) -> np.ndarray:
        return self.bytes[np.frombuffer(character.encode("utf-8", "surrogatepass"), np.uint8)]

    def search(self, part: str, n: int) -> list[tuple[float, np.ndarray]]:
        """(cost, ids) of the n best segmentations of a part: forward Viterbi, then backward A-star."""
        best = [0.0] + [INFINITE] * len(part)
        arcs: list[list[tuple[float, int, float, bytes]]] = [[] for _ in best]
        for start in range(len(part)):
            if best[start] == INFINITE:  # no piece ends here
                best[start] = best[start - 1] + self.unknown
                arcs[start].append((best[start], start - 1, self.unknown, self._spelled(part[start - 1]).tobytes()))
            for end in range(start + 1, len(best)):
                prefix = self.prefixes.get(part[start:end])
                if prefix is None:
                    break
                i = self.piece[prefix]
                if i >= 0:
                    cost = float(self.cost[i])
                    arcs[end].append((best[start] + cost, start, cost, np.int32(i).tobytes()))
                    best[end] = min(best[end], best[start] + cost)
        if best[-1] == INFINITE:
            best[-1] = best[-2] + self.unknown
            arcs[-1].append((best[-1], len(part) - 1, self.unknown, self._spelled(part[-1]).tobytes()))
        found: list[tuple[float, np.ndarray]] = []
        # The estimates are exact, so every entry leads to a segmentation of
        # just its cost: more entries than segmentations still wanted are idle.
        agenda: list[tuple[float, int, float, tuple]] = [(best[-1], len(part), 0.0, ())]
        while agenda:
            total, at, behind, ids = agenda.pop(0)
            if at == 0:
                found.append((total, np.frombuffer(_joined(ids), np.int32)))
                continue
            for total, start, cost, own in arcs[at]:
                total += behind
                if len(agenda) == n - len(found):
                    if total >= agenda[-1][0]:
                        continue
                    agenda.pop()
                insort(agenda, (total, start, cost + behind, (own, ids)))
        return found

    def _matches(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Where pieces begin in a text, and which: all places go on by one character at a time while a piece may follow."""
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
        begin, prefix, found = np.arange(len(codes)), np.zeros(len(codes), np.int64), []
        for length in range(int(self.length.max())):
            inside = begin + length < len(codes)
            begin, prefix = begin[inside], prefix[inside]
            step = prefix << CHARACTER_BITS | codes[begin + length]
            k = np.minimum(np.searchsorted(self.steps, step), len(self.steps) - 1)
            known = self.steps[k] == step
            begin, prefix = begin[known], self.step_to[k[known]]
            whole = self.piece[prefix]
            found.append((begin[whole >= 0], whole[whole >= 0]))
        begins, pieces = zip(*found)
        return np.concatenate(begins), np.concatenate(pieces)

    def _search_together(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of the best segmentations of many parts, how many each has, and what the next best one costs more.

        The forward pass goes one character further in all parts at a time. The
        second segmentation leaves the best one, seen from its end, at one place
        for the second best arc there, and is the best from there on.
        """
        text = SEPARATOR.join(parts)
        sizes = np.fromiter(map(len, parts), np.int64, len(parts))
        starts = np.cumsum(sizes + 1) - sizes - 1
        part_of = np.repeat(np.arange(len(parts)), sizes + 1)
        begin, piece = self._matches(text)
        end = begin + self.length[piece]
        unmatched = np.ones(len(part_of), bool)
        unmatched[end] = unmatched[starts] = False
        spelled = np.flatnonzero(unmatched)
        begin, end = np.concatenate([begin, spelled - 1]), np.concatenate([end, spelled])
        cost = np.concatenate([self.cost[piece], np.full(len(spelled), self.unknown)])
        piece = np.concatenate([piece, np.full(len(spelled), -1)])
        depth = end - starts[part_of[end]]
        order = np.argsort((depth * len(part_of) + end) * (LONG_PART + 1) + end - begin)
        end, begin, cost, piece = end[order], begin[order], cost[order], piece[order]

        best, into, gap = np.zeros(len(part_of)), np.zeros(len(part_of), np.int64), np.empty(len(part_of))
        for a, b in pairwise(np.cumsum(np.bincount(depth)).tolist()):
            total = best[begin[a:b]] + cost[a:b]
            heads = np.flatnonzero(np.diff(end[a:b], prepend=-1))
            nodes, low = end[a:b][heads], np.minimum.reduceat(total, heads)
            least = np.flatnonzero(total == np.repeat(low, np.diff(heads, append=b - a)))[::-1]
            into[end[a:b][least]] = a + least  # of equal ones the first, which is written last
            total[into[nodes] - a] = INFINITE
            best[nodes], gap[nodes] = low, np.minimum.reduceat(total, heads) - low

        at, more, chosen = starts + sizes, np.full(len(parts), INFINITE), np.zeros(len(end), bool)
        open_ = np.arange(len(parts))
        while len(open_):
            nodes = at[open_]
            more[open_] = np.minimum(more[open_], gap[nodes])
            chosen[into[nodes]] = True
            at[open_] = begin[into[nodes]]
            open_ = open_[at[open_] > starts[open_]]
        arcs = np.flatnonzero(chosen)
        arcs = arcs[np.argsort(end[arcs])]
        own, ends = piece[arcs], end[arcs]
        written = [self._spelled(text[i - 1]) for i in ends[own < 0].tolist()]
        width = np.ones(len(own), np.int64)
        width[own < 0] = list(map(len, written))
        ids = np.repeat(own, width).astype(np.int32)
        if written:
            ids[ids < 0] = np.concatenate(written)
        return ids, np.bincount(part_of[ends], width, len(parts)).astype(np.int64), more

    def _learn(self) -> None:
        """Search the parts that were numbered since the last time."""
        new = self.parts[len(self.first):]
        length = np.fromiter(map(len, new), np.int64, len(new))
        size, gap, ids = np.empty(len(new), np.int64), np.full(len(new), INFINITE), [self.ids]
        short, long = np.flatnonzero(length <= LONG_PART), np.flatnonzero(length > LONG_PART)
        cuts = np.flatnonzero(np.diff(np.cumsum(length[short]) // JOINT_CHARACTERS)) + 1
        for some in np.split(short, cuts) if len(short) else []:
            found, size[some], gap[some] = self._search_together([new[k] for k in some.tolist()])
            ids.append(found)
        for k in long.tolist():
            (least, found), *others = self.search(new[k], 2)
            size[k], gap[k] = len(found), others[0][0] - least if others else INFINITE
            ids.append(found)
        order = np.concatenate([short, long])
        first = np.empty(len(new), np.int64)
        first[order] = len(self.ids) + np.cumsum(size[order]) - size[order]
        self.ids, self.gap = np.concatenate(ids), np.concatenate([self.gap, gap])
        self.first, self.size = np.concatenate([self.first, first]), np.concatenate([self.size, size])

    def encode(self, texts: Iterable[str | None]) -> list[tuple[float, np.ndarray, list[tuple[float, list[Change]]]]]:
        """For each text score and ids of the best segmentation, and for the next n - 1 their score and where they differ."""
        if self.characters > KEPT_CHARACTERS:
            self._forget()
        split = (PARTS.findall(" " + t) if t else [] for t in texts)
        numbered = [np.fromiter(map(self.__getitem__, parts), np.int32, len(parts)) for parts in split]
        if len(self.parts) > len(self.first):
            self._learn()
        return list(map(self._segmented, numbered))

    def _segmented(self, parts: np.ndarray) -> tuple[float, np.ndarray, list[tuple[float, list[Change]]]]:
        size = self.size[parts]
        ends = np.cumsum(size)
        best = self.ids[np.repeat(self.first[parts] - ends + size, size) + np.arange(size.sum())]
        score = -float(self.cost[best].sum())
        others = []
        for more, changes in self._combined(parts)[1:]:
            others.append((score - more, [(int(ends[k] - size[k]), int(ends[k]), ids) for k, ids in sorted(changes.items())]))
        return score, best, others

    def _combined(self, parts: np.ndarray) -> list[tuple[float, dict[int, np.ndarray]]]:
        """The n cheapest choices of a segmentation for each part: their added cost, and the parts not at their best.

        Only the n - 1 parts whose second choice adds least can differ.
        """
        if self.n == 1:
            return [(0.0, {})]
        gap = self.gap[parts]
        near = np.argpartition(gap, self.n - 2)[: self.n - 1] if len(parts) >= self.n else np.arange(len(parts))
        options = [[(0.0, {})] + [(more, {k: ids}) for more, ids in self._others(int(parts[k]))] for k in near[gap[near] < INFINITE].tolist()]
        sums = ((sum(more for more, _ in c), {k: i for _, x in c for k, i in x.items()}) for c in product(*options))
        return nsmallest(self.n, sums, key=itemgetter(0))

    def _others(self, number: int) -> list[tuple[float, np.ndarray]]:
        """Added cost and ids of the n - 1 segmentations of a part after its best."""
        if number not in self.others:
            best = self.ids[self.first[number] :][: self.size[number]]
            found = self.search(self.parts[number], self.n)
            self.others[number] = [(cost - found[0][0], ids) for cost, ids in found if not np.array_equal(ids, best)][: self.n - 1]
        return self.others[number]

    def decode(self, ids: Iterable[int]) -> str:
        """The text that was encoded."""
        return b"".join(map(self.text.__getitem__, ids))[1:].decode("utf-8", "surrogatepass")


#: Encoders of this worker process, so that the parts they know serve later tasks too.
_ENCODERS: dict[tuple[int, int], Pieces] = {}


def _encoder(model: bytes, n: int) -> Pieces:
    key = hash(model), n
    if key not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[key] = Pieces(model, n)
    return _ENCODERS[key]


def _lists(values: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, values)], dtype=np.int32)
    return pa.ListArray.from_arrays(ends, np.concatenate([np.empty(0, np.int32), *values]))


_MADE = "score double, ids array<int>, others array<struct<score:double,changes:array<struct<first:int,end:int,ids:array<int>>>>>"


def encode(docs: DataFrame, model: bytes, carry: Sequence[str] = ("doc_id",), n: int = N_BEST) -> DataFrame:
    """The n best segmentations of each text.

    Returns `row` (a struct of the columns to carry), score and ids of the
    best one, and `others`: for the next n - 1, as far as the text has them,
    the score and the stretches [first:end] of the ids that they replace.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)
    docs = packed(docs, carry, "text")
    made = StructType.fromDDL(_MADE)
    kind = to_arrow_schema(made).field("others").type

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _encoder(sent.value, n)
        for batch in batches:
            ends = np.cumsum(pc.fill_null(pc.utf8_length(batch["text"]), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
            cuts = np.flatnonzero(np.diff(ends // GROUP_CHARACTERS)) + 1
            for first, end in pairwise([0, *cuts.tolist(), batch.num_rows]):
                if first == end:
                    continue
                scores, ids, others = zip(*pieces.encode(t.as_py() for t in batch["text"][first:end]))
                others = [[{"score": s, "changes": [dict(zip(("first", "end", "ids"), c)) for c in x]} for s, x in o] for o in others]
                yield pa.RecordBatch.from_arrays(
                    [batch["row"][first:end], pa.array(scores, pa.float64()), _lists(ids), pa.array(others, kind)],
                    names=["row", "score", "ids", "others"])

    return docs.mapInArrow(run, StructType([docs.schema["row"], *made]))


def decode(encoded: DataFrame, model: bytes, carry: Sequence[str] = ("doc_id",)) -> DataFrame:
    """`row` (a struct of the columns to carry) and the text that the `ids` of each row stand for; null ids give null."""
    sent = encoded.sparkSession.sparkContext.broadcast(model)

    def make():
        pieces = _encoder(sent.value, N_BEST)
        return lambda ids: [[None if i is None else pieces.decode(i) for i in ids]]
    return add_columns(packed(encoded, carry, "ids"), make, "text string")


def _model(folder: str | None) -> bytes:
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        return file.read()


def encoded_documents(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The two best segmentations of every document."""
    return encode(read_table(spark, base_dir, "documents"), _model(tokenizer_dir)).select("row.*", "score", "ids", "others")


def encode_kept(spark: SparkSession, docs: DataFrame, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Documents as ids of pieces, with their other columns; a column `ids` that they have already is replaced."""
    kept = [c for c in docs.columns if c not in ("text", "ids")]
    return encode(docs, _model(tokenizer_dir), kept, n=1).select("row.*", "ids")
