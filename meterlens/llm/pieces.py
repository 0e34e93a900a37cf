"""N-best SentencePiece segmentation over the lattice of pieces, and decoding.

A forward Viterbi pass gives the best score from a word's start to each of its places. Read from the
end, these scores are exact estimates of what is left, so a backward A-star search delivers the
segmentations in order of their scores. No piece spans a blank, a line feed or a tab, so words are
segmented one by one; of the next-best segmentations of a text only few words' alternatives can be part.
"""

from __future__ import annotations

import heapq
import os
import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlens.llm.shared import read

MODEL = "piece_bpe_32k.model"
#: The character that stands for a blank in pieces.
BLANK = "▁"
#: Stands for that character itself in a text: a lone surrogate, which no text holds and no piece spells.
REAL_BLANK = "\ud800"
#: Words whose segmentation a task remembers, and as many that it has met before those.
REMEMBERED = 300_000
#: Added to a piece's rank before its frequency is taken to fall with it.
RANK_SHIFT = 1000
#: Steps of a score from one whole number to the next.
STEPS = 1 << 20
#: Pieces with scores as low as this are listed but never used, unless they are single characters.
UNUSED = -1e8
#: Segmentations of each text.
N_BEST = 3

WORDS = re.compile(r" ?[^ \n\t]+|[ \n\t]")
_NEVER = float("-inf")


@dataclass
class Vocabulary:
    """Pieces with their scores; characters without a piece are spelled in bytes at ``byte_score`` each."""

    pieces: list[str]
    scores: list[float]
    first_byte: int
    edges: dict[str, tuple[int, float] | None] = field(default_factory=dict)
    #: The same as a tree by characters: score and number of the piece that ends here, if any, and what may follow.
    tree: dict[str, list] = field(default_factory=dict)

    def __post_init__(self) -> None:
        usable = range(self.first_byte + 256, len(self.pieces))
        known = {self.pieces[i]: (i, self.scores[i]) for i in usable if self.scores[i] > UNUSED}
        self.byte_score = min((s for _, s in known.values()), default=0.0) - 10
        # Beginnings of pieces lead on to longer ones and are None if they aren't pieces themselves.
        self.spelled = (-1, self.byte_score)
        self.edges = {piece[:n]: None for piece in known for n in range(2, len(piece))}
        self.edges |= {piece[0]: self.spelled for piece in known} | known
        for piece in sorted(self.edges, key=len):
            below = self.tree
            for char in piece[:-1]:
                below = below[char][2]
            number, score = self.edges[piece] or (None, None)
            below[piece[-1]] = [score, number, {}]

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        """Read a SentencePiece model file with byte fallback."""
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        scores = np.array([model.get_score(i) for i in range(len(pieces))])
        first = pieces.index("<0x00>")
        listed = np.arange(len(scores)) >= first + 256
        scored = np.flatnonzero((scores > UNUSED) & listed)
        if np.array_equal(-scores[scored], scored - (first + 256)):
            # A model of merges has ranks for scores. Pieces about as frequent as Zipf's law has it at their
            # ranks have these probabilities.
            single = np.array([len(piece) == 1 for piece in pieces])
            usable = np.flatnonzero(((scores > UNUSED) | single) & listed)
            shares = 1 / (RANK_SHIFT + usable - (first + 256))
            scores[usable] = np.log(shares / shares.sum())
        # In steps of a power of two, sums are exact and equally good segmentations tie.
        scores = np.round(scores * STEPS) / STEPS
        return cls(pieces, scores.tolist(), first)

    def spell(self, char: str) -> list[int]:
        return [self.first_byte + b for b in (BLANK if char == REAL_BLANK else char).encode()]


def lattice(word: str, vocabulary: Vocabulary) -> Iterator[tuple[int, int, float]]:
    """All edges of a word, by start: (start, end, score)."""
    look_up, size = vocabulary.edges.get, len(word)
    for start in range(size):
        end, edge = start + 1, look_up(word[start], vocabulary.spelled)
        while edge != 0:
            if edge:
                yield start, end, edge[1]
            end += 1
            edge = look_up(word[start:end], 0) if end <= size else 0


def forward(word: str, vocabulary: Vocabulary) -> tuple[list[float], list[int], list[int], float]:
    """Best score to each place, the place before it and the piece between, and how much worse the runner-up is.

    This runs for every distinct word of a corpus, so it walks the lattice itself.
    """
    look_up, size, unknown = vocabulary.tree.get, len(word), (vocabulary.byte_score, -1, {})
    best, second = [0.0] + [_NEVER] * size, [_NEVER] * (size + 1)
    before, piece = [0] * (size + 1), [0] * (size + 1)
    for start in range(size):
        here, other = best[start], second[start]
        score, number, below = look_up(word[start], unknown)
        end = start + 1
        while True:
            if score is not None:
                new = here + score
                if new > best[end]:
                    if best[end] > second[end]:
                        second[end] = best[end]
                    best[end], before[end], piece[end] = new, start, number
                elif new > second[end]:
                    second[end] = new
                if other + score > second[end]:
                    second[end] = other + score
            if end == size or word[end] not in below:
                break
            score, number, below = below[word[end]]
            end += 1
    return best, before, piece, best[size] - second[size]


def ids_along(word: str, cuts: list[int], vocabulary: Vocabulary) -> list[int]:
    look_up, spelled = vocabulary.edges.get, vocabulary.spelled
    found = [look_up(word[start:end], spelled)[0] for start, end in zip(cuts, cuts[1:], strict=False)]
    if -1 in found:
        chars = [vocabulary.spell(word[start]) if i < 0 else [i] for start, i in zip(cuts, found, strict=False)]
        found = [i for ids in chars for i in ids]
    return found


def n_best(word: str, vocabulary: Vocabulary, n: int) -> list[tuple[float, list[int]]]:
    """The ``n`` best segmentations of a word, best first, by A-star search from its end."""
    best = forward(word, vocabulary)[0]
    into: list[list[tuple[int, float]]] = [[] for _ in range(len(word) + 1)]
    for start, end, score in lattice(word, vocabulary):
        into[end].append((start, score))
    # Of equally good ways the one nearest to the start goes on first, so ties don't multiply.
    order = count()
    queue = [(-best[-1], len(word), next(order), 0.0, None)]
    found = []
    while queue and len(found) < n:
        cost, cut, _, behind, after = heapq.heappop(queue)
        way = (cut, after)
        if cut == 0:
            cuts = []
            while way:
                cuts.append(way[0])
                way = way[1]
            found.append((-cost, ids_along(word, cuts, vocabulary)))
            continue
        for start, score in into[cut]:
            heapq.heappush(queue, (-(best[start] + score + behind), start, next(order), behind + score, way))
    return found


class Encoder:
    """Segments texts and remembers words."""

    def __init__(self, vocabulary: Vocabulary, n: int = N_BEST) -> None:
        self.vocabulary, self.n = vocabulary, n
        self.known: dict[str, tuple[bytes, float, float]] = {}
        self.earlier: dict[str, tuple[bytes, float, float]] = {}
        self.others: dict[str, list[tuple[float, list[int]]]] = {}

    def learn(self, word: str) -> tuple[bytes, float, float]:
        """The word's ids, their score and how much worse the runner-up is."""
        form = self.form(word)
        best, before, piece, gap = forward(form, self.vocabulary)
        ids, at = [], len(form)
        while at:
            if piece[at] < 0:
                ids += reversed(self.vocabulary.spell(form[at - 1]))
            else:
                ids.append(piece[at])
            at = before[at]
        return array("i", reversed(ids)).tobytes(), best[-1], gap

    @staticmethod
    def form(word: str) -> str:
        """A word as pieces spell it."""
        if BLANK in word:
            word = word.replace(BLANK, REAL_BLANK)
        return word.replace(" ", BLANK)

    def encode(self, text: str) -> tuple[np.ndarray, float, list[tuple[float, list[tuple[int, int, list[int]]]]]]:
        """Piece ids of the best segmentation, its score, and the next best ones.

        Each of these is a score and its changes: at which id, how many ids, and which instead.
        """
        words = WORDS.findall(" " + text)
        if len(self.known) > REMEMBERED:
            self.known, self.earlier, self.others = {}, self.known, {}
        for word in set(words).difference(self.known):
            self.known[word] = self.earlier.get(word) or self.learn(word)
        found = list(map(self.known.__getitem__, words))
        ids = np.frombuffer(b"".join([x[0] for x in found]), np.int32)
        return ids, sum([x[1] for x in found]), self.next_best(words, found)

    def next_best(self, words: list[str], parts: list[tuple[bytes, float, float]]) -> list:
        if self.n < 2:
            return []
        score = sum([x[1] for x in parts])
        nearest = heapq.nsmallest(self.n - 1, zip([x[2] for x in parts], range(len(words)), strict=True))
        ways: list[tuple[float, tuple]] = [(0.0, ())]
        for _, place in nearest:
            others = self.others.get(words[place])
            if others is None:
                others = self.others[words[place]] = n_best(self.form(words[place]), self.vocabulary, self.n)
            top = others[0][0]
            more = [(loss + top - s, (*changes, (place, ids))) for loss, changes in ways for s, ids in others[1:]]
            ways = heapq.nsmallest(self.n, ways + more, key=lambda way: way[0])
        found = []
        for loss, changes in ways[1:]:
            edits = [(sum(len(x[0]) for x in parts[:at]) // 4, len(parts[at][0]) // 4, ids) for at, ids in sorted(changes)]
            found.append((score - loss, edits))
        return found


def decode(ids: np.ndarray | list[int], vocabulary: Vocabulary) -> str:
    """The text that was encoded, exactly."""
    first, found, raw = vocabulary.first_byte, [], bytearray()
    for i in ids:
        if first <= i < first + 256:
            raw.append(i - first)
            continue
        if raw:
            found.append(raw.decode())
            raw = bytearray()
        found.append(vocabulary.pieces[i].replace(BLANK, " "))
    found.append(raw.decode())
    return "".join(found)[1:]


RESULT = (
    "doc_id long, ids array<int>, score double, "
    "next_best array<struct<score: double, changes: array<struct<at: int, length: int, ids: array<int>>>>>"
)
_NEXT = pa.list_(
    pa.struct(
        [
            ("score", pa.float64()),
            ("changes", pa.list_(pa.struct([("at", pa.int32()), ("length", pa.int32()), ("ids", pa.list_(pa.int32()))]))),
        ]
    )
)


def encode_texts(docs: DataFrame, vocabulary: Vocabulary, n: int = N_BEST) -> DataFrame:
    """Each document's best segmentation and the ``n - 1`` next best: ``doc_id``, ``ids``, ``score``, ``next_best``.

    ``next_best`` holds, for each, its score and how it differs from ``ids``; there are fewer where a text
    has no more segmentations. A null text has null ids; an empty one has one piece, the blank before it.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(shared.value, n)
        for batch in batches:
            for start in range(0, batch.num_rows, 200):
                part = batch.slice(start, 200)
                found = [None if text is None else encoder.encode(text) for text in part.column("text").to_pylist()]
                sizes = [len(x[0]) if x else 0 for x in found]
                offsets = pa.array(np.cumsum([0, *sizes]), pa.int32())
                flat = np.concatenate([np.empty(0, np.int32), *(x[0] for x in found if x)])
                missing = pa.array([x is None for x in found])
                changes = [x and [{"score": s, "changes": [dict(zip(("at", "length", "ids"), c, strict=True)) for c in e]} for s, e in x[2]] for x in found]
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id"),
                        pa.ListArray.from_arrays(offsets, pa.array(flat), mask=missing),
                        pa.array([x and x[1] for x in found], pa.float64()),
                        pa.array(changes, _NEXT),
                    ],
                    ["doc_id", "ids", "score", "next_best"],
                )

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(run, RESULT)


def model_path(folder: str | None = None) -> str:
    """The model file in ``folder``, which defaults to the environment's TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL)


def encoded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents as piece ids, each with its three best segmentations."""
    return encode_texts(read(spark, sf_dir, "documents"), Vocabulary.load(model_path()))


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents as piece ids, ready for training."""
    return encode_texts(docs, Vocabulary.load(model_path()))
