"""Toxicity by a weighted finite-state grammar over clauses.

Words become symbols: insult, threat, target ("you"), negation, report ("said"). Small transducers
rewrite the symbols of a clause one after the other: negation turns what it denies into a denied
insult or threat, reported speech into a reported one, and the target machine gives the clause its
verdict. They are composed into one machine, so a text is read once. Insult stems and the weight of
each verdict are learned from labelled documents.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlens.llm.shared import in_fold, labelled_sample, read

#: Documents that stems and weights are learned from, at most.
LABELLED_ROWS = 12_000

#: Words with a fixed role in the grammar, in English, German, French and Spanish.
ROLES = {
    "threat": "kill hurt destroy beat stab shoot töten umbringen schlagen tuer frapper matar golpear",
    "target": "you your yours yourself du dich dir euch tu toi te vous usted ustedes",
    "negation": "not never no isn't aren't don't nicht nie kein pas jamais nunca jamás",
    "report": "said says wrote called told claimed sagte schrieb nannte dit écrit dijo escribió llamó",
}
#: Insults known before any label is seen; labels may overrule them.
INSULTS = "idiot moron stupid loser scum worthless pathetic disgusting"
#: Verdicts on a clause, with the toxic and clean documents that each counts as having had before any label.
PRIOR = {"insult": (4, 1), "insult to target": (6, 1), "threat": (4, 1), "denied": (1, 1), "reported": (1, 1)}

#: Letters in an insult stem.
STEM = range(4, 10)

WORDS = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?|[.!?;:\n]")
_END = frozenset(".!?;:\n")


@dataclass
class Transducer:
    """(state, symbol) -> (next state, symbol written). What is not listed passes through unchanged."""

    moves: dict[tuple, tuple] = field(default_factory=dict)
    start: object = 0

    def step(self, state: object, symbol: str | None) -> tuple:
        return self.moves.get((state, symbol), (state, symbol)) if symbol else (state, None)

    def then(self, other: Transducer, symbols: Iterable[str]) -> Transducer:
        """The machine that feeds what this one writes to ``other``."""
        start = (self.start, other.start)
        moves, queue, seen = {}, [start], {start}
        while queue:
            state = queue.pop()
            for symbol in symbols:
                first, written = self.step(state[0], symbol)
                second, result = other.step(state[1], written)
                moves[state, symbol] = ((first, second), result)
                if (first, second) not in seen:
                    seen.add((first, second))
                    queue.append((first, second))
        return Transducer(moves, start)


def grammar() -> Transducer:
    """Negation, then reported speech, then the target, composed; ``end`` makes it write the clause's verdict."""
    harms = ("insult", "threat")
    negation = Transducer({(0, "negation"): (1, None), (1, "negation"): (0, None), (1, "end"): (0, "end")})
    negation.moves |= {(1, harm): (0, "denied") for harm in harms}
    report = Transducer({(0, "report"): (1, None), (1, "end"): (0, "end")})
    report.moves |= {(1, harm): (1, "reported") for harm in harms}
    # The last machine's state: whether a target was named, and the gravest thing said so far.
    rank = [None, "denied", "reported", "threat", "insult"]
    target = Transducer(start=(False, None))
    for named in (False, True):
        for worst in rank:
            target.moves[(named, worst), "target"] = ((True, worst), None)
            for said in rank[1:]:
                target.moves[(named, worst), said] = ((named, max(worst, said, key=rank.index)), None)
            verdict = {"insult": "insult to target" if named else "insult", "threat": "threat" if named else None}
            target.moves[(named, worst), "end"] = ((False, None), verdict.get(worst, worst))
    symbols = (*harms, "target", "negation", "report", "end")
    return negation.then(report, symbols).then(target, symbols)


class Scorer:
    """The grammar with learned stems and weights."""

    def __init__(self, stems: Iterable[str], weights: dict[str, float], silent: float) -> None:
        self.stems, self.weights, self.silent = frozenset(stems), weights, silent
        self.lengths = sorted({len(s) for s in self.stems})
        self.roles = {word: role for role, words in ROLES.items() for word in words.split()}
        self.machine = grammar()

    def symbol(self, word: str) -> str | None:
        if word in _END:
            return "end"
        if any(word[:n] in self.stems for n in self.lengths):
            return "insult"
        return self.roles.get(word)

    def verdicts(self, text: str) -> Counter[str]:
        """How many clauses of the text got each verdict."""
        words = WORDS.findall(text.lower())
        symbols = {word: symbol for word in set(words) if (symbol := self.symbol(word))}
        if not {"insult", "threat"} & set(symbols.values()):
            return Counter()
        found: Counter[str] = Counter()
        state = self.machine.start
        for word in (*words, "."):
            if word in symbols or word == ".":
                state, verdict = self.machine.step(state, symbols.get(word, "end"))
                if verdict:
                    found[verdict] += 1
        return found

    def score(self, text: str | None) -> float:
        """The chance that some clause is toxic, each clause taken by itself."""
        found = self.verdicts(text or "")
        clean = 1.0
        for verdict, clauses in found.items():
            clean *= (1 - self.weights[verdict]) ** clauses
        return 1 - clean if found else self.silent


def learn_stems(texts: list[str], toxic: np.ndarray) -> list[str]:
    """The stems that mark toxic documents: too often in them for chance, given how many stems are tried.

    Of the stems that qualify, each in turn that covers most documents not covered yet is taken.
    """
    words = [set(WORDS.findall(text.lower())) for text in texts]

    def stems_of(found: set[str]) -> set[str]:
        return {word[:n] for word in found for n in STEM if len(word) >= n}

    bad, clean = Counter(), Counter()
    for found, label in zip(words, toxic, strict=True):
        if label:
            bad.update(stems_of(found))
    starts = {stem[:4] for stem, n in bad.items() if n > 2}
    for found, label in zip(words, toxic, strict=True):
        if not label:
            clean.update(stems_of({word for word in found if word[:4] in starts}))
    base = min(max(toxic.mean(), 1e-3), 0.9) if len(toxic) else 0.5
    trials = np.log(20 * max(1, len(bad)))

    def marks(stem: str) -> bool:
        n = bad[stem] + clean[stem]
        share = bad[stem] / n
        if share < 0.9:
            return False
        surprise = share * np.log(share / base) + (1 - share) * np.log(max(1 - share, 1e-12) / (1 - base))
        return n * surprise > trials

    good = {stem for stem, n in bad.items() if n > 2 and marks(stem)}
    left = [stems_of(found) for found, label in zip(words, toxic, strict=True) if label]
    chosen = [w for w in INSULTS.split() if clean[w] <= bad[w] + 2]
    left = [stems & good for stems in left if not any(w in stems for w in chosen)]
    while left := [stems for stems in left if stems]:
        cover = Counter(stem for stems in left for stem in stems)
        best = min(cover, key=lambda stem: (-cover[stem], clean[stem], len(stem), stem))
        chosen.append(best)
        left = [stems for stems in left if best not in stems]
    return chosen


def learn(texts: list[str], toxic: np.ndarray) -> Scorer:
    """Learn stems, then each verdict's weight: the share of toxic ones among documents with such a clause."""
    stems = learn_stems(texts, toxic)
    bare = Scorer(stems, {}, 0.0)
    counts = {verdict: list(prior) for verdict, prior in PRIOR.items()}
    silent = [1, 20]
    for text, label in zip(texts, toxic, strict=True):
        found = bare.verdicts(text)
        for verdict in found:
            counts[verdict][0 if label else 1] += 1
        if not found:
            silent[0 if label else 1] += 1
    weights = {verdict: bad / (bad + clean) for verdict, (bad, clean) in counts.items()}
    return Scorer(stems, weights, min(0.49, silent[0] / sum(silent)))


def score_texts(docs: DataFrame, scorer: Scorer) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of each document.

    Null and empty texts, and texts without a matched clause, get the small share of toxic documents
    among labelled ones without such a clause.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [scorer.score(text.as_py()) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(scores, pa.float64())], ["doc_id", "score"]
            )

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(run, "doc_id long, score double")


def toxic_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the documents is held out from learning."""
    docs = read(spark, sf_dir, "documents")
    held_out = in_fold(F.col("doc_id"), 5, 0)
    sample = labelled_sample(docs, read(spark, sf_dir, "labels").where(~held_out), "toxic", LABELLED_ROWS)
    scorer = learn(sample.column("text").to_pylist(), sample.column("label").to_numpy())
    scored = score_texts(docs, scorer)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
