"""Text quality by positive-unlabelled learning.

Documents known to be good are the trusted positives; all other text is unlabelled, good and bad
mixed. With the share of good documents estimated, the risk of calling bad what is good can be
subtracted from the unlabelled risk, which leaves that of the bad ones; where the estimate would turn
negative, it is held at zero. The model is additive over bins of simple measures of form.

Every unlabelled document takes part: the documents are dealt into parts of bounded size, a model is
fitted on each part, and the models are averaged.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlens.llm.shared import bounded_sample, in_fold, materialise, matrix, read, text_chunks, word_hashes

#: Trusted good documents that the model is fitted on, about, at most.
TRUSTED_ROWS = 12_000
#: Unlabelled documents in a part, about.
PART_ROWS = 16_000
#: Score from which a document counts as good.
PASS = 0.7
#: Bins of each measure.
BINS = 24
#: Where one bin ends and the next begins, as shares of the documents.
QUANTILES = np.linspace(0, 1, BINS + 1)[1:-1]

#: Kinds of bytes: 0 other, 1 lower case, 2 upper case, 3 digit, 4 full stop or comma, 5 white space, 6 symbol.
_KIND = np.zeros(256, np.uint8)
_KIND[33:127] = 6
_KIND[97:123], _KIND[65:91], _KIND[48:58] = 1, 2, 3
_KIND[[44, 46]] = 4
_KIND[[9, 10, 11, 12, 13, 32]] = 5


def measures(texts: pa.Array) -> np.ndarray:
    """A row for each text: shares of symbols, capitals, digits, stops and other letters among its bytes,
    bytes per word, words (log), share of distinct words, and of words that repeat the one before."""
    texts = texts.cast(pa.large_string())
    _, where, data = texts.buffers()
    bounds = np.frombuffer(where, np.int64, len(texts) + 1, texts.offset * 8)
    raw = np.frombuffer(data or b"", np.uint8)
    hashes, words = word_hashes(texts)
    found = np.zeros((len(texts), 9))
    for i in range(len(texts)):
        size, mine = bounds[i + 1] - bounds[i], hashes[words[i] : words[i + 1]]
        if not len(mine):
            continue
        kinds = np.bincount(_KIND[raw[bounds[i] : bounds[i + 1]]], minlength=7)
        found[i, :5] = kinds[[6, 2, 3, 4, 0]] / size
        found[i, 5:7] = size / len(mine), np.log(len(mine))
        found[i, 7:] = len(np.unique(mine)) / len(mine), np.mean(mine[1:] == mine[:-1]) if len(mine) > 1 else 0
    return found


@dataclass
class Model:
    edges: np.ndarray
    weights: np.ndarray
    bias: float

    def bins(self, x: np.ndarray) -> np.ndarray:
        """The number of each measure's bin, counted on over all measures."""
        return np.stack([np.searchsorted(e, x[:, i], "right") + i * BINS for i, e in enumerate(self.edges)], axis=1)

    def logit(self, x: np.ndarray) -> np.ndarray:
        return self.weights[self.bins(x)].sum(axis=1) + self.bias

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.logit(x)))

    def passing_from(self, expected: float, good: np.ndarray) -> Model:
        """The model with its scores moved so that documents pass from the logit ``expected``, or from the one
        that all but 0.5% of the trusted documents reach, if that is lower."""
        bar = min(expected, np.quantile(self.logit(good), 0.005))
        return Model(self.edges, self.weights, float(self.bias + np.log(PASS / (1 - PASS)) - bar + 1e-9))


def fit(
    good: np.ndarray,
    unlabelled: np.ndarray,
    prior: float,
    edges: np.ndarray | None = None,
    steps: int = 1500,
    rate: float = 0.05,
    penalty: float = 2e-4,
) -> Model:
    """Minimise the non-negative unbiased logistic risk by gradient steps (Adam) over the binned measures.

    Loss is ``prior * E_good[l(+)] + max(0, E_unlabelled[l(-)] - prior * E_good[l(-)])``. Without ``edges``,
    bins are equally full of the given documents.
    """
    if edges is None:
        edges = np.quantile(np.concatenate((good, unlabelled)), QUANTILES, axis=0).T
    model = Model(edges, np.zeros(edges.shape[0] * BINS), 0.0)
    b_good, b_rest = model.bins(good), model.bins(unlabelled)
    theta = np.zeros(len(model.weights) + 1)
    theta[-1] = np.log(prior / (1 - prior))
    mean, square = np.zeros_like(theta), np.zeros_like(theta)

    def gradient(bins: np.ndarray, slope: np.ndarray) -> np.ndarray:
        weights = np.bincount(bins.ravel(), np.repeat(slope, bins.shape[1]), len(theta) - 1)
        return np.append(weights, slope.sum()) / len(bins)

    for step in range(1, steps + 1):
        s_good = 1 / (1 + np.exp(-(theta[b_good].sum(axis=1) + theta[-1])))
        s_rest = 1 / (1 + np.exp(-(theta[b_rest].sum(axis=1) + theta[-1])))
        bad_risk = -np.log1p(-s_rest + 1e-12).mean() + prior * np.log1p(-s_good + 1e-12).mean()
        bad = gradient(b_rest, s_rest) - prior * gradient(b_good, s_good)
        slope = prior * gradient(b_good, s_good - 1) + bad if bad_risk >= 0 else -bad
        slope[:-1] += penalty * theta[:-1]
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        theta -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    model = Model(edges, theta[:-1], float(theta[-1]))
    return model.passing_from(np.quantile(model.logit(unlabelled), 1 - prior), good)


def share_of_good(good: np.ndarray, unlabelled: np.ndarray, edges: np.ndarray) -> float:
    """The share of good documents among unlabelled ones, estimated without any bad example.

    Above any score, unlabelled documents are at least as frequent as the good ones among them. The bound is
    tightest where hardly any bad document scores as high, so the smallest ratio of the two frequencies counts.
    The scores come from a model fitted on the other half of the documents. Too few documents give 0.5.
    """
    if min(len(good), len(unlabelled)) < 2:
        return 0.5
    found = []
    for i in (0, 1):
        model = fit(good[i::2], unlabelled[i::2], 0.5, edges, steps=300, penalty=10 / len(good))
        rest, trusted = np.sort(model.logit(unlabelled[1 - i :: 2])), np.sort(model.logit(good[1 - i :: 2]))
        marks = np.quantile(trusted, np.linspace(0.01, 0.5, 50))
        above = [1 - np.searchsorted(x, marks) / len(x) for x in (rest, trusted)]
        found.append(np.min(above[0] / above[1]))
    return float(np.clip(np.mean(found), 0.02, 0.98))


def measure_texts(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``measures`` of each document; null for null and empty texts and those without words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in text_chunks(batch.column("text")):
                x = measures(texts)
                rows = pa.array([row if row[5] > 0 else None for row in x], pa.list_(pa.float64()))
                ids = batch.column("doc_id").slice(start, len(texts))
                yield pa.RecordBatch.from_arrays([ids, rows], ["doc_id", "measures"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(run, "doc_id long, measures array<double>")


def learn(measured: DataFrame, labels: DataFrame) -> Model | None:
    """Fit on trusted good documents and all measured ones; None if there are no good ones.

    Of the labels, only those of good documents are used (``quality`` 1 in all rows of a document). The bins,
    the share of good documents and the score from which a document passes come from all measured documents.
    """
    known = labels.where("quality is not null and doc_id is not null").groupBy("doc_id").agg(F.min("quality").alias("q"))
    trusted = bounded_sample(known.where("q = 1").select("doc_id"), TRUSTED_ROWS, "doc_id")
    measured = measured.where("measures is not null")
    found = measured.join(F.broadcast(trusted), "doc_id").select("measures").toArrow()
    if not found.num_rows:
        return None
    good = matrix(found.column("measures"))
    width = good.shape[1]
    quantiles = [F.percentile_approx(F.col("measures")[i], QUANTILES.tolist()).alias(f"m{i}") for i in range(width)]
    total, *edges = measured.agg(F.count(F.lit(1)), *quantiles).first()
    edges = np.array(edges)

    def fit_part(part: pa.Table) -> pa.Table:
        rest = matrix(part.column("measures"))
        prior = share_of_good(good, rest, edges)
        model = fit(good, rest, prior, edges)
        return pa.table({"rows": [len(rest)], "fitted": [[*model.weights, model.bias, prior]]})

    part = F.pmod(F.xxhash64("doc_id", "measures"), F.lit(-(-total // PART_ROWS)))
    parts = measured.select("measures", part.alias("part")).groupBy("part")
    fitted = parts.applyInArrow(fit_part, "rows long, fitted array<double>").select("rows", F.posexplode("fitted"))
    means = fitted.groupBy("pos").agg(F.sum(F.col("col") * F.col("rows")) / F.sum("rows")).orderBy("pos").collect()
    *weights, bias, prior = [row[1] for row in means]
    model = Model(edges, np.array(weights), bias)
    logits = _per_document(measured, model.logit)
    return model.passing_from(logits.agg(F.percentile_approx("score", 1 - prior)).first()[0], good)


def _per_document(measured: DataFrame, value: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
    """``doc_id`` and, as ``score``, the value that the function gives to the document's measures."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                scores = pa.array(value(matrix(batch.column("measures"))), pa.float64())
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), scores], ["doc_id", "score"])

    return measured.select("doc_id", "measures").mapInArrow(run, "doc_id long, score double")


def score_documents(measured: DataFrame, model: Model | None) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of each measured document; those without measures get 0.

    Without a model every score is 0.
    """
    nothing = F.lit(0.0).alias("score")
    if model is None:
        return measured.select("doc_id", nothing)
    scored = _per_document(measured.where("measures is not null"), model.score)
    return scored.unionByName(measured.where("measures is null").select("doc_id", nothing))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of every document; a quarter of the documents is held out from learning."""
    held_out = in_fold(F.col("doc_id"), 4, 2)
    measured = materialise(measure_texts(read(spark, sf_dir, "documents")), "measures")
    model = learn(measured.where(~held_out), read(spark, sf_dir, "labels").where(~held_out))
    return score_documents(measured, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= PASS).cast("int").alias("predicted")
    )
