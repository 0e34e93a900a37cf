"""Language identification by rank-order profiles of letter n-grams.

A profile lists the most frequent n-grams (1 to 3 letters, words padded with a blank) by rank. A text
is as far from a language as its own most frequent n-grams are out of place in that profile.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterlens.llm.shared import in_fold, read

#: N-grams in a profile, and the distance of one that a profile lacks.
PROFILE = 300
#: Documents of each language that profiles are learned from, about.
DOCS_PER_LANGUAGE = 3000
UNKNOWN = "und"

_BLANK = np.uint64(32)


@cache
def _letters() -> np.ndarray:
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def ngrams(text: str) -> np.ndarray:
    """All 1- to 3-grams of the lower-case letters, 21 bits a letter; empty if the text has no letter."""
    points = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), "<u4")
    points = np.where(_letters()[points], points, 32).astype(np.uint64)
    points = np.concatenate(([_BLANK], points, [_BLANK]))
    points = points[np.concatenate(([True], (points[1:] != _BLANK) | (points[:-1] != _BLANK)))]
    if len(points) < 2:
        return np.empty(0, np.uint64)
    if points[-1] != _BLANK:
        points = np.append(points, _BLANK)
    two = (points[:-1] << np.uint64(21)) | points[1:]
    three = ((two[:-1] << np.uint64(21)) | points[2:])[points[1:-1] != _BLANK]
    return np.concatenate((points[points != _BLANK], two, three))


def ranked(text: str) -> np.ndarray:
    """The text's most frequent n-grams, most frequent first, ties by letters."""
    grams, counts = np.unique(ngrams(text), return_counts=True)
    return grams[np.argsort(-counts, kind="stable")[:PROFILE]]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in (whole.slice(start, 200) for whole in batches for start in range(0, whole.num_rows, 200)):
        by_lang: dict[str, list[np.ndarray]] = {}
        for text, lang in zip(batch.column("text").to_pylist(), batch.column("lang").to_pylist(), strict=True):
            by_lang.setdefault(lang, []).append(np.stack(np.unique(ngrams(text), return_counts=True)).astype(np.uint64))
        for lang, found in by_lang.items():
            grams, counts = np.concatenate(found, axis=1)
            grams, place = np.unique(grams, return_inverse=True)
            counts = np.bincount(place, counts, len(grams)).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(grams)), pa.array(grams.view(np.int64)), pa.array(counts)],
                ["lang", "gram", "n"],
            )


def learn_profiles(docs: DataFrame, docs_per_language: int = DOCS_PER_LANGUAGE) -> dict[str, np.ndarray]:
    """The ranked n-grams of each language in ``lang``, from about ``docs_per_language`` documents each.

    Rows without text or language teach nothing.
    """
    known = docs.where("text is not null and lang is not null").select("doc_id", "text", "lang")
    counts = {r.lang: r["count"] for r in known.groupBy("lang").count().collect()}
    if not counts:
        return {}
    shares = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, docs_per_language / n))])
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < shares[F.col("lang")] * (1 << 20))
    grams = chosen.mapInArrow(_count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    profiles: dict[str, list[int]] = {}
    for row in grams.withColumn("place", place).where(F.col("place") <= PROFILE).orderBy("lang", "place").collect():
        profiles.setdefault(row.lang, []).append(row.gram)
    return {lang: np.array(found, np.int64).view(np.uint64) for lang, found in profiles.items()}


def _predict(profiles: dict[str, np.ndarray]):
    languages = sorted(profiles)
    by_gram = {lang: np.argsort(profiles[lang]) for lang in languages}
    ordered = {lang: profiles[lang][by_gram[lang]] for lang in languages}

    def out_of_place(mine: np.ndarray, lang: str) -> int:
        at = np.minimum(np.searchsorted(ordered[lang], mine), len(ordered[lang]) - 1)
        apart = np.abs(by_gram[lang][at] - np.arange(len(mine)))
        return int(np.where(ordered[lang][at] == mine, apart, PROFILE).sum())

    def one(text: str | None) -> tuple[str, float]:
        mine = ranked(text or "")
        if not len(mine) or not languages:
            return UNKNOWN, 0.0
        distances = sorted((out_of_place(mine, lang), lang) for lang in languages)
        farthest = distances[1][0] if len(distances) > 1 else PROFILE * len(mine)
        return distances[0][1], 1 - distances[0][0] / farthest if farthest else 0.0

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [one(text.as_py()) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [
                    *(batch.column(i) for i in range(batch.num_columns) if batch.schema.names[i] != "text"),
                    pa.array([x[0] for x in found], pa.string()),
                    pa.array([x[1] for x in found], pa.float64()),
                ],
                [*(n for n in batch.schema.names if n != "text"), "lang_pred", "score"],
            )

    return run


def identify(docs: DataFrame, profiles: dict[str, np.ndarray]) -> DataFrame:
    """Each document's language: ``doc_id``, ``lang_pred``, ``score``.

    The score is how much nearer the language is than the runner-up, from 0 (a tie, which goes to the
    name that sorts first) to 1. A text that is null or has no letter is ``und`` with score 0, and so
    is every text if there are no profiles.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(_predict(profiles), "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, from profiles learned on three of four parts; the fourth is held out."""
    docs = read(spark, sf_dir, "documents")
    held_out = in_fold(F.col("doc_id"), 4, 2)
    found = identify(docs, learn_profiles(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language, with ``lang`` set to the one found; those without any letters go."""
    predict = _predict(learn_profiles(docs))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = next(predict(iter([batch.select(["text"])])))
            yield batch.set_column(batch.schema.get_field_index("lang"), "lang", found.column("lang_pred"))

    return docs.mapInArrow(run, docs.schema).where(F.col("lang") != UNKNOWN)
