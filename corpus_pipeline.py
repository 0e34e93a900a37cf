"""The corpus pipeline: from raw documents to training tokens.

Each stage takes what the one before it kept and returns documents; the last returns piece ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterlens.llm import language_id, mixing, ngram_join, pieces, surrogates
from meterlens.llm.shared import materialise, read

STAGES = [
    ("identify languages", language_id.keep_identified),
    ("drop near copies", ngram_join.drop_near_copies),
    ("replace personal data", surrogates.mask_documents),
    ("mix sources", mixing.mix_documents),
    ("encode", pieces.encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table of documents, writing and rereading what each returns."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
