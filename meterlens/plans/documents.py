"""Table-level jobs over raw XML market documents."""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession

from meterlens.session import scratch_dir

from meterlens.sources import documents as dc
from meterlens.sources.tables import read_table, spread
from meterlens.sources.versioned import read_current, write_version

log = logging.getLogger(__name__)


def extract_xml_points(spark: SparkSession, root: str) -> DataFrame:
    """Preview: the first ten points of the first period of the first series of every document."""
    return dc.preview_points(spread(read_table(spark, root, "market_documents")), limit=10)


def extract_all_xml_points(spark: SparkSession, root: str) -> DataFrame:
    """Every point of every series and period of every document, with its instant."""
    return dc.all_points(spread(read_table(spark, root, "market_documents")))


def summarize_xml_documents(spark: SparkSession, root: str) -> DataFrame:
    """Per document: payload present, malformed, series count, first period's interval and point count."""
    return dc.summarize_documents(spread(read_table(spark, root, "market_documents")))


def merge_market_documents(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """The market series as all documents together have it, later ones correcting earlier ones.

    Replaces the tables ``merged_series`` and ``documents_set_aside`` (with reasons) under ``target``.
    """
    target = target or scratch_dir(spark, "merged-documents")
    documents = read_table(spark, root, "market_documents")
    # The points are written first, so that every document is parsed once for both tables.
    parsed = scratch_dir(spark, "document-points")
    points = dc.all_points(spread(documents), keep=("received_at",))
    points.write.parquet(parsed)
    points = spark.read.schema(points.schema).parquet(parsed)
    run = uuid.uuid4().hex[:12]
    values = write_version(dc.merge_points(points), target, "merged_series", run)
    aside = write_version(dc.documents_without_points(documents, points), target, "documents_set_aside", run)
    log.info("merged %d values, set %d documents aside", values, aside)
    return read_current(spark, target, "merged_series")
