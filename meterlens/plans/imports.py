"""Jobs that load files as their senders lay them out."""

from __future__ import annotations

import logging
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from meterlens.session import scratch_dir
from meterlens.sources import files
from meterlens.sources.versioned import read_current, write_version

log = logging.getLogger(__name__)


def _split(lines: DataFrame, target: str, name: str) -> DataFrame:
    """Replace table ``name`` by the accepted lines and ``<name>_rejected`` by the others; return the former."""
    spark = lines.sparkSession
    # Lines are parsed once; both tables are cut from what was written.
    parsed = scratch_dir(spark, f"{name}-lines")
    lines.write.parquet(parsed)
    lines = spark.read.schema(lines.schema).parquet(parsed)
    run = uuid.uuid4().hex[:12]
    loaded = write_version(lines.where("reason IS NULL").drop("reason", "ts_text"), target, name, run)
    rejected = write_version(lines.where("reason IS NOT NULL"), target, f"{name}_rejected", run)
    log.info("%s: loaded %d lines, rejected %d", name, loaded, rejected)
    return read_current(spark, target, name)


def import_meter_files(spark: SparkSession, path: str, target: str | None = None) -> DataFrame:
    """Load meter files into table ``raw_readings`` under ``target``; return one reading per plant and hour."""
    target = target or scratch_dir(spark, "meter-files")
    return files.highest_readings(_split(files.meter_lines(spark, path), target, "raw_readings"))


def import_market_files(spark: SparkSession, paths: dict[str, str], target: str | None = None) -> DataFrame:
    """Load market files, in a folder for each kind of series, into one table of distinct values.

    The table ``market_series`` under ``target`` is replaced by all accepted lines.
    """
    target = target or scratch_dir(spark, "market-files")
    lines = reduce(DataFrame.unionByName, (files.market_lines(spark, path, kind) for kind, path in paths.items()))
    return _split(lines, target, "market_series").select("kind", "area", "psr_type", "ts", "value").distinct()
