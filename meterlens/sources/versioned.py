"""Replacing derived tables so that a failed run leaves the previous version readable.

Each write goes to a new version folder ``<base>/<name>/v=<run>``. Once it is complete, a commit record
that names it is added under ``<base>/<name>/commits``. Nothing is ever overwritten: the newest record
counts, so readers see either the old or the new version, wherever a run stops.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def write_version(df: DataFrame, base: str, name: str, run_id: str) -> int:
    """Write ``df`` as a new version of table ``name``, commit it, return the row count."""
    spark = df.sparkSession
    obs = Observation(f"{name}_{run_id}")
    folder = f"{base.rstrip('/')}/{name}/v={run_id}"
    df.observe(obs, F.count(F.lit(1)).alias("n")).write.mode("overwrite").parquet(folder)
    rows = int(obs.get["n"])
    record = f"{base.rstrip('/')}/{name}/commits/at={time.time_ns()}"
    spark.createDataFrame([(run_id,)], "value string").coalesce(1).write.text(record)
    return rows


def read_current(spark: SparkSession, base: str, name: str) -> DataFrame:
    """The version of table ``name`` that was committed last."""
    commits = spark.read.text(f"{base.rstrip('/')}/{name}/commits")
    run_id = commits.orderBy(F.desc("at")).first()["value"]
    return spark.read.parquet(f"{base.rstrip('/')}/{name}/v={run_id}")
