"""Reading landed tables and replacing derived ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Full scan of the landed Parquet table ``name`` under folder ``root``.

    Column pruning and filter pushdown reach the Parquet reader through Catalyst, so callers
    select only what they use.
    """
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def read_catalog_table(spark: SparkSession, name: str) -> DataFrame:
    """Full scan of a table registered in the session catalog (``database.table`` or ``table``)."""
    return spark.table(name)


def overwrite_table(df: DataFrame, name: str, schema: StructType | None = None) -> int:
    """Replace catalog table ``name`` with ``df`` and return the number of rows written.

    The database is created when absent, ``schema`` (if given) is applied by column name with
    ``DataFrame.to`` so that a frame with extra, missing or reordered columns fails or is aligned
    before anything is written, and the row count is observed during the write.
    """
    from pyspark.sql import Observation
    from pyspark.sql import functions as F

    spark = df.sparkSession
    if "." in name:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {name.rsplit('.', 1)[0]}")
    out = df.to(schema) if schema is not None else df
    obs = Observation()
    out.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").format("parquet").saveAsTable(name)
    return int(obs.get["rows"])


def spread(df: DataFrame) -> DataFrame:
    """Spread rows over the cluster's parallelism when the scan yields fewer partitions.

    For CPU-heavy per-row work (parsing large XML payloads) on a table stored in a few large
    row groups; a table landed as many files already scans in parallel and is returned as is.
    """
    try:
        parallelism = df.sparkSession.sparkContext.defaultParallelism
        partitions = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without a local SparkContext (Spark Connect) keep the scan's own split.
        return df
    if partitions < parallelism:
        return df.repartition(parallelism)
    return df


def overwrite_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> int:
    """Replace the Parquet table at ``path`` with ``df`` and return the number of rows written.

    The row count is taken with ``observe`` during the write itself, so the data is not read twice.
    """
    from pyspark.sql import Observation
    from pyspark.sql import functions as F

    obs = Observation()
    writer = df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return int(obs.get["rows"])
