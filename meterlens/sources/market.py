"""Landed market feeds (day-ahead prices, grid load, generation) and their CSV export.

Every feed carries its time as text with a UTC offset. ``load_market_series`` binds each feed's
columns by name, parses the offset time to an instant and stacks the feeds into one long table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType, TimestampType

from meterlens.functions import parse_offset_instant

# Value column of each landed feed, by series kind.
FEEDS = {
    "price": ("day_ahead_prices", "price_eur_mwh"),
    "load": ("grid_load", "load_mw"),
    "generation": ("generation", "generation_mw"),
}

# Declared schema of the long market table.
SERIES_SCHEMA = StructType(
    [
        StructField("kind", StringType()),
        StructField("area", StringType()),
        StructField("psr_type", StringType()),
        StructField("generation_type", StringType()),
        StructField("ts", TimestampType()),
        StructField("value", DoubleType()),
    ]
)


def feed_series(df: DataFrame, kind: str, value_col: str) -> DataFrame:
    """One landed feed as long rows; rows whose time text does not parse are left out."""
    has_type = "psr_type" in df.columns
    out = df.select(
        F.lit(kind).alias("kind"),
        F.col("area").cast("string").alias("area"),
        (F.col("psr_type") if has_type else F.lit(None)).cast("string").alias("psr_type"),
        (F.col("generation_type") if "generation_type" in df.columns else F.lit(None)).cast("string").alias("generation_type"),
        parse_offset_instant(F.col("ts_text")).alias("ts"),
        F.col(value_col).cast("double").alias("value"),
    )
    return out.where(F.col("ts").isNotNull())


def load_market_series(prices: DataFrame, load: DataFrame, generation: DataFrame) -> DataFrame:
    """Stack the three feeds into ``kind, area, psr_type, generation_type, ts, value``.

    Rows equal in (kind, area, psr_type, ts, value) after parsing count once, so the same instant
    written with two offsets is one row; a non-NULL generation label is kept when any copy has one.
    """
    stacked = (
        feed_series(prices, "price", FEEDS["price"][1])
        .unionByName(feed_series(load, "load", FEEDS["load"][1]))
        .unionByName(feed_series(generation, "generation", FEEDS["generation"][1]))
    )
    return (
        stacked.groupBy("kind", "area", "psr_type", "ts", "value")
        .agg(F.max("generation_type").alias("generation_type"))
        .select(*[f.name for f in SERIES_SCHEMA.fields])
    )


def read_market_csv(spark: SparkSession, paths: list[str] | str, value_col: str, kind: str) -> DataFrame:
    """Read headed market CSV files (offset times as text) as long rows of one kind."""
    raw = spark.read.option("header", True).option("inferSchema", False).csv(paths)
    return feed_series(raw, kind, value_col)


def read_market_series(spark: SparkSession, paths: list[str] | str, kind: str) -> DataFrame:
    """Read landed price, load or generation CSV files (``kind``) as long rows with instants."""
    if kind not in FEEDS:
        raise ValueError(f"kind must be one of {sorted(FEEDS)}")
    return read_market_csv(spark, paths, FEEDS[kind][1], kind)


def export_series_csv(series: DataFrame, path: str) -> DataFrame:
    """Write every (kind, area, psr_type) series as headed CSV in its own folder.

    Folders are ``kind=<k>/area=<a>/psr_type=<p>``; with dynamic partition overwrite only the
    folders of series present in ``series`` are replaced, and an empty series writes nothing.
    Returns the rows per series of this export, whatever else ``path`` holds.
    """
    # One writer task and one file per series: a series is one area's feed of one kind and type
    # at hourly or quarter-hourly resolution, so its size is set by the time span it covers.
    (
        series.select(
            "kind",
            "area",
            "psr_type",
            "generation_type",
            F.date_format("ts", "yyyy-MM-dd'T'HH:mm:ssXXX").alias("ts"),
            "value",
        )
        .repartition("kind", "area", "psr_type")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("kind", "area", "psr_type")
        .option("header", True)
        .csv(path)
    )
    return series.groupBy("kind", "area", "psr_type").agg(F.count(F.lit(1)).alias("n_rows"))
