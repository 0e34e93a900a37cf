"""Landing meter deliveries: headed CSV files or a landed table into the typed raw readings table.

Columns are always bound by header name, never by position: landed files have been seen with
the timestamp, plant and reading columns in different orders.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType, TimestampNTZType, TimestampType

from meterlens.functions import nan_to_null, parse_wallclock
from meterlens.operators.readings import reject_reason

# Declared schema of the landed meter rows.
LANDED_SCHEMA = StructType(
    [
        StructField("ts_text", StringType()),
        StructField("plant", StringType()),
        StructField("reading", DoubleType()),
        StructField("area", StringType()),
        StructField("received_at", TimestampType()),
    ]
)

# Declared schema of the raw readings table written by ``load_meter_readings``.
RAW_SCHEMA = StructType(
    [
        StructField("plant", StringType()),
        StructField("ts", TimestampNTZType()),
        StructField("reading", DoubleType()),
        StructField("area", StringType()),
        StructField("received_at", TimestampType()),
    ]
)


def bind_by_name(df: DataFrame, schema: StructType = LANDED_SCHEMA) -> DataFrame:
    """Select the schema's columns by name and cast them to the declared types."""
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"landed data lacks columns {missing}")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_meter_csv(spark: SparkSession, path: str, sep: str = ";") -> DataFrame:
    """Read headed meter CSV files; columns are matched by header name and cast to the declared types."""
    raw = spark.read.option("header", True).option("sep", sep).option("inferSchema", False).csv(path)
    return bind_by_name(raw)


@dataclass
class LoadReport:
    loaded: int
    rejected: int


def load_meter_readings(landed: DataFrame, target: str, quarantine_path: str) -> LoadReport:
    """Replace the raw readings table at ``target`` and the quarantine table, and report the counts.

    Rows whose time does not parse are set aside with ``reason = 'bad_timestamp'``; the others are
    typed (wall-clock ``ts``, NaN reading as NULL) and all kept, repeats included. The tagged rows
    are kept in executor memory (spilling to local disk) for the two writes, so the landed files are
    scanned and parsed once, and the counts come from observations on the writes themselves.
    """
    tagged = bind_by_name(landed).withColumn("_ts", parse_wallclock("ts_text"))
    good = tagged.where(F.col("_ts").isNotNull()).select(
        "plant", F.col("_ts").alias("ts"), nan_to_null("reading").alias("reading"), "area", "received_at"
    )
    bad = tagged.where(F.col("_ts").isNull()).select(
        "ts_text", "plant", "reading", "area", "received_at", reject_reason().alias("reason")
    )
    ok_obs, bad_obs = Observation("loaded"), Observation("rejected")
    tagged.persist()
    try:
        good.to(RAW_SCHEMA).observe(ok_obs, F.count(F.lit(1)).alias("n")).write.mode("overwrite").parquet(target)
        bad.observe(bad_obs, F.count(F.lit(1)).alias("n")).write.mode("overwrite").parquet(quarantine_path)
    finally:
        tagged.unpersist()
    return LoadReport(loaded=int(ok_obs.get["n"]), rejected=int(bad_obs.get["n"]))
