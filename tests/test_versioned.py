"""Tables that are replaced as a whole, and the measures that must not lose what the input holds."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from meterlens.operators import market, metrics
from meterlens.session import scratch_dir
from meterlens.sources.versioned import read_current, write_version


def test_failed_write_leaves_the_last_version(spark):
    base = scratch_dir(spark, "versioned")
    assert write_version(spark.range(3), base, "t", "one") == 3
    broken = spark.range(5).select(F.when(F.col("id") >= 0, F.raise_error(F.lit("stopped"))).cast("long").alias("id"))
    with pytest.raises(Exception, match="stopped"):
        write_version(broken, base, "t", "two")
    assert read_current(spark, base, "t").count() == 3
    write_version(spark.range(4), base, "t", "three")
    assert read_current(spark, base, "t").count() == 4


def test_daily_mean_is_rounded_once(spark):
    rows = [("A", dt.datetime(2024, 1, 1, 5), 10.0046, False, False)]
    staged = spark.createDataFrame(rows, "plant string, ts timestamp, output double, is_peak boolean, is_decreasing boolean")
    assert metrics.daily_metrics(staged).first()["avg_base"] == 10.0


def test_wide_generation_keeps_unlisted_types(spark):
    rows = [("generation", "HUB", dt.datetime(2024, 1, 1), "B99", 700.0), ("generation", "HUB", dt.datetime(2024, 1, 1), "B16", 5.0)]
    series = spark.createDataFrame(rows, "kind string, area string, ts timestamp, psr_type string, value double")
    row = market.wide_generation(series).first()
    assert row["B99"] == 700.0 and row["B16"] == 5.0
