"""Table-level jobs over wide provider feeds: capacity, cross-border flows and generation per unit."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlens.functions import hour_start
from meterlens.operators import market as mk
from meterlens.operators import wide
from meterlens.plans.market import market_series
from meterlens.session import scratch_dir
from meterlens.sources.tables import read_table

#: Table of each feed, with the document and process types it is tagged with.
FEEDS = {
    "capacity": ("installed_capacity", None, None),
    "flow": ("cross_border_flows", None, None),
    "unit": ("unit_generation", "A73", "A16"),
}


def load_wide_feeds(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """All wide feeds as one long, tagged series table.

    Rows without a valid time go to ``<target>/rejected`` with a reason; by default ``target`` is a new
    folder in the shared checkpoint folder.
    """
    target = target or scratch_dir(spark, "load_wide_feeds")
    tables = {feed: read_table(spark, root, table) for feed, (table, _, _) in FEEDS.items()}
    rejected = reduce(DataFrame.unionByName, [wide.rejected_rows(df, feed) for feed, df in tables.items()])
    rejected.write.mode("overwrite").parquet(f"{target}/rejected")
    return reduce(DataFrame.unionByName, [wide.tagged_series(df, feed, *FEEDS[feed][1:]) for feed, df in tables.items()])


def unit_standstills(spark: SparkSession, root: str) -> DataFrame:
    """Periods in which a generation unit stood still."""
    return wide.unit_standstills(read_table(spark, root, "unit_generation"))


def capacity_utilisation_daily(spark: SparkSession, root: str) -> DataFrame:
    """Share of the installed capacity used per area, day and production type."""
    labelled = mk.label_generation_types(market_series(spark, root))
    return wide.capacity_utilisation(labelled, read_table(spark, root, "installed_capacity"))


def area_energy_balance(spark: SparkSession, root: str) -> DataFrame:
    """Generation plus imports minus exports against the load, per area and hour."""
    series = market_series(spark, root)
    generation = mk.of_kind(series, "generation").select("area", "psr_type", hour_start("ts").alias("hour"), F.col("value"))
    return wide.energy_balance(mk.load_hourly(series), generation, read_table(spark, root, "cross_border_flows"))
