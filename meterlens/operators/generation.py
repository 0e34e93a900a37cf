"""Metered plants next to the generation reported for their production types."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlens.functions import hour_start, wallclock_to_instant


def plant_types(register: DataFrame) -> DataFrame:
    """Each plant's production type by its latest registration; plants whose latest one has none are left out."""
    latest = register.groupBy("plant").agg(F.max(F.struct("register_id", "psr_type")).alias("latest"))
    return latest.select("plant", "latest.psr_type").where("psr_type IS NOT NULL")


def area_generation_vs_metered(staged: DataFrame, register: DataFrame, series: DataFrame) -> DataFrame:
    """Per area and hour, the output of metered plants and the reported generation of the same types.

    ``staged`` has each plant's ``area``; ``series`` is the long market table. Types that are either not
    metered or not reported in an area and hour are left out on both sides, so the sums compare. Plants are
    added up by type before the sides meet.
    """
    metered = staged.where("output IS NOT NULL").join(plant_types(register), "plant")
    metered = metered.groupBy("area", "ts", "psr_type").agg(F.count(F.lit(1)).alias("plants"), F.sum("output").alias("metered"))
    metered = metered.withColumn("hour", wallclock_to_instant("ts"))
    reported = series.where("kind = 'generation' AND value IS NOT NULL")
    reported = reported.groupBy("area", hour_start("ts").alias("hour"), "psr_type").agg(F.avg("value").alias("reported"))
    matching = metered.join(reported, ["area", "hour", "psr_type"]).groupBy("area", "ts")
    sums = matching.agg(
        F.count(F.lit(1)).alias("n_types"),
        F.sum("plants").alias("n_plants"),
        F.sum("metered").alias("metered_mwh"),
        F.sum("reported").alias("reported_mwh"),
    )
    share = F.when(F.col("reported_mwh") != 0, 100 * F.col("metered_mwh") / F.col("reported_mwh"))
    return sums.withColumn("share", share)
