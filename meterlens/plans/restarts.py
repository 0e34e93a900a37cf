"""Table-level jobs on falling meters, sustained capacity and delivery delays."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlens.operators import restarts
from meterlens.operators.readings import current_readings, parse_meter_rows
from meterlens.operators.staging import stage_readings
from meterlens.plans.common import current, meter_rows
from meterlens.session import scratch_dir
from meterlens.sources.tables import read_table

log = logging.getLogger(__name__)


def stitched_output(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Hourly output with the meter series stitched across restarts, written to ``target``.

    The staged output is computed from the same sorted readings and written beside it, to compare the two. The
    number of hours that differ from it on days without a restart is logged.
    """
    target = target or scratch_dir(spark, "stitched_output")
    staged = stage_readings(current(spark, root), after=None, last_day=F.lit(None))
    stitched = restarts.stitched_output(staged.withColumnRenamed("output", "staged_output"), keep=("staged_output",))
    stitched.write.mode("overwrite").parquet(target)
    written = spark.read.schema(stitched.schema).parquet(target)
    differing = restarts.stitching_differences(written)
    log.log(logging.WARNING if differing else logging.INFO, "%d stitched hours differ from the staged output", differing)
    return written.drop("staged_output")


def restart_register(spark: SparkSession, root: str) -> DataFrame:
    """All restarts of present and older meters, to plan their replacement."""
    old = parse_meter_rows(read_table(spark, root, "old_meter_readings"))
    return restarts.restart_register(current_readings(meter_rows(spark, root).unionByName(old)))


def explain_drops(spark: SparkSession, root: str) -> DataFrame:
    """Every falling reading with its likely cause."""
    return restarts.explain_drops(meter_rows(spark, root))


def plant_capacity_factor(spark: SparkSession, root: str) -> DataFrame:
    """Daily output of each plant relative to its highest sustained output."""
    return restarts.plant_capacity_factor(current(spark, root))


def late_arrival_lag_profile(spark: SparkSession, root: str) -> DataFrame:
    """Distribution of delivery delays per area and hour of day."""
    return restarts.late_arrival_lag_profile(meter_rows(spark, root))
