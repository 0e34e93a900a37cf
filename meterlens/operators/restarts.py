"""Falling meters explained and repaired, sustained capacity, and how late deliveries arrive.

A window partition holds one plant's de-duplicated hours, so the length of the history bounds it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from meterlens.functions import wallclock_seconds, wallclock_to_instant
from meterlens.operators.readings import delivery_rank
from meterlens.operators.staging import DEFAULT_CUTOFF

#: A reading below this share of the one before it means that the meter started again.
RESTART_SHARE = 0.01


def by_plant() -> WindowSpec:
    return Window.partitionBy("plant").orderBy("ts")


def stitched_output(current: DataFrame, after: str = DEFAULT_CUTOFF, keep: tuple[str, ...] = ()) -> DataFrame:
    """Hourly output with the level lost at each meter restart added to all later readings.

    Other falling readings stay masked. Rows up to ``after`` are left out but count for what follows. Columns
    named in ``keep`` are carried through.
    """
    so_far = by_plant().rowsBetween(Window.unboundedPreceding, 0)
    before = F.last("reading", ignorenulls=True).over(by_plant().rowsBetween(Window.unboundedPreceding, -1))
    rows = current.select("plant", "ts", "reading", before.alias("before"), F.lag("reading").over(by_plant()).alias("previous"), *keep)
    restart = (F.col("before") > 0) & (F.col("reading") < F.col("before") * RESTART_SHARE)
    rows = rows.withColumn("is_restart", F.coalesce(restart, F.lit(False)))
    lost = F.sum(F.when(F.col("is_restart"), F.col("before") - F.col("reading")).otherwise(0.0)).over(so_far)
    delta = F.col("reading") - F.col("previous")
    return rows.select(
        "plant",
        "ts",
        "reading",
        "is_restart",
        (F.col("reading") + lost).alias("stitched_reading"),
        F.when(delta.isNotNull() & F.col("is_restart"), 0.0).when(delta >= 0, delta).alias("output"),
        *keep,
    ).where(F.col("ts") > F.lit(after).cast("timestamp_ntz"))


def stitching_differences(stitched: DataFrame, staged: DataFrame | None = None) -> int:
    """Hours whose stitched and staged outputs differ on plant-days without a restart; 0 is expected.

    Without ``staged``, the staged output is the column ``staged_output`` of ``stitched``, which spares a join.
    """
    if staged is not None:
        stitched = stitched.join(staged.select("plant", "ts", F.col("output").alias("staged_output")), ["plant", "ts"])
    days = stitched.groupBy("plant", F.to_date("ts")).agg(
        F.max("is_restart").alias("restarted"),
        F.count_if(~F.col("output").eqNullSafe(F.col("staged_output"))).alias("differing"),
    )
    return days.where(~F.col("restarted")).agg(F.sum("differing")).first()[0] or 0


def explain_drops(parsed: DataFrame) -> DataFrame:
    """Every falling reading with its likely cause, from all typed deliveries.

    The causes, in order: the meter restarted; a later delivery replaced a plausible value; exchanging the
    reading with the one before puts both in order; unexplained. The highest delivered reading comes from
    the same aggregation as the current one, so the table is read and shuffled once.
    """
    current = (
        parsed.groupBy("plant", "ts")
        .agg(F.max(delivery_rank()).alias("best"), F.max("reading").alias("highest"))
        .select("plant", "ts", F.col("best.reading").alias("reading"), "highest")
    )
    falling = current.select(
        "*",
        F.lag("reading").over(by_plant()).alias("previous_reading"),
        F.lag("reading", 2).over(by_plant()).alias("earlier"),
        F.lead("reading").over(by_plant()).alias("following"),
    ).where("reading < previous_reading")
    cause = (
        F.when(F.col("reading") < F.col("previous_reading") * RESTART_SHARE, "restart")
        .when(F.col("highest") >= F.col("previous_reading"), "overwritten")
        .when((F.col("earlier") <= F.col("reading")) & (F.col("following") >= F.col("previous_reading")), "swapped")
        .otherwise("unexplained")
    )
    return falling.select(
        "plant",
        "ts",
        "previous_reading",
        "reading",
        (F.col("previous_reading") - F.col("reading")).alias("drop_mwh"),
        cause.alias("cause"),
    )


def plant_capacity_factor(current: DataFrame, after: str = DEFAULT_CUTOFF) -> DataFrame:
    """Daily energy per plant relative to the highest output it sustained for three hours running.

    Only outputs that measure one hour count: the row before lies exactly one hour earlier and did not fall
    itself, so the rebound after a bad reading is no capacity.
    """
    rows = current.select(
        "plant",
        "ts",
        (F.col("reading") - F.lag("reading").over(by_plant())).alias("output"),
        (F.lag("reading").over(by_plant()) < F.lag("reading", 2).over(by_plant())).alias("rebounds"),
        (F.lag("ts").over(by_plant()) == F.col("ts") - F.expr("INTERVAL 1 HOUR")).alias("follows"),
    )
    counts = (
        (F.col("output") >= 0)
        & F.col("follows")
        & ~F.coalesce("rebounds", F.lit(False))
        & (F.col("ts") > F.lit(after).cast("timestamp_ntz"))
    )
    rows = rows.select("plant", "ts", F.when(counts, F.col("output")).alias("output"))
    # A counted row follows the row before it by one hour, so three counted rows in a row are three hours running.
    before = [F.lag("output", n).over(by_plant()) for n in (1, 2)]
    sustained = F.when(before[0].isNotNull() & before[1].isNotNull() & F.col("output").isNotNull(), F.least("output", *before))
    rows = rows.withColumn("sustained", sustained)
    rows = rows.withColumn("capacity", F.max("sustained").over(Window.partitionBy("plant")))
    return (
        rows.where("output is not null")
        .groupBy("plant", F.to_date("ts").alias("date"))
        .agg(F.count("output").alias("n_hours"), F.sum("output").alias("energy"), F.max("capacity").alias("capacity"))
        .withColumn("capacity_factor", F.try_divide("energy", F.col("n_hours") * F.col("capacity")))
    )


def late_arrival_lag_profile(parsed: DataFrame) -> DataFrame:
    """Delivery delays in hours per area and hour of day, with quantiles up to the latest one in a thousand.

    The quantiles come from mergeable summaries whose rank error is at most 0.01% of the rows.
    """
    hours = (F.unix_micros("received_at") - F.unix_micros(wallclock_to_instant("ts"))) / F.lit(3.6e9)
    delays = parsed.select("area", F.hour("ts").alias("hour_of_day"), hours.alias("hours"))
    names = ["p50_hours", "p90_hours", "p99_hours", "p999_hours"]
    profile = delays.groupBy("area", "hour_of_day").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.percentile_approx("hours", [0.5, 0.9, 0.99, 0.999], 10000).alias("q"),
        F.max("hours").alias("max_hours"),
        *[(F.count_if(F.col("hours") > h) * 100.0 / F.count(F.lit(1))).alias(f"pct_over_{h}h") for h in (24, 48)],
    )
    return profile.select(
        "area",
        "hour_of_day",
        "n_rows",
        *[F.col("q")[i].alias(n) for i, n in enumerate(names)],
        "max_hours",
        "pct_over_24h",
        "pct_over_48h",
    )


def restart_register(current: DataFrame) -> DataFrame:
    """Every restart of every meter, with the level lost and the hours since the meter's restart before.

    A meter restarted where a reading is below ``RESTART_SHARE`` of the one before it, however long ago that
    was; hours without a reading are passed over.
    """
    rows = current.where("reading IS NOT NULL").select("plant", "ts", F.lag("reading").over(by_plant()).alias("previous_reading"), "reading")
    restarts = rows.where((F.col("previous_reading") > 0) & (F.col("reading") < F.col("previous_reading") * RESTART_SHARE))
    seconds = wallclock_seconds("ts")
    return restarts.select(
        "plant",
        "ts",
        "previous_reading",
        "reading",
        (F.col("previous_reading") - F.col("reading")).alias("level_lost"),
        ((seconds - F.lag(seconds).over(by_plant())) / 3600).alias("hours_since_restart"),
    )
