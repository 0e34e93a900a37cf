"""Daily metrics, KPIs and exception marts over the staged table.

All functions take the staged frame (see ``meterlens.operators.staging``) and aggregate with
built-in functions; Spark combines every aggregate map-side before the shuffle, so a hot plant or
area does not concentrate raw rows in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlens.functions import pct, round_half_up, wallclock_seconds
from meterlens.operators.staging import last_date

METRIC_COLUMNS = ["total_hours", "avg_base", "avg_peak", "pct_decreasing", "pct_peak", "day_total"]


# The rounded measures are computed in this decimal type, which keeps more places than readings have, so that a mean or total ending in exactly 5 at the third decimal rounds
# the same way whatever the order of summation.
EXACT = "decimal(24,6)"


def _base_output(exact: bool = False):
    out = F.col("output").cast(EXACT) if exact else F.col("output")
    return F.when(F.col("output").isNotNull() & ~F.col("is_peak"), out)


def _peak_output(exact: bool = False):
    out = F.col("output").cast(EXACT) if exact else F.col("output")
    return F.when(F.col("is_peak"), out)


def _rounded(c) -> Column:
    return round_half_up(c).cast("double")


def daily_metrics(staged: DataFrame) -> DataFrame:
    """Per plant and day: hours (masked rows included), base/peak means, shares, day total; 2 places."""
    # Converted once per row for all three measures, since the conversion to decimals costs most of the time.
    exact = staged.select("plant", "ts", "is_decreasing", "is_peak", F.col("output").cast(EXACT).alias("output"))
    agg = exact.groupBy("plant", F.to_date("ts").alias("date")).agg(
        F.count(F.lit(1)).alias("total_hours"),
        F.avg(_base_output()).alias("avg_base"),
        F.avg(_peak_output()).alias("avg_peak"),
        F.count_if("is_decreasing").alias("n_dec"),
        F.count_if("is_peak").alias("n_peak"),
        F.sum("output").alias("day_total"),
    )
    return agg.select(
        "plant",
        "date",
        "total_hours",
        _rounded("avg_base").alias("avg_base"),
        _rounded("avg_peak").alias("avg_peak"),
        _rounded(pct("n_dec", "total_hours")).alias("pct_decreasing"),
        _rounded(pct("n_peak", "total_hours")).alias("pct_peak"),
        _rounded("day_total").alias("day_total"),
    )


def last_day_metrics(staged: DataFrame, last_day: Column | None = None) -> DataFrame:
    """Metrics of the latest date from rows with actual output only; ``avg_peak`` 0 without peaks."""
    ld = last_date(staged) if last_day is None else last_day
    kept = staged.where((F.to_date("ts") == ld) & F.col("output").isNotNull())
    agg = kept.groupBy("plant").agg(
        F.count(F.lit(1)).alias("total_hours"),
        F.avg(_base_output(exact=True)).alias("avg_base"),
        F.avg(_peak_output(exact=True)).alias("avg_peak"),
        F.count_if("is_decreasing").alias("n_dec"),
        F.count_if("is_peak").alias("n_peak"),
        F.sum(F.col("output").cast(EXACT)).alias("day_total"),
    )
    return agg.select(
        "plant",
        ld.alias("date"),
        "total_hours",
        _rounded("avg_base").alias("avg_base"),
        F.coalesce(_rounded("avg_peak"), F.lit(0.0)).alias("avg_peak"),
        _rounded(pct("n_dec", "total_hours")).alias("pct_decreasing"),
        _rounded(pct("n_peak", "total_hours")).alias("pct_peak"),
        _rounded("day_total").alias("day_total"),
    )


def daily_totals(staged: DataFrame) -> DataFrame:
    """Unrounded per plant-day rollup, last day excluded."""
    return (
        staged.where(~F.col("is_last_day"))
        .groupBy("plant", F.to_date("ts").alias("date"))
        .agg(
            F.sum("output").alias("day_total"),
            F.avg("output").alias("day_avg"),
            F.count_if("is_peak").alias("n_peak"),
            F.count_if("is_decreasing").alias("n_decreasing"),
            F.count(F.lit(1)).alias("n_hours"),
        )
    )


def historical_kpis(staged: DataFrame, weighting: str = "row") -> DataFrame:
    """Per plant KPIs before the last day.

    ``weighting='row'`` weighs every day by its row count, which is what joining each hourly row
    to its day's totals and averaging gives: ``avg_daily_total = sum(n*T)/sum(n)`` over days with a
    total, ``pct_peak = 100*sum(n*p)/sum(n^2)``. The fan-out join itself is never built: one
    aggregation per plant-day also keeps the base and peak sums and counts, and one aggregation
    per plant combines the days, so the plan has two aggregations and no join.
    ``weighting='day'`` weighs days equally.
    """
    if weighting not in ("row", "day"):
        raise ValueError("weighting must be 'row' or 'day'")
    days = (
        staged.where(~F.col("is_last_day"))
        .groupBy("plant", F.to_date("ts").alias("date"))
        .agg(
            F.sum("output").alias("day_total"),
            F.count_if("is_peak").alias("n_peak"),
            F.count_if("is_decreasing").alias("n_decreasing"),
            F.count(F.lit(1)).alias("n_hours"),
            F.sum(_base_output()).alias("_sb"),
            F.count(_base_output()).alias("_nb"),
            F.sum(_peak_output()).alias("_sp"),
            F.count(_peak_output()).alias("_np"),
        )
    )
    n = F.col("n_hours").cast("double")
    means = [
        F.try_divide(F.sum("_sb"), F.sum("_nb")).alias("avg_base"),
        F.try_divide(F.sum("_sp"), F.sum("_np")).alias("avg_peak"),
    ]
    if weighting == "row":
        rest = [
            F.try_divide(
                F.sum(F.when(F.col("day_total").isNotNull(), n * F.col("day_total"))),
                F.sum(F.when(F.col("day_total").isNotNull(), n)),
            ).alias("avg_daily_total"),
            pct(F.sum(n * F.col("n_peak")), F.sum(n * n)).alias("pct_peak"),
            pct(F.sum(n * F.col("n_decreasing")), F.sum(n * n)).alias("pct_decreasing"),
        ]
    else:
        rest = [
            F.avg("day_total").alias("avg_daily_total"),
            pct(F.sum("n_peak"), F.sum("n_hours")).alias("pct_peak"),
            pct(F.sum("n_decreasing"), F.sum("n_hours")).alias("pct_decreasing"),
        ]
    return days.groupBy("plant").agg(*means, *rest)


def incomplete_days(daily: DataFrame, expected: int = 24) -> DataFrame:
    """Plant-days of the daily metrics whose hour count differs from ``expected``."""
    return daily.where(F.col("total_hours") != expected).select(
        "plant", "date", "total_hours", F.lit(f"NOT {expected}").alias("status")
    )


def plant_uptime_daily(staged: DataFrame, hours_per_day: int = 24) -> DataFrame:
    """Per plant-day: reported, producing (> 0), zero, masked and missing hours."""
    return staged.groupBy("plant", F.to_date("ts").alias("date")).agg(
        F.count(F.lit(1)).alias("n_reported"),
        F.count_if(F.col("output") > 0).alias("n_producing"),
        F.count_if(F.col("output") == 0).alias("n_zero"),
        F.count_if(F.col("output").isNull()).alias("n_masked"),
        (F.lit(hours_per_day) - F.count(F.lit(1))).cast("bigint").alias("n_missing"),
    )


def hourly_averages(staged: DataFrame) -> DataFrame:
    """The forecast model: mean non-NULL output per plant and hour of day, with the sample count."""
    return (
        staged.where(F.col("output").isNotNull())
        .groupBy("plant", "hour_of_day")
        .agg(F.avg("output").alias("avg_output"), F.count(F.lit(1)).alias("sample_count"))
    )


def last_measurements(staged: DataFrame) -> DataFrame:
    """Latest ts with non-NULL output per plant, on any date."""
    return staged.where(F.col("output").isNotNull()).groupBy("plant").agg(F.max("ts").alias("last_ts"))


def all_exceptions(staged: DataFrame, deltas: DataFrame) -> DataFrame:
    """Staged peak hours plus every negative raw delta (the negative branch has no start cutoff)."""
    peaks = staged.where(F.col("is_peak")).select(
        "plant", "ts", F.lit(True).alias("is_peak"), F.lit(False).alias("is_negative"), "output"
    )
    negatives = deltas.where(F.col("raw_delta") < 0).select(
        "plant",
        "ts",
        F.lit(False).alias("is_peak"),
        F.lit(True).alias("is_negative"),
        F.col("raw_delta").alias("output"),
    )
    both = peaks.unionByName(negatives)
    return both.select(
        "plant",
        "ts",
        F.hour("ts").cast("bigint").alias("hour_of_day"),
        F.to_date("ts").alias("date"),
        "is_peak",
        "is_negative",
        "output",
    )


def last_day_exceptions(deltas: DataFrame, threshold: float = 50.0, last_day: Column | None = None) -> DataFrame:
    """Every raw delta of the latest date, flagged as peak (> threshold) or negative (< 0)."""
    ld = last_date(deltas) if last_day is None else last_day
    return deltas.where((F.to_date("ts") == ld) & F.col("raw_delta").isNotNull()).select(
        F.hour("ts").cast("bigint").alias("hour_of_day"),
        "plant",
        (F.col("raw_delta") > threshold).alias("is_peak"),
        (F.col("raw_delta") < 0).alias("is_negative"),
        F.col("raw_delta").alias("output"),
    )


def with_area(staged: DataFrame, current: DataFrame) -> DataFrame:
    """Attach each staged row's area from the current reading of the same plant and hour."""
    return staged.join(current.select("plant", "ts", "area"), ["plant", "ts"], "left")


def area_hourly_output(staged_with_area: DataFrame, n_plants: Column | None = None) -> DataFrame:
    """Per area and hour: summed output, distinct reporting plants and peak rows.

    Staged rows are unique by plant and time, so counting plants counts each once and a task holds one sum per
    area and hour. Where several rows of a plant share an hour, pass a distinct count as ``n_plants``.
    """
    return staged_with_area.groupBy("area", "ts").agg(
        F.sum("output").alias("output"),
        (F.count("plant") if n_plants is None else n_plants).alias("n_plants"),
        F.count_if("is_peak").alias("n_peak"),
    )


def top_plants_by_output(staged_with_area: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` plants with the largest total output per area, ranked from 1.

    The rank filter becomes a window group limit, which Spark applies before the shuffle as well,
    so a large area sends at most ``k`` candidates per task to the final ranking.
    """
    totals = (
        staged_with_area.where(F.col("output").isNotNull())
        .groupBy("area", "plant")
        .agg(F.sum("output").alias("total"), F.count(F.lit(1)).alias("n_hours"))
    )
    w = Window.partitionBy("area").orderBy(F.col("total").desc(), F.col("plant").asc())
    return (
        totals.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("area", F.col("rank").cast("int").alias("rank"), "plant", "total", "n_hours")
    )


def rolling_24h_output(staged: DataFrame, hours: int = 24) -> DataFrame:
    """Per row: sum and count of non-NULL output over the plant's trailing ``hours`` (by time).

    The frame is a time range, so gaps shorten it in rows. A plant's staged series holds one row
    per hour, so the window partition per plant is bounded by the hours of its history.
    """
    w = Window.partitionBy("plant").orderBy(wallclock_seconds("ts")).rangeBetween(-(hours * 3600) + 1, 0)
    return staged.select(
        "plant",
        "ts",
        F.sum("output").over(w).alias("output_24h"),
        F.count("output").over(w).cast("bigint").alias("n_24h"),
    )
