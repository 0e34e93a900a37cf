"""Hour-of-day forecasts for the last day, the next day and a day-by-day backtest.

The model is the mean non-NULL staged output per plant and hour of day (``hourly_averages``).
The "last date" is always the latest date in the staged data over all plants, never the clock.
Callers that staged the data themselves pass the date they used (``last_day``), so the plan
holds one scalar subquery instead of one per step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlens.operators.metrics import historical_kpis, hourly_averages
from meterlens.operators.staging import last_date


def _last(staged: DataFrame, last_day: Column | None) -> Column:
    """The given last date, or the latest date of the staged rows as a scalar subquery."""
    return last_date(staged) if last_day is None else last_day


def slot(day: Column, hour: str | Column) -> Column:
    """``timestamp_ntz`` of ``day`` at ``hour``:00."""
    h = F.col(hour) if isinstance(hour, str) else hour
    return F.make_timestamp_ntz(F.year(day), F.month(day), F.dayofmonth(day), h.cast("int"), F.lit(0), F.lit(0))


def hour_profile(staged: DataFrame, last_day: Column) -> DataFrame:
    """Per plant and hour of day: the forecast model and what the last day already holds.

    One aggregation gives ``avg_output`` and ``sample_count`` over non-NULL outputs, whether the
    last day has a staged row at the full hour (``present_on_last``, masked rows included) or an actual output
    (``actual_on_last``) at that hour, and a window over the plant's at most 24 rows adds the hour
    of its latest actual output on any date (``last_hour``).
    """
    on_last = F.to_date("ts") == last_day
    has_output = F.col("output").isNotNull()
    prof = staged.groupBy("plant", "hour_of_day").agg(
        F.avg("output").alias("avg_output"),
        F.count("output").alias("sample_count"),
        F.max(on_last & (F.minute("ts") == 0) & (F.second("ts") == 0)).alias("present_on_last"),
        F.max(on_last & has_output).alias("actual_on_last"),
        F.max(F.when(has_output, F.col("ts"))).alias("_last_ts"),
    )
    last = F.max("_last_ts").over(Window.partitionBy("plant"))
    return prof.withColumn("last_hour", F.hour(last)).drop("_last_ts")


def power_forecasts(staged: DataFrame, last_day: Column | None = None) -> DataFrame:
    """Forecast every slot of the last date that has no staged row (masked rows count as present)."""
    ld = _last(staged, last_day)
    prof = hour_profile(staged, ld).where((F.col("sample_count") > 0) & ~F.col("present_on_last"))
    return prof.select(
        "plant",
        slot(ld, "hour_of_day").alias("ts"),
        "hour_of_day",
        F.col("avg_output").alias("forecast"),
        F.lit(True).alias("is_forecast"),
    )


def forecast_remaining_hours(staged: DataFrame, last_day: Column | None = None) -> DataFrame:
    """Forecast the hours of the last date after the hour of each plant's last actual output.

    The hour comparison ignores the date of the last actual: a plant whose last output was at
    23:00 of an earlier day gets nothing. Hours that already have actual output are excluded.
    """
    ld = _last(staged, last_day)
    prof = hour_profile(staged, ld).where(
        (F.col("sample_count") > 0) & (F.col("hour_of_day") > F.col("last_hour")) & ~F.col("actual_on_last")
    )
    return prof.select("plant", slot(ld, "hour_of_day").alias("ts"), "hour_of_day", F.col("avg_output").alias("forecast"))


def today_power_data(staged: DataFrame, last_day: Column | None = None) -> DataFrame:
    """Last-date actual outputs plus forecasts of the remaining hours; one of the two is set."""
    ld = _last(staged, last_day)
    actual = staged.where((F.to_date("ts") == ld) & F.col("output").isNotNull()).select(
        "plant", "ts", "hour_of_day", "output", F.lit(None).cast("double").alias("forecast")
    )
    fc = forecast_remaining_hours(staged, ld).select(
        "plant", "ts", "hour_of_day", F.lit(None).cast("double").alias("output"), "forecast"
    )
    return actual.unionByName(fc).withColumn("forecast_date", ld)


def expected_day_total(today: DataFrame) -> DataFrame:
    """Actuals plus forecasts of the last day per plant (NULL counted as 0)."""
    return today.groupBy("plant").agg(
        F.sum(F.coalesce("output", F.lit(0.0)) + F.coalesce("forecast", F.lit(0.0))).alias("expected_total")
    )


def plant_kpis(staged: DataFrame, weighting: str = "row", last_day: Column | None = None) -> DataFrame:
    """Historical KPIs with the expected total of the last day (NULL when the plant has none)."""
    kpis = historical_kpis(staged, weighting)
    exp = expected_day_total(today_power_data(staged, last_day))
    return kpis.join(exp, "plant", "left")


def next_day_forecast(staged: DataFrame, last_day: Column | None = None) -> DataFrame:
    """All hours of the day after the last date, from the hour-of-day model."""
    nd = F.date_add(_last(staged, last_day), 1)
    return hourly_averages(staged).select(
        "plant",
        slot(nd, "hour_of_day").alias("ts"),
        "hour_of_day",
        F.col("avg_output").alias("forecast"),
        "sample_count",
    )


def forecast_backtest(staged: DataFrame) -> DataFrame:
    """Score the hour-of-day mean forecast day by day, using only earlier days as history.

    Per (plant, hour) a cumulative window over dates gives the mean of all earlier days; the
    window partitions hold one row per day, so they stay small whatever the number of plants.
    """
    s = staged.where(F.col("output").isNotNull()).select(
        "plant", F.to_date("ts").alias("date"), "hour_of_day", "output"
    )
    w = Window.partitionBy("plant", "hour_of_day").orderBy(F.unix_date("date")).rangeBetween(Window.unboundedPreceding, -1)
    f = s.withColumn("forecast", F.avg("output").over(w)).where(F.col("forecast").isNotNull())
    return f.groupBy("plant", "date").agg(
        F.count(F.lit(1)).alias("n_scored"),
        F.avg(F.abs(F.col("output") - F.col("forecast"))).alias("mae"),
        F.avg(F.col("forecast") - F.col("output")).alias("bias"),
        F.sum("output").alias("actual_total"),
        F.sum("forecast").alias("forecast_total"),
    )
