"""Data-quality and audit views over landed meter rows and current readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterlens.functions import pct, wallclock_seconds, wallclock_to_instant
from meterlens.operators.series import with_previous

HOUR_SECONDS = 3600


def quality_summary(current: DataFrame, threshold: float = 50.0) -> DataFrame:
    """One row of table-wide figures: plants, rows, decreasing rows and peaks after cleaning.

    Peaks are counted on the clean series (decreasing rows removed once, survivors differenced).
    """
    d = with_previous(current.select("plant", "ts", "reading"), ["reading"])
    d = d.withColumn("is_dec", F.coalesce(F.col("prev_reading") > F.col("reading"), F.lit(False)))
    clean = with_previous(d.where(~F.col("is_dec")).drop("prev_reading"), ["reading"])
    peaks = clean.agg(F.count_if((F.col("reading") - F.col("prev_reading")) > threshold)).scalar()
    tot = d.agg(
        F.count_distinct("plant").alias("n_plants"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if("is_dec").alias("n_decreasing"),
    )
    return tot.select(
        "n_plants",
        "n_rows",
        "n_decreasing",
        pct("n_decreasing", "n_rows").alias("pct_decreasing"),
        peaks.alias("n_peak"),
        pct(peaks, F.col("n_rows") - F.col("n_decreasing")).alias("pct_peak"),
    )


def reading_gaps(current: DataFrame) -> DataFrame:
    """Interior runs of missing hours per plant: first and last missing hour and their count."""
    hours = current.select("plant", F.date_trunc("hour", "ts").cast("timestamp_ntz").alias("ts"))
    d = with_previous(hours.withColumn("_t", F.col("ts")), ["_t"])
    gap_hours = (wallclock_seconds("ts") - wallclock_seconds("prev__t")) / HOUR_SECONDS
    g = d.where(F.col("prev__t").isNotNull()).withColumn("_h", gap_hours.cast("bigint")).where(F.col("_h") > 1)
    return g.select(
        "plant",
        (F.col("prev__t") + F.make_dt_interval(hours=F.lit(1))).alias("gap_start"),
        (F.col("ts") - F.make_dt_interval(hours=F.lit(1))).alias("gap_end"),
        (F.col("_h") - 1).alias("missing_hours"),
    )


def late_arrivals(parsed: DataFrame, late_hours: float = 24.0, tz: str = "Europe/Berlin") -> DataFrame:
    """Per area and day: delivered rows, rows later than ``late_hours`` after their hour, worst delay.

    The wall-clock hour is read as local time in ``tz``; every delivery counts, repeats included.
    """
    delay = (F.unix_micros("received_at") - F.unix_micros(wallclock_to_instant("ts", tz))) / 3.6e9
    d = parsed.select("area", F.to_date("ts").alias("date"), delay.alias("delay"))
    return d.groupBy("area", "date").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("delay") > late_hours).alias("n_late"),
        F.max("delay").alias("max_delay_hours"),
    )


def reading_conflicts(parsed: DataFrame) -> DataFrame:
    """Plant-hours delivered with at least two distinct readings (NULL counts as its own value).

    ``first_reading`` is the reading of the earliest delivery (larger reading on ties, a value before
    NULL); ``current_reading`` is the one that counts (latest delivery, then larger reading).
    """
    first_key = F.struct((-F.unix_micros("received_at")).alias("k"), F.col("reading"))
    g = parsed.groupBy("plant", "ts").agg(
        F.count(F.lit(1)).alias("n_deliveries"),
        (F.count_distinct("reading") + F.max(F.col("reading").isNull().cast("int"))).alias("n_versions"),
        F.max(first_key).alias("_first"),
        F.max(F.struct("received_at", "reading")).alias("_cur"),
        F.min("reading").alias("min_reading"),
        F.max("reading").alias("max_reading"),
        F.max("received_at").alias("last_received_at"),
    )
    return g.where(F.col("n_versions") >= 2).select(
        "plant",
        "ts",
        "n_deliveries",
        F.col("n_versions").cast("bigint").alias("n_versions"),
        F.col("_first.reading").alias("first_reading"),
        F.col("_cur.reading").alias("current_reading"),
        "min_reading",
        "max_reading",
        "last_received_at",
    )


def distinct_plants_approx(parsed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per area and day: exact row count and a HyperLogLog++ estimate of distinct plants.

    The sketch has a fixed size per group, so the estimate costs the same for any number of rows.
    """
    return parsed.groupBy("area", F.to_date("ts").alias("date")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.approx_count_distinct("plant", rsd).alias("n_plants")
    )


def meter_restarts(current: DataFrame, fraction: float = 0.01) -> DataFrame:
    """Hours where a plant's meter restarted: the reading falls to below ``fraction`` of the previous one.

    A restart is not a measurement error like a single falling reading: the counter starts again
    near zero and keeps counting from there, so every later reading stays below the old level.
    Each restart gives one row with the readings before and after and the level lost.
    """
    d = with_previous(current.select("plant", "ts", "reading"), ["reading"])
    hit = (F.col("prev_reading") > 0) & (F.col("reading") >= 0) & (F.col("reading") < F.col("prev_reading") * fraction)
    return d.where(hit).select(
        "plant",
        "ts",
        F.col("prev_reading").alias("reading_before"),
        F.col("reading").alias("reading_after"),
        (F.col("prev_reading") - F.col("reading")).alias("level_lost"),
    )


def rank_peaks(clean: DataFrame, threshold: float = 50.0) -> DataFrame:
    """Each plant's peak rows (output > threshold) by descending output, ties by time, ranked from 0."""
    w = Window.partitionBy("plant").orderBy(F.col("output").desc(), F.col("ts").asc())
    p = clean.where(F.col("output") > threshold)
    return p.select("plant", (F.row_number().over(w) - 1).cast("bigint").alias("rank"), "ts", "output")


def mean_output(deltas: DataFrame, after: str | None, before: str | None) -> DataFrame:
    """Mean raw delta per plant within exclusive time bounds (peaks and negatives included)."""
    return _bounded(deltas, after, before).groupBy("plant").agg(F.avg("raw_delta").alias("overall_mean"))


def daily_deviation(deltas: DataFrame, after: str | None, before: str | None) -> DataFrame:
    """Per plant-day mean raw delta minus the plant's mean over the bounded period."""
    kept = _bounded(deltas, after, before)
    days = kept.groupBy("plant", F.to_date("ts").alias("date")).agg(F.avg("raw_delta").alias("day_mean"))
    overall = kept.groupBy("plant").agg(F.avg("raw_delta").alias("overall_mean"))
    return days.join(overall, "plant", "inner").select(
        "plant", "date", "day_mean", "overall_mean", (F.col("day_mean") - F.col("overall_mean")).alias("deviation")
    )


def _bounded(df: DataFrame, after: str | None, before: str | None) -> DataFrame:
    if after is not None:
        df = df.where(F.col("ts") > F.lit(after).cast("timestamp_ntz"))
    if before is not None:
        df = df.where(F.col("ts") < F.lit(before).cast("timestamp_ntz"))
    return df
