"""Staged hourly output: the table every mart reads.

Per plant in time order the previous reading decides the flags:

* ``is_decreasing``: the previous reading is strictly greater (false on the first row or a NULL);
* ``output``: reading minus previous reading, masked to NULL on decreasing rows (the next row is
  still differenced against the bad reading, so a rebound can look like a peak);
* ``is_peak``: output above the threshold (exactly the threshold is base load), false for NULL;
* ``is_last_day``: the row falls on the latest date of the whole table, over all plants.

Rows at or before the start cutoff are removed only after differencing, so they still feed the
first staged row of every plant.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlens.operators.series import with_previous

DEFAULT_CUTOFF = "2024-01-01 00:00:00"
PEAK_THRESHOLD = 50.0

STAGED_COLUMNS = [
    "plant",
    "ts",
    "hour_of_day",
    "reading",
    "is_decreasing",
    "is_last_day",
    "output",
    "is_peak",
    "is_forecast",
    "forecast",
]


def last_date(df: DataFrame, ts: str = "ts") -> Column:
    """The latest calendar date of ``ts`` over the whole frame, as a scalar-subquery column."""
    return df.agg(F.max(F.to_date(ts))).scalar()


def flag_decreasing(readings: DataFrame) -> DataFrame:
    """Add ``prev_reading`` and ``is_decreasing``: the previous reading of the plant is strictly greater.

    The first row of a plant and rows with a NULL on either side are not decreasing.
    """
    d = with_previous(readings, ["reading"])
    return d.withColumn("is_decreasing", F.coalesce(F.col("prev_reading") > F.col("reading"), F.lit(False)))


def masked_deltas(flagged: DataFrame) -> DataFrame:
    """Add ``output``: reading minus previous reading, NULL on decreasing rows (needs ``flag_decreasing``).

    The next row is still differenced against the bad reading, so a rebound after a drop shows a
    large output; that is the staged definition of hourly output.
    """
    return flagged.withColumn("output", F.when(~F.col("is_decreasing"), F.col("reading") - F.col("prev_reading")))


def flag_last_day(df: DataFrame, last_day: Column | None = None, ts: str = "ts") -> DataFrame:
    """Add ``is_last_day``: the row falls on the latest date of the whole frame (over all plants)."""
    day = last_date(df, ts) if last_day is None else last_day
    return df.withColumn("is_last_day", F.to_date(ts) == day)


def stage_readings(
    current: DataFrame,
    after: str | None = DEFAULT_CUTOFF,
    threshold: float = PEAK_THRESHOLD,
    last_day: Column | None = None,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Stage de-duplicated readings (``plant, ts, reading``) into the 10-column staged layout.

    ``last_day`` is the latest date of the table; by default it is a scalar subquery over
    ``current``, whose shuffle Spark shares with the main plan. Columns named in ``keep`` (such
    as ``area``) are carried through after the staged columns, which spares a join back to the
    current readings.
    """
    d = masked_deltas(flag_decreasing(current.select("plant", "ts", "reading", *keep)))
    d = flag_last_day(d, last_date(current) if last_day is None else last_day)
    staged = d.select(
        "plant",
        "ts",
        F.hour("ts").cast("bigint").alias("hour_of_day"),
        "reading",
        "is_decreasing",
        "is_last_day",
        "output",
        *keep,
    ).withColumns(
        {
            "is_peak": F.coalesce(F.col("output") > F.lit(float(threshold)), F.lit(False)),
            "is_forecast": F.lit(False),
            "forecast": F.lit(None).cast("double"),
        }
    )
    if after is not None:
        staged = staged.where(F.col("ts") > F.lit(after).cast("timestamp_ntz"))
    return staged.select(*STAGED_COLUMNS, *keep)
