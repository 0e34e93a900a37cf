"""Meter readings: validation, de-duplication of deliveries and the three definitions of hourly output.

Readings are cumulative (MWh). Hourly output is a difference of consecutive readings, and the
library keeps three variants apart because they give different numbers on the same data:

* ``raw_deltas``: plain difference, negatives kept;
* staging (``meterlens.operators.staging``): a falling reading masks its own output to NULL, the
  next row is still differenced against the bad reading;
* ``drop_and_rediff``: falling rows are removed once and the survivors are differenced again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlens.functions import nan_to_null, parse_wallclock
from meterlens.operators.series import with_previous, with_running_max

# Validation rules for landed meter rows, in the order they are checked.
REJECT_RULES = ("bad_timestamp", "null_reading", "nan_reading")


def parse_meter_rows(raw: DataFrame) -> DataFrame:
    """Typed meter rows: ``plant, ts, reading, area, received_at`` for rows whose time parses.

    ``ts`` is the wall-clock hour without zone; NaN readings become NULL; plant names are kept
    exactly as delivered (no trimming or case folding). Repeated deliveries are all kept. The
    parsed time comes out of a one-element ``explode`` so that the filter on it does not make
    the optimizer parse every row twice.
    """
    return (
        raw.select(
            "plant",
            F.explode(F.array(parse_wallclock("ts_text"))).alias("ts"),
            nan_to_null("reading").alias("reading"),
            "area",
            "received_at",
        )
        .where(F.col("ts").isNotNull())
    )


def reject_reason(ts_text: str | Column = "ts_text", reading: str | Column = "reading") -> Column:
    """Name of the first validation rule a landed row fails, NULL when it passes all of them."""
    r = F.col(reading) if isinstance(reading, str) else reading
    return (
        F.when(parse_wallclock(ts_text).isNull(), F.lit("bad_timestamp"))
        .when(r.isNull(), F.lit("null_reading"))
        .when(F.isnan(r), F.lit("nan_reading"))
    )


def quarantine(raw: DataFrame) -> DataFrame:
    """Every landed row that fails validation, unchanged, with the first failing rule as ``reason``."""
    return (
        raw.select("ts_text", "plant", "reading", "area", "received_at", reject_reason().alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def delivery_rank(received_at: str = "received_at", reading: str = "reading") -> Column:
    """Sort key of competing deliveries for one plant-hour; the largest wins.

    Later ``received_at`` wins; on equal arrival the larger reading, and any reading beats NULL
    (NULL sorts first inside a struct). ``area`` breaks exact ties deterministically.
    """
    return F.struct(F.col(received_at), F.col(reading), F.col("area"))


def current_readings(parsed: DataFrame) -> DataFrame:
    """One current row per (plant, ts) from repeated and corrected deliveries.

    A grouped ``max`` over the delivery rank is used instead of a window so that Spark combines
    map-side: a plant-hour re-sent millions of times shrinks to one row per task before the shuffle.
    """
    best = parsed.groupBy("plant", "ts").agg(F.max(delivery_rank()).alias("_w"))
    return best.select(
        "plant",
        "ts",
        F.col("_w.reading").alias("reading"),
        F.col("_w.area").alias("area"),
        F.col("_w.received_at").alias("received_at"),
    )


def reading_versions(parsed: DataFrame) -> DataFrame:
    """Every value that a plant-hour's reading has had, with the period in which it counted.

    A version counts from ``valid_from`` (included; NULL for deliveries without an arrival time, which
    count before all others) to ``valid_to`` (excluded; NULL if it still counts). A delivery that repeats
    the reading in force starts no version, one that brings back an older reading does. NULL is a value
    like any other.
    """
    # Of deliveries that arrive together the largest reading counts; combining them shrinks repeats before the shuffle.
    arrived = parsed.groupBy("plant", "ts", "received_at").agg(F.max("reading").alias("reading"))
    by_arrival = Window.partitionBy("plant", "ts").orderBy(F.col("received_at").asc_nulls_first())
    changed = arrived.withColumns(
        {"before": F.lag("reading").over(by_arrival), "version": F.row_number().over(by_arrival)}
    ).where((F.col("version") == 1) | ~F.col("reading").eqNullSafe(F.col("before")))
    return changed.select(
        "plant",
        "ts",
        F.row_number().over(by_arrival).cast("bigint").alias("version"),
        "reading",
        F.col("received_at").alias("valid_from"),
        F.lead("received_at").over(by_arrival).alias("valid_to"),
    )


def raw_deltas(current: DataFrame) -> DataFrame:
    """``raw_delta`` = reading minus the plant's previous reading; NULL first row, negatives kept."""
    d = with_previous(current, ["reading"])
    return d.withColumn("raw_delta", F.col("reading") - F.col("prev_reading")).drop("prev_reading")


def drop_and_rediff(current: DataFrame, before: str | None = "2024-02-11 00:00:00") -> DataFrame:
    """Remove falling readings once, then difference the survivors (``output``).

    A row falls when its reading is below the previous reading (never the first row, never with a
    NULL on either side). The pass runs once, so a partial recovery can still give a negative
    output. ``before`` is an exclusive upper time bound applied before differencing.
    """
    r = current if before is None else current.where(F.col("ts") < F.lit(before).cast("timestamp_ntz"))
    d = with_previous(r, ["reading"])
    kept = d.where(~F.coalesce(F.col("reading") - F.col("prev_reading") < 0, F.lit(False))).drop("prev_reading")
    d2 = with_previous(kept, ["reading"])
    return d2.select(
        "plant", "ts", "area", "reading", (F.col("reading") - F.col("prev_reading")).alias("output")
    )


def falling_flags(current: DataFrame, before: str | None = "2024-02-11 00:00:00") -> DataFrame:
    """Rows with ``falls`` (reading below the previous one) and ``prev_falls`` of the previous row."""
    r = current if before is None else current.where(F.col("ts") < F.lit(before).cast("timestamp_ntz"))
    d = with_previous(r, ["reading"])
    d = d.withColumn("falls", F.coalesce(F.col("reading") - F.col("prev_reading") < 0, F.lit(False)))
    d = with_previous(d.drop("prev_reading"), ["falls"])
    return d


def consecutive_drops(current: DataFrame, before: str | None = "2024-02-11 00:00:00") -> DataFrame:
    """Falling readings whose previous reading also fell (double negative spikes)."""
    d = falling_flags(current, before)
    return d.where(F.col("falls") & F.coalesce(F.col("prev_falls"), F.lit(False))).select("plant", "ts", "reading")


def anomaly_context(
    current: DataFrame, drops: DataFrame, hours: int = 3, before: str | None = "2024-02-11 00:00:00"
) -> DataFrame:
    """Readings of all plants within +-``hours`` (inclusive) of the first double drop.

    The first hit is the smallest (plant, ts). It is a single row, so the range condition joins
    against a one-row broadcast; no hit gives no rows.
    """
    r = current if before is None else current.where(F.col("ts") < F.lit(before).cast("timestamp_ntz"))
    hit = drops.orderBy("plant", "ts").limit(1).select(F.col("ts").alias("_hit"))
    cond = F.col("ts").between(
        F.col("_hit") - F.make_dt_interval(hours=F.lit(hours)), F.col("_hit") + F.make_dt_interval(hours=F.lit(hours))
    )
    return r.join(F.broadcast(hit), cond, "inner").select("plant", "ts", "reading")


def clean_until_monotone(current: DataFrame) -> DataFrame:
    """Keep the rows whose reading is at least every earlier reading, then difference.

    Removing falling rows pass after pass until nothing falls keeps exactly these rows. ``rounds``
    is the number of passes that removed something for the plant; it is the longest chain of
    removals, computed per plant (see ``removal_passes``).
    """
    r = current.where(F.col("reading").isNotNull())
    m = with_running_max(r, "reading")
    kept = m.where(F.col("prior_max").isNull() | (F.col("reading") >= F.col("prior_max"))).drop("prior_max")
    d = with_previous(kept, ["reading"])
    out = d.select("plant", "ts", "reading", (F.col("reading") - F.col("prev_reading")).alias("output"))
    rounds = removal_passes(r)
    return out.join(rounds, "plant", "left").select(
        "plant", "ts", "reading", "output", F.coalesce("rounds", F.lit(0)).cast("bigint").alias("rounds")
    )


def removal_passes(readings: DataFrame) -> DataFrame:
    """Per plant, how many removal passes remove something before the series never falls.

    A row is removed in pass ``1 + max(pass of the rows between it and the nearest earlier row with
    a strictly greater reading)``; this needs the plant's rows in order, so it runs as a grouped
    pandas function per plant on the (plant, ts, reading) columns only. A plant's series holds one
    row per hour, so a group is bounded by the hours of the history, not by the data volume.
    """
    import pandas as pd

    def passes(pdf: pd.DataFrame) -> pd.DataFrame:
        values = pdf.sort_values("ts")["reading"].to_numpy()
        stack: list[tuple[float, int]] = []
        best = 0
        for x in values:
            deepest = 0
            while stack and stack[-1][0] <= x:
                deepest = max(deepest, stack.pop()[1])
            depth = 0 if not stack else deepest + 1
            best = max(best, depth)
            stack.append((x, depth))
        return pd.DataFrame({"plant": [pdf["plant"].iloc[0]], "rounds": [best]})

    return (
        readings.select("plant", "ts", "reading")
        .groupBy("plant")
        .applyInPandas(passes, schema="plant string, rounds long")
    )
