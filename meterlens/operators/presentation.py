"""Selection, calendar fields, scaling and presentation helpers shared by reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlens.functions import local_date, local_hour


def filter_readings(
    df: DataFrame, after: str | None = None, before: str | None = None, plants: Sequence[str] | None = None
) -> DataFrame:
    """Keep rows with ``after < ts < before`` (both exclusive, each optional) of the given plants."""
    out = df
    if after is not None:
        out = out.where(F.col("ts") > F.lit(after).cast(df.schema["ts"].dataType))
    if before is not None:
        out = out.where(F.col("ts") < F.lit(before).cast(df.schema["ts"].dataType))
    if plants is not None:
        out = out.where(F.col("plant").isin(list(plants)))
    return out


def add_calendar_fields(df: DataFrame, ts: str = "ts", tz: str | None = None) -> DataFrame:
    """Add ``hour_of_day`` and ``date``; zone-less times use their wall clock, instants the clock of ``tz``."""
    if tz is None:
        return df.withColumns({"hour_of_day": F.hour(ts).cast("bigint"), "date": F.to_date(ts)})
    return df.withColumns({"hour_of_day": local_hour(ts, tz).cast("bigint"), "date": local_date(ts, tz)})


def flag_peaks(df: DataFrame, threshold: float = 50.0, value: str = "output") -> DataFrame:
    """Add ``is_peak``: strictly above the threshold; a NULL value is not a peak."""
    return df.withColumn("is_peak", F.coalesce(F.col(value) > F.lit(float(threshold)), F.lit(False)))


def minmax_scale(
    df: DataFrame, cols: Sequence[str], lo: float = 0.0, hi: float = 100.0, invert: Sequence[str] = (), by: Sequence[str] = ()
) -> DataFrame:
    """Add ``<col>_scaled`` mapping each column's range onto [lo, hi], per group ``by`` if given.

    A constant column maps to ``lo``; inverted columns become ``hi + lo - scaled``. The minimum and
    maximum come from one aggregate per group, joined back on the group keys (or a scalar
    subquery when there are none), so no window holds a whole group.
    """
    stats = [F.min(c).alias(f"_lo_{c}") for c in cols] + [F.max(c).alias(f"_hi_{c}") for c in cols]
    if by:
        base = df.join(df.groupBy(*by).agg(*stats), list(by), "left")
        lo_of = {c: F.col(f"_lo_{c}") for c in cols}
        hi_of = {c: F.col(f"_hi_{c}") for c in cols}
    else:
        base = df
        agg = df.agg(*stats)
        lo_of = {c: agg.select(f"_lo_{c}").scalar() for c in cols}
        hi_of = {c: agg.select(f"_hi_{c}").scalar() for c in cols}

    def scaled(c: str) -> Column:
        frac = F.coalesce(F.try_divide(F.col(c) - lo_of[c], hi_of[c] - lo_of[c]), F.lit(0.0))
        v = F.lit(lo) + (F.lit(hi) - F.lit(lo)) * frac
        v = F.lit(hi + lo) - v if c in invert else v
        return F.when(F.col(c).isNotNull(), v)

    out = base.withColumns({f"{c}_scaled": scaled(c) for c in cols})
    return out.drop(*[f"_lo_{c}" for c in cols], *[f"_hi_{c}" for c in cols])


def sort_report(df: DataFrame, keys: Sequence[str | Column]) -> DataFrame:
    """Presentation order for a finished report; apply only when the rows are shown or exported."""
    return df.orderBy(*keys)


def preview(df: DataFrame, order: Sequence[str], n: int = 5, last: bool = False) -> DataFrame:
    """The first (or last) ``n`` rows in ``order``; Spark keeps only ``n`` rows per task before merging."""
    keys = [F.col(c).desc() if last else F.col(c).asc() for c in order]
    top = df.orderBy(*keys).limit(n)
    return top.orderBy(*order) if last else top
