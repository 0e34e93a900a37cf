"""Parsing, time-zone and numeric column expressions.

Everything here returns a ``Column`` built from Spark built-ins, so jobs that use these stay
JVM-side and inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Meter wall-clock text: day.month.year hour:minute; day, month and hour may be unpadded.
WALLCLOCK_FORMAT = "d.M.yyyy H:mm"

# Market time text: 'yyyy-MM-dd HH:mm:ss' followed by a UTC offset '+hh:mm' or '-hh:mm'.
OFFSET_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}[+-]\d{2}:\d{2}$"
OFFSET_FORMAT = "yyyy-MM-dd HH:mm:ssXXX"

# Local clock of the bidding areas.
MARKET_TZ = "Europe/Berlin"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Session time zones on which zone-less and zoned timestamps share their wall clock.
_UTC_NAMES = {"UTC", "Etc/UTC", "GMT", "Etc/GMT", "Z", "Zulu", "UCT", "Etc/UCT", "Universal", "+00:00", "Etc/Universal"}


def _session_is_utc() -> bool:
    """Whether the active session reads timestamps on the UTC clock (the default of ``build_session``).

    On that clock casts between zone-less and zoned timestamps are exact and cheap; on any other
    session zone the helpers below switch to arithmetic on epoch seconds, which is exact there too.
    """
    from pyspark.sql import SparkSession

    spark = SparkSession.getActiveSession()
    if spark is None:
        return False
    return spark.conf.get("spark.sql.session.timeZone") in _UTC_NAMES


def _ntz_from_epoch(seconds: Column) -> Column:
    """Zone-less wall-clock time whose UTC reading is the given epoch second."""
    day = F.date_from_unix_date(F.floor(seconds / 86400).cast("int"))
    sod = F.pmod(seconds, F.lit(86400))
    return F.make_timestamp_ntz(
        F.year(day),
        F.month(day),
        F.dayofmonth(day),
        (sod / 3600).cast("int"),
        (F.pmod(sod, F.lit(3600)) / 60).cast("int"),
        F.pmod(sod, F.lit(60)).cast("int"),
    )


def wallclock_seconds(ts_ntz: str | Column) -> Column:
    """Seconds since 1970-01-01 00:00 of a zone-less wall-clock time (no zone, no daylight saving)."""
    if _session_is_utc():
        return F.unix_seconds(_col(ts_ntz).cast("timestamp"))
    return _epoch_of_ntz(_col(ts_ntz))


def hour_start(instant: str | Column) -> Column:
    """An instant truncated to the start of its UTC hour, independent of the session time zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(_col(instant)) / 3600) * 3600)


def _epoch_of_ntz(ts_ntz: Column) -> Column:
    """Epoch second of a zone-less time read on the UTC clock."""
    days = F.unix_date(F.to_date(ts_ntz))
    return (
        days.cast("long") * 86400
        + F.hour(ts_ntz).cast("long") * 3600
        + F.minute(ts_ntz).cast("long") * 60
        + F.second(ts_ntz).cast("long")
    )


def parse_wallclock(text: str | Column) -> Column:
    """Parse meter text ``d.M.yyyy H:mm`` into ``timestamp_ntz``; anything else gives NULL.

    Spark's datetime parser is strict about the order of fields, the separators, the four-digit
    year, the two-digit minutes, trailing text and impossible dates (31 February, hour 24). It
    accepts more than two digits for the single-letter fields, so three cheap position checks
    keep day, month and hour to one or two digits. The text is parsed with an explicit UTC offset
    and turned into a wall-clock value by arithmetic, so the result does not depend on the
    session time zone (a wall time inside a daylight-saving gap of that zone stays as written).
    On a UTC session the parsed instant is simply cast, which is the same result.
    """
    t = _col(text)
    dot = F.instr(t, ".")
    space = F.instr(t, " ")
    colon = F.instr(t, ":")
    # Day: at most two characters before the first dot; month: the dot, up to two digits, a dot
    # and four year digits before the space; hour: up to two digits between space and colon.
    widths = (dot <= 3) & (space - dot <= 8) & (colon - space <= 3)
    if _session_is_utc():
        return F.when(widths, F.try_to_timestamp(t, F.lit(WALLCLOCK_FORMAT)).cast("timestamp_ntz"))
    instant = F.try_to_timestamp(F.concat(t, F.lit(" Z")), F.lit(WALLCLOCK_FORMAT + " X"))
    return F.when(widths & instant.isNotNull(), _ntz_from_epoch(F.unix_seconds(instant)))


def parse_offset_instant(text: str | Column) -> Column:
    """Parse market text with a UTC offset into an instant (``timestamp``); bad text gives NULL."""
    t = _col(text)
    return F.when(t.rlike(OFFSET_PATTERN), F.try_to_timestamp(t, F.lit(OFFSET_FORMAT)))


def wallclock_to_instant(ts_ntz: str | Column, tz: str = MARKET_TZ) -> Column:
    """Read a zone-less wall-clock time as local time in ``tz`` and return the instant.

    Independent of the session time zone: the wall clock is converted to UTC with both zones
    named, and the instant is built from its epoch second.
    """
    if _session_is_utc():
        return F.to_utc_timestamp(_col(ts_ntz).cast("timestamp"), tz)
    utc_wall = F.convert_timezone(F.lit(tz), F.lit("UTC"), _col(ts_ntz))
    return F.timestamp_seconds(_epoch_of_ntz(utc_wall))


def _local_wall(instant: str | Column, tz: str) -> Column:
    """Zone-less local wall-clock time in ``tz`` of an instant, independent of the session zone."""
    if _session_is_utc():
        return F.from_utc_timestamp(_col(instant), tz).cast("timestamp_ntz")
    utc_wall = _ntz_from_epoch(F.unix_seconds(_col(instant)))
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc_wall)


def local_hour(instant: str | Column, tz: str = MARKET_TZ) -> Column:
    """Hour of day (0-23) of an instant on the local clock of ``tz``."""
    return F.hour(_local_wall(instant, tz))


def local_date(instant: str | Column, tz: str = MARKET_TZ) -> Column:
    """Calendar date of an instant on the local clock of ``tz``."""
    return F.to_date(_local_wall(instant, tz))


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL; Spark would otherwise propagate NaN and treat it as larger than any number."""
    x = _col(c)
    return F.when(~F.isnan(x), x)


def round_half_up(c: str | Column, places: int = 2) -> Column:
    """Round halves away from zero (``round``, not banker's ``bround``)."""
    return F.round(_col(c), places)


def pct(numerator: str | Column, denominator: str | Column) -> Column:
    """100 * numerator / denominator as double; NULL instead of an error when the divisor is 0."""
    return F.try_divide(F.lit(100.0) * _col(numerator).cast("double"), _col(denominator).cast("double"))
