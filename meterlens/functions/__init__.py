"""Column expressions shared by the jobs; all are built-in Spark functions, so they stay in codegen."""

from meterlens.functions.columns import (
    MARKET_TZ,
    hour_start,
    local_date,
    local_hour,
    nan_to_null,
    parse_offset_instant,
    parse_wallclock,
    pct,
    round_half_up,
    wallclock_seconds,
    wallclock_to_instant,
)

__all__ = [
    "MARKET_TZ",
    "hour_start",
    "local_date",
    "local_hour",
    "nan_to_null",
    "parse_offset_instant",
    "parse_wallclock",
    "pct",
    "round_half_up",
    "wallclock_seconds",
    "wallclock_to_instant",
]
