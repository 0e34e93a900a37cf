"""Shared inputs of the table-level jobs: landed meter rows, current readings and the staged table.

Each job takes ``root``, the folder that holds the landed tables (``<root>/<name>.parquet``).
The DuckDB SQL fragments below state the same inputs for checking the Spark jobs against an
independent engine over the same tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from meterlens.operators.readings import current_readings, parse_meter_rows
from meterlens.operators.staging import last_date, stage_readings
from meterlens.sources.tables import read_table


def meter_rows(spark: SparkSession, root: str) -> DataFrame:
    """Landed meter rows with parsed wall-clock ``ts`` (unparseable rows left out)."""
    return parse_meter_rows(read_table(spark, root, "meter_readings"))


def current(spark: SparkSession, root: str) -> DataFrame:
    """One current reading per plant and hour."""
    return current_readings(meter_rows(spark, root))


def staged(spark: SparkSession, root: str) -> DataFrame:
    """The staged hourly table, computed from the landed rows."""
    return stage_readings(current(spark, root))


def staged_with_last(spark: SparkSession, root: str, keep: tuple[str, ...] = ()) -> tuple[DataFrame, Column]:
    """The staged table (with ``keep`` columns of the current readings) and the last date it used."""
    cur = current(spark, root)
    last = last_date(cur)
    return stage_readings(cur, last_day=last, keep=keep), last


# DuckDB: parsed meter rows (NaN as NULL), then the current reading per plant and hour.
METER_ROWS_CTE = r"""
parsed AS (
  SELECT plant, area, received_at,
         CASE WHEN isnan(reading) THEN NULL ELSE reading END AS reading,
         CASE WHEN regexp_matches(ts_text, '^\d{1,2}\.\d{1,2}\.\d{4} \d{1,2}:\d{2}$')
              THEN try_strptime(ts_text, '%d.%m.%Y %H:%M') END AS ts
  FROM meter_readings
),
valid AS (SELECT * FROM parsed WHERE ts IS NOT NULL),
r AS (
  SELECT plant, ts, reading, area, received_at FROM (
    SELECT *, row_number() OVER (PARTITION BY plant, ts
                                 ORDER BY received_at DESC, reading DESC NULLS LAST, area DESC) AS rn
    FROM valid) WHERE rn = 1
)"""

# DuckDB: the staged table over r.
STAGED_CTE = (
    METER_ROWS_CTE
    + r""",
lagged AS (SELECT *, lag(reading) OVER (PARTITION BY plant ORDER BY ts) AS prev FROM r),
flagged AS (SELECT *, coalesce(prev > reading, false) AS is_decreasing FROM lagged),
s0 AS (
  SELECT plant, ts, CAST(hour(ts) AS BIGINT) AS hour_of_day, reading, is_decreasing,
         CAST(ts AS DATE) = (SELECT max(CAST(ts AS DATE)) FROM r) AS is_last_day,
         CASE WHEN NOT is_decreasing THEN reading - prev END AS output
  FROM flagged WHERE ts > TIMESTAMP '2024-01-01 00:00:00'
),
s AS (
  SELECT plant, ts, hour_of_day, reading, is_decreasing, is_last_day, output,
         coalesce(output > 50, false) AS is_peak, false AS is_forecast, CAST(NULL AS DOUBLE) AS forecast
  FROM s0
),
ld AS (SELECT max(CAST(ts AS DATE)) AS d FROM s)"""
)
