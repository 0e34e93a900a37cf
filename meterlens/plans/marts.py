"""Table-level jobs for the staged table and the marts built on it.

Every function takes ``(spark, root)`` and returns the result DataFrame. Constants ending in
``_SQL`` state the same result in DuckDB SQL over the landed tables; the tests compare both.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from meterlens.operators import forecast as fc
from meterlens.operators import metrics as mt
from meterlens.operators.readings import current_readings as dedupe
from meterlens.operators.readings import parse_meter_rows, raw_deltas
from meterlens.operators.staging import last_date
from meterlens.operators.staging import stage_readings as stage_current
from meterlens.plans.common import STAGED_CTE, current, staged, staged_with_last
from meterlens.session import scratch_dir
from meterlens.sources.tables import read_table
from meterlens.sources.versioned import read_current, write_version


def stage_readings(spark: SparkSession, root: str) -> DataFrame:
    """Write the staged table once under the shared scratch folder and return it read back."""
    path = scratch_dir(spark, "stage_readings")
    staged(spark, root).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


STAGE_READINGS_SQL = "WITH " + STAGED_CTE + "\nSELECT * FROM s"


def daily_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Per plant and day: hours, mean base and peak output, shares of decreasing and peak rows, day total (2 places)."""
    return mt.daily_metrics(staged(spark, root))


def _exact_mean_2(total: str, n: str) -> str:
    """DuckDB: mean of values given as integer thousandths, rounded half away from zero to 2 places."""
    return f"CASE WHEN {n} > 0 THEN sign({total}) * ((2 * abs({total}) + 10 * {n}) // (20 * {n})) / 100.0 END"


def _exact_sum_2(total: str) -> str:
    """DuckDB: a total given in integer thousandths, rounded half away from zero to 2 places."""
    return f"sign({total}) * ((2 * abs({total}) + 10) // 20) / 100.0"


# DuckDB: per plant-day sums in integer thousandths, so the rounded figures are exact.
_DAY_SUMS = """
  SELECT plant, CAST(ts AS DATE) AS date, count(*) AS total_hours,
         sum(CASE WHEN output IS NOT NULL AND NOT is_peak THEN CAST(round(output * 1000) AS BIGINT) END) AS sb,
         count(CASE WHEN output IS NOT NULL AND NOT is_peak THEN 1 END) AS nb,
         sum(CASE WHEN is_peak THEN CAST(round(output * 1000) AS BIGINT) END) AS sp,
         count(CASE WHEN is_peak THEN 1 END) AS np,
         count_if(is_decreasing) AS nd,
         sum(CAST(round(output * 1000) AS BIGINT)) AS st
  FROM s"""

DAILY_METRICS_SQL = (
    "WITH "
    + STAGED_CTE
    + ",\nds AS ("
    + _DAY_SUMS
    + """ GROUP BY 1, 2)
SELECT plant, date, total_hours, """
    + _exact_mean_2("sb", "nb")
    + " AS avg_base, "
    + _exact_mean_2("sp", "np")
    + """ AS avg_peak,
       round(100.0 * nd / total_hours, 2) AS pct_decreasing, round(100.0 * np / total_hours, 2) AS pct_peak, """
    + _exact_sum_2("st")
    + """ AS day_total
FROM ds"""
)


def last_day_metrics(spark: SparkSession, root: str) -> DataFrame:
    """The daily metrics of the latest date, from rows with actual output only."""
    st, last = staged_with_last(spark, root)
    return mt.last_day_metrics(st, last)


LAST_DAY_METRICS_SQL = (
    "WITH "
    + STAGED_CTE
    + ",\nds AS ("
    + _DAY_SUMS
    + """ WHERE CAST(ts AS DATE) = (SELECT d FROM ld) AND output IS NOT NULL GROUP BY 1, 2)
SELECT plant, date, total_hours, """
    + _exact_mean_2("sb", "nb")
    + " AS avg_base, coalesce("
    + _exact_mean_2("sp", "np")
    + """, 0) AS avg_peak,
       round(100.0 * nd / total_hours, 2) AS pct_decreasing, round(100.0 * np / total_hours, 2) AS pct_peak, """
    + _exact_sum_2("st")
    + """ AS day_total
FROM ds"""
)


def daily_totals(spark: SparkSession, root: str) -> DataFrame:
    """Unrounded per plant-day totals, means and counts before the last day."""
    return mt.daily_totals(staged(spark, root))


def historical_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Per-plant KPIs before the last day, days weighted by their row count."""
    return mt.historical_kpis(staged(spark, root), "row")


def historical_kpis_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Per-plant KPIs before the last day, every day weighted equally."""
    return mt.historical_kpis(staged(spark, root), "day")


def hourly_averages(spark: SparkSession, root: str) -> DataFrame:
    """The forecast model: mean actual output per plant and hour of day."""
    return mt.hourly_averages(staged(spark, root))


def last_measurements(spark: SparkSession, root: str) -> DataFrame:
    """Each plant's latest hour with actual output."""
    return mt.last_measurements(staged(spark, root))


def power_forecasts(spark: SparkSession, root: str) -> DataFrame:
    """Forecasts for every slot of the last day that has no staged row."""
    st, last = staged_with_last(spark, root)
    return fc.power_forecasts(st, last)


def forecast_remaining_hours(spark: SparkSession, root: str) -> DataFrame:
    """Forecasts for the hours after each plant's last actual hour on the last day."""
    st, last = staged_with_last(spark, root)
    return fc.forecast_remaining_hours(st, last)


def today_power_data(spark: SparkSession, root: str) -> DataFrame:
    """The last day's actual outputs together with forecasts for its remaining hours."""
    st, last = staged_with_last(spark, root)
    return fc.today_power_data(st, last)


def expected_day_total(spark: SparkSession, root: str) -> DataFrame:
    """Expected output of the last day per plant: actuals plus forecasts."""
    st, last = staged_with_last(spark, root)
    return fc.expected_day_total(fc.today_power_data(st, last))


def plant_kpis(spark: SparkSession, root: str) -> DataFrame:
    """The plant KPI mart: historical KPIs with the expected total of the last day."""
    st, last = staged_with_last(spark, root)
    return fc.plant_kpis(st, "row", last)


def next_day_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Forecasts for all hours of the day after the last date."""
    st, last = staged_with_last(spark, root)
    return fc.next_day_forecast(st, last)


def forecast_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Day-by-day score of the hour-of-day forecast using only earlier days."""
    return fc.forecast_backtest(staged(spark, root))


FORECAST_BACKTEST_SQL = (
    "WITH "
    + STAGED_CTE
    + """,
x AS (
  SELECT a.plant, CAST(a.ts AS DATE) AS date, a.output,
         (SELECT avg(b.output) FROM s b WHERE b.plant = a.plant AND b.hour_of_day = a.hour_of_day
            AND b.output IS NOT NULL AND CAST(b.ts AS DATE) < CAST(a.ts AS DATE)) AS forecast
  FROM s a WHERE a.output IS NOT NULL
)
SELECT plant, date, count(*) AS n_scored, avg(abs(output - forecast)) AS mae, avg(forecast - output) AS bias,
       sum(output) AS actual_total, sum(forecast) AS forecast_total
FROM x WHERE forecast IS NOT NULL GROUP BY 1, 2"""
)


def incomplete_days(spark: SparkSession, root: str) -> DataFrame:
    """Plant-days whose hour count is not 24."""
    return mt.incomplete_days(mt.daily_metrics(staged(spark, root)))


INCOMPLETE_DAYS_SQL = (
    "WITH "
    + STAGED_CTE
    + """
SELECT plant, CAST(ts AS DATE) AS date, count(*) AS total_hours, 'NOT 24' AS status
FROM s GROUP BY 1, 2 HAVING count(*) <> 24"""
)


def plant_uptime_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per plant and day: reported, producing, zero, masked and missing hours."""
    return mt.plant_uptime_daily(staged(spark, root))


PLANT_UPTIME_DAILY_SQL = (
    "WITH "
    + STAGED_CTE
    + """
SELECT plant, CAST(ts AS DATE) AS date, count(*) AS n_reported, count_if(coalesce(output > 0, false)) AS n_producing,
       count_if(coalesce(output = 0, false)) AS n_zero, count_if(output IS NULL) AS n_masked, 24 - count(*) AS n_missing
FROM s GROUP BY 1, 2"""
)


def rolling_24h_output(spark: SparkSession, root: str) -> DataFrame:
    """Per staged row: output and count over the plant's trailing 24 hours."""
    return mt.rolling_24h_output(staged(spark, root))


ROLLING_24H_OUTPUT_SQL = (
    "WITH "
    + STAGED_CTE
    + """
SELECT plant, ts,
       sum(output) OVER w AS output_24h, count(output) OVER w AS n_24h
FROM s WINDOW w AS (PARTITION BY plant ORDER BY ts
                    RANGE BETWEEN INTERVAL 23 HOURS PRECEDING AND CURRENT ROW)"""
)


def all_exceptions(spark: SparkSession, root: str) -> DataFrame:
    """The exception mart: staged peak hours plus every negative raw delta."""
    cur = current(spark, root)
    return mt.all_exceptions(stage_current(cur, last_day=last_date(cur)), raw_deltas(cur.select("plant", "ts", "reading")))


RAW_DELTAS_CTE = """,
rd AS (SELECT plant, ts, reading, reading - lag(reading) OVER (PARTITION BY plant ORDER BY ts) AS raw_delta FROM r)"""

ALL_EXCEPTIONS_SQL = (
    "WITH "
    + STAGED_CTE
    + RAW_DELTAS_CTE
    + """
SELECT plant, ts, CAST(hour(ts) AS BIGINT) AS hour_of_day, CAST(ts AS DATE) AS date, true AS is_peak,
       false AS is_negative, output FROM s WHERE is_peak
UNION ALL
SELECT plant, ts, CAST(hour(ts) AS BIGINT), CAST(ts AS DATE), false, true, raw_delta FROM rd WHERE raw_delta < 0"""
)


def last_day_exceptions(spark: SparkSession, root: str) -> DataFrame:
    """Every raw delta of the latest date flagged as peak or negative."""
    cur = current(spark, root)
    return mt.last_day_exceptions(raw_deltas(cur.select("plant", "ts", "reading")), last_day=last_date(cur))


LAST_DAY_EXCEPTIONS_SQL = (
    "WITH "
    + STAGED_CTE
    + RAW_DELTAS_CTE
    + """
SELECT CAST(hour(ts) AS BIGINT) AS hour_of_day, plant, raw_delta > 50 AS is_peak, raw_delta < 0 AS is_negative,
       raw_delta AS output
FROM rd WHERE raw_delta IS NOT NULL AND CAST(ts AS DATE) = (SELECT max(CAST(ts AS DATE)) FROM r)"""
)


def area_hourly_output(spark: SparkSession, root: str) -> DataFrame:
    """Summed output, reporting plants and peaks per area and hour."""
    return mt.area_hourly_output(staged_with_last(spark, root, keep=("area",))[0])


AREA_HOURLY_CTE = """,
sa AS (SELECT s.*, r.area FROM s LEFT JOIN r USING (plant, ts)),
aho AS (
  SELECT area, ts, sum(output) AS output, count(DISTINCT plant) AS n_plants, count_if(is_peak) AS n_peak
  FROM sa GROUP BY 1, 2
)"""

AREA_HOURLY_OUTPUT_SQL = "WITH " + STAGED_CTE + AREA_HOURLY_CTE + "\nSELECT * FROM aho"


def top_plants_by_output(spark: SparkSession, root: str) -> DataFrame:
    """The ten plants with the largest total output in each area."""
    return mt.top_plants_by_output(staged_with_last(spark, root, keep=("area",))[0])


TOP_PLANTS_BY_OUTPUT_SQL = (
    "WITH "
    + STAGED_CTE
    + """,
sa AS (SELECT s.*, r.area FROM s LEFT JOIN r USING (plant, ts)),
t AS (SELECT area, plant, sum(output) AS total, count(*) AS n_hours FROM sa WHERE output IS NOT NULL GROUP BY 1, 2),
k AS (SELECT *, row_number() OVER (PARTITION BY area ORDER BY total DESC, plant) AS rank FROM t)
SELECT area, CAST(rank AS INTEGER) AS rank, plant, total, n_hours FROM k WHERE rank <= 10"""
)


def rebuild(spark: SparkSession, raw: DataFrame, target: str, run_id: str | None = None) -> DataFrame:
    """Rebuild the staged table and the six marts under ``target`` from landed meter rows.

    The current readings are kept in executor memory (spilling to disk, recomputed from the
    landed files if an executor is lost) for the two uses in the run: the staged table and the
    negative raw deltas of the exception mart. The staged table is written first and every mart
    reads it back; the six mart writes run as concurrent jobs. Returns ``table_name, row_count``
    per written table.
    """
    run = run_id or uuid.uuid4().hex[:12]
    cur = dedupe(parse_meter_rows(raw)).persist()
    try:
        counts = [("stage_readings", write_version(stage_current(cur), target, "stage_readings", run))]
        st = read_current(spark, target, "stage_readings")
        last = last_date(st)
        deltas = raw_deltas(cur.select("plant", "ts", "reading"))
        marts_out = {
            "daily_metrics": mt.daily_metrics(st),
            "last_day_metrics": mt.last_day_metrics(st, last),
            "all_exceptions": mt.all_exceptions(st, deltas),
            "power_forecasts": fc.power_forecasts(st, last),
            "today_power_data": fc.today_power_data(st, last),
            "plant_kpis": fc.plant_kpis(st, "row", last),
        }
        # The marts are independent of each other; their jobs are submitted together so the
        # cluster runs them side by side instead of leaving slots idle between small jobs.
        with ThreadPoolExecutor(max_workers=len(marts_out)) as pool:
            futures = {name: pool.submit(write_version, df, target, name, run) for name, df in marts_out.items()}
            counts.extend((name, fut.result()) for name, fut in futures.items())
    finally:
        cur.unpersist()
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def rebuild_marts(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild all marts from the landed meter rows into a fresh folder and report the row counts."""
    return rebuild(spark, read_table(spark, root, "meter_readings"), scratch_dir(spark, "marts"))
