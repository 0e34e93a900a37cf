"""Table-level jobs over meter readings: landing, de-duplication, cleaning, audits and distributions."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from meterlens.operators import distributions as ds
from meterlens.operators import quality as ql
from meterlens.operators import readings as rd
from meterlens.plans.common import METER_ROWS_CTE, STAGED_CTE, current, meter_rows, staged
from meterlens.session import scratch_dir
from meterlens.sources.meter import load_meter_readings as load_rows
from meterlens.sources.tables import read_table

log = logging.getLogger(__name__)

# Time bounds (exclusive) of the deviation job and of the drop-once cleaning used by the analyses.
FLOW_AFTER = "2024-01-01 00:00:00"
FLOW_BEFORE = "2024-02-11 01:00:00"
ANALYSIS_BEFORE = "2024-02-11 00:00:00"


def load_meter_readings(spark: SparkSession, root: str) -> DataFrame:
    """Land meter rows into the raw readings table (and quarantine), return the table as written."""
    base = scratch_dir(spark, "load_meter_readings")
    report = load_rows(read_table(spark, root, "meter_readings"), f"{base}/raw_readings", f"{base}/quarantine")
    log.info("loaded %d meter rows, rejected %d", report.loaded, report.rejected)
    return spark.read.parquet(f"{base}/raw_readings")


LOAD_METER_READINGS_SQL = "WITH " + METER_ROWS_CTE + "\nSELECT plant, ts, reading, area, received_at FROM valid"


def quarantine_bad_readings(spark: SparkSession, root: str) -> DataFrame:
    """Landed meter rows failing validation, with the first failing rule."""
    return rd.quarantine(read_table(spark, root, "meter_readings"))


QUARANTINE_BAD_READINGS_SQL = r"""
SELECT ts_text, plant, reading, area, received_at,
  CASE WHEN NOT regexp_matches(ts_text, '^\d{1,2}\.\d{1,2}\.\d{4} \d{1,2}:\d{2}$')
            OR try_strptime(ts_text, '%d.%m.%Y %H:%M') IS NULL THEN 'bad_timestamp'
       WHEN reading IS NULL THEN 'null_reading'
       WHEN isnan(reading) THEN 'nan_reading' END AS reason
FROM meter_readings
WHERE NOT regexp_matches(ts_text, '^\d{1,2}\.\d{1,2}\.\d{4} \d{1,2}:\d{2}$')
   OR try_strptime(ts_text, '%d.%m.%Y %H:%M') IS NULL OR reading IS NULL OR isnan(reading)"""


def current_readings(spark: SparkSession, root: str) -> DataFrame:
    """One current reading per plant and hour from repeated and corrected deliveries."""
    return current(spark, root)


CURRENT_READINGS_SQL = "WITH " + METER_ROWS_CTE + "\nSELECT * FROM r"


def reading_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each reading with the period in which it counted, so that past reports can be reproduced."""
    return rd.reading_versions(meter_rows(spark, root))


def raw_deltas(spark: SparkSession, root: str) -> DataFrame:
    """Plain differences of consecutive readings, negatives kept."""
    return rd.raw_deltas(current(spark, root).select("plant", "ts", "reading"))


RAW_DELTAS_SQL = (
    "WITH "
    + METER_ROWS_CTE
    + "\nSELECT plant, ts, reading, reading - lag(reading) OVER (PARTITION BY plant ORDER BY ts) AS raw_delta FROM r"
)


def mean_output(spark: SparkSession, root: str) -> DataFrame:
    """Mean raw delta per plant within the deviation job's time bounds."""
    return ql.mean_output(rd.raw_deltas(current(spark, root).select("plant", "ts", "reading")), FLOW_AFTER, FLOW_BEFORE)


_BOUNDED_DELTAS_CTE = """,
rd AS (SELECT plant, ts, reading - lag(reading) OVER (PARTITION BY plant ORDER BY ts) AS raw_delta FROM r),
kd AS (SELECT * FROM rd WHERE ts > TIMESTAMP '2024-01-01 00:00:00' AND ts < TIMESTAMP '2024-02-11 01:00:00'),
om AS (SELECT plant, avg(raw_delta) AS overall_mean FROM kd GROUP BY plant)"""

MEAN_OUTPUT_SQL = "WITH " + METER_ROWS_CTE + _BOUNDED_DELTAS_CTE + "\nSELECT * FROM om"


def deviation_flow(spark: SparkSession, root: str) -> DataFrame:
    """The deviation job: read the raw readings table, replace the mean-output and daily-deviation tables."""
    base = scratch_dir(spark, "deviation_flow")
    cur = current(spark, root)
    deltas = rd.raw_deltas(cur.select("plant", "ts", "reading"))
    ql.mean_output(deltas, FLOW_AFTER, FLOW_BEFORE).write.mode("overwrite").parquet(f"{base}/mean_output")
    ql.daily_deviation(deltas, FLOW_AFTER, FLOW_BEFORE).write.mode("overwrite").parquet(f"{base}/daily_deviation")
    return spark.read.parquet(f"{base}/daily_deviation")


DEVIATION_FLOW_SQL = (
    "WITH "
    + METER_ROWS_CTE
    + _BOUNDED_DELTAS_CTE
    + """
SELECT d.plant, d.date, d.day_mean, om.overall_mean, d.day_mean - om.overall_mean AS deviation
FROM (SELECT plant, CAST(ts AS DATE) AS date, avg(raw_delta) AS day_mean FROM kd GROUP BY 1, 2) d
JOIN om USING (plant)"""
)


def drop_and_rediff(spark: SparkSession, root: str) -> DataFrame:
    """Falling readings removed once, survivors differenced again."""
    return rd.drop_and_rediff(current(spark, root), ANALYSIS_BEFORE)


CLEAN_CTE = """,
ra AS (SELECT * FROM r WHERE ts < TIMESTAMP '2024-02-11 00:00:00'),
fa AS (SELECT *, coalesce(reading - lag(reading) OVER (PARTITION BY plant ORDER BY ts) < 0, false) AS falls FROM ra),
clean AS (
  SELECT plant, ts, area, reading, reading - lag(reading) OVER (PARTITION BY plant ORDER BY ts) AS output
  FROM fa WHERE NOT falls
)"""

DROP_AND_REDIFF_SQL = "WITH " + METER_ROWS_CTE + CLEAN_CTE + "\nSELECT * FROM clean"


def clean_until_monotone(spark: SparkSession, root: str) -> DataFrame:
    """Falling readings removed until no reading falls, with the number of passes."""
    return rd.clean_until_monotone(current(spark, root))


def consecutive_drops(spark: SparkSession, root: str) -> DataFrame:
    """Falling readings whose previous reading also fell."""
    return rd.consecutive_drops(current(spark, root), ANALYSIS_BEFORE)


DROPS_CTE = """,
ra AS (SELECT * FROM r WHERE ts < TIMESTAMP '2024-02-11 00:00:00'),
fa AS (SELECT *, coalesce(reading - lag(reading) OVER (PARTITION BY plant ORDER BY ts) < 0, false) AS falls FROM ra),
cd AS (
  SELECT plant, ts, reading FROM (
    SELECT *, lag(falls) OVER (PARTITION BY plant ORDER BY ts) AS prev_falls FROM fa)
  WHERE falls AND coalesce(prev_falls, false)
)"""

CONSECUTIVE_DROPS_SQL = "WITH " + METER_ROWS_CTE + DROPS_CTE + "\nSELECT * FROM cd"


def anomaly_context(spark: SparkSession, root: str) -> DataFrame:
    """Readings of all plants within three hours of the first double drop."""
    cur = current(spark, root)
    return rd.anomaly_context(cur, rd.consecutive_drops(cur, ANALYSIS_BEFORE), 3, ANALYSIS_BEFORE)


ANOMALY_CONTEXT_SQL = (
    "WITH "
    + METER_ROWS_CTE
    + DROPS_CTE
    + """,
hit AS (SELECT ts FROM cd ORDER BY plant, ts LIMIT 1)
SELECT ra.plant, ra.ts, ra.reading FROM ra, hit
WHERE ra.ts BETWEEN hit.ts - INTERVAL 3 HOUR AND hit.ts + INTERVAL 3 HOUR"""
)


def rank_peaks(spark: SparkSession, root: str) -> DataFrame:
    """Each plant's cleaned peak hours ranked by output."""
    return ql.rank_peaks(rd.drop_and_rediff(current(spark, root), ANALYSIS_BEFORE))


RANK_PEAKS_SQL = (
    "WITH "
    + METER_ROWS_CTE
    + CLEAN_CTE
    + """
SELECT plant, CAST(row_number() OVER (PARTITION BY plant ORDER BY output DESC, ts) - 1 AS BIGINT) AS rank, ts, output
FROM clean WHERE output > 50"""
)


def meter_restarts(spark: SparkSession, root: str) -> DataFrame:
    """Hours where a meter restarted near zero, with the level it lost."""
    return ql.meter_restarts(current(spark, root))


METER_RESTARTS_SQL = (
    "WITH "
    + METER_ROWS_CTE
    + """,
p AS (SELECT plant, ts, reading, lag(reading) OVER (PARTITION BY plant ORDER BY ts) AS prev FROM r)
SELECT plant, ts, prev AS reading_before, reading AS reading_after, prev - reading AS level_lost
FROM p WHERE prev > 0 AND reading >= 0 AND reading < prev * 0.01"""
)


def readings_quality_summary(spark: SparkSession, root: str) -> DataFrame:
    """Table-wide counts and shares of plants, rows, falling readings and peaks."""
    return ql.quality_summary(current(spark, root))


READINGS_QUALITY_SUMMARY_SQL = (
    "WITH "
    + METER_ROWS_CTE
    + """,
d AS (SELECT *, coalesce(lag(reading) OVER (PARTITION BY plant ORDER BY ts) > reading, false) AS is_dec FROM r),
c AS (SELECT reading - lag(reading) OVER (PARTITION BY plant ORDER BY ts) AS output FROM d WHERE NOT is_dec),
t AS (SELECT count(DISTINCT plant) AS n_plants, count(*) AS n_rows, count_if(is_dec) AS n_decreasing FROM d),
p AS (SELECT count_if(coalesce(output > 50, false)) AS n_peak FROM c)
SELECT n_plants, n_rows, n_decreasing,
       CASE WHEN n_rows > 0 THEN 100.0 * n_decreasing / n_rows END AS pct_decreasing,
       n_peak,
       CASE WHEN n_rows - n_decreasing > 0 THEN 100.0 * n_peak / (n_rows - n_decreasing) END AS pct_peak
FROM t, p"""
)


def reading_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Interior runs of missing hours per plant."""
    return ql.reading_gaps(current(spark, root))


READING_GAPS_SQL = (
    "WITH "
    + METER_ROWS_CTE
    + """,
g AS (SELECT plant, ts, lag(ts) OVER (PARTITION BY plant ORDER BY ts) AS prev FROM r)
SELECT plant, prev + INTERVAL 1 HOUR AS gap_start, ts - INTERVAL 1 HOUR AS gap_end,
       CAST(date_diff('hour', prev, ts) - 1 AS BIGINT) AS missing_hours
FROM g WHERE prev IS NOT NULL AND date_diff('hour', prev, ts) > 1"""
)


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Per area and day: deliveries, those more than a day late, and the worst delay."""
    return ql.late_arrivals(meter_rows(spark, root))


LATE_ARRIVALS_SQL = (
    "WITH "
    + METER_ROWS_CTE
    + """,
x AS (SELECT area, CAST(ts AS DATE) AS date,
             (epoch_us(received_at) - epoch_us(timezone('Europe/Berlin', ts))) / 3.6e9 AS delay FROM valid)
SELECT area, date, count(*) AS n_rows, count_if(delay > 24) AS n_late, max(delay) AS max_delay_hours
FROM x GROUP BY 1, 2"""
)


def reading_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Plant-hours delivered with differing readings and which version counts."""
    return ql.reading_conflicts(meter_rows(spark, root))


READING_CONFLICTS_SQL = (
    "WITH "
    + METER_ROWS_CTE
    + """,
g AS (
  SELECT plant, ts, count(*) AS n_deliveries,
         count(DISTINCT reading) + max(CASE WHEN reading IS NULL THEN 1 ELSE 0 END) AS n_versions,
         min(reading) AS min_reading, max(reading) AS max_reading, max(received_at) AS last_received_at
  FROM valid GROUP BY 1, 2
),
fr AS (
  SELECT plant, ts, reading AS first_reading FROM (
    SELECT *, row_number() OVER (PARTITION BY plant, ts ORDER BY received_at, reading DESC NULLS LAST) AS rn
    FROM valid) WHERE rn = 1
)
SELECT g.plant, g.ts, g.n_deliveries, CAST(g.n_versions AS BIGINT) AS n_versions, fr.first_reading,
       r.reading AS current_reading, g.min_reading, g.max_reading, g.last_received_at
FROM g JOIN r USING (plant, ts) JOIN fr USING (plant, ts) WHERE g.n_versions >= 2"""
)


def distinct_plants_approx(spark: SparkSession, root: str) -> DataFrame:
    """Exact rows and estimated distinct reporting plants per area and day."""
    return ql.distinct_plants_approx(meter_rows(spark, root))


def output_histogram_base(spark: SparkSession, root: str) -> DataFrame:
    """Per-plant histogram of cleaned output over 0 to 50 MWh in 49 bins."""
    return ds.output_histogram(rd.drop_and_rediff(current(spark, root), ANALYSIS_BEFORE), 0.0, 50.0, 49)


def output_histogram_peak(spark: SparkSession, root: str) -> DataFrame:
    """Per-plant histogram of cleaned output over 50 to 851 MWh in 49 bins."""
    return ds.output_histogram(rd.drop_and_rediff(current(spark, root), ANALYSIS_BEFORE), 50.0, 851.0, 49)


def _histogram_sql(lo: float, hi: float, bins: int = 49) -> str:
    return (
        "WITH "
        + METER_ROWS_CTE
        + CLEAN_CTE
        + f""",
b AS (SELECT plant, CAST(least(floor((output - {lo}) * {bins}.0 / ({hi} - {lo})), {bins - 1}) AS INTEGER) AS bin
      FROM clean WHERE output IS NOT NULL AND output >= {lo} AND output <= {hi}),
cnt AS (SELECT plant, bin, count(*) AS n FROM b GROUP BY 1, 2),
grid AS (SELECT p.plant, CAST(g.bin AS INTEGER) AS bin FROM (SELECT DISTINCT plant FROM clean) p,
         (SELECT unnest(range(0, {bins})) AS bin) g)
SELECT grid.plant, grid.bin, {lo} + (grid.bin + 0.5) * (({hi} - {lo}) / {bins}.0) AS midpoint,
       CAST(coalesce(cnt.n, 0) AS BIGINT) AS n
FROM grid LEFT JOIN cnt USING (plant, bin)"""
    )


OUTPUT_HISTOGRAM_BASE_SQL = _histogram_sql(0.0, 50.0)
OUTPUT_HISTOGRAM_PEAK_SQL = _histogram_sql(50.0, 851.0)


def band_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per plant: mean cleaned base output and maximum output."""
    return ds.band_summary(rd.drop_and_rediff(current(spark, root), ANALYSIS_BEFORE))


BAND_SUMMARY_SQL = (
    "WITH "
    + METER_ROWS_CTE
    + CLEAN_CTE
    + "\nSELECT plant, avg(CASE WHEN output <= 50 THEN output END) AS base_mean, max(output) AS max_output FROM clean GROUP BY plant"
)


def anova_base_load(spark: SparkSession, root: str) -> DataFrame:
    """One-way ANOVA across plants of cleaned outputs below 50."""
    clean = rd.drop_and_rediff(current(spark, root), ANALYSIS_BEFORE)
    return ds.anova_oneway(clean.where("output < 50"))


def kruskal_peak_load(spark: SparkSession, root: str) -> DataFrame:
    """Tie-corrected Kruskal-Wallis test across plants of cleaned outputs above 50."""
    clean = rd.drop_and_rediff(current(spark, root), ANALYSIS_BEFORE)
    return ds.kruskal_wallis(clean.where("output > 50"))


def output_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 95th percentile of staged output per plant."""
    return ds.quantiles_approx(staged(spark, root))


def output_median_exact(spark: SparkSession, root: str) -> DataFrame:
    """Exact quartiles of staged output per plant."""
    return ds.quantiles_exact(staged(spark, root))


OUTPUT_MEDIAN_EXACT_SQL = (
    "WITH "
    + STAGED_CTE
    + """
SELECT plant, count(*) AS n, quantile_cont(output, 0.25) AS q1, quantile_cont(output, 0.5) AS median,
       quantile_cont(output, 0.75) AS q3
FROM s WHERE output IS NOT NULL GROUP BY plant"""
)
