"""Table-level jobs over market feeds and weather, and jobs that line production up with them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlens.operators import market as mk
from meterlens.operators import metrics as mt
from meterlens.operators import profiles as pf
from meterlens.operators.generation import area_generation_vs_metered as compare_generation
from meterlens.operators.readings import drop_and_rediff
from meterlens.plans.common import METER_ROWS_CTE, STAGED_CTE, current, staged_with_last
from meterlens.plans.readings import ANALYSIS_BEFORE, CLEAN_CTE
from meterlens.session import scratch_dir
from meterlens.sources.market import export_series_csv
from meterlens.sources.market import load_market_series as stack_feeds
from meterlens.sources.tables import read_table
from meterlens.sources.weather import read_weather_daily as weather_in_range


def market_series(spark: SparkSession, root: str) -> DataFrame:
    """Price, load and generation feeds as one long table of instants and values."""
    return stack_feeds(
        read_table(spark, root, "day_ahead_prices"), read_table(spark, root, "grid_load"), read_table(spark, root, "generation")
    )


def load_market_series(spark: SparkSession, root: str) -> DataFrame:
    """Price, load and generation feeds as one long table of instants and values."""
    return market_series(spark, root)


# DuckDB: the long market table.
MARKET_CTE = r"""
feeds AS (
  SELECT 'price' AS kind, area, CAST(NULL AS VARCHAR) AS psr_type, CAST(NULL AS VARCHAR) AS generation_type,
         ts_text, price_eur_mwh AS value FROM day_ahead_prices
  UNION ALL
  SELECT 'load', area, NULL, NULL, ts_text, load_mw FROM grid_load
  UNION ALL
  SELECT 'generation', area, psr_type, generation_type, ts_text, generation_mw FROM generation
),
parsed_feeds AS (
  SELECT kind, area, psr_type, generation_type, value,
         CASE WHEN regexp_matches(ts_text, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}[+-]\d{2}:\d{2}$')
              THEN try_strptime(ts_text, '%Y-%m-%d %H:%M:%S%z') END AS ts
  FROM feeds
),
ms AS (
  SELECT kind, area, psr_type, max(generation_type) AS generation_type, ts, value
  FROM parsed_feeds WHERE ts IS NOT NULL GROUP BY kind, area, psr_type, ts, value
),
pi AS (SELECT area, ts, avg(value) AS price FROM ms WHERE kind = 'price' AND value IS NOT NULL GROUP BY 1, 2),
lh AS (
  SELECT area, date_trunc('hour', ts) AS hour, avg(value) AS load_mw, count(*) AS n_slots
  FROM ms WHERE kind = 'load' AND value IS NOT NULL GROUP BY 1, 2
)"""

LOAD_MARKET_SERIES_SQL = "WITH " + MARKET_CTE + "\nSELECT kind, area, psr_type, generation_type, ts, value FROM ms"


def price_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Mean day-ahead price per area and local hour of day."""
    return mk.price_by_hour(market_series(spark, root))


PRICE_BY_HOUR_CTE = """,
pbh AS (
  SELECT area, CAST(hour(timezone('Europe/Berlin', ts)) AS INTEGER) AS hour_of_day, avg(value) AS avg_price,
         count(*) AS n
  FROM ms WHERE kind = 'price' AND value IS NOT NULL GROUP BY 1, 2
)"""

PRICE_BY_HOUR_SQL = "WITH " + MARKET_CTE + PRICE_BY_HOUR_CTE + "\nSELECT * FROM pbh"


def price_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Mean, minimum and maximum day-ahead price per area and local date."""
    return mk.price_by_day(market_series(spark, root))


PRICE_BY_DAY_CTE = """,
pbd AS (
  SELECT area, CAST(timezone('Europe/Berlin', ts) AS DATE) AS date, avg(value) AS avg_price,
         min(value) AS min_price, max(value) AS max_price, count(*) AS n
  FROM ms WHERE kind = 'price' AND value IS NOT NULL GROUP BY 1, 2
)"""

PRICE_BY_DAY_SQL = "WITH " + MARKET_CTE + PRICE_BY_DAY_CTE + "\nSELECT * FROM pbd"


def market_series_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rows, NULL values, range, mean and time span of each market series."""
    return mk.series_summary(market_series(spark, root))


MARKET_SERIES_SUMMARY_SQL = (
    "WITH "
    + MARKET_CTE
    + """
SELECT kind, area, psr_type, count(*) AS n, count_if(value IS NULL) AS n_null, min(value) AS min_value,
       max(value) AS max_value, avg(value) AS mean_value, min(ts) AS first_ts, max(ts) AS last_ts
FROM ms GROUP BY 1, 2, 3"""
)


def label_generation_types(spark: SparkSession, root: str) -> DataFrame:
    """Generation rows labelled from their production-type code, with a slug."""
    return mk.label_generation_types(market_series(spark, root))


LABEL_GENERATION_TYPES_SQL = (
    "WITH "
    + MARKET_CTE
    + ",\nlk(code, label) AS (VALUES "
    + ", ".join(f"('{k}', '{v}')" for k, v in mk.PSR_LABELS.items())
    + """)
SELECT ms.area, ms.ts, ms.psr_type, lk.label, lower(replace(lk.label, ' ', '_')) AS slug, ms.value
FROM ms LEFT JOIN lk ON ms.psr_type = lk.code WHERE ms.kind = 'generation'"""
)


def export_market_series(spark: SparkSession, root: str) -> DataFrame:
    """Write every series as headed CSV under a fresh folder and report the rows per written series."""
    return export_series_csv(market_series(spark, root), scratch_dir(spark, "market_series_csv"))


EXPORT_MARKET_SERIES_SQL = "WITH " + MARKET_CTE + "\nSELECT kind, area, psr_type, count(*) AS n_rows FROM ms GROUP BY 1, 2, 3"


def load_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Runs of missing quarter-hour load slots per area."""
    return mk.load_gaps(market_series(spark, root))


LOAD_GAPS_SQL = (
    "WITH "
    + MARKET_CTE
    + """,
sl AS (SELECT DISTINCT area, ts FROM ms WHERE kind = 'load'),
g AS (SELECT area, ts, lag(ts) OVER (PARTITION BY area ORDER BY ts) AS prev FROM sl)
SELECT area, prev + INTERVAL 15 MINUTE AS gap_start, ts - INTERVAL 15 MINUTE AS gap_end,
       CAST((epoch(ts) - epoch(prev)) / 900 - 1 AS BIGINT) AS missing_slots
FROM g WHERE prev IS NOT NULL AND epoch(ts) - epoch(prev) > 900"""
)


def load_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Hourly mean grid load per area."""
    return mk.load_hourly(market_series(spark, root))


LOAD_HOURLY_SQL = "WITH " + MARKET_CTE + "\nSELECT * FROM lh"


def generation_mix_daily(spark: SparkSession, root: str) -> DataFrame:
    """Energy per area, local day and production type with its share."""
    return mk.generation_mix_daily(market_series(spark, root))


GENERATION_MIX_DAILY_SQL = (
    "WITH "
    + MARKET_CTE
    + """,
t AS (
  SELECT area, CAST(timezone('Europe/Berlin', ts) AS DATE) AS date, psr_type, sum(0.25 * value) AS energy_mwh,
         count(*) AS n_slots
  FROM ms WHERE kind = 'generation' AND value IS NOT NULL GROUP BY 1, 2, 3
)
SELECT area, date, psr_type, energy_mwh,
       CASE WHEN sum(energy_mwh) OVER (PARTITION BY area, date) <> 0
            THEN 100.0 * energy_mwh / sum(energy_mwh) OVER (PARTITION BY area, date) END AS share,
       n_slots
FROM t"""
)


def residual_load(spark: SparkSession, root: str) -> DataFrame:
    """Grid load minus wind and solar generation per area and quarter hour."""
    return mk.residual_load(market_series(spark, root))


RESIDUAL_LOAD_SQL = (
    "WITH "
    + MARKET_CTE
    + """,
l AS (SELECT area, ts, avg(value) AS load_mw FROM ms WHERE kind = 'load' AND value IS NOT NULL GROUP BY 1, 2),
v AS (SELECT area, ts, sum(value) AS var FROM ms WHERE kind = 'generation' AND value IS NOT NULL
      AND psr_type IN ('B16', 'B18', 'B19', 'B20') GROUP BY 1, 2)
SELECT l.area, l.ts, l.load_mw, coalesce(v.var, 0) AS variable_mw, l.load_mw - coalesce(v.var, 0) AS residual_mw
FROM l LEFT JOIN v USING (area, ts)"""
)


def negative_price_runs(spark: SparkSession, root: str) -> DataFrame:
    """Runs of consecutive hours with negative prices per area."""
    return mk.negative_price_runs(market_series(spark, root))


NEGATIVE_PRICE_RUNS_SQL = (
    "WITH "
    + MARKET_CTE
    + """,
n AS (SELECT * FROM pi WHERE price < 0),
s AS (SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR epoch(ts) - epoch(lag(ts) OVER w) <> 3600 THEN 1 ELSE 0 END AS st
      FROM n WINDOW w AS (PARTITION BY area ORDER BY ts)),
r AS (SELECT *, sum(st) OVER (PARTITION BY area ORDER BY ts ROWS UNBOUNDED PRECEDING) AS run FROM s)
SELECT area, min(ts) AS run_start, max(ts) AS run_end, count(*) AS n_hours, min(price) AS min_price,
       avg(price) AS avg_price
FROM r GROUP BY area, run"""
)


def cross_area_price_spread(spark: SparkSession, root: str) -> DataFrame:
    """Cheapest and dearest area and the spread per hour."""
    return mk.cross_area_price_spread(market_series(spark, root))


CROSS_AREA_PRICE_SPREAD_SQL = (
    "WITH "
    + MARKET_CTE
    + """
SELECT ts, count(*) AS n_areas, min(price) AS min_price, max(price) AS max_price, max(price) - min(price) AS spread,
       arg_min(area, (price, area)) AS min_area, arg_min(area, (-price, area)) AS max_area
FROM pi GROUP BY ts"""
)


def price_load_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Per-area correlation of hourly price and hourly mean load."""
    return mk.price_load_correlation(market_series(spark, root))


PRICE_LOAD_CORRELATION_SQL = (
    "WITH "
    + MARKET_CTE
    + """,
pr AS (SELECT pi.area, pi.price, lh.load_mw FROM pi JOIN lh ON pi.area = lh.area AND pi.ts = lh.hour)
SELECT area, count(*) AS n,
       CASE WHEN count(*) >= 2 AND var_pop(price) > 0 AND var_pop(load_mw) > 0 THEN corr(price, load_mw) END AS r,
       avg(price) AS mean_price, avg(load_mw) AS mean_load
FROM pr GROUP BY area"""
)


def tag_wide_feeds(spark: SparkSession, root: str) -> DataFrame:
    """All-type generation in the provider's wide shape, tagged as realised generation per type."""
    wide = mk.wide_generation(market_series(spark, root))
    return mk.tag_feed(wide, document_type=mk.GENERATION_DOCUMENT_TYPE, process_type=mk.REALISED_PROCESS_TYPE)


def read_weather_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily mean temperature per station over the analysis date range."""
    return weather_in_range(read_table(spark, root, "weather_daily"))


WEATHER_CTE = """
wd AS (
  SELECT DISTINCT location, area, obs_date AS date, tavg, tmin, tmax, prcp FROM weather_daily
  WHERE obs_date BETWEEN DATE '2023-12-30' AND DATE '2024-02-10'
),
lw AS (
  SELECT location, area, date, tavg, lag(tavg, 2) OVER (PARTITION BY location ORDER BY date) AS tavg_lag2 FROM wd
)"""

READ_WEATHER_DAILY_SQL = "WITH " + WEATHER_CTE + "\nSELECT location, area, date, tavg FROM wd"


def lag_weather(spark: SparkSession, root: str) -> DataFrame:
    """Each station's temperature next to the one two rows earlier."""
    return pf.lag_weather(weather_in_range(read_table(spark, root, "weather_daily")))


LAG_WEATHER_SQL = "WITH " + WEATHER_CTE + "\nSELECT * FROM lw"


def _clean(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    cur = current(spark, root)
    before = cur.where(F.col("ts") < F.lit(ANALYSIS_BEFORE).cast("timestamp_ntz"))
    return drop_and_rediff(cur, ANALYSIS_BEFORE), before


def hourly_load_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per area and hour of day: scaled sums of cleaned base and peak output."""
    return pf.hourly_load_profile(_clean(spark, root)[0])


HOURLY_PROFILE_CTE = """,
hp0 AS (
  SELECT area, CAST(hour(ts) AS INTEGER) AS hour_of_day, count(*) AS rows_, count(output) AS vals,
         sum(CASE WHEN output <= 50 THEN output END) AS b, sum(CASE WHEN output > 50 THEN output END) AS p
  FROM clean GROUP BY 1, 2
),
hp1 AS (SELECT *, sum(rows_) OVER (PARTITION BY area) / 24.0 AS days FROM hp0),
hlp AS (
  SELECT area, hour_of_day, coalesce(b / days, 0) AS base, coalesce(p / days, 0) AS peak,
         coalesce(b / days, 0) + coalesce(p / days, 0) AS total
  FROM hp1 WHERE vals > 0
)"""

HOURLY_LOAD_PROFILE_SQL = "WITH " + METER_ROWS_CTE + CLEAN_CTE + HOURLY_PROFILE_CTE + "\nSELECT * FROM hlp"


def daily_load_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per area and day: cleaned base and peak output per plant of the area."""
    clean, before = _clean(spark, root)
    return pf.daily_load_profile(clean, before)


DAILY_PROFILE_CTE = """,
np AS (SELECT area, count(DISTINCT plant) AS n FROM ra GROUP BY area),
dlp AS (
  SELECT c.area, c.date, coalesce(c.b / np.n, 0) AS base, coalesce(c.p / np.n, 0) AS peak
  FROM (SELECT area, CAST(ts AS DATE) AS date, sum(CASE WHEN output <= 50 THEN output END) AS b,
               sum(CASE WHEN output > 50 THEN output END) AS p
        FROM clean WHERE output IS NOT NULL GROUP BY 1, 2) c
  LEFT JOIN np USING (area)
)"""

DAILY_LOAD_PROFILE_SQL = "WITH " + METER_ROWS_CTE + CLEAN_CTE + DAILY_PROFILE_CTE + "\nSELECT * FROM dlp"


def _context(spark: SparkSession, root: str) -> DataFrame:
    clean, before = _clean(spark, root)
    profile = pf.daily_load_profile(clean, before)
    prices = mk.price_by_day(market_series(spark, root))
    weather = pf.lag_weather(weather_in_range(read_table(spark, root, "weather_daily")))
    return pf.join_daily_context(profile, prices, weather)


def join_daily_context(spark: SparkSession, root: str) -> DataFrame:
    """Daily production profile, daily price and temperature lined up per area."""
    return _context(spark, root)


CONTEXT_CTE = (
    "WITH "
    + METER_ROWS_CTE
    + CLEAN_CTE
    + DAILY_PROFILE_CTE
    + ",\n"
    + MARKET_CTE
    + PRICE_BY_DAY_CTE
    + ",\n"
    + WEATHER_CTE
    + """,
ctx AS (
  SELECT dlp.area, dlp.date, lw.location, dlp.base, dlp.peak, pbd.avg_price, lw.tavg, lw.tavg_lag2
  FROM dlp JOIN pbd USING (area, date) JOIN lw USING (area, date)
)"""
)

JOIN_DAILY_CONTEXT_SQL = CONTEXT_CTE + "\nSELECT * FROM ctx"


def minmax_scaled_context(spark: SparkSession, root: str) -> DataFrame:
    """Daily price and inverted temperature scaled to 0-100 per area."""
    return pf.minmax_scaled_context(_context(spark, root))


MINMAX_SCALED_CONTEXT_SQL = (
    CONTEXT_CTE
    + """
SELECT area, date, location, base, peak,
  CASE WHEN avg_price IS NOT NULL THEN coalesce(100.0 * (avg_price - min(avg_price) OVER w)
       / nullif(max(avg_price) OVER w - min(avg_price) OVER w, 0), 0) END AS price_scaled,
  100.0 - CASE WHEN tavg IS NOT NULL THEN coalesce(100.0 * (tavg - min(tavg) OVER w)
       / nullif(max(tavg) OVER w - min(tavg) OVER w, 0), 0) END AS temp_scaled
FROM ctx WINDOW w AS (PARTITION BY area)"""
)


def output_temperature_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Per-area correlation of daily production with same-day and lagged temperature."""
    return pf.output_temperature_correlation(_context(spark, root))


OUTPUT_TEMPERATURE_CORRELATION_SQL = (
    CONTEXT_CTE
    + """,
c AS (SELECT *, base + peak AS prod FROM ctx)
SELECT area,
  count(tavg) AS n,
  CASE WHEN count(tavg) >= 2 AND var_pop(CASE WHEN tavg IS NOT NULL THEN prod END) > 0 AND var_pop(tavg) > 0
       THEN corr(prod, tavg) END AS r_tavg,
  count(tavg_lag2) AS n_lag2,
  CASE WHEN count(tavg_lag2) >= 2 AND var_pop(CASE WHEN tavg_lag2 IS NOT NULL THEN prod END) > 0
            AND var_pop(tavg_lag2) > 0 THEN corr(prod, tavg_lag2) END AS r_lag2
FROM c GROUP BY area"""
)


def join_hourly_price(spark: SparkSession, root: str) -> DataFrame:
    """Hour-of-day production profile next to the mean hourly price per area."""
    profile = pf.hourly_load_profile(_clean(spark, root)[0])
    return pf.join_hourly_price(profile, mk.price_by_hour(market_series(spark, root)))


JOIN_HOURLY_PRICE_SQL = (
    "WITH "
    + METER_ROWS_CTE
    + CLEAN_CTE
    + HOURLY_PROFILE_CTE
    + ",\n"
    + MARKET_CTE
    + PRICE_BY_HOUR_CTE
    + """
SELECT coalesce(hlp.area, pbh.area) AS area, coalesce(hlp.hour_of_day, pbh.hour_of_day) AS hour_of_day,
       hlp.base, hlp.peak, hlp.total, pbh.avg_price
FROM hlp FULL OUTER JOIN pbh ON hlp.area = pbh.area AND hlp.hour_of_day = pbh.hour_of_day"""
)


def plant_market_value(spark: SparkSession, root: str) -> DataFrame:
    """Per plant and day: energy in priced hours, its value and the capture price."""
    st = staged_with_last(spark, root, keep=("area",))[0]
    return pf.plant_market_value(st, market_series(spark, root))


PLANT_MARKET_VALUE_SQL = (
    "WITH "
    + STAGED_CTE
    + ",\n"
    + MARKET_CTE
    + """,
m AS (
  SELECT s.plant, CAST(s.ts AS DATE) AS date, s.output, pi.price
  FROM s JOIN r USING (plant, ts) JOIN pi ON pi.area = r.area AND pi.ts = timezone('Europe/Berlin', s.ts)
  WHERE s.output IS NOT NULL
)
SELECT plant, date, sum(output) AS energy, sum(output * price) AS revenue,
       CASE WHEN sum(output) <> 0 THEN sum(output * price) / sum(output) END AS capture_price, count(*) AS n_hours
FROM m GROUP BY 1, 2"""
)


def area_output_vs_load(spark: SparkSession, root: str) -> DataFrame:
    """Share of each area's hourly grid load covered by metered output."""
    hourly = mt.area_hourly_output(staged_with_last(spark, root, keep=("area",))[0])
    return pf.area_output_vs_load(hourly, market_series(spark, root))


AREA_OUTPUT_VS_LOAD_SQL = (
    "WITH "
    + STAGED_CTE
    + """,
sa AS (SELECT s.*, r.area FROM s LEFT JOIN r USING (plant, ts)),
aho AS (SELECT area, ts, sum(output) AS output FROM sa GROUP BY 1, 2),
"""
    + MARKET_CTE
    + """
SELECT aho.area, aho.ts, aho.output, lh.load_mw,
       CASE WHEN aho.output IS NOT NULL AND lh.load_mw <> 0 THEN 100.0 * aho.output / lh.load_mw END AS share
FROM aho JOIN lh ON aho.area = lh.area AND lh.hour = timezone('Europe/Berlin', aho.ts)"""
)


def area_generation_vs_metered(spark: SparkSession, root: str) -> DataFrame:
    """Output of the metered plants per area and hour next to the reported generation of their types."""
    metered = staged_with_last(spark, root, keep=("area",))[0]
    return compare_generation(metered, read_table(spark, root, "plant_register"), market_series(spark, root))
