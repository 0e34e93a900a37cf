"""Empty input and a single reading pass through every step without errors."""

import pytest

from fixtures import landed
from meterlens.operators import distributions as ds
from meterlens.operators import forecast as fc
from meterlens.operators import metrics as mt
from meterlens.operators import quality as ql
from meterlens.operators import readings as rd
from meterlens.operators.staging import stage_readings


@pytest.mark.parametrize("rows", [[], [("solo", "01.01.2024 05:00", 10.0)]], ids=["empty", "single"])
def test_pipeline_edges(spark, rows):
    cur = rd.current_readings(rd.parse_meter_rows(landed(spark, rows)))
    staged = stage_readings(cur)
    deltas = rd.raw_deltas(cur.select("plant", "ts", "reading"))
    clean = rd.drop_and_rediff(cur, None)
    outputs = [
        mt.daily_metrics(staged),
        mt.last_day_metrics(staged),
        fc.plant_kpis(staged),
        fc.power_forecasts(staged),
        fc.today_power_data(staged),
        fc.next_day_forecast(staged),
        fc.forecast_backtest(staged),
        mt.all_exceptions(staged, deltas),
        mt.rolling_24h_output(staged),
        rd.clean_until_monotone(cur),
        rd.consecutive_drops(cur, None),
        ql.reading_gaps(cur),
        ql.quality_summary(cur),
        ds.output_histogram(clean, 0.0, 50.0),
        ds.quantiles_exact(staged),
    ]
    for df in outputs:
        df.collect()
    assert staged.count() == len(rows)
    anova = ds.anova_oneway(clean).first()
    kruskal = ds.kruskal_wallis(clean).first()
    assert anova.f_stat is None and anova.p_value is None
    assert kruskal.h_stat is None and kruskal.p_value is None
    summary = ql.quality_summary(cur).first()
    assert summary.n_rows == len(rows)
    assert (summary.pct_peak is None) == (len(rows) == 0)


def test_backtest_learns_from_earlier_dates_only(spark):
    rows = [("p", "2024-01-01 07:00:00", 7, 10.0), ("p", "2024-01-02 07:00:00", 7, 20.0), ("p", "2024-01-02 07:30:00", 7, 40.0)]
    staged = spark.createDataFrame(rows, "plant string, ts string, hour_of_day long, output double")
    (row,) = fc.forecast_backtest(staged.withColumn("ts", staged.ts.cast("timestamp_ntz"))).collect()
    assert (row.n_scored, row.forecast_total, row.mae) == (2, 20.0, 20.0)


def test_gaps_are_whole_hours_without_a_reading(spark):
    rows = landed(spark, [("p", "01.01.2024 07:30", 1.0), ("p", "01.01.2024 10:00", 2.0), ("p", "01.01.2024 10:30", 3.0)])
    (gap,) = ql.reading_gaps(rd.current_readings(rd.parse_meter_rows(rows))).collect()
    assert (gap.gap_start.hour, gap.gap_end.hour, gap.missing_hours) == (8, 9, 2)


def test_area_hours_keep_no_row_per_plant(spark, capsys):
    """A task holds one sum per area and hour, however many plants report."""
    rows = spark.createDataFrame([], "plant string, ts timestamp_ntz, area string, output double, is_peak boolean")
    mt.area_hourly_output(rows).explain("formatted")
    assert "distinct" not in capsys.readouterr().out.lower()
