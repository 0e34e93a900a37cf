"""The staged marts, the drop-once cleaning and the deviation job on a small hand-checked fixture."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fixtures import landed, ts
from meterlens.operators import forecast as fc
from meterlens.operators import metrics as mt
from meterlens.operators import quality as ql
from meterlens.operators import readings as rd
from meterlens.operators.staging import stage_readings


@pytest.fixture(scope="module")
def cur(spark):
    return rd.current_readings(rd.parse_meter_rows(landed(spark))).cache()


@pytest.fixture(scope="module")
def staged(cur):
    return stage_readings(cur).cache()


def by_key(df, *key):
    return {tuple(r[k] for k in key): r for r in df.collect()}


def test_three_output_definitions(cur):
    raw = by_key(rd.raw_deltas(cur.select("plant", "ts", "reading")), "plant", "ts")
    staged_rows = by_key(stage_readings(cur, after=None), "plant", "ts")
    clean = by_key(rd.drop_and_rediff(cur, before=None), "plant", "ts")
    a3, a4 = ts("01.01.2024 03:00"), ts("01.01.2024 04:00")
    assert raw[("A", a3)]["raw_delta"] == -80 and raw[("A", a4)]["raw_delta"] == 120
    assert staged_rows[("A", a3)]["output"] is None and staged_rows[("A", a4)]["output"] == 120
    assert ("A", a3) not in clean and clean[("A", a4)]["output"] == 40
    assert clean[("B", a4)]["output"] == -60
    assert clean[("A", ts("03.01.2024 03:00"))]["output"] == 30


def test_staging_flags(staged):
    assert staged.count() == 17
    rows = by_key(staged, "plant", "ts")
    assert rows[("A", ts("01.01.2024 02:00"))]["is_peak"] is False
    assert rows[("A", ts("01.01.2024 04:00"))]["is_peak"] is True
    assert rows[("A", ts("03.01.2024 01:00"))]["is_decreasing"] is True
    assert rows[("A", ts("03.01.2024 01:00"))]["is_last_day"] is True
    assert all(r["is_forecast"] is False and r["forecast"] is None for r in rows.values())


def test_daily_metrics(staged):
    got = by_key(mt.daily_metrics(staged), "plant", "date")
    expected = {
        ("A", dt.date(2024, 1, 1)): (5, 35, 100, 20, 40, 270),
        ("A", dt.date(2024, 1, 2)): (2, 20, None, 0, 0, 40),
        ("A", dt.date(2024, 1, 3)): (3, 30, None, 33.33, 0, 60),
        ("B", dt.date(2024, 1, 1)): (5, 25, 100, 40, 20, 150),
        ("B", dt.date(2024, 1, 2)): (2, 10, 60, 0, 50, 70),
    }
    assert set(got) == set(expected)
    for k, v in expected.items():
        r = got[k]
        assert (r.total_hours, r.avg_base, r.avg_peak, r.pct_decreasing, r.pct_peak, r.day_total) == v


def test_last_day_metrics(staged):
    rows = mt.last_day_metrics(staged).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.plant, r.date, r.total_hours, r.avg_base, r.avg_peak, r.pct_decreasing, r.pct_peak, r.day_total) == (
        "A", dt.date(2024, 1, 3), 2, 30, 0, 0, 0, 60
    )


@pytest.mark.parametrize(
    "weighting,expected",
    [
        ("row", {"A": (27.5, 100, 204.285714, 34.482759, 17.241379, 260), "B": (20, 80, 127.142857, 24.137931, 34.482759, 120)}),
        ("day", {"A": (27.5, 100, 155, 28.571429, 14.285714, 260), "B": (20, 80, 110, 28.571429, 28.571429, 120)}),
    ],
)
def test_plant_kpis(staged, weighting, expected):
    got = {r.plant: r for r in fc.plant_kpis(staged, weighting).collect()}
    assert set(got) == set(expected)
    for plant, vals in expected.items():
        r = got[plant]
        actual = (r.avg_base, r.avg_peak, r.avg_daily_total, r.pct_peak, r.pct_decreasing, r.expected_total)
        assert actual == pytest.approx(vals, abs=1e-6)


def test_exceptions(cur, staged):
    exc = mt.all_exceptions(staged, rd.raw_deltas(cur.select("plant", "ts", "reading"))).collect()
    assert len(exc) == 8
    assert sum(r.is_peak for r in exc) == 4 and sum(r.is_negative for r in exc) == 4
    assert mt.last_day_exceptions(rd.raw_deltas(cur.select("plant", "ts", "reading"))).count() == 3
    assert mt.incomplete_days(mt.daily_metrics(staged)).count() == 5


def test_forecasts(staged):
    avg = {(r.plant, r.hour_of_day): r.avg_output for r in mt.hourly_averages(staged).collect()}
    assert avg == {
        ("A", 0): 15, ("A", 1): 25, ("A", 2): 50, ("A", 3): 40, ("A", 4): 120, ("A", 5): 80,
        ("B", 0): 60, ("B", 1): 20, ("B", 4): 20, ("B", 5): 100,
    }
    pf = {(r.plant, r.hour_of_day): r.forecast for r in fc.power_forecasts(staged).collect()}
    assert pf == {("A", 2): 50, ("A", 4): 120, ("A", 5): 80, ("B", 0): 60, ("B", 1): 20, ("B", 4): 20, ("B", 5): 100}
    fr = {(r.plant, r.hour_of_day): r.forecast for r in fc.forecast_remaining_hours(staged).collect()}
    assert fr == {("A", 4): 120, ("A", 5): 80, ("B", 4): 20, ("B", 5): 100}
    today = fc.today_power_data(staged).collect()
    assert len(today) == 6
    assert all((r.output is None) != (r.forecast is None) for r in today)
    assert {(r.plant, r.hour_of_day): r.output for r in today if r.output is not None} == {("A", 0): 20, ("A", 3): 40}


def test_deviation_flow(cur):
    deltas = rd.raw_deltas(cur.select("plant", "ts", "reading"))
    means = {r.plant: r.overall_mean for r in ql.mean_output(deltas, "2024-01-01 00:00:00", None).collect()}
    assert means == pytest.approx({"A": 28, "B": 20})
    dev = {(r.plant, r.date): r.deviation for r in ql.daily_deviation(deltas, "2024-01-01 00:00:00", None).collect()}
    assert dev == pytest.approx(
        {
            ("A", dt.date(2024, 1, 1)): 10,
            ("A", dt.date(2024, 1, 2)): -8,
            ("A", dt.date(2024, 1, 3)): -11.333333333,
            ("B", dt.date(2024, 1, 1)): -6,
            ("B", dt.date(2024, 1, 2)): 15,
        }
    )


def test_double_drop_and_context(cur):
    drops = rd.consecutive_drops(cur, before=None)
    assert [(r.plant, r.ts) for r in drops.collect()] == [("B", ts("01.01.2024 03:00"))]
    ctx = rd.anomaly_context(cur, drops, 3, before=None)
    assert ctx.count() == 12
    assert ctx.where(F.to_date("ts") != F.lit("2024-01-01").cast("date")).count() == 0


def test_no_double_drop_gives_no_context(spark):
    rows = [("C", "01.01.2024 00:00", 1.0), ("C", "01.01.2024 01:00", 2.0)]
    cur = rd.current_readings(rd.parse_meter_rows(landed(spark, rows)))
    assert rd.anomaly_context(cur, rd.consecutive_drops(cur, None), 3, None).count() == 0


def test_meter_restarts(spark):
    rows = [("R", "01.01.2024 00:00", 5000.0), ("R", "01.01.2024 01:00", 5050.0), ("R", "01.01.2024 02:00", 3.0),
            ("R", "01.01.2024 03:00", 60.0), ("S", "01.01.2024 00:00", 900.0), ("S", "01.01.2024 01:00", 850.0)]
    cur = rd.current_readings(rd.parse_meter_rows(landed(spark, rows)))
    got = [(r.plant, r.ts, r.reading_before, r.reading_after, r.level_lost) for r in ql.meter_restarts(cur).collect()]
    assert got == [("R", ts("01.01.2024 02:00"), 5050.0, 3.0, 5047.0)]
