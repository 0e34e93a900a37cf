"""The trained forecast on invented plants, and restarts of meters."""

import datetime as dt
import math
import random

from meterlens.operators.restarts import restart_register
from meterlens.plans.seasonal import seasonal_forecast


def landed(spark, path, changed=0.0):
    """Thirty days of two plants with a daily season; ``changed`` is added from the first test date on."""
    rng, rows = random.Random(6), []
    for plant, size in (("a", 20), ("b", 200)):
        total = 0.0
        for at in range(30 * 24 + 5):
            ts = dt.datetime(2024, 1, 1) + dt.timedelta(hours=at)
            total += size * (2 + math.sin(at * math.pi / 12) + rng.random() / 5) * (9 if rng.random() < 0.03 else 1)
            total += changed if at > 23 * 24 else 0
            rows.append((ts.strftime("%d.%m.%Y %H:%M"), plant, total, "A", ts))
    spark.createDataFrame(rows, "ts_text string, plant string, reading double, area string, received_at timestamp").write.parquet(f"{path}/meter_readings.parquet")
    return str(path)


def test_trained_forecast_beats_averages_and_sees_no_test_dates(spark, tmp_path):
    rows = seasonal_forecast(spark, landed(spark, tmp_path / "x"), str(tmp_path / "model")).collect()
    assert {r.ts.date() for r in rows} == {dt.date(2024, 1, 24 + i) for i in range(7)} and len(rows) == 2 * 7 * 24
    assert sum(abs(r.output - r.forecast) for r in rows) < sum(abs(r.output - r.baseline) for r in rows)
    assert (tmp_path / "model").exists()
    other = seasonal_forecast(spark, landed(spark, tmp_path / "y", changed=50.0)).collect()
    assert {(r.plant, r.ts): r.forecast for r in other} == {(r.plant, r.ts): r.forecast for r in rows}


def test_forecasts_are_computed_once(spark, tmp_path, capsys):
    seasonal_forecast(spark, landed(spark, tmp_path)).explain()
    assert "Aggregate" not in capsys.readouterr().out


def test_restarts_are_listed_with_the_hours_between(spark):
    readings = [100.0, None, 0.5, 0.0, 0.0, 80.0, 0.1, 60.0, 0.7]
    rows = [("p", dt.datetime(2024, 1, 1, hour), x) for hour, x in enumerate(readings)]
    found = restart_register(spark.createDataFrame(rows, "plant string, ts timestamp_ntz, reading double")).orderBy("ts").collect()
    assert [(r.ts.hour, r.previous_reading, r.hours_since_restart) for r in found] == [(2, 100.0, None), (3, 0.5, 1.0), (6, 80.0, 3.0)]
