"""Stitched meters, causes of drops, sustained capacity and delivery delays on made-up readings."""

import datetime as dt

import pytest

from fixtures import landed, ts
from meterlens.operators import forecast, restarts
from meterlens.operators.readings import current_readings, parse_meter_rows
from meterlens.operators.staging import stage_readings


def hours(plant, readings):
    return [(plant, f"02.01.2024 {hour:02d}:00", reading) for hour, reading in enumerate(readings)]


def column(df, name):
    return [row[name] for row in df.orderBy("plant", "ts").collect()]


def test_levels_lost_at_restarts_are_added_back(spark):
    current = current_readings(parse_meter_rows(landed(spark, hours("A", [1000.0, 1010.0, 2.0, 12.0, None, 30.0, 25.0, 0.1, 5.1]))))
    got = restarts.stitched_output(current)
    assert column(got, "is_restart") == [False, False, True, False, False, False, False, True, False]
    assert column(got, "stitched_reading") == pytest.approx([1000, 1010, 1010, 1020, None, 1038, 1033, 1033, 1038])
    assert column(got, "output") == pytest.approx([None, 10, 0, 10, None, None, None, 0, 5])


def test_stitched_equals_staged_without_restarts(spark):
    current = current_readings(parse_meter_rows(landed(spark)))
    assert restarts.stitching_differences(restarts.stitched_output(current), stage_readings(current)) == 0


def test_staged_output_beside_the_stitched_one_is_compared_without_a_join(spark):
    rows = hours("A", [10.0, 20.0, 40.0]) + hours("B", [900.0, 1.0, 5.0])
    staged = stage_readings(current_readings(parse_meter_rows(landed(spark, rows))), after=None)
    staged = staged.withColumnRenamed("output", "staged_output")
    stitched = restarts.stitched_output(staged, keep=("staged_output",))
    assert restarts.stitching_differences(stitched) == 0
    # B restarts on this day, so only the two outputs of A count.
    assert restarts.stitching_differences(stitched.withColumn("staged_output", stitched.output + 1)) == 2


def test_causes_of_drops(spark):
    rows = hours("restart", [500.0, 1.0]) + hours("swap", [10.0, 30.0, 20.0, 40.0]) + hours("odd", [10.0, 30.0, 5.0, 40.0])
    first = landed(spark, rows + hours("late", [10.0, 20.0]))
    later = landed(spark, [("late", "02.01.2024 01:00", 5.0)]).selectExpr(
        "ts_text", "plant", "reading", "area", "received_at + INTERVAL 1 HOUR AS received_at"
    )
    got = restarts.explain_drops(parse_meter_rows(first.unionByName(later))).collect()
    assert {(r.plant, r.drop_mwh, r.cause) for r in got} == {
        ("restart", 499.0, "restart"), ("swap", 10.0, "swapped"), ("odd", 25.0, "unexplained"), ("late", 5.0, "overwritten"),
    }


def test_capacity_is_sustained_for_three_hours(spark):
    # Outputs: 10, 20, 30, then a drop and its rebound of 55, then 40 for one hour.
    current = current_readings(parse_meter_rows(landed(spark, hours("A", [0.0, 10.0, 30.0, 60.0, 50.0, 105.0, 145.0]))))
    row = restarts.plant_capacity_factor(current).first()
    assert (row.n_hours, row.energy, row.capacity) == (4, 100.0, 10.0)
    assert row.capacity_factor == pytest.approx(2.5)


def test_delays_use_local_time(spark):
    rows = [("A", f"0{day}.01.2024 12:00", 1.0) for day in (1, 2, 3, 4)]
    row = restarts.late_arrival_lag_profile(parse_meter_rows(landed(spark, rows))).first()
    # All arrive on 4 January at 12:00 UTC, which is 13:00 on the meters' clock.
    assert (row.hour_of_day, row.n_rows, row.max_hours) == (12, 4, 73.0)
    assert (row.p50_hours, row.p999_hours, row.pct_over_24h, row.pct_over_48h) == (25.0, 73.0, 75.0, 50.0)


def test_an_off_hour_row_leaves_the_slot_to_forecast(spark):
    rows = [("A", "02.01.2024 07:00", 1.0), ("A", "02.01.2024 08:00", 3.0), ("A", "03.01.2024 07:00", 9.0), ("A", "03.01.2024 08:30", 11.0)]
    staged = stage_readings(current_readings(parse_meter_rows(landed(spark, rows))))
    assert column(forecast.power_forecasts(staged), "ts") == [ts("03.01.2024 08:00")]
    assert column(forecast.power_forecasts(staged), "forecast") == [2.0]
    assert dt.datetime(2024, 1, 3, 8) == ts("03.01.2024 08:00")
