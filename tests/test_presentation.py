"""Selection, calendar, scaling and presentation helpers."""

import datetime as dt

import pytest

from meterlens.operators import presentation as pr


@pytest.fixture(scope="module")
def rows(spark):
    data = [("A", dt.datetime(2024, 1, 1, h), float(v)) for h, v in ((0, 10), (1, 60), (2, 50), (3, 7))]
    data.append(("B", dt.datetime(2024, 1, 2, 5), None))
    return spark.createDataFrame(data, "plant string, ts timestamp_ntz, output double")


def test_filter_readings(rows):
    got = pr.filter_readings(rows, "2024-01-01 00:00:00", "2024-01-01 03:00:00", ["A"]).collect()
    assert [r.ts.hour for r in got] == [1, 2]


def test_calendar_and_peaks(rows):
    got = {(r.plant, r.hour_of_day): r.is_peak for r in pr.flag_peaks(pr.add_calendar_fields(rows)).collect()}
    assert got == {("A", 0): False, ("A", 1): True, ("A", 2): False, ("A", 3): False, ("B", 5): False}


def test_minmax_scale(spark):
    df = spark.createDataFrame([("x", 10.0, 7.0), ("x", 20.0, 7.0), ("x", 50.0, 7.0), ("y", 1.0, None)], "g string, p double, t double")
    got = sorted((r.g, r.p_scaled, r.t_scaled) for r in pr.minmax_scale(df, ["p", "t"], invert=["t"], by=["g"]).collect())
    assert got == [("x", 0.0, 100.0), ("x", 25.0, 100.0), ("x", 100.0, 100.0), ("y", 0.0, None)]
    flat = sorted(r.p_scaled for r in pr.minmax_scale(df.where("g = 'x'"), ["p"]).collect())
    assert flat == [0.0, 25.0, 100.0]


def test_preview(rows):
    first = [r.output for r in pr.preview(rows.where("output IS NOT NULL"), ["ts"], 2).collect()]
    last = [r.output for r in pr.preview(rows.where("output IS NOT NULL"), ["ts"], 2, last=True).collect()]
    assert first == [10.0, 60.0] and last == [50.0, 7.0]
    assert [r.ts.hour for r in pr.sort_report(rows, ["plant", "ts"]).collect()][:2] == [0, 1]
