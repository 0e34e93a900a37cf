"""Keyed upsert of deliveries: batch order, replays and restarts do not change the final table."""

import datetime as dt
import tempfile

import pytest

from fixtures import HAND_READINGS, landed
from meterlens.operators import readings as rd
from meterlens.plans.upsert import KeyedReadings, arrival_batches
from meterlens.sources.meter import LANDED_SCHEMA

T0 = dt.datetime(2024, 1, 4, 0, 0)


def _rows():
    # Made-up deliveries for the test: the hand readings plus later corrections and a NULL.
    rows = [(t, p, r, "NORTH", T0) for p, t, r in HAND_READINGS]
    rows.append(("01.01.2024 01:00", "A", 125.0, "NORTH", T0 + dt.timedelta(days=2)))
    rows.append(("01.01.2024 02:00", "A", None, "NORTH", T0 + dt.timedelta(days=2)))
    rows.append(("01.01.2024 02:00", "A", 171.0, "NORTH", T0 + dt.timedelta(days=2)))
    rows.append(("01.01.2024 03:00", "B", 455.0, "NORTH", T0 + dt.timedelta(days=9)))
    return rows


def test_upsert_equals_current_readings(spark):
    parsed = rd.parse_meter_rows(spark.createDataFrame(_rows(), LANDED_SCHEMA))
    batches = arrival_batches(parsed, hours=24)
    target = tempfile.mkdtemp(prefix="meterlens-upsert-")
    first = KeyedReadings(spark, target, buckets=3)
    first.run(batches[:1])
    first.upsert(batches[0][1], batches[0][0])
    again = KeyedReadings(spark, target, buckets=3)
    again.run(batches)
    assert again.committed() == {b for b, _ in batches}
    assert sorted(again.table().collect()) == sorted(rd.current_readings(parsed).collect())
    replay = KeyedReadings(spark, target, buckets=3)
    replay.upsert(batches[-1][1], batches[-1][0])
    assert sorted(replay.table().collect()) == sorted(rd.current_readings(parsed).collect())


def test_a_batch_that_stops_before_its_commit_changes_nothing(spark, tmp_path, monkeypatch):
    # Made-up deliveries of one hour.
    first, second = (rd.parse_meter_rows(landed(spark, [("A", "02.01.2024 07:00", value)])) for value in (1.0, 2.0))
    table = KeyedReadings(spark, str(tmp_path / "readings"), buckets=2)
    table.run([(0, first)])

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(KeyedReadings, "_commit", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            table.run([(0, first), (1, second)])
    assert [row.reading for row in table.table().collect()] == [1.0]
    table.run([(0, first), (1, second)])
    assert [row.reading for row in table.table().collect()] == [2.0]
    assert table.committed() == {0, 1}


def test_a_merge_rewrites_only_the_days_of_its_readings(spark, tmp_path):
    # Made-up deliveries of one plant on two days.
    table = KeyedReadings(spark, str(tmp_path))
    for batch_id, time in enumerate(["02.01.2024 07:00", "03.01.2024 07:00", "03.01.2024 08:00"]):
        table.upsert(rd.parse_meter_rows(landed(spark, [("A", time, 1.0)])), batch_id)
    assert [spark.read.parquet(f"{tmp_path}/merges/{position}").count() for position in (1, 2, 3)] == [1, 1, 2]
    assert table.table().count() == 3
