"""Streaming stage and document stream: final state equals the batch result, across a restart."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from meterlens.operators import metrics as mt
from meterlens.operators import readings as rd
from meterlens.operators.staging import stage_readings
from meterlens.sources import documents as dc
from meterlens.sources.meter import LANDED_SCHEMA
from meterlens.streaming.document_stream import document_points, run_document_points
from meterlens.streaming.meter_stream import MeterStream, delay_hours

T0 = dt.datetime(2024, 1, 1, 0, 0)


def _deliveries():
    """Made-up deliveries for the test: two plants over two days, with a correction, a re-send,
    a late delivery and bad text."""
    rows = []
    for plant, base in (("P1", 100.0), ("P2", 900.0)):
        for h in range(30):
            ts = T0 + dt.timedelta(hours=h)
            reading = base + 60 * h - (150 if h == 10 else 0)
            rows.append((ts.strftime("%d.%m.%Y %H:%M"), plant, reading, "NORTH", ts - dt.timedelta(hours=1) + dt.timedelta(minutes=5)))
    rows.append(((T0 + dt.timedelta(hours=5)).strftime("%d.%m.%Y %H:%M"), "P1", 99999.0, "NORTH", T0 + dt.timedelta(hours=20)))
    rows.append(((T0 + dt.timedelta(hours=6)).strftime("%d.%m.%Y %H:%M"), "P2", 5.0, "NORTH", T0 + dt.timedelta(days=5)))
    rows.append(("bad", "P2", 1.0, "NORTH", T0 + dt.timedelta(hours=3)))
    rows.append(rows[3])
    return rows


def test_meter_stream_matches_batch(spark):
    base = tempfile.mkdtemp(prefix="meterlens-stream-")
    rows = sorted(_deliveries(), key=lambda r: r[4])
    landing = f"{base}/landing"
    half = len(rows) // 2
    spark.createDataFrame(rows[:half], LANDED_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
    MeterStream(spark, f"{base}/state").run(landing)
    spark.createDataFrame(rows[half:], LANDED_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
    job = MeterStream(spark, f"{base}/state")
    job.run(landing)

    parsed = rd.parse_meter_rows(spark.createDataFrame(rows, LANDED_SCHEMA)).withColumn("d", delay_hours())
    on_time = parsed.where(~(F.col("d") > 48)).drop("d")
    cur = rd.current_readings(on_time)
    staged = stage_readings(cur)
    assert sorted(job.staged().collect()) == sorted(staged.collect())
    assert sorted(job.daily().collect()) == sorted(mt.daily_metrics(staged).collect())
    wa = mt.with_area(staged, cur)
    assert sorted(job.alerts().collect()) == sorted(wa.where("is_peak").select("plant", "ts", "area", "output").collect())
    assert sorted(job.area_hourly().collect()) == sorted(mt.area_hourly_output(wa).collect())
    late = job.late_rows().collect()
    assert len(late) == 1 and late[0].plant == "P2" and late[0].delay_hours > 48


@pytest.mark.parametrize("stop", ["late", "current", "last", "staged", "daily", "area_hourly", "commit"])
def test_stop_at_any_write_loses_nothing(spark, tmp_path, monkeypatch, stop):
    rows = sorted(_deliveries(), key=lambda r: r[4])
    batches = [spark.createDataFrame(part, LANDED_SCHEMA) for part in (rows[:30], rows[30:])]
    job = MeterStream(spark, str(tmp_path))
    job.process(batches[0], 0)
    before = sorted(job.staged().collect())
    write, commit = MeterStream._write, MeterStream._commit

    def stopped_write(self, df, folder, name, part):
        written = write(self, df, folder, name, part)
        if name == stop:
            raise InterruptedError
        return written

    def stopped_commit(self, batch_id, written):
        commit(self, batch_id, written)
        raise InterruptedError

    with monkeypatch.context() as patch:
        patch.setattr(MeterStream, "_write", stopped_write)
        if stop == "commit":
            patch.setattr(MeterStream, "_commit", stopped_commit)
        with pytest.raises(InterruptedError):
            job.process(batches[1], 1)
    if stop != "commit":
        assert sorted(job.staged().collect()) == before
    restarted = MeterStream(spark, str(tmp_path))
    restarted.process(batches[1], 1)
    parsed = rd.parse_meter_rows(spark.createDataFrame(rows, LANDED_SCHEMA)).withColumn("d", delay_hours())
    expected = stage_readings(rd.current_readings(parsed.where(~(F.col("d") > 48)).drop("d")))
    assert sorted(restarted.staged().collect()) == sorted(expected.collect())
    assert restarted.late_rows().count() == 1


def test_a_batch_writes_only_the_days_it_changes(spark, tmp_path):
    """Made-up readings with a gap: a correction changes its own day and the plant's next one, not those between."""
    job = MeterStream(spark, str(tmp_path))

    def deliver(batch_id, *rows):
        rows = [(f"{d:02}.01.2024 12:00", plant, reading, "NORTH", T0 + dt.timedelta(days=d)) for plant, d, reading in rows]
        job.process(spark.createDataFrame(rows, LANDED_SCHEMA), batch_id)

    deliver(0, ("P1", 2, 10.0), ("P1", 6, 50.0), ("P1", 7, 60.0), *[("P2", d, 10.0 * d) for d in range(2, 8)])
    old = job._newest("staged")
    deliver(1, ("P1", 2, 20.0))
    new = job._newest("staged")
    assert {day for day in new if new[day] != old[day]} == {"2024-01-02", "2024-01-06"}
    outputs = {(row.plant, row.ts.day): row.output for row in job.staged().collect()}
    assert [outputs["P1", d] for d in (2, 6, 7)] == [None, 30.0, 10.0]
    assert [outputs["P2", d] for d in range(2, 8)] == [None, *[10.0] * 5]


def test_a_batch_reads_its_deliveries_once(spark, tmp_path):
    read = spark.sparkContext.accumulator(0)

    def counted(parts):
        for part in parts:
            read.add(part.num_rows)
            yield part

    rows = _deliveries()
    batch = spark.createDataFrame(rows, LANDED_SCHEMA)
    MeterStream(spark, str(tmp_path)).process(batch.mapInArrow(counted, batch.schema), 0)
    assert read.value == len(rows)


def test_a_batch_shuffles_its_readings_once(spark, tmp_path, monkeypatch):
    """Merging deliveries and differencing readings share one shuffle by plant."""
    plans, write = [], MeterStream._write

    def seen(self, df, folder, name, part):
        if name in ("current", "staged"):
            plans.append(df._jdf.queryExecution().executedPlan().toString())
        return write(self, df, folder, name, part)

    monkeypatch.setattr(MeterStream, "_write", seen)
    MeterStream(spark, str(tmp_path)).process(spark.createDataFrame(_deliveries(), LANDED_SCHEMA), 0)
    # What stands above the union handles the merged readings.
    assert sum(plan.split("Union")[0].count("Exchange") for plan in plans) == 1


def test_staged_days_after_the_cutoff_are_written_once(spark, tmp_path):
    """Made-up readings around a cutoff: only the day that the cutoff divides needs files of its own."""
    job = MeterStream(spark, str(tmp_path), cutoff="2024-01-02 06:00:00")
    rows = [(T0 + dt.timedelta(hours=h), 10.0 * h) for h in range(0, 72, 6)]
    rows = [(ts.strftime("%d.%m.%Y %H:%M"), "P1", reading, "NORTH", ts + dt.timedelta(hours=1)) for ts, reading in rows]
    job.process(spark.createDataFrame(rows, LANDED_SCHEMA), 0)
    current, staged = job._newest("current"), job._newest("staged")
    assert sorted(current) == ["2024-01-01", "2024-01-02", "2024-01-03"]
    assert sorted(staged) == ["2024-01-02", "2024-01-03"]
    assert staged["2024-01-03"] == current["2024-01-03"] and staged["2024-01-02"] != current["2024-01-02"]
    outputs = sorted((row.ts, row.output) for row in job.staged().collect())
    assert outputs == [(T0 + dt.timedelta(hours=h), 60.0) for h in range(36, 72, 6)]


def test_a_batch_writes_few_files_however_many_days_it_holds(spark, tmp_path):
    """Made-up readings over 40 days, of which a second batch corrects one."""
    rows = [(T0 + dt.timedelta(days=d), "P1", 10.0 * d) for d in range(1, 41)]
    rows = [(ts.strftime("%d.%m.%Y %H:%M"), plant, reading, "NORTH", ts) for ts, plant, reading in rows]
    job = MeterStream(spark, str(tmp_path))
    job.process(spark.createDataFrame(rows, LANDED_SCHEMA).coalesce(1), 0)
    assert len(list(tmp_path.rglob("*.parquet"))) < 40
    text, plant, _, area, arrived = rows[9]
    job.process(spark.createDataFrame([(text, plant, 105.0, area, arrived + dt.timedelta(hours=1))], LANDED_SCHEMA), 1)
    outputs = [row.output for row in sorted(job.staged().collect())]
    assert outputs == [None, *[10.0] * 8, 15.0, 5.0, *[10.0] * 29]
    assert [row.day_total for row in sorted(job.daily().collect())] == outputs


def test_plants_with_several_readings_in_an_hour_count_once(spark, tmp_path):
    """Made-up readings: one plant reports every 20 minutes and changes its area for one of them."""
    rows = [("01.01.2024 10:00", "P1", 1.0, "A"), ("01.01.2024 10:20", "P1", 2.0, "B"), ("01.01.2024 10:40", "P1", 4.0, "A"),
            ("01.01.2024 10:00", "P2", 1.0, "A"), ("01.01.2024 11:00", "P1", 9.0, "A")]
    job = MeterStream(spark, str(tmp_path))
    job.process(spark.createDataFrame([(*row, T0 + dt.timedelta(hours=12)) for row in rows], LANDED_SCHEMA), 0)
    got = {(row.area, row.ts.hour): (row.output, row.n_plants) for row in job.area_hourly().collect()}
    assert got == {("A", 10): (2.0, 2), ("B", 10): (1.0, 1), ("A", 11): (5.0, 1)}


def test_stream_without_deliveries(spark, tmp_path):
    job = MeterStream(spark, str(tmp_path))
    job.process(spark.createDataFrame([], LANDED_SCHEMA), 0)
    for result in (job.staged(), job.late_rows(), job.daily(), job.alerts(), job.area_hourly()):
        assert result.isEmpty()


def test_document_stream_exactly_once(spark):
    base = tempfile.mkdtemp(prefix="meterlens-docs-")
    # Made-up documents for the test.
    payload = (
        '<D xmlns="urn:x"><TimeSeries><Period><timeInterval><start>2024-01-01T00:00Z</start><end>x</end></timeInterval>'
        "<resolution>PT60M</resolution><Point><position>1</position><quantity>5</quantity></Point>"
        "<Point><position>2</position><quantity>6</quantity></Point></Period></TimeSeries></D>"
    )
    schema = "doc_id bigint, area string, document_type string, received_at timestamp, payload string"
    first = [(1, "A", "A44", T0, payload), (2, "A", "A44", T0, "<broken")]
    second = [(3, "B", "A44", T0 + dt.timedelta(hours=1), payload)]
    landing, sink, ckpt = f"{base}/landing", f"{base}/sink", f"{base}/ckpt"
    spark.createDataFrame(first, schema).coalesce(1).write.mode("append").parquet(landing)
    run_document_points(spark, landing, sink, ckpt)
    run_document_points(spark, landing, sink, ckpt)
    spark.createDataFrame(second, schema).coalesce(1).write.mode("append").parquet(landing)
    run_document_points(spark, landing, sink, ckpt)
    got = sorted(document_points(spark, sink).collect())
    expected = sorted(dc.all_points(spark.createDataFrame(first + second, schema)).collect())
    assert got == expected and len(got) == 4
