"""Wide feeds on made-up rows: odd column names, standstills, capacity by date and the energy balance."""

import pytest

from meterlens.operators import wide


def at(hour, day=1):
    return f"2024-01-{day:02d} {hour:02d}:00:00+01:00"


def test_every_value_column_is_a_series(spark):
    feed = spark.createDataFrame(
        [(at(0), "N", 1.0, 0), (at(0), "N", 1.0, 0), ("2023-12-31 23:00:00+00:00", "N", float("nan"), None), ("soon", "N", 5.0, 5)],
        "ts_text string, area string, `a.b ``ü-1` double, other int",
    )
    rows = wide.tagged_series(feed, "unit", "A73", None).collect()
    assert {(r.series, r.value, r.document_type, r.process_type) for r in rows} == {("a.b `ü-1", 1.0, "A73", None), ("other", 0.0, "A73", None)}
    assert len(rows) == 2
    assert [(r.feed, r.reason) for r in wide.rejected_rows(feed, "unit").collect()] == [("unit", "bad_timestamp")]


def test_standstills_end_at_gaps_and_output(spark):
    values = {0: 0.0, 1: 0.0, 2: None, 3: 0.0, 5: 0.0, 6: 7.0, 7: 0.0}
    rows = [(at(h), "N", v) for h, v in values.items()] + [(at(7), "N", 3.0), (at(0), "N", None)]
    got = wide.unit_standstills(spark.createDataFrame(rows, "ts_text string, area string, U1 double"))
    assert [r.n_hours for r in got.orderBy("first_hour").collect()] == [2, 1, 1]


def test_latest_known_capacity_counts(spark):
    output = spark.sql("""
        SELECT 'N' area, psr_type, label, timestamp'2024-01-10 12:00:00Z' ts, value
        FROM VALUES ('B13', 'Nuclear', 10D), ('B14', 'Nuclear', 20D), ('B04', 'Fossil Gas', 5D), ('B16', 'Solar', 1D) t(psr_type, label, value)""")
    capacity = spark.createDataFrame(
        [(at(0, 1), "N", 60.0, 10.0), (at(0, 5), "N", None, 20.0), (at(0, 20), "N", 1.0, 1.0)],
        "ts_text string, area string, Nuclear double, Fossil_Gas double",
    )
    got = {r.label: (r.generation_mw, r.capacity_mw, r.utilisation) for r in wide.capacity_utilisation(output, capacity).collect()}
    assert got == {"Nuclear": (30.0, 60.0, 50.0), "Fossil Gas": (5.0, 20.0, 25.0), "Solar": (1.0, None, None)}


def test_exports_are_the_neighbours_imports(spark):
    load = spark.sql("SELECT area, timestamp'2024-01-01 00:00:00Z' hour, 100D load_mw FROM VALUES ('N'), ('S') t(area)")
    made = spark.sql("""
        SELECT area, psr_type, timestamp'2024-01-01 00:00:00Z' hour, value
        FROM VALUES ('N', 'B01', 100D), ('N', 'B01', 120D), ('N', 'B16', 20D), ('S', 'B01', 70D) t(area, psr_type, value)""")
    flows = spark.createDataFrame(
        [(at(1), "N", None, 30.0), (at(1), "N", None, 30.0), (at(1), "S", 0.0, None)], "ts_text string, area string, N double, S double"
    )
    got = {r.area: (r.generation_mw, r.import_mw, r.export_mw, r.balance_mw) for r in wide.energy_balance(load, made, flows).collect()}
    assert got["N"] == pytest.approx((130, 0, 30, 0))
    assert got["S"] == pytest.approx((70, 30, 0, 0))
