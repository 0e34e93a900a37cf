"""Laws of the cleaning and approximation jobs, checked against brute-force definitions."""

import datetime as dt
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fixtures import landed
from meterlens.operators import distributions as ds
from meterlens.operators import quality as ql
from meterlens.operators import readings as rd
from meterlens.operators.staging import stage_readings

T0 = dt.datetime(2024, 1, 1, 0, 0)


def _series_rows(plant_values):
    rows = []
    for plant, values in plant_values.items():
        for h, v in enumerate(values):
            rows.append((plant, (T0 + dt.timedelta(hours=h)).strftime("%d.%m.%Y %H:%M"), v))
    return rows


def brute_passes(values):
    """Remove every row whose previous remaining value is greater, until nothing changes."""
    vals, passes = list(values), 0
    while True:
        keep = [v for i, v in enumerate(vals) if i == 0 or not vals[i - 1] > v]
        if len(keep) == len(vals):
            return vals, passes
        vals, passes = keep, passes + 1


@settings(max_examples=15, deadline=None)
@given(st.lists(st.lists(st.integers(0, 30), min_size=1, max_size=25), min_size=1, max_size=3))
def test_clean_until_monotone_matches_iteration(spark, series):
    data = {f"p{i}": [float(v) for v in s] for i, s in enumerate(series)}
    cur = rd.current_readings(rd.parse_meter_rows(landed(spark, _series_rows(data))))
    got = rd.clean_until_monotone(cur).collect()
    for plant, values in data.items():
        kept, passes = brute_passes(values)
        rows = sorted((r for r in got if r.plant == plant), key=lambda r: r.ts)
        assert [r.reading for r in rows] == kept
        assert all(r.rounds == passes for r in rows)
        assert all(r.output is None or r.output >= 0 for r in rows)


def test_raw_deltas_telescope(spark):
    values = [10.0, 12.0, 9.0, 15.0, 15.0, 40.0]
    cur = rd.current_readings(rd.parse_meter_rows(landed(spark, _series_rows({"p": values}))))
    total = rd.raw_deltas(cur).agg(F.sum("raw_delta")).first()[0]
    assert total == values[-1] - values[0]


def test_results_ignore_input_order(spark):
    rows = _series_rows({"p": [1.0, 5.0, 3.0, 9.0, 20.0], "q": [7.0, 6.0, 90.0, 91.0, 150.0]})
    shuffled = rows[:]
    random.Random(3).shuffle(shuffled)
    a = stage_readings(rd.current_readings(rd.parse_meter_rows(landed(spark, rows)))).collect()
    b = stage_readings(rd.current_readings(rd.parse_meter_rows(landed(spark, shuffled).repartition(3)))).collect()
    assert sorted(a) == sorted(b)


def test_current_readings_rule_and_idempotence(spark):
    t = dt.datetime(2024, 1, 2)
    later = t + dt.timedelta(hours=1)
    # Made-up deliveries for the test: padded and unpadded times, a correction, a NULL, a NaN,
    # and a plant name with a trailing space.
    data = [
        ("1.1.2024 5:00", "p", 10.0, "X", t),
        ("01.01.2024 05:00", "p", 12.0, "X", t),
        ("1.1.2024 5:00", "p", None, "X", t),
        ("1.1.2024 6:00", "p", 50.0, "X", t),
        ("1.1.2024 6:00", "p", 40.0, "X", later),
        ("1.1.2024 6:00", "p ", 70.0, "X", t),
        ("1.1.2024 7:00", "p", None, "X", later),
        ("1.1.2024 7:00", "p", float("nan"), "X", t),
    ]
    df = spark.createDataFrame(data, "ts_text string, plant string, reading double, area string, received_at timestamp")
    cur = rd.current_readings(rd.parse_meter_rows(df))
    got = {(r.plant, r.ts.hour): r.reading for r in cur.collect()}
    assert got == {("p", 5): 12.0, ("p", 6): 40.0, ("p ", 6): 70.0, ("p", 7): None}
    again = rd.current_readings(cur)
    assert sorted(again.collect()) == sorted(cur.collect())


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_quantiles_and_distinct_estimates(spark, data_dir, dataset):
    import os

    import numpy as np

    from meterlens.plans.common import meter_rows, staged

    root = os.path.join(data_dir, dataset)
    st_df = staged(spark, root)
    exact = {}
    for r in st_df.where("output IS NOT NULL").groupBy("plant").agg(F.sort_array(F.collect_list("output")).alias("v")).collect():
        exact[r.plant] = r.v
    for r in ds.quantiles_approx(st_df).collect():
        vals = exact[r.plant]
        n = len(vals)
        assert r.n == n and r.max_output == vals[-1]
        for q, got in ((0.5, r.p50), (0.95, r.p95)):
            target = int(np.ceil(q * n))
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)
    parsed = meter_rows(spark, root)
    exact_counts = {
        (r.area, r.date): r.n for r in parsed.groupBy("area", F.to_date("ts").alias("date")).agg(F.count_distinct("plant").alias("n")).collect()
    }
    for r in ql.distinct_plants_approx(parsed).collect():
        assert abs(r.n_plants - exact_counts[(r.area, r.date)]) <= 0.05 * exact_counts[(r.area, r.date)]


def test_exact_quartiles(spark):
    df = spark.createDataFrame([("p", float(v)) for v in (1, 2, 3, 4, 10)], "plant string, output double")
    r = ds.quantiles_exact(df).first()
    assert (r.n, r.q1, r.median, r.q3) == (5, 2.0, 3.0, 4.0)
    assert r.q1 == pytest.approx(2.0)
