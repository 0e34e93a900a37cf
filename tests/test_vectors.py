"""Statistics, histogram, scaling and local-time results on small hand-made vectors."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from meterlens.functions import local_date, local_hour, parse_offset_instant
from meterlens.functions.stats import chi2_sf, f_sf
from meterlens.operators import distributions as ds

GROUPS = [("a", 1.0), ("a", 2.0), ("a", 3.0), ("b", 2.0), ("b", 3.0), ("b", 4.0), ("c", 5.0), ("c", 6.0), ("c", 7.0)]


def test_anova(spark):
    df = spark.createDataFrame(GROUPS, "plant string, output double")
    r = ds.anova_oneway(df).first()
    assert r.f_stat == pytest.approx(13.0)
    assert (r.df_between, r.df_within) == (2, 6)
    assert r.p_value == pytest.approx(0.006591797, abs=1e-9)


def test_anova_degenerate(spark):
    one = spark.createDataFrame([("a", 1.0), ("a", 2.0)], "plant string, output double")
    assert ds.anova_oneway(one).first().f_stat is None
    flat = spark.createDataFrame([("a", 1.0), ("a", 1.0), ("b", 2.0), ("b", 2.0)], "plant string, output double")
    assert ds.anova_oneway(flat).first().f_stat is None


def test_kruskal(spark):
    df = spark.createDataFrame(GROUPS, "plant string, output double")
    r = ds.kruskal_wallis(df).first()
    assert r.h_stat == pytest.approx(6.056497, abs=1e-6)
    assert r.df == 2
    assert r.p_value == pytest.approx(0.048400, abs=1e-6)


def test_kruskal_all_tied(spark):
    df = spark.createDataFrame([("a", 5.0), ("b", 5.0)], "plant string, output double")
    assert ds.kruskal_wallis(df).first().h_stat is None


def test_tail_closed_forms():
    # Five groups: the chi-square tail with 4 degrees of freedom has a closed form.
    import math

    for h in (0.5, 3.0, 9.0):
        assert chi2_sf(h, 4) == pytest.approx(math.exp(-h / 2) * (1 + h / 2), rel=1e-10)
    # F with (4, n - 5) degrees of freedom, n = 11: a = 3, x = a / (a + 2F).
    a = 3.0
    for f in (0.5, 2.0, 7.0):
        x = a / (a + 2 * f)
        assert f_sf(f, 4, 6) == pytest.approx(x**a * (1 + a * (1 - x)), rel=1e-10)


VALUES = [-1.0, 0.0, 1.0, 1.03, 49.9, 50.0, 51.0, 851.0, 852.0, None]


def test_histograms(spark):
    df = spark.createDataFrame([("p", v) for v in VALUES], "plant string, output double")
    base = {r.bin: r.n for r in ds.output_histogram(df, 0.0, 50.0, 49).collect()}
    assert len(base) == 49
    assert {b: n for b, n in base.items() if n} == {0: 2, 1: 1, 48: 2}
    peak = {r.bin: r.n for r in ds.output_histogram(df, 50.0, 851.0, 49).collect()}
    assert {b: n for b, n in peak.items() if n} == {0: 2, 48: 1}
    mid = {r.bin: r.midpoint for r in ds.output_histogram(df, 0.0, 50.0, 49).collect()}
    assert mid[0] == pytest.approx(50 / 49 / 2)


def test_local_calendar(spark):
    df = spark.createDataFrame([("2024-01-01 23:30:00+00:00",), ("2024-01-01 23:30:00+01:00",)], "t string")
    rows = df.select(local_date(parse_offset_instant("t")).alias("d"), local_hour(parse_offset_instant("t")).alias("h")).collect()
    assert (rows[0].d, rows[0].h) == (dt.date(2024, 1, 2), 0)
    assert (rows[1].d, rows[1].h) == (dt.date(2024, 1, 1), 23)


def test_offset_parse_rejects_bad_text(spark):
    df = spark.createDataFrame([("2024-01-01 00:00:00",), ("x",), ("2024-01-01T00:00:00+01:00",)], "t string")
    assert df.select(parse_offset_instant("t").alias("ts")).where(F.col("ts").isNotNull()).count() == 0
