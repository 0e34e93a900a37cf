"""Versions of readings: worked-out cases, and every past instant against the readings current then."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from meterlens.operators import readings as rd
from meterlens.plans.common import meter_rows
from meterlens.plans.readings import reading_history
from meterlens.sources.meter import RAW_SCHEMA

HOUR = dt.datetime(2024, 1, 1, 12)


def at(hours):
    return HOUR + dt.timedelta(hours=hours)


def test_versions_of_one_hour(spark):
    """Made-up deliveries: a repeat, a correction, two at once, a withdrawn value and an old one brought back."""
    sent = [(1, 5.0), (2, 5.0), (3, 7.0), (3, 6.0), (4, None), (5, None), (6, 5.0), (6, 5.0)]
    rows = spark.createDataFrame([("P", HOUR, reading, "N", at(h)) for h, reading in sent], RAW_SCHEMA)
    got = rd.reading_versions(rows).orderBy("version").collect()
    assert [(r.version, r.reading, r.valid_from, r.valid_to) for r in got] == [
        (1, 5.0, at(1), at(3)),
        (2, 7.0, at(3), at(4)),
        (3, None, at(4), at(6)),
        (4, 5.0, at(6), None),
    ]
    assert rd.reading_versions(rows.limit(0)).isEmpty()


@pytest.mark.parametrize("table", ["sf0.001", "odd"])
def test_history_gives_the_readings_of_any_instant(spark, data_dir, table):
    root = f"{data_dir}/{table}"
    history, rows = reading_history(spark, root), meter_rows(spark, root)
    middle = rows.agg(F.percentile_approx(F.unix_micros("received_at"), 0.5)).first()[0]
    instant = F.timestamp_micros(F.lit(middle))
    arrived = F.coalesce(F.col("received_at") <= instant, F.lit(True))
    begun = F.coalesce(F.col("valid_from") <= instant, F.lit(True))
    then = history.where(begun & F.coalesce(F.col("valid_to") > instant, F.lit(True)))
    for got, known in ((then, rows.where(arrived)), (history.where("valid_to is null"), rows)):
        got, known = got.select("plant", "ts", "reading"), rd.current_readings(known).select("plant", "ts", "reading")
        assert got.exceptAll(known).isEmpty() and known.exceptAll(got).isEmpty()
