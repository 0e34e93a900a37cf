"""Market feeds: stacking and de-duplication, CSV export round trip and feed tagging."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from meterlens.operators import market as mk
from meterlens.plans.market import market_series
from meterlens.sources.market import export_series_csv, load_market_series, read_market_series


def test_same_instant_two_offsets_counts_once(spark):
    # Made-up feed rows for the test: one instant written with two offsets, one bad time.
    prices = spark.createDataFrame(
        [("2024-01-01 01:00:00+01:00", 10.0, "X"), ("2024-01-01 00:00:00+00:00", 10.0, "X"), ("bad", 1.0, "X")],
        "ts_text string, price_eur_mwh double, area string",
    )
    load = spark.createDataFrame([], "ts_text string, load_mw double, area string")
    gen = spark.createDataFrame(
        [("2024-01-01 00:00:00+01:00", 5.0, "X", None, "B16"), ("2024-01-01 00:00:00+01:00", 5.0, "X", "Solar", "B16")],
        "ts_text string, generation_mw double, area string, generation_type string, psr_type string",
    )
    rows = load_market_series(prices, load, gen).collect()
    assert sum(r.kind == "price" for r in rows) == 1
    assert [r.generation_type for r in rows if r.kind == "generation"] == ["Solar"]


def test_export_round_trip(spark, data_dir):
    series = market_series(spark, os.path.join(data_dir, "sf0.001")).where(F.col("area") == "CENTRAL_HUB")
    out = tempfile.mkdtemp(prefix="meterlens-export-")
    written = {(r.kind, r.area, r.psr_type): r.n_rows for r in export_series_csv(series, out).collect()}
    expected = {(r.kind, r.area, r.psr_type): r["count"] for r in series.groupBy("kind", "area", "psr_type").count().collect()}
    assert written == expected
    price_dir = os.path.join(out, "kind=price", "area=CENTRAL_HUB")
    assert os.path.isdir(price_dir)
    back = spark.read.option("header", True).csv(price_dir)
    assert back.count() == expected[("price", "CENTRAL_HUB", None)]


def test_tag_feed_and_shape_check(spark):
    df = spark.createDataFrame([("2024-01-01", 1.0)], "`0` string, `1` double")
    tagged = mk.tag_feed(df, area="X", names={"0": "ts", "1": "value"}, document_type="A65", process_type="A16")
    assert tagged.columns == ["ts", "value", "area", "document_type", "process_type"]
    with pytest.raises(ValueError):
        mk.tag_feed(df, names={"2": "value"})


def test_labels_keyed_by_code(spark):
    df = spark.createDataFrame([("B13",), ("B14",), ("B99",)], "code string")
    got = [r.label for r in df.select(mk.psr_label("code").alias("label")).collect()]
    assert got == ["Nuclear", "Nuclear", None]


def test_read_market_series_csv(spark):
    folder = tempfile.mkdtemp(prefix="meterlens-prices-")
    # Made-up price rows for the test, one with a time that does not parse.
    with open(os.path.join(folder, "prices.csv"), "w") as f:
        f.write("area,price_eur_mwh,timestamp_unused,ts_text\nX,-2.5,,2024-01-01 00:00:00+01:00\nX,3.0,,not a time\n")
    rows = read_market_series(spark, folder, "price").collect()
    assert len(rows) == 1 and rows[0].value == -2.5 and rows[0].kind == "price"
