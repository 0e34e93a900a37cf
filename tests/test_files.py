"""Files in their senders' layouts, written by hand for these tests."""

import pytest

from meterlens.plans.imports import import_market_files, import_meter_files
from meterlens.sources.files import meter_lines
from meterlens.sources.versioned import read_current


def write(folder, files):
    for name, text in files.items():
        path = folder / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(text, encoding="utf-8")
    return str(folder)


def test_meter_files_load_in_any_order_of_columns(spark, tmp_path):
    path = write(tmp_path / "in dir", {
        "a.csv": "Timestamp;Kraftwerk;Zaehlerstand\n01.01.2024 00:00;Süd 1 ;10.5\n1.1.2024 0:00;Süd 1 ;11.5\n31.02.2024 00:00;Süd 1;1\n;x;1\n",
        "deep/er/b.csv": '﻿Zaehlerstand;Extra;"Timestamp";Kraftwerk\n;q;01.01.2024 00:00;Süd 1\n3;q;01.01.2024 00:00;Süd 1 \n',
    })
    target = str(tmp_path / "out")
    for _ in range(2):
        found = sorted((r.plant, r.reading, r.n_lines) for r in import_meter_files(spark, path, target).collect())
        assert found == [("Süd 1", None, 1), ("Süd 1 ", 11.5, 3)]
        assert read_current(spark, target, "raw_readings").count() == 4
    rejected = read_current(spark, target, "raw_readings_rejected").collect()
    assert sorted(str(r.ts_text) for r in rejected) == ["31.02.2024 00:00", "None"] and {r.reason for r in rejected} == {"bad_timestamp"}


def test_files_without_the_columns_are_refused(spark, tmp_path):
    path = write(tmp_path, {"a.csv": "Timestamp;Kraftwerk;Zaehlerstand\n", "b.csv": "Timestamp;Plant;Zaehlerstand\n01.01.2024 00:00;A;1\n"})
    with pytest.raises(ValueError, match="b.csv has no header"):
        meter_lines(spark, path)


def test_market_files_keep_text_as_it_is(spark, tmp_path):
    prices = "timestamp,price_eur_mwh,area\n2024-01-01 01:00:00+01:00,5.5,007\n2024-01-01 00:00:00+00:00,5.5,007\nsoon,1,007\n2024-01-01 02:00:00+01:00,,007\n"
    types = "area,generation_type,generation_mw,psr_type,timestamp\n1e3,,12,B01,2024-01-01 01:00:00+01:00\n1e3,,many,B01,2024-01-01 01:15:00+01:00\n"
    base = write(tmp_path / "in", {"p/area=7/x.csv": prices, "g/area=1000/psr_type=1/x.csv": types})
    found = import_market_files(spark, {"price": f"{base}/p", "generation": f"{base}/g"}, str(tmp_path / "out")).collect()
    assert sorted((r.kind, r.area, r.psr_type, r.value) for r in found if r.value) == [("generation", "1e3", "B01", 12.0), ("price", "007", None, 5.5)]
    assert len(found) == 3
    rejected = read_current(spark, str(tmp_path / "out"), "market_series_rejected").collect()
    assert sorted(r.reason for r in rejected) == ["bad_timestamp", "bad_value"]
