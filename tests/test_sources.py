"""Landing meter files and replacing catalog tables."""

import os
import tempfile

from meterlens.sources.meter import RAW_SCHEMA, load_meter_readings, read_meter_csv
from meterlens.sources.tables import overwrite_table, read_catalog_table


def _write_csv(text: str) -> str:
    folder = tempfile.mkdtemp(prefix="meterlens-csv-")
    with open(os.path.join(folder, "readings.csv"), "w", encoding="utf-8") as f:
        f.write(text)
    return folder


def test_csv_columns_bound_by_header_name(spark):
    # Made-up rows for the test; the header order differs from the declared order, and values
    # must follow their names.
    folder = _write_csv(
        "received_at;area;reading;plant;ts_text\n"
        "2024-01-02 10:00:00;NORTH;100.5;Südfeld HKW 01 ;1.1.2024 7:00\n"
        "2024-01-02 10:00:00;NORTH;NaN;Südfeld HKW 01 ;31.02.2024 7:00\n"
    )
    rows = read_meter_csv(spark, folder).collect()
    assert [r.plant for r in rows] == ["Südfeld HKW 01 ", "Südfeld HKW 01 "]
    assert rows[0].ts_text == "1.1.2024 7:00" and rows[0].reading == 100.5
    target, quarantine = tempfile.mkdtemp(), tempfile.mkdtemp()
    report = load_meter_readings(read_meter_csv(spark, folder), f"{target}/t", f"{quarantine}/q")
    assert (report.loaded, report.rejected) == (1, 1)
    assert spark.read.parquet(f"{quarantine}/q").first().reason == "bad_timestamp"


def test_overwrite_table_replaces_and_counts(spark):
    df = spark.createDataFrame(
        [("p", None, 1.0, "A", None), ("q", None, 2.0, "B", None)], "plant string, ts timestamp_ntz, reading double, area string, received_at timestamp"
    )
    assert overwrite_table(df, "meter_test.raw_readings", RAW_SCHEMA) == 2
    assert overwrite_table(df.limit(1), "meter_test.raw_readings", RAW_SCHEMA) == 1
    assert read_catalog_table(spark, "meter_test.raw_readings").count() == 1
