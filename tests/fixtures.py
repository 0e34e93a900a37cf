"""Small meter fixtures built in the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from meterlens.sources.meter import LANDED_SCHEMA

# Made-up readings for the tests. Two plants over three days: a drop and rebound, a double drop
# with partial recovery, a gap, exactly-threshold output, a masked row on the last day and a plant
# that stops early.
HAND_READINGS = [
    ("A", "01.01.2024 00:00", 100.0),
    ("A", "01.01.2024 01:00", 120.0),
    ("A", "01.01.2024 02:00", 170.0),
    ("A", "01.01.2024 03:00", 90.0),
    ("A", "01.01.2024 04:00", 210.0),
    ("A", "01.01.2024 05:00", 290.0),
    ("A", "02.01.2024 00:00", 300.0),
    ("A", "02.01.2024 01:00", 330.0),
    ("A", "03.01.2024 00:00", 350.0),
    ("A", "03.01.2024 01:00", 340.0),
    ("A", "03.01.2024 03:00", 380.0),
    ("B", "01.01.2024 00:00", 500.0),
    ("B", "01.01.2024 01:00", 530.0),
    ("B", "01.01.2024 02:00", 480.0),
    ("B", "01.01.2024 03:00", 450.0),
    ("B", "01.01.2024 04:00", 470.0),
    ("B", "01.01.2024 05:00", 570.0),
    ("B", "02.01.2024 00:00", 630.0),
    ("B", "02.01.2024 01:00", 640.0),
]

RECEIVED = dt.datetime(2024, 1, 4, 12, 0, 0)


def landed(spark: SparkSession, rows=HAND_READINGS, area: str = "NORTH") -> DataFrame:
    """Landed meter rows in the table layout, all received at the same instant."""
    data = [(ts_text, plant, reading, area, RECEIVED) for plant, ts_text, reading in rows]
    return spark.createDataFrame(data, LANDED_SCHEMA)


def ts(text: str) -> dt.datetime:
    return dt.datetime.strptime(text, "%d.%m.%Y %H:%M")
