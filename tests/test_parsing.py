"""Meter time parsing against a straightforward Python definition of the accepted text."""

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from meterlens.functions import nan_to_null, parse_wallclock

PATTERN = re.compile(r"^(\d{1,2})\.(\d{1,2})\.(\d{4}) (\d{1,2}):(\d{2})$")


def expected(text):
    m = PATTERN.match(text) if text is not None else None
    if not m:
        return None
    d, mo, y, h, mi = (int(g) for g in m.groups())
    try:
        return dt.datetime(y, mo, d, h, mi)
    except ValueError:
        return None


EDGE = [
    "5.1.2024 7:00", "31.02.2024 10:00", "05.01.2024 03:00", "14.2.2024 0:00", "1.1.2024 24:00", "05.01.2024 3:5",
    "05/01/2024 03:00", "2024-01-05T03:00", "05.01.2024", "", "n/a", "??.??.???? ??:??", " 5.1.2024 7:00",
    "5.1.2024 7:00 ", "29.02.2024 23:59", "29.02.2023 1:00", "005.01.2024 03:00", "05.01.20245 03:00", "5.1.24 7:00",
    "5.1.2024 007:00", "5.001.2024 7:00", "5.1.2024 7:000", "+5.1.2024 7:00", "5.1.2024 7:60", "05.01.2024 03:00:00",
    "0.1.2024 7:00", "5.0.2024 7:00", None,
]


def check(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    for row in df.select("t", parse_wallclock("t").alias("ts")).collect():
        assert row.ts == expected(row.t), row.t


def test_edge_cases(spark):
    check(spark, EDGE)


@settings(max_examples=30, deadline=None)
@given(
    st.lists(
        st.builds(
            lambda d, m, y, h, mi, sep: f"{d}{sep[0]}{m}{sep[0]}{y}{sep[1]}{h}:{mi}",
            st.sampled_from(["1", "01", "9", "29", "30", "31", "001", "x"]),
            st.sampled_from(["1", "02", "2", "12", "13", "0"]),
            st.sampled_from(["2024", "2023", "24", "20245"]),
            st.sampled_from(["0", "00", "7", "23", "24", "007"]),
            st.sampled_from(["00", "59", "5", "60"]),
            st.sampled_from([(".", " "), ("/", " "), (".", "T")]),
        ),
        min_size=1,
        max_size=20,
    )
)
def test_generated_texts(spark, texts):
    check(spark, texts)


def test_nan_becomes_null(spark):
    df = spark.createDataFrame([(float("nan"),), (None,), (1.5,)], "x double")
    assert [r.y for r in df.select(nan_to_null("x").alias("y")).collect()] == [None, None, 1.5]


def test_independent_of_session_time_zone(spark):
    from pyspark.sql import functions as F

    from meterlens.functions import local_date, local_hour, wallclock_seconds, wallclock_to_instant

    texts = ["31.3.2024 2:30", "27.10.2024 2:30", "5.1.2024 7:00", "31.02.2024 1:00"]

    def run():
        df = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_wallclock("t").alias("w"))
        inst = wallclock_to_instant("w")
        return sorted(
            (str(r.w), r.e, r.s, r.h, str(r.d))
            for r in df.select(
                "w",
                F.unix_seconds(inst).alias("e"),
                wallclock_seconds("w").alias("s"),
                local_hour(inst).alias("h"),
                local_date(inst).alias("d"),
            ).collect()
        )

    on_utc = run()
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
        on_berlin = run()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert on_utc == on_berlin
    assert ("2024-03-31 02:30:00", 1711848600, 1711852200, 3, "2024-03-31") in on_utc
