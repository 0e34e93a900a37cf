"""Market documents merged by instant, and metered plants beside reported generation, on invented rows."""

import datetime as dt

import pytest

from meterlens.operators.generation import area_generation_vs_metered
from meterlens.plans.documents import merge_market_documents
from meterlens.sources.versioned import read_current

START = "2024-01-01T00:00Z"


def document(*series):
    body = "".join(
        f"<TimeSeries>{f'<MktPSRType><psrType>{kind}</psrType></MktPSRType>' if kind else ''}<Period><timeInterval><start>{START}</start>"
        f"<end>2024-01-02T00:00Z</end></timeInterval><resolution>PT60M</resolution>"
        + "".join(f"<Point><position>{at}</position><quantity>{value}</quantity></Point>" for at, value in points)
        + "</Period></TimeSeries>"
        for kind, points in series
    )
    return f"<Doc>{body}</Doc>"


def test_later_documents_correct_what_they_hold(spark, tmp_path):
    rows = [
        (1, "A", "A44", 1, document((None, [(1, 10), (2, 20), (3, 30)]))),
        (2, "A", "A44", 3, document((None, [(2, 21), (2, 22)]))),
        (3, "A", "A44", 2, document((None, [(2, 99), (3, 31), (4, "x")]))),
        (4, "A", "A44", 3, document((None, [(1, 11)]), ("B01", [(1, 7)]))),
        (5, "A", "A44", 4, ""), (6, "A", "A44", 4, None), (7, "A", "A44", 4, "<Doc><TimeSeries>"),
        (8, "A", "A44", 4, "<Doc><note>none</note></Doc>"), (9, "A", "A44", 4, document((None, [("x", 1), (1, "")]))),
    ]
    rows = [(*row[:3], dt.datetime(2024, 1, row[3]), row[4]) for row in rows]
    for name, given in (("once", rows), ("again", rows[::-1] + rows[:4])):
        docs = spark.createDataFrame(given, "doc_id long, area string, document_type string, received_at timestamp, payload string")
        docs.write.parquet(f"{tmp_path}/{name}/market_documents.parquet")
        merged = merge_market_documents(spark, f"{tmp_path}/{name}", str(tmp_path / "tables")).collect()
        found = sorted((r.psr_type or "", r.ts.hour, r.value, r.doc_id, r.n_documents) for r in merged)
        assert found == [("", 0, 11.0, 4, 2), ("", 1, 22.0, 2, 3), ("", 2, 31.0, 3, 2), ("B01", 0, 7.0, 4, 1)]
        aside = {(r.doc_id, r.reason) for r in read_current(spark, str(tmp_path / "tables"), "documents_set_aside").collect()}
        assert aside == {(5, "empty"), (6, "empty"), (7, "malformed"), (8, "no series"), (9, "no usable point")}


def test_only_types_on_both_sides_are_compared(spark):
    hour = dt.datetime(2024, 1, 2, 10)
    plants = {"coal 1": 10.0, "coal 2": 30.0, "wind": 5.0, "hydro": 7.0, "unknown": 8.0, "untyped": 9.0, "masked": None}
    staged = spark.createDataFrame([(p, hour, x, "A") for p, x in plants.items()], "plant string, ts timestamp_ntz, output double, area string")
    register = [(1, "coal 1", "B19"), (5, "coal 1", "B05"), (2, "coal 2", "B05"), (3, "wind", "B19"), (4, "hydro", "B12"), (6, "untyped", "B05"), (7, "untyped", None), (8, "masked", "B05")]
    quarters = [("generation", "A", kind, hour + dt.timedelta(minutes=15 * i - 60), x) for kind, xs in {"B05": [100, 200, None, 300], "B19": [0], "B16": [9]}.items() for i, x in enumerate(xs)]
    series = spark.createDataFrame([(*q[:4], q[4] and float(q[4]) if q[4] != 0 else 0.0) for q in quarters], "kind string, area string, psr_type string, ts timestamp, value double")
    rows = area_generation_vs_metered(staged, spark.createDataFrame(register, "register_id long, plant string, psr_type string"), series).collect()
    assert [tuple(r) for r in rows] == [("A", hour, 2, 3, 45.0, 200.0, pytest.approx(22.5))]
