"""XML market documents: Spark extraction against a standard-library parser."""

import datetime as dt
import os

import pytest

import xml_stdlib as ref
from meterlens.sources import documents as dc

# Made-up market documents for the test: default namespace, prefixed namespace, no namespace,
# a lone point, two series, a truncated payload, an acknowledgement and an empty payload.
NS = "urn:example:test:1"


def _doc(series, root="Publication_MarketDocument", prefix=None):
    p = f"{prefix}:" if prefix else ""
    decl = f' xmlns:{prefix}="{NS}"' if prefix else f' xmlns="{NS}"'
    return f"<{p}{root}{decl}><{p}mRID>x</{p}mRID>{series}</{p}{root}>"


def _series(points, psr=None, start="2024-01-01T23:00Z", res="PT60M", prefix=None):
    p = f"{prefix}:" if prefix else ""
    pts = "".join(f"<{p}Point><{p}position>{i}</{p}position><{p}quantity>{q}</{p}quantity></{p}Point>" for i, q in points)
    psr_el = f"<{p}MktPSRType><{p}psrType>{psr}</{p}psrType></{p}MktPSRType>" if psr else ""
    return (
        f"<{p}TimeSeries>{psr_el}<{p}Period><{p}timeInterval><{p}start>{start}</{p}start><{p}end>x</{p}end>"
        f"</{p}timeInterval><{p}resolution>{res}</{p}resolution>{pts}</{p}Period></{p}TimeSeries>"
    )


DOCS = [
    (1, "A", "A44", _doc(_series([(i, 50 + i) for i in range(1, 13)]))),
    (2, "A", "A75", _doc(_series([(1, 7)], psr="B16", res="PT15M", prefix="m") + _series([(1, 1), (2, 2)], psr="B19", prefix="m"), prefix="m")),
    (3, "B", "A65", "<Publication_MarketDocument>" + _series([(1, 3), (2, "n/a")]) + "</Publication_MarketDocument>"),
    (4, "B", "A65", _doc(_series([(1, 3), (2, 4)]))[:-40]),
    (5, "C", "A44", _doc("<Reason><code>999</code></Reason>", root="Acknowledgement_MarketDocument")),
    (6, "C", "A44", ""),
    (7, "C", "A75", _doc(_series([(1, 5), (3, 6)], psr="B01", res="PT30M"))),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(DOCS, "doc_id bigint, area string, document_type string, payload string")


def test_summary(docs):
    got = sorted(tuple(r) for r in dc.summarize_documents(docs).collect())
    assert got == sorted(ref.summarize(d, p) for d, a, t, p in DOCS)
    by_id = {r[0]: r for r in got}
    assert by_id[1][3] == 1 and by_id[1][6] == 12
    assert by_id[4][2] is True and by_id[6][2] is False and by_id[5][3] == 0


def test_preview(docs):
    got = sorted(tuple(r) for r in dc.preview_points(docs).collect())
    assert got == sorted(x for d, a, t, p in DOCS for x in ref.preview(d, p))
    assert sum(1 for g in got if g[0] == 1) == 10


def test_all_points(docs):
    got = sorted(tuple(r)[:9] + (r[9],) for r in dc.all_points(docs).collect())
    assert got == sorted(x for d, a, t, p in DOCS for x in ref.all_points(d, a, t, p))
    two = [g for g in got if g[0] == 2]
    assert {g[3] for g in two} == {1, 2} and {g[6] for g in two} == {"B16", "B19"}
    assert [g for g in got if g[0] == 1][1][9] == dt.datetime(2024, 1, 2, 0, 0)
    assert all(g[9] is None for g in got if g[0] == 7)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_landed_documents(spark, data_dir, dataset):
    import duckdb

    root = os.path.join(data_dir, dataset)
    rows = duckdb.connect().execute(
        f"SELECT doc_id, area, document_type, payload FROM read_parquet('{root}/market_documents.parquet')"
    ).fetchall()
    docs = spark.read.parquet(f"{root}/market_documents.parquet")
    assert sorted(tuple(r) for r in dc.summarize_documents(docs).collect()) == sorted(ref.summarize(d, p) for d, a, t, p in rows)
    got = sorted(tuple(r)[:9] + (r[9].replace(tzinfo=None) if r[9] else None,) for r in dc.all_points(docs).collect())
    assert got == sorted(x for d, a, t, p in rows for x in ref.all_points(d, a, t, p))


def test_only_numbers_count_and_starts_may_have_seconds(spark):
    payload = _doc(_series([(1, "NaN"), (2, "5d"), (3, "-1.5e1")], start="2024-01-01T23:00:00Z"))
    docs = spark.createDataFrame([(1, "A", "A44", payload)], "doc_id bigint, area string, document_type string, payload string")
    got = dc.all_points(docs).orderBy("position").collect()
    assert [r.quantity for r in got] == [None, None, -15.0]
    assert got[0].ts == dt.datetime(2024, 1, 1, 23, 0)


def test_content_after_the_root_is_malformed(spark):
    # Made-up payloads: the first four are well-formed, the others have text or a second root at the end.
    good = _doc(_series([(1, 3)]))
    payloads = [good, f'<?xml version="1.0"?>\n<!-- a -->{good}\n<!-- b -->\n', "<a/>", "<a x='1'></a> ",
                good + "x", good + good, good + "<b/>", "<a/>x"]
    docs = spark.createDataFrame(list(enumerate(payloads)), "doc_id long, payload string")
    got = {r.doc_id: r.is_malformed for r in dc.summarize_documents(docs).collect()}
    assert [got[i] for i in range(len(payloads))] == [False] * 4 + [True] * 4
    assert {r.doc_id for r in dc.preview_points(docs).collect()} == {0, 1}
