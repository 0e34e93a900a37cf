"""Quality scores learned from good documents and all unlabelled ones."""

import numpy as np
import pytest

from meterlens.llm import quality

GOOD = "The council met on Tuesday, and members agreed to repair the old bridge number {} before winter."
BAD = "$$$ WIN {} WIN WIN ### CLICK CLICK CLICK $$$ %%%"


@pytest.fixture
def folder(spark, tmp_path):
    """Made-up documents: 300 good and 60 bad ones, odd rows, and labels for some good ones only."""
    texts = [(i, (BAD if i % 6 == 0 else GOOD).format(i) * (1 + i // 6 % 4)) for i in range(360)]
    odd = [(900, None), (901, ""), (902, " \n "), (None, GOOD), (1, texts[1][1]), (903, "word " * 200_000)]
    columns = "doc_id long, text string, measures string, part int, score string, quality int"
    rows = [(*row, "mine", 1, "x", 0) for row in texts + odd]
    spark.createDataFrame(rows, columns).repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, 1) for i in range(360) if i % 6 in (1, 4)] + [(None, 1), (5, None), (7, 1)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    return str(tmp_path)


def test_every_document_gets_a_score(spark, folder):
    rows = quality.document_quality(spark, folder).collect()
    assert len(rows) == 366 and all(0 <= row.score <= 1 for row in rows)
    assert [row.score for row in rows if row.doc_id in (900, 901, 902)] == [0, 0, 0]
    assert len({row.score for row in rows if row.doc_id == 1}) == 1
    plain = [row for row in rows if row.doc_id is not None and row.doc_id < 360]
    assert np.mean([row.predicted for row in plain if row.doc_id % 6]) > 0.95
    assert np.mean([row.predicted for row in plain if row.doc_id % 6 == 0]) < 0.1


def test_parts_are_averaged(spark, folder, monkeypatch):
    monkeypatch.setattr(quality, "PART_ROWS", 100)
    rows = [row for row in quality.document_quality(spark, folder).collect() if row.doc_id is not None and row.doc_id < 360]
    assert np.mean([row.predicted == (row.doc_id % 6 > 0) for row in rows]) > 0.95


def test_no_documents_and_no_good_ones(spark):
    labels = spark.createDataFrame([(1, 0)], "doc_id long, quality int")
    for rows in ([], [(1, "some text")]):
        measured = quality.measure_texts(spark.createDataFrame(rows, "doc_id long, text string"))
        assert quality.learn(measured, labels) is None
        assert [row.score for row in quality.score_documents(measured, None).collect()] == [0.0] * len(rows)


def test_share_of_good_is_found_without_bad_examples():
    rng = np.random.default_rng(1)
    good, bad = rng.normal(0, 1, (16_000, 9)), rng.normal(3, 1, (4000, 9))
    rest = rng.permutation(np.concatenate((good[4000:], bad)))
    edges = np.quantile(rest, quality.QUANTILES, axis=0).T
    assert abs(quality.share_of_good(good[:4000], rest, edges) - 0.75) < 0.05
