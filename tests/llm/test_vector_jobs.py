"""Vector jobs on small random vectors, odd ones among them, against brute force."""

import numpy as np
from pyspark.sql import functions as F

from meterlens.llm import bit_sliced, vector_copies

SCHEMA = "vec_id long, embedding array<float>, label int"


def vectors(spark):
    rng = np.random.default_rng(5)
    base = rng.normal(size=(60, 16)).astype(np.float32)
    near = base[:20].repeat(4, axis=0) + 0.15 * rng.normal(size=(80, 16)).astype(np.float32)
    rows = [x.tolist() for x in np.concatenate((base, near, base[:5]))]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [float("inf")] * 16]
    return rows, spark.createDataFrame([(i, x, 0) for i, x in enumerate(rows + odd)], SCHEMA)


def test_near_copies_among_vectors(spark):
    rows, table = vectors(spark)
    x = np.array(rows, np.float32).astype(float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    linked = x @ x.T >= 0.9
    np.fill_diagonal(linked, False)
    found = {r.vec_id: r for r in vector_copies.near_copies(table).collect()}
    assert len(found) == table.count()
    links = np.array([found[i].n_links for i in range(len(rows))])
    assert (links <= linked.sum(axis=1)).all() and links.sum() >= 0.95 * linked.sum() > 0
    assert all(found[i].n_links == 0 and found[i].component_id == i and found[i].kept for i in range(len(rows), len(found)))


def test_top_k_is_exact(spark):
    rows, table = vectors(spark)
    whole = np.floor(256 * np.array(rows, np.float32).astype(float)).astype(int)
    found = bit_sliced.top_k(table, F.col("vec_id") % 10 == 0).collect()
    by_query = {q: [(r.vec_id, r.score) for r in sorted(found, key=lambda r: r.rank) if r.query_id == q] for q in range(0, len(rows), 10)}
    for query, answers in by_query.items():
        scores = whole @ whole[query]
        order = [int(i) for i in np.lexsort((np.arange(len(rows)), -scores)) if i != query][:5]
        assert answers == [(i, int(scores[i])) for i in order]


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert vector_copies.near_copies(none).count() == 0
    assert bit_sliced.top_k(none, F.col("vec_id") % 2 == 0).count() == 0
