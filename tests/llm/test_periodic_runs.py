"""Runs of repeated words against a brute-force search, and on odd texts."""

import hashlib
import random

import numpy as np

from meterlens.llm.periodic_runs import find_runs, periodic_runs, summarise_runs


def runs_by_trying(words):
    """Every period at every place."""
    size, found = len(words), []
    for period in range(1, size // 3 + 1):
        at = 0
        while at + period < size:
            end = at
            while end + period < size and words[end] == words[end + period]:
                end += 1
            length = end + period - at
            shorter = (d for d in range(1, period) if words[at : at + length - d] == words[at + d : at + length])
            if length >= max(24, 3 * period) and next(shorter, None) is None:
                found.append((at, length, period))
            at = max(end, at + 1)
    return sorted(found)


def test_runs_match_brute_force():
    rng = random.Random(5)
    for _ in range(400):
        words = rng.choices(range(rng.choice([1, 2, 3, 50])), k=rng.randint(0, 200))
        for _ in range(rng.randint(0, 4)):
            period, start = rng.randint(1, 40), rng.randint(0, len(words))
            for i in range(start + period, min(len(words), start + rng.randint(24, 150))):
                words[i] = words[i - period]
        assert find_runs(np.array(words, np.int64)) == runs_by_trying(words)


def test_long_periods_are_found():
    for period in (1, 7, 8, 1000, 9999):
        words = np.concatenate((np.arange(50) + 20000, np.arange(30000) % period, [-1]))
        assert find_runs(words) == [(50, 30000, period)]


def test_documents_of_all_kinds(spark):
    texts = [
        None, "", " \n ", "one  two", "a " * 23, "A " * 24, "x " + "a b c " * 9 + "y", "x " + "a b c " * 9 + "y",
        "w " * 30000, " é\xa0ü " * 30, "Z " * 30 + "a b " * 20,
    ]
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)], "doc_id long, text string, runs int, most string")
    found = {r.doc_id: r for r in periodic_runs(docs).collect()}
    assert [[tuple(run) for run in found[i].runs] for i in range(len(texts))] == [
        [], [], [], [], [], [(0, 24, 1)], [(1, 27, 3)], [(1, 27, 3)], [(0, 30000, 1)], [(0, 30, 1)], [(0, 30, 1), (30, 40, 2)],
    ]
    assert [found[i].collapsed for i in (0, 1, 2, 3, 5, 6, 8, 10)] == ["", "", "", "one two", "A", "x a b c y", "w", "Z a b"]
    best = {r.doc_id: r for r in summarise_runs(docs).collect()}
    assert best[0][1:6] == (0, None, None, None, None) and best[6][1:6] == (1, 1, 27, 3, 9000)
    assert best[10][1:6] == (2, 0, 30, 1, 30000)
    assert best[10].runs_sha256 == hashlib.sha256(b"0,30,1\n30,40,2\n").hexdigest()
    assert best[0].runs_sha256 == best[0].collapsed_sha256 == hashlib.sha256(b"").hexdigest()
    assert periodic_runs(docs.limit(0)).count() == 0
