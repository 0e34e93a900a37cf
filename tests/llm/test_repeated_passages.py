"""Bytes removed as repeated passages, against a search of every place in every text."""

import hashlib
import random
from collections import Counter

from pyspark.sql import functions as F

from meterlens.llm import repeated_passages as passages


def test_every_difference_is_covered():
    assert {(a - b) % passages.CYCLE for a in passages.COVER for b in passages.COVER} == set(range(passages.CYCLE))


def removed_by_trying(texts):
    raw = [(text or "").encode() for text in texts]
    seen = Counter(x[i : i + 200] for x in raw for i in range(len(x) - 199))
    found = []
    for x in raw:
        gone = set()
        for i in range(len(x) - 199):
            if seen[x[i : i + 200]] > 1:
                gone.update(range(i, i + 200))
        starts = [i for i in sorted(gone) if i - 1 not in gone]
        found.append((len(x), len(gone), len(starts), bytes(b for i, b in enumerate(x) if i not in gone)))
    return found


def test_removed_bytes_match_brute_force(spark, tmp_path):
    rng = random.Random(2)

    def invented(size):
        return "".join(rng.choices("abcdefgh éü🙂", k=size))

    shared = [invented(n) for n in (150, 185, 200, 260, 900)]
    texts = [None, "", "x", "x" * 199, "x" * 199, "y" * 200, "z" * 201, "ab" * 3000, invented(199), invented(200)]
    for _ in range(60):
        texts.append("".join(rng.choice([*shared, invented(rng.randint(0, 300))]) for _ in range(rng.randint(1, 4))))
    for text in texts[20:30]:
        texts += [text, text[: len(text) // 2] + "!" + text[len(text) // 2 :]]
    rows = [(i, text, 1, "x", "y") for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_bytes int, spans string, digest string")
    docs.withColumn("doc_id", F.when(F.col("doc_id") != 3, F.col("doc_id"))).write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: r for r in passages.deduplicated_bytes(spark, str(tmp_path)).collect()}
    assert len(found) == len(texts)
    for i, (size, removed, spans, kept) in enumerate(removed_by_trying(texts)):
        assert found[i if i != 3 else None][1:] == (size, removed, spans, hashlib.sha256(kept).hexdigest())


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert passages.deduplicated_bytes(spark, str(tmp_path)).count() == 0
