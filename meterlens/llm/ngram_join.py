"""Near copies by the Jaccard similarity of word shingles, found by an index of token combinations.

A document is the set of its distinct word shingles, the tokens. Two sets that are similar enough differ
in at most D tokens. If all hashes are cut into ranges of which a set fills more than D, it therefore
agrees with each similar set in all tokens of some range it fills. These combinations, in a common order,
are what the index is made of, and the first D + 1 of each set are enough: its prefix. The order puts
combinations of many tokens first, as unlike sets hardly ever share those. Frequent tokens, such as those
of a line that many documents share, stay out of the keys, and rare ones are enough. Only sets with too few rare tokens also get combinations of all
their tokens. So no similar pair is missed, and unlike ones hardly ever meet. Candidates are then
verified on their whole sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlens.llm.shared import (
    ODD,
    compare_in_blocks,
    connected_components,
    materialise,
    mix,
    once_each,
    read,
    runs,
    small,
    text_chunks,
    word_hashes,
)

#: Sizes of sets in one band differ by this factor at most; a band has one way to cut the hash range.
BAND = 1.5
#: Ranges that a set fills for each key it needs, so that the smallest combinations can be left out.
SPARE = 1.2
#: Frequent tokens at most; they are sent to every task.
FREQUENT = 1 << 17
#: Shingles that one task compares at a time.
BLOCK_SHINGLES = 1 << 20


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a text of fewer words is one shingle."""
    hashes, bounds = word_hashes(texts)
    padded = np.concatenate((hashes, np.zeros(words, np.uint64)))
    joined = np.zeros(len(hashes), np.uint64)
    for i in range(words):
        joined = mix(joined * ODD + padded[i : i + len(hashes)])
    for start, stop in zip(bounds, bounds[1:], strict=False):
        if stop - start >= words:
            yield np.unique(joined[start : stop - words + 1])
        elif stop > start:
            alone = np.zeros(1, np.uint64)
            for i in range(words):
                alone = mix(alone * ODD + (hashes[start + i] if start + i < stop else np.uint64(0)))
            yield alone
        else:
            yield np.empty(0, np.uint64)


def differing(size: int | float, percent: int) -> int:
    """In how many tokens a set of this size and a similar one differ at most, both sides counted."""
    return int(size * (100 - percent) / percent + 1e-9)


@cache
def ranges_of(band: int, percent: int) -> int:
    """Into how many ranges to cut the hashes, so that sets of a band fill more of them than may differ."""
    largest = BAND ** (band + 1)
    ranges = differing(largest, percent) + 1
    while ranges < 40 * largest:
        empty = ranges * np.exp(-largest / ranges)
        if ranges - empty - 3 * np.sqrt(empty) > SPARE * differing(largest, percent):
            break
        ranges += 1 + ranges // 50
    return ranges


def combination_keys(shingles: np.ndarray, frequent: np.ndarray, percent: int) -> np.ndarray:
    """Index keys of a set: two sets that are ``percent`` similar or more share at least one.

    A set also takes part in the next band if a similar set can lie there. One that fills too few
    ranges with rare tokens gets the combinations of all its tokens too, and one that fills too few even
    so gets a key for each empty range: a similar one then does as well, or fills enough.
    """
    at = np.minimum(np.searchsorted(frequent, shingles), len(frequent) - 1)
    rare = shingles[frequent[at] != shingles] if len(frequent) else shingles
    band = int(np.log(len(shingles)) / np.log(BAND) + 1e-9)
    most = differing(len(shingles), percent)
    keys = []
    for b in (band, band + 1):
        if b > band and len(shingles) * 100 < percent * BAND**b - 1:
            break
        ranges = ranges_of(b, percent)
        for kind, tokens in enumerate((rare, shingles)):
            part = ((tokens >> np.uint64(32)) * np.uint64(ranges)) >> np.uint64(32)
            tag = np.uint64((3 * b + kind + 1) << 40)
            starts = np.flatnonzero(np.diff(part, prepend=np.uint64(1 << 40)))
            if len(starts):
                found = mix(np.add.reduceat(mix(tokens + ODD), starts) + mix(part[starts] + tag))
                tokens_in = np.diff(starts, append=len(tokens))
                keys.append(found[np.lexsort((found, -tokens_in))][: most + 1])
            if len(starts) > most:
                break
        else:
            keys.append(mix(np.setdiff1d(np.arange(ranges, dtype=np.uint64), part) + np.uint64((3 * b + 3) << 40)))
    return np.concatenate(keys)


def _recurring(words: int):
    """Tokens that several documents of a chunk of text share, and how many do."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in text_chunks(batch.column("text")):
                tokens, counts = np.unique(np.concatenate([*shingle_sets(texts, words)]), return_counts=True)
                tokens, counts = tokens[counts > 1], counts[counts > 1]
                yield pa.RecordBatch.from_arrays([pa.array(tokens.view(np.int64)), pa.array(counts)], ["token", "n"])

    return run


def frequent_tokens(rows: DataFrame, words: int) -> np.ndarray:
    """The tokens that recur most among neighbouring documents, ``FREQUENT`` at most, sorted."""
    counts = rows.mapInArrow(_recurring(words), "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))
    counts = materialise(counts, "recurring-tokens")
    total = counts.agg(F.sum("n")).first()[0] or 0
    found = counts.where(F.col("n") >= max(4, total / FREQUENT)).select("token").toArrow()
    return np.sort(found.column("token").to_numpy().view(np.uint64))


def _index(words: int, percent: int, frequent: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in text_chunks(batch.column("text")):
                sizes, nodes, keys = [], [], []
                for found in shingle_sets(texts, words):
                    sizes.append(len(found))
                    nodes.append(mix(np.array([found.sum() + np.uint64(len(found))]))[0].view(np.int64) if len(found) else None)
                    keys.append(combination_keys(found, frequent, percent) if len(found) else np.empty(0, np.uint64))
                offsets = np.cumsum([0, *map(len, keys)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(start, len(texts)),
                        pa.array(sizes, pa.int64()),
                        pa.array(nodes, pa.int64()),
                        pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(keys).view(np.int64))),
                    ],
                    ["doc_id", "n_shingles", "node", "keys"],
                )

    return run


def _sets(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in text_chunks(batch.column("text")):
                found = [s for s in shingle_sets(texts, words) if len(s)]
                nodes = [mix(np.array([s.sum() + np.uint64(len(s))]))[0].view(np.int64) for s in found]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(nodes, pa.int64()), pa.array([s.tobytes() for s in found], pa.binary())],
                    ["node", "shingles"],
                )

    return run


def _links(percent: int):
    """Links that connect what is similar within each unit: a spanning forest, found by breadth-first search."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for unit in runs(batches, ["cluster", "low", "high"]):
            nodes = unit.column("node").to_numpy()
            block = unit.column("block").to_numpy()
            across = unit.column("low")[0].as_py() != unit.column("high")[0].as_py()
            sets = [np.frombuffer(x, np.uint64) for x in unit.column("shingles").to_pylist()]
            sizes = np.array([len(s) for s in sets])
            starts = np.concatenate(([0], np.cumsum(sizes)[:-1]))
            known, codes = np.unique(np.concatenate(sets), return_inverse=True)
            waiting = np.ones(len(nodes), bool)
            a, b = [], []
            for root in range(len(nodes)):
                queue = [root] if waiting[root] else []
                waiting[root] = False
                while queue and waiting.any():
                    at = queue.pop()
                    mine = np.zeros(len(known), bool)
                    mine[codes[starts[at] : starts[at] + sizes[at]]] = True
                    common = np.add.reduceat(mine[codes], starts, dtype=np.int64)
                    similar = waiting & (100 * common >= percent * (sizes + sizes[at] - common))
                    if across:
                        similar &= block != block[at]
                    for other in np.flatnonzero(similar):
                        a.append(nodes[at])
                        b.append(nodes[other])
                        queue.append(other)
                    waiting &= ~similar
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    return run


def near_copies(docs: DataFrame, words: int = 3, percent: int = 90) -> DataFrame:
    """Each document's group of near copies: ``doc_id``, ``n_shingles``, ``component_id``.

    Documents link when 100 times their common shingles are at least ``percent`` times all their
    shingles; ``component_id`` is the smallest ``doc_id`` that links lead to, the document's own
    included. Equal sets are compared once. A null or empty text, or one without words, has no
    shingles and links with nothing, and so does a row without ``doc_id``. Rows that repeat a
    ``doc_id`` each count with their own text. Other columns of ``docs`` are ignored.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    indexed = materialise(
        rows.mapInArrow(_index(words, percent, frequent_tokens(rows, words)), "doc_id long, n_shingles long, node long, keys array<long>"),
        "shingle-index",
    )
    known = indexed.where("doc_id is not null and node is not null")
    postings = known.select(F.explode("keys").alias("key"), "node")
    shared = postings.groupBy("key").agg(F.min("node").alias("least"), F.max("node").alias("most"))
    shared = materialise(shared.where("least < most").select("key", "least"), "shared-combinations")
    near = postings.join(small(shared), "key").where("node <> least")
    clusters = connected_components(near.select(F.col("node").alias("a"), F.col("least").alias("b")))
    clusters = clusters.withColumnRenamed("component", "cluster")

    members = known.join(small(clusters), "node").groupBy("node", "cluster")
    members = members.agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("weight"))
    members = materialise(members, "candidates")
    chosen = rows.join(small(members.select("doc_id").distinct()), "doc_id", "left_semi")
    repeated = known.groupBy("doc_id").count().where("count > 1")
    sets = once_each(chosen, "doc_id", repeated.select("doc_id"), "text").select("text")
    sets = sets.mapInArrow(_sets(words), "node long, shingles binary")
    links = compare_in_blocks(members, sets, BLOCK_SHINGLES, _links(percent), "a long, b long")
    components = connected_components(links)

    placed = indexed.select("doc_id", "n_shingles", "node").join(components, "node", "left")
    placed = placed.withColumn("root", F.coalesce("component", "node"))
    least = placed.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return placed.join(least, "root", "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"),
    )


def near_copy_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of near copies among all documents: 3-word shingles at a similarity of 0.9."""
    return near_copies(read(spark, sf_dir, "documents"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies stays (5-word shingles, 0.8): the one with the smallest id.

    Rows that repeat an id count as one document: one of them stays, if its group keeps that id.
    Documents without text, words or id have no copies and stay.
    """
    groups = materialise(near_copies(docs, words=5, percent=80), "near-copies")
    copies = groups.groupBy("doc_id").agg(
        F.count(F.lit(1)).alias("rows"), F.min(F.col("doc_id") == F.col("component_id")).alias("first")
    )
    dropped = small(copies.where("doc_id is not null and not first").select("doc_id"))
    repeated = copies.where("doc_id is not null and first and rows > 1").select("doc_id")
    return once_each(docs.join(dropped, "doc_id", "left_anti").select(docs.columns), "doc_id", repeated)
