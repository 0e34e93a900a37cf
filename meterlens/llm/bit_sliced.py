"""Exact top-k search by inner product on a bit-sliced index.

Components are quantised to whole numbers. The index keeps, for each attribute and binary place, a
bitmap of the rows that have that bit. A score is a weighted sum of attributes, so all rows' scores are
added at once with bitmap arithmetic, which gives the scores bit-sliced too. The best rows are then
read off from the most significant slice downward.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterlens.llm.shared import finite_vectors, matrix, read, runs

#: Rows in a block of the index; every query visits every block.
BLOCK_ROWS = 1024
#: Queries that are scored against a block at a time.
QUERY_ROWS = 1024

_ALL = np.uint64(0xFFFFFFFFFFFFFFFF)


def pack(bits: np.ndarray) -> np.ndarray:
    """Rows of booleans as rows of 64-bit words."""
    bits = np.pad(bits, ((0, 0), (0, -bits.shape[1] % 64)))
    return np.packbits(bits, axis=1, bitorder="little").view(np.uint64)


class Slices:
    """A bit-sliced sum: bitmaps by binary place, added three at a time as they come."""

    def __init__(self) -> None:
        self.waiting: list[list[np.ndarray]] = []

    def add(self, place: int, bitmap: np.ndarray) -> None:
        while len(self.waiting) <= place:
            self.waiting.append([])
        here = self.waiting[place]
        here.append(bitmap)
        if len(here) == 3:
            a, b, c = here
            both = a ^ b
            self.waiting[place] = [both ^ c]
            self.add(place + 1, (a & b) | (both & c))

    def total(self) -> list[np.ndarray]:
        """One bitmap for each place, least significant first."""
        place = 0
        while place < len(self.waiting):
            if len(self.waiting[place]) == 2:
                a, b = self.waiting[place]
                self.waiting[place] = [a ^ b]
                self.add(place + 1, a & b)
            place += 1
        return [x[0] if x else None for x in self.waiting]


def scores(rows: np.ndarray, queries: np.ndarray) -> list[np.ndarray]:
    """Slices of the inner products of each query (axis 0) with all rows (bits), but for a constant per query.

    Values are counted from the smallest component of the block. Where a query's component is
    negative, the complement of the slice is added instead, which shifts all rows alike.
    """
    lowest = rows.min()
    values = (rows - lowest).T
    sum_ = Slices()
    for attribute, column in enumerate(values):
        weights = np.abs(queries[:, attribute])
        flip = np.where(queries[:, attribute] < 0, _ALL, np.uint64(0))[:, None]
        places = [
            np.where(weights >> j & 1, _ALL, np.uint64(0))[:, None] for j in range(int(weights.max()).bit_length())
        ]
        for i in range(int(values.max()).bit_length()):
            bitmap = pack((column >> i & 1).astype(bool)[None]) ^ flip
            for j, used in enumerate(places):
                sum_.add(i + j, bitmap & used)
    return sum_.total()


def best(slices: list[np.ndarray], allowed: np.ndarray, k: int) -> list[np.ndarray]:
    """The rows with the ``k`` highest scores of each query; of equal ones at the boundary, the first."""
    sure, open_ = np.zeros_like(allowed), allowed
    for slice_ in reversed(slices):
        if slice_ is None:
            continue
        tried = sure | (open_ & slice_)
        many = (np.bitwise_count(tried).sum(axis=1) > k)[:, None]
        sure = np.where(many, sure, tried)
        open_ = np.where(many, open_ & slice_, open_ & ~slice_)
    found = []
    for a, b in zip(sure, open_, strict=True):
        rows = np.flatnonzero(np.unpackbits(a.view(np.uint8), bitorder="little"))
        ties = np.flatnonzero(np.unpackbits(b.view(np.uint8), bitorder="little"))
        found.append(np.concatenate((rows, ties[: max(0, k - len(rows))])))
    return found


def _search(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = rows = None
        for part in runs(batches, ["width", "block", "asks"]):
            if not part.column("asks")[0].as_py():
                ids, rows, at = part.column("vec_id").to_numpy(), matrix(part.column("vector")), part["block"][0]
                continue
            if ids is None or part["block"][0] != at or part["width"][0].as_py() != rows.shape[1]:
                continue
            for start in range(0, part.num_rows, QUERY_ROWS):
                asked = part.slice(start, QUERY_ROWS)
                queries, names = matrix(asked.column("vector")), asked.column("vec_id").to_numpy()
                found = best(scores(rows, queries), pack(names[:, None] != ids), k)
                found = [x[x < len(ids)] for x in found]
                who = np.repeat(np.arange(len(names)), [len(x) for x in found])
                which = np.concatenate(found).astype(int)
                exact = (rows[which] * queries[who]).sum(axis=1)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(names[who]), pa.array(ids[which]), pa.array(exact)], ["query_id", "vec_id", "score"]
                )

    return run


def top_k(embeddings: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """The ``k`` rows with the highest inner product for each query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Components count as ``floor(256 * x)``. Ties go to the smaller ``vec_id``; a query's own id is no
    answer to it. Rows without ``vec_id``, and vectors that are null or empty or hold null or
    non-finite components, take no part; vectors meet only others of their length. Repeated query rows
    are asked once, repeated candidates each count.
    """
    whole = F.transform("vector", lambda x: F.floor(x * 256).cast("long"))
    rows = finite_vectors(embeddings).select("vec_id", whole.alias("vector"), F.size("vector").alias("width"))
    blocks = max(1, -(-rows.count() // BLOCK_ROWS))
    stored = rows.select("*", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block"), F.lit(0).alias("asks"))
    asked = rows.where(is_query).distinct()
    asked = asked.select("*", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), F.lit(1).alias("asks"))
    met = stored.unionByName(asked).repartition("width", "block")
    met = met.sortWithinPartitions("width", "block", "asks", "vec_id")
    found = met.mapInArrow(_search(k), "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five best matches among all embeddings for every fiftieth one."""
    return top_k(read(spark, sf_dir, "embeddings"), F.col("vec_id") % 50 == 0)
