"""Near copies among vectors by cross-polytope hashing.

A fast Hadamard rotation spreads a vector; the axis it then lies nearest to, with its sign, is one
hash. A table joins a few hashes into a bucket, and each vector also goes to the buckets it nearly
fell into. Vectors that meet in two tables or more are candidates; every candidate group is then
compared in full, in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlens.llm.shared import (
    compare_in_blocks,
    connected_components,
    finite_vectors,
    materialise,
    matrix,
    read,
    runs,
    small,
)

#: Tables in which a candidate pair must meet.
MEETINGS = 2
#: Share of pairs right at the threshold that the tables must find.
RECALL = 0.98
#: Components that one task compares at a time.
BLOCK_COMPONENTS = 1 << 20


def rotate(x: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Pseudo-random rotation: three times random signs, then the fast Hadamard transform."""
    width = signs.shape[1]
    x = np.pad(x, ((0, 0), (0, width - x.shape[1])))
    for flip in signs:
        x = x * flip
        half = 1
        while half < width:
            pairs = x.reshape(len(x), -1, 2, half)
            x = np.stack((pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]), axis=2).reshape(len(x), -1)
            half *= 2
    return x


def buckets(x: np.ndarray, table: int, hashes: int) -> np.ndarray:
    """Buckets of each vector in one table: its own, then one for each hash with the second-nearest axis."""
    width = max(2, 1 << (x.shape[1] - 1).bit_length())
    random = np.random.default_rng([table, hashes, width])
    near = np.empty((len(x), hashes, 2), np.int64)
    for h in range(hashes):
        turned = rotate(x, random.choice([-1.0, 1.0], (3, width)))
        two = np.argpartition(-np.abs(turned), 1, axis=1)[:, :2]
        size = np.take_along_axis(turned, two, axis=1)
        swap = np.abs(size[:, 0]) < np.abs(size[:, 1])
        two[swap], size[swap] = two[swap][:, ::-1], size[swap][:, ::-1]
        near[:, h] = 2 * two + (size < 0)
    powers = (2 * width) ** np.arange(hashes)
    own = near[:, :, 0] @ powers
    moved = own[:, None] + (near[:, :, 1] - near[:, :, 0]) * powers
    return np.column_stack((own, moved))


def plan(vectors: int, width: int, threshold: float) -> tuple[int, int]:
    """Hashes per table and tables for so many vectors.

    Hashes: so many that unlike vectors hardly ever meet. Tables: as many as find ``RECALL`` of random
    pairs whose cosine is just the threshold.
    """
    axes = 2 * max(2, 1 << (width - 1).bit_length())
    hashes = 1
    while axes**hashes < 32 * vectors and axes ** (hashes + 1) < 1 << 60:
        hashes += 1
    random = np.random.default_rng(0)
    a, b = random.normal(size=(2, 1000, max(width, 2)))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b -= (a * b).sum(axis=1, keepdims=True) * a
    b = threshold * a + np.sqrt(1 - threshold**2) * b / np.linalg.norm(b, axis=1, keepdims=True)
    met = np.zeros(len(a), int)
    for table in range(200):
        met += (buckets(a, table, hashes)[:, :, None] == buckets(b, table, hashes)[:, None, :]).any(axis=(1, 2))
        if (met >= MEETINGS).mean() >= RECALL:
            break
    return hashes, table + 1


def _hash(hashes: int, tables: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                x, nodes = matrix(part.column("vector")), part.column("node")
                for table in range(tables):
                    found = buckets(x, table, hashes)
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(np.repeat(nodes.to_numpy(), found.shape[1])),
                            pa.array(np.full(found.size, table, np.int32)),
                            pa.array(found.ravel()),
                        ],
                        ["node", "in_table", "bucket"],
                    )

    return run


def _links(threshold: float):
    """For each vector of a unit: how many it links with, and the group it falls into there."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for unit in runs(batches, ["cluster", "low", "high"]):
            nodes, block = unit.column("node").to_numpy(), unit.column("block").to_numpy()
            x = matrix(unit.column("vector"))
            x = x / np.abs(x).max(axis=1, keepdims=True)
            x = x / np.linalg.norm(x, axis=1, keepdims=True)
            linked = x @ x.T >= threshold
            np.fill_diagonal(linked, False)
            if unit.column("low")[0].as_py() != unit.column("high")[0].as_py():
                linked &= block[:, None] != block
            group = np.arange(len(nodes))
            waiting = np.ones(len(nodes), bool)
            for root in range(len(nodes)):
                edge = np.array([root]) if waiting[root] else np.empty(0, int)
                waiting[root] = False
                while len(edge):
                    group[edge] = root
                    edge = np.flatnonzero(linked[edge].any(axis=0) & waiting)
                    waiting[edge] = False
            counts = linked @ unit.column("copies").to_numpy()
            some = counts > 0
            yield pa.RecordBatch.from_arrays(
                [pa.array(nodes[some]), pa.array(nodes[group[some]]), pa.array(counts[some].astype(np.int64))],
                ["a", "b", "n"],
            )

    return run


def near_copies(embeddings: DataFrame, threshold: float = 0.9) -> DataFrame:
    """Groups of vectors linked by a cosine of ``threshold`` or more.

    Returns ``vec_id``, ``n_links`` (other vectors linked directly), ``component_id`` (smallest ``vec_id``
    that links lead to) and ``kept`` (whether that is the vector's own), a row for each row. Vectors that
    are null, zero or hold null or non-finite components link with nothing, nor do rows without
    ``vec_id``, nor vectors of different lengths. Equal vectors are compared once and counted as links.
    """
    usable = finite_vectors(embeddings).where(F.exists("vector", lambda x: x != 0))
    rows = usable.withColumn("node", F.xxhash64("vector"))
    classes = rows.groupBy("node").agg(
        F.any_value("vector").alias("vector"), F.count(F.lit(1)).alias("copies"), F.min("vec_id").alias("first_id")
    )
    classes = materialise(classes, "vector-classes")
    components = counts = None
    for width in [r.width for r in classes.select(F.size("vector").alias("width")).distinct().collect()]:
        same = classes.where(F.size("vector") == width)
        links = _linked(same, width, threshold)
        found = connected_components(links), links.groupBy("a").agg(F.sum("n").alias("n"))
        components = found[0] if components is None else components.unionByName(found[0])
        counts = found[1] if counts is None else counts.unionByName(found[1])
    everyone = embeddings.select(
        F.col("vec_id").cast("long"), F.xxhash64(F.col("embedding").cast("array<double>")).alias("node")
    )
    if components is None:
        return everyone.select(
            "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept")
        )
    placed = classes.drop("vector").join(components, "node", "left")
    placed = placed.join(counts.withColumnRenamed("a", "node"), "node", "left")
    placed = placed.withColumn("component", F.coalesce("component", "node"))
    smallest = placed.groupBy("component").agg(F.min("first_id").alias("component_id"))
    placed = placed.join(smallest, "component").select(
        "node", "component_id", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    )
    own = F.col("vec_id").isNotNull()
    component = F.when(own, F.coalesce("component_id", "vec_id"))
    return everyone.join(placed, "node", "left").select(
        "vec_id",
        F.when(own, F.coalesce("n_links", F.lit(0))).otherwise(0).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"),
    )


def _linked(classes: DataFrame, width: int, threshold: float) -> DataFrame:
    """Links within candidate groups: ``a``, ``b`` (one it is connected with) and ``n``, a's links found in a unit."""
    hashes, tables = plan(classes.count(), width, threshold)
    hashed = classes.select("node", "vector").mapInArrow(_hash(hashes, tables), "node long, in_table int, bucket long")
    hashed = materialise(hashed, "vector-buckets")
    shared = hashed.groupBy("in_table", "bucket").agg(F.min("node").alias("least"), F.max("node").alias("most"))
    shared = materialise(shared.where("least < most").drop("most"), "shared-buckets")
    met = hashed.join(small(shared), ["in_table", "bucket"]).where("node <> least")
    met = met.groupBy("node", "least").agg(F.count_distinct("in_table").alias("tables")).where(F.col("tables") >= MEETINGS)
    clusters = connected_components(met.select(F.col("node").alias("a"), F.col("least").alias("b")))
    members = clusters.select("node", F.col("component").alias("cluster"), F.lit(width).alias("weight"))
    rows = classes.select("node", "vector", "copies")
    links = compare_in_blocks(members, rows, BLOCK_COMPONENTS, _links(threshold), "a long, b long, n long")
    return materialise(links, "vector-links")


def vector_copy_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of near copies among all embeddings, at a cosine of 0.9."""
    return near_copies(read(spark, sf_dir, "embeddings"))
