"""What several text jobs share: folds, tables between steps, bounded groups and connected components."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlens.session import scratch_dir

#: Bytes of text that one vectorised step handles; longer texts are handled one by one.
CHUNK_BYTES = 1 << 20

ODD = np.uint64(0x9E3779B97F4A7C15)


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def in_fold(key: Column, folds: int, fold: int) -> Column:
    """True where the CRC-32 of the key's text leaves the remainder ``fold``; false for a null key."""
    return F.coalesce(F.crc32(key.cast("string")) % folds == fold, F.lit(False))


def materialise(df: DataFrame, purpose: str) -> DataFrame:
    """Write a step's rows to the cluster's shared folder and read them back.

    This cuts the lineage, and the rows outlive the executors that computed them.
    """
    spark = df.sparkSession
    path = scratch_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def bounded_sample(df: DataFrame, rows: int, *key: str) -> DataFrame:
    """About ``rows`` rows (all, if there are fewer), chosen by a hash of ``key`` and so the same in every run."""
    total = df.count()
    if total <= rows:
        return df
    return df.where(F.pmod(F.xxhash64(*key), F.lit(1 << 20)) < int((1 << 20) * rows / total))


def finite_vectors(embeddings: DataFrame) -> DataFrame:
    """``vec_id`` and ``vector`` (doubles) of rows with an id and a vector of finite components only."""
    vector = F.col("embedding").cast("array<double>")
    bad = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = embeddings.select(F.col("vec_id").cast("long"), vector.alias("vector"))
    return rows.where(F.col("vec_id").isNotNull() & (F.size("vector") > 0) & ~bad)


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A list column of equally long vectors as a matrix."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> pa.Table:
    """``text`` and ``label`` (0 or 1) of about ``rows`` labelled documents at most, for a model to be fitted on.

    A document whose rows in ``labels`` disagree counts as 1; rows without text, id or label are left out.
    """
    known = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
    known = known.groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
    chosen = bounded_sample(known, rows, "doc_id")
    return docs.where("text is not null").select("doc_id", "text").join(F.broadcast(chosen), "doc_id").toArrow()


def text_chunks(column: pa.ChunkedArray | pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Slices of a text column of about ``limit`` bytes each, with the row at which each starts."""
    lengths = np.asarray(pc.fill_null(pc.binary_length(column), 0))
    part = np.cumsum(lengths, dtype=np.int64) // limit
    bounds = [0, *(np.flatnonzero(np.diff(part)) + 1), len(lengths)]
    for start, stop in zip(bounds, bounds[1:], strict=False):
        if stop > start:
            yield int(start), column.slice(start, stop - start)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the texts in order, and where each text's words begin (one more at the end).

    A word is a run of anything but ASCII white space; A to Z count as lower case.
    """
    texts = texts.cast(pa.large_string())
    _, where, data = texts.buffers()
    bounds = np.frombuffer(where, np.int64, len(texts) + 1, texts.offset * 8)
    raw = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]]
    bounds = bounds - bounds[0]
    if not len(raw):
        return np.empty(0, np.uint64), np.zeros(len(bounds), np.int64)
    inside = ~((raw == 32) | ((raw >= 9) & (raw <= 13)))
    first = np.zeros(len(raw) + 1, bool)
    first[bounds] = True
    starts = np.flatnonzero(inside & (first[:-1] | np.concatenate(([True], ~inside[:-1]))))
    if not len(starts):
        return np.empty(0, np.uint64), np.zeros(len(bounds), np.int64)
    letters = np.flatnonzero(inside)
    begins = np.searchsorted(letters, starts)
    lengths = np.diff(np.append(begins, len(letters)))
    place = np.arange(len(letters)) - np.repeat(begins, lengths)
    powers = np.cumprod(np.full(int(lengths.max()), ODD))
    values = raw[letters].astype(np.uint64)
    values += np.where((values >= 65) & (values <= 90), 33, 1).astype(np.uint64)
    return mix(np.add.reduceat(values * powers[place], begins)), np.searchsorted(starts, bounds)


def runs(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Tables of consecutive rows with equal keys, from batches that are sorted by them."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(k).to_numpy(zero_copy_only=False) for k in keys]
        changed = np.zeros(batch.num_rows - 1, dtype=bool)
        for values in columns:
            changed |= values[1:] != values[:-1]
        bounds = [0, *(np.flatnonzero(changed) + 1), batch.num_rows]
        for start, stop in zip(bounds, bounds[1:], strict=False):
            key = tuple(values[start] for values in columns)
            if held and key != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, stop - start))
            last = key
    if held:
        yield pa.Table.from_batches(held)


def small(df: DataFrame, limit: int = 1 << 28) -> DataFrame:
    """The table marked for broadcast if its values are measured to take at most ``limit`` bytes, else as it is."""

    def width(name: str, kind: str) -> Column:
        if kind in ("string", "binary"):
            return F.coalesce(F.octet_length(name), F.lit(0))
        inner = kind.startswith(("array", "map", "struct"))
        return F.coalesce(F.octet_length(F.to_json(F.struct(name))), F.lit(0)) if inner else F.lit(8)

    size = sum((width(name, kind) + 8 for name, kind in df.dtypes), F.lit(0).cast("long"))
    return F.broadcast(df) if (df.agg(F.sum(size)).first()[0] or 0) <= limit else df


def once_each(docs: DataFrame, key: str, repeated: DataFrame, *more: str) -> DataFrame:
    """All rows whose key is not in ``repeated``, and one row for each key (and value of ``more``) that is."""
    repeated = small(repeated)
    once = docs.join(repeated, key, "left_anti").select(docs.columns)
    again = docs.join(repeated, key, "left_semi").select(docs.columns).dropDuplicates([key, *more])
    return once.unionByName(again)


def compare_in_blocks(
    members: DataFrame,
    rows: DataFrame,
    limit: int,
    compare: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Bring every two rows of a cluster together in some task without gathering a whole cluster in one.

    ``members`` lists ``node``, ``cluster`` and ``weight``, and ``rows`` holds each node's data. A large
    cluster is dealt into blocks by a hash of the node, and each two of its blocks meet once: up to 32
    blocks so that no task has much more to do than others, and more only where a block would weigh over
    ``limit``. ``compare`` gets rows sorted by ``cluster``, ``low``, ``high`` (the two blocks) with
    ``block``, the row's own; it compares all rows if ``low = high``, else those of different blocks
    only. Clusters of one node have nothing to compare and are left out.
    """
    blocks = F.greatest(F.ceil(F.col("weight") / limit), F.least(F.lit(32), F.ceil(F.col("nodes") / 64)))
    sizes = members.groupBy("cluster").agg(F.count(F.lit(1)).alias("nodes"), F.sum("weight").alias("weight"))
    sizes = sizes.where("nodes > 1").select("cluster", blocks.cast("int").alias("blocks"))
    dealt = members.select("node", "cluster").join(sizes, "cluster")
    dealt = dealt.withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    met = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    keys = ["cluster", "low", "high"]
    met = met.select("node", "cluster", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    units = rows.join(small(materialise(met, "blocks")), "node")
    return units.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(compare, schema)


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest id that each node of the edges (``a``, ``b``) can reach: columns ``node``, ``component``.

    Each pass lets every node join its smallest neighbour and keeps only edges between different
    groups, so the graph shrinks until no edge is left. Every other pass orders nodes by a hash,
    which shrinks long chains too. A node with very many edges only ever meets a minimum.
    """
    pair = [F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")]
    left = materialise(edges.select(*pair).where("a <> b").distinct(), "edges")
    steps: list[DataFrame] = []
    while not left.isEmpty():
        turn = len(steps)

        def order(node: Column, turn: int = turn) -> Column:
            return F.xxhash64(node, F.lit(turn)) if turn % 2 else node

        both = left.unionAll(left.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min_by("b", order(F.col("b"))).alias("b"))
        root = F.when(order(F.col("b")) < order(F.col("a")), F.col("b")).otherwise(F.col("a"))
        step = materialise(least.select(F.col("a").alias("node"), root.alias("root")), "components")
        moved = left.join(step.toDF("a", "root_a"), "a").join(step.toDF("b", "root_b"), "b")
        between = moved.select(F.col("root_a").alias("a"), F.col("root_b").alias("b")).select(*pair)
        left = materialise(between.where("a <> b").distinct(), "edges")
        steps.append(step)
    if not steps:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).limit(0)
    found = steps[0]
    for step in steps[1:]:
        further = step.toDF("root", "next")
        found = found.join(further, "root", "left").select("node", F.coalesce("next", "root").alias("root"))
    if len(steps) == 1:
        return found.select("node", F.col("root").alias("component"))
    smallest = found.groupBy("root").agg(F.min("node").alias("component"))
    return materialise(found.join(smallest, "root").select("node", "component"), "components")
