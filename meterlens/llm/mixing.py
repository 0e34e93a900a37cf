"""Mixing sources to target weights by weighted fair queueing.

The documents of each source queue in shuffled order. A document's virtual finish time is what its
source has sent up to and with it, divided by the source's target, so that every source reaches its
target at time 1. The mix is the documents of all queues by finish time, cut where their words reach
the budget. A source whose target exceeds what it holds queues up to three times over.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterlens.llm.shared import materialise, once_each, read, small

WORD = r"[^\x20\x09-\x0D]+"
#: Weights of the sources in the order of their names, over and over.
WEIGHTS = (5.0, 2.0, 1.0)
#: How often the mix may take a document.
PASSES = 3
#: Parts of each queue, summed by themselves, so that no source fills one task.
PARTS = 1024
#: Slots of the time line that are summed before the one with the cut is looked at closely.
SLOTS = 1 << 16


def targets(sizes: dict[str | None, int], weights: tuple[float, ...] = WEIGHTS) -> dict[str | None, float]:
    """Words to take from each source: all words shared by weight, at most ``PASSES`` times a source's own.

    What a source cannot give is shared among the others by weight.
    """
    names = sorted(sizes, key=lambda name: (name is None, name or ""))
    weight = {name: weights[i % len(weights)] for i, name in enumerate(names)}
    found: dict[str | None, float] = {}
    left, open_ones = float(sum(sizes.values())), [name for name in names if sizes[name]]
    while open_ones:
        share = left / sum(weight[name] for name in open_ones)
        full = [name for name in open_ones if share * weight[name] > PASSES * sizes[name]]
        for name in full or open_ones:
            found[name] = float(PASSES * sizes[name]) if full else share * weight[name]
            left -= found[name] if full else 0
        open_ones = [name for name in open_ones if name not in found]
    return {name: found.get(name, 0.0) for name in names}


def queue(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, seed: int = 7) -> DataFrame:
    """Each document's place in the mix.

    Columns: ``doc_id``, ``row_key`` (a hash of the whole row's id, source and text), ``source``,
    ``size`` (words), ``source_size``, ``target``, ``before`` (words of its source ahead of it) and
    ``times`` (how often the mix takes it, 0 to 3). Null and empty texts have size 0 and are never
    taken; a null source is a source. There is one row per document even where ids or rows repeat.
    The list of sources must fit the driver.
    """
    spark = docs.sparkSession
    key = F.xxhash64("doc_id", "source", "text")
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        key.alias("row_key"),
        F.col("source").cast("string").alias("source"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(key, F.lit(seed)).alias("shuffled"),
    )
    part = F.pmod(F.shiftright("shuffled", 40), F.lit(PARTS)).cast("int")
    rows = materialise(rows.withColumn("part", part), "mix-sizes")

    parts = rows.groupBy("source", "part").agg(F.sum("size").alias("words"))
    by_source = {r.source: r.words for r in parts.groupBy("source").agg(F.sum("words").alias("words")).collect()}
    wanted = targets(by_source, weights)
    if not wanted:
        return rows.selectExpr(
            "doc_id", "row_key", "source", "size", "0L source_size", "0D target", "0L before", "0 times"
        )
    plan = spark.createDataFrame(
        [(name, by_source[name], wanted[name]) for name in wanted], "name string, source_size long, target double"
    )
    ahead = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    ahead_of_part = parts.withColumn("ahead", F.coalesce(F.sum("words").over(ahead), F.lit(0))).join(
        F.broadcast(plan), F.col("source").eqNullSafe(F.col("name"))
    )
    ahead_of_part = ahead_of_part.select(
        F.col("name"), F.col("part").alias("of_part"), "ahead", "source_size", "target"
    )
    inside = (
        Window.partitionBy("source", "part").orderBy("shuffled", "row_key").rowsBetween(Window.unboundedPreceding, 0)
    )
    queued = rows.withColumn("sent", F.sum("size").over(inside)).join(
        small(ahead_of_part), F.col("source").eqNullSafe(F.col("name")) & (F.col("part") == F.col("of_part"))
    )
    queued = queued.withColumn("before", F.col("ahead") + F.col("sent") - F.col("size"))
    queued = materialise(queued.drop("name", "of_part", "ahead", "sent", "part", "shuffled"), "mix-queues")
    last = _cut(queued, sum(by_source.values()))
    taken = sum(F.when(finish(n) <= last, 1).otherwise(0) for n in range(PASSES))
    return queued.withColumn("times", F.when(F.col("size") > 0, taken).otherwise(0))


def finish(turn: Column | int) -> Column:
    """Virtual finish time of a queued document in its source's pass number ``turn``, from 0."""
    return (F.lit(turn) * F.col("source_size") + F.col("before") + F.col("size")) / F.col("target")


def _cut(queued: DataFrame, budget: int) -> float:
    """The latest finish time in the mix: up to it, all queues together send ``budget`` words at most."""
    sent = queued.where("size > 0").select("size", F.explode(F.array(*[finish(n) for n in range(PASSES)])).alias("time"))
    sent = sent.withColumn("slot", F.floor(F.col("time") * SLOTS))
    low, words = 0, 0
    slots = sent.where(F.col("time") < 2).groupBy("slot").agg(F.sum("size").alias("words")).collect()
    for slot in sorted(slots):
        if words + slot.words > budget:
            break
        low, words = slot.slot + 1, words + slot.words
    running = F.sum("size").over(Window.orderBy("time").rangeBetween(Window.unboundedPreceding, 0))
    edge = sent.where(F.col("slot") == low).groupBy("time").agg(F.sum("size").alias("size"))
    last = edge.withColumn("running", running).where(F.col("running") <= budget - words).agg(F.max("time")).first()[0]
    return last if last is not None else low / SLOTS - 1e-12


def mixed_sizes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What the mix of all documents takes from each: ``taken`` words out of documents of ``size`` words."""
    mix = queue(read(spark, sf_dir, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("times")).alias("taken"))


def mix_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The mix itself: documents in the order of their finish times, repeated as often as they are taken."""
    queued = queue(docs)
    turns = F.array(*[F.when(F.col("times") > n, finish(n)) for n in range(PASSES)])
    places = queued.select("row_key", F.explode(F.array_compact(turns)).alias("time"))
    repeated = queued.groupBy("row_key").count().where("count > 1").select("row_key")
    # Whole rows travel as one column, so that no name among theirs can clash.
    keyed = docs.select(F.xxhash64("doc_id", "source", "text").alias("row_key"), F.struct("*").alias("doc"))
    mixed = once_each(keyed, "row_key", repeated).join(small(places), "row_key")
    return mixed.repartitionByRange("time", "row_key").sortWithinPartitions("time", "row_key").select("doc.*")
