"""How document filters interact: what each would remove at each place of every possible order.

Each document becomes a mask with a bit for every filter that it fails, and equal masks are counted.
What a filter does at a step follows from the mask alone, so every counted mask folds over all orders
of the filters, and its results, one for each step of each order, are added up element by element.
The work after the counting doesn't depend on the number of documents.
"""

from __future__ import annotations

from functools import reduce
from itertools import permutations
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterlens.llm.shared import materialise, read

WORD = r"[^\x20\x09-\x0D]+"
#: The filters, each named by a letter; the first is bit 1 of a mask, the next bit 2 and so on.
FILTERS = "ABCDE"
#: The bit of the filter that removes repeated texts.
REPEATED = 1 << FILTERS.index("E")
#: What is counted at every step.
COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"]


def form_mask() -> Column:
    """The bits of the filters that look at ``text`` alone.

    A: under 200 words; B: under half of its words are distinct; C: over 2% of its characters are
    capitals from A to Z; D: it holds one of ``#$%&*|``.
    """

    def bit(letter: str, failed: Column) -> Column:
        return F.when(failed, 1 << FILTERS.index(letter)).otherwise(0)

    # The words are the variable of a function, so that they are looked up once.
    by_words = F.transform(
        F.array(F.regexp_extract_all("text", F.lit(WORD), F.lit(0))),
        lambda words: bit("A", F.size(words) < 200)
        + bit("B", 100 * F.size(F.array_distinct(words)) < 50 * F.size(words)),
    )
    capitals = F.length(F.regexp_replace("text", "[^A-Z]+", ""))
    symbols = reduce(or_, (F.col("text").contains(symbol) for symbol in "#$%&*|"))
    return by_words[0] + bit("C", 100 * capitals > 2 * F.length("text")) + bit("D", symbols)


def masks(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Number of documents (``n``) by ``part`` (their source), ``mask``, ``good`` and ``toxic``.

    Bit E is set where a smaller ``doc_id`` has the same text anywhere in the table. Null texts count as
    empty and a null source as an empty one. Repeated rows count each time; a document without id fails E
    never and has no label; one whose labels disagree is good if any says so, and toxic likewise.
    """
    docs = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    )
    rows = docs.select("doc_id", "part", F.unhex(F.sha2("text", 256)).alias("digest"), form_mask().alias("mask"))
    rows = materialise(rows.groupBy("doc_id", "digest", "part", "mask").agg(F.count(F.lit(1)).alias("n")), "masks")
    first = rows.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    known = labels.where("doc_id is not null").groupBy(F.col("doc_id").cast("long").alias("doc_id"))
    known = known.agg(*(F.max(F.col(label) == 1).alias(name) for label, name in (("quality", "good"), ("toxic", "bad"))))
    marked = rows.join(first, ["digest", "doc_id"], "left").join(known, "doc_id", "left")
    repeated = F.col("doc_id").isNotNull() & F.col("first").isNull()
    return marked.groupBy(
        "part",
        (F.col("mask") + F.when(repeated, REPEATED).otherwise(0)).alias("mask"),
        F.coalesce("good", F.lit(False)).alias("good"),
        F.coalesce("bad", F.lit(False)).alias("toxic"),
    ).agg(F.sum("n").alias("n"))


def effects(orders: Column) -> Column:
    """What the documents of a mask add to every count, for each step of each order in turn."""

    def step(done: Column, bit: Column) -> Column:
        fails = F.col("mask").bitwiseAND(bit) != 0
        removed = fails & ~done["gone"]
        counted = {
            "kept": ~fails & ~done["gone"],
            "removed": removed,
            "redundant": fails & done["gone"],
            "unique_fails": F.col("mask") == bit,
            "good_lost": removed & F.col("good"),
            "toxic_lost": removed & F.col("toxic"),
        }
        here = F.struct(*(F.when(counted[name], F.col("n")).otherwise(F.lit(0).cast("long")).alias(name) for name in COUNTS))
        return F.struct((done["gone"] | fails).alias("gone"), F.concat(done["steps"], F.array(here)).alias("steps"))

    entry = ", ".join(f"{name}: bigint" for name in COUNTS)
    start = F.struct(F.lit(False).alias("gone"), F.array().cast(f"array<struct<{entry}>>").alias("steps"))
    return F.flatten(F.transform(orders, lambda order: F.aggregate(order, start, step, lambda done: done["steps"])))


def audit(counted: DataFrame, filters: str = FILTERS) -> DataFrame:
    """One row for each ``part``, ``filter_order`` and ``step`` (from 1), from the counts that ``masks`` returns.

    ``kept`` documents pass this and all earlier filters; ``removed`` ones go here, ``good_lost`` and
    ``toxic_lost`` being the good and the toxic among them; ``redundant`` ones fail this filter too but
    went earlier; ``unique_fails`` fail no other filter. ``shapley`` is what this step's filter removes,
    summed over all orders.
    """
    names = F.split(F.lit(" ".join("".join(order) for order in permutations(filters))), " ")
    bits = F.create_map(*(F.lit(x) for i, letter in enumerate(filters) for x in (letter, 1 << i)))
    orders = F.transform(names, lambda name: F.transform(F.split(name, ""), lambda letter: bits[letter]))
    # A part has few masks, so few arrays meet here, however many documents it has.
    added = F.aggregate(
        F.slice("all", 2, F.size("all")),
        F.col("all")[0],
        lambda total, more: F.zip_with(
            total, more, lambda a, b: F.struct(*((a[name] + b[name]).alias(name) for name in COUNTS))
        ),
    )
    totals = counted.select("part", effects(orders).alias("effects")).groupBy("part")
    totals = totals.agg(F.collect_list("effects").alias("all")).select("part", added.alias("steps"))
    rows = totals.select("part", F.posexplode("steps").alias("at", "counts"))
    rows = rows.select(
        "part",
        names[F.floor(F.col("at") / len(filters)).cast("int")].alias("filter_order"),
        (F.col("at") % len(filters) + 1).cast("int").alias("step"),
        "counts.*",
    )
    same_filter = Window.partitionBy("part", F.expr("substring(filter_order, step, 1)"))
    return rows.withColumn("shapley", F.sum("removed").over(same_filter))


def filter_interactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All filters in all orders over all documents, by source."""
    return audit(masks(read(spark, sf_dir, "documents"), read(spark, sf_dir, "labels")))
