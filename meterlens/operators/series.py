"""Ordered-series helpers: previous value and running maximum per key.

A meter series is keyed by plant and ordered by hour. After de-duplication (which Spark combines
map-side, so repeated deliveries never pile up in one task) a plant holds one row per hour of its
history, so a window partition per plant is bounded by the time span, not by the data volume,
and a plain ``Window.partitionBy(key)`` is the cheapest plan.

Where one key can hold an unbounded share of the rows (a hot bidding area's quarter-hour
series, for example) ``blocks=True`` splits every series into day blocks: the window runs per
(key, day), and the first row of a block takes its predecessor from a small per-block summary
carried forward over the key's earlier blocks. The summary has one row per key and day, so the
only per-key window runs over data far smaller than the series.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK = "_blk"


def _block(order: str) -> Column:
    return F.to_date(F.col(order))


def with_previous(
    df: DataFrame,
    cols: list[str],
    key: str = "plant",
    order: str = "ts",
    prefix: str = "prev_",
    blocks: bool = False,
) -> DataFrame:
    """Add ``prev_<c>``: the value of ``c`` in the previous row of the same key, ordered by ``order``.

    The first row of a key gets NULL. ``order`` must be unique within a key (one row per plant and
    hour, as after de-duplication) and, with ``blocks=True``, castable to a date.
    """
    if not blocks:
        w = Window.partitionBy(key).orderBy(order)
        return df.withColumns({f"{prefix}{c}": F.lag(c).over(w) for c in cols})
    w_in = Window.partitionBy(key, BLOCK).orderBy(order)
    d = df.withColumn(BLOCK, _block(order))
    d = d.withColumns(
        {**{f"_in_{c}": F.lag(c).over(w_in) for c in cols}, "_first": F.row_number().over(w_in) == 1}
    )
    # Last row of every block: the struct orders by the series order first, so max picks it,
    # NULL values included.
    tails = d.groupBy(key, BLOCK).agg(F.max(F.struct(F.col(order), *[F.col(c) for c in cols])).alias("_t"))
    w_blk = Window.partitionBy(key).orderBy(BLOCK)
    carry = tails.select(
        key, BLOCK, *[F.lag(F.col(f"_t.{c}")).over(w_blk).alias(f"_c_{c}") for c in cols]
    )
    out = d.join(carry, [key, BLOCK], "left")
    out = out.withColumns(
        {f"{prefix}{c}": F.when(F.col("_first"), F.col(f"_c_{c}")).otherwise(F.col(f"_in_{c}")) for c in cols}
    )
    return out.drop(BLOCK, "_first", *[f"_in_{c}" for c in cols], *[f"_c_{c}" for c in cols])


def with_running_max(
    df: DataFrame, col: str, key: str = "plant", order: str = "ts", name: str = "prior_max", blocks: bool = False
) -> DataFrame:
    """Add ``name``: the largest non-NULL ``col`` over all earlier rows of the key (NULL if none).

    With ``blocks=True`` a running window gives the prefix within a day block, and the maximum of
    all earlier blocks comes from the per-block summary with a cumulative window, then a join.
    """
    if not blocks:
        w = Window.partitionBy(key).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        return df.withColumn(name, F.max(col).over(w))
    w_in = Window.partitionBy(key, BLOCK).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    d = df.withColumn(BLOCK, _block(order)).withColumn("_in_max", F.max(col).over(w_in))
    tails = d.groupBy(key, BLOCK).agg(F.max(col).alias("_bmax"))
    w_blk = Window.partitionBy(key).orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    carry = tails.select(key, BLOCK, F.max("_bmax").over(w_blk).alias("_c_max"))
    out = d.join(carry, [key, BLOCK], "left")
    out = out.withColumn(name, F.greatest(F.col("_in_max"), F.col("_c_max")))
    return out.drop(BLOCK, "_in_max", "_c_max")
