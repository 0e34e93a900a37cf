"""Wide provider feeds: one column per production type, neighbouring area or generation unit.

Every column but the time text and the area holds values, whatever its name and however many there
are, so a new unit or border needs no change here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterlens.functions import local_date, nan_to_null, parse_offset_instant, pct

FEED_KEYS = ("ts_text", "area")


def long_feed(wide: DataFrame) -> DataFrame:
    """``area, series, ts, value`` with one row per value column; rows without a valid time are left out."""
    cells = [
        F.struct(F.lit(c).alias("series"), F.col("`" + c.replace("`", "``") + "`").cast("double").alias("value"))
        for c in wide.columns
        if c not in FEED_KEYS
    ]
    cells = F.array(*cells).cast("array<struct<series:string,value:double>>")
    rows = wide.select("area", parse_offset_instant("ts_text").alias("ts"), F.explode(cells).alias("cell"))
    return rows.where("ts is not null").select("area", "cell.series", "ts", "cell.value")


def rejected_rows(wide: DataFrame, feed: str) -> DataFrame:
    """Rows whose time does not parse, as JSON text so that feeds of any width share one table."""
    bad = wide.where(parse_offset_instant("ts_text").isNull())
    return bad.select(
        F.lit(feed).alias("feed"), F.to_json(F.struct("*")).alias("row"), F.lit("bad_timestamp").alias("reason")
    )


def tagged_series(wide: DataFrame, feed: str, document_type: str | None, process_type: str | None) -> DataFrame:
    """Distinct values of a feed, neither NULL nor NaN, with its tags."""
    long = long_feed(wide).withColumn("value", nan_to_null("value")).where("value is not null").distinct()
    return long.select(
        F.lit(feed).alias("feed"),
        "area",
        "series",
        "ts",
        "value",
        F.lit(document_type).cast("string").alias("document_type"),
        F.lit(process_type).cast("string").alias("process_type"),
    )


def unit_standstills(units: DataFrame) -> DataFrame:
    """Runs of consecutive hours in which a unit reported values and all of them were 0.

    Copies of an hour are combined first. Only hours at a standstill enter the window, which holds one
    unit's hours.
    """
    hours = long_feed(units).groupBy("area", F.col("series").alias("unit"), "ts").agg(F.max(F.abs("value")).alias("mw"))
    w = Window.partitionBy("area", "unit").orderBy("ts")
    follows = F.coalesce(F.unix_seconds("ts") - F.unix_seconds(F.lag("ts").over(w)) == 3600, F.lit(False))
    still = hours.where("mw = 0").withColumn("starts", F.when(follows, 0).otherwise(1))
    return (
        still.withColumn("run", F.sum("starts").over(w))
        .groupBy("area", "unit", "run")
        .agg(F.min("ts").alias("first_hour"), F.max("ts").alias("last_hour"), F.count("ts").alias("n_hours"))
        .drop("run")
    )


def capacity_utilisation(labelled: DataFrame, capacity: DataFrame) -> DataFrame:
    """Mean daily generation per area and label as a share of the capacity that was installed then.

    ``labelled`` holds ``area, psr_type, label, ts, value``. The capacity is the latest one known on the
    day; an area has a handful of capacity rows per label, so the join on both stays narrow.
    """
    by_type = (
        labelled.where("value is not null and label is not null")
        .groupBy("area", local_date("ts").alias("date"), "label", "psr_type")
        .agg(F.avg("value").alias("mw"))
    )
    days = by_type.groupBy("area", "date", "label").agg(F.sum("mw").alias("generation_mw"))
    installed = long_feed(capacity).where("value is not null").select(
        F.col("area").alias("capacity_area"), "series", F.col("ts").alias("since"), "value"
    )
    known = (
        (F.col("area") == F.col("capacity_area"))
        & (F.translate("label", " -", "__") == F.col("series"))
        & (local_date("since") <= F.col("date"))
    )
    latest = days.join(installed, known, "left")
    return (
        latest.groupBy("area", "date", "label", "generation_mw")
        .agg(F.max(F.when(F.col("since").isNotNull(), F.struct("since", "value"))).alias("latest"))
        .select("area", "date", "label", "generation_mw", F.col("latest.value").alias("capacity_mw"))
        .withColumn("utilisation", pct("generation_mw", "capacity_mw"))
    )


def energy_balance(load: DataFrame, generation: DataFrame, flows: DataFrame) -> DataFrame:
    """Per area and hour of ``load``: generation plus imports minus exports against the load.

    ``load`` holds ``area, hour, load_mw``; ``generation`` ``area, psr_type, hour, value``; ``flows`` is the
    wide feed. Each flow counts once as an export and once as an import, taken from the same mean.
    """
    border = (
        long_feed(flows)
        .withColumn("value", nan_to_null("value"))
        .where("value is not null and series != area")
        .distinct()
        .groupBy("area", "series", F.col("ts").alias("hour"))
        .agg(F.avg("value").alias("mw"))
    )
    produced = generation.where("value is not null").groupBy("area", "psr_type", "hour").agg(F.avg("value").alias("mw"))
    parts = (
        produced.select("area", "hour", F.lit("generation_mw").alias("part"), "mw")
        .unionByName(border.select("area", "hour", F.lit("export_mw").alias("part"), "mw"))
        .unionByName(border.select(F.col("series").alias("area"), "hour", F.lit("import_mw").alias("part"), "mw"))
    )
    names = ["generation_mw", "import_mw", "export_mw"]
    sums = parts.groupBy("area", "hour").agg(*[F.sum(F.when(F.col("part") == n, F.col("mw"))).alias(n) for n in names])
    balance = F.col("generation_mw") + F.col("import_mw") - F.col("export_mw") - F.col("load_mw")
    return (
        load.select("area", "hour", "load_mw")
        .join(sums, ["area", "hour"], "left")
        .select("area", "hour", "load_mw", *names, balance.alias("balance_mw"))
    )
