"""Operators over the long market table (``kind, area, psr_type, generation_type, ts, value``).

Times are instants; calendar fields are taken on the local clock of the bidding areas.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlens.functions import MARKET_TZ, hour_start, local_date, local_hour, pct
from meterlens.operators.series import with_previous

# Production-type codes and their labels. Labels are not unique (two codes each for Nuclear and
# Wind Offshore), so the code is the key.
PSR_LABELS = {
    "B01": "Biomass",
    "B04": "Fossil Gas",
    "B05": "Fossil Hard coal",
    "B06": "Fossil Oil",
    "B07": "Fossil Peat",
    "B08": "Geothermal",
    "B09": "Hydro Pumped Storage",
    "B10": "Hydro Run-of-river and poundage",
    "B11": "Hydro Water Reservoir",
    "B12": "Marine",
    "B13": "Nuclear",
    "B14": "Nuclear",
    "B15": "Other renewable",
    "B16": "Solar",
    "B17": "Waste",
    "B18": "Wind Offshore",
    "B19": "Wind Onshore",
    "B20": "Wind Offshore",
}

# Weather-dependent production types subtracted for the residual load: solar and wind.
VARIABLE_PSR = ("B16", "B18", "B19", "B20")

# Document and process type codes of actual generation per type.
GENERATION_DOCUMENT_TYPE = "A75"
REALISED_PROCESS_TYPE = "A16"


def of_kind(series: DataFrame, kind: str, non_null: bool = True) -> DataFrame:
    s = series.where(F.col("kind") == kind)
    return s.where(F.col("value").isNotNull()) if non_null else s


def per_instant(series: DataFrame, kind: str) -> DataFrame:
    """Non-NULL values of one kind, averaged per area and instant when several distinct values exist."""
    return of_kind(series, kind).groupBy("area", "ts").agg(F.avg("value").alias("value"))


def price_by_hour(series: DataFrame, tz: str = MARKET_TZ) -> DataFrame:
    """Mean price per area and local hour of day."""
    p = of_kind(series, "price")
    return p.groupBy("area", local_hour("ts", tz).cast("int").alias("hour_of_day")).agg(
        F.avg("value").alias("avg_price"), F.count(F.lit(1)).alias("n")
    )


def price_by_day(series: DataFrame, tz: str = MARKET_TZ) -> DataFrame:
    """Mean, minimum and maximum price per area and local date."""
    p = of_kind(series, "price")
    return p.groupBy("area", local_date("ts", tz).alias("date")).agg(
        F.avg("value").alias("avg_price"),
        F.min("value").alias("min_price"),
        F.max("value").alias("max_price"),
        F.count(F.lit(1)).alias("n"),
    )


def series_summary(series: DataFrame) -> DataFrame:
    """Per (kind, area, psr_type): rows, NULL values, value range and mean, first and last instant."""
    return series.groupBy("kind", "area", "psr_type").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("value").isNull()).alias("n_null"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.avg("value").alias("mean_value"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def psr_label(code: str | Column, lookup: dict[str, str] | None = None) -> Column:
    """Label of a production-type code from ``lookup`` (default ``PSR_LABELS``); NULL when unknown."""
    table = lookup or PSR_LABELS
    m = F.create_map(*[F.lit(x) for kv in table.items() for x in kv])
    c = F.col(code) if isinstance(code, str) else code
    return F.try_element_at(m, c)


def label_generation_types(series: DataFrame, lookup: dict[str, str] | None = None) -> DataFrame:
    """Generation rows labelled from their code (landed labels ignored) with a file-name slug."""
    g = of_kind(series, "generation", non_null=False)
    label = psr_label("psr_type", lookup)
    return g.select(
        "area", "ts", "psr_type", label.alias("label"), F.lower(F.replace(label, F.lit(" "), F.lit("_"))).alias("slug"), "value"
    )


def load_gaps(series: DataFrame, slot_minutes: int = 15) -> DataFrame:
    """Runs of absent quarter-hour instants per area between its first and last load instant."""
    slots = of_kind(series, "load", non_null=False).select("area", "ts").distinct()
    d = with_previous(slots.withColumn("_t", F.col("ts")), ["_t"], key="area", order="ts", blocks=True)
    step = slot_minutes * 60
    n = ((F.unix_seconds("ts") - F.unix_seconds("prev__t")) / step).cast("bigint")
    g = d.where(F.col("prev__t").isNotNull()).withColumn("_n", n).where(F.col("_n") > 1)
    return g.select(
        "area",
        F.timestamp_seconds(F.unix_seconds("prev__t") + step).alias("gap_start"),
        F.timestamp_seconds(F.unix_seconds("ts") - step).alias("gap_end"),
        (F.col("_n") - 1).alias("missing_slots"),
    )


def load_hourly(series: DataFrame) -> DataFrame:
    """Hourly mean load per area from quarter-hour values (hour = instant truncated to the hour)."""
    return of_kind(series, "load").groupBy("area", hour_start("ts").alias("hour")).agg(
        F.avg("value").alias("load_mw"), F.count(F.lit(1)).alias("n_slots")
    )


def generation_mix_daily(series: DataFrame, tz: str = MARKET_TZ, slot_hours: float = 0.25) -> DataFrame:
    """Energy per area, local day and production type, with its share of the area-day total."""
    g = of_kind(series, "generation")
    per_type = g.groupBy("area", local_date("ts", tz).alias("date"), "psr_type").agg(
        F.sum(F.col("value") * slot_hours).alias("energy_mwh"), F.count(F.lit(1)).alias("n_slots")
    )
    day_total = F.sum("energy_mwh").over(Window.partitionBy("area", "date"))
    return per_type.select(
        "area", "date", "psr_type", "energy_mwh", pct(F.col("energy_mwh"), day_total).alias("share"), "n_slots"
    )


def residual_load(series: DataFrame, variable: tuple[str, ...] = VARIABLE_PSR) -> DataFrame:
    """Grid load minus wind and solar generation per area and instant."""
    load = per_instant(series, "load").withColumnRenamed("value", "load_mw")
    var = (
        of_kind(series, "generation")
        .where(F.col("psr_type").isin(*variable))
        .groupBy("area", "ts")
        .agg(F.sum("value").alias("_var"))
    )
    return load.join(var, ["area", "ts"], "left").select(
        "area",
        "ts",
        "load_mw",
        F.coalesce("_var", F.lit(0.0)).alias("variable_mw"),
        (F.col("load_mw") - F.coalesce("_var", F.lit(0.0))).alias("residual_mw"),
    )


def negative_price_runs(series: DataFrame) -> DataFrame:
    """Runs of consecutive hourly negative prices per area (a missing hour or a price >= 0 ends one).

    Only negative instants enter the window; a run starts wherever the previous negative instant
    of the area is not exactly one hour earlier, and a running count of starts numbers the runs.
    """
    neg = per_instant(series, "price").where(F.col("value") < 0)
    w = Window.partitionBy("area").orderBy("ts")
    prev = F.lag("ts").over(w)
    starts = neg.withColumn(
        "_start", F.when(prev.isNull() | (F.unix_seconds("ts") - F.unix_seconds(prev) != 3600), 1).otherwise(0)
    )
    runs = starts.withColumn("_run", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return runs.groupBy("area", "_run").agg(
        F.min("ts").alias("run_start"),
        F.max("ts").alias("run_end"),
        F.count(F.lit(1)).alias("n_hours"),
        F.min("value").alias("min_price"),
        F.avg("value").alias("avg_price"),
    ).drop("_run")


def cross_area_price_spread(series: DataFrame) -> DataFrame:
    """Per instant: priced areas, cheapest and dearest price and area (ties to the smaller code)."""
    p = per_instant(series, "price")
    g = p.groupBy("ts").agg(
        F.count(F.lit(1)).alias("n_areas"),
        F.min(F.struct(F.col("value"), F.col("area"))).alias("_lo"),
        F.min(F.struct((-F.col("value")).alias("v"), F.col("area"))).alias("_hi"),
    )
    return g.select(
        "ts",
        "n_areas",
        F.col("_lo.value").alias("min_price"),
        (-F.col("_hi.v")).alias("max_price"),
        (-F.col("_hi.v") - F.col("_lo.value")).alias("spread"),
        F.col("_lo.area").alias("min_area"),
        F.col("_hi.area").alias("max_area"),
    )


def pearson(x: str, y: str) -> Column:
    """Pearson correlation, NULL with fewer than two pairs or a constant side."""
    ok = (F.count(F.lit(1)) >= 2) & (F.var_pop(x) > 0) & (F.var_pop(y) > 0)
    return F.when(ok, F.corr(x, y))


def price_load_correlation(series: DataFrame) -> DataFrame:
    """Per area correlation of hourly price and hourly mean load over instants present in both."""
    price = per_instant(series, "price").withColumnRenamed("value", "price")
    load = load_hourly(series).select("area", F.col("hour").alias("ts"), "load_mw")
    pairs = price.join(load, ["area", "ts"], "inner")
    return pairs.groupBy("area").agg(
        F.count(F.lit(1)).alias("n"),
        pearson("price", "load_mw").alias("r"),
        F.avg("price").alias("mean_price"),
        F.avg("load_mw").alias("mean_load"),
    )


def tag_feed(
    df: DataFrame,
    area: str | None = None,
    names: dict[str, str] | None = None,
    document_type: str | None = None,
    process_type: str | None = None,
) -> DataFrame:
    """Name the time and value columns of a narrow feed, or pass a wide one through, adding tags.

    ``names`` renames provider columns (for example ``{'0': 'ts', '1': 'value'}``); a missing
    column is an error rather than a silently skipped series. ``area``, ``document_type`` and
    ``process_type`` are added as constant columns when given.
    """
    out = df
    if names:
        missing = [c for c in names if c not in df.columns]
        if missing:
            raise ValueError(f"feed lacks columns {missing}")
        out = out.withColumnsRenamed(names)
    tags = {}
    if area is not None:
        tags["area"] = F.lit(area)
    if document_type is not None:
        tags["document_type"] = F.lit(document_type)
    if process_type is not None:
        tags["process_type"] = F.lit(process_type)
    return out.withColumns(tags) if tags else out


def wide_generation(series: DataFrame, codes: list[str] | None = None) -> DataFrame:
    """All-type generation in the provider's wide shape: one row per area and instant, one column per code.

    There is a column for each known production-type code and for each other code that occurs, so no
    type is lost; ``codes`` names them instead where they are known beforehand.
    """
    g = of_kind(series, "generation", non_null=False)
    wanted = codes
    if not wanted:
        found = g.where("psr_type is not null").select("psr_type").distinct().collect()
        wanted = [*PSR_LABELS, *sorted({row.psr_type for row in found} - set(PSR_LABELS))]
    return g.groupBy("area", "ts").pivot("psr_type", wanted).agg(F.first("value"))
