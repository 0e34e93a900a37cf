"""Distributions of cleaned hourly output: histograms, band summaries, quantiles and group tests.

The tests compare plants. Both are computed from aggregates: ANOVA needs per-plant count, mean and
variance; Kruskal-Wallis needs ranks, which come from counts per distinct value and a running
count over value buckets, so no single task ever sorts all values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterlens.functions.stats import chi2_upper_tail, f_upper_tail


def output_histogram(clean: DataFrame, lo: float, hi: float, bins: int = 49, value: str = "output") -> DataFrame:
    """Per plant counts of ``value`` in ``bins`` equal bins over [lo, hi]; empty bins give n = 0.

    Bins are left-closed, the last one also holds ``hi``; NULL and out-of-range values are ignored.
    The plant-by-bin grid is generated per plant with ``explode(sequence(...))``.
    """
    width = (hi - lo) / bins
    x = F.col(value)
    b = F.least(F.floor((x - F.lit(lo)) * F.lit(float(bins)) / F.lit(hi - lo)), F.lit(bins - 1)).cast("int")
    counts = (
        clean.where(x.isNotNull() & (x >= lo) & (x <= hi))
        .groupBy("plant", b.alias("bin"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    grid = clean.select("plant").distinct().select("plant", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    return grid.join(counts, ["plant", "bin"], "left").select(
        "plant",
        "bin",
        (F.lit(lo) + (F.col("bin") + 0.5) * F.lit(width)).alias("midpoint"),
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
    )


def band_summary(clean: DataFrame, threshold: float = 50.0) -> DataFrame:
    """Per plant mean of base outputs (<= threshold, negatives included) and maximum output."""
    return clean.groupBy("plant").agg(
        F.avg(F.when(F.col("output") <= threshold, F.col("output"))).alias("base_mean"),
        F.max("output").alias("max_output"),
    )


def anova_oneway(df: DataFrame, group: str = "plant", value: str = "output") -> DataFrame:
    """One-way ANOVA of ``value`` across ``group``: F statistic, degrees of freedom and p-value.

    ``F = (sum n_i (m_i - m)^2 / (k - 1)) / (sum n_i v_i / (N - k))`` with population variances
    ``v_i``; NULL statistics for fewer than two groups, no within degrees of freedom or zero
    within-group variance.
    """
    x = F.col(value).cast("double")
    groups = df.where(x.isNotNull()).groupBy(group).agg(
        F.count(F.lit(1)).alias("n"), F.avg(x).alias("m"), F.var_pop(x).alias("v")
    )
    grand = groups.agg(F.sum(F.col("n") * F.col("m")) / F.sum("n")).scalar()
    tot = groups.agg(
        F.count(F.lit(1)).alias("k"),
        F.sum("n").alias("N"),
        F.sum(F.col("n") * (F.col("m") - grand) * (F.col("m") - grand)).alias("between"),
        F.sum(F.col("n") * F.col("v")).alias("within"),
    )
    dfb = F.greatest(F.col("k") - 1, F.lit(0)).cast("bigint")
    dfw = F.greatest(F.coalesce(F.col("N"), F.lit(0)) - F.col("k"), F.lit(0)).cast("bigint")
    valid = (F.col("k") >= 2) & (dfw >= 1) & (F.col("within") > 0)
    stat = tot.select(
        F.when(valid, (F.col("between") / dfb) / (F.col("within") / dfw)).alias("f_stat"),
        dfb.alias("df_between"),
        dfw.alias("df_within"),
    )
    return stat.select(
        "f_stat",
        "df_between",
        "df_within",
        f_upper_tail(F.col("f_stat"), F.col("df_between"), F.col("df_within")).alias("p_value"),
    )


def kruskal_wallis(df: DataFrame, group: str = "plant", value: str = "output") -> DataFrame:
    """Tie-corrected Kruskal-Wallis H across ``group`` with its chi-square p-value.

    Ranks: values are counted per distinct value and group; distinct values are put in buckets of
    whole units, a running count inside each bucket plus the counts of all lower buckets gives the
    rows before a value, and the mid-rank is ``before + (t + 1) / 2`` for a tie of size ``t``.
    """
    x = F.col(value).cast("double")
    vg = df.where(x.isNotNull()).groupBy(x.alias("v"), F.col(group).alias("g")).agg(F.count(F.lit(1)).alias("c"))
    vals = vg.groupBy("v").agg(F.sum("c").alias("t")).withColumn("bkt", F.floor("v"))
    buckets = vals.groupBy("bkt").agg(F.sum("t").alias("bt"))
    offsets = buckets.select(
        "bkt", F.coalesce(F.sum("bt").over(Window.orderBy("bkt").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("off")
    )
    w_in = Window.partitionBy("bkt").orderBy("v").rowsBetween(Window.unboundedPreceding, -1)
    ranked = (
        vals.withColumn("before_in", F.coalesce(F.sum("t").over(w_in), F.lit(0)))
        .join(offsets, "bkt")
        .select("v", "t", (F.col("off") + F.col("before_in") + (F.col("t") + 1) / 2.0).alias("rank"))
    )
    per_group = vg.join(ranked.select("v", "rank"), "v").groupBy("g").agg(
        F.sum("c").alias("n"), F.sum(F.col("c") * F.col("rank")).alias("R")
    )
    ties = ranked.agg(F.sum(F.pow(F.col("t").cast("double"), 3) - F.col("t"))).scalar()
    tot = per_group.agg(
        F.count(F.lit(1)).alias("k"),
        F.sum("n").cast("double").alias("N"),
        F.sum(F.col("R") * F.col("R") / F.col("n")).alias("sr"),
    )
    n = F.col("N")
    corr = F.lit(1.0) - ties / (n * n * n - n)
    h = (F.lit(12.0) / (n * (n + 1)) * F.col("sr") - 3 * (n + 1)) / corr
    valid = (F.col("k") >= 2) & (corr > 0)
    out = tot.select(
        F.when(valid, h).alias("h_stat"), F.greatest(F.col("k") - 1, F.lit(0)).cast("bigint").alias("df")
    )
    return out.select("h_stat", "df", chi2_upper_tail(F.col("h_stat"), F.col("df")).alias("p_value"))


def quantiles_approx(staged: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per plant approximate median and 95th percentile of non-NULL output, exact n and max.

    ``percentile_approx`` keeps a bounded sketch per group (rank error about ``n / accuracy``), so
    a plant with any number of rows costs the same memory.
    """
    s = staged.where(F.col("output").isNotNull())
    q = F.percentile_approx("output", [0.5, 0.95], accuracy)
    return s.groupBy("plant").agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q"), F.max("output").alias("max_output")
    ).select("plant", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"), "max_output")


def quantiles_exact(staged: DataFrame) -> DataFrame:
    """Per plant exact quartiles of non-NULL output, interpolated at position ``1 + q(n - 1)``.

    Exact percentiles keep a plant's values in memory; a plant holds one value per hour of its
    history, so the group size is bounded by the time span, not by the data volume.
    """
    s = staged.where(F.col("output").isNotNull())
    q = F.percentile("output", [0.25, 0.5, 0.75])
    return s.groupBy("plant").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "plant", "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3")
    )
