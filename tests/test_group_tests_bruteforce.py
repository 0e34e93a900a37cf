"""ANOVA and Kruskal-Wallis over the whole cleaned test tables against a direct computation."""

import math
import os
from collections import defaultdict

import pytest

from meterlens.functions.stats import chi2_sf, f_sf
from meterlens.plans import readings


def _groups(df):
    g = defaultdict(list)
    for r in df.select("plant", "output").collect():
        g[r.plant].append(r.output)
    return g


def brute_anova(groups):
    k = len(groups)
    n = sum(len(v) for v in groups.values())
    grand = sum(sum(v) for v in groups.values()) / n
    between = sum(len(v) * (sum(v) / len(v) - grand) ** 2 for v in groups.values())
    within = sum(sum((x - sum(v) / len(v)) ** 2 for x in v) for v in groups.values())
    f = (between / (k - 1)) / (within / (n - k))
    return f, k - 1, n - k, f_sf(f, k - 1, n - k)


def brute_kruskal(groups):
    values = sorted((x, g) for g, v in groups.items() for x in v)
    n = len(values)
    ranks, ties, i = defaultdict(float), 0.0, 0
    while i < n:
        j = i
        while j < n and values[j][0] == values[i][0]:
            j += 1
        t = j - i
        mid = (i + 1 + j) / 2.0
        for x, g in values[i:j]:
            ranks[g] += mid
        ties += t**3 - t
        i = j
    h = 12.0 / (n * (n + 1)) * sum(ranks[g] ** 2 / len(v) for g, v in groups.items()) - 3 * (n + 1)
    h /= 1 - ties / (n**3 - n)
    return h, len(groups) - 1, chi2_sf(h, len(groups) - 1)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_group_tests_match_direct_computation(spark, data_dir, dataset):
    from meterlens.operators.readings import drop_and_rediff
    from meterlens.plans.common import current

    root = os.path.join(data_dir, dataset)
    clean = drop_and_rediff(current(spark, root), readings.ANALYSIS_BEFORE).cache()
    a = readings.anova_base_load(spark, root).first()
    f, d1, d2, p = brute_anova(_groups(clean.where("output < 50")))
    assert (a.df_between, a.df_within) == (d1, d2)
    assert a.f_stat == pytest.approx(f, rel=1e-9)
    assert a.p_value == pytest.approx(p, rel=1e-6, abs=1e-300)
    k = readings.kruskal_peak_load(spark, root).first()
    h, df, pk = brute_kruskal(_groups(clean.where("output > 50")))
    assert k.df == df
    assert k.h_stat == pytest.approx(h, rel=1e-9)
    assert k.p_value == pytest.approx(pk, rel=1e-6, abs=1e-300)
    assert not math.isnan(k.h_stat)
    clean.unpersist()
