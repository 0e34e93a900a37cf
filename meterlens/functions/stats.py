"""Tail probabilities of the F and chi-square distributions.

Spark SQL has no distribution functions, and the test statistics of ``anova_oneway`` and
``kruskal_wallis`` arrive as one aggregated row, so the tail probability is evaluated by a
vectorised pandas UDF on that row. The numerics are the regularised incomplete beta function
(continued fraction) and the regularised incomplete gamma function (series and continued fraction).
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

def _tail_functions():
    """Build the numeric routines as closures, so Spark ships them to Python workers by value."""
    import math

    _EPS = 1e-15
    _TINY = 1e-300
    _MAX_ITER = 500


    def _betacf(a: float, b: float, x: float) -> float:
        qab, qap, qam = a + b, a + 1.0, a - 1.0
        c, d = 1.0, 1.0 - qab * x / qap
        d = 1.0 / (d if abs(d) > _TINY else _TINY)
        h = d
        for m in range(1, _MAX_ITER + 1):
            m2 = 2 * m
            aa = m * (b - m) * x / ((qam + m2) * (a + m2))
            d = 1.0 + aa * d
            d = 1.0 / (d if abs(d) > _TINY else _TINY)
            c = 1.0 + aa / c
            c = c if abs(c) > _TINY else _TINY
            h *= d * c
            aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
            d = 1.0 + aa * d
            d = 1.0 / (d if abs(d) > _TINY else _TINY)
            c = 1.0 + aa / c
            c = c if abs(c) > _TINY else _TINY
            delta = d * c
            h *= delta
            if abs(delta - 1.0) < _EPS:
                break
        return h


    def betainc(a: float, b: float, x: float) -> float:
        """Regularised incomplete beta function I_x(a, b)."""
        if x <= 0.0:
            return 0.0
        if x >= 1.0:
            return 1.0
        ln_front = math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log1p(-x)
        front = math.exp(ln_front)
        if x < (a + 1.0) / (a + b + 2.0):
            return front * _betacf(a, b, x) / a
        return 1.0 - front * _betacf(b, a, 1.0 - x) / b


    def gammaincc(a: float, x: float) -> float:
        """Regularised upper incomplete gamma function Q(a, x)."""
        if x <= 0.0:
            return 1.0
        ln_front = -x + a * math.log(x) - math.lgamma(a)
        if x < a + 1.0:
            term = total = 1.0 / a
            ap = a
            for _ in range(_MAX_ITER):
                ap += 1.0
                term *= x / ap
                total += term
                if abs(term) < abs(total) * _EPS:
                    break
            return 1.0 - total * math.exp(ln_front)
        b = x + 1.0 - a
        c = 1.0 / _TINY
        d = 1.0 / b
        h = d
        for i in range(1, _MAX_ITER + 1):
            an = -i * (i - a)
            b += 2.0
            d = an * d + b
            d = d if abs(d) > _TINY else _TINY
            c = b + an / c
            c = c if abs(c) > _TINY else _TINY
            d = 1.0 / d
            delta = d * c
            h *= delta
            if abs(delta - 1.0) < _EPS:
                break
        return math.exp(ln_front) * h


    def f_sf(f: float, d1: float, d2: float) -> float:
        """Upper tail P(F > f) of the F distribution with (d1, d2) degrees of freedom."""
        if f is None or d1 is None or d2 is None or math.isnan(f) or d1 <= 0 or d2 <= 0:
            return float("nan")
        if f <= 0:
            return 1.0
        return betainc(d2 / 2.0, d1 / 2.0, d2 / (d2 + d1 * f))


    def chi2_sf(x: float, k: float) -> float:
        """Upper tail P(X > x) of the chi-square distribution with k degrees of freedom."""
        if x is None or k is None or math.isnan(x) or k <= 0:
            return float("nan")
        return gammaincc(k / 2.0, x / 2.0)

    return f_sf, chi2_sf, betainc, gammaincc


f_sf, chi2_sf, betainc, gammaincc = _tail_functions()


def f_upper_tail(f: Column, d1: Column, d2: Column) -> Column:
    """Column: upper tail probability of the F distribution (NULL where ``f`` is NULL)."""
    tail = f_sf

    def f_tail(fs: pd.Series, a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([tail(x, y, z) if pd.notna(x) else None for x, y, z in zip(fs, a, b)], dtype="float64")

    return F.pandas_udf(f_tail, DoubleType())(f, d1.cast("double"), d2.cast("double"))


def chi2_upper_tail(x: Column, k: Column) -> Column:
    """Column: upper tail probability of the chi-square distribution (NULL where ``x`` is NULL)."""
    tail = chi2_sf

    def chi2_tail(xs: pd.Series, ks: pd.Series) -> pd.Series:
        return pd.Series([tail(a, b) if pd.notna(a) else None for a, b in zip(xs, ks)], dtype="float64")

    return F.pandas_udf(chi2_tail, DoubleType())(x, k.cast("double"))
