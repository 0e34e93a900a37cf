"""Helpers to compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt

import duckdb
import numpy as np
import pandas as pd

TABLES = ["meter_readings", "day_ahead_prices", "grid_load", "generation", "weather_daily", "market_documents"]


def duck(sql: str, root: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con.execute(sql).df()


def _norm_col(s: pd.Series) -> pd.Series:
    if isinstance(s.dtype, pd.DatetimeTZDtype):
        return s.dt.tz_convert("UTC").dt.tz_localize(None).astype("datetime64[us]")
    if pd.api.types.is_datetime64_any_dtype(s):
        return s.astype("datetime64[us]")
    if s.dtype == object:
        non_null = s.dropna()
        if len(non_null) and isinstance(non_null.iloc[0], (dt.date, dt.datetime)):
            conv = pd.to_datetime(s)
            if isinstance(conv.dtype, pd.DatetimeTZDtype):
                conv = conv.dt.tz_convert("UTC").dt.tz_localize(None)
            return conv.astype("datetime64[us]")
    if pd.api.types.is_bool_dtype(s) or (s.dtype == object and s.dropna().map(type).eq(bool).all() and len(s.dropna())):
        return s.astype("object")
    return s


def normalize(df: pd.DataFrame) -> pd.DataFrame:
    out = pd.DataFrame({c: _norm_col(df[c]) for c in df.columns})
    for c in out.columns:
        if pd.api.types.is_integer_dtype(out[c]) or pd.api.types.is_float_dtype(out[c]):
            out[c] = out[c].astype("float64")
    return out


def assert_same(spark_df, expected: pd.DataFrame, key: list[str] | None = None, atol: float = 1e-6, rtol: float = 1e-9):
    got = normalize(spark_df.toPandas())
    exp = normalize(expected)
    assert list(got.columns) == list(exp.columns), (list(got.columns), list(exp.columns))
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    order = key or list(got.columns)
    got = got.sort_values(order, kind="mergesort", na_position="first").reset_index(drop=True)
    exp = exp.sort_values(order, kind="mergesort", na_position="first").reset_index(drop=True)
    for c in got.columns:
        a, b = got[c], exp[c]
        if pd.api.types.is_float_dtype(a) and pd.api.types.is_float_dtype(b):
            an, bn = a.isna().to_numpy(), b.isna().to_numpy()
            bad = an != bn
            both = ~an & ~bn
            close = np.isclose(a.to_numpy()[both], b.to_numpy()[both], atol=atol, rtol=rtol)
            n_bad = int(bad.sum()) + int((~close).sum())
            assert n_bad == 0, f"column {c}: {n_bad} mismatches\n{pd.concat([got[order], a, b], axis=1)[bad | np.isin(np.arange(len(a)), np.flatnonzero(both)[~close])].head(10)}"
        else:
            eq = (a == b) | (a.isna() & b.isna())
            assert bool(eq.all()), f"column {c}: {int((~eq).sum())} mismatches\n{pd.concat([got[order], a, b], axis=1)[~eq].head(10)}"
