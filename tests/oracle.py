"""Comparison of a Spark result with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import pandas as pd


def duckdb_result(sql: str, folder: str) -> pd.DataFrame:
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "item") and not isinstance(v, (list, dict, str)):
        try:
            v = v.item()
        except (AttributeError, ValueError):
            pass
    if isinstance(v, pd.Timestamp):
        return v.date()
    if hasattr(v, "tolist") and not isinstance(v, str):
        return [_norm(x) for x in v.tolist()]
    if isinstance(v, (list, tuple)):
        return [_norm(x) for x in v]
    if isinstance(v, dict):
        return {k: _norm(x) for k, x in sorted(v.items())}
    return v


def _close(a, b, tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, dict) and isinstance(b, dict):
        return a.keys() == b.keys() and all(_close(a[k], b[k], tol) for k in a)
    return a == b


def rows_of(df: pd.DataFrame, columns) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in df[list(columns)].itertuples(index=False, name=None)]


def assert_same(spark_df, sql: str, folder: str, key, tol: float = 1e-6) -> int:
    """Assert the Spark DataFrame equals the SQL result as a set of rows keyed by ``key``."""
    got = spark_df.toPandas()
    want = duckdb_result(sql, folder)
    columns = list(spark_df.columns)
    assert sorted(want.columns) == sorted(columns), (list(want.columns), columns)
    g = {tuple(r[columns.index(k)] for k in key): r for r in rows_of(got, columns)}
    w = {tuple(r[columns.index(k)] for k in key): r for r in rows_of(want, columns)}
    assert len(g) == len(got), "duplicate keys in the Spark result"
    assert len(w) == len(want), "duplicate keys in the reference result"
    missing = sorted(set(w) - set(g))[:5]
    extra = sorted(set(g) - set(w))[:5]
    assert not missing and not extra, f"missing {missing} extra {extra}"
    bad = [(k, g[k], w[k]) for k in w if not _close(list(g[k]), list(w[k]), tol)]
    assert not bad, f"{len(bad)} rows differ, e.g. {bad[:3]}"
    return len(g)
