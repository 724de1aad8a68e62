"""Compares a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import numpy as np
import pandas as pd

TABLES = ("bars", "quote_payloads", "history_lines", "watchlist", "feature_sets")


def duckdb_result(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6) + 0.0
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        v = v.tz_convert("UTC") if v.tzinfo else v.tz_localize("UTC")
        return v.value // 1000
    if isinstance(v, dt.datetime):
        return _norm(pd.Timestamp(v))
    if isinstance(v, dt.date):
        return _norm(pd.Timestamp(v))
    if isinstance(v, np.ndarray):
        return tuple(v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(v)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if isinstance(v, np.generic):
        return _norm(v.item())
    return v


def rows_of(df: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in df.itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def diff(spark_df: pd.DataFrame, duck_df: pd.DataFrame, tol: float = 2e-6, limit: int = 5) -> list[str]:
    """Differences between two results with equal columns, as messages."""
    problems = []
    if list(spark_df.columns) != list(duck_df.columns):
        return [f"columns differ: {list(spark_df.columns)} vs {list(duck_df.columns)}"]
    a = sorted(rows_of(spark_df), key=_key)
    b = sorted(rows_of(duck_df), key=_key)
    if len(a) != len(b):
        problems.append(f"row counts differ: {len(a)} vs {len(b)}")
    for ra, rb in zip(a, b):
        for c, x, y in zip(spark_df.columns, ra, rb):
            if x == y:
                continue
            if isinstance(x, float) and isinstance(y, float) and abs(x - y) <= tol * max(1.0, abs(y)):
                continue
            problems.append(f"{c}: {x!r} vs {y!r} in {ra[:3]} / {rb[:3]}")
            break
        if len(problems) >= limit:
            break
    return problems
