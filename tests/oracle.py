"""Compare a Spark DataFrame with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import math
import os
from datetime import datetime, timezone

import duckdb
import pandas as pd

TABLES = ("quote_responses", "tick_messages", "tick_history", "stats_messages", "zscore_messages", "window_specs")


def duckdb_rows(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "nan")
        return (2, round(v + 1e-9, 6) if abs(v) < 1e12 else float(f"{v:.9e}"))
    if isinstance(v, (pd.Timestamp, datetime)):
        ts = pd.Timestamp(v)
        if ts.tzinfo is None:
            ts = ts.tz_localize("UTC")
        return (3, ts.value // 1000)
    if isinstance(v, (bytes, bytearray)):
        return (4, bytes(v))
    try:
        if pd.isna(v):
            return (0, "")
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item"):
        return _norm(v.item())
    return (5, v)


def rows_of(pdf: pd.DataFrame, columns) -> list[tuple]:
    out = []
    for rec in pdf[list(columns)].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return sorted(out, key=repr)


def spark_rows(df, columns) -> list[tuple]:
    return rows_of(df.select(*columns).toPandas(), columns)


def close(a, b) -> bool:
    if a == b:
        return True
    if a[0] == 2 and b[0] == 2:
        x, y = a[1], b[1]
        return math.isclose(x, y, rel_tol=1e-6, abs_tol=2e-6)
    return False


def diff(expected: list[tuple], actual: list[tuple], limit: int = 5) -> list[str]:
    problems = []
    if len(expected) != len(actual):
        problems.append(f"row count: expected {len(expected)}, got {len(actual)}")
    for e, a in zip(expected, actual):
        if not all(close(x, y) for x, y in zip(e, a)):
            problems.append(f"expected {e} got {a}")
            if len(problems) >= limit:
                break
    return problems
