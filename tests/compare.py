"""Helpers to compare a Spark result with independent DuckDB SQL over the same tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import pandas as pd


def duck_connection(base: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with every Parquet table in ``base`` registered as a view under its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(base, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    """Plain Python value: None for any missing marker, UTC-naive ISO text for timestamps.

    Arrays become tuples and structs tuples of their field values, so nested
    cells compare by value whichever engine produced them.
    """
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)) or (hasattr(v, "ndim") and getattr(v, "ndim", 0) == 1):
        return tuple(_norm(x) for x in v)
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        v = v.item()
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v)
    return v


def _records(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    lower = {c.lower(): c for c in df.columns}
    cols = [lower[c.lower()] for c in columns]
    return [tuple(_norm(v) for v in rec) for rec in df[cols].astype(object).itertuples(index=False, name=None)]


def _close(x, y, rel: float, abs_tol: float) -> bool:
    if x is None or y is None:
        return x is None and y is None
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=rel, abs_tol=abs_tol)
    return x == y


def compare(spark_df, con: duckdb.DuckDBPyConnection, sql: str, rel: float = 1e-9, abs_tol: float = 1e-9) -> tuple[int, list]:
    """Return (row count, differences) between a Spark frame and SQL, ignoring row order.

    Rows are matched on their non-float values; float columns then compare with
    a relative tolerance, so summation order never counts as a difference.
    """
    left = spark_df.toPandas()
    right = con.execute(sql).df()
    cols = list(left.columns)
    a, b = _records(left, cols), _records(right, cols)
    if len(a) != len(b):
        return len(a), [("row count", len(a), len(b))]
    floaty = [i for i in range(len(cols))
              if any(isinstance(r[i], float) for r in a) or any(isinstance(r[i], float) for r in b)]
    def split(rows):
        groups: dict[tuple, list] = {}
        for r in rows:
            key = tuple(v for i, v in enumerate(r) if i not in floaty)
            groups.setdefault(key, []).append(tuple(r[i] for i in floaty))
        return groups
    ga, gb = split(a), split(b)
    diff = []
    for key in set(ga) | set(gb):
        xs = sorted(ga.get(key, []), key=lambda t: [(v is None, v or 0) for v in t])
        ys = sorted(gb.get(key, []), key=lambda t: [(v is None, v or 0) for v in t])
        if len(xs) != len(ys) or not all(_close(x, y, rel, abs_tol) for tx, ty in zip(xs, ys) for x, y in zip(tx, ty)):
            diff.append((key, xs[:2], ys[:2]))
            if len(diff) >= 5:
                break
    return len(a), diff
