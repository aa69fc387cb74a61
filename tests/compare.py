"""Compare a Spark result with the reference SQL run by DuckDB on the same tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd


def duck_tables(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    # A zone other than UTC: the reference SQL must not depend on the session zone.
    con.execute("SET TimeZone = 'America/New_York'")
    for f in sorted(os.listdir(root)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(root, f)}')")
    return con


def _norm_value(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return v.item()
        except (ValueError, AttributeError):
            return v
    return v


def _rows(df: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in df.itertuples(index=False, name=None):
        out.append(tuple(_norm_value(v) for v in rec))
    return out


def _key(row):
    return tuple((0, "") if v is None else (1, repr(v) if isinstance(v, float) else str(v)) for v in row)


def _same(a, b, rel=1e-6, abs_=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        if type(a) is datetime.date or type(b) is datetime.date:
            return str(a)[:10] == str(b)[:10] and (str(a) + " 00:00:00")[11:19] == (str(b) + " 00:00:00")[11:19]
        return str(a)[:19] == str(b)[:19]
    return a == b


def _round_floats(row):
    return tuple(round(v, 4) if isinstance(v, float) else v for v in row)


def compare(spark_df, con: duckdb.DuckDBPyConnection, sql: str) -> None:
    """Assert that the Spark DataFrame and the SQL result hold the same rows
    (same column names, any order, doubles equal to a relative 1e-6)."""
    got = spark_df.toPandas()
    want = con.execute(sql).df()
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    g = sorted(_rows(got), key=lambda r: _key(_round_floats(r)))
    w = sorted(_rows(want), key=lambda r: _key(_round_floats(r)))
    assert len(g) == len(w), f"{len(g)} rows against {len(w)}"
    for a, b in zip(g, w):
        assert all(_same(x, y) for x, y in zip(a, b)), f"{a} != {b}"
