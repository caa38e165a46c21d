"""Comparing a Spark result with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb
import pandas as pd


def duck(root: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per Parquet table of the folder."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in sorted(glob.glob(f"{root}/*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    if value is pd.NaT:
        return None
    if isinstance(value, decimal.Decimal):
        return round(float(value), 6)
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, (pd.Timestamp, dt.datetime)):
        ts = pd.Timestamp(value)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if hasattr(value, "item"):
        return _norm(value.item())
    return value


def rows_of_spark(df, columns=None) -> list[tuple]:
    columns = columns or df.columns
    return sorted((tuple(_norm(r[c]) for c in columns) for r in df.select(*columns).collect()), key=repr)


def rows_of_sql(con, sql: str, columns) -> list[tuple]:
    result = con.execute(f"SELECT {', '.join(columns)} FROM ({sql})")
    return sorted((tuple(_norm(v) for v in row) for row in result.fetchall()), key=repr)


def assert_matches_sql(df, root: str, sql: str, drop=()):
    columns = [c for c in df.columns if c not in drop]
    got = rows_of_spark(df, columns)
    want = rows_of_sql(duck(root), sql, columns)
    assert len(got) == len(want), f"{len(got)} rows, reference has {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"\n got {g}\nwant {w}"
