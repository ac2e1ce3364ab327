"""Runs reference SQL in DuckDB over the landed tables and compares it with a Spark result."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb


def duck_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Column names and rows of ``sql`` over the Parquet tables of ``data_dir`` as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in os.listdir(data_dir):
        if name.endswith(".parquet"):
            path = os.path.join(data_dir, name)
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, places: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places) + 0.0
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, decimal.Decimal):
        return round(float(v), places) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, places)) for k, x in v.items()))
    return v


def compare(spark_df, data_dir: str, sql: str, places: int = 6) -> tuple[int, int, list]:
    """(rows only in Spark, rows only in DuckDB, a few differing rows)."""
    cols = spark_df.columns
    got = Counter(tuple(_norm(r[c], places) for c in cols) for r in spark_df.collect())
    want_cols, want_rows = duck_rows(data_dir, sql)
    assert sorted(cols) == sorted(want_cols), (cols, want_cols)
    pos = [want_cols.index(c) for c in cols]
    want = Counter(tuple(_norm(r[i], places) for i in pos) for r in want_rows)
    only_a, only_b = got - want, want - got
    sample = sorted(only_a.items(), key=str)[:3] + sorted(only_b.items(), key=str)[:3]
    return sum(only_a.values()), sum(only_b.values()), sample
