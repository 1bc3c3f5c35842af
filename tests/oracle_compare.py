"""Run a job in Spark and its DuckDB statement over the same tables; compare as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import os

import duckdb

from spacetally.plans import bookings, changes, dashboard, fetch, observations, sync
from spacetally.streaming import bins, board, refresh

TABLES = ("snapshots", "booking_items", "sensor_files", "observations", "calendar_events", "landed_pages")
MODULES = (bookings, observations, sync, fetch, changes, dashboard, bins, board, refresh)


def job(name):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise KeyError(name)


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "tolist"):
        return norm(v.tolist())
    return v


def rows_key(r):
    return tuple((x is None, repr(type(x)), repr(x)) for x in r)


def duck_rows(root: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, [tuple(norm(x) for x in r) for r in rel.fetchall()]


def spark_rows(spark, root: str, name: str):
    df = job(name)(spark, root)
    return df.columns, [tuple(norm(x) for x in r) for r in df.collect()]


def compare(spark, root: str, name: str, sql: str) -> None:
    s_cols, s_rows = spark_rows(spark, root, name)
    d_cols, d_rows = duck_rows(root, sql)
    assert s_cols == d_cols, (s_cols, d_cols)
    s_sorted = sorted(s_rows, key=rows_key)
    d_sorted = sorted(d_rows, key=rows_key)
    assert len(s_sorted) == len(d_sorted), (name, len(s_sorted), len(d_sorted))
    missing = set(d_sorted) - set(s_sorted)
    extra = set(s_sorted) - set(d_sorted)
    assert not missing and not extra, (name, sorted(missing, key=rows_key)[:3], sorted(extra, key=rows_key)[:3])
    assert s_sorted == d_sorted
