"""Row-set comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

VIEWS = ("feed_arrivals", "feed_lines", "targets", "delivery_queue", "copy_outcomes", "catalog_responses",
         "catalog_columns", "processed_messages", "harvest_jobs", "error_log", "error_codes", "catalog_watermarks")


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def spark_rows(df):
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=_key)


def duck_rows(root: str, sql: str, columns):
    con = duckdb.connect()
    for v in VIEWS:
        con.execute(f"CREATE VIEW {v} AS SELECT * FROM read_parquet('{root}/{v}.parquet')")
    rel = con.execute(f"SELECT {', '.join(columns)} FROM ({sql}) q")
    return sorted((tuple(_norm(x) for x in r) for r in rel.fetchall()), key=_key)


def assert_same(df, root: str, sql: str):
    cols = [f'"{c}"' for c in df.columns]
    got, want = spark_rows(df), duck_rows(root, sql, cols)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for a, b in zip(got, want):
        assert a == b, f"{a} != {b}"
