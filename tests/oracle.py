"""Compare a Spark result with the same question asked of DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("reviews", "product_list", "model_replies", "summary_history", "stop_terms")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value, digits):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, digits)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, digits) for v in value)
    if hasattr(value, "asDict"):
        return tuple(_norm(v, digits) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v, digits)) for k, v in value.items()))
    return value


def _key(row):
    return tuple((v is None, str(type(v)), str(v)) for v in row)


def normalised(rows, digits=6):
    out = [tuple(_norm(v, digits) for v in row) for row in rows]
    return sorted(out, key=_key)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def assert_same(df, folder: str, sql: str, digits: int = 6):
    got = normalised(spark_rows(df), digits)
    want = normalised(duck(folder).execute(sql).fetchall(), digits)
    assert len(got) == len(want), f"{len(got)} rows from Spark, {len(want)} from the oracle"
    for g, w in zip(got, want):
        assert g == w, f"\nspark:  {g}\noracle: {w}"
