"""Order-insensitive comparison of Spark results with DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import glob
import os
from decimal import Decimal

import duckdb


def _norm(v):
    if isinstance(v, Decimal):
        return format(v.normalize(), "f")
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v.asDict().values())
    return v


def normalize(rows) -> list:
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def duck(data_dir: str, sql: str) -> list:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def assert_same(spark_df, data_dir: str, sql: str):
    got = normalize(spark_df.collect())
    exp = normalize(duck(data_dir, sql))
    assert len(got) == len(exp), f"{len(got)} rows vs {len(exp)} expected"
    diff = [(a, b) for a, b in zip(got, exp) if a != b]
    assert not diff, f"first differences: {diff[:3]}"
