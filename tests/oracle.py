"""Comparison of a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table of the folder as a view by name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, Decimal):
        return float(f"{float(v):.12g}")
    if isinstance(v, int):
        return float(f"{v:.12g}") if abs(v) > 2**53 else v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def normalize(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def sql_rows(data_dir: str, sql: str):
    return duck(data_dir).execute(sql).fetchall()


def assert_same(spark_rows, duck_rows, limit: int = 5) -> None:
    a, b = normalize(spark_rows), normalize(duck_rows)
    if a == b:
        return
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    raise AssertionError(
        f"results differ: spark {sum(a.values())} rows, sql {sum(b.values())} rows\n"
        f"only in spark: {only_a}\nonly in sql: {only_b}"
    )
