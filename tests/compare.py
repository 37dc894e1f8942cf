"""Helpers that compare a Spark result with the rows of a DuckDB statement."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

INPUT_TABLES = ["movies_raw", "ratings_raw", "lookup_responses", "movies_delta",
                "ratings_delta", "removal_requests", "rating_files"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duckdb_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in INPUT_TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    return v


def normalize(rows) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in rows]


def spark_rows(df) -> list[tuple]:
    return normalize([tuple(r) for r in df.collect()])


def duck_rows(con, sql: str) -> list[tuple]:
    return normalize(con.execute(sql).fetchall())


def diff(a: list[tuple], b: list[tuple], limit: int = 5) -> str:
    from collections import Counter

    ca, cb = Counter(a), Counter(b)
    only_a = list((ca - cb).elements())[:limit]
    only_b = list((cb - ca).elements())[:limit]
    return f"only in spark ({sum((ca - cb).values())}): {only_a}\nonly in sql ({sum((cb - ca).values())}): {only_b}"
