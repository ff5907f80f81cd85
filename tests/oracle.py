"""Comparison helpers: Spark results against DuckDB SQL, as multisets."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["text_lines", "word_tallies", "telemetry_lines", "tick_lines", "topic_records",
          "order_table", "grade_events", "salary_events", "load_records"]


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if v == int(v) and abs(v) < 2 ** 53:
            return int(v)
        return round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def _rows(records) -> list[tuple]:
    return sorted((tuple(norm(x) for x in r) for r in records), key=repr)


def spark_rows(df) -> list[tuple]:
    return _rows(df.collect())


def duck_rows(con, sql: str) -> list[tuple]:
    return _rows(con.execute(sql).fetchall())


def assert_same(df, con, sql: str):
    got = spark_rows(df)
    want = duck_rows(con, sql)
    if got != want:
        gs, ws = set(got), set(want)
        missing = [r for r in want if r not in gs][:3]
        extra = [r for r in got if r not in ws][:3]
        raise AssertionError(f"rows spark {len(got)} vs sql {len(want)}; "
                             f"sql-only {missing}; spark-only {extra}")
