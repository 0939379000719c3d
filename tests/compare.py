"""Multiset comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter
from decimal import Decimal

import duckdb
from pyspark.sql import Row

TABLES = ["profile_log", "schema_registry", "log_partitions", "offset_commits", "replay_requests",
          "profile_batches", "stored_profiles", "registered_partitions"]


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return float(f"{v:.9g}")
    if isinstance(v, Decimal):
        return v.normalize() if v == v else v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, Row):
        return norm(v.asDict())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    return v


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def assert_same(spark_df, folder: str, sql: str) -> None:
    cols, expected = duckdb_rows(folder, sql)
    got_cols = spark_df.columns
    assert [c.lower() for c in got_cols] == [c.lower() for c in cols], (got_cols, cols)
    got = Counter(tuple(norm(x) for x in r) for r in spark_df.collect())
    want = Counter(tuple(norm(x) for x in r) for r in expected)
    missing = want - got
    extra = got - want
    assert not missing and not extra, f"missing {list(missing.items())[:5]} extra {list(extra.items())[:5]}"
