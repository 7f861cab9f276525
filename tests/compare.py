"""Row-multiset comparison of Spark results with reference SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import os
from collections import Counter

import duckdb

RAW_TABLES = ("business", "users", "review", "tip", "photo", "checkin", "landing_lines")


def canonical(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, float, decimal.Decimal)):
        f = float(v)
        return float(f"{f:.9g}")
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(canonical(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, canonical(x)) for k, x in v.items()))
    return v


def duck_rows(folder: str, sql: str):
    con = duckdb.connect()
    for t in RAW_TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def assert_same_rows(spark_df, folder: str, sql: str) -> None:
    cols, expected = duck_rows(folder, sql)
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    got = Counter(tuple(canonical(x) for x in r) for r in spark_df.collect())
    want = Counter(tuple(canonical(x) for x in r) for r in expected)
    if got != want:
        extra = list((got - want).items())[:5]
        missing = list((want - got).items())[:5]
        raise AssertionError(
            f"rows differ: spark={sum(got.values())} sql={sum(want.values())}\n"
            f"only in spark: {extra}\nonly in sql: {missing}"
        )
