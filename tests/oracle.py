"""Compare a Spark result with DuckDB running a query's reference SQL.

DuckDB reads the same Parquet files, registered as views under the table
names. Rows are compared as multisets after normalising values (decimals as
exact text, instants in UTC, lists as tuples).
"""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os
from collections import Counter

import duckdb


def duck_rows(sql: str, root: str):
    con = duckdb.connect()
    con.execute("set TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"create view {name} as select * from read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(value):
    if isinstance(value, decimal.Decimal):
        return format(value.normalize(), "f") if value == value else "nan"
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v)) for k, v in value.items()))
    return value


def spark_rows(df):
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same_rows(df, sql: str, root: str, ordered: bool = False):
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duck_rows(sql, root)
    assert list(s_cols) == list(d_cols), (s_cols, d_cols)
    s_norm = [tuple(_norm(v) for v in r) for r in s_rows]
    d_norm = [tuple(_norm(v) for v in r) for r in d_rows]
    if ordered:
        assert s_norm == d_norm
        return
    s_count, d_count = Counter(s_norm), Counter(d_norm)
    missing = list((d_count - s_count).elements())[:5]
    extra = list((s_count - d_count).elements())[:5]
    assert not missing and not extra, f"only in DuckDB: {missing}\nonly in Spark: {extra}"
    assert len(s_rows) == len(d_rows)
