"""Helpers shared by the tests: DuckDB views over a table folder and multiset
comparison of Spark results with reference SQL."""

from __future__ import annotations

import collections
import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, places: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places)
    if isinstance(v, decimal.Decimal):
        return round(float(v), places)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    return v


def rows_of_spark(df, columns=None, places: int = 6):
    columns = columns or df.columns
    return [tuple(_norm(r[c], places) for c in columns) for r in df.select(*columns).collect()]


def rows_of_duck(con, sql: str, columns=None, places: int = 6):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in (columns or names)]
    return [tuple(_norm(r[i], places) for i in idx) for r in rel.fetchall()]


def assert_same_rows(actual, expected, limit: int = 10):
    a, e = collections.Counter(actual), collections.Counter(expected)
    if a != e:
        missing = list((e - a).elements())[:limit]
        extra = list((a - e).elements())[:limit]
        raise AssertionError(f"rows differ: {sum(a.values())} actual, {sum(e.values())} expected\n"
                             f"missing: {missing}\nunexpected: {extra}")
