"""Compare a Spark result with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os
from collections import Counter

import duckdb
from pyspark.sql import DataFrame


def duckdb_for(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in sorted(glob.glob(os.path.join(root, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def rows_of_spark(df: DataFrame) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in df.toPandas().astype(object).itertuples(index=False))


def rows_of_sql(root: str, sql: str, columns: list[str]) -> Counter:
    con = duckdb_for(root)
    rel = con.sql(sql)
    names = rel.columns
    pos = [names.index(c) for c in columns]
    return Counter(tuple(_norm(r[i]) for i in pos) for r in rel.fetchall())


def assert_same_rows(df: DataFrame, root: str, sql: str) -> int:
    """Multiset equality of Spark and DuckDB rows, column by column name."""
    got = Counter(tuple(_norm(v) for v in r) for r in df.collect())
    want = rows_of_sql(root, sql, df.columns)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"missing e.g. {list(missing)[:3]}; extra e.g. {list(extra)[:3]}"
    )
    return sum(got.values())
