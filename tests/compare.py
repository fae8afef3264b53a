"""Compare a Spark result with a DuckDB statement of the same query."""

from __future__ import annotations

import glob
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 6)
    if isinstance(value, Decimal):
        return round(float(value), 6)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v)) for k, v in value.items()))
    if hasattr(value, "asDict"):
        return _norm(value.asDict(recursive=True))
    if hasattr(value, "tzinfo") and getattr(value, "tzinfo", None) is not None:
        return value.replace(tzinfo=None)
    return value


def _key(row):
    return tuple((v is None, str(type(v)), str(v)) for v in row)


def rows_of_spark(df):
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)


def rows_of_sql(con, sql):
    return sorted((tuple(_norm(v) for v in r) for r in con.sql(sql).fetchall()), key=_key)


def assert_same(df, con, sql, columns_must_match=True):
    spark_rows = rows_of_spark(df)
    sql_rel = con.sql(sql)
    if columns_must_match:
        assert list(df.columns) == list(sql_rel.columns), (df.columns, sql_rel.columns)
    sql_rows = rows_of_sql(con, sql)
    assert len(spark_rows) == len(sql_rows), (len(spark_rows), len(sql_rows))
    spark_count, sql_count = Counter(spark_rows), Counter(sql_rows)
    missing = list((sql_count - spark_count).elements())[:5]
    extra = list((spark_count - sql_count).elements())[:5]
    assert not missing and not extra, {"only_sql": missing, "only_spark": extra}
