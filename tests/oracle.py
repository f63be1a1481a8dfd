"""Comparing a Spark job with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb

from tagloom.schemas import TABLES


def duck(sf_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(sf_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item(), digits)
        except (ValueError, AttributeError):
            pass
    if hasattr(v, "to_pydatetime"):
        return v.to_pydatetime()
    return v


def rows_of_spark(df, columns=None, digits: int = 6) -> Counter:
    cols = columns or df.columns
    return Counter(tuple(_norm(r[c], digits) for c in cols) for r in df.select(*cols).collect())


def rows_of_sql(con, sql: str, columns, digits: int = 6) -> Counter:
    res = con.execute(f"SELECT {', '.join(columns)} FROM ({sql}) AS q")
    return Counter(tuple(_norm(v, digits) for v in row) for row in res.fetchall())


def diff(spark_rows: Counter, sql_rows: Counter, limit: int = 10) -> str:
    extra = list((spark_rows - sql_rows).elements())[:limit]
    missing = list((sql_rows - spark_rows).elements())[:limit]
    return f"only in Spark: {extra}\nonly in SQL: {missing}"
