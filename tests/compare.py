"""Row-for-row comparison of a Spark result with a DuckDB reference query."""

from __future__ import annotations

import math
from collections import Counter

import duckdb

TABLES = ("ontime", "ontime_eval", "ontime_lines")


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tzinfo") and v is not None and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def multiset(rows, digits: int = 6) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in row) for row in rows)


def diff(spark_rows, ref_rows, digits: int = 6, limit: int = 5) -> tuple[list, list]:
    a, b = multiset(spark_rows, digits), multiset(ref_rows, digits)
    return list((a - b).items())[:limit], list((b - a).items())[:limit]
