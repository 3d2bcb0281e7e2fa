"""Order-insensitive comparison of Spark rows with DuckDB rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ["report_messages", "crime_history", "gazetteer", "feed_sources"]


def duck_rows(base_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    return con.execute(sql).fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (float, decimal.Decimal)):
        f = float(v)
        if math.isnan(f):
            return "nan"
        return round(f, 9)
    if isinstance(v, int):
        return round(float(v), 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def normalise(rows) -> list[tuple]:
    out = [tuple(_norm(x) for x in r) for r in rows]
    return sorted(out, key=repr)


def diff(spark_rows, sql_rows, limit: int = 5):
    a, b = normalise(spark_rows), normalise(sql_rows)
    if a == b:
        return None
    sa, sb = set(a), set(b)
    return {"spark": len(a), "sql": len(b),
            "only_spark": [r for r in a if r not in sb][:limit],
            "only_sql": [r for r in b if r not in sa][:limit]}
