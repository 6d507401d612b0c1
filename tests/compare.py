"""Order-insensitive comparison of a Spark result with a DuckDB statement."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

TABLES = ("customer_feed", "landing_files", "country_lookup", "customer_dim", "load_tracker",
          "customer", "nation", "region", "events", "orders")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return ("ts", v.astimezone(dt.timezone.utc).isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, (float, decimal.Decimal)):
        f = float(v)
        return None if math.isnan(f) else round(f, 6)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, int):
        return v
    return v


def rows_of_spark(df) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in df.collect())


def rows_of_sql(con, sql: str) -> tuple[list[str], Counter]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, Counter(tuple(norm(x) for x in r) for r in cur.fetchall())


def diff(df, con, sql: str, limit: int = 5) -> str | None:
    """None when equal, else a short description of the first differences."""
    cols, expected = rows_of_sql(con, sql)
    got = rows_of_spark(df)
    if list(df.columns) != cols:
        return f"columns differ: spark {df.columns} vs sql {cols}"
    if got == expected:
        return None
    missing = list((expected - got).elements())[:limit]
    extra = list((got - expected).elements())[:limit]
    return (f"rows: spark {sum(got.values())} vs sql {sum(expected.values())}\n"
            f"  missing from spark: {missing}\n  extra in spark: {extra}")
