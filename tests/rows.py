"""Small hand-made inputs for tests. All names and addresses are made up."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from dimflow.sources.store import dimension_schema
from dimflow.spec import CUSTOMER_SPEC, FEED_COLUMNS

UTC = timezone.utc
FEED_DDL = ", ".join(f"{c} string" for c in FEED_COLUMNS)
LOOKUP_DDL = "country_code string, country_name string, region string"


def ts(y, m, d, h=0, mi=0, s=0) -> datetime:
    return datetime(y, m, d, h, mi, s, tzinfo=UTC)


def line(cust_id, first="Ana", last="Ito", email="ana@example.com", phone="+1-555-000-0001",
         address="1 Elm Road", city="Lakeside", state="LS", country="AA", postal="01234",
         updated="2026-01-01") -> tuple:
    return (cust_id, first, last, email, phone, address, city, state, country, postal, updated)


def lines(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, FEED_DDL)


def lookup(spark: SparkSession, rows=None) -> DataFrame:
    rows = rows or [("AA", "Avalon", "North"), ("BB", "Borduria", "East"), ("CC", "Carpania", "South")]
    return spark.createDataFrame(rows, LOOKUP_DDL)


def dim(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """A dimension from full rows in stored column order."""
    return spark.createDataFrame(rows, dimension_schema(CUSTOMER_SPEC))


OPEN = datetime(9999, 12, 31, 23, 59, 59, tzinfo=UTC)


def version(sk, cust_id, flag="Y", valid_from=None, valid_to=OPEN, first="Ana", email="ana@example.com",
            country_name="Avalon", region="North", updated=None, state="LS") -> tuple:
    valid_from = valid_from or ts(2025, 1, 1, 2)
    load = valid_from if flag == "Y" else valid_to
    return (sk, cust_id, first, "Ito", email, "+1-555-000-0001", "1 Elm Road", "Lakeside", state,
            "01234", country_name, region, flag, valid_from, valid_to, load, updated)
