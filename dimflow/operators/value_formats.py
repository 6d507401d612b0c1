"""Formats of text values: which shapes a column takes, and when each first appeared."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def value_format(value: Column) -> Column:
    """A value's shape: each run of letters as ``a``, each run of digits as ``9``, the rest as it is."""
    return F.regexp_replace(F.regexp_replace(value, r"\p{L}+", "a"), r"\p{Nd}+", "9")


def first_seen_formats(rows: DataFrame, columns: Sequence[str], period: str) -> DataFrame:
    """(``period``, column_name, format, rows, example) for formats that first occur after the earliest period.

    ``rows`` counts the format's rows in the period it first occurs in, and
    ``example`` is the smallest value there. NULLs have no format. Rows are
    counted per period and format before they are shuffled, so a format that
    nearly all rows share costs one row per task.
    """
    values = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns]))
    seen = (rows.select(period, values.alias("v")).where("v.value IS NOT NULL")
            .groupBy(period, F.col("v.column_name").alias("column_name"), value_format(F.col("v.value")).alias("format"))
            .agg(F.count("*").alias("rows"), F.min("v.value").alias("example")))
    first = seen.groupBy("column_name", "format").agg(F.min_by(F.struct(period, "rows", "example"), period).alias("first"))
    return (first.where(F.col(f"first.{period}") > rows.agg(F.min(period)).scalar())
            .select(f"first.{period}", "column_name", "format", "first.rows", "first.example"))
