"""Profiles of the landed feed: parsing, padding, key spellings, late records.

Every profile aggregates before it shuffles: counts are partial-aggregated
on the map side, so a key that carries a large share of all rows (a shared
guest account) never lands in one task as raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dimflow.functions.text import is_blank, is_padded, normalize_code
from dimflow.functions.time import parse_source_time
from dimflow.spec import CUSTOMER_HEADER, FEED_COLUMNS


def parse_report(lines: DataFrame, column: str = "updated_at") -> DataFrame:
    """Each distinct raw text (NULL included) with its parsed time and row count."""
    per = lines.groupBy(F.col(column).alias("raw_text")).agg(F.count(F.lit(1)).cast("long").alias("rows"))
    return per.select("raw_text", parse_source_time("raw_text").alias("parsed"), "rows")


def column_profile(lines: DataFrame, group: str, columns: Sequence[str] = FEED_COLUMNS) -> DataFrame:
    """Per group and column: rows, NULLs, blanks and padded values.

    One pass computes all counters per group; the small result is then
    turned into one row per column.
    """
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in columns:
        aggs += [F.count(F.when(F.col(c).isNull(), 1)).alias(f"{c}__null"),
                 F.count(F.when(is_blank(c), 1)).alias(f"{c}__blank"),
                 F.count(F.when(is_padded(c), 1)).alias(f"{c}__padded")]
    wide = lines.groupBy(group).agg(*aggs)
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"),
                                 F.col(f"{c}__null").alias("null_rows"),
                                 F.col(f"{c}__blank").alias("blank_rows"),
                                 F.col(f"{c}__padded").alias("padded_rows"))
                        for c in columns])
    return wide.select(group, F.inline(entries), "rows").select(
        group, "column_name", F.col("rows").cast("long"), F.col("null_rows").cast("long"),
        F.col("blank_rows").cast("long"), F.col("padded_rows").cast("long"))


def key_spelling_variants(lines: DataFrame, key: str = "cust_id") -> DataFrame:
    """Keys sent in two or more spellings that differ only by outer spaces.

    Rows are first counted per raw spelling, so the per-key step sees one
    row per spelling, never the raw rows.
    """
    spelled = (lines.where(F.col(key).isNotNull())
               .groupBy(key).agg(F.count(F.lit(1)).alias("n"))
               .withColumn("trimmed_key", F.trim(F.col(key)))
               .where(F.col("trimmed_key") != ""))
    return (spelled.groupBy("trimmed_key")
            .agg(F.array_sort(F.collect_list(key)).alias("variants"),
                 F.sum("n").cast("long").alias("rows"))
            .where(F.size("variants") >= 2))


def unmatched_codes(lines: DataFrame, lookup: DataFrame, code: str = "country_code",
                    key: str = "cust_id") -> DataFrame:
    """Normalised feed codes with no normalised lookup code: rows and distinct keys."""
    feed = lines.select(normalize_code(code).alias(code), key)
    codes = lookup.select(normalize_code(code).alias(code)).where(F.col(code).isNotNull()).distinct()
    missing = feed.join(codes, code, "left_anti")
    return missing.groupBy(code).agg(F.count(F.lit(1)).cast("long").alias("rows"),
                                     F.countDistinct(key).cast("long").alias("customers"))


def duplicate_key_groups(lines: DataFrame, group: str = "business_date", key: str = "cust_id",
                         values: Sequence[str] | None = None) -> DataFrame:
    """(group, key) pairs on more than one row, with the distinct states among them.

    A state is the combination of the other values, NULL counting as a value.
    """
    values = list(values or [c for c in FEED_COLUMNS if c != key])
    states = (lines.groupBy(group, key, F.struct(*values).alias("__state"))
              .agg(F.count(F.lit(1)).alias("n")))
    return (states.groupBy(group, key)
            .agg(F.sum("n").cast("long").alias("rows"),
                 F.count(F.lit(1)).cast("long").alias("distinct_states"))
            .where(F.col("rows") > 1))


def keys_per_delivery(valid_lines: DataFrame, dim: DataFrame, group: str = "business_date",
                      key: str = "cust_id") -> DataFrame:
    """Per delivery: rows, distinct keys, and keys never seen before nor in ``dim``."""
    per_key = valid_lines.groupBy(group, key).agg(F.count(F.lit(1)).alias("n"))
    first = per_key.groupBy(key).agg(F.min(group).alias("__first"))
    known = dim.select(key).distinct()
    fresh = (first.join(known, key, "left_anti")
             .groupBy(F.col("__first").alias(group))
             .agg(F.count(F.lit(1)).alias("new_customers")))
    totals = per_key.groupBy(group).agg(F.sum("n").cast("long").alias("rows"),
                                        F.count(F.lit(1)).cast("long").alias("distinct_customers"))
    return (totals.join(fresh, group, "left")
            .select(group, "rows", "distinct_customers",
                    F.coalesce(F.col("new_customers"), F.lit(0)).cast("long").alias("new_customers")))


def approx_keys_per_delivery(valid_lines: DataFrame, group: str = "business_date",
                             key: str = "cust_id", rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct keys per delivery (relative sd ``rsd``)."""
    return valid_lines.groupBy(group).agg(
        F.approx_count_distinct(key, rsd).cast("double").alias("approx_customers"))


def late_records(valid_lines: DataFrame, group: str = "business_date", key: str = "cust_id",
                 time_col: str = "updated_at") -> DataFrame:
    """Rows older than the newest time an earlier delivery sent for the same key.

    Times are aggregated per (key, delivery) first; the running maximum over
    earlier deliveries is a window over those few rows per key, and is then
    joined back to the rows.
    """
    timed = valid_lines.withColumn("__t", parse_source_time(time_col)).where(F.col("__t").isNotNull())
    per = timed.groupBy(key, group).agg(F.max("__t").alias("__m"))
    w = Window.partitionBy(key).orderBy(group).rowsBetween(Window.unboundedPreceding, -1)
    prior = per.select(key, group, F.max("__m").over(w).alias("prior_max_updated_at"))
    return (timed.join(prior, [key, group], "inner")
            .where(F.col("__t") < F.col("prior_max_updated_at"))
            .select("file_id", group, key, F.col("__t").alias(time_col), "prior_max_updated_at"))


def screen_files(files: DataFrame, lines: DataFrame, header: str = CUSTOMER_HEADER) -> DataFrame:
    """Per landed file: actual line count, header check, re-landing, count check."""
    actual = lines.groupBy("file_id").agg(F.count(F.lit(1)).alias("actual_rows"))
    w = Window.partitionBy("file_name").orderBy("landed_at", "file_id")
    return (files.join(actual, "file_id", "left")
            .select("file_id", "file_name", "business_date", "landed_at", "declared_rows",
                    F.coalesce(F.col("actual_rows"), F.lit(0)).cast("long").alias("actual_rows"),
                    F.coalesce(F.col("header") == F.lit(header), F.lit(False)).alias("header_ok"),
                    (F.row_number().over(w) > 1).alias("relanded"))
            .withColumn("count_ok", F.col("actual_rows") == F.col("declared_rows")))
