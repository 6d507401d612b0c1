"""Silver: validate, clean, keep the latest record per key, enrich.

The latest-record step is written as ``row_number() = 1`` over a window
partitioned by key. Spark plans it with a partial group limit before the
shuffle, so a key carried by a large share of all rows (a shared guest
account, say) is cut to one row per map partition before it moves.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimflow.functions.text import normalize_code, strip_spaces
from dimflow.functions.time import parse_source_time, ts_literal
from dimflow.spec import (
    CUSTOMER_HEADER, FEED_COLUMNS, LOOKUP_COLUMNS, SILVER_COLUMNS, SILVER_TIE_BREAK,
    TRIMMED_ATTRIBUTES,
)

# Reason codes, in the order they are reported.
BAD_HEADER = "bad_header"
MISSING_KEY = "missing_key"

# Largest lookup (in rows) that is broadcast to every task during enrichment.
BROADCAST_LOOKUP_ROWS = 200_000


class DuplicateLookupCodeError(ValueError):
    """Two lookup rows share a cleaned code, which would multiply customers."""


def customer_rules(header: str = CUSTOMER_HEADER, key: str = "cust_id") -> list[tuple[str, Column]]:
    """Rejection rules for landed customer lines: (reason code, rejects-when)."""
    k = F.col(key)
    return [
        (BAD_HEADER, ~F.coalesce(F.col("header") == F.lit(header), F.lit(False))),
        (MISSING_KEY, k.isNull() | (F.trim(k) == F.lit(""))),
    ]


def validate_records(df: DataFrame, rules: Sequence[tuple[str, Column]]) -> DataFrame:
    """Add ``reasons`` (codes of the rules a row breaks, in rule order) and ``valid``."""
    reasons = F.array_compact(F.array(*[F.when(cond, F.lit(code)) for code, cond in rules]))
    return (df.withColumn("reasons", reasons)
            .withColumn("valid", F.size("reasons") == 0))


def split_valid(validated: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid rows (helper columns dropped) and the quarantine (with reasons)."""
    return (validated.where("valid").drop("reasons", "valid"),
            validated.where(~F.col("valid")))


def trim_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Strip outer U+0020 spaces from ``columns``; case and inner text stay."""
    return df.withColumns({c: strip_spaces(c) for c in columns})


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]) -> DataFrame:
    """The first row of each key group in ``order_by`` order (top-1 per group)."""
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return (df.withColumn("__rank", F.row_number().over(w))
            .where(F.col("__rank") == 1).drop("__rank"))


def clean_lookup(bronze_lookup: DataFrame, code: str = "country_code",
                 names: Sequence[str] = ("country_name", "region")) -> DataFrame:
    """Silver lookup: trimmed upper-case codes, trimmed names, load time kept."""
    return bronze_lookup.withColumns(
        {code: normalize_code(code), **{n: strip_spaces(n) for n in names}})


def check_unique_codes(lookup: DataFrame, code: str = "country_code") -> int:
    """Raise when two rows share a code; otherwise return the row count.

    NULL codes never match a row in the join, so they cannot repeat a match
    and are not compared. One aggregate over the lookup answers both
    questions in a single job.
    """
    per_code = lookup.groupBy(code).agg(F.count(F.lit(1)).alias("n"))
    repeated = F.col(code).isNotNull() & (F.col("n") > 1)
    row = per_code.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("rows"),
        F.count(F.when(repeated, 1)).alias("repeated"),
        F.min(F.when(repeated, F.col(code))).alias("example"),
    ).collect()[0]
    if row["repeated"]:
        raise DuplicateLookupCodeError(
            f"{row['repeated']} lookup code(s) repeated after cleaning, e.g. {row['example']!r}")
    return int(row["rows"])


def enrich_lookup(df: DataFrame, lookup: DataFrame, on: str, columns: Sequence[str],
                  lookup_rows: int | None = None) -> DataFrame:
    """Left join adding ``columns`` from ``lookup``; unknown codes give NULLs.

    The lookup is broadcast only when its checked row count is small; with
    no count, Spark decides from runtime statistics.
    """
    side = lookup.select(on, *columns)
    if lookup_rows is not None and lookup_rows <= BROADCAST_LOOKUP_ROWS:
        side = F.broadcast(side)
    return df.join(side, on, "left")


def clean_customer_lines(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Trim the eight attributes, normalise the code, parse the source time."""
    return lines.select(
        *keep, "cust_id",
        *[strip_spaces(c).alias(c) for c in TRIMMED_ATTRIBUTES],
        normalize_code("country_code").alias("country_code"),
        parse_source_time("updated_at").alias("updated_at"),
    )


def silver_order() -> list[Column]:
    """Latest source time first (NULL last), then greatest attributes (NULL lowest)."""
    return [F.col("updated_at").desc_nulls_last(),
            *[F.col(c).desc_nulls_last() for c in SILVER_TIE_BREAK]]


def build_silver(valid_lines: DataFrame, silver_lookup: DataFrame, run_ts: datetime,
                 lookup_rows: int | None = None) -> DataFrame:
    """One silver record per customer key from valid landed lines.

    Clean, keep the latest record per key exactly as sent, add country name
    and region from the lookup, drop the code, and stamp ``run_ts``.
    """
    cleaned = clean_customer_lines(valid_lines)
    latest = latest_per_key(cleaned, ["cust_id"], silver_order())
    enriched = enrich_lookup(latest, silver_lookup, "country_code",
                             ["country_name", "region"], lookup_rows)
    return enriched.select(*SILVER_COLUMNS[:-1], ts_literal(run_ts).alias("load_date"))


def build_silver_batches(valid_lines: DataFrame, silver_lookup: DataFrame, batch_col: str,
                         lookup_rows: int | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """Silver records of many batches in one pass: one record per batch and key.

    The same cleaning, latest-record choice and enrichment as ``build_silver``,
    with ``batch_col`` (such as the business date) added to the key, so every
    batch is built by one scan and one shuffle instead of one job per batch.
    Output: ``batch_col``, the silver columns without ``load_date``, and those
    cleaned feed columns named in ``keep``.
    """
    cleaned = clean_customer_lines(valid_lines, keep=[batch_col])
    latest = latest_per_key(cleaned, [batch_col, "cust_id"], silver_order())
    enriched = enrich_lookup(latest, silver_lookup, "country_code", ["country_name", "region"],
                             lookup_rows)
    return enriched.select(batch_col, *SILVER_COLUMNS[:-1], *keep)


def raw_latest_order() -> list[Column]:
    """Order for raw records: parsed time (NULL last), then raw values, greatest first."""
    tie = ("first_name", "last_name", "email", "phone", "address", "city", "state",
           "country_code", "postal_code", "updated_at")
    return [parse_source_time("updated_at").desc_nulls_last(),
            *[F.col(c).desc_nulls_last() for c in tie]]


def latest_raw_record(lines: DataFrame) -> DataFrame:
    """The latest raw record per key as sent (NULL keys form one group)."""
    return latest_per_key(lines.select(*FEED_COLUMNS), ["cust_id"], raw_latest_order())


LOOKUP_SILVER_COLUMNS = (*LOOKUP_COLUMNS, "load_date")
