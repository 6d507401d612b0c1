"""Small relational building blocks shared by the jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Most rows of a key table that is sent to every task instead of shuffling the table it is joined to.
BROADCAST_KEYS = 1_000_000


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """UNION ALL by column name."""
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df)
    return out


def exclude_keys(df: DataFrame, keys_df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Rows whose key is not in ``keys_df`` (anti join; NULL keys never match)."""
    return df.join(keys_df.select(*on), list(on), "left_anti")


def keep_keys(df: DataFrame, keys_df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Rows whose key is in ``keys_df`` (semi join)."""
    return df.join(keys_df.select(*on), list(on), "left_semi")


def small_side(keys_df: DataFrame) -> DataFrame:
    """``keys_df`` to be broadcast in joins, unless it has more than ``BROADCAST_KEYS`` rows.

    Spark estimates a filtered table by its unfiltered size, and may shuffle
    a large table for the sake of few keys. The rows are counted: pass a stored table.
    """
    return F.broadcast(keys_df) if keys_df.count() <= BROADCAST_KEYS else keys_df
