"""Extracts without personal data: pseudonyms, and attributes only as exact as enough rows share."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimflow.sources.files import stored


def pseudonym(key: Column, secret: str) -> Column:
    """The same name for a key in every run with ``secret``, which nobody without it can trace back."""
    return F.sha2(F.concat(F.lit(f"{secret}||"), key), 256)


def shared_detail(rows: DataFrame, levels: Sequence[str], k: int) -> DataFrame:
    """``rows`` with ``detail``, and with NULL for all but the first ``detail`` of ``levels``.

    ``levels`` go from coarse to exact. Rows are published with as many of them
    as at least ``k`` rows share among those not published in more detail; rows
    that share too little even without any level are left out. NULL is a value
    like any other.

    The sizes of coarser groups are summed up from what the finer ones leave, so
    only the first count reads the rows, and each later step reads fewer groups.
    """
    def prefix(detail: int) -> Column:
        return F.struct(F.lit(0).alias("all"), *levels[:detail])

    full = len(levels)
    places = stored(rows.groupBy(*levels).agg(F.count("*").alias("n")))
    found, left = places.withColumn("detail", F.when(F.col("n") >= k, full)), places
    for detail in range(full - 1, -1, -1):
        left = (left.where(F.col("n") < k).groupBy(prefix(detail).alias("group")).agg(F.sum("n").alias("n"))
                .select("group.*", "n"))
        large = left.where(F.col("n") >= k).select(prefix(detail).alias("group"))
        found = (found.withColumn("group", prefix(detail)).join(large.withColumn("large", F.lit(detail)), "group", "left")
                 .withColumn("detail", F.coalesce("detail", "large")).drop("group", "large"))
    details = found.where("detail IS NOT NULL").select(prefix(full).alias("place"), F.col("detail").cast("long"))
    return (rows.withColumn("place", prefix(full)).join(details, "place").drop("place")
            .withColumns({c: F.when(F.col("detail") > i, F.col(c)) for i, c in enumerate(levels)}))
