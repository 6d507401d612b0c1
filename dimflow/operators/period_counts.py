"""Distinct counts for any period from one small summary per date.

A summary is a HyperLogLog sketch, which can be united with others without
counting a key twice. Unions of 1, 2, 4, ... dates are made first; any period is
the union of two of them, one from its start and one up to its end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dimflow.sources.files import stored

SKETCH_BITS = 14  # 16 KB a date, relative standard error below 1 %


def summarize_dates(rows: DataFrame, date: str, key: str) -> DataFrame:
    """(``date``, sketch): the keys of each date, in one sketch each."""
    return rows.where(F.col(date).isNotNull()).groupBy(date).agg(F.hll_sketch_agg(key, SKETCH_BITS).alias("sketch"))


def count_periods(summaries: DataFrame, date: str) -> DataFrame:
    """(first_date, last_date, estimate) for every pair of dates in ``summaries``, from these alone."""
    # One row per date, so a window over all of them stays small.
    days = stored(summaries.withColumn("i", F.row_number().over(Window.orderBy(date)).cast("int")))
    count, width = days.count(), 1
    spans = level = days.select("i", "sketch", F.lit(0).alias("k"))
    while 2 * width <= count:
        later = level.select((F.col("i") - width).alias("i"), F.col("sketch").alias("more"))
        level = stored(level.join(later, "i").select("i", F.hll_union("sketch", "more").alias("sketch"),
                                                     (F.col("k") + 1).alias("k")))
        spans, width = spans.unionByName(level), 2 * width
    periods = (days.select(F.col("i").alias("a"), F.col(date).alias("first_date"))
               .withColumn("b", F.explode(F.sequence("a", F.lit(count)))))
    size = F.col("b") - F.col("a") + 1
    k = F.length(F.bin(size.cast("long"))) - 1
    ends = days.select(F.col("i").alias("b"), F.col(date).alias("last_date"))
    head = spans.select(F.col("i").alias("a"), "k", F.col("sketch").alias("head"))
    tail = spans.select(F.col("i").alias("t"), "k", F.col("sketch").alias("tail"))
    return (periods.join(ends, "b").withColumn("k", k)
            .withColumn("t", F.col("b") - F.pow(F.lit(2), F.col("k")).cast("int") + 1)
            .join(head, ["a", "k"]).join(tail, ["t", "k"])
            .select("first_date", "last_date",
                    F.hll_sketch_estimate(F.hll_union("head", "tail")).cast("double").alias("estimate")))
