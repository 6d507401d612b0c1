"""Gap-free surrogate keys in a global order, without a single-task window.

``row_number()`` over an unpartitioned window sends every row to one task.
Here rows are range-partitioned on the order columns and sorted within each
partition; the result is checkpointed so that partition boundaries and row
positions are fixed. A row's number is then the rows in earlier partitions
(a running sum over one count per partition) plus its position inside its
own partition, which ``monotonically_increasing_id`` gives exactly on the
checkpointed data. Only one count per partition is aggregated and
broadcast, a table whose size is bounded by the partition count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimflow.sources.files import checkpoint_dir

_PID = "__dimflow_pid"
_POS = "__dimflow_pos"
_BASE = "__dimflow_base"


def _order(c: str | Column) -> Column:
    return F.col(c).asc_nulls_first() if isinstance(c, str) else c


def assign_keys(df: DataFrame, order_by: Sequence[str | Column], key_column: str,
                start_after: int | DataFrame = 0) -> DataFrame:
    """Number rows ``start_after + 1 … start_after + n`` without gaps, in ``order_by`` order.

    ``start_after`` is an integer or a one-row, one-column frame (such as
    ``last_surrogate_key``), which is then computed in the same job as the
    numbers. Numbers are 64-bit.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    order = [_order(c) for c in order_by]
    placed = (df.repartitionByRange(*order)
              .sortWithinPartitions(*order)
              .checkpoint(eager=True))
    positioned = placed.select(
        "*",
        F.spark_partition_id().alias(_PID),
        F.monotonically_increasing_id().alias(_POS),
    )
    # One row per partition: the number of rows in all earlier partitions.
    counts = positioned.groupBy(_PID).agg(F.count(F.lit(1)).alias("n"))
    bases = counts.select(
        _PID,
        (F.sum("n").over(Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)))
        .alias(_BASE),
    )
    if isinstance(start_after, int):
        start = F.lit(start_after)
    else:
        # One row: broadcasting it is bounded whatever the data size.
        bases = bases.crossJoin(start_after.select(F.col(start_after.columns[0]).alias("__start")))
        start = F.coalesce(F.col("__start"), F.lit(0))
    numbered = positioned.join(F.broadcast(bases), _PID, "inner")
    local = F.col(_POS) - F.shiftleft(F.col(_PID).cast("long"), 33)
    key = (start.cast("long") + F.coalesce(F.col(_BASE), F.lit(0)).cast("long")
           + local + F.lit(1))
    return numbered.withColumn(key_column, key).drop(_PID, _POS, _BASE, "__start")


def continue_keys(df: DataFrame, order_by: Sequence[str | Column], key_column: str,
                  last_key: int | DataFrame) -> DataFrame:
    """Number rows after ``last_key`` in ``order_by`` order (``assign_keys`` from ``last_key``)."""
    return assign_keys(df, order_by, key_column, start_after=last_key)
