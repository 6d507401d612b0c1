"""Load tracking: the last issued key, tracker rows, the audit trail of loads."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimflow.functions.time import ts_literal
from dimflow.spec import DimensionSpec, TRACKER_COLUMNS


def last_surrogate_key(tracker: DataFrame | None, dim: DataFrame | None,
                       spec: DimensionSpec, spark: SparkSession | None = None) -> DataFrame:
    """One row: the greater of this table's tracker maximum and the dimension's.

    Rows of other tables never count; NULLs and missing tables are ignored;
    0 when neither has a value. A tracker that lags the dimension therefore
    never lowers the result.
    """
    parts = []
    if tracker is not None:
        parts.append(tracker.where(F.col("table_name") == F.lit(spec.table_name))
                     .select(F.col("last_surrogate_id").cast("long").alias("k")))
    if dim is not None:
        parts.append(dim.select(F.col(spec.surrogate_key).cast("long").alias("k")))
    if not parts:
        if spark is None:
            raise ValueError("spark is needed when both tables are missing")
        return spark.range(1).select(F.lit(0).cast("long").alias("last_surrogate_key"))
    keys = parts[0]
    for p in parts[1:]:
        keys = keys.unionByName(p)
    return keys.agg(F.coalesce(F.max("k"), F.lit(0)).cast("long").alias("last_surrogate_key"))


def last_key_value(tracker: DataFrame | None, dim: DataFrame | None, spec: DimensionSpec,
                   spark: SparkSession) -> int:
    """``last_surrogate_key`` as a Python int (a single scalar to the driver)."""
    return int(last_surrogate_key(tracker, dim, spec, spark).collect()[0][0])


def tracker_record(source: DataFrame, spec: DimensionSpec, run_ts: datetime,
                   last_key: DataFrame | int) -> DataFrame:
    """The row that records one load.

    ``processed_rows`` and ``last_source_updated_at`` describe the source
    batch; ``last_key`` is the largest surrogate key of the resulting
    dimension, as an int or a one-row, one-column frame.
    """
    stats = source.agg(
        F.count(F.lit(1)).cast("long").alias("processed_rows"),
        (F.max(spec.source_time) if spec.source_time else F.lit(None))
        .cast("timestamp").alias("last_source_updated_at"),
    )
    if isinstance(last_key, int):
        stats = stats.withColumn("last_surrogate_id", F.lit(last_key).cast("long"))
    else:
        stats = stats.crossJoin(last_key.select(F.col(last_key.columns[0]).cast("long")
                                                .alias("last_surrogate_id")))
    return stats.select(
        F.lit(spec.table_name).alias("table_name"),
        "processed_rows", "last_surrogate_id", "last_source_updated_at",
        ts_literal(run_ts).alias("load_date"),
    )


def load_history(tracker: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Distinct tracker rows of this table, numbered in load order.

    The tracker holds one row per load, so numbering it in a single ordered
    window is cheap at any data size.
    """
    rows = (tracker.where(F.col("table_name") == F.lit(spec.table_name))
            .select(*TRACKER_COLUMNS).distinct())
    w = Window.orderBy(F.col("load_date").asc_nulls_first(),
                       F.col("last_surrogate_id").asc_nulls_first(),
                       F.col("processed_rows").asc_nulls_first(),
                       F.col("last_source_updated_at").asc_nulls_first())
    return rows.select(F.row_number().over(w).cast("long").alias("run_number"), *TRACKER_COLUMNS)
