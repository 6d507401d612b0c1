"""Type 2 history from a whole sequence of batches in one pass.

Loading batches one after another (an initial load, then a merge per batch)
yields a history with a simple closed form. A key opens a version in a
batch exactly when it is present there and its digest differs from the one
it had the last time it was present (or it was never present before): a
batch that leaves a key unchanged keeps its version, and one that changes
it makes the batch's row current. Versions are numbered batch by batch, in
key order within a batch, continuing one sequence; a version ends where
the key's next version starts.

So instead of N sequential merges, one window over each key's few batch
rows finds the opened versions and where they end, and one range-partitioned
numbering keys them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dimflow.functions.time import ts_literal
from dimflow.operators.changes import digest
from dimflow.operators.keys import assign_keys
from dimflow.spec import DimensionSpec


def build_history(batches: DataFrame, spec: DimensionSpec, batch_col: str, run_ts_col: str,
                  last_key: int = 0) -> DataFrame:
    """The dimension left by loading every batch in order into an empty one.

    ``batches`` holds at most one source row per key and batch, with the
    batch's run time in ``run_ts_col`` (strictly increasing with
    ``batch_col``). Keys start after ``last_key``.
    """
    keys = list(spec.key)
    by_batch = Window.partitionBy(*keys).orderBy(batch_col)
    marked = (batches.withColumn("__h", digest(spec))
              .withColumn("__prev", F.lag("__h").over(by_batch)))
    # The next version's start is found while rows still lie together by key.
    opened = (marked.where(F.col("__prev").isNull() | (F.col("__h") != F.col("__prev")))
              .withColumn("__next", F.lead(run_ts_col).over(by_batch)))
    keyed = assign_keys(opened.select(*spec.attributes, batch_col, run_ts_col, "__next"),
                        [batch_col, *keys], spec.surrogate_key, last_key)
    out = keyed.withColumns({
        spec.flag: F.when(F.col("__next").isNull(), F.lit(spec.current_value))
        .otherwise(F.lit(spec.closed_value)),
        spec.valid_from: F.col(run_ts_col),
        spec.valid_to: F.coalesce(F.col("__next"), ts_literal(spec.open_end)),
        spec.load_date: F.coalesce(F.col("__next"), F.col(run_ts_col)),
    })
    if spec.hash_column:
        out = out.withColumn(spec.hash_column, digest(spec))
    return out.select(*spec.columns)
