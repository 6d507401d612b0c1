"""Type 2 history from a feed of changes, deletes included.

Changes may arrive in any order and more than once. One window over each key's
changes in time order finds where versions open and close, so there is no merge
per change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dimflow.functions.time import ts_literal
from dimflow.operators.changes import digest
from dimflow.operators.clean import latest_per_key
from dimflow.spec import DimensionSpec


def history_from_changes(changes: DataFrame, spec: DimensionSpec, time: str = "changed_at",
                         deleted: str = "deleted", sequence: str = "sequence") -> DataFrame:
    """One row per version: key, tracked values, flag, start and end.

    A change is an upsert of the tracked values, or a delete where ``deleted``
    is true. At one instant only one change of a key counts: the upsert with
    the greatest ``sequence``, or else the delete. An upsert opens a version if
    the key has none open or its digest differs from the open one's, which it
    then closes; a delete closes the open version, if any. A deleted key that
    returns has a gap in its history. Changes without a time or key are ignored.
    """
    keys = list(spec.key)
    dated = changes.where(F.col(time).isNotNull()).dropna(subset=keys)
    one = latest_per_key(
        dated.select(*keys, *spec.tracked, F.col(time).alias("__at"), F.coalesce(deleted, F.lit(False)).alias("__gone"),
                     F.col(sequence).alias("__sequence")),
        [*keys, "__at"], [F.asc("__gone"), F.desc_nulls_last("__sequence")])
    in_order = Window.partitionBy(*keys).orderBy("__at")
    # NULL stands for a deleted key, which the first change of a key also follows.
    state = one.withColumn("__state", F.when(~F.col("__gone"), digest(spec)))
    turns = (state.withColumn("__before", F.lag("__state").over(in_order))
             .where(~F.col("__state").eqNullSafe(F.col("__before"))))
    ended = turns.withColumn("__end", F.lead("__at").over(in_order)).where(~F.col("__gone"))
    return ended.select(
        *keys, *spec.tracked,
        F.when(F.col("__end").isNull(), F.lit(spec.current_value)).otherwise(F.lit(spec.closed_value)).alias(spec.flag),
        F.col("__at").alias(spec.valid_from),
        F.coalesce("__end", ts_literal(spec.open_end)).alias(spec.valid_to))
