"""History on two time axes: when something was true, and when it was known.

A late record changes what is known about the past. Instead of rebuilding the
history for every delivery, each key's history is worked out only for the
deliveries that brought something new about it, and equal rows of successive
deliveries are joined into one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dimflow.functions.time import ts_literal
from dimflow.operators.changes import digest
from dimflow.operators.relational import exclude_keys, keep_keys, small_side
from dimflow.sources.files import stored
from dimflow.spec import DimensionSpec

# States of one key above which its history is worked out by several tasks.
LARGE_KEY = 5_000


def known_states(records: DataFrame, key: str, time: str, delivered: str, values: Sequence[str]) -> DataFrame:
    """(``key``, ``time``, ``values``, known_from, known_until): the state at each time, while it was held for true.

    Of several records for one time, the greatest values delivered so far count.
    """
    best = records.groupBy(key, time, delivered).agg(F.max(F.struct(*values)).alias("state"))
    so_far = Window.partitionBy(key, time).orderBy(delivered)
    return (best.withColumn("state", F.max("state").over(so_far))
            .withColumn("before", F.lag("state").over(so_far))
            .where("before IS NULL OR state <> before")
            .select(key, time, "state.*", F.col(delivered).alias("known_from"),
                    F.lead(delivered).over(so_far).alias("known_until")))


def two_axis_history(states: DataFrame, spec: DimensionSpec, time: str, large: int = LARGE_KEY) -> DataFrame:
    """Versions with valid_from and valid_to, each with the deliveries known_from (first) to known_until (excluded).

    ``states`` comes from ``known_states`` and should be a stored table. Work for
    a key grows with its states times the deliveries that changed them, not with
    its records. One task works out a key's whole history, or one delivery's
    part of it if the key has over ``large`` states, as a shared guest account may.
    """
    keys = list(spec.key)
    many = small_side(stored(states.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > large).select(*keys)))
    usual = _held_states(exclude_keys(states, many, keys), keys)
    spread = _held_states(keep_keys(states, many, keys), keys).repartition(*keys, "at")
    return _versions(usual, spec, time).unionByName(_versions(spread, spec, time))


def _held_states(states: DataFrame, keys: list[str]) -> DataFrame:
    """Each state once for every delivery ``at`` which it was held for true, of those that changed its key."""
    in_order = Window.partitionBy(*keys).orderBy("at")
    deliveries = states.select(*keys, F.col("known_from").alias("at")).distinct().select(
        *keys, "at", F.row_number().over(in_order).alias("number"), F.lead("at").over(in_order).alias("next"))
    return states.join(deliveries, keys).where("known_from <= at AND (known_until IS NULL OR at < known_until)")


def _versions(held: DataFrame, spec: DimensionSpec, time: str) -> DataFrame:
    keys = list(spec.key)
    within = Window.partitionBy(*keys, "at").orderBy(time)
    opened = (held.withColumn("digest", digest(spec)).withColumn("before", F.lag("digest").over(within))
              .where("before IS NULL OR digest <> before")
              .withColumn("until", F.coalesce(F.lead(time).over(within), ts_literal(spec.open_end))))
    version = F.struct(*spec.tracked, F.col(time).alias(spec.valid_from), F.col("until").alias(spec.valid_to))
    same = Window.partitionBy(*keys, "version").orderBy("number")
    return (opened.select(*keys, version.alias("version"), "at", "number", "next")
            .withColumn("run", F.col("number") - F.row_number().over(same))
            .groupBy(*keys, "version", "run").agg(F.min("at").alias("known_from"), F.max_by("next", "number").alias("known_until"))
            .select(*keys, "version.*", "known_from", "known_until"))
