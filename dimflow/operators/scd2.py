"""Type 2 history: initial load and merge.

A merge first finds the batch rows that have a current version and stores
them, a table no larger than the batch. Current versions are then joined to the
changed keys alone and stream from the dimension's files into the result,
carried or closed. The small side of both joins is broadcast, so the
dimension is neither shuffled nor cached for a daily batch. History rows (any
flag but the current value) pass through untouched. Open versions get keys
after the last key from the range-partitioned numbering in ``keys``.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimflow.functions.time import ts_literal
from dimflow.operators.changes import (
    added_values, digest, fill_added_columns, is_current, judged_records, split_current_history,
)
from dimflow.operators.keys import assign_keys
from dimflow.operators.relational import exclude_keys, keep_keys, small_side, union_by_name
from dimflow.sources.files import stored
from dimflow.spec import DimensionSpec


def _open_end(spec: DimensionSpec) -> Column:
    return ts_literal(spec.open_end)


def stamp_open_version(df: DataFrame, spec: DimensionSpec, run_ts: datetime) -> DataFrame:
    """Source rows as open versions from ``run_ts`` (no surrogate key yet)."""
    t = ts_literal(run_ts)
    cols = {
        spec.flag: F.lit(spec.current_value),
        spec.valid_from: t,
        spec.valid_to: _open_end(spec),
        spec.load_date: t,
    }
    if spec.hash_column:
        cols[spec.hash_column] = digest(spec)
    return df.withColumns(cols)


def initial_load(source: DataFrame, spec: DimensionSpec, run_ts: datetime) -> DataFrame:
    """Every source row becomes an open version, keyed 1..n in business-key order."""
    opened = stamp_open_version(source.select(*spec.attributes), spec, run_ts)
    keyed = assign_keys(opened, list(spec.key), spec.surrogate_key, 0)
    return keyed.select(*spec.columns)


def carry_forward(current: DataFrame, changed: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Current versions whose key did not change: unchanged or absent from the source."""
    return exclude_keys(current, changed, spec.key)


def expire_versions(current: DataFrame, changed: DataFrame, spec: DimensionSpec,
                    run_ts: datetime) -> DataFrame:
    """Close the current versions of changed keys at ``run_ts``."""
    t = ts_literal(run_ts)
    return keep_keys(current, changed, spec.key).withColumns({
        spec.flag: F.lit(spec.closed_value), spec.valid_to: t, spec.load_date: t})


def open_versions(new: DataFrame, changed: DataFrame, spec: DimensionSpec,
                  run_ts: datetime, last_key: int | DataFrame) -> DataFrame:
    """One open version per new or changed row, keyed after ``last_key`` in key order."""
    rows = union_by_name(new.select(*spec.attributes), changed.select(*spec.attributes))
    opened = stamp_open_version(rows, spec, run_ts)
    return assign_keys(opened, list(spec.key), spec.surrogate_key, last_key).select(*spec.columns)


@dataclass(frozen=True)
class MergeResult:
    """The next dimension and the pieces it was built from.

    Nothing is cached. ``matched`` is a stored table no larger than the batch;
    ``kept`` (the current versions, carried or closed) streams from the
    dimension's own files.
    """

    dimension: DataFrame
    kept: DataFrame
    matched: DataFrame
    new: DataFrame
    opened: DataFrame
    source: DataFrame

    def stats(self) -> DataFrame:
        """new / changed / unchanged row counts of the merge (one row)."""
        return self.new.agg(F.count(F.lit(1)).alias("new_rows")).crossJoin(self.matched.agg(
            F.count(F.when(F.col("__changed"), 1)).alias("changed_rows"),
            F.count(F.when(~F.col("__changed"), 1)).alias("unchanged_rows")))


def kept_versions(current: DataFrame, matched: DataFrame, spec: DimensionSpec, run_ts: datetime) -> DataFrame:
    """Current versions, closed at ``run_ts`` where ``matched`` found a change, with the added values it found."""
    t = ts_literal(run_ts)
    closed = {spec.flag: F.lit(spec.closed_value), spec.valid_to: t, spec.load_date: t}
    touched = small_side(matched.where("__changed OR __filled").select(
        *spec.key, F.col("__changed").alias("__closed"), *added_values(spec)))
    rows = current.join(touched, list(spec.key), "left")
    if spec.added:
        rows = fill_added_columns(rows, spec)
    return _with_digests(rows, spec).select(
        *[F.when(F.col("__closed"), closed[c]).otherwise(F.col(c)).alias(c) if c in closed else F.col(c)
          for c in spec.columns])


def _with_digests(versions: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Fill in the digests that a dimension with a digest column lacks."""
    if not spec.hash_column:
        return versions
    return versions.withColumn(spec.hash_column, F.coalesce(F.col(spec.hash_column), digest(spec)))


def scd2_merge(dim: DataFrame, source: DataFrame, spec: DimensionSpec, run_ts: datetime,
               last_key: int | DataFrame, strict: bool = False) -> MergeResult:
    """Next dimension = history + carried + closed + opened versions.

    Source rows must have unique business keys (silver guarantees it), and
    should be a stored table: they are read several times, and Spark broadcasts
    them when it measures them as small. ``last_key`` is the greatest surrogate
    key already issued, as an int or a one-row frame such as
    ``tracking.last_surrogate_key``.
    """
    current, history = split_current_history(dim, spec)
    matched = stored(judged_records(source.select(*spec.attributes), current, spec, strict).drop(spec.surrogate_key))
    changed = matched.where("__changed")
    kept = kept_versions(current, matched, spec, run_ts)
    new = exclude_keys(source, matched, spec.key)
    opened = open_versions(new, changed, spec, run_ts, last_key)
    dimension = union_by_name(_with_digests(history, spec).select(*spec.columns), kept, opened)
    return MergeResult(dimension=dimension, kept=kept, matched=matched, new=new, opened=opened, source=source)


def merge_by_parts(dim: DataFrame, source: DataFrame, spec: DimensionSpec, run_ts: datetime,
                   last_key: int) -> DataFrame:
    """The same merge composed from the separate operators (three joins).

    Slower than ``scd2_merge``; kept as an independent statement of the
    semantics.
    """
    from dimflow.operators.changes import changed_records, new_records
    current, history = split_current_history(dim, spec)
    new = new_records(source, current, spec)
    changed = changed_records(source, current, spec)
    return union_by_name(
        history.select(*spec.columns),
        carry_forward(current, changed, spec).select(*spec.columns),
        expire_versions(current, changed, spec, run_ts).select(*spec.columns),
        open_versions(new, changed, spec, run_ts, last_key),
    )


def undo_loads(dim: DataFrame, spec: DimensionSpec, since: datetime) -> DataFrame:
    """The dimension without the effects of any load that ran at ``since`` or later.

    Versions opened since are gone, and versions closed since are open again as
    they were. Surrogate keys never change, so undoing a merge gives back the
    dimension it was given.
    """
    t = ts_literal(since)
    kept = dim.where(~F.coalesce(F.col(spec.valid_from) >= t, F.lit(False)))
    closed_since = F.coalesce((F.col(spec.flag) == spec.closed_value) & (F.col(spec.valid_to) >= t), F.lit(False))
    reopened = {spec.flag: F.lit(spec.current_value), spec.valid_to: _open_end(spec), spec.load_date: F.col(spec.valid_from)}
    return kept.withColumns({c: F.when(closed_since, new).otherwise(F.col(c)) for c, new in reopened.items()})


def null_open_end(dim: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Show open versions with a NULL end instead of the far-future value."""
    return dim.withColumn(
        spec.valid_to,
        F.when(F.col(spec.valid_to) == _open_end_literal(spec), F.lit(None).cast("timestamp"))
        .otherwise(F.col(spec.valid_to)))


def _open_end_literal(spec: DimensionSpec) -> Column:
    from dimflow.spec import OPEN_END
    return ts_literal(spec.open_end or OPEN_END)


__all__ = [
    "MergeResult", "carry_forward", "expire_versions", "fill_added_columns", "initial_load", "is_current",
    "kept_versions", "merge_by_parts", "null_open_end", "open_versions", "scd2_merge",
    "stamp_open_version", "undo_loads",
]
