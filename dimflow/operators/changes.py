"""Change detection: pair incoming rows with current versions by digest."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimflow.functions.hashing import row_hash
from dimflow.operators.relational import exclude_keys, keep_keys
from dimflow.spec import DimensionSpec


def digest(spec: DimensionSpec, strict: bool = False) -> Column:
    """Digest of the tracked columns of a source row or a version."""
    return row_hash(spec.tracked, strict=strict)


def is_current(spec: DimensionSpec) -> Column:
    return F.col(spec.flag).eqNullSafe(F.lit(spec.current_value))


def split_current_history(dim: DataFrame, spec: DimensionSpec) -> tuple[DataFrame, DataFrame]:
    """Open versions (flag = current value) and every other row, untouched."""
    return dim.where(is_current(spec)), dim.where(~is_current(spec))


def target_digest(spec: DimensionSpec, strict: bool = False) -> Column:
    """A version's digest: the stored one when the spec keeps it, else computed."""
    computed = digest(spec, strict)
    if spec.hash_column and not strict:
        return F.coalesce(F.col(spec.hash_column), computed)
    return computed


def match_current(source: DataFrame, current: DataFrame, spec: DimensionSpec,
                  strict: bool = False) -> DataFrame:
    """Each source row with its current version's key and both digests.

    ``same`` is NULL when the key has no current version.
    """
    tgt = keep_keys(current, source, spec.key).select(*spec.key, F.col(spec.surrogate_key),
                         target_digest(spec, strict).alias("target_hash"))
    src = source.select(*spec.key, digest(spec, strict).alias("source_hash"))
    return (src.join(tgt, list(spec.key), "left")
            .select(*spec.key, spec.surrogate_key, "source_hash", "target_hash",
                    (F.col("source_hash") == F.col("target_hash")).alias("same")))


def new_records(source: DataFrame, current: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Source rows whose key has no current version.

    The current versions are cut to the batch's keys first: a join in which Spark
    can broadcast a small batch, so only what is left of the dimension is shuffled.
    """
    return exclude_keys(source, keep_keys(current, source, spec.key), spec.key)


def added_values(spec: DimensionSpec) -> list[Column]:
    """What ``fill_added_columns`` needs of a source row: its digest without the ``added`` columns, and their values."""
    return [_digest_before(spec).alias("__before"), F.struct(*spec.added).alias("__added")] if spec.added else []


def _digest_before(spec: DimensionSpec) -> Column:
    return row_hash(tuple(c for c in spec.tracked if c not in spec.added))


def fill_added_columns(versions: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Versions joined to ``added_values``, with unknown values of the ``added`` columns taken from otherwise equal source rows.

    ``__filled`` tells whether a version got any.
    """
    equal = F.col("__before") == _digest_before(spec)
    value = {c: F.when(F.col(c).isNull() & equal, F.col(f"__added.{c}")).otherwise(F.col(c)) for c in spec.added}
    filled = F.lit(False)
    for c in spec.added:
        filled = filled | (F.col(c).isNull() & value[c].isNotNull())
    return versions.withColumns({**value, "__filled": filled})


def judged_records(source: DataFrame, current: DataFrame, spec: DimensionSpec, strict: bool = False) -> DataFrame:
    """Source rows whose key has a current version, each once, with ``__digest``, ``__changed`` and the version's key.

    A key with several current versions has changed if any of them differs; the
    greatest key of the differing ones is given, or of all if none does. Versions
    are digested after the join, so only those of the batch's keys are. Unknown
    values of ``added`` columns are no change; ``__filled`` marks rows that supply some.
    """
    rows = source.select(*spec.key, F.struct(*source.columns).alias("__row"), digest(spec, strict).alias("__digest"),
                         *added_values(spec))
    versions = current.join(rows, list(spec.key))
    versions = fill_added_columns(versions, spec) if spec.added else versions.withColumn("__filled", F.lit(False))
    verdict = F.struct((target_digest(spec, strict) != F.col("__digest")).alias("changed"), F.col(spec.surrogate_key).alias("sk"))
    return (versions.select(*spec.key, "__row", "__digest", "__filled", verdict.alias("__verdict"))
            .groupBy(*spec.key).agg(F.any_value("__row").alias("__row"), F.any_value("__digest").alias("__digest"),
                                    F.max("__filled").alias("__filled"), F.max("__verdict").alias("__verdict"))
            .select("__row.*", "__digest", "__filled", F.col("__verdict.changed").alias("__changed"),
                    F.col("__verdict.sk").alias(spec.surrogate_key)))


def changed_records(source: DataFrame, current: DataFrame, spec: DimensionSpec,
                    strict: bool = False) -> DataFrame:
    """Source rows whose digest differs from their current version's, with its key."""
    return judged_records(source, current, spec, strict).where("__changed").select(*source.columns, spec.surrogate_key)


def unchanged_records(source: DataFrame, current: DataFrame, spec: DimensionSpec,
                      strict: bool = False) -> DataFrame:
    """Source rows equal to their current version (key, version key, carried columns)."""
    return (judged_records(source, current, spec, strict).where("NOT __changed")
            .select(*spec.key, spec.surrogate_key, *spec.carried))
