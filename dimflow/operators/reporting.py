"""Reports over a history dimension: snapshots, audit trails, change logs."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimflow.functions.time import ts_literal
from dimflow.spec import OPEN_END, DimensionSpec


def current_snapshot(dim: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Rows whose flag is exactly the current value."""
    return dim.where(F.col(spec.flag) == F.lit(spec.current_value))


def valid_at(spec: DimensionSpec, ts: Column) -> Column:
    """``valid_from <= ts < valid_to`` (an open NULL end counts as valid)."""
    return ((F.col(spec.valid_from) <= ts)
            & (F.col(spec.valid_to).isNull() | (ts < F.col(spec.valid_to))))


def snapshot_as_of(dim: DataFrame, spec: DimensionSpec, ts: datetime) -> DataFrame:
    """Versions valid at ``ts``; half-open intervals, flag not consulted."""
    return dim.where(valid_at(spec, ts_literal(ts)))


def version_history(dim: DataFrame, spec: DimensionSpec,
                    keys: DataFrame | None = None) -> DataFrame:
    """Each key's versions numbered in (valid_from, surrogate key) order, with its count."""
    if keys is not None:
        dim = dim.join(keys.select(*spec.key).distinct(), list(spec.key), "left_semi")
    w = Window.partitionBy(*spec.key).orderBy(F.col(spec.valid_from), F.col(spec.surrogate_key))
    return dim.select(
        *dim.columns,
        F.row_number().over(w).cast("long").alias("version_number"),
        F.count(F.lit(1)).over(Window.partitionBy(*spec.key)).cast("long").alias("version_count"),
    )


def _same(a: Column, b: Column) -> Column:
    """Equal text with NULL read as ''."""
    return F.coalesce(a.cast("string"), F.lit("")) == F.coalesce(b.cast("string"), F.lit(""))


def changes_between_snapshots(dim: DataFrame, spec: DimensionSpec, t1: datetime,
                              t2: datetime) -> DataFrame:
    """Keys added, removed or changed between two instants, with changed columns."""
    sk = spec.surrogate_key

    def snap(ts: datetime, name: str) -> DataFrame:
        s = snapshot_as_of(dim, spec, ts)
        best = s.groupBy(*spec.key).agg(F.max(sk).alias("__sk"))
        return (s.join(best, list(spec.key)).where(F.col(sk) == F.col("__sk"))
                .select(*spec.key, F.col(sk).alias(f"sk_{name}"),
                        F.struct(*spec.tracked).alias(f"__{name}")))

    a, b = snap(t1, "t1"), snap(t2, "t2")
    j = a.join(b, list(spec.key), "full_outer")
    status = (F.when(F.col("sk_t1").isNull(), F.lit("added"))
              .when(F.col("sk_t2").isNull(), F.lit("removed"))
              .when(F.col("sk_t1") != F.col("sk_t2"), F.lit("changed")))
    diff = F.array_compact(F.array(*[
        F.when(F.col("sk_t1").isNotNull() & F.col("sk_t2").isNotNull()
               & ~_same(F.col(f"__t1.{c}"), F.col(f"__t2.{c}")), F.lit(c))
        for c in spec.tracked]))
    return (j.withColumn("status", status).where(F.col("status").isNotNull())
            .select(*spec.key, "status", "sk_t1", "sk_t2",
                    F.when(F.col("status") == "changed", diff)
                    .otherwise(F.array().cast("array<string>")).alias("changed_columns")))


def _ordered(spec: DimensionSpec) -> Window:
    return Window.partitionBy(*spec.key).orderBy(F.col(spec.valid_from), F.col(spec.surrogate_key))


def attribute_change_log(dim: DataFrame, spec: DimensionSpec,
                         with_previous: bool = False) -> DataFrame:
    """One row per changed tracked column between consecutive versions of a key.

    Each key's versions are few (one per load at most), so the window per
    key stays small even for keys with many source rows.
    """
    w = _ordered(spec)
    sk = spec.surrogate_key
    cols = [*spec.key, F.lag(sk).over(w).alias("old_sk"), F.col(sk).alias("new_sk"),
            F.col(spec.valid_from).alias("changed_at")]
    for c in spec.tracked:
        cols += [F.lag(c).over(w).alias(f"__o_{c}"), F.col(c).alias(f"__n_{c}")]
        if with_previous:
            cols.append(F.lag(c, 2).over(w).alias(f"__p_{c}"))
    if with_previous:
        cols.append(F.lag(sk, 2).over(w).isNotNull().alias("__has_prev"))
    pairs = dim.select(*cols).where(F.col("old_sk").isNotNull())
    entries = []
    for c in spec.tracked:
        fields = [F.lit(c).alias("column_name"), F.col(f"__o_{c}").alias("old_value"),
                  F.col(f"__n_{c}").alias("new_value")]
        if with_previous:
            fields.append(F.col(f"__p_{c}").alias("previous_value"))
        entries.append(F.when(~_same(F.col(f"__o_{c}"), F.col(f"__n_{c}")), F.struct(*fields)))
    extra = ["__has_prev"] if with_previous else []
    return pairs.select(*spec.key, "old_sk", "new_sk", "changed_at", *extra,
                        F.inline(F.array_compact(F.array(*entries))))


def attribute_change_counts(log: DataFrame) -> DataFrame:
    """Changes per UTC calendar month of ``changed_at`` and column."""
    day = F.date_from_unix_date(
        F.floor(F.unix_micros(F.col("changed_at")) / F.lit(86_400_000_000)).cast("int"))
    month = F.trunc(day, "month")
    return (log.groupBy(month.alias("month"), "column_name")
            .agg(F.count(F.lit(1)).cast("long").alias("changes")))


def reverted_changes(dim: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Changes whose new value equals the column's value two versions back (NULL as '')."""
    log = attribute_change_log(dim, spec, with_previous=True)
    return (log.where(F.col("__has_prev") & _same(F.col("new_value"), F.col("previous_value")))
            .select(*spec.key, "column_name", "new_sk", "changed_at",
                    F.col("new_value").alias("value")))


def customers_by_region_as_of(dim: DataFrame, spec: DimensionSpec, ts: datetime,
                              key: str = "cust_id") -> DataFrame:
    snap = snapshot_as_of(dim, spec, ts)
    return (snap.groupBy("region", "country_name")
            .agg(F.countDistinct(key).cast("long").alias("customers")))


def most_versioned(dim: DataFrame, spec: DimensionSpec, top: int = 100) -> DataFrame:
    """The ``top`` keys with most versions (ties by key), ranked.

    Spark computes the top rows per partition and merges them, so only
    ``top`` rows per task travel.
    """
    key = spec.key[0]
    per = dim.groupBy(key).agg(
        F.count(F.lit(1)).cast("long").alias("versions"),
        F.min(spec.valid_from).alias("first_valid_from"),
        F.max(F.col(spec.flag) == F.lit(spec.current_value)).alias("has_current"),
    )
    top_rows = per.orderBy(F.col("versions").desc(), F.col(key).asc()).limit(top)
    w = Window.orderBy(F.col("versions").desc(), F.col(key).asc())
    return top_rows.select(F.row_number().over(w).cast("long").alias("rank"), key,
                           "versions", "first_valid_from",
                           F.coalesce(F.col("has_current"), F.lit(False)).alias("has_current"))


def versions_opened_per_run(dim: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Per run instant: versions opened (valid_from) and closed (valid_to)."""
    open_end = ts_literal(spec.open_end or OPEN_END)
    opened = dim.select(F.col(spec.valid_from).alias("run_ts"),
                        F.lit(1).alias("o"), F.lit(0).alias("c"))
    closed = (dim.where(F.col(spec.valid_to).isNotNull() & (F.col(spec.valid_to) != open_end))
              .select(F.col(spec.valid_to).alias("run_ts"), F.lit(0).alias("o"), F.lit(1).alias("c")))
    return (opened.unionByName(closed).where(F.col("run_ts").isNotNull())
            .groupBy("run_ts")
            .agg(F.sum("o").cast("long").alias("opened"), F.sum("c").cast("long").alias("closed")))


def dormant_current(dim: DataFrame, spec: DimensionSpec, source_keys: DataFrame) -> DataFrame:
    """Current versions whose key no source row mentions."""
    cur = current_snapshot(dim, spec)
    return (cur.join(source_keys.select(*spec.key).distinct(), list(spec.key), "left_anti")
            .select(*spec.key, spec.surrogate_key, spec.valid_from, *spec.carried))


def version_at(records: DataFrame, dim: DataFrame, spec: DimensionSpec,
               time_col: str) -> DataFrame:
    """Each record with the surrogate key of its key's version valid at ``time_col``.

    An as-of lookup that never pairs every record with every version: the
    distinct (key, time) probes and the version starts form one sequence per
    key, and a running ``last`` picks the latest version started at or before
    each probe (greatest surrogate key among equal starts). That version is
    the answer when it still covers the probe. Keys whose versions overlap,
    where a later start need not be the answer, are matched by interval on
    those keys alone. Records with a NULL time get NULL.
    """
    sk = spec.surrogate_key
    keys = list(spec.key)
    probes = records.where(F.col(time_col).isNotNull()).select(*keys, F.col(time_col).alias("__t")).distinct()
    versions = dim.select(*keys, sk, spec.valid_from, spec.valid_to)

    w_v = Window.partitionBy(*keys).orderBy(F.col(spec.valid_from), F.col(sk))
    prev_end = F.max(spec.valid_to).over(w_v.rowsBetween(Window.unboundedPreceding, -1))
    overlapping = (versions.select(*keys, spec.valid_from, prev_end.alias("__prev_end"))
                   .where(F.col("__prev_end") > F.col(spec.valid_from))
                   .select(*keys).distinct())

    v_events = versions.select(
        *keys, F.col(spec.valid_from).alias("__at"), F.lit(0).alias("__kind"),
        F.struct(F.col(sk).alias("sk"), F.col(spec.valid_to).alias("to")).alias("__v"))
    p_events = probes.select(
        *keys, F.col("__t").alias("__at"), F.lit(1).alias("__kind"),
        F.lit(None).cast(f"struct<sk:long,to:timestamp>").alias("__v"))
    w = (Window.partitionBy(*keys).orderBy(F.col("__at"), F.col("__kind"), F.col("__v.sk"))
         .rowsBetween(Window.unboundedPreceding, 0))
    swept = (v_events.unionByName(p_events)
             .withColumn("__c", F.last("__v", ignorenulls=True).over(w))
             .where(F.col("__kind") == 1)
             .select(*keys, F.col("__at").alias("__t"),
                     F.when(F.col("__c.to").isNull() | (F.col("__at") < F.col("__c.to")),
                            F.col("__c.sk")).alias(sk)))
    simple = swept.join(overlapping, keys, "left_anti")

    hard_probes = probes.join(overlapping, keys, "left_semi")
    hard_versions = versions.join(overlapping, keys, "left_semi")
    matched = (hard_probes.join(hard_versions, keys, "inner")
               .where(valid_at(spec, F.col("__t")))
               .groupBy(*keys, "__t").agg(F.max(sk).alias(sk)))
    hard = hard_probes.join(matched, [*keys, "__t"], "left")

    answers = simple.unionByName(hard.select(*keys, "__t", sk))
    return records.join(answers.withColumnRenamed("__t", time_col), [*keys, time_col], "left")


def amounts_then_and_now(records: DataFrame, dim: DataFrame, spec: DimensionSpec, time: str, amount: str,
                         group: str) -> DataFrame:
    """(month, ``group``, then, now): records and amounts by their key's group at the time, and by its group today.

    Months are UTC calendar months of ``time``; records without a time have none.
    ``then`` and ``now`` are structs of ``rows`` and ``amount``. Records of keys
    without a version count under a NULL group; NULL amounts add nothing.
    """
    sk = spec.surrogate_key
    groups = dim.select(sk, F.col(group).alias("group_then"))
    today = (current_snapshot(dim, spec).groupBy(*spec.key).agg(F.max_by(group, sk).alias("group_now")))
    placed = version_at(records, dim, spec, time).join(groups, sk, "left").join(today, list(spec.key), "left")
    day = F.date_from_unix_date(F.floor(F.unix_micros(time) / F.lit(86_400_000_000)).cast("int"))
    sums = (placed.groupBy(F.trunc(day, "month").alias("month"), "group_then", "group_now")
            .agg(F.count("*").alias("rows"), F.coalesce(F.sum(amount), F.lit(0)).alias("amount")))
    value = F.struct("rows", "amount")
    sides = F.explode(F.array(F.struct(F.col("group_then").alias(group), value.alias("then"), F.lit(None).alias("now")),
                              F.struct(F.col("group_now").alias(group), F.lit(None).alias("then"), value.alias("now"))))

    def total(side: str) -> Column:
        return F.struct(*[F.coalesce(F.sum(f"side.{side}.{c}"), F.lit(0)).alias(c) for c in ("rows", "amount")]).alias(side)

    return sums.select("month", sides.alias("side")).groupBy("month", f"side.{group}").agg(total("then"), total("now"))
