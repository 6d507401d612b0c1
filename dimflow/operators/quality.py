"""Quality checks on a dimension, and the gate that guards a commit.

All four checks are computed by one job (``check_report``); the gate then
raises on the first failing check in a fixed order, before anything is
written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dimflow.spec import DimensionSpec

NULL_KEY = "null_business_key"
DUPLICATE_SK = "duplicate_surrogate_key"
MULTIPLE_CURRENT = "multiple_current"
BAD_FLAG = "bad_current_flag"
CHECK_ORDER = (NULL_KEY, DUPLICATE_SK, MULTIPLE_CURRENT, BAD_FLAG)


class QualityGateError(RuntimeError):
    def __init__(self, check: str, violations: int):
        super().__init__(f"quality check {check} failed with {violations} violation(s)")
        self.check = check
        self.violations = violations


def _one(check: str, violations) -> DataFrame:
    return violations.select(F.lit(check).alias("check_name"),
                             F.col("v").cast("long").alias("violations"))


def check_not_null(df: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Rows, history included, with a NULL business key."""
    nulls = F.lit(False)
    for k in spec.key:
        nulls = nulls | F.col(k).isNull()
    return _one(NULL_KEY, df.agg(F.count(F.when(nulls, 1)).alias("v")))


def check_unique(df: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Surrogate key values carried by two or more rows (NULL counts as a value)."""
    per = df.groupBy(spec.surrogate_key).agg(F.count(F.lit(1)).alias("n"))
    return _one(DUPLICATE_SK, per.agg(F.count(F.when(F.col("n") > 1, 1)).alias("v")))


def check_single_current(df: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Business keys with two or more rows whose flag is exactly the current value."""
    cur = df.where(F.col(spec.flag) == F.lit(spec.current_value))
    per = cur.groupBy(*spec.key).agg(F.count(F.lit(1)).alias("n"))
    return _one(MULTIPLE_CURRENT, per.agg(F.count(F.when(F.col("n") > 1, 1)).alias("v")))


def check_flag_values(df: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Rows whose flag is neither the current nor the closed value (NULL included)."""
    ok = F.col(spec.flag).isin(spec.current_value, spec.closed_value)
    return _one(BAD_FLAG, df.agg(F.count(F.when(~F.coalesce(ok, F.lit(False)), 1)).alias("v")))


def check_metrics(df: DataFrame, spec: DimensionSpec) -> DataFrame:
    """One row with a finding for every check, plus row totals.

    Columns: one per check name, ``rows``, ``current_rows`` and ``max_key``. A
    check's column is 0 exactly if it passes; ``violation_counts`` turns
    findings into counts of violations. To shuffle little, surrogate keys are
    compared in blocks of 64, one bit for each, and business keys by their hash.
    """
    nulls = F.lit(False)
    for k in spec.key:
        nulls = nulls | F.col(k).isNull()
    flag_ok = F.coalesce(F.col(spec.flag).isin(spec.current_value, spec.closed_value), F.lit(False))
    is_cur = F.coalesce(F.col(spec.flag) == F.lit(spec.current_value), F.lit(False))
    sk = F.col("sk").cast("long")
    blocks = (df.select(F.col(spec.surrogate_key).alias("sk"), nulls.alias("no_key"), (~flag_ok).alias("bad_flag"), is_cur.alias("is_cur"))
              .groupBy(F.shiftright(sk, 6).alias("block"))
              .agg(F.count(F.lit(1)).alias("n"), F.bit_or(F.expr("shiftleft(1L, CAST(sk & 63 AS INT))")).alias("seen"),
                   F.count_if("no_key").alias("nulls"), F.count_if("bad_flag").alias("bad"),
                   F.count_if("is_cur").alias("cur"), F.max("sk").alias("top")))
    # Rows without a surrogate key form one block, and count as one value.
    surplus = F.col("n") - F.coalesce(F.bit_count("seen"), F.lit(1))
    sums = {NULL_KEY: F.col("nulls"), BAD_FLAG: F.col("bad"), "rows": F.col("n"), "current_rows": F.col("cur"), DUPLICATE_SK: surplus}
    totals = blocks.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(name) for name, c in sums.items()], F.max("top").alias("max_key"))
    multi = (df.where(is_cur).groupBy(F.xxhash64(*spec.key).alias("hash")).agg(F.count(F.lit(1)).alias("n"))
             .agg(F.count_if(F.col("n") > 1).alias(MULTIPLE_CURRENT)))
    return totals.crossJoin(multi)


def violation_counts(metrics: dict, df: DataFrame, spec: DimensionSpec) -> dict:
    """``metrics`` of ``df`` with exact counts of violations where keys seem to repeat."""
    exact = {DUPLICATE_SK: check_unique, MULTIPLE_CURRENT: check_single_current}
    return metrics | {c: check(df, spec).first()["violations"] for c, check in exact.items() if metrics[c]}


def check_report(df: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Four rows in check order: check_name, violations, passed."""
    m = check_metrics(df, spec).drop(DUPLICATE_SK, MULTIPLE_CURRENT)
    for name, check in ((DUPLICATE_SK, check_unique), (MULTIPLE_CURRENT, check_single_current)):
        m = m.crossJoin(check(df, spec).select(F.col("violations").alias(name)))
    entries = F.array(*[F.struct(F.lit(i).alias("o"), F.lit(c).alias("check_name"),
                                 F.col(c).cast("long").alias("violations"))
                        for i, c in enumerate(CHECK_ORDER)])
    return (m.select(F.inline(entries)).orderBy("o")
            .select("check_name", "violations", (F.col("violations") == 0).alias("passed")))


def raise_on_failure(metrics: dict) -> list[tuple[str, int]]:
    """Raise ``QualityGateError`` for the first failing check in check order."""
    result = [(c, int(metrics[c])) for c in CHECK_ORDER]
    for check, violations in result:
        if violations:
            raise QualityGateError(check, violations)
    return result


def quality_gate(df: DataFrame, spec: DimensionSpec) -> list[tuple[str, int]]:
    """Compute every check in one job; raise on the first failure in check order.

    Only one row of counts reaches the driver.
    """
    return raise_on_failure(violation_counts(check_metrics(df, spec).collect()[0].asDict(), df, spec))


class ReconciliationError(RuntimeError):
    pass


def reconcile(counts: DataFrame) -> DataFrame:
    """Add ``source_balanced`` and ``target_balanced`` to a one-row count frame."""
    return counts.select(
        "source_rows", "new_rows", "changed_rows", "unchanged_rows", "before_rows", "after_rows",
        (F.col("source_rows") == F.col("new_rows") + F.col("changed_rows") + F.col("unchanged_rows"))
        .alias("source_balanced"),
        (F.col("after_rows") == F.col("before_rows") + F.col("new_rows") + F.col("changed_rows"))
        .alias("target_balanced"),
    )


def history_integrity(before: DataFrame, after: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Findings of a before/after comparison: lost, altered, gap, overlap.

    'lost': a before key (surrogate) absent after. 'altered': a closed before
    row whose columns differ after. Both come from one full outer join on
    the surrogate key. 'gap' / 'overlap': in a key's after rows ordered by
    (valid_from, surrogate key), a row ending before / after the next row
    starts; the finding names the earlier row.
    """
    sk = spec.surrogate_key
    key = spec.key[0]
    cols = spec.columns
    b = before.select(sk, F.struct(*[F.col(c) for c in cols]).alias("__b"))
    a = after.select(sk, F.struct(*[F.col(c) for c in cols]).alias("__a"))
    paired = b.join(a, sk, "full_outer").where(F.col("__b").isNotNull())
    issue = (F.when(F.col("__a").isNull(), F.lit("lost"))
             .when((F.col(f"__b.{spec.flag}") == F.lit(spec.closed_value))
                   & ~F.col("__b").eqNullSafe(F.col("__a")), F.lit("altered")))
    compared = (paired.withColumn("issue", issue).where(F.col("issue").isNotNull())
                .select(F.col(f"__b.{key}").alias(key), F.col(sk), "issue"))
    w = Window.partitionBy(*spec.key).orderBy(F.col(spec.valid_from), F.col(sk))
    nxt = after.select(*spec.key, sk, spec.valid_to,
                       F.lead(spec.valid_from).over(w).alias("__next"))
    seam = (F.when(F.col(spec.valid_to) < F.col("__next"), F.lit("gap"))
            .when(F.col(spec.valid_to) > F.col("__next"), F.lit("overlap")))
    seams = (nxt.where(F.col("__next").isNotNull()).withColumn("issue", seam)
             .where(F.col("issue").isNotNull())
             .select(F.col(key), F.col(sk), "issue"))
    return compared.unionByName(seams)
