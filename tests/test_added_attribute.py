"""A tracked column that joins a dimension in use."""

from __future__ import annotations

from datetime import date

from pyspark.sql import functions as F

from dimflow.operators.scd2 import scd2_merge
from dimflow.plans import customer
from dimflow.spec import CUSTOMER_SPEC
from tests.rows import dim, ts, version
from tests.test_plans import plan_of

SPEC = CUSTOMER_SPEC.with_(tracked=(*CUSTOMER_SPEC.tracked, "country_code"), added=("country_code",))


def _load(versions, codes: dict, run_ts, last_key, first="Ana"):
    """Merge one made-up record for each customer in ``codes``, equal to its version but for the country code."""
    spark = versions.sparkSession
    rows = dim(spark, [version(0, key, first=first) for key in codes])
    code = F.create_map(*[F.lit(x) for pair in codes.items() for x in pair])[F.col("cust_id")]
    return scd2_merge(versions, rows.withColumn("country_code", code).select(*SPEC.attributes), SPEC, run_ts, last_key).dimension


def test_a_new_column_is_filled_in_first_and_opens_versions_later(spark):
    versions = dim(spark, [version(1, "a", "N", ts(2024, 1, 1), ts(2025, 1, 1)), version(2, "a"), version(3, "b"), version(4, "c")])
    versions = versions.withColumn("country_code", F.lit(None).cast("string")).select(*SPEC.columns)
    filled = _load(versions, {"a": "AA", "b": "BB"}, ts(2026, 1, 1), 4).checkpoint()
    assert {(r.customer_sk, r.country_code) for r in filled.collect()} == {(1, None), (2, "AA"), (3, "BB"), (4, None)}
    assert filled.drop("country_code").exceptAll(versions.drop("country_code")).isEmpty()

    moved = _load(filled, {"a": "AA", "b": "XX", "c": None}, ts(2026, 1, 2), 4).checkpoint()
    assert {(r.customer_sk, r.cust_id, r.country_code, r.current_flag) for r in moved.collect()} == {
        (1, "a", None, "N"), (2, "a", "AA", "Y"), (3, "b", "BB", "N"), (4, "c", None, "Y"), (5, "b", "XX", "Y")}

    renamed = _load(moved, {"c": "CC"}, ts(2026, 1, 3), 5, first="Eva")
    assert {(r.country_code, r.current_flag) for r in renamed.where("cust_id = 'c'").collect()} == {(None, "N"), ("CC", "Y")}


def test_filling_in_a_column_joins_the_dimension_no_more_often_than_a_usual_merge(spark):
    versions = dim(spark, [version(1, "a"), version(2, "b")]).withColumn("country_code", F.lit(None).cast("string"))
    source = versions.withColumn("country_code", F.lit("AA")).select(*SPEC.attributes)
    usual = scd2_merge(versions, source, CUSTOMER_SPEC, ts(2026, 1, 1), 2).kept
    filled = scd2_merge(versions, source, SPEC, ts(2026, 1, 1), 2).kept
    joins = [plan_of(df, "simple").count("Join") for df in (usual, filled)]
    assert joins[0] == joins[1] > 0


def test_the_new_column_alone_opens_no_version_in_the_first_load(spark, small, scratch):
    days = [date(2026, 1, 1)]
    usual = customer.replay_deliveries_in_order(spark, small, f"{scratch}/usual", days)
    tracked = customer.track_another_attribute(spark, small, f"{scratch}/more", days)
    assert tracked.columns == SPEC.columns
    assert tracked.drop("country_code").exceptAll(usual).isEmpty() and tracked.count() == usual.count()
    assert not tracked.where("country_code IS NOT NULL").isEmpty()
    assert tracked.where("current_flag = 'N' AND valid_to < '2026-01-01' AND country_code IS NOT NULL").isEmpty()
