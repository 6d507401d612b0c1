"""Stored dimensions of older shape, and layer tables queried by name."""

from __future__ import annotations

from pyspark.sql import functions as F

from dimflow.plans import customer
from dimflow.plans.catalog import trace_customers_through_layers
from dimflow.sources.store import read_dimension
from dimflow.spec import CUSTOMER_SPEC
from tests.rows import dim, ts, version


def test_an_end_stored_as_a_date_reads_as_midnight_utc(spark, scratch):
    rows = dim(spark, [version(1, "a"), version(2, "a", "N", valid_to=ts(2025, 3, 4, 5))])
    rows.withColumn("valid_to", F.to_date("valid_to")).write.parquet(f"{scratch}/older")
    read = read_dimension(spark, f"{scratch}/older", CUSTOMER_SPEC)
    assert read.schema == rows.schema
    ends = read.orderBy("customer_sk").select(F.unix_seconds("valid_to")).collect()
    assert [r[0] for r in ends] == [ts(9999, 12, 31).timestamp(), ts(2025, 3, 4).timestamp()]
    assert read_dimension(spark, f"{scratch}/absent", CUSTOMER_SPEC) is None


def test_every_delivered_customer_has_one_outcome(spark, scratch, small):
    trace = trace_customers_through_layers(spark, small, root=scratch)
    outcomes = {r.outcome: r["count"] for r in trace.groupBy("outcome").count().collect()}
    merge = customer.merge_stats(spark, small).first()
    assert [outcomes.get(k, 0) for k in ("new", "changed", "unchanged")] == [
        merge.new_rows, merge.changed_rows, merge.unchanged_rows]
    assert trace.agg(F.sum("bronze_rows")).first()[0] == spark.table("bronze_customers").count()
