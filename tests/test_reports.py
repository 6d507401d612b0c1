"""Reports and feed profiles on small hand-worked inputs. All customers are made up."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from dimflow.operators import profiling, reporting
from dimflow.spec import CUSTOMER_HEADER
from dimflow.spec import CUSTOMER_SPEC as SPEC
from tests.rows import dim, line, lines, lookup, ts, version

JAN, FEB, MAR = ts(2025, 1, 1, 2), ts(2025, 2, 10, 2), ts(2025, 3, 5, 2)
D1, D2 = date(2026, 1, 6), date(2026, 1, 7)


@pytest.fixture(scope="module")
def history(spark):
    """Customer 1 changes the email and changes it back, 2 is new in February, 3 ends there."""
    return dim(spark, [
        version(1, "1", "N", JAN, FEB, email="a@example.com"),
        version(2, "1", "N", FEB, MAR, email="b@example.com"),
        version(3, "1", "Y", MAR, email="a@example.com"),
        version(4, "2", "Y", FEB, country_name=None, region=None),
        version(5, "3", "N", JAN, FEB)])


@pytest.fixture(scope="module")
def feed(spark):
    first = lines(spark, [line("1", updated="2026-01-05")] * 2).withColumn("business_date", F.lit(D1))
    second = lines(spark, [line("1", updated="2026-01-03"), line("2", updated="2026-01-04", country=" zz")])
    return (first.unionByName(second.withColumn("business_date", F.lit(D2)))
            .withColumn("file_id", F.dayofmonth("business_date").cast("long")))


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=str)


def test_versions_are_numbered_in_time_order(spark, history):
    got = rows(reporting.version_history(history, SPEC), "customer_sk", "version_number", "version_count")
    assert got == [(1, 1, 3), (2, 2, 3), (3, 3, 3), (4, 1, 1), (5, 1, 1)]


def test_a_snapshot_holds_the_versions_that_start_at_its_instant(spark, history):
    assert rows(reporting.snapshot_as_of(history, SPEC, FEB), "customer_sk") == [(2,), (4,)]


def test_snapshots_differ_by_added_removed_and_changed_customers(spark, history):
    got = reporting.changes_between_snapshots(history, SPEC, ts(2025, 2, 1), ts(2025, 2, 20))
    assert rows(got, "cust_id", "status", "sk_t1", "sk_t2", "changed_columns") == [
        ("1", "changed", 1, 2, ["email"]), ("2", "added", None, 4, []), ("3", "removed", 5, None, [])]


def test_change_log_counts_and_returning_values(spark, history):
    log = reporting.attribute_change_log(history, SPEC)
    assert rows(log, "old_sk", "new_sk", "column_name", "old_value", "new_value") == [
        (1, 2, "email", "a@example.com", "b@example.com"), (2, 3, "email", "b@example.com", "a@example.com")]
    assert rows(reporting.attribute_change_counts(log), "month", "column_name", "changes") == [
        (date(2025, 2, 1), "email", 1), (date(2025, 3, 1), "email", 1)]
    assert rows(reporting.reverted_changes(history, SPEC), "cust_id", "new_sk", "value") == [("1", 3, "a@example.com")]


def test_rankings_regions_runs_and_dormant_customers(spark, history):
    assert rows(reporting.most_versioned(history, SPEC, 2), "rank", "cust_id", "versions", "has_current") == [
        (1, "1", 3, True), (2, "2", 1, True)]
    assert rows(reporting.customers_by_region_as_of(history, SPEC, ts(2025, 2, 20)), "region", "customers") == [
        ("North", 1), (None, 1)]
    assert rows(reporting.versions_opened_per_run(history, SPEC), F.month("run_ts"), "opened", "closed") == [
        (1, 2, 0), (2, 2, 2), (3, 1, 1)]
    mentioned = spark.createDataFrame([("1",), ("3",)], "cust_id string")
    assert rows(reporting.dormant_current(history, SPEC, mentioned), "customer_sk") == [(4,)]


def test_feed_profiles(spark, history, feed):
    late = profiling.late_records(feed)
    assert rows(late, "cust_id", "business_date", F.to_date("updated_at"), F.to_date("prior_max_updated_at")) == [
        ("1", D2, date(2026, 1, 3), date(2026, 1, 5))]
    assert rows(profiling.duplicate_key_groups(feed), "business_date", "cust_id", "rows", "distinct_states") == [
        (D1, "1", 2, 1)]
    known = history.where("cust_id = '2'")
    assert rows(profiling.keys_per_delivery(feed, known), "*") == [(D1, 2, 1, 1), (D2, 2, 2, 0)]
    assert rows(profiling.unmatched_codes(feed, lookup(spark)), "*") == [("ZZ", 1, 1)]


def test_landing_files_are_screened(spark, feed):
    files = spark.createDataFrame(
        [(6, "a.csv", D1, ts(2026, 1, 7), 2, CUSTOMER_HEADER), (7, "b.csv", D2, ts(2026, 1, 8), 3, "phone,email"),
         (8, "a.csv", D1, ts(2026, 1, 9), 0, CUSTOMER_HEADER)],
        "file_id long, file_name string, business_date date, landed_at timestamp, declared_rows long, header string")
    got = profiling.screen_files(files, feed)
    assert rows(got, "file_id", "actual_rows", "header_ok", "relanded", "count_ok") == [
        (6, 2, True, False, True), (7, 2, False, False, False), (8, 0, True, True, True)]
