"""Physical plan shape: pushdown, partial top-1, no Python, no single-task windows over rows."""

from __future__ import annotations

import contextlib
import io
import re
from datetime import date

import pytest

from dimflow.operators import changes, quality, relational, scd2
from dimflow.operators.clean import build_silver, clean_lookup
from dimflow.plans import customer
from dimflow.spec import CUSTOMER_SPEC as SPEC
from tests.conftest import data_dir
from tests.rows import dim, line, lines, lookup, ts, version

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas",
                "MapInPandas", "MapInArrow")
READ_ONLY_JOBS = [
    "tracked_row_hash", "match_current_versions", "new_records", "changed_records",
    "carry_forward_versions", "expire_changed_versions", "open_new_versions", "scd2_merge",
    "merge_stats", "history_integrity_check", "assign_surrogate_keys", "silver",
    "latest_record_per_customer", "feed_quality_profile", "key_whitespace_variants",
    "duplicate_key_groups", "distinct_keys_per_delivery", "late_arriving_records",
    "version_at_record_time", "changes_between_snapshots", "attribute_change_log",
    "reverted_changes", "most_versioned_customers", "rebuild_dimension_from_feed",
]


def plan_of(df, mode: str = "formatted") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode=mode)
    return out.getvalue()


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_no_python_in_the_plan(spark, small, name):
    text = plan_of(getattr(customer, name)(spark, small))
    assert not any(node in text for node in PYTHON_NODES)


@pytest.mark.parametrize("name", ["scd2_merge", "assign_surrogate_keys", "rebuild_dimension_from_feed"])
def test_numbering_never_sends_data_rows_to_one_task(spark, small, name):
    df = getattr(customer, name)(spark, small)
    text = plan_of(df, "simple")
    for fragment in re.split(r"Exchange SinglePartition", text)[1:]:
        head = fragment.split("\n")[1:4]
        assert any("__dimflow_pid" in h or "partial_" in h for h in head), head


def test_merge_reads_current_rows_with_a_pushed_filter(spark, small):
    text = plan_of(customer.scd2_merge(spark, small))
    assert "PushedFilters: [EqualNullSafe(current_flag,Y)]" in text
    assert "PushedFilters: [Not(EqualNullSafe(current_flag,Y))]" in text


def test_latest_record_is_cut_to_one_row_per_key_before_the_shuffle(spark, small):
    text = plan_of(customer.silver(spark, small), "simple")
    assert re.search(r"WindowGroupLimit .*Partial", text)


def test_silver_for_one_date_prunes_landed_files_at_the_scan(spark, small):
    day = date(2026, 1, 15)
    text = plan_of(customer.silver(spark, small, [day], customer.run_time(day)))
    assert "EqualTo(business_date,2026-01-15)" in text


def whole_dimension_shuffles(text: str) -> list[str]:
    """Shuffles of rows of the dimension that no broadcast join has cut to a batch first."""
    lines, found = text.split("\n"), []
    depth = [len(re.match(r"[\s:+\-|]*", row)[0]) for row in lines]
    for i, row in enumerate(lines):
        if "Exchange hashpartitioning" in row:
            below = []
            for k in range(i + 1, len(lines)):
                if depth[k] <= depth[i]:
                    break
                below.append(lines[k])
            nodes = "\n".join(below)
            if "customer_dim.parquet" in nodes and not re.search("BroadcastHashJoin .*(LeftSemi|Inner)", nodes):
                found.append(row)
    return found


@pytest.fixture
def small_batch(spark, scratch):
    """Two delivered customers against a dimension that is too large to broadcast."""
    rows = [line("10000001"), line("new")]
    build_silver(lines(spark, rows), clean_lookup(lookup(spark)), ts(2026, 2, 1, 2), 3).write.parquet(f"{scratch}/silver")
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "100k")
    yield spark.read.parquet(f"{scratch}/silver")
    spark.conf.set(key, before)


def test_a_small_batch_never_shuffles_the_dimension(spark, small_batch):
    dim = customer.dimension(spark, data_dir("sf0.1"))
    current, _ = changes.split_current_history(dim, SPEC)
    new = changes.new_records(small_batch, current, SPEC)
    changed = changes.changed_records(small_batch, current, SPEC)
    plain = small_batch.join(current.select("cust_id"), "cust_id", "left_anti")
    assert whole_dimension_shuffles(plan_of(plain, "simple"))  # what the operators avoid
    for df in (new, changed, changes.match_current(small_batch, current, SPEC),
               changes.judged_records(small_batch, current, SPEC),
               scd2.scd2_merge(dim, small_batch, SPEC, ts(2026, 2, 1, 2), 10**6).dimension):
        assert not whole_dimension_shuffles(plan_of(df, "simple"))


def test_a_merge_leaves_nothing_cached(spark, small):
    before = spark.sparkContext._jsc.getPersistentRDDs().size()
    customer.merge_stats(spark, small).collect()
    assert spark.sparkContext._jsc.getPersistentRDDs().size() == before


def test_few_keys_are_broadcast_whatever_the_size_of_their_table(spark, scratch, monkeypatch):
    spark.range(1000).write.parquet(f"{scratch}/keys")
    rows, few = spark.range(50), spark.read.parquet(f"{scratch}/keys").where("id < 10")
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "-1")
    try:
        assert "BroadcastHashJoin" in plan_of(relational.exclude_keys(rows, relational.small_side(few), ["id"]), "simple")
        monkeypatch.setattr(relational, "BROADCAST_KEYS", 9)
        assert "BroadcastHashJoin" not in plan_of(relational.exclude_keys(rows, relational.small_side(few), ["id"]), "simple")
    finally:
        spark.conf.set(key, before)


def test_the_gate_shuffles_surrogate_keys_in_blocks(spark):
    # Made-up versions: keys 1 to 640, -1, one missing, one that comes three times.
    rows = [version(k, f"c{i}") for i, k in enumerate([*range(1, 641), -1, None, 7, 7])]
    versions = dim(spark, rows)
    found = quality.check_metrics(versions, SPEC)
    assert "shiftright(" in plan_of(found, "simple")
    row = found.first().asDict()
    assert (row["rows"], row["max_key"], row[quality.MULTIPLE_CURRENT]) == (644, 640, 0)
    assert quality.violation_counts(row, versions, SPEC)[quality.DUPLICATE_SK] == 1
    unique = versions.where("customer_sk <> 7 OR customer_sk IS NULL")
    assert quality.check_metrics(unique, SPEC).first()[quality.DUPLICATE_SK] == 0
