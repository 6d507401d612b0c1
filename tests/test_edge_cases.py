"""One test per edge case of cleaning, change detection, keys, gate and store."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from dimflow.functions.hashing import row_hash, strict_hash
from dimflow.operators import changes, quality, reporting, scd2, tracking
from dimflow.operators.clean import (
    DuplicateLookupCodeError, build_silver, check_unique_codes, clean_lookup,
)
from dimflow.plans.layers import CustomerTables, LayerPaths, bronze_layer, gold_load
from dimflow.sources.files import read_csv_raw
from dimflow.sources.store import DimensionStore, UncommittedRunError
from dimflow.spec import CUSTOMER_SPEC as SPEC
from tests.rows import OPEN, dim, line, lines, lookup, ts, version

T = ts(2026, 2, 1, 2)


def silver_of(spark, rows, run_ts=T, lk=None):
    lk = clean_lookup(lk if lk is not None else lookup(spark))
    return build_silver(lines(spark, rows), lk, run_ts, check_unique_codes(lk))


def merge(spark, d, rows, strict=False, last_key=None):
    src = silver_of(spark, rows)
    k = last_key if last_key is not None else tracking.last_key_value(None, d, SPEC, spark)
    m = scd2.scd2_merge(d, src, SPEC, T, k, strict=strict)
    out = m.dimension.orderBy("customer_sk").collect()
    stats = m.stats().collect()[0].asDict()
    return out, stats


def test_null_and_empty_are_equal_but_case_is_a_change(spark):
    d = dim(spark, [version(1, "1", state=None), version(2, "2")])
    _, stats = merge(spark, d, [line("1", state=" "), line("2", email="ANA@example.com")])
    assert (stats["unchanged_rows"], stats["changed_rows"]) == (1, 1)


def test_separator_shift_is_invisible_unless_strict(spark):
    df = spark.createDataFrame([("a|", "b"), ("a", "|b")], "first_name string, last_name string")
    cols = ["first_name", "last_name"]
    default = {r[0] for r in df.select(row_hash(cols)).collect()}
    strict = {r[0] for r in df.select(strict_hash(cols)).collect()}
    assert len(default) == 1 and len(strict) == 2


def test_strict_digest_tells_null_from_empty(spark):
    df = spark.createDataFrame([(None,), ("",)], "first_name string")
    assert df.select(strict_hash(["first_name"])).distinct().count() == 2
    assert df.select(row_hash(["first_name"])).distinct().count() == 1


def test_ties_on_time_have_one_winner_whatever_the_input_order(spark):
    rows = [line("7", first=name, updated="2026-01-05") for name in ("Bea", "Zed", "Max", "Ann")]
    winners = set()
    for parts, order in ((1, rows), (3, rows[::-1]), (4, rows[1:] + rows[:1])):
        lk = clean_lookup(lookup(spark))
        src = build_silver(lines(spark, order).repartition(parts), lk, T, 3)
        winners.add(src.collect()[0].first_name)
    assert winners == {"Zed"}


def test_padded_key_is_another_customer_and_null_keys_fail_the_gate(spark):
    src = silver_of(spark, [line("1"), line(" 1")])
    assert sorted(r.cust_id for r in src.collect()) == [" 1", "1"]
    nulls = silver_of(spark, [line(None), line(None, first="Bo")])
    assert nulls.count() == 1
    loaded = scd2.initial_load(nulls, SPEC, T)
    with pytest.raises(quality.QualityGateError) as err:
        quality.quality_gate(loaded, SPEC)
    assert (err.value.check, err.value.violations) == ("null_business_key", 1)


def test_keys_follow_text_order_and_pass_32_bits(spark):
    d = dim(spark, [version(1, "0")])
    out, _ = merge(spark, d, [line("2"), line("10")], last_key=2_147_483_647)
    keys = {r.cust_id: r.customer_sk for r in out if r.current_flag == "Y"}
    assert keys["10"] == 2_147_483_648 and keys["2"] == 2_147_483_649


def test_older_record_in_a_later_batch_becomes_current(spark):
    d = dim(spark, [version(1, "5", updated=ts(2026, 1, 20))])
    out, stats = merge(spark, d, [line("5", first="Old", updated="2026-01-02")])
    assert stats["changed_rows"] == 1
    current = [r for r in out if r.current_flag == "Y"]
    assert current[0].first_name == "Old"


def test_only_source_time_moving_leaves_the_row_untouched(spark):
    before = version(1, "5", updated=ts(2026, 1, 1))
    out, stats = merge(spark, dim(spark, [before]), [line("5", updated="2026-01-30")])
    assert stats["unchanged_rows"] == 1
    assert out[0].updated_at.replace(tzinfo=OPEN.tzinfo) == ts(2026, 1, 1)
    assert out[0].load_date.replace(tzinfo=OPEN.tzinfo) == before[15]


def test_absent_key_stays_current(spark):
    out, _ = merge(spark, dim(spark, [version(1, "5"), version(2, "6")]), [line("6")])
    assert {r.cust_id: r.current_flag for r in out} == {"5": "Y", "6": "Y"}


def test_unknown_code_gives_nulls_and_a_renamed_country_versions_its_customers(spark):
    src = silver_of(spark, [line("1", country="ZZ"), line("2", country=" aa ")])
    got = {r.cust_id: (r.country_name, r.region) for r in src.collect()}
    assert got == {"1": (None, None), "2": ("Avalon", "North")}
    renamed = lookup(spark, [("AA", "Avalonia", "North")])
    d = dim(spark, [version(1, "1"), version(2, "2")])
    src2 = silver_of(spark, [line("1"), line("2")], lk=renamed)
    m = scd2.scd2_merge(d, src2, SPEC, T, 2)
    assert m.stats().collect()[0]["changed_rows"] == 2


def test_repeated_lookup_code_fails_before_the_join(spark):
    lk = clean_lookup(lookup(spark, [("xx", "One", "R"), (" XX", "Two", "R")]))
    with pytest.raises(DuplicateLookupCodeError):
        check_unique_codes(lk)


def test_unreadable_time_loses_to_a_dated_row(spark):
    src = silver_of(spark, [line("3", first="Junk", updated="junk"), line("3", first="Dated", updated="2026-01-02")])
    row = src.collect()[0]
    assert row.first_name == "Dated"
    only_junk = silver_of(spark, [line("4", updated="2026-02-30")]).collect()[0]
    assert only_junk.updated_at is None


def test_flag_values_other_than_y_and_n_fail_the_gate(spark):
    d = dim(spark, [version(1, "1", flag="y"), version(2, "2", flag=None)])
    with pytest.raises(quality.QualityGateError) as err:
        quality.quality_gate(d, SPEC)
    assert (err.value.check, err.value.violations) == ("bad_current_flag", 2)


def test_repeated_surrogate_key_and_double_current_are_counted_once(spark):
    d = dim(spark, [version(1, "1"), version(1, "2", flag="N", valid_to=ts(2025, 6, 1)),
                    version(1, "3", flag="N", valid_to=ts(2025, 6, 1)),
                    version(2, "4"), version(3, "4"), version(4, "5", flag="N", valid_to=ts(2025, 6, 1))])
    report = {r.check_name: (r.violations, r.passed) for r in quality.check_report(d, SPEC).collect()}
    assert report == {"null_business_key": (0, True), "duplicate_surrogate_key": (1, False),
                      "multiple_current": (1, False), "bad_current_flag": (0, True)}


def test_failed_gate_commits_nothing(spark, scratch):
    bad = dim(spark, [version(1, "1"), version(1, "2")])
    bad.write.parquet(f"{scratch}/seed")
    store = DimensionStore(f"{scratch}/gold", SPEC, seed_dimension=f"{scratch}/seed")
    with pytest.raises(quality.QualityGateError):
        gold_load(spark, silver_of(spark, [line("3")]), store, T)
    assert store.runs(spark) == []
    assert not os.path.exists(f"{scratch}/gold/dimension")


def test_boundary_instant_selects_only_the_newer_version(spark):
    t = ts(2025, 6, 1, 2)
    d = dim(spark, [version(1, "1", flag="N", valid_from=ts(2025, 1, 1), valid_to=t),
                    version(2, "1", valid_from=t)])
    assert [r.customer_sk for r in reporting.snapshot_as_of(d, SPEC, t).collect()] == [2]


def test_last_key_uses_the_greater_of_tracker_and_dimension(spark):
    d = dim(spark, [version(7, "1")])
    tracker = spark.createDataFrame(
        [("dim_customer", 1, 5, None, ts(2025, 1, 1)), ("dim_other", 1, 99, None, ts(2025, 1, 1)),
         ("dim_customer ", 1, 50, None, ts(2025, 1, 1))],
        "table_name string, processed_rows long, last_surrogate_id long, "
        "last_source_updated_at timestamp, load_date timestamp")
    assert tracking.last_key_value(tracker, d, SPEC, spark) == 7
    assert tracking.last_key_value(tracker.where("false"), d, SPEC, spark) == 7
    assert tracking.last_key_value(None, d, SPEC, spark) == 7
    ahead = tracker.union(spark.createDataFrame([("dim_customer", 1, 12, None, ts(2025, 1, 2))], tracker.schema))
    assert tracking.last_key_value(ahead, d, SPEC, spark) == 12
    assert tracking.last_key_value(None, None, SPEC, spark) == 0


def test_interrupted_load_is_invisible_and_a_rerun_completes(spark, scratch):
    store = DimensionStore(f"{scratch}/gold", SPEC)
    gold_load(spark, silver_of(spark, [line("1")]).checkpoint(), store, ts(2026, 1, 2, 2))
    src = silver_of(spark, [line("1", first="New"), line("2")]).checkpoint()
    with pytest.raises(UncommittedRunError):
        gold_load(spark, src, store, T, stop_before_commit=True)
    assert store.read(spark).count() == 1
    gold_load(spark, src, store, T)
    rows = store.read(spark).orderBy("customer_sk").collect()
    assert [(r.customer_sk, r.cust_id, r.current_flag) for r in rows] == [
        (1, "1", "N"), (2, "1", "Y"), (3, "2", "Y")]
    assert store.tracker(spark).count() == 2


def test_corrupt_committed_dimension_raises_instead_of_starting_over(spark, scratch):
    store = DimensionStore(f"{scratch}/gold", SPEC)
    counts = gold_load(spark, silver_of(spark, [line("1")]).checkpoint(), store, ts(2026, 1, 2, 2))
    path = counts["dimension_path"].replace("file:", "")
    for root, _, files in os.walk(path):
        for f in files:
            if f.endswith(".parquet"):
                with open(os.path.join(root, f), "wb") as fh:
                    fh.write(b"not parquet")
    with pytest.raises(Exception):
        gold_load(spark, silver_of(spark, [line("2")]).checkpoint(), store, T)
    assert store.tracker(spark).count() == 1


def test_empty_batch_changes_nothing_and_records_zero_rows(spark, scratch):
    store = DimensionStore(f"{scratch}/gold", SPEC)
    empty = silver_of(spark, [line("1")]).where("false")
    gold_load(spark, empty, store, ts(2026, 1, 2, 2))
    assert store.read(spark).count() == 0
    gold_load(spark, silver_of(spark, [line("1")]).checkpoint(), store, ts(2026, 1, 3, 2))
    gold_load(spark, empty, store, T)
    assert store.read(spark).count() == 1
    rows = store.tracker(spark).orderBy("load_date").collect()
    assert [r.processed_rows for r in rows] == [0, 1, 0]
    assert rows[0].last_source_updated_at is None


def test_reordered_csv_header_fails_the_read(spark, scratch):
    os.makedirs(f"{scratch}/landing")
    header = "cust_id,first_name,last_name,email,phone,address,city,state,country_code,postal_code,updated_at"
    swapped = header.replace("email,phone", "phone,email")
    with open(f"{scratch}/landing/a.csv", "w") as fh:
        fh.write(header + "\n1,Ana,Ito,a@example.com,+1,1 Elm,Lake,LS,AA,00000,2026-01-01\n")
    assert read_csv_raw(spark, f"{scratch}/landing").collect()[0].postal_code == "00000"
    with open(f"{scratch}/landing/b.csv", "w") as fh:
        fh.write(swapped + "\n2,Bo,Ito,+1,b@example.com,1 Elm,Lake,LS,AA,00000,2026-01-01\n")
    with pytest.raises(Exception):
        read_csv_raw(spark, f"{scratch}/landing").collect()


def test_missing_landing_location_fails_before_bronze(spark, scratch):
    tables = CustomerTables(feed=f"{scratch}/nope/feed", files=f"{scratch}/nope/files",
                            lookup=f"{scratch}/nope/lookup")
    out = LayerPaths(f"{scratch}/run")
    with pytest.raises(FileNotFoundError):
        bronze_layer(spark, tables, out, T)
    assert not os.path.exists(f"{scratch}/run")


def test_merging_the_same_batch_again_adds_nothing(spark):
    d = dim(spark, [version(1, "1"), version(2, "2")])
    src = silver_of(spark, [line("1", first="New"), line("3")])
    m1 = scd2.scd2_merge(d, src, SPEC, T, 2)
    once = m1.dimension.checkpoint()
    m2 = scd2.scd2_merge(once, src, SPEC, ts(2026, 3, 1), 4)
    twice = m2.dimension.collect()
    assert sorted(map(tuple, twice)) == sorted(map(tuple, once.collect()))
    per_key = once.where("current_flag = 'Y'").groupBy("cust_id").count()
    assert per_key.where("count > 1").count() == 0


def test_fused_merge_equals_the_merge_from_separate_operators(spark):
    d = dim(spark, [version(1, "1"), version(2, "2"), version(3, "3", flag="N", valid_to=ts(2025, 3, 1)),
                    version(4, "4")])
    src = silver_of(spark, [line("1", first="New"), line("2"), line("3"), line("5")])
    m = scd2.scd2_merge(d, src, SPEC, T, 4)
    fused = sorted(map(tuple, m.dimension.collect()))
    parts = sorted(map(tuple, scd2.merge_by_parts(d, src, SPEC, T, 4).collect()))
    assert fused == parts


@pytest.mark.parametrize("second", ["Ana", "Older"])
def test_a_changed_key_with_two_open_versions_keeps_one(spark, second):
    d = dim(spark, [version(1, "1", first=second), version(2, "1", first="Old"), version(3, "2"), version(4, "2")])
    src = silver_of(spark, [line("1"), line("2")])
    m = scd2.scd2_merge(d, src, SPEC, T, 4)
    rows = m.dimension.collect()
    assert {r.customer_sk: r.current_flag for r in rows} == {1: "N", 2: "N", 3: "Y", 4: "Y", 5: "Y"}
    stats = m.stats().collect()[0]
    assert (stats.new_rows, stats.changed_rows, stats.unchanged_rows) == (0, 1, 1)
    assert sorted(map(tuple, rows)) == sorted(map(tuple, scd2.merge_by_parts(d, src, SPEC, T, 4).collect()))


def test_match_current_has_null_same_without_a_current_version(spark):
    d = dim(spark, [version(1, "1"), version(2, "2", flag="N", valid_to=ts(2025, 3, 1))])
    src = silver_of(spark, [line("1"), line("2")])
    cur = changes.split_current_history(d, SPEC)[0]
    got = {r.cust_id: (r.customer_sk, r.same) for r in changes.match_current(src, cur, SPEC).collect()}
    assert got == {"1": (1, True), "2": (None, None)}


def test_strict_merge_sees_a_value_moved_across_a_separator(spark):
    d = dim(spark, [version(1, "1", first="a|", email="b")])
    _, loose = merge(spark, d, [line("1", first="a|", email="b")], strict=False)
    assert loose["unchanged_rows"] == 1
    d2 = spark.createDataFrame([version(1, "1", first="a|")], d.schema).withColumn("last_name", F.lit("b"))
    rows = [line("1", first="a", last="|b")]
    _, default = merge(spark, d2, rows)
    _, strict = merge(spark, d2, rows, strict=True)
    assert default["unchanged_rows"] == 1 and strict["changed_rows"] == 1


def test_null_open_end_spec_leaves_open_versions_without_an_end(spark):
    spec = SPEC.with_(open_end=None)
    d = dim(spark, [version(1, "1", valid_to=None), version(2, "2", valid_to=None)])
    src = silver_of(spark, [line("1", first="New"), line("2"), line("3")])
    m = scd2.scd2_merge(d, src, spec, T, 2)
    rows = {(r.cust_id, r.current_flag): r.valid_to for r in m.dimension.collect()}
    assert rows[("1", "N")] is not None
    assert all(v is None for (k, flag), v in rows.items() if flag == "Y")
    assert len([1 for (_, flag) in rows if flag == "Y"]) == 3


def test_lookup_rows_without_a_code_are_not_repeats(spark):
    lk = clean_lookup(lookup(spark, [(None, "One", "R"), (None, "Two", "R"), ("AA", "Avalon", "North")]))
    assert check_unique_codes(lk) == 3


def test_version_at_matches_brute_force_with_gaps_overlaps_and_boundaries(spark):
    # Key 1: abutting versions; key 2: a gap; key 3: overlapping versions.
    d = dim(spark, [
        version(1, "1", flag="N", valid_from=ts(2025, 1, 1), valid_to=ts(2025, 2, 1)),
        version(2, "1", valid_from=ts(2025, 2, 1)),
        version(3, "2", flag="N", valid_from=ts(2025, 1, 1), valid_to=ts(2025, 1, 10)),
        version(4, "2", valid_from=ts(2025, 1, 20)),
        version(5, "3", flag="N", valid_from=ts(2025, 1, 1), valid_to=ts(2025, 3, 1)),
        version(6, "3", flag="N", valid_from=ts(2025, 1, 15), valid_to=ts(2025, 1, 20)),
        version(7, "3", valid_from=ts(2025, 2, 1)),
    ])
    probes = [(k, t) for k in ("1", "2", "3", "4") for t in (
        ts(2024, 12, 31), ts(2025, 1, 1), ts(2025, 1, 12), ts(2025, 1, 16), ts(2025, 1, 20),
        ts(2025, 2, 1), ts(2025, 2, 15), ts(2025, 3, 1), ts(2026, 1, 1))]
    records = spark.createDataFrame([(i, k, t) for i, (k, t) in enumerate(probes)],
                                    "file_id long, cust_id string, updated_at timestamp")
    got = {(r.cust_id, r.updated_at.replace(tzinfo=OPEN.tzinfo)): r.customer_sk
           for r in reporting.version_at(records, d, SPEC, "updated_at").collect()}
    versions = [tuple(r) for r in d.select("customer_sk", "cust_id", "valid_from", "valid_to").collect()]

    def brute(k, t):
        hits = [sk for sk, key, f, e in versions
                if key == k and f.replace(tzinfo=OPEN.tzinfo) <= t < e.replace(tzinfo=OPEN.tzinfo)]
        return max(hits) if hits else None

    assert got == {(k, t): brute(k, t) for k, t in probes}
