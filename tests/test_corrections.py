"""Jobs that put data right, on hand-made rows and against SQL. All customers are made up."""

from __future__ import annotations

import pathlib

import pytest

from dimflow.operators import scd2
from dimflow.operators.change_feed import history_from_changes
from dimflow.sources.landing import land_renamed_files
from dimflow.spec import CUSTOMER_HEADER, CUSTOMER_SPEC, DimensionSpec
from dimflow.streaming.sessions import EVENTS, closed_sessions, end_events, run_sessions
from tests.compare import diff
from tests.rows import dim, line, ts, version
from tests.test_edge_cases import silver_of

COUNTRY = DimensionSpec(key=("k",), surrogate_key="sk", tracked=("v",))


def test_undoing_a_merge_gives_back_the_dimension(spark):
    before = dim(spark, [version(1, "1"), version(2, "2"), version(3, "3", flag="N", valid_to=ts(2025, 3, 1))])
    run = ts(2026, 2, 1, 2)
    after = scd2.scd2_merge(before, silver_of(spark, [line("1", first="New"), line("4")]), CUSTOMER_SPEC, run, 3).dimension
    undone = scd2.undo_loads(after, CUSTOMER_SPEC, run)
    assert after.count() == 5
    assert sorted(map(tuple, undone.collect())) == sorted(map(tuple, before.collect()))
    assert sorted(map(tuple, scd2.undo_loads(undone, CUSTOMER_SPEC, run).collect())) == sorted(map(tuple, undone.collect()))


def test_changes_give_the_same_history_in_any_order(spark):
    rows = [("a", "x", 1, False, 1), ("a", "x", 2, False, 2), ("a", "y", 3, False, 3), ("a", None, 5, True, None),
            ("a", None, 6, True, None), ("a", "y", 8, False, 4), ("b", None, 1, True, None), ("b", "old", 2, False, 1),
            ("b", "new", 2, False, 9), ("b", None, 2, True, None), (None, "x", 1, False, 1), ("c", "x", None, False, 1)]
    rows = [(k, v, None if t is None else ts(2025, 1, t), gone, n) for k, v, t, gone, n in rows]
    schema = "k string, v string, changed_at timestamp, deleted boolean, sequence long"
    found = [sorted((r.k, r.v, r.valid_from.day, r.valid_to.day, r.current_flag) for r in history_from_changes(
        spark.createDataFrame(given, schema), COUNTRY).collect()) for given in (rows, rows[::-1] + rows[3:7])]
    assert found[0] == found[1] == [("a", "x", 1, 3, "N"), ("a", "y", 3, 5, "N"), ("a", "y", 8, 31, "Y"), ("b", "new", 2, 31, "Y")]


def test_values_of_renamed_files_survive(spark, scratch):
    pathlib.Path(f"{scratch}/a.csv").write_text('phone,email,cust_id,cust_id,more\n" 01,2","say ""hi""\nthere",007,8,x\n,"",9,,\n')
    pathlib.Path(f"{scratch}/b.csv").write_text(f"{CUSTOMER_HEADER}\n1,2,3,4,5,6,7,8,9,10,11\n")
    pathlib.Path(f"{scratch}/c.csv").write_text("first_name\nAna\n")
    got = land_renamed_files(spark, scratch, ts(2026, 1, 1))
    assert {(r.cust_id, r.first_name, r.email, r.phone) for r in got.collect()} == {
        ("007", None, 'say "hi"\nthere', " 01,2"), ("9", None, None, None), (None, "Ana", None, None)}


def test_sessions_are_given_once_across_restarts(spark, scratch):
    minutes = [[(1, 1, 0), (2, 1, 29), (3, 2, 5), (3, 2, 5), (4, None, 6)], [(5, 1, 58), (6, 1, 88)], [(7, 2, 300)]]
    seen = []
    for part in minutes:
        spark.createDataFrame([(e, u, ts(2025, 1, 1, m // 60, m % 60)) for e, u, m in part], EVENTS).coalesce(1).write.mode(
            "append").parquet(f"{scratch}/in")
        if part is minutes[-1]:
            end_events(spark, f"{scratch}/in")
        run_sessions(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/progress")
        seen.append(sorted((r.user_id, r.session_start.hour * 60 + r.session_start.minute,
                            r.session_end.hour * 60 + r.session_end.minute, r.events)
                           for r in closed_sessions(spark, f"{scratch}/out").collect()))
    assert seen == [[], [(2, 5, 5, 1)], [(1, 0, 58, 3), (1, 88, 88, 1), (2, 5, 5, 1), (2, 300, 300, 1)]]
