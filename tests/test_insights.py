"""Reports across keys, files and dates: against SQL, and on hand-made rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from dimflow.operators import components, content
from dimflow.operators.period_counts import count_periods, summarize_dates
from tests.compare import diff


def test_long_chains_and_widely_shared_values_make_one_group(spark, monkeypatch):
    monkeypatch.setattr(components, "HUB", 100)
    chain = [(f"c{i:03}", f"mail {j}") for i in range(200) for j in (i, i + 1)]
    crowd = [(f"p{i:04}", "shared phone") for i in range(3000)]
    pairs = spark.createDataFrame([*chain, *crowd, *crowd[:50], ("x", None), ("y", "own"), (None, "own")], "cust_id string, v string")
    groups = components.grouped_by_shared_values(pairs, "cust_id", "v")
    assert {tuple(r) for r in groups.groupBy("group_id", "members").count().collect()} == {
        ("c000", 200, 200), ("p0000", 3000, 3000), ("x", 1, 1), ("y", 1, 1)}


def test_files_whose_digests_meet_by_chance_are_told_apart(spark, monkeypatch):
    files = spark.createDataFrame([(i, i % 5) for i in range(1, 9)], "file_id long, landed_at int")
    text = {1: "ab", 2: "ba", 3: "ac", 4: "ab", 5: "aa", 6: "ca", 7: "", 8: ""}
    lines = spark.createDataFrame([(i, c) for i, t in text.items() for c in t], "file_id long, v string")
    expected = {1: 1, 2: 1, 3: 6, 4: 1, 5: 5, 6: 6, 7: 7, 8: 7}
    assert dict(content.same_content(files, lines, ["v"]).collect()) == expected
    monkeypatch.setattr(content.F, "xxhash64", lambda *_: F.lit(1).cast("long"))
    assert dict(content.same_content(files, lines, ["v"]).collect()) == expected


def test_no_dates_make_no_periods(spark):
    none = summarize_dates(spark.createDataFrame([(None, "a")], "d date, k string"), "d", "k")
    assert count_periods(none, "d").count() == 0
