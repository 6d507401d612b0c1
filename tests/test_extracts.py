"""Master records, extracts without personal data, formats and history on two axes."""

from __future__ import annotations

import re
from datetime import date

import pytest

from dimflow.operators.anonymise import shared_detail
from dimflow.operators.reporting import amounts_then_and_now
from dimflow.operators.two_axes import known_states, two_axis_history
from dimflow.operators.value_formats import first_seen_formats
from dimflow.spec import CUSTOMER_SPEC, DimensionSpec
from tests.compare import diff
from tests.rows import dim, ts, version
from tests.test_plans import plan_of


def test_small_groups_are_published_with_less_detail_or_not_at_all(spark):
    people = [("North", "A")] * 3 + [("North", "B"), ("North", None), ("South", "C"), (None, "D")]
    rows = spark.createDataFrame(people, "region string, city string")
    got = sorted(shared_detail(rows, ["region", "city"], 2).select("detail", "region", "city").collect(), key=str)
    # Two in the north share no city but the region; the other two share nothing but being left over.
    assert [tuple(r) for r in got] == [(0, None, None)] * 2 + [(1, "North", None)] * 2 + [(2, "North", "A")] * 3
    assert shared_detail(rows, ["region", "city"], 8).count() == 0
    assert shared_detail(rows.limit(0), ["region", "city"], 2).count() == 0


def test_only_formats_new_to_their_column_are_reported(spark):
    rows = spark.createDataFrame(
        [(1, "2026-01-01", "ab 1"), (2, "1999-12-31", "É 22"), (2, "1/2/26", None), (3, "5/11/26", ""), (2, "03/04/2026", "x9")],
        "day int, a string, b string")
    got = {tuple(r) for r in first_seen_formats(rows, ["a", "b"], "day").collect()}
    assert got == {(2, "a", "9/9/9", 2, "03/04/2026"), (2, "b", "a9", 1, "x9"), (3, "b", "", 1, "")}


@pytest.mark.parametrize("large", [0, 100])
def test_a_late_record_ends_what_was_known(spark, large):
    spec = DimensionSpec(key=("id",), surrogate_key="sk", tracked=("city",), open_end=ts(9999, 1, 1))
    one, two, three = date(2026, 1, 1), date(2026, 1, 2), date(2026, 1, 3)
    records = spark.createDataFrame(
        [("a", ts(2025, 1, 1), one, "X"), ("a", ts(2025, 3, 1), one, "Y"), ("a", ts(2025, 3, 1), two, "Y"),
         ("a", ts(2025, 2, 1), three, "Z")], "id string, t timestamp, day date, city string")
    got = {(r.city, r.valid_from.month, r.valid_to.year, r.valid_to.month, r.known_from, r.known_until)
           for r in two_axis_history(known_states(records, "id", "t", "day", ["city"]), spec, "t", large).collect()}
    assert got == {("X", 1, 2025, 3, one, three), ("Y", 3, 9999, 1, one, None), ("X", 1, 2025, 2, three, None),
                   ("Z", 2, 2025, 3, three, None)}


def test_the_history_of_a_large_key_is_dealt_out_by_delivery(spark):
    spec = DimensionSpec(key=("id",), surrogate_key="sk", tracked=("city",), open_end=ts(9999, 1, 1))
    # Made-up records of one shared account, each of another time.
    records = spark.range(300).selectExpr("IF(id < 0, 'other', 'guest') AS id", "timestamp_seconds(id) AS t", "date_add(DATE '2026-01-01', CAST(id % 3 AS INT)) AS day",
                                          "CAST(id AS STRING) AS city")
    history = two_axis_history(known_states(records, "id", "t", "day", ["city"]), spec, "t", 200)
    assert re.search(r"hashpartitioning\(id#\d+, at#\d+", plan_of(history, "simple"))
    assert history.where("known_until IS NULL").count() == 300


def test_amounts_count_where_customers_lived_and_where_they_live(spark):
    versions = dim(spark, [version(1, "a", "N", ts(2025, 1, 1), ts(2025, 2, 10), region="North"),
                           version(2, "a", "Y", ts(2025, 2, 10), region="South")])
    orders = spark.createDataFrame([("a", ts(2025, 2, 1), 5.0), ("a", ts(2025, 2, 20), 7.0), ("b", ts(2025, 2, 1), None), ("a", None, 1.0)],
                                   "cust_id string, t timestamp, price double")
    got = {(r.month, r.region): (*r["then"], *r["now"])
           for r in amounts_then_and_now(orders, versions, CUSTOMER_SPEC, "t", "price", "region").collect()}
    month = date(2025, 2, 1)
    assert got == {(month, "North"): (1, 5.0, 0, 0.0), (month, "South"): (1, 7.0, 2, 12.0), (month, None): (1, 0.0, 1, 0.0),
                   (None, None): (1, 1.0, 0, 0.0), (None, "South"): (0, 0.0, 1, 1.0)}
