"""Surrogate numbering and the one-pass history, checked against brute force."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from dimflow.operators.history import build_history
from dimflow.operators.keys import assign_keys
from dimflow.plans.sequence import load_in_sequence
from dimflow.spec import DimensionSpec
from tests.rows import ts

KEYS = st.lists(st.text(alphabet="ab 1é\t", max_size=4), min_size=0, max_size=40)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(keys=KEYS, parts=st.integers(1, 6), start=st.integers(0, 3_000_000_000))
def test_numbering_equals_a_global_row_number(spark, keys, parts, start):
    df = spark.createDataFrame([(k, i) for i, k in enumerate(keys)], "k string, i long").repartition(parts)
    got = {(r.k, r.i, r.n) for r in assign_keys(df, ["k", "i"], "n", start).collect()}
    ref = df.select("k", "i", (F.row_number().over(Window.orderBy("k", "i")) + F.lit(start)).alias("n"))
    assert got == {tuple(r) for r in ref.collect()}


SPEC = DimensionSpec(key=("user_id",), surrogate_key="sk", tracked=("kind",))
STATES = st.lists(st.tuples(st.integers(0, 5), st.integers(0, 4), st.sampled_from(["a", "b", "", None])),
                  max_size=40)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=STATES)
def test_one_pass_history_equals_loading_batch_by_batch(spark, rows):
    seen = {}
    for day, user, kind in rows:
        seen[(day, user)] = kind
    if not seen:
        return
    data = [(d, u, k, ts(2026, 1, d + 2)) for (d, u), k in seen.items()]
    batches = spark.createDataFrame(data, "day int, user_id long, kind string, run_ts timestamp")
    one_pass = {tuple(r) for r in build_history(batches, SPEC, "day", "run_ts").collect()}
    days = sorted({d for d, _ in seen})
    step_batches = [batches.where(F.col("day") == d).select("user_id", "kind") for d in days]
    sequential = load_in_sequence(step_batches, [ts(2026, 1, d + 2) for d in days], SPEC)
    assert {tuple(r) for r in sequential.collect()} == one_pass


def test_rebuilt_dimension_obeys_its_laws(spark, small):
    from dimflow.operators.quality import history_integrity
    from dimflow.plans import customer
    from dimflow.spec import CUSTOMER_SPEC
    dim = customer.rebuild_dimension_from_feed(spark, small).checkpoint()
    n = dim.count()
    keys = dim.agg(F.min("customer_sk"), F.max("customer_sk"), F.countDistinct("customer_sk")).collect()[0]
    assert tuple(keys) == (1, n, n)
    valid_keys = customer.valid_lines(spark, small).select("cust_id").distinct()
    per_key = dim.where("current_flag = 'Y'").groupBy("cust_id").count()
    assert per_key.where("count <> 1").count() == 0
    assert per_key.count() == valid_keys.count()
    assert history_integrity(dim.limit(0), dim, CUSTOMER_SPEC).count() == 0


def test_replay_rerun_on_the_same_root_skips_committed_dates(spark, small, scratch):
    from datetime import date

    from dimflow.plans import customer
    days = [date(2026, 1, 1), date(2026, 1, 2), date(2026, 1, 3)]
    first = customer.replay_deliveries_in_order(spark, small, root=scratch, dates=days[:2])
    assert first.count() > 0
    again = customer.replay_deliveries_in_order(spark, small, root=scratch, dates=days)
    clean = customer.replay_deliveries_in_order(spark, small, root=f"{scratch}/clean", dates=days)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, clean.collect()))
