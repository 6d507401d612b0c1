"""Every customer job against its SQL statement, on the smallest tables."""

from __future__ import annotations

import pytest

from dimflow.plans import customer
from dimflow.plans.customer_sql import oracle_queries
from dimflow.plans.events import EVENT_TYPE_HISTORY_SQL, generic_scd2_on_events
from tests.compare import diff, duck


@pytest.fixture(scope="module")
def con(small):
    return duck(small)


def test_event_type_history_matches_sql(spark, small, con):
    assert diff(generic_scd2_on_events(spark, small), con, EVENT_TYPE_HISTORY_SQL) is None


def test_replay_of_every_date_matches_sql(spark, small, con, scratch):
    df = customer.replay_deliveries_in_order(spark, small, root=scratch)
    assert diff(df, con, oracle_queries()["replay_deliveries_in_order"]) is None


def test_estimated_distinct_customers_stay_within_five_percent(spark, small):
    exact = {r.business_date: r.distinct_customers
             for r in customer.distinct_keys_per_delivery(spark, small).collect()}
    approx = {r.business_date: r.approx_customers
              for r in customer.approx_distinct_customers_per_delivery(spark, small).collect()}
    assert set(exact) == set(approx)
    assert all(abs(approx[d] - exact[d]) <= 0.05 * exact[d] for d in exact)
