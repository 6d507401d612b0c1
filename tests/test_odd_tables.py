"""The small tables with NULLs, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from dimflow.operators.clean import DuplicateLookupCodeError
from dimflow.plans import customer
from dimflow.plans.customer_sql import oracle_queries
from tests.compare import diff, duck
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def odd():
    return data_dir("odd")


@pytest.fixture(scope="module")
def con(odd):
    return duck(odd)


@pytest.mark.parametrize("name", ["build_silver_customers", "scd2_merge", "clean_country_lookup"])
def test_silver_jobs_refuse_a_lookup_with_repeated_codes(spark, odd, name):
    with pytest.raises(DuplicateLookupCodeError):
        getattr(customer, name)(spark, odd).collect()


@pytest.mark.parametrize("name", ["scd2_merge", "attribute_change_counts", "late_arriving_records",
                                  "version_at_record_time", "rebuild_dimension_from_feed"])
def test_results_do_not_depend_on_the_session_time_zone(spark, small, name):
    con = duck(small)
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert diff(getattr(customer, name)(spark, small), con, oracle_queries()[name]) is None
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
