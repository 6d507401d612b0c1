"""A folder without a dimension and a tracker starts a first load."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from dimflow.plans import customer


def test_absent_tables_mean_a_first_load(spark, scratch, small):
    for name in ("customer_feed", "landing_files", "country_lookup"):
        os.symlink(f"{small}/{name}.parquet", f"{scratch}/{name}.parquet")
    assert customer.last_surrogate_key(spark, scratch).first()[0] == 0
    loaded = customer.incremental_dimension_load(spark, scratch)
    low, high, count = loaded.agg(F.min("customer_sk"), F.max("customer_sk"), F.count("*")).first()
    assert (low, high) == (1, count) and count > 0
