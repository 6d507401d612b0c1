"""Layer tables by name, for SQL.

After a run, the bronze, silver and gold tables it wrote (and the store's
tracker) are registered as temporary views with the schemas Spark reads
from their files, so analysts can query them with Spark SQL.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from dimflow.plans.customer import DEFAULT_DATE
from dimflow.plans.layers import CustomerTables, LayerPaths, daily_load_run, run_time
from dimflow.sources.files import path_exists, read_table, scratch_root
from dimflow.sources.store import DimensionStore

LAYER_VIEWS = {
    "bronze_customers": "bronze_customers",
    "bronze_rejected_files": "bronze_rejected_files",
    "bronze_lookup": "bronze_country_lookup",
    "silver_customers": "silver_customers",
    "silver_lookup": "silver_country_lookup",
    "quarantine": "silver_quarantine",
}


def register_layers(spark: SparkSession, root: str, store: DimensionStore | None = None) -> list[str]:
    """Register every layer table present under ``root`` (and the store's
    dimension and tracker) as a temporary view; return the view names."""
    out = LayerPaths(root)
    names = []
    for attr, view in LAYER_VIEWS.items():
        path = getattr(out, attr)
        if path_exists(spark, path):
            read_table(spark, path).createOrReplaceTempView(view)
            names.append(view)
    if store is not None:
        dim = store.read(spark)
        if dim is not None:
            dim.createOrReplaceTempView("gold_dimension")
            names.append("gold_dimension")
        tracker = store.tracker(spark)
        if tracker is not None:
            tracker.createOrReplaceTempView("load_tracker")
            names.append("load_tracker")
    return names


def query_layers(spark: SparkSession, root: str, sql: str,
                 store: DimensionStore | None = None) -> DataFrame:
    """Run ``sql`` over the layer tables of ``root`` registered by name."""
    register_layers(spark, root, store)
    return spark.sql(sql)


CUSTOMER_TRACE = """
WITH delivered AS (
  SELECT cust_id, count(*) AS bronze_rows FROM bronze_customers GROUP BY cust_id
), cleaned AS (
  SELECT DISTINCT cust_id FROM silver_customers
), kept AS (
  SELECT cust_id, count(*) AS versions,
         max(CASE WHEN current_flag = 'Y' THEN customer_sk END) AS current_sk,
         max(CASE WHEN current_flag = 'Y' THEN valid_from END) AS current_from,
         coalesce(bool_or(current_flag <> 'Y' AND valid_to = timestamp '{run_ts}'), false) AS closed_now
  FROM gold_dimension GROUP BY cust_id
)
SELECT d.cust_id, d.bronze_rows, coalesce(k.versions, 0) AS versions, k.current_sk,
       CASE WHEN c.cust_id IS NULL THEN 'rejected'
            WHEN k.current_from < timestamp '{run_ts}' THEN 'unchanged'
            WHEN k.closed_now THEN 'changed'
            ELSE 'new' END AS outcome
FROM delivered d
LEFT JOIN cleaned c ON d.cust_id = c.cust_id
LEFT JOIN kept k ON d.cust_id <=> k.cust_id
"""


def trace_customers_through_layers(spark: SparkSession, folder: str, business_date: date = DEFAULT_DATE,
                                   root: str | None = None) -> DataFrame:
    """What a daily run made of every delivered customer, from landed lines to versions."""
    root = root or scratch_root(spark)
    store, _ = daily_load_run(spark, CustomerTables.in_folder(folder), root, business_date)
    return query_layers(spark, root, CUSTOMER_TRACE.format(run_ts=run_time(business_date).isoformat(" ")), store)
