"""The type 2 operators on a second table: each user's latest event type.

Shows that nothing in the merge is specific to customers: the business key
is ``user_id``, the tracked attribute is ``event_type``, and each calendar
day of events is one batch, loaded at the next midnight (UTC).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimflow.operators.clean import latest_per_key
from dimflow.operators.history import build_history
from dimflow.sources.files import read_table
from dimflow.spec import DimensionSpec

EVENT_TYPE_SPEC = DimensionSpec(
    key=("user_id",),
    surrogate_key="sk",
    tracked=("event_type",),
    table_name="dim_user_event_type",
)

OUTPUT = ("sk", "user_id", "event_type", "current_flag", "valid_from", "valid_to")


def daily_event_batches(events: DataFrame) -> DataFrame:
    """Per calendar day and user: the latest event (greatest ts, then event_id,
    then event_type, NULL lowest), with the day's run time, the next midnight."""
    rows = (events.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
            .withColumn("day", F.to_date(F.col("ts"))))
    latest = latest_per_key(rows, ["day", "user_id"], [
        F.col("ts").desc(), F.col("event_id").desc_nulls_last(), F.col("event_type").desc_nulls_last()])
    midnight = F.to_timestamp(F.concat(F.date_add("day", 1).cast("string"), F.lit(" 00:00:00Z")),
                              "yyyy-MM-dd HH:mm:ssX")
    return latest.select("day", "user_id", "event_type", midnight.alias("run_ts"))


def generic_scd2_on_events(spark: SparkSession, folder: str) -> DataFrame:
    """History of each user's latest event type, one day of events per load."""
    events = read_table(spark, f"{folder.rstrip('/')}/events.parquet")
    batches = daily_event_batches(events)
    return build_history(batches, EVENT_TYPE_SPEC, "day", "run_ts").select(*OUTPUT)


EVENT_TYPE_HISTORY_SQL = """
WITH e AS (
  SELECT user_id, event_type, CAST(ts AS DATE) AS day,
         timezone('UTC', CAST(CAST(ts AS DATE) + INTERVAL 1 DAY AS TIMESTAMP)) AS run_ts
  FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY CAST(ts AS DATE), user_id
                             ORDER BY ts DESC, event_id DESC NULLS LAST, event_type DESC NULLS LAST) = 1
),
m AS (
  SELECT *, sha256(coalesce(event_type, '')) AS h,
         lag(sha256(coalesce(event_type, ''))) OVER (PARTITION BY user_id ORDER BY day) AS prev
  FROM e
),
o AS (
  SELECT *, row_number() OVER (ORDER BY day, user_id) AS sk,
         lead(run_ts) OVER (PARTITION BY user_id ORDER BY run_ts) AS nxt
  FROM m WHERE prev IS NULL OR prev <> h
)
SELECT sk, user_id, event_type, CASE WHEN nxt IS NULL THEN 'Y' ELSE 'N' END AS current_flag,
       run_ts AS valid_from, coalesce(nxt, TIMESTAMPTZ '9999-12-31 23:59:59+00') AS valid_to
FROM o
"""
