"""Cut a stream of user events into sessions, each given once, when it has closed.

Open sessions live in the stream's state, and the watermark closes them: events
have to arrive in the order of their times, or at most ``delay`` late. Progress
is kept in the checkpoint folder and results in a file sink that commits each
batch once, so a stopped stream resumes without losing, splitting or repeating
a session.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimflow.spec import UTC

EVENTS = "event_id long, user_id long, ts timestamp"
IDLE = "30 minutes"
#: The time of the event that ends a stream; nothing can follow it.
END = datetime(9000, 1, 1, tzinfo=UTC)


def sessions(events: DataFrame, idle: str = IDLE) -> DataFrame:
    """One row per session of a user; an event that comes ``idle`` after the last one, or later, opens the next.

    Works on a table and on a stream with a watermark. ``events`` counts
    distinct event ids, so repeated rows don't matter. Events without a time
    belong to no session.
    """
    # Spark joins events exactly one gap apart, so the gap is the last microsecond before ``idle``.
    return (events.groupBy("user_id", F.session_window("ts", f"{idle} -1 microseconds").alias("window"))
            .agg(F.min("ts").alias("session_start"), F.max("ts").alias("session_end"),
                 F.size(F.collect_set("event_id")).cast("long").alias("events"))
            .select("user_id", "session_start", "session_end", "events"))


def run_sessions(spark: SparkSession, arrivals: str, out: str, checkpoint: str, idle: str = IDLE,
                 delay: str = "0 seconds") -> None:
    """Take every event file that arrived since the last run, write the sessions that closed, then stop."""
    # The extra millisecond keeps a session open until more than ``idle`` has passed.
    events = spark.readStream.schema(EVENTS).parquet(arrivals).withWatermark("ts", f"{delay} 1 millisecond")
    (sessions(events, idle).writeStream.format("parquet").outputMode("append").option("path", out)
     .option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination())


def end_events(spark: SparkSession, arrivals: str) -> None:
    """Say that no event will follow: the next run closes every session still open."""
    spark.createDataFrame([(None, None, END)], EVENTS).write.mode("append").parquet(arrivals)


def closed_sessions(spark: SparkSession, out: str) -> DataFrame:
    """The sessions written so far. Events without a user make none."""
    return spark.read.parquet(out).where("user_id IS NOT NULL")
