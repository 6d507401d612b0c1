"""A dimension kept as a sequence of committed runs, by path convention.

Layout under ``root``::

    dimension/run-00007-<attempt>/current/   every open version after run 7
    dimension/run-00007-<attempt>/closed/    the versions run 7 closed
    tracker/run_number=7/                    the tracker row that commits run 7

Closed versions never change again, so a run writes only the open versions
and the versions it closed; the dimension after run n is the open versions
of run n, the closed versions of runs 1..n, and the history (every row that
is not open) of the seed dimension, if any. The daily write is therefore
bounded by the number of keys, not by the length of the history.

A run first writes its folders under a fresh attempt name and then appends
its tracker row, which names the attempt. Readers follow the tracker rows of
committed runs only, so a run that stops between the two writes is never
seen, and a rerun simply writes a new attempt. Nothing is ever written over
a table a run reads. The convention assumes one writer per store.

A run names the run it continues. A load that has to be done again, because
more of its input arrived, continues the run before it; the runs it replaces
stay on disk but no longer belong to the dimension.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType, LongType, StringType, StructField, StructType, TimestampType,
)

from dimflow.sources.files import path_exists, read_table
from dimflow.spec import DimensionSpec

TRACKER_SCHEMA = StructType([
    StructField("table_name", StringType(), True),
    StructField("processed_rows", LongType(), True),
    StructField("last_surrogate_id", LongType(), True),
    StructField("last_source_updated_at", TimestampType(), True),
    StructField("load_date", TimestampType(), True),
])

# Columns the store adds to each tracker row it commits.
COMMIT_SCHEMA = StructType([
    *TRACKER_SCHEMA.fields,
    StructField("dimension_path", StringType(), True),
    StructField("batch_id", StringType(), True),
    StructField("base_run", LongType(), True),
])


# Each run reads what the run before it wrote. Spark divides a file among tasks by its row
# groups; with the usual large ones, a few tasks would do all the work of every later run.
ROW_GROUP_BYTES = 4 * 1024 * 1024


def dimension_schema(spec: DimensionSpec) -> StructType:
    """Stored types of a dimension: long surrogate key, text, timestamps."""
    times = {spec.valid_from, spec.valid_to, spec.load_date}
    fields = []
    for c in spec.columns:
        if c == spec.surrogate_key:
            t = LongType()
        elif c in times or c == spec.source_time:
            t = TimestampType()
        else:
            t = StringType()
        fields.append(StructField(c, t, True))
    return StructType(fields)


def read_dimension(spark: SparkSession, path: str, spec: DimensionSpec) -> DataFrame | None:
    """The dimension stored at ``path`` in its column order, or ``None`` when nothing exists there.

    Older dimensions keep times such as the end of a version as a date; it
    reads as midnight UTC of that day.
    """
    if not path_exists(spark, path):
        return None
    stored = {f.name: f.dataType for f in read_table(spark, path).schema}
    schema = dimension_schema(spec)
    days = [f.name for f in schema if f.dataType == TimestampType() and stored.get(f.name) == DateType()]
    as_stored = StructType([StructField(f.name, DateType() if f.name in days else f.dataType) for f in schema])
    return (read_table(spark, path, as_stored)
            .withColumns({c: F.timestamp_seconds(F.unix_date(c).cast("long") * 86_400) for c in days})
            .select(*spec.columns))


class UncommittedRunError(RuntimeError):
    """Raised to stop a run between its dimension write and its commit."""


@dataclass(frozen=True)
class DimensionStore:
    """Committed runs of one dimension under ``root``.

    ``seed_dimension`` / ``seed_tracker`` are existing tables that stand for
    the state before the first run of this store (for example, a dimension
    loaded by another system). ``schema`` fixes the column types of the
    dimension when it is read.
    """

    root: str
    spec: DimensionSpec
    seed_dimension: str | None = None
    seed_tracker: str | None = None

    @property
    def tracker_path(self) -> str:
        return f"{self.root.rstrip('/')}/tracker"

    def commits(self, spark: SparkSession) -> DataFrame | None:
        """Tracker rows written by this store's committed runs, with run_number."""
        if not path_exists(spark, self.tracker_path):
            return None
        return spark.read.schema(
            StructType([*COMMIT_SCHEMA.fields, StructField("run_number", LongType(), True)])
        ).parquet(self.tracker_path)

    def log(self, spark: SparkSession) -> list[Row]:
        """Every committed run, replaced ones included, in order.

        One small row per run reaches the driver, to be read as a list of paths.
        """
        commits = self.commits(spark)
        if commits is None:
            return []
        return sorted(commits.select("run_number", "dimension_path", "batch_id", "base_run").collect(),
                      key=lambda r: r["run_number"])

    def runs(self, spark: SparkSession, last: int | None = None) -> list[Row]:
        """The runs that make up the dimension after run ``last`` (by default the latest), in order."""
        log = self.log(spark)
        by_number = {r["run_number"]: r for r in log}
        number = last if last is not None else max(by_number, default=0)
        chain = []
        while number:
            chain.append(by_number[number])
            base = by_number[number]["base_run"]
            number = number - 1 if base is None else base
        return chain[::-1]

    def committed_batches(self, spark: SparkSession) -> list[str]:
        """Batch ids of the runs that make up the dimension, in order."""
        return [r["batch_id"] for r in self.runs(spark) if r["batch_id"] is not None]

    def read(self, spark: SparkSession, runs: list[Row] | None = None) -> DataFrame | None:
        """The committed dimension, or ``None`` when there is none at all.

        Only absence gives ``None``; a committed run whose files cannot be
        read raises, so a damaged table never turns into a first load.
        ``runs`` is a result of ``runs()``, by default the latest.
        """
        runs = self.runs(spark) if runs is None else runs
        seed = None if self.seed_dimension is None else read_dimension(spark, self.seed_dimension, self.spec)
        if not runs:
            return seed
        # Two scans: Spark sizes the parts of a scan by its number of files, and the many small
        # files of closed versions would leave the open ones to a single task.
        reader = spark.read.schema(dimension_schema(self.spec))
        dim = (reader.parquet(f"{runs[-1]['dimension_path']}/current")
               .unionByName(reader.parquet(*[f"{r['dimension_path']}/closed" for r in runs])).select(*self.spec.columns))
        if seed is not None:
            flag = F.col(self.spec.flag)
            dim = seed.where(~flag.eqNullSafe(F.lit(self.spec.current_value))).unionByName(dim)
        return dim

    def tracker(self, spark: SparkSession, runs: list[Row] | None = None) -> DataFrame | None:
        """Every tracker row: the seed tracker's, then those of the runs in the dimension."""
        runs = self.runs(spark) if runs is None else runs
        parts = []
        if self.seed_tracker is not None and path_exists(spark, self.seed_tracker):
            parts.append(read_table(spark, self.seed_tracker).select(
                *[F.col(f.name).cast(f.dataType) for f in TRACKER_SCHEMA.fields]))
        if runs:
            parts.append(self.commits(spark).where(F.col("run_number").isin([r["run_number"] for r in runs]))
                         .select(*TRACKER_SCHEMA.fieldNames()))
        if not parts:
            return None
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def new_attempt_path(self, run_number: int) -> str:
        return f"{self.root.rstrip('/')}/dimension/run-{run_number:05d}-{uuid.uuid4().hex[:12]}"

    def write_run(self, current: DataFrame, closed: DataFrame, path: str) -> None:
        """Write one attempt: every open version, and the versions this run closed."""
        # Closed versions are few: gathered into few files, which every later run reads.
        for rows, name in ((current, "current"), (closed.hint("rebalance"), "closed")):
            (rows.select(*self.spec.columns).write.mode("errorifexists")
             .option("parquet.block.size", ROW_GROUP_BYTES).parquet(f"{path}/{name}"))

    def commit(self, spark: SparkSession, run_number: int, tracker_row: DataFrame,
               dimension_path: str, batch_id: str | None = None, base_run: int | None = None) -> None:
        """Append the tracker row that makes ``dimension_path`` the committed dimension.

        ``base_run`` is the run it continues, 0 for none; by default the run before it.
        """
        row = tracker_row.select(
            *[F.col(f.name).cast(f.dataType) for f in TRACKER_SCHEMA.fields],
            F.lit(dimension_path).alias("dimension_path"),
            F.lit(batch_id).cast("string").alias("batch_id"),
            F.lit(base_run).cast("long").alias("base_run"),
        )
        row.coalesce(1).write.mode("append").parquet(
            f"{self.tracker_path}/run_number={run_number}")
