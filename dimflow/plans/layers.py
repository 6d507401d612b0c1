"""Bronze, silver and gold layer jobs and the loads built from them.

Each layer writes its tables under a root folder; later layers read what
earlier ones wrote, so a failure stops the chain and leaves the tables of
later layers as they were. One run time is resolved per run and passed to
every layer.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimflow.functions.time import as_utc
from dimflow.operators.clean import (
    build_silver, check_unique_codes, clean_lookup, customer_rules, split_valid, validate_records,
)
from dimflow.operators.quality import ReconciliationError, check_metrics, raise_on_failure, violation_counts
from dimflow.operators.scd2 import initial_load, scd2_merge
from dimflow.operators.tracking import last_key_value
from dimflow.sources.files import path_exists, read_csv_inferred, read_table
from dimflow.sources.landing import (
    land_csv_folder, land_customer_lines, land_lookup, lines_near, lines_with_files, restrict_dates,
)
from dimflow.sources.store import TRACKER_SCHEMA, DimensionStore, UncommittedRunError
from dimflow.spec import CUSTOMER_HEADER, CUSTOMER_SPEC, UTC, DimensionSpec


@dataclass(frozen=True)
class CustomerTables:
    """Locations of the customer inputs: landed lines and files, lookup,
    and optionally an existing dimension and tracker."""

    feed: str
    files: str
    lookup: str
    dimension: str | None = None
    tracker: str | None = None

    @classmethod
    def in_folder(cls, folder: str) -> "CustomerTables":
        f = folder.rstrip("/")
        return cls(feed=f"{f}/customer_feed.parquet", files=f"{f}/landing_files.parquet",
                   lookup=f"{f}/country_lookup.parquet", dimension=f"{f}/customer_dim.parquet",
                   tracker=f"{f}/load_tracker.parquet")

    def without_dimension(self) -> "CustomerTables":
        return CustomerTables(self.feed, self.files, self.lookup)


def run_time(business_date: date, hour: int = 2) -> datetime:
    """The nightly run time of a business date: the next day at ``hour``:00 UTC."""
    d = datetime(business_date.year, business_date.month, business_date.day, tzinfo=UTC)
    return d + timedelta(days=1, hours=hour)


@dataclass(frozen=True)
class LayerPaths:
    """Tables one run writes under ``root``."""

    root: str

    def _p(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    @property
    def bronze_customers(self) -> str: return self._p("bronze/customers")
    @property
    def bronze_rejected_files(self) -> str: return self._p("bronze/rejected_files")
    @property
    def bronze_lookup(self) -> str: return self._p("bronze/country_lookup")
    @property
    def silver_customers(self) -> str: return self._p("silver/customers")
    @property
    def silver_lookup(self) -> str: return self._p("silver/country_lookup")
    @property
    def quarantine(self) -> str: return self._p("silver/quarantine")
    @property
    def gold(self) -> str: return self._p("gold")


def bronze_layer(spark: SparkSession, tables: CustomerTables, out: LayerPaths, run_ts: datetime,
                 dates: Sequence[date] | None = None) -> None:
    """Land the customer lines of accepted files and the lookup, stamped with ``run_ts``."""
    for p in (tables.feed, tables.files, tables.lookup):
        if not path_exists(spark, p):
            raise FileNotFoundError(f"landing location does not exist: {p}")
    files = restrict_dates(read_table(spark, tables.files), dates)
    feed = read_table(spark, tables.feed)
    landed, rejected = land_customer_lines(feed if dates is None else lines_near(feed, files), files, run_ts)
    landed.write.mode("errorifexists").parquet(out.bronze_customers)
    rejected.write.mode("errorifexists").parquet(out.bronze_rejected_files)
    land_lookup(read_table(spark, tables.lookup), run_ts).write.mode("errorifexists").parquet(out.bronze_lookup)


def land_typed_lookup(spark: SparkSession, lookup_csv: str, path: str, run_ts: datetime) -> DataFrame:
    """Land a lookup's CSV file at ``path``, its column types inferred from the text."""
    land_lookup(read_csv_inferred(spark, lookup_csv), run_ts).write.mode("errorifexists").parquet(path)
    return read_table(spark, path)


def clean_lookup_layer(spark: SparkSession, out: LayerPaths) -> int:
    """Clean the bronze lookup, fail on a repeated code, write the silver lookup.

    Returns the lookup's row count, which bounds its broadcast.
    """
    lookup = clean_lookup(read_table(spark, out.bronze_lookup))
    rows = check_unique_codes(lookup)
    lookup.write.mode("errorifexists").parquet(out.silver_lookup)
    return rows


def silver_from_lines(spark: SparkSession, lines: DataFrame, out: LayerPaths,
                      run_ts: datetime) -> None:
    """Validate landed lines (with their file's header), quarantine the rejected
    ones with reasons, and write silver customers against the silver lookup."""
    rows = clean_lookup_layer(spark, out)
    validated = validate_records(lines, customer_rules())
    valid, rejected = split_valid(validated)
    rejected.write.mode("errorifexists").parquet(out.quarantine)
    silver = build_silver(valid, read_table(spark, out.silver_lookup), run_ts, rows)
    silver.write.mode("errorifexists").parquet(out.silver_customers)


def silver_layer(spark: SparkSession, tables: CustomerTables, out: LayerPaths,
                 run_ts: datetime, dates: Sequence[date] | None = None) -> None:
    """Clean the landed lookup (failing on repeated codes) and build silver customers
    from the bronze lines of ``dates``."""
    files = restrict_dates(read_table(spark, tables.files), dates)
    bronze = read_table(spark, out.bronze_customers)
    silver_from_lines(spark, lines_with_files(bronze, files), out, run_ts)


def gold_load(spark: SparkSession, silver: DataFrame, store: DimensionStore, run_ts: datetime,
              spec: DimensionSpec = CUSTOMER_SPEC, batch_id: str | None = None,
              stop_before_commit: bool = False, after_run: int | None = None) -> dict:
    """Initial or incremental load of ``silver`` into ``store``, gated and tracked.

    Only a missing dimension means a first load. The merged dimension is
    gated before anything is written, written to a new attempt folder (never
    over its input), and committed by its tracker row. ``silver`` should be
    a stored table: it is read by several jobs. ``after_run`` is the run this
    load continues (0: the state before any run), by default the latest; runs
    after it are replaced. Returns the run's counts.
    """
    run_ts = as_utc(run_ts)
    runs = store.runs(spark, after_run)
    dim = store.read(spark, runs)
    tracker = store.tracker(spark, runs)
    merge = None
    if dim is None:
        merged = initial_load(silver, spec, run_ts)
    else:
        # One scalar, computed once: the merged frame is read by several jobs. The
        # tracker row of a run has the greatest key of the dimension it left.
        last_key = last_key_value(tracker, None if runs else dim, spec, spark)
        merge = scd2_merge(dim, silver, spec, run_ts, last_key)
        merged = merge.dimension
    counts = _counts(merged, silver, dim, merge, spec)
    raise_on_failure(counts)
    if merge is not None and not (counts["source_balanced"] and counts["target_balanced"]):
        raise ReconciliationError(f"merge does not balance: {counts}")
    run_number = max((r["run_number"] for r in store.log(spark)), default=0) + 1
    path = store.new_attempt_path(run_number)
    if merge is None:
        current, closed = merged, merged.limit(0)
    else:
        current, closed = _split(merge.kept, spec)
        current = current.unionByName(merge.opened)
    store.write_run(current, closed, path)
    if stop_before_commit:
        raise UncommittedRunError(f"stopped after writing {path}, before its tracker row")
    values = (spec.table_name, counts["source_rows"], counts["last_surrogate_id"], counts["last_source_updated_at"], run_ts)
    record = spark.range(1).select(*[F.lit(v).cast(f.dataType).alias(f.name) for f, v in zip(TRACKER_SCHEMA, values, strict=True)])
    store.commit(spark, run_number, record, path, batch_id, runs[-1]["run_number"] if runs else 0)
    counts.update(run_number=run_number, dimension_path=path)
    return counts


def _split(rows: DataFrame, spec: DimensionSpec) -> tuple[DataFrame, DataFrame]:
    """Open versions and all other rows."""
    is_open = F.col(spec.flag).eqNullSafe(F.lit(spec.current_value))
    return rows.where(is_open), rows.where(~is_open)


def _counts(merged: DataFrame, silver: DataFrame, dim: DataFrame | None, merge,
            spec: DimensionSpec) -> dict:
    """Gate violations and load counts of a merged dimension, from one job."""
    parts = check_metrics(merged, spec).crossJoin(
        silver.agg(F.count(F.lit(1)).alias("source_rows"),
                   (F.max(spec.source_time) if spec.source_time else F.lit(None))
                   .cast("timestamp").alias("last_source_updated_at")))
    if merge is not None:
        parts = parts.crossJoin(merge.stats()).crossJoin(
            dim.agg(F.count(F.lit(1)).alias("before_rows")))
    row = violation_counts(parts.collect()[0].asDict(), merged, spec)
    if merge is None:
        row.update(new_rows=row["source_rows"], changed_rows=0, unchanged_rows=0, before_rows=0)
    last_source = row.pop("last_source_updated_at")
    row = {k: int(v or 0) for k, v in row.items()}
    row["last_source_updated_at"] = last_source
    row["after_rows"] = row.pop("rows")
    row["last_surrogate_id"] = row.pop("max_key")
    row["source_balanced"] = row["source_rows"] == row["new_rows"] + row["changed_rows"] + row["unchanged_rows"]
    row["target_balanced"] = row["after_rows"] == row["before_rows"] + row["new_rows"] + row["changed_rows"]
    return row


def daily_load_run(spark: SparkSession, tables: CustomerTables, root: str, business_date: date,
                   run_ts: datetime | None = None,
                   spec: DimensionSpec = CUSTOMER_SPEC) -> tuple[DimensionStore, dict]:
    """Bronze, silver and gold for one business date, in order, with one run time."""
    run_ts = run_ts or run_time(business_date)
    out = LayerPaths(root)
    dates = [business_date]
    bronze_layer(spark, tables, out, run_ts, dates)
    silver_layer(spark, tables, out, run_ts, dates)
    store = DimensionStore(out.gold, spec, tables.dimension, tables.tracker)
    counts = gold_load(spark, read_table(spark, out.silver_customers), store, run_ts, spec)
    return store, counts


def run_csv_pipeline(spark: SparkSession, landing: str, lookup_csv: str, root: str,
                     store: DimensionStore, run_ts: datetime,
                     spec: DimensionSpec = CUSTOMER_SPEC) -> dict:
    """Bronze, silver and gold from CSV files in one call, with one run time.

    ``landing`` holds the customer extracts (each file's header is checked on
    its own) and ``lookup_csv`` the lookup file, read with inferred types. A
    missing landing location, a repeated lookup code or a failed gate stops
    the run before any later layer writes.
    """
    for p in (landing, lookup_csv):
        if not path_exists(spark, p):
            raise FileNotFoundError(f"landing location does not exist: {p}")
    run_ts = as_utc(run_ts)
    out = LayerPaths(root)
    landed, refused = land_csv_folder(spark, landing, run_ts)
    landed.write.mode("errorifexists").parquet(out.bronze_customers)
    refused.write.mode("errorifexists").parquet(out.bronze_rejected_files)
    land_typed_lookup(spark, lookup_csv, out.bronze_lookup, run_ts)
    bronze = read_table(spark, out.bronze_customers).withColumn("header", F.lit(CUSTOMER_HEADER))
    silver_from_lines(spark, bronze, out, run_ts)
    return gold_load(spark, read_table(spark, out.silver_customers), store, run_ts, spec)


def business_dates(spark: SparkSession, tables: CustomerTables) -> list[date]:
    """The distinct business dates of the landed files (one value per date)."""
    rows = (read_table(spark, tables.files).select("business_date").distinct()
            .orderBy("business_date").collect())
    return [r[0] for r in rows if r[0] is not None]
