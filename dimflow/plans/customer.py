"""The customer dimension jobs, one function per report or load.

Every function takes a Spark session and the folder holding the customer
tables (``customer_feed``, ``landing_files``, ``country_lookup``,
``customer_dim``, ``load_tracker``), plus optional parameters with the
defaults of the daily schedule, and returns a DataFrame. Loads write their
tables under a fresh folder in the session's checkpoint location and return
the committed result.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType, TimestampType

from dimflow.functions.hashing import row_hash, strict_hash
from dimflow.functions.time import parse_source_time, ts_literal
from dimflow.operators import changes, clean, history, profiling, quality, reporting, scd2, tracking
from dimflow.operators.keys import assign_keys
from dimflow.plans.layers import (
    CustomerTables, LayerPaths, bronze_layer, business_dates, clean_lookup_layer,
    daily_load_run as run_daily, gold_load, run_time, silver_from_lines,
)
from dimflow.sources.files import read_if_exists, read_table, scratch_root, stored
from dimflow.sources.landing import land_lookup, lines_near, lines_with_files, refused_files, restrict_dates
from dimflow.sources.store import DimensionStore, UncommittedRunError, read_dimension
from dimflow.spec import CUSTOMER_SPEC, FEED_COLUMNS, OPEN_END, SILVER_COLUMNS, UTC, DimensionSpec

SPEC = CUSTOMER_SPEC
SILVER_BY_DATE_SCHEMA = StructType(
    [StructField(c, TimestampType() if c == "updated_at" else StringType(), True)
     for c in SILVER_COLUMNS[:-1]] + [StructField("business_date", DateType(), True)])
DEFAULT_DATE = date(2026, 1, 15)
FIRST_DATE = date(2026, 1, 1)
ALL_DATES_RUN = datetime(2026, 1, 31, 2, 0, 0, tzinfo=UTC)
SNAPSHOT_TS = datetime(2025, 6, 30, 12, 0, 0, tzinfo=UTC)
REGION_TS = datetime(2026, 1, 1, tzinfo=UTC)
CHANGE_T1 = datetime(2025, 1, 1, tzinfo=UTC)
CHANGE_T2 = datetime(2026, 1, 1, tzinfo=UTC)


# ---------------------------------------------------------------- inputs

def _tables(folder: str) -> CustomerTables:
    return CustomerTables.in_folder(folder)


def dimension(spark: SparkSession, folder: str) -> DataFrame:
    """The committed customer dimension of ``folder``, in stored column order."""
    t = _tables(folder)
    dim = read_dimension(spark, t.dimension, SPEC)
    if dim is None:
        raise FileNotFoundError(f"no dimension at {t.dimension}")
    return dim


def tracker(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, _tables(folder).tracker)


def landed(spark: SparkSession, folder: str, dates: Sequence[date] | None = None,
           how: str = "inner") -> DataFrame:
    t = _tables(folder)
    files, feed = restrict_dates(read_table(spark, t.files), dates), read_table(spark, t.feed)
    return lines_with_files(feed if dates is None else lines_near(feed, files), files, how)


def valid_lines(spark: SparkSession, folder: str, dates: Sequence[date] | None = None) -> DataFrame:
    """Landed lines that pass validation, with their file's business date."""
    validated = clean.validate_records(landed(spark, folder, dates), clean.customer_rules())
    return clean.split_valid(validated)[0]


def silver_lookup(spark: SparkSession, folder: str, run_ts: datetime = ALL_DATES_RUN) -> tuple[DataFrame, int]:
    bronze = land_lookup(read_table(spark, _tables(folder).lookup), run_ts)
    lookup = clean.clean_lookup(bronze)
    return lookup, clean.check_unique_codes(lookup)


def silver(spark: SparkSession, folder: str, dates: Sequence[date] | None = None,
           run_ts: datetime = ALL_DATES_RUN) -> DataFrame:
    lookup, rows = silver_lookup(spark, folder, run_ts)
    return clean.build_silver(valid_lines(spark, folder, dates), lookup, run_ts, rows)


def _batch(spark: SparkSession, folder: str, business_date: date) -> DataFrame:
    """Silver customers of one date, stored: change detection reads them several times."""
    return stored(silver(spark, folder, [business_date], run_time(business_date)))


# ---------------------------------------------------------------- bronze / silver

def land_customer_files(spark: SparkSession, folder: str, run_ts: datetime = ALL_DATES_RUN,
                        root: str | None = None) -> DataFrame:
    """Bronze customer rows, written by the bronze layer (files of any date)."""
    out = LayerPaths(root or scratch_root(spark))
    bronze_layer(spark, _tables(folder), out, run_ts)
    return read_table(spark, out.bronze_customers)


def rejected_landing_files(spark: SparkSession, folder: str) -> DataFrame:
    """Files the bronze layer refuses for their header, by name."""
    return refused_files(read_table(spark, _tables(folder).files))


def land_country_lookup(spark: SparkSession, folder: str, run_ts: datetime = ALL_DATES_RUN,
                        root: str | None = None) -> DataFrame:
    """Bronze lookup rows as given, stamped with the load time, as written."""
    out = LayerPaths(root or scratch_root(spark))
    land_lookup(read_table(spark, _tables(folder).lookup), run_ts).write.parquet(out.bronze_lookup)
    return read_table(spark, out.bronze_lookup)


def clean_country_lookup(spark: SparkSession, folder: str, run_ts: datetime = ALL_DATES_RUN,
                         root: str | None = None) -> DataFrame:
    """Silver lookup, written after the check for repeated codes."""
    out = LayerPaths(root or scratch_root(spark))
    land_lookup(read_table(spark, _tables(folder).lookup), run_ts).write.parquet(out.bronze_lookup)
    clean_lookup_layer(spark, out)
    return read_table(spark, out.silver_lookup)


def validate_customer_records(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Every landed line with its rejection reasons; rejected lines are written
    to a quarantine table."""
    out = LayerPaths(root or scratch_root(spark))
    lines = landed(spark, folder, how="left")
    checked = (clean.validate_records(lines, clean.customer_rules())
               .select("file_id", *FEED_COLUMNS, "reasons", "valid"))
    checked.where(~F.col("valid")).write.parquet(out.quarantine)
    return checked


def build_silver_customers(spark: SparkSession, folder: str, dates: Sequence[date] | None = None,
                           run_ts: datetime = ALL_DATES_RUN, root: str | None = None) -> DataFrame:
    """Silver customers written by the silver layer from all valid lines of ``dates``.

    The silver lookup and the quarantine are written beside it.
    """
    out = LayerPaths(root or scratch_root(spark))
    t = _tables(folder)
    land_lookup(read_table(spark, t.lookup), run_ts).write.parquet(out.bronze_lookup)
    lines = landed(spark, folder, dates)
    silver_from_lines(spark, lines, out, run_ts)
    return read_table(spark, out.silver_customers)


def parse_updated_at(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.parse_report(read_table(spark, _tables(folder).feed))


def latest_record_per_customer(spark: SparkSession, folder: str) -> DataFrame:
    return clean.latest_raw_record(read_table(spark, _tables(folder).feed))


def screen_landing_files(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(folder)
    return profiling.screen_files(read_table(spark, t.files), read_table(spark, t.feed))


def feed_quality_profile(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.column_profile(landed(spark, folder), "business_date")


def key_whitespace_variants(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.key_spelling_variants(read_table(spark, _tables(folder).feed))


def unmatched_country_codes(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.unmatched_codes(valid_lines(spark, folder),
                                     read_table(spark, _tables(folder).lookup))


def duplicate_key_groups(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.duplicate_key_groups(landed(spark, folder))


def distinct_keys_per_delivery(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.keys_per_delivery(valid_lines(spark, folder), dimension(spark, folder))


def stream_feed_quality_counts(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Valid and quarantined lines per business date, counted by a file stream."""
    from dimflow.streaming.monitor import stream_feed_quality_counts as monitor
    return monitor(spark, folder, root)


def ingest_new_files(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """The dimension after the recurring streaming load has taken every landed file."""
    from dimflow.streaming.ingest import ingest_new_files as ingest
    return ingest(spark, folder, root)


def approx_distinct_customers_per_delivery(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.approx_keys_per_delivery(valid_lines(spark, folder))


def late_arriving_records(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.late_records(valid_lines(spark, folder))


def version_at_record_time(spark: SparkSession, folder: str) -> DataFrame:
    lines = (valid_lines(spark, folder)
             .select("file_id", "cust_id", parse_source_time("updated_at").alias("updated_at"))
             .where(F.col("updated_at").isNotNull()))
    return (reporting.version_at(lines, dimension(spark, folder), SPEC, "updated_at")
            .select("file_id", "cust_id", "updated_at", "customer_sk"))


def dormant_current_customers(spark: SparkSession, folder: str) -> DataFrame:
    return reporting.dormant_current(dimension(spark, folder), SPEC, valid_lines(spark, folder))


# ---------------------------------------------------------------- change detection

def tracked_row_hash(spark: SparkSession, folder: str) -> DataFrame:
    return dimension(spark, folder).select("customer_sk", "cust_id",
                                           row_hash(SPEC.tracked).alias("row_hash"))


def strict_row_hash(spark: SparkSession, folder: str) -> DataFrame:
    return dimension(spark, folder).select("customer_sk", "cust_id",
                                           strict_hash(SPEC.tracked).alias("strict_hash"))


def _current(spark: SparkSession, folder: str) -> DataFrame:
    return changes.split_current_history(dimension(spark, folder), SPEC)[0]


def match_current_versions(spark: SparkSession, folder: str, business_date: date = DEFAULT_DATE) -> DataFrame:
    return changes.match_current(_batch(spark, folder, business_date), _current(spark, folder), SPEC)


def new_records(spark: SparkSession, folder: str, business_date: date = DEFAULT_DATE) -> DataFrame:
    return changes.new_records(_batch(spark, folder, business_date), _current(spark, folder), SPEC)


def changed_records(spark: SparkSession, folder: str, business_date: date = DEFAULT_DATE) -> DataFrame:
    return changes.changed_records(_batch(spark, folder, business_date), _current(spark, folder), SPEC)


def unchanged_records(spark: SparkSession, folder: str, business_date: date = DEFAULT_DATE) -> DataFrame:
    return changes.unchanged_records(_batch(spark, folder, business_date), _current(spark, folder), SPEC)


def carry_forward_versions(spark: SparkSession, folder: str, business_date: date = DEFAULT_DATE) -> DataFrame:
    cur = _current(spark, folder)
    changed = changes.changed_records(_batch(spark, folder, business_date), cur, SPEC)
    return scd2.carry_forward(cur, changed, SPEC).select(*SPEC.columns)


def expire_changed_versions(spark: SparkSession, folder: str, business_date: date = DEFAULT_DATE) -> DataFrame:
    cur = _current(spark, folder)
    changed = changes.changed_records(_batch(spark, folder, business_date), cur, SPEC)
    return scd2.expire_versions(cur, changed, SPEC, run_time(business_date)).select(*SPEC.columns)


def _last_key(spark: SparkSession, folder: str) -> DataFrame:
    """The last key in use; a missing tracker or dimension holds none, and 0 stands for no key at all."""
    t = _tables(folder)
    return tracking.last_surrogate_key(read_if_exists(spark, t.tracker),
                                       read_dimension(spark, t.dimension, SPEC), SPEC, spark)


def open_new_versions(spark: SparkSession, folder: str, business_date: date = DEFAULT_DATE) -> DataFrame:
    src = _batch(spark, folder, business_date)
    cur = _current(spark, folder)
    return scd2.open_versions(changes.new_records(src, cur, SPEC),
                              changes.changed_records(src, cur, SPEC),
                              SPEC, run_time(business_date), _last_key(spark, folder))


def _merge(spark: SparkSession, folder: str, business_date: date, spec=SPEC, dim=None):
    dim = dim if dim is not None else dimension(spark, folder)
    return scd2.scd2_merge(dim, _batch(spark, folder, business_date), spec,
                           run_time(business_date), _last_key(spark, folder))


def scd2_merge(spark: SparkSession, folder: str, business_date: date = DEFAULT_DATE) -> DataFrame:
    return _merge(spark, folder, business_date).dimension


def scd2_merge_stored_hash(spark: SparkSession, folder: str, business_date: date = DEFAULT_DATE) -> DataFrame:
    spec = SPEC.with_(hash_column="hash_value")
    dim = dimension(spark, folder).withColumn("hash_value", F.lit(None).cast("string"))
    return _merge(spark, folder, business_date, spec, dim).dimension.select(*spec.columns)


def scd2_merge_null_open_end(spark: SparkSession, folder: str, business_date: date = DEFAULT_DATE) -> DataFrame:
    return scd2.null_open_end(_merge(spark, folder, business_date).dimension, SPEC)


def merge_stats(spark: SparkSession, folder: str, business_date: date = DEFAULT_DATE) -> DataFrame:
    dim = dimension(spark, folder)
    m = _merge(spark, folder, business_date, dim=dim)
    flag = F.col(SPEC.flag) == F.lit(SPEC.current_value)
    before = dim.agg(F.count(F.when(flag, 1)).alias("current_before"),
                     F.count(F.when(~F.coalesce(flag, F.lit(False)), 1)).alias("history_before"))
    after = m.dimension.agg(F.count(F.lit(1)).alias("final_rows"),
                            F.count(F.when(flag, 1)).alias("current_after"))
    s = m.stats()
    received = m.source.agg(F.count(F.lit(1)).alias("received"))
    return (s.crossJoin(received).crossJoin(before).crossJoin(after).select(
        F.col("received").cast("long"),
        F.col("current_before").cast("long"), F.col("history_before").cast("long"),
        F.col("new_rows").cast("long"), F.col("changed_rows").cast("long"),
        F.col("unchanged_rows").cast("long"), F.col("final_rows").cast("long"),
        F.col("current_after").cast("long")))


def row_count_reconciliation(spark: SparkSession, folder: str, business_date: date = DEFAULT_DATE) -> DataFrame:
    dim = dimension(spark, folder)
    src = _batch(spark, folder, business_date)
    m = scd2.scd2_merge(dim, src, SPEC, run_time(business_date), _last_key(spark, folder))
    counts = (src.agg(F.count(F.lit(1)).cast("long").alias("source_rows"))
              .crossJoin(m.stats())
              .crossJoin(dim.agg(F.count(F.lit(1)).cast("long").alias("before_rows")))
              .crossJoin(m.dimension.agg(F.count(F.lit(1)).cast("long").alias("after_rows"))))
    return quality.reconcile(counts.select(
        "source_rows", *[F.col(c).cast("long").alias(c) for c in ("new_rows", "changed_rows", "unchanged_rows")],
        "before_rows", "after_rows"))


def history_integrity_check(spark: SparkSession, folder: str, business_date: date = DEFAULT_DATE) -> DataFrame:
    dim = dimension(spark, folder)
    return quality.history_integrity(dim, _merge(spark, folder, business_date, dim=dim).dimension, SPEC)


def tracker_record(spark: SparkSession, folder: str, business_date: date = DEFAULT_DATE) -> DataFrame:
    src = _batch(spark, folder, business_date)
    m = _merge(spark, folder, business_date)
    top = m.dimension.agg(F.max(SPEC.surrogate_key).alias("k"))
    return tracking.tracker_record(src, SPEC, run_time(business_date), top)


# ---------------------------------------------------------------- keys

def assign_surrogate_keys(spark: SparkSession, folder: str) -> DataFrame:
    dim = dimension(spark, folder).select("customer_sk", "cust_id", "valid_from")
    return assign_keys(dim, ["cust_id", "valid_from", "customer_sk"], "new_sk", 0).select(
        "customer_sk", "cust_id", "valid_from", "new_sk")


def continue_surrogate_keys(spark: SparkSession, folder: str) -> DataFrame:
    dim = dimension(spark, folder)
    fresh = (valid_lines(spark, folder).select("cust_id").distinct()
             .join(dim.select("cust_id"), "cust_id", "left_anti"))
    return assign_keys(fresh, ["cust_id"], "customer_sk", _last_key(spark, folder)).select(
        "cust_id", "customer_sk")


def last_surrogate_key(spark: SparkSession, folder: str) -> DataFrame:
    return _last_key(spark, folder)


def high_water_marks(spark: SparkSession, folder: str) -> DataFrame:
    dim = dimension(spark, folder)
    open_end = ts_literal(OPEN_END)
    return dim.agg(
        F.max("customer_sk").alias("max_customer_sk"),
        F.max("valid_from").alias("max_valid_from"),
        F.max("load_date").alias("max_load_date"),
        F.max("updated_at").alias("max_updated_at"),
        F.max(F.when(F.col("valid_to") < open_end, F.col("valid_to"))).alias("max_closed_valid_to"),
    )


def load_history(spark: SparkSession, folder: str) -> DataFrame:
    return tracking.load_history(tracker(spark, folder), SPEC)


# ---------------------------------------------------------------- quality

def null_key_check(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_not_null(dimension(spark, folder), SPEC)


def unique_surrogate_check(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_unique(dimension(spark, folder), SPEC)


def single_current_check(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_single_current(dimension(spark, folder), SPEC)


def flag_value_check(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_flag_values(dimension(spark, folder), SPEC)


def quality_gate_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_report(dimension(spark, folder), SPEC)


# ---------------------------------------------------------------- reports

def current_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return reporting.current_snapshot(dimension(spark, folder), SPEC)


def version_history(spark: SparkSession, folder: str, keys: Sequence[str] | None = None) -> DataFrame:
    key_df = None
    if keys is not None:
        key_df = spark.createDataFrame([(k,) for k in keys], "cust_id string")
    return reporting.version_history(dimension(spark, folder), SPEC, key_df)


def snapshot_as_of(spark: SparkSession, folder: str, ts: datetime = SNAPSHOT_TS) -> DataFrame:
    return reporting.snapshot_as_of(dimension(spark, folder), SPEC, ts)


def changes_between_snapshots(spark: SparkSession, folder: str, t1: datetime = CHANGE_T1,
                              t2: datetime = CHANGE_T2) -> DataFrame:
    return reporting.changes_between_snapshots(dimension(spark, folder), SPEC, t1, t2)


def attribute_change_log(spark: SparkSession, folder: str) -> DataFrame:
    return reporting.attribute_change_log(dimension(spark, folder), SPEC)


def attribute_change_counts(spark: SparkSession, folder: str) -> DataFrame:
    return reporting.attribute_change_counts(attribute_change_log(spark, folder))


def customers_by_region_as_of(spark: SparkSession, folder: str, ts: datetime = REGION_TS) -> DataFrame:
    return reporting.customers_by_region_as_of(dimension(spark, folder), SPEC, ts)


def most_versioned_customers(spark: SparkSession, folder: str, top: int = 100) -> DataFrame:
    return reporting.most_versioned(dimension(spark, folder), SPEC, top)


def versions_opened_per_run(spark: SparkSession, folder: str) -> DataFrame:
    return reporting.versions_opened_per_run(dimension(spark, folder), SPEC)


def reverted_changes(spark: SparkSession, folder: str) -> DataFrame:
    return reporting.reverted_changes(dimension(spark, folder), SPEC)


# ---------------------------------------------------------------- loads

def _store(root: str, tables: CustomerTables | None, spec: DimensionSpec = SPEC) -> DimensionStore:
    seed_dim = tables.dimension if tables else None
    seed_tracker = tables.tracker if tables else None
    return DimensionStore(f"{root}/gold", spec, seed_dim, seed_tracker)


def _load_batch(spark: SparkSession, tables: CustomerTables, root: str, store: DimensionStore,
                dates: Sequence[date] | None, run_ts: datetime, tag: str,
                stop_before_commit: bool = False,
                lookup: tuple[DataFrame, int] | None = None) -> dict:
    """Build and store the silver batch of ``dates``, then load it into ``store``.

    ``lookup`` is a cleaned, checked lookup with its row count, when the
    caller loads several batches against the same one.
    """
    out = LayerPaths(f"{root}/{tag}")
    lookup, rows = lookup or silver_lookup(spark, _folder_of(tables), run_ts)
    lines = valid_lines(spark, _folder_of(tables), dates)
    clean.build_silver(lines, lookup, run_ts, rows).write.mode("errorifexists").parquet(out.silver_customers)
    batch = read_table(spark, out.silver_customers)
    return gold_load(spark, batch, store, run_ts, SPEC, stop_before_commit=stop_before_commit)


def _folder_of(tables: CustomerTables) -> str:
    return tables.feed.rsplit("/", 1)[0]


def initial_dimension_load(spark: SparkSession, folder: str, business_date: date = FIRST_DATE,
                           root: str | None = None) -> DataFrame:
    tables = _tables(folder)
    root = root or scratch_root(spark)
    store = _store(root, None)
    _load_batch(spark, tables, root, store, [business_date], run_time(business_date), "batch")
    return store.read(spark)


def incremental_dimension_load(spark: SparkSession, folder: str, business_date: date = DEFAULT_DATE,
                               root: str | None = None, dimension_path: str | None = None) -> DataFrame:
    """Load one business date into the folder's dimension, or into the one at ``dimension_path``."""
    tables = _tables(folder)
    tables = replace(tables, dimension=dimension_path or tables.dimension)
    root = root or scratch_root(spark)
    store = _store(root, tables)
    _load_batch(spark, tables, root, store, [business_date], run_time(business_date), "batch")
    return store.read(spark)


def daily_load_run(spark: SparkSession, folder: str, business_date: date = DEFAULT_DATE,
                   root: str | None = None) -> DataFrame:
    root = root or scratch_root(spark)
    store, _ = run_daily(spark, _tables(folder), root, business_date)
    return store.read(spark)


def layer_counts(spark: SparkSession, folder: str, business_date: date = DEFAULT_DATE,
                 root: str | None = None) -> DataFrame:
    root = root or scratch_root(spark)
    store, _ = run_daily(spark, _tables(folder), root, business_date)
    out = LayerPaths(root)
    dim = store.read(spark)
    parts = [
        ("bronze_customers", read_table(spark, out.bronze_customers)),
        ("bronze_lookup", read_table(spark, out.bronze_lookup)),
        ("silver_customers", read_table(spark, out.silver_customers)),
        ("silver_lookup", read_table(spark, out.silver_lookup)),
        ("gold_dimension", dim),
        ("gold_current", reporting.current_snapshot(dim, SPEC)),
        ("tracker", store.tracker(spark)),
    ]
    counts = [df.agg(F.count(F.lit(1)).cast("long").alias("row_count"))
              .select(F.lit(name).alias("layer"), "row_count") for name, df in parts]
    out_df = counts[0]
    for c in counts[1:]:
        out_df = out_df.unionByName(c)
    return out_df


def replay_deliveries_in_order(spark: SparkSession, folder: str, root: str | None = None,
                               dates: Sequence[date] | None = None, spec: DimensionSpec = SPEC) -> DataFrame:
    """Load each business date in turn into the existing dimension, committing each.

    Columns that ``spec`` tracks beyond the usual ones are taken from the feed.
    """
    tables = _tables(folder)
    root = root or scratch_root(spark)
    store = _store(root, tables, spec)
    # Every date's silver rows from one scan of the feed, stored by date; each
    # load then reads only its own date's folder. A rerun on the same root
    # skips the dates already committed.
    by_date = f"{root}/silver_by_date-{uuid.uuid4().hex[:12]}"
    batches = feed_batches(spark, folder, dates, spec.added).drop("run_ts")
    batches.write.partitionBy("business_date").parquet(by_date)
    schema = StructType([*[StructField(c, StringType()) for c in spec.added], *SILVER_BY_DATE_SCHEMA])
    staged = spark.read.schema(schema).parquet(by_date)
    done = set(store.committed_batches(spark))
    for d in dates or business_dates(spark, tables):
        batch_id = f"date-{d.isoformat()}"
        if batch_id in done:
            continue
        batch = (staged.where(F.col("business_date") == F.lit(d)).drop("business_date")
                 .withColumn("load_date", ts_literal(run_time(d))))
        gold_load(spark, batch, store, run_time(d), spec, batch_id=batch_id)
    return store.read(spark)


def track_another_attribute(spark: SparkSession, folder: str, root: str | None = None,
                            dates: Sequence[date] | None = None) -> DataFrame:
    """Load each business date while the dimension starts to track ``country_code``.

    A customer's code is filled in when it is first delivered; only later
    changes of it open a version.
    """
    spec = SPEC.with_(tracked=(*SPEC.tracked, "country_code"), added=("country_code",))
    return replay_deliveries_in_order(spark, folder, root, dates, spec)


def load_all_deliveries_at_once(spark: SparkSession, folder: str, root: str | None = None,
                                run_ts: datetime = ALL_DATES_RUN) -> DataFrame:
    tables = _tables(folder)
    root = root or scratch_root(spark)
    store = _store(root, tables)
    _load_batch(spark, tables, root, store, None, run_ts, "all")
    return store.read(spark)


def resume_interrupted_load(spark: SparkSession, folder: str, business_date: date = DEFAULT_DATE,
                            root: str | None = None) -> DataFrame:
    """A load stopped between its dimension write and its tracker row, then rerun."""
    tables = _tables(folder)
    root = root or scratch_root(spark)
    store = _store(root, tables)
    try:
        _load_batch(spark, tables, root, store, [business_date], run_time(business_date),
                    "attempt-1", stop_before_commit=True)
    except UncommittedRunError:
        pass
    _load_batch(spark, tables, root, store, [business_date], run_time(business_date), "attempt-2")
    return store.read(spark)


def feed_batches(spark: SparkSession, folder: str, dates: Sequence[date] | None = None,
                 keep: Sequence[str] = ()) -> DataFrame:
    """Silver rows of every business date at once, tagged with date and run time.

    The same cleaning, deduplication and enrichment as ``silver``, with the
    business date added to the deduplication key.
    """
    lookup, rows = silver_lookup(spark, folder)
    batches = clean.build_silver_batches(valid_lines(spark, folder, dates), lookup, "business_date", rows, keep)
    return batches.withColumn("run_ts", nightly_run_ts("business_date"))


def nightly_run_ts(date_col: str):
    """The run time of a business date column: the next day at 02:00 UTC."""
    day = F.date_add(F.col(date_col), 1).cast("string")
    return F.to_timestamp(F.concat(day, F.lit(" 02:00:00Z")), "yyyy-MM-dd HH:mm:ssX")


def rebuild_dimension_from_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The dimension from an initial load of the first date and a merge per later date.

    Computed in one pass with ``history.build_history``, which gives the
    same rows as the sequential loads.
    """
    batches = feed_batches(spark, folder)
    return history.build_history(batches, SPEC, "business_date", "run_ts", 0)
