"""Three loads of made-up customers: a value that returns, a repeated line, a late record."""

from __future__ import annotations

import os

from dimflow.operators.clean import build_silver, clean_lookup
from dimflow.plans.catalog import query_layers
from dimflow.plans.layers import gold_load, run_csv_pipeline
from dimflow.sources.store import DimensionStore
from dimflow.spec import CUSTOMER_HEADER, CUSTOMER_SPEC
from tests.rows import OPEN, line, lines, lookup, ts

RUNS = [ts(2026, 3, 3, 2), ts(2026, 3, 6, 2), ts(2026, 3, 10, 2)]
MOVED = line("45", address="2 Elm Row", updated="2026-03-05")
EXTRACTS = [
    [line("45", updated="2026-03-02"), line("700", updated="2026-03-02")],
    [MOVED, MOVED, line("8", updated="2026-03-05")],
    [line("45", updated="2026-03-09"), line("700", email="old@example.com", updated="2026-02-20")],
]


def _history(spark, store):
    rows = (store.read(spark).select("customer_sk", "cust_id", "current_flag", "valid_from", "valid_to")
            .orderBy("customer_sk").collect())
    return [tuple(v.replace(tzinfo=OPEN.tzinfo) if hasattr(v, "year") else v for v in r) for r in rows]


def _write_csv(path, rows):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as out:
        out.writelines(f"{text}\n" for text in (CUSTOMER_HEADER, *(",".join(v or "" for v in r) for r in rows)))


def _write_lookup(path):
    with open(path, "w", encoding="utf-8") as out:
        out.write("country_code,country_name,region\nAA,Avalon,North\n")


def test_each_delivery_alone(spark, scratch):
    """A late record is the latest of its own delivery, so it opens a version."""
    store = DimensionStore(f"{scratch}/gold", CUSTOMER_SPEC)
    counts = []
    for run_ts, rows in zip(RUNS, EXTRACTS):
        silver = build_silver(lines(spark, rows), clean_lookup(lookup(spark)), run_ts, 3).checkpoint()
        c = gold_load(spark, silver, store, run_ts)
        counts.append((c["source_rows"], c["new_rows"], c["changed_rows"], c["after_rows"]))
    first, second, third = RUNS
    assert counts == [(2, 2, 0, 2), (2, 1, 1, 4), (2, 0, 2, 6)]
    assert _history(spark, store) == [
        (1, "45", "N", first, second), (2, "700", "N", first, third), (3, "45", "N", second, third),
        (4, "8", "Y", second, OPEN), (5, "45", "Y", third, OPEN), (6, "700", "Y", third, OPEN)]


def test_deliveries_that_pile_up_in_a_folder(spark, scratch):
    """Read with all earlier deliveries, a late record is not the latest and changes nothing."""
    _write_lookup(f"{scratch}/lookup.csv")
    store = DimensionStore(f"{scratch}/gold", CUSTOMER_SPEC)
    for i, (run_ts, rows) in enumerate(zip(RUNS, EXTRACTS)):
        _write_csv(f"{scratch}/landing/{i}.csv", rows)
        run_csv_pipeline(spark, f"{scratch}/landing", f"{scratch}/lookup.csv", f"{scratch}/run{i}", store, run_ts)
    assert [r[:3] for r in _history(spark, store)] == [
        (1, "45", "N"), (2, "700", "Y"), (3, "45", "N"), (4, "8", "Y"), (5, "45", "Y")]
    got = query_layers(spark, f"{scratch}/run2", """
        SELECT (SELECT count(*) FROM bronze_customers), (SELECT count(*) FROM silver_customers),
               (SELECT count(*) FROM gold_dimension WHERE current_flag = 'Y'),
               (SELECT max(last_surrogate_id) FROM load_tracker)""", store).first()
    assert tuple(got) == (7, 3, 3, 5)
