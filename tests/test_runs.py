"""Pipeline runs over the smallest sample: rebuilds, window runs and tenant runs."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.conftest import same_rows
from tillflow.functions.payload import ntz_literal
from tillflow.plans import runs
from tillflow.plans.models import ALL_TABLES, DERIVED_TABLES, build_all, compute
from tillflow.sources.raw import RawInputs, load_raw
from tillflow.sources.store import TableStore

CUTOFF = dt.datetime(2026, 5, 18)


def _before(raw: RawInputs, cutoff: dt.datetime) -> RawInputs:
    ms = int((cutoff - dt.datetime(1970, 1, 1)).total_seconds() * 1000)
    return RawInputs(
        raw.staging.where(F.col("load_date") < ntz_literal(cutoff)),
        raw.stores.where(F.col("__source_ts_ms") < ms),
        raw.orgs.where(F.col("__source_ts_ms") < ms),
    )


@pytest.fixture(scope="module")
def raw(spark, sample_dir):
    return load_raw(spark, sample_dir)


@pytest.fixture(scope="module")
def expected(raw):
    return build_all(raw)


@pytest.fixture(scope="module")
def rebuilt(spark, raw):
    from tillflow.session import shared_root

    store = TableStore(spark, shared_root(spark, "test"), new=True)
    runs.full_rebuild(store, _before(raw, CUTOFF))
    runs.full_rebuild(store, raw)
    return store


def test_full_rebuild_after_a_prior_state_equals_a_fresh_build(rebuilt, expected):
    for name in ALL_TABLES:
        assert same_rows(rebuilt.read(name), expected[name]), name


def test_rebuild_advances_watermarks_after_writing(rebuilt, expected):
    for spec in ("bronze_tickets", "bronze_ticket_lines"):
        newest = expected[spec].agg(F.max("load_date")).first()[0]
        assert rebuilt.watermark(spec) == newest


def test_window_recompute_equals_filtered_full_model(rebuilt):
    window = runs.DateWindow(dt.date(2026, 4, 1), dt.date(2026, 4, 20))
    scope = {
        "daily_customer_cnt": "sale_date",
        "ra_hourly_sales": "hour_close",
        "customer_first_tx_timestamp": None,
    }
    for name in DERIVED_TABLES:
        col = scope.get(name, "process_date")
        full = compute(name, rebuilt.read)
        naive = full.where(window.scope(col)) if col else full
        assert same_rows(runs.fresh_rows(name, rebuilt.read, window), naive), name


def test_store_reprocess_touches_only_that_store(spark, raw, expected):
    from tillflow.session import shared_root

    store = TableStore(spark, shared_root(spark, "test"), new=True)
    runs.full_rebuild(store, _before(raw, CUTOFF))
    prior_gold = store.read("ra_hourly_sales")
    prior_rows = prior_gold.where("store_id <> '1017'").collect()
    mark = store.watermark("bronze_tickets")
    gold = runs.reprocess_store(store, raw, "1017")
    assert same_rows(gold.where("store_id = '1017'"), expected["ra_hourly_sales"].where("store_id = '1017'"))
    assert sorted(map(tuple, gold.where("store_id <> '1017'").collect()), key=str) == sorted(map(tuple, prior_rows), key=str)
    assert store.watermark("bronze_tickets") == mark
    assert same_rows(
        store.read("bronze_tickets").where("store_id = '1017'"),
        expected["bronze_tickets"].where("store_id = '1017'"),
    )


def test_incremental_run_then_rebuild_equals_fresh_build(spark, raw, expected):
    from tillflow.session import shared_root

    store = TableStore(spark, shared_root(spark, "test"), new=True)
    runs.full_rebuild(store, _before(raw, CUTOFF))
    first = runs.incremental_run(store, raw, dt.date(2026, 5, 20), 2).collect()
    again = runs.incremental_run(store, raw, dt.date(2026, 5, 20), 2).collect()
    assert sorted(map(tuple, first), key=str) == sorted(map(tuple, again), key=str)
    for spec in ("bronze_tickets", "bronze_tax_log", "tenant_stores"):
        assert same_rows(store.read(spec), expected[spec]), spec
    runs.full_rebuild(store, raw)
    assert same_rows(store.read("ra_hourly_sales"), expected["ra_hourly_sales"])


def test_contract_violation_stops_the_run_before_it_commits(spark, raw):
    from tillflow.operators.quality import ContractViolation
    from tillflow.plans import quality
    from tillflow.session import shared_root

    store = TableStore(spark, shared_root(spark, "test"), new=True)
    if quality.violation_sample(build_all(raw)["ra_hourly_sales"]).isEmpty():
        pytest.skip("the sample report has no violating row")
    with pytest.raises(ContractViolation):
        runs.full_rebuild(store, raw, check_contract=True)
    assert not store.exists("ra_hourly_sales") and not store.exists("bronze_tickets")
    assert TableStore(spark, store.root).commits().isEmpty()
