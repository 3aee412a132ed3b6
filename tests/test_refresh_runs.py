"""Refresh, backfill and repair runs over a hand-made log, with results worked out by hand.

All ids, names and amounts below are made up for the test.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.conftest import same_rows
from tests.helpers import Log, ms, orgs_frame, stores_frame
from tillflow.functions.payload import ntz_literal
from tillflow.operators import filters
from tillflow.plans import runs
from tillflow.plans.models import ALL_TABLES, build_all
from tillflow.sources.raw import RawInputs, read_pos_staging, write_pos_staging

DAY = dt.datetime(2024, 3, 1)


def _day(n: int, hour: int = 10) -> dt.datetime:
    return DAY + dt.timedelta(days=n, hours=hour)


def _sale(log: Log, store: str, ticket: str, closed: int, price: float, *, landed: int | None = None, synced: int | None = None, op: str = "c") -> None:
    """One ticket with one line, captured on its closing day and landed some days later."""
    at = dict(store=store, sync=_day(closed if synced is None else synced, 12), load=_day(closed if landed is None else landed, 13), op=op)
    log.add("posper_ticket", ticket, {"id": ticket, "dateOpen": ms(_day(closed, 9)), "dateClose": ms(_day(closed)), "ticket_type": "SALE"}, **at)
    log.add("posper_ticketline", f"l-{ticket}", {"id": f"u-{ticket}", "ticket_ticketline": ticket, "amount": 1, "priceSell": price}, **at)


def _stores(spark, *rows):
    """Store versions as ``(id, organisation, day of capture)``."""
    return stores_frame(spark, [(i, org, f"Store {i}", None, "[]", ms(_day(day)), False) for i, org, day in rows])


def _gross(store) -> dict[tuple[str, int], float]:
    """Gross sales by store and day from the stored report."""
    rows = store.read("ra_hourly_sales").groupBy("store_id", F.to_date("hour_close").alias("d")).agg(F.sum("gross_sales").alias("g")).collect()
    return {(r.store_id, (r.d - DAY.date()).days): float(r.g) for r in rows}


@pytest.fixture()
def inputs(spark):
    log = Log()
    for n in range(0, 40, 4):
        _sale(log, "1", f"a{n}", n, 10)
        _sale(log, "2", f"b{n}", n, 20)
    return log, _stores(spark, (1, 7, 0), (2, 8, 0)), orgs_frame(spark, [(7, "Org 7", ms(DAY)), (8, "Org 8", ms(DAY))])


def test_an_incremental_run_reads_no_payload_landed_before_the_watermark(spark, store, inputs):
    log, stores, orgs = inputs
    runs.full_rebuild(store, RawInputs(log.frame(spark), stores, orgs))
    runs.incremental_run(store, RawInputs(log.frame(spark), stores, orgs), _day(36).date())
    mark = store.watermark("bronze_tickets")
    _sale(log, "1", "new", 37, 5)
    _sale(log, "1", "a8", 8, 11, landed=38, synced=38, op="u")  # a correction of an old sale
    _sale(log, "1", "a12", 12, 99, landed=38, synced=11, op="u")  # an older version that lands late
    _sale(log, "2", "b16", 16, 0, landed=38, synced=38, op="d")  # a late delete
    whole = log.frame(spark)
    # Were an old payload read, typing it would fail the run.
    spoilt = whole.withColumn("record_data", F.when(F.col("load_date") < ntz_literal(mark), F.lit("{not JSON")).otherwise(F.col("record_data")))
    runs.incremental_run(store, RawInputs(spoilt, stores, orgs), _day(38).date())
    expected = build_all(RawInputs(whole, stores, orgs))
    for name in ("bronze_tickets", "bronze_ticket_lines"):
        assert same_rows(store.read(name), expected[name]), name
    assert store.read("bronze_tickets").where("ticket_id = 'b16'").isEmpty()
    # The next run starts from what this one has noted.
    _sale(log, "1", "a8", 8, 12, landed=39, synced=39, op="u")
    runs.incremental_run(store, RawInputs(log.frame(spark), stores, orgs), _day(39).date())
    assert same_rows(store.read("bronze_ticket_lines"), build_all(RawInputs(log.frame(spark), stores, orgs))["bronze_ticket_lines"])


def test_a_log_laid_out_by_landing_day_is_pruned(spark, inputs, tmp_path):
    log, _, _ = inputs
    write_pos_staging(log.frame(spark), str(tmp_path / "log"))
    read = read_pos_staging(spark, str(tmp_path / "log"))
    assert same_rows(read, log.frame(spark))
    some = read.where("table_name = 'posper_ticket'").where(filters.on_days("process_date", [_day(4).date(), _day(8).date()]))
    assert some.count() == 4
    plan = some._jdf.queryExecution().executedPlan().toString()
    pruned = plan.split("PartitionFilters: [")[1].split("]")[0]
    assert "table_name" in pruned and "process_date" in pruned


def test_a_backfill_repairs_its_window_and_nothing_else(spark, store, inputs):
    log, stores, orgs = inputs
    full = RawInputs(log.frame(spark), stores, orgs)
    runs.full_rebuild(store, full)
    before, mark = _gross(store), store.watermark("bronze_tickets")
    _sale(log, "1", "a12", 12, 15, landed=13, synced=13, op="u")  # in the window: 15 in place of 10
    _sale(log, "2", "b12", 12, 0, landed=14, synced=14, op="d")  # in the window: gone
    _sale(log, "1", "a28", 28, 77, landed=29, synced=29, op="u")  # outside of it: stays as it was
    runs.range_backfill(store, RawInputs(log.frame(spark), stores, orgs), _day(16).date(), 6)
    assert _gross(store) == before | {("1", 12): 15.0} | {("2", 12): 20.0} and store.watermark("bronze_tickets") == mark


def test_repairing_a_store_leaves_folders_of_other_buckets_as_they_were(spark, store, inputs):
    log, stores, orgs = inputs
    raw = RawInputs(log.frame(spark), stores, orgs)
    runs.full_rebuild(store, raw)
    before = {name: set(store.parts(name)) for name in ALL_TABLES}
    _sale(log, "1", "a20", 20, 33, landed=21, synced=21, op="u")
    _sale(log, "2", "b20", 20, 44, landed=21, synced=21, op="u")
    runs.reprocess_store(store, RawInputs(log.frame(spark), stores, orgs), "1")
    gross = _gross(store)
    assert gross["1", 20] == 33.0 and gross["2", 20] == 20.0
    own = {name: runs.parts_of_stores(store, name, spark.createDataFrame([("1",)], "store_id string")) for name in ALL_TABLES if store.is_partitioned(name)}
    for name, buckets in own.items():
        kept = {part for part in before[name] if store.part_key(part) not in buckets}
        assert kept == {part for part in store.parts(name) if store.part_key(part) not in buckets}, name
    assert any(before[name] & set(store.parts(name)) for name in own)


def test_repairing_an_organisation_takes_in_a_store_that_moved_to_it(spark, store, inputs):
    log, stores, orgs = inputs
    runs.full_rebuild(store, RawInputs(log.frame(spark), stores, orgs))
    assert {r.org_id for r in store.read("ra_hourly_sales").where("store_id = '2'").select("org_id").distinct().collect()} == {"8"}
    moved = stores.unionByName(_stores(spark, (2, 7, 30), (3, 8, 30)))
    _sale(log, "3", "c1", 31, 50)
    runs.reprocess_org(store, RawInputs(log.frame(spark), moved, orgs), "7")
    report = store.read("ra_hourly_sales").groupBy("store_id", "org_id").agg(F.sum("gross_sales").alias("g")).collect()
    assert {(r.store_id, r.org_id, float(r.g)) for r in report} == {("1", "7", 100.0), ("2", "7", 200.0)}
