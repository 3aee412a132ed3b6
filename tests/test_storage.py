"""Stored tables keep every row through empty writes, replays, clustered layouts and folder logs."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.conftest import same_rows
from tests.helpers import BASE, Log
from tillflow.functions import payload
from tillflow.plans import bronze, maintenance, reports, runs
from tillflow.plans.models import build_all
from tillflow.sources.raw import load_raw
from tillflow.sources.store import TableStore
from tillflow.streaming import cdc_streams

SCHEMA = "store_id string, ticket_id string, day date, n long"


def test_empty_upsert_keeps_every_stored_month(spark, store):
    first = spark.createDataFrame([("1", "a", dt.date(2024, 1, 5), 1), ("1", "b", dt.date(2024, 2, 5), 2)], SCHEMA)
    later = spark.createDataFrame([("1", "c", dt.date(2024, 3, 5), 3)], SCHEMA)
    store.write("t", first, "create", schema=first.schema, partition_by=runs.month_of("day"))
    store.write("t", later, "add", schema=first.schema, partition_by=runs.month_of("day"), replaced={"2024-03"})
    maintenance.keyed_upsert(store, "t", first.where("false"), ["store_id", "ticket_id"])
    assert TableStore(spark, store.root).read("t", first.schema).count() == 3


def test_stopped_replay_over_a_current_table_keeps_new_versions(spark, store):
    log = Log()
    for day, price in ((0, 1), (1, 2), (2, 3)):
        log.add("posper_ticket", "a", {"id": "a", "total_price": price}, sync=BASE + dt.timedelta(days=day))
    events = log.frame(spark)
    current = runs.apply_cdc_increment(store, events).select("total_price").first()[0]
    # A replay that only sees the first day is one that stopped after it.
    written = TableStore.write

    def stop(self, *args, **kwargs):
        written(self, *args, **kwargs)
        raise KeyboardInterrupt

    TableStore.write = stop
    try:
        with pytest.raises(KeyboardInterrupt):
            runs.replay_daily(store, events)
    finally:
        TableStore.write = written
    rows = TableStore(spark, store.root).read(bronze.TICKETS.table).select("total_price").collect()
    assert [r[0] for r in rows] == [current] == [3]


def test_replayed_day_keeps_folders_without_its_rows(spark, store):
    log = Log()
    log.add("posper_ticket", "a", {"id": "a", "total_price": 1}, sync=BASE)
    log.add("posper_ticket", "b", {"id": "b", "total_price": 1}, sync=BASE + dt.timedelta(days=40))
    log.add("posper_ticket", "b", {"id": "b", "total_price": 2}, sync=BASE + dt.timedelta(days=41))
    # Landed last, but older than what is stored.
    log.add("posper_ticket", "b", {"id": "b", "total_price": 3}, sync=BASE, load=BASE + dt.timedelta(days=42))
    out = runs.replay_daily(store, log.frame(spark))
    assert sorted((r.ticket_id, int(r.total_price)) for r in out.collect()) == [("a", 1), ("b", 2)]
    versions = {part.split("/")[-2] for part in store.parts("bronze_tickets")}
    assert len(versions) == 2
    days = store.commits().where("operation = 'replay_day'")
    assert days.count() == 4 and days.select("progress").distinct().count() == 4


def test_streams_read_logs_stored_as_folders(spark, sample_dir, store, tmp_path):
    raw = load_raw(spark, sample_dir)
    raw.staging.repartition(3).write.parquet(str(tmp_path / "pos_staging.parquet"))
    cdc_streams.run_pos_bronze_stream(spark, str(tmp_path), store)
    expected = build_all(raw)["bronze_tickets"]
    assert expected.count() > 0 and same_rows(store.read("bronze_tickets"), expected)


def test_clustered_files_are_sorted_and_add_no_column(spark, sample_dir, store):
    lines = build_all(load_raw(spark, sample_dir))["ticketline_sales"]
    maintenance.write_clustered(store, "ticketline_sales", lines, "process_date", ["store_id", "date_close"])
    assert store.read("ticketline_sales").columns == lines.columns
    folder = store.last_commit("ticketline_sales").path
    for where, _, names in os.walk(folder.removeprefix("file:")):
        for name in (n for n in names if n.endswith(".parquet")):
            table = pq.ParquetFile(os.path.join(where, name)).read(["store_id", "date_close"])
            keys = [(a or "", b or dt.datetime.min) for a, b in zip(*(c.to_pylist() for c in table.columns), strict=True)]
            assert keys == sorted(keys)


def test_only_json_booleans_are_booleans(spark):
    rows = spark.createDataFrame([('{"x": true}',), ('{"x": "yes"}',), ('{"x": 1}',), ('{"x": null}',), ("{}",)], "j string")
    lenient = rows.select(payload.field(payload.parse("j"), "x", "boolean", strict=False)).collect()
    assert [r[0] for r in lenient] == [True, None, None, None, None]
    with pytest.raises(Exception, match="not a boolean"):
        rows.select(payload.field(payload.parse("j"), "x", "boolean")).collect()


def test_an_extreme_hour_is_flagged_against_six_other_weeks(spark):
    start = dt.datetime(2024, 1, 1, 10)
    sales = [100, 101, 99, 100, 102, 98, 100_000]
    rows = [("1", start + dt.timedelta(weeks=i), 1, float(x)) for i, x in enumerate(sales)]
    # The day after is always busy, which is usual for that weekday.
    rows += [("1", start + dt.timedelta(weeks=i, days=1), 1, 5000.0 + i) for i in range(7)]
    report = spark.createDataFrame(rows, "store_id string, hour_close timestamp_ntz, ticket_count long, gross_sales double")
    flagged = reports.hourly_sales_anomalies(report).where("is_anomaly").select(F.col("gross_sales").cast("double")).collect()
    assert [r[0] for r in flagged] == [100_000.0]


def test_clean_up_merges_files_and_removes_only_what_nothing_uses(spark, store):
    log = Log()
    log.add("posper_ticket", "a", {"id": "a", "total_price": 1}).add("posper_ticket", "b", {"id": "b", "total_price": 2})
    first = runs.apply_cdc_increment(store, log.frame(spark))
    assert first.count() == 2
    # Another job's staged data in the same store.
    foreign = TableStore(spark, store.root).stage(spark.range(3), "other-rows")
    log.add("posper_ticket", "c", {"id": "c", "total_price": 3}).add("posper_ticket", "a", None, op="d", deleted=True)
    runs.apply_cdc_increment(store, log.frame(spark))
    name = bronze.TICKETS.table
    addition = store.read(name).withColumn("ticket_id", F.lit("d"))
    store.write(name, addition.limit(1), "add", partition_by=runs.part_of(name), replaced=set())
    before = sorted(map(str, store.read(name).collect()))
    mark, writes = store.watermark(name), store.commits().count()
    assert store.scattered_parts(name)

    done = {r.table_name: r for r in maintenance.clean_up(store).collect()}
    again = {r.table_name: r.rows for r in maintenance.clean_up(store).collect()}
    assert len(done) == 16 and again == {table: r.rows for table, r in done.items()}
    assert done[name].rows == len(before) == 3 and done[name].removed_files > 0
    fresh = TableStore(spark, store.root)
    assert sorted(map(str, fresh.read(name).collect())) == before and not fresh.scattered_parts(name)
    assert fresh.watermark(name) == mark and fresh.commits().count() == writes + 1
    assert foreign.count() == 3
    root = store.root.removeprefix("file:")
    kept = {part.removeprefix("file:") for part in fresh.parts(name)}
    found = {os.path.join(where, d) for where, dirs, _ in os.walk(f"{root}/tables/{name}") for d in dirs if "=" in d}
    assert found == kept


def test_clean_up_waits_for_the_end_of_a_transaction(store):
    with pytest.raises(RuntimeError, match="transaction"), store.transaction():
        store.remove_superseded()
