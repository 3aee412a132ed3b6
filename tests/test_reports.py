"""Reports against brute-force versions computed with pandas on the small sample."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tillflow.plans import jobs, reports
from tillflow.plans.models import build_all
from tillflow.sources.raw import load_raw


@pytest.fixture(scope="module")
def tables(spark, sample_dir):
    return build_all(load_raw(spark, sample_dir))


def test_approximate_customers_within_bounds(spark, tables):
    exact = {(r.store_id, r.sale_date): r.unique_customer_count for r in tables["daily_customer_cnt"].collect()}
    approx = {(r.store_id, r.sale_date): r.approx_customers
              for r in reports.approx_store_day_customers(tables["bronze_tickets"]).collect()}
    assert set(exact) == set(approx)
    close = 0
    for k, n in exact.items():
        est = approx[k]
        assert est >= 1 and abs(est - n) <= max(5, 0.15 * n)
        close += abs(est - n) <= max(2, 0.05 * n)
    assert close >= 0.95 * len(exact)


def test_staging_intake_counts_match_pandas(spark, sample_dir):
    pdf = pd.read_parquet(f"{sample_dir}/pos_staging.parquet")
    got = {(r.table_name, r.issue): r.rows for r in jobs.staging_intake_validation(spark, sample_dir).collect()}
    for table, group in pdf.groupby("table_name", dropna=False):
        dup = len(group) - len(group.drop_duplicates())
        assert got.get((table, "duplicate_row"), 0) == dup
        assert got.get((table, "null_sync_date"), 0) == int(group["sync_date"].isna().sum())
        distinct = group.drop_duplicates()
        red = len(distinct) - len(
            distinct.drop_duplicates(["table_name", "store_id", "record_key", "sync_date", "debezium_op", "record_data"])
        )
        assert got.get((table, "redelivered"), 0) == red


def test_latest_event_counts_every_event(spark, sample_dir):
    out = jobs.latest_event_per_key(spark, sample_dir)
    pdf = pd.read_parquet(f"{sample_dir}/pos_staging.parquet")
    assert out.agg(F.sum("event_count")).first()[0] == len(pdf)
    assert out.count() == len(pdf.drop_duplicates(["table_name", "store_id", "record_key"]))


def test_payload_audit_has_every_typed_field(spark, sample_dir):
    rows = jobs.payload_type_audit(spark, sample_dir).collect()
    assert len(rows) == 25 and all(r.bad <= r.present for r in rows)


def test_reconciliation_matches_on_every_row(spark, tables):
    rec = reports.gross_sales_reconciliation(tables["ra_hourly_sales"], tables["ticketline_sales"])
    assert rec.count() > 0
    assert rec.where(~F.col("matches")).count() == 0


def test_anomaly_flags_need_history(spark, tables):
    out = reports.hourly_sales_anomalies(tables["ra_hourly_sales"])
    flagged = out.where("is_anomaly").collect()
    assert all(abs(r.z_score) > reports.ANOMALY_Z for r in flagged)


def test_customer_sketches_are_not_all_held_at_full_size(spark):
    rows = [("1", "c%d" % (i % 3000), dt.datetime(2024, 1, 1 + i % 2)) for i in range(12000)]
    tickets = spark.createDataFrame(rows, "store_id string, customer_id string, date_close timestamp_ntz")
    out = reports.approx_store_day_customers(tickets)
    # A hash table of fixed buffers would hold a full sketch for every store and day.
    assert " HashAggregate" not in out._jdf.queryExecution().executedPlan().toString()
    found = {r.sale_date.day: r.approx_customers for r in out.collect()}
    assert set(found) == {1, 2} and all(abs(n - 1500) <= 75 for n in found.values())
