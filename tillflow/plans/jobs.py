"""Ready-to-run jobs: each takes a Spark session and the folder holding the raw
change logs (``pos_staging``, ``platform_organization_entity`` and
``platform_organization_organization`` as Parquet) and returns a DataFrame.

Most jobs compute over the whole input and write nothing.  The pipeline and
stream jobs at the end write their tables into a fresh store under the
session's shared checkpoint folder and return the stored result.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tillflow.plans import intake, maintenance, quality, reports, runs, sales_reports
from tillflow.plans.models import build_all
from tillflow.session import configure, shared_root
from tillflow.sources.raw import load_raw
from tillflow.sources.store import TableStore
from tillflow.streaming import cdc_streams

# Organisation whose stores the tenant-scope job selects by default.
DEFAULT_SCOPE_ORG = "9003"


def _tables(spark: SparkSession, folder: str):
    configure(spark)
    return build_all(load_raw(spark, folder))


def _staging(spark: SparkSession, folder: str) -> DataFrame:
    configure(spark)
    return load_raw(spark, folder).staging


# ------------------------------------------------------------------ tables


def bronze_tickets(spark: SparkSession, folder: str) -> DataFrame:
    """Live ticket headers compacted from the change log."""
    return _tables(spark, folder)["bronze_tickets"]


def bronze_ticket_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Live ticket lines with exact line totals."""
    return _tables(spark, folder)["bronze_ticket_lines"]


def bronze_tax_log(spark: SparkSession, folder: str) -> DataFrame:
    """Live tax entries per ticket line."""
    return _tables(spark, folder)["bronze_tax_log"]


def bronze_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Live inventory units."""
    return _tables(spark, folder)["bronze_inventory"]


def bronze_invoice_line_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Live purchase cost rows."""
    return _tables(spark, folder)["bronze_invoice_line_cost"]


def tenant_stores(spark: SparkSession, folder: str) -> DataFrame:
    """The store dimension."""
    return _tables(spark, folder)["tenant_stores"]


def ticketline_sales(spark: SparkSession, folder: str) -> DataFrame:
    return _tables(spark, folder)["ticketline_sales"]


def ticket_sales(spark: SparkSession, folder: str) -> DataFrame:
    return _tables(spark, folder)["ticket_sales"]


def ticketline_taxes(spark: SparkSession, folder: str) -> DataFrame:
    return _tables(spark, folder)["ticketline_taxes"]


def ticketline_tax_totals(spark: SparkSession, folder: str) -> DataFrame:
    return _tables(spark, folder)["ticketline_tax_totals"]


def customer_first_tx_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    return _tables(spark, folder)["customer_first_tx_timestamp"]


def customer_first_tx(spark: SparkSession, folder: str) -> DataFrame:
    return _tables(spark, folder)["customer_first_tx"]


def daily_customer_cnt(spark: SparkSession, folder: str) -> DataFrame:
    return _tables(spark, folder)["daily_customer_cnt"]


def invoice_line(spark: SparkSession, folder: str) -> DataFrame:
    return _tables(spark, folder)["invoice_line"]


def invoice_fact(spark: SparkSession, folder: str) -> DataFrame:
    return _tables(spark, folder)["invoice_fact"]


def ra_hourly_sales(spark: SparkSession, folder: str) -> DataFrame:
    """The hourly sales report over the whole input."""
    return _tables(spark, folder)["ra_hourly_sales"]


# ------------------------------------------------------------------ reports


def store_hourly_sales(spark: SparkSession, folder: str) -> DataFrame:
    """What each store sold in each hour."""
    return reports.store_hourly_sales(_tables(spark, folder)["ticketline_sales"])


def latest_event_per_key(spark: SparkSession, folder: str) -> DataFrame:
    return reports.latest_event_per_key(_staging(spark, folder))


def staging_intake_validation(spark: SparkSession, folder: str) -> DataFrame:
    return reports.staging_intake_validation(_staging(spark, folder))


def payload_type_audit(spark: SparkSession, folder: str) -> DataFrame:
    return reports.payload_type_audit(_staging(spark, folder))


def late_arrival_profile(spark: SparkSession, folder: str) -> DataFrame:
    return reports.late_arrival_profile(_staging(spark, folder))


def org_daily_sales(spark: SparkSession, folder: str) -> DataFrame:
    return reports.org_daily_sales(_tables(spark, folder)["ra_hourly_sales"])


def gross_sales_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return reports.gross_sales_reconciliation(t["ra_hourly_sales"], t["ticketline_sales"])


def daily_customer_crosscheck(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return reports.daily_customer_crosscheck(t["daily_customer_cnt"], t["ra_hourly_sales"])


def synth_key_collisions(spark: SparkSession, folder: str) -> DataFrame:
    return reports.synth_key_collisions(_tables(spark, folder)["ra_hourly_sales"])


def approx_store_day_customers(spark: SparkSession, folder: str) -> DataFrame:
    return reports.approx_store_day_customers(_tables(spark, folder)["bronze_tickets"])


def hourly_sales_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return reports.hourly_sales_anomalies(_tables(spark, folder)["ra_hourly_sales"])


def ticket_header_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Ticket payload totals beside the sums of the ticket's lines and taxes."""
    t = _tables(spark, folder)
    return reports.ticket_header_reconciliation(t["bronze_tickets"], t["ticketline_sales"], t["ticketline_taxes"])


def store_day_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Daily sales per store from the hourly report."""
    return reports.store_day_sales(_tables(spark, folder)["ra_hourly_sales"])


def tenant_scope_filter(spark: SparkSession, folder: str, org_id: str = DEFAULT_SCOPE_ORG) -> DataFrame:
    """Enriched lines of the stores of one organisation, decided by the store dimension."""
    t = _tables(spark, folder)
    return reports.tenant_scope_filter(t["ticketline_sales"], t["tenant_stores"], org_id)


def customer_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Customers first seen in a week, and how many return in each later one."""
    return sales_reports.customer_retention(_tables(spark, folder)["bronze_tickets"])


def monthly_tax_filing(spark: SparkSession, folder: str) -> DataFrame:
    """Taxable sales and tax per store, month and tax."""
    t = _tables(spark, folder)
    return sales_reports.monthly_tax_filing(t["bronze_tax_log"], t["ticketline_sales"])


def product_margin_report(spark: SparkSession, folder: str) -> DataFrame:
    """What each product earned per store and month."""
    return sales_reports.product_margin_report(_tables(spark, folder)["ticketline_sales"])


def org_sales_at_sale_time(spark: SparkSession, folder: str) -> DataFrame:
    """Daily sales credited to the organisation that owned the store at the time."""
    configure(spark)
    raw = load_raw(spark, folder)
    t = build_all(raw)
    return sales_reports.org_sales_at_sale_time(t["bronze_tickets"], t["bronze_ticket_lines"], raw.stores)


def sales_restatement_report(spark: SparkSession, folder: str) -> DataFrame:
    """How much each day's sales changed after the refresh windows had passed."""
    return sales_reports.sales_restatement_report(_staging(spark, folder))


def payload_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """Payloads that spell a key differently from usual, per table and week."""
    return intake.payload_drift_report(_staging(spark, folder))


# ------------------------------------------------------------------ checks


def gold_contract_check(spark: SparkSession, folder: str) -> DataFrame:
    return quality.gold_contract_check(_tables(spark, folder)["ra_hourly_sales"])


def table_contract_check(spark: SparkSession, folder: str) -> DataFrame:
    return quality.table_contract_check(_tables(spark, folder))


def not_null_check(spark: SparkSession, folder: str) -> DataFrame:
    return quality.not_null_check(_tables(spark, folder))


def unique_key_check(spark: SparkSession, folder: str) -> DataFrame:
    return quality.unique_key_check(_tables(spark, folder))


def accepted_values_check(spark: SparkSession, folder: str) -> DataFrame:
    return quality.accepted_values_check(_tables(spark, folder))


def expression_check(spark: SparkSession, folder: str) -> DataFrame:
    return quality.expression_check(_tables(spark, folder))


def violation_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Up to five report rows breaking the row contract (the caller stops on any)."""
    return quality.violation_sample(_tables(spark, folder)["ra_hourly_sales"])


# ------------------------------------------------------------------ pipeline runs
# These jobs write their tables under a fresh folder inside the session's
# shared checkpoint folder and return the stored result.


def _store(spark: SparkSession):
    configure(spark)
    return TableStore(spark, shared_root(spark), new=True)


def full_rebuild(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly full rebuild from an empty store; returns the stored report."""
    return runs.full_rebuild(_store(spark), load_raw(spark, folder))


# Anchor date and window of the scheduled run the first-run job performs.
FIRST_RUN_ANCHOR = "2026-05-20"
FIRST_RUN_DAYS_BEFORE = 2


def first_run_load(spark: SparkSession, folder: str) -> DataFrame:
    """The scheduled incremental run against an empty store."""
    anchor = dt.date.fromisoformat(FIRST_RUN_ANCHOR)
    return runs.incremental_run(_store(spark), load_raw(spark, folder), anchor, FIRST_RUN_DAYS_BEFORE)


def bronze_layer_build(spark: SparkSession, folder: str) -> DataFrame:
    """Build the six bronze tables; live rows and watermark per table and store."""
    return runs.build_bronze(_store(spark), load_raw(spark, folder))


def intake_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Set aside events that can't be typed, load the rest; returns those set aside."""
    return intake.quarantine_and_load(_store(spark), load_raw(spark, folder))


def daily_replay_catchup(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the ticket change log one landing day at a time into an empty store."""
    return runs.replay_daily(_store(spark), load_raw(spark, folder).staging)


def clustered_layout_write(spark: SparkSession, folder: str) -> DataFrame:
    """Store the enriched line table in month folders sorted by store and close
    time, and read it back with its declared schema."""
    t = _tables(spark, folder)
    return maintenance.write_clustered(
        _store(spark), "ticketline_sales", t["ticketline_sales"], "process_date", ["store_id", "date_close"]
    )


# ------------------------------------------------------------------ streams


def stream_pos_bronze(spark: SparkSession, folder: str) -> DataFrame:
    """Keep the five POS bronze tables current from the change log stream;
    returns the live keys with their clocks once the stream has caught up."""
    store = _store(spark)
    cdc_streams.run_pos_bronze_stream(spark, folder, store)
    return cdc_streams.live_keys(store)


def stream_tenant_stores(spark: SparkSession, folder: str) -> DataFrame:
    """Keep the store dimension current from the store and organisation log streams."""
    store = _store(spark)
    cdc_streams.run_store_log_streams(spark, folder, store)
    return store.read("tenant_stores")


def stream_hourly_sales(spark: SparkSession, folder: str) -> DataFrame:
    """The hourly report maintained from the three log streams."""
    store = _store(spark)
    cdc_streams.run_store_log_streams(spark, folder, store, refresh_derived=True)
    cdc_streams.run_pos_bronze_stream(spark, folder, store, refresh_derived=True)
    return store.read("ra_hourly_sales")
