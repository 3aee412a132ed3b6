"""The sixteen table models wired together in build order.

``compute(name, upstream)`` builds one table from its upstream tables, which
may be stored tables or other lazily built DataFrames.  ``build_all`` wires
the whole graph over the raw logs without writing anything; the pipeline runs
in :mod:`tillflow.plans.runs` store each table and feed the stored copy to the
next model.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame

from tillflow.plans import bronze, gold, silver
from tillflow.sources.raw import RawInputs

BRONZE_TABLES = [s.table for s in bronze.POS_SPECS] + ["tenant_stores"]

# Silver tables in build order, then the gold report.
SILVER_TABLES = [
    "ticketline_sales",
    "ticket_sales",
    "ticketline_taxes",
    "ticketline_tax_totals",
    "customer_first_tx_timestamp",
    "customer_first_tx",
    "daily_customer_cnt",
    "invoice_line",
    "invoice_fact",
]
GOLD_TABLE = "ra_hourly_sales"
DERIVED_TABLES = SILVER_TABLES + [GOLD_TABLE]
ALL_TABLES = BRONZE_TABLES + DERIVED_TABLES

Upstream = Callable[[str], DataFrame]


def compute(name: str, up: Upstream) -> DataFrame:
    """Build one silver or gold table from its upstream tables."""
    if name == "ticketline_sales":
        return silver.ticketline_sales(up("bronze_ticket_lines"), up("bronze_tickets"), up("tenant_stores"))
    if name == "ticket_sales":
        return silver.ticket_sales(up("ticketline_sales"))
    if name == "ticketline_taxes":
        return silver.ticketline_taxes(up("bronze_tax_log"), up("ticketline_sales"))
    if name == "ticketline_tax_totals":
        return silver.ticketline_tax_totals(up("ticketline_taxes"))
    if name == "customer_first_tx_timestamp":
        return silver.customer_first_tx_timestamp(up("bronze_tickets"))
    if name == "customer_first_tx":
        return silver.customer_first_tx(up("bronze_tickets"), up("customer_first_tx_timestamp"))
    if name == "daily_customer_cnt":
        return silver.daily_customer_cnt(up("bronze_tickets"))
    if name == "invoice_line":
        return silver.invoice_line(
            up("bronze_invoice_line_cost"), up("bronze_inventory"), up("ticketline_sales")
        )
    if name == "invoice_fact":
        return silver.invoice_fact(up("invoice_line"))
    if name == GOLD_TABLE:
        return gold.ra_hourly_sales(
            up("ticket_sales"),
            up("tenant_stores"),
            up("customer_first_tx"),
            up("ticketline_tax_totals"),
            up("invoice_fact"),
        )
    raise KeyError(name)


def bronze_tables(raw: RawInputs, strict: bool = True) -> dict[str, DataFrame]:
    """The six bronze tables over the whole input."""
    out = {s.table: bronze.bronze_table(raw.staging, s, strict) for s in bronze.POS_SPECS}
    out["tenant_stores"] = bronze.tenant_stores(raw.stores, raw.orgs)
    return out


class LazyTables(Mapping):
    """All sixteen tables over the raw logs, each built on first use."""

    def __init__(self, raw: RawInputs, strict: bool = True):
        self._built: dict[str, DataFrame] = dict(bronze_tables(raw, strict))

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._built:
            self._built[name] = compute(name, self.__getitem__)
        return self._built[name]

    def __iter__(self):
        return iter(ALL_TABLES)

    def __len__(self) -> int:
        return len(ALL_TABLES)


def build_all(raw: RawInputs, strict: bool = True) -> LazyTables:
    """All sixteen tables; ``strict=False`` types bronze payloads leniently."""
    return LazyTables(raw, strict)


# Tables that several models on the way to the report read, with the columns that they take.
READ_OFTEN = {
    "bronze_tickets": ["store_id", "ticket_id", "id", *silver.TICKET_COLUMNS, "process_date"],
    "ticketline_sales": [
        "store_id",
        "ticketline_id",
        "ticketline_uuid",
        "ticket_id",
        *silver.STORE_COLUMNS,
        *silver.TICKET_COLUMNS,
        "unit_id",
        "quantity",
        "line_total",
        "discount_amount",
        "return_amount",
        "is_sample",
        "is_promo",
        "process_date",
    ],
}


def report(raw: RawInputs, stage: Callable[[DataFrame, str], DataFrame], strict: bool = True) -> DataFrame:
    """The report over the whole input, equal to that of :func:`build_all`.

    One plan for everything would compute the tickets five times and their
    lines three times; ``stage`` (as of a table store) keeps them once computed.
    """
    built = bronze_tables(raw, strict)
    kept: dict[str, DataFrame] = {}

    def up(name: str) -> DataFrame:
        if name not in kept:
            table = built[name] if name in built else compute(name, up)
            kept[name] = stage(table.select(*READ_OFTEN[name]), f"{name}-shared") if name in READ_OFTEN else table
        return kept[name]

    return up(GOLD_TABLE)
