"""Plain SQL statements of what some jobs compute, over the raw logs registered
as views named ``pos_staging``, ``platform_organization_entity`` and
``platform_organization_organization``.  They state each result independently
of the Spark plans and serve as independent checks of them."""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))


# Statements over other tables, and the tables they read, in build order.
UPSTREAM: dict[str, list[str]] = {
    "ticketline_sales": ["bronze_ticket_lines", "bronze_tickets", "tenant_stores"],
    "ticket_sales": ["ticketline_sales"],
    "ticketline_taxes": ["bronze_tax_log", "ticketline_sales"],
    "ticketline_tax_totals": ["ticketline_taxes"],
    "customer_first_tx_timestamp": ["bronze_tickets"],
    "customer_first_tx": ["bronze_tickets", "customer_first_tx_timestamp"],
    "daily_customer_cnt": ["bronze_tickets"],
    "invoice_line": ["bronze_invoice_line_cost", "bronze_inventory", "ticketline_sales"],
    "invoice_fact": ["invoice_line"],
    "ra_hourly_sales": [
        "ticket_sales",
        "tenant_stores",
        "customer_first_tx",
        "ticketline_tax_totals",
        "invoice_fact",
    ],
    "store_hourly_sales": ["ticketline_sales"],
    "org_daily_sales": ["ra_hourly_sales"],
    "gross_sales_reconciliation": ["ra_hourly_sales", "ticketline_sales"],
    "daily_customer_crosscheck": ["daily_customer_cnt", "ra_hourly_sales"],
    "synth_key_collisions": ["ra_hourly_sales"],
    "tenant_scope_filter": ["ticketline_sales", "tenant_stores"],
    "accepted_values_check": ["customer_first_tx", "ra_hourly_sales"],
    "unique_key_check": ["tenant_stores", "ticket_sales", "ticketline_taxes", "customer_first_tx", "ra_hourly_sales"],
    "expression_check": ["ra_hourly_sales", "bronze_tickets"],
    "store_day_sales": ["ra_hourly_sales"],
    "gold_contract_check": ["ra_hourly_sales"],
    "violation_sample": ["ra_hourly_sales"],
    "not_null_check": [
        "bronze_tickets",
        "bronze_ticket_lines",
        "bronze_tax_log",
        "bronze_inventory",
        "bronze_invoice_line_cost",
        "tenant_stores",
        "ticketline_sales",
        "ticket_sales",
        "ticketline_taxes",
        "ticketline_tax_totals",
        "customer_first_tx_timestamp",
        "customer_first_tx",
        "daily_customer_cnt",
        "invoice_line",
        "invoice_fact",
        "ra_hourly_sales",
    ],
    "customer_retention": ["bronze_tickets"],
    "monthly_tax_filing": ["bronze_tax_log", "ticketline_sales"],
    "product_margin_report": ["ticketline_sales"],
    "org_sales_at_sale_time": ["bronze_tickets", "bronze_ticket_lines"],
    "ticket_header_reconciliation": ["bronze_tickets", "ticketline_sales", "ticketline_taxes"],
}


def _text(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


def _closure(name: str, seen: list[str]) -> None:
    for dep in UPSTREAM.get(name, []):
        if dep not in seen:
            _closure(dep, seen)
            seen.append(dep)


def statement(name: str) -> str:
    """The statement of ``name`` over the raw logs: every upstream table it
    reads is prepended as a common table expression, in build order."""
    deps: list[str] = []
    _closure(name, deps)
    if not deps:
        return _text(name)
    ctes = ",\n".join(f"{d} AS (\n{_text(d)}\n)" for d in deps)
    return f"WITH {ctes}\nSELECT * FROM (\n{_text(name)}\n)"
