"""Declared schemas of the raw change logs and of every stored table.

Raw logs are always read with these schemas, never inferred, so a partition
value or an id such as ``007`` keeps its declared type.  The model schemas
describe the tables the pipeline writes; they are used to create empty
targets, to read stored tables back and to check row contracts.
"""

from __future__ import annotations

import re

from pyspark.sql import types as T

_SIMPLE = {
    "string": T.StringType(),
    "boolean": T.BooleanType(),
    "bigint": T.LongType(),
    "double": T.DoubleType(),
    "date": T.DateType(),
    "timestamp_ntz": T.TimestampNTZType(),
}


def _type(name: str) -> T.DataType:
    m = re.fullmatch(r"decimal\((\d+),(\d+)\)", name)
    return T.DecimalType(int(m.group(1)), int(m.group(2))) if m else _SIMPLE[name]


def _parse(ddl: str) -> T.StructType:
    """Schema from ``name type, ...`` text (flat columns), without a session."""
    fields = re.findall(r"(\w+) ((?:decimal\(\d+,\d+\))|\w+)", ddl)
    return T.StructType([T.StructField(n, _type(t), True) for n, t in fields])


MONEY = "decimal(18,4)"

POS_STAGING = _parse(
    "store_id string, database_name string, table_name string, "
    "sync_date timestamp_ntz, process_date timestamp_ntz, load_date timestamp_ntz, "
    "debezium_op string, deleted boolean, record_key string, record_data string, "
    "filename string, file_row_number bigint, file_content_key string, "
    "file_last_modified timestamp_ntz"
)

STORE_LOG = _parse(
    "id bigint, organization_id bigint, name string, analyticsid string, "
    "internal_ids string, __source_ts_ms bigint, __deleted boolean"
)

ORG_LOG = _parse("id bigint, name string, __source_ts_ms bigint")

CLOCKS = "sync_date timestamp_ntz, process_date timestamp_ntz, load_date timestamp_ntz"

BRONZE_TICKETS = _parse(
    "store_id string, ticket_id string, id string, date_close timestamp_ntz, "
    "date_open timestamp_ntz, ticket_type string, revenue_source string, "
    "ticket_source string, customer_type string, customer_id string, employee_id string, "
    "subtotal decimal(18,4), total_price decimal(18,4), discount_amount decimal(18,4), "
    "return_amount decimal(18,4), tier_discount_amount decimal(18,4), "
    "tax_total decimal(18,4), gross_receipts decimal(18,4), " + CLOCKS
)

BRONZE_TICKET_LINES = _parse(
    "store_id string, ticketline_id string, id string, ticket_id string, "
    "product_id string, batch_id string, description string, unit_id string, "
    "quantity decimal(18,4), unit_price decimal(18,4), line_total decimal(37,8), "
    "discount_amount decimal(18,4), return_amount decimal(18,4), cost decimal(18,4), "
    + CLOCKS
)

BRONZE_TAX_LOG = _parse(
    "store_id string, tax_log_id string, ticket_id string, ticketline_id string, "
    "tax_name string, tax_rate decimal(10,6), tax_amount decimal(18,4), "
    "is_excise boolean, " + CLOCKS
)

BRONZE_INVENTORY = _parse(
    "store_id string, inventory_id string, product_id string, batch_id string, "
    "invoice_line_id string, cost_with_excise decimal(18,4), "
    "cost_without_excise decimal(18,4), quantity_on_hand decimal(18,4), " + CLOCKS
)

BRONZE_INVOICE_LINE_COST = _parse(
    "store_id string, invoice_line_cost_id string, invoice_line_id string, "
    "batch_id string, product_id string, cost_with_excise decimal(18,4), "
    "cost_without_excise decimal(18,4), true_cost_without_excise decimal(18,4), "
    "base_cost decimal(18,4), quantity decimal(18,4), " + CLOCKS
)

TENANT_STORES = _parse(
    "store_id string, org_id string, org_name string, store_name string, "
    "analytics_id string, sync_date timestamp_ntz, store_url string, "
    "external_store_id string"
)

TICKETLINE_SALES = _parse(
    "store_id string, ticketline_id string, ticketline_uuid string, ticket_id string, "
    "org_id string, org_name string, store_name string, store_url string, "
    "external_store_id string, analytics_id string, date_close timestamp_ntz, "
    "date_open timestamp_ntz, ticket_type string, revenue_source string, "
    "ticket_source string, customer_type string, customer_id string, product_id string, "
    "unit_id string, batch_id string, description string, quantity decimal(18,4), "
    "unit_price decimal(18,4), line_total decimal(37,8), discount_amount decimal(18,4), "
    "return_amount decimal(18,4), cost decimal(18,4), is_sample boolean, "
    "is_promo boolean, process_date timestamp_ntz"
)

TICKET_SALES = _parse(
    "store_id string, ticket_id string, org_id string, org_name string, "
    "store_name string, store_url string, external_store_id string, analytics_id string, "
    "date_close timestamp_ntz, date_open timestamp_ntz, ticket_type string, "
    "revenue_source string, ticket_source string, customer_type string, "
    "customer_id string, is_sample boolean, is_promo boolean, "
    "units_sold decimal(28,4), gross_sales decimal(38,8), discounts decimal(28,4), "
    "returns decimal(28,4), net_sales decimal(38,8), process_date timestamp_ntz"
)

TICKETLINE_TAXES = _parse(
    "store_id string, tax_log_id string, ticket_id string, ticketline_id string, "
    "date_close timestamp_ntz, tax_name string, tax_rate decimal(10,6), "
    "tax_amount decimal(18,4), is_excise boolean, process_date timestamp_ntz"
)

TICKETLINE_TAX_TOTALS = _parse(
    "store_id string, ticket_id string, date_close timestamp_ntz, taxes decimal(28,4), "
    "excise_taxes decimal(28,4), sales_taxes decimal(28,4), process_date timestamp_ntz"
)

CUSTOMER_FIRST_TX_TIMESTAMP = _parse(
    "store_id string, customer_id string, customer_first_ticket_timestamp timestamp_ntz"
)

CUSTOMER_FIRST_TX = _parse(
    "store_id string, ticket_id string, customer_id string, date_close timestamp_ntz, "
    "customer_first_ticket_timestamp timestamp_ntz, customer_visit_type string, "
    "process_date timestamp_ntz"
)

DAILY_CUSTOMER_CNT = _parse(
    "store_id string, sale_date date, unique_customer_count bigint, "
    "process_date timestamp_ntz"
)

INVOICE_LINE = _parse(
    "store_id string, invoice_line_cost_id string, invoice_line_id string, "
    "batch_id string, product_id string, ticketline_id string, ticket_id string, "
    "date_close timestamp_ntz, is_sample boolean, is_promo boolean, "
    "cost_with_excise decimal(18,4), cost_without_excise decimal(18,4), "
    "true_cost_without_excise decimal(18,4), base_cost decimal(18,4), "
    "quantity decimal(18,4), process_date timestamp_ntz"
)

INVOICE_FACT = _parse(
    "store_id string, ticket_id string, date_close timestamp_ntz, "
    "cost_with_excise decimal(28,4), cost_without_excise decimal(28,4), "
    "true_cost_without_excise decimal(28,4), base_cost decimal(28,4), "
    "sample_cost_with_excise decimal(28,4), promo_cost_with_excise decimal(28,4), "
    "process_date timestamp_ntz"
)

RA_HOURLY_SALES = _parse(
    "synth_key string, org_id string, store_id string, analytics_id string, "
    "org_name string, store_name string, store_url string, external_store_id string, "
    "hour_close timestamp_ntz, ticket_type string, ticket_source string, "
    "revenue_source string, customer_type string, customer_visit_type string, "
    "is_sample boolean, is_promo boolean, customer_count bigint, ticket_count bigint, "
    "units_sold decimal(38,4), gross_sales decimal(38,8), net_sales decimal(38,8), "
    "discounts decimal(38,4), returns decimal(38,4), tier_discounts decimal(38,4), "
    "gross_receipts decimal(38,8), taxes decimal(38,4), cost_with_excise decimal(38,4), "
    "cost_without_excise decimal(38,4), true_cost_without_excise decimal(38,4), "
    "base_cost decimal(38,4), sample_cost_with_excise decimal(38,4), "
    "promo_cost_with_excise decimal(38,4), last_sync timestamp_ntz"
)

# Stored tables in build order: name -> schema.
TABLE_SCHEMAS: dict[str, T.StructType] = {
    "bronze_tickets": BRONZE_TICKETS,
    "bronze_ticket_lines": BRONZE_TICKET_LINES,
    "bronze_tax_log": BRONZE_TAX_LOG,
    "bronze_inventory": BRONZE_INVENTORY,
    "bronze_invoice_line_cost": BRONZE_INVOICE_LINE_COST,
    "tenant_stores": TENANT_STORES,
    "ticketline_sales": TICKETLINE_SALES,
    "ticket_sales": TICKET_SALES,
    "ticketline_taxes": TICKETLINE_TAXES,
    "ticketline_tax_totals": TICKETLINE_TAX_TOTALS,
    "customer_first_tx_timestamp": CUSTOMER_FIRST_TX_TIMESTAMP,
    "customer_first_tx": CUSTOMER_FIRST_TX,
    "daily_customer_cnt": DAILY_CUSTOMER_CNT,
    "invoice_line": INVOICE_LINE,
    "invoice_fact": INVOICE_FACT,
    "ra_hourly_sales": RA_HOURLY_SALES,
}
