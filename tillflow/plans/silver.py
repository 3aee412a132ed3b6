"""Silver layer: enriched lines, per-ticket roll-ups, taxes, visits and cost.

Every model is a pure ``DataFrame -> DataFrame`` function.  All fact joins
and groupings carry ``store_id`` together with a ticket or line id, so a
store that holds a large share of the rows still spreads over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.functions import rules
from tillflow.operators.filters import require
from tillflow.operators.relational import sum_if
from tillflow.sources import schemas

STORE_COLUMNS = ["org_id", "org_name", "store_name", "store_url", "external_store_id", "analytics_id"]
TICKET_COLUMNS = [
    "date_close",
    "date_open",
    "ticket_type",
    "revenue_source",
    "ticket_source",
    "customer_type",
    "customer_id",
]


def conform(df: DataFrame, schema) -> DataFrame:
    """Select and cast to a table schema, in its column order."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def ticketline_sales(lines: DataFrame, tickets: DataFrame, stores: DataFrame) -> DataFrame:
    """Lines joined to their ticket (by the ticket's payload id) and store."""
    t = tickets.select(F.col("store_id"), F.col("id").alias("__ticket_id"), *TICKET_COLUMNS)
    s = stores.select("store_id", *STORE_COLUMNS)
    joined = lines.join(
        t, (lines["store_id"] == t["store_id"]) & (lines["ticket_id"] == t["__ticket_id"]), "inner"
    ).drop(t["store_id"])
    joined = joined.join(s, "store_id", "inner")
    out = joined.select(
        "store_id",
        "ticketline_id",
        F.col("id").alias("ticketline_uuid"),
        "ticket_id",
        *STORE_COLUMNS,
        *TICKET_COLUMNS,
        "product_id",
        "unit_id",
        "batch_id",
        "description",
        "quantity",
        "unit_price",
        "line_total",
        "discount_amount",
        "return_amount",
        "cost",
        rules.has_keyword(F.col("description"), rules.SAMPLE_WORD).alias("is_sample"),
        rules.has_keyword(F.col("description"), rules.PROMO_WORD).alias("is_promo"),
        "process_date",
    )
    return conform(out, schemas.TICKETLINE_SALES)


TICKET_GRAIN = ["store_id", "ticket_id", *STORE_COLUMNS, *TICKET_COLUMNS]


def net_of(gross, discounts, returns):
    """gross − discounts − returns, exact to eight places (NULL if any is NULL).

    The gross sum is narrowed to ``decimal(30,8)`` first so the result keeps
    all eight decimals instead of Spark's precision-loss rounding.
    """
    return (gross.cast("decimal(30,8)") - discounts - returns).cast("decimal(38,8)")


def ticket_sales(line_sales: DataFrame) -> DataFrame:
    """Per-ticket units, gross, discounts, returns, net and sample/promo flags."""
    agg = line_sales.groupBy(*TICKET_GRAIN).agg(
        F.bool_or("is_sample").alias("is_sample"),
        F.bool_or("is_promo").alias("is_promo"),
        F.sum("quantity").alias("units_sold"),
        F.sum("line_total").alias("gross_sales"),
        F.sum("discount_amount").alias("discounts"),
        F.sum("return_amount").alias("returns"),
        F.max("process_date").alias("process_date"),
    )
    agg = agg.withColumn("net_sales", net_of(F.col("gross_sales"), F.col("discounts"), F.col("returns")))
    return conform(agg, schemas.TICKET_SALES)


def ticketline_taxes(tax_log: DataFrame, line_sales: DataFrame) -> DataFrame:
    """Tax entries of known lines with the line's ticket close time."""
    lines = line_sales.select(
        F.col("store_id").alias("__store_id"), F.col("ticketline_uuid"), F.col("date_close")
    )
    joined = tax_log.join(
        lines,
        (tax_log["store_id"] == lines["__store_id"]) & (tax_log["ticketline_id"] == lines["ticketline_uuid"]),
        "inner",
    )
    return conform(joined, schemas.TICKETLINE_TAXES)


def ticketline_tax_totals(line_taxes: DataFrame) -> DataFrame:
    """Total, excise and sales tax per store, ticket and close time."""
    amount = F.col("tax_amount")
    agg = line_taxes.groupBy("store_id", "ticket_id", "date_close").agg(
        F.sum(amount).alias("taxes"),
        sum_if(F.col("is_excise"), amount, "decimal(18,4)").alias("excise_taxes"),
        sum_if(~F.col("is_excise"), amount, "decimal(18,4)").alias("sales_taxes"),
        F.max("process_date").alias("process_date"),
    )
    return conform(agg, schemas.TICKETLINE_TAX_TOTALS)


def _known_closed(tickets: DataFrame) -> DataFrame:
    return require(tickets, ["customer_id", "date_close"])


def customer_first_tx_timestamp(tickets: DataFrame) -> DataFrame:
    """Earliest close time per store and known customer."""
    agg = _known_closed(tickets).groupBy("store_id", "customer_id").agg(
        F.min("date_close").alias("customer_first_ticket_timestamp")
    )
    return conform(agg, schemas.CUSTOMER_FIRST_TX_TIMESTAMP)


def customer_first_tx(tickets: DataFrame, first_tx: DataFrame) -> DataFrame:
    """Every live ticket labelled new, returning or walk-in.

    Walk-in tickets (no customer) can never match a first purchase, so they
    bypass the join: otherwise all of a store's walk-ins would hash to one
    shuffle partition on their NULL key.
    """
    t = tickets.select("store_id", "ticket_id", "customer_id", "date_close", "process_date")
    known = t.where(F.col("customer_id").isNotNull()).join(first_tx, ["store_id", "customer_id"], "left")
    walk_ins = t.where(F.col("customer_id").isNull()).withColumn(
        "customer_first_ticket_timestamp", F.lit(None).cast("timestamp_ntz")
    )
    joined = known.unionByName(walk_ins)
    out = joined.withColumn(
        "customer_visit_type",
        rules.visit_type(F.col("customer_id"), F.col("date_close"), F.col("customer_first_ticket_timestamp")),
    )
    return conform(out, schemas.CUSTOMER_FIRST_TX)


def daily_customer_cnt(tickets: DataFrame) -> DataFrame:
    """Distinct known customers per store and sale date."""
    agg = (
        _known_closed(tickets)
        .withColumn("sale_date", F.to_date("date_close"))
        .groupBy("store_id", "sale_date")
        .agg(
            F.count_distinct("customer_id").alias("unique_customer_count"),
            F.max("process_date").alias("process_date"),
        )
    )
    return conform(agg, schemas.DAILY_CUSTOMER_CNT)


def invoice_line(cost: DataFrame, inventory: DataFrame, line_sales: DataFrame) -> DataFrame:
    """Cost rows tied to the inventory units of their invoice line and the lines
    that sold those units; unsold units keep NULL line columns."""
    inv = inventory.select("store_id", "invoice_line_id", "inventory_id")
    c = cost.join(inv, ["store_id", "invoice_line_id"], "inner")
    lines = line_sales.select(
        F.col("store_id").alias("__store_id"),
        F.col("unit_id"),
        "ticketline_id",
        "ticket_id",
        "date_close",
        "is_sample",
        "is_promo",
    )
    joined = c.join(
        lines, (c["store_id"] == lines["__store_id"]) & (c["inventory_id"] == lines["unit_id"]), "left"
    )
    return conform(joined, schemas.INVOICE_LINE)


COSTS = ["cost_with_excise", "cost_without_excise", "true_cost_without_excise", "base_cost"]


def invoice_fact(invoice_lines: DataFrame) -> DataFrame:
    """Cost of goods per store, ticket and close time (NULL ticket = unsold stock)."""
    cwe = F.col("cost_with_excise")
    agg = invoice_lines.groupBy("store_id", "ticket_id", "date_close").agg(
        *[F.sum(c).alias(c) for c in COSTS],
        sum_if(F.col("is_sample"), cwe, "decimal(18,4)").alias("sample_cost_with_excise"),
        sum_if(F.col("is_promo"), cwe, "decimal(18,4)").alias("promo_cost_with_excise"),
        F.max("process_date").alias("process_date"),
    )
    return conform(agg, schemas.INVOICE_FACT)
