"""Reports on customers, taxes, margins, ownership and late corrections."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.functions import payload as P
from tillflow.operators import cdc
from tillflow.operators.filters import require
from tillflow.plans import bronze
from tillflow.plans.silver import net_of

# Days after a sale date at which the refresh windows have passed.
RESTATEMENT_DAYS = (2, 30)


def month_of(ts: Column) -> Column:
    """First day of the month of a timestamp."""
    return F.trunc(F.to_date(ts), "month")


def customer_retention(tickets: DataFrame) -> DataFrame:
    """How many of the customers first seen in a week come back in each later week.

    Tickets are first rolled up to one row per customer and week, so the
    search for a customer's first week never sorts single tickets.
    """
    visits = (
        require(tickets, ["customer_id", "date_close"])
        .groupBy("store_id", "customer_id", F.trunc(F.to_date("date_close"), "week").alias("week"))
        .agg(F.count(F.lit(1)).alias("tickets"))
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("store_id", "customer_id")))
    )
    weeks = visits.groupBy(
        "store_id", "cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_since")
    ).agg(F.count(F.lit(1)).alias("active_customers"), F.sum("tickets").alias("tickets"))
    # Every customer of a cohort is active in its first week.
    size = F.max(F.when(F.col("weeks_since") == 0, F.col("active_customers")))
    return weeks.select(
        "store_id",
        "cohort_week",
        "weeks_since",
        size.over(Window.partitionBy("store_id", "cohort_week")).alias("cohort_customers"),
        "active_customers",
        "tickets",
    )


def monthly_tax_filing(tax_log: DataFrame, line_sales: DataFrame) -> DataFrame:
    """Taxable sales and tax collected per store, month, tax name and rate.

    A line with several entries of one tax adds its total to the taxable sales once.
    """
    lines = line_sales.select(
        "store_id", F.col("ticketline_uuid").alias("ticketline_id"), F.col("ticketline_id").alias("line"), "line_total", "date_close"
    )
    entries = tax_log.drop("process_date").join(lines, ["store_id", "ticketline_id"])
    grain = ["store_id", "tax_month", "tax_name", "tax_rate", "is_excise"]
    per_line = (
        entries.withColumn("tax_month", month_of(F.col("date_close")))
        .groupBy(*grain, "line", "ticket_id")
        .agg(F.sum("tax_amount").alias("tax_amount"), F.max("line_total").alias("line_total"))
    )
    once = F.row_number().over(Window.partitionBy(*grain, "line").orderBy("ticket_id")) == 1
    return (
        per_line.withColumn("once", once)
        .groupBy(*grain)
        .agg(
            F.count_distinct("ticket_id").alias("tickets"),
            F.count_if(F.col("once") & F.col("line").isNotNull()).alias("lines"),
            F.sum(F.when(F.col("once"), F.col("line_total"))).cast("decimal(38,8)").alias("taxable_sales"),
            F.sum("tax_amount").cast("decimal(38,4)").alias("tax_amount"),
        )
    )


def product_margin_report(line_sales: DataFrame) -> DataFrame:
    """Units, net sales, cost of goods and margin per store, product and month."""
    sums = line_sales.groupBy("store_id", "product_id", month_of(F.col("date_close")).alias("sale_month")).agg(
        F.sum("quantity").cast("decimal(38,4)").alias("units_sold"),
        net_of(F.sum("line_total"), F.sum("discount_amount"), F.sum("return_amount")).alias("net_sales"),
        F.sum(F.col("quantity") * F.col("cost")).cast("decimal(38,8)").alias("cost_of_goods"),
        F.count_if(F.col("cost").isNull()).alias("uncosted_lines"),
    )
    # Narrowed before subtracting so Spark keeps every decimal place.
    margin = F.col("net_sales").cast("decimal(30,8)") - F.col("cost_of_goods").cast("decimal(30,8)")
    return sums.withColumn("margin", margin.cast("decimal(38,8)")).select(
        "store_id", "product_id", "sale_month", "units_sold", "net_sales", "cost_of_goods", "margin", "uncosted_lines"
    )


def store_owners(store_log: DataFrame) -> DataFrame:
    """``store_id, org_id, owned_from, owned_to``: which organisation owned a store when."""
    changes = store_log.where(F.col("__source_ts_ms").isNotNull()).groupBy("id", "__source_ts_ms").agg(
        F.max("organization_id").alias("organization_id")
    )
    later = F.lead("__source_ts_ms").over(Window.partitionBy("id").orderBy("__source_ts_ms"))
    return changes.select(
        F.col("id").cast("string").alias("store_id"),
        F.col("organization_id").cast("string").alias("org_id"),
        P.from_epoch_ms(F.col("__source_ts_ms")).alias("owned_from"),
        P.from_epoch_ms(later).alias("owned_to"),
    )


def org_sales_at_sale_time(tickets: DataFrame, lines: DataFrame, store_log: DataFrame) -> DataFrame:
    """Daily sales per organisation, credited to the store's owner at the time of the sale.

    Lines are summed per ticket before the owner is looked up.
    """
    closed = require(tickets, ["date_close"]).select(
        "store_id", F.col("ticket_id").alias("ticket_key"), F.col("id").alias("ticket_id"), "date_close"
    )
    sales = (
        closed.join(lines.select("store_id", "ticket_id", "quantity", "line_total"), ["store_id", "ticket_id"])
        .groupBy("store_id", "ticket_key", "date_close")
        .agg(F.sum("quantity").alias("quantity"), F.sum("line_total").alias("line_total"))
    )
    owners = store_owners(store_log).withColumnRenamed("store_id", "owned_store")
    at_sale = (
        (F.col("store_id") == F.col("owned_store"))
        & (F.col("date_close") >= F.col("owned_from"))
        & (F.col("owned_to").isNull() | (F.col("date_close") < F.col("owned_to")))
    )
    return (
        sales.join(owners, at_sale, "left")
        .groupBy("org_id", F.to_date("date_close").alias("sale_date"))
        .agg(
            F.count_distinct("store_id").alias("stores"),
            F.count(F.lit(1)).alias("tickets"),
            F.sum("quantity").cast("decimal(38,4)").alias("units_sold"),
            F.sum("line_total").cast("decimal(38,8)").alias("gross_sales"),
        )
    )


def version_periods(staging: DataFrame, spec: bronze.BronzeSpec, fields: list[str]) -> DataFrame:
    """Every version of a row that was ever current, with the days it was.

    A version is current from the day it was processed (``day_from``) until a
    newer one is (``day_to``, NULL if it still is).  ``fields`` are typed before
    rows are shuffled, so payloads stay where they are read; a value that can't
    be cast is NULL.
    """
    typed = {f.name: f for f in spec.fields}
    v = F.col("payload")
    # An event without a processing date counts from the end of time on.
    day = F.coalesce(F.to_date("process_date"), F.lit("9999-12-31").cast("date"))
    events = cdc.route(staging, spec.source).withColumn("payload", P.try_parse(F.col("record_data")))
    events = events.select(
        *bronze.EVENT_KEY,
        *cdc.LATEST_ORDER,
        cdc.is_tombstone(F.col("deleted"), F.col("debezium_op")).alias("dead"),
        day.alias("day_from"),
        *[typed[f].column(v, strict=False).alias(f) for f in fields],
    )
    newer = (
        Window.partitionBy(*bronze.EVENT_KEY)
        .orderBy(*[F.col(c).desc_nulls_last() for c in cdc.LATEST_ORDER])
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    periods = events.withColumn("day_to", F.min("day_from").over(newer))
    current = F.col("day_to").isNull() | (F.col("day_from") < F.col("day_to"))
    return periods.where(current & ~F.col("dead")).select("store_id", *fields, "day_from", "day_to")


def sales_restatement_report(staging: DataFrame) -> DataFrame:
    """Each day's gross sales as known two days later, thirty days later and now.

    Tickets and lines carry the days on which each of their versions was
    current, so one join gives the sales as of every date.
    """
    tickets = require(version_periods(staging, bronze.TICKETS, ["id", "date_close"]), ["date_close"]).select(
        "store_id",
        F.col("id").alias("ticket_id"),
        F.to_date("date_close").alias("sale_date"),
        F.col("day_from").alias("ticket_from"),
        F.col("day_to").alias("ticket_to"),
    )
    lines = version_periods(staging, bronze.TICKET_LINES, ["ticket_id", "quantity", "unit_price"])
    pairs = tickets.join(lines, ["store_id", "ticket_id"]).select(
        "store_id",
        "sale_date",
        (F.col("quantity") * F.col("unit_price")).alias("line_total"),
        F.greatest("ticket_from", "day_from").alias("since"),
        F.least("ticket_to", "day_to").alias("until"),
    )

    def known_after(days: int) -> Column:
        cutoff = F.date_add("sale_date", days)
        return (F.col("since") <= cutoff) & (F.col("until").isNull() | (cutoff < F.col("until")))

    short, long = RESTATEMENT_DAYS
    views = {"gross_2d": known_after(short), "gross_30d": known_after(long), "gross_final": F.col("until").isNull()}
    seen = pairs.where(views["gross_2d"] | views["gross_30d"] | views["gross_final"])
    return seen.groupBy("store_id", "sale_date").agg(
        *[F.sum(F.when(c, F.col("line_total"))).cast("decimal(38,8)").alias(name) for name, c in views.items()]
    )
