"""Gold layer: the hourly sales report.

One row per store, hour and ticket categories, visit type and the sample and
promo flags, with distinct customer and ticket counts, revenue, tax and cost
of goods, and a grain hash (``synth_key``).

Plan shape: the three per-ticket fact tables join ``ticket_sales`` on
``(store_id, ticket_id)``, so they share one hash partitioning and the
ticket side is shuffled once.  The names and links of a store depend on the
store alone, so they join the finished groups: the distinct counts shuffle
several rows per ticket, which then carry no store texts.  The grain hash deliberately omits ``ticket_source`` (a group column),
so two rows may share a hash; it is a label, never a merge key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.functions import rules
from tillflow.plans.silver import COSTS, STORE_COLUMNS, conform
from tillflow.sources import schemas

GRAIN = [
    "org_id",
    "store_id",
    "analytics_id",
    "org_name",
    "store_name",
    "store_url",
    "external_store_id",
    "hour_close",
    "ticket_type",
    "ticket_source",
    "revenue_source",
    "customer_type",
    "customer_visit_type",
    "is_sample",
    "is_promo",
]

FACT_COSTS = COSTS + ["sample_cost_with_excise", "promo_cost_with_excise"]


def _zero():
    return F.lit(0).cast("decimal(18,4)")


def enriched_tickets(
    ticket_sales: DataFrame,
    visits: DataFrame,
    taxes: DataFrame,
    costs: DataFrame,
) -> DataFrame:
    """Tickets with visit type, tax and cost (defaults applied)."""
    keys = ["store_id", "ticket_id"]
    t = ticket_sales.drop(*STORE_COLUMNS)
    v = visits.select(*keys, "customer_visit_type")
    x = taxes.select(*keys, "taxes")
    c = costs.select(*keys, *FACT_COSTS)
    joined = t.join(v, keys, "left").join(x, keys, "left").join(c, keys, "left")
    return joined.select(
        *[F.col(k) for k in t.columns if k not in FACT_COSTS and k != "taxes"],
        F.coalesce(F.col("customer_visit_type"), F.lit(rules.WALK_IN)).alias("customer_visit_type"),
        F.coalesce(F.col("taxes"), _zero()).alias("taxes"),
        *[F.coalesce(F.col(c), _zero()).alias(c) for c in FACT_COSTS],
        rules.hour_close(F.col("date_close")).alias("hour_close"),
        (F.coalesce(F.col("discounts"), _zero()) - F.coalesce(F.col("returns"), _zero())).alias("tier_discounts"),
    ).withColumn(
        "gross_receipts", (F.col("net_sales").cast("decimal(30,8)") + F.col("taxes")).cast("decimal(38,8)")
    )


def ra_hourly_sales(
    ticket_sales: DataFrame,
    stores: DataFrame,
    visits: DataFrame,
    taxes: DataFrame,
    costs: DataFrame,
) -> DataFrame:
    """The hourly sales report of known stores; ``stores`` has one row per store."""
    rows = enriched_tickets(ticket_sales, visits, taxes, costs)
    sums = [
        "units_sold",
        "gross_sales",
        "net_sales",
        "discounts",
        "returns",
        "tier_discounts",
        "gross_receipts",
        "taxes",
        *FACT_COSTS,
    ]
    agg = rows.groupBy(*[c for c in GRAIN if c not in STORE_COLUMNS]).agg(
        F.count_distinct("customer_id").alias("customer_count"),
        F.count_distinct("ticket_id").alias("ticket_count"),
        *[F.sum(c).alias(c) for c in sums],
        F.max("process_date").alias("last_sync"),
    )
    agg = agg.join(stores.select("store_id", *STORE_COLUMNS), "store_id", "inner").withColumn(
        "synth_key",
        rules.grain_hash(
            [
                F.col("org_id"),
                F.col("store_id"),
                F.col("revenue_source"),
                rules.hour_text(F.col("hour_close")),
                F.col("ticket_type"),
                rules.bool_text(F.col("is_sample")),
                F.col("customer_visit_type"),
                F.col("customer_type"),
                rules.bool_text(F.col("is_promo")),
            ]
        ),
    )
    return conform(agg, schemas.RA_HOURLY_SALES)
