"""Reports and profiles over the change log and the stored tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.functions import payload as P
from tillflow.functions import rules
from tillflow.operators import cdc
from tillflow.plans import bronze

POS_SOURCES = [s.source for s in bronze.POS_SPECS]


def store_hourly_sales(line_sales: DataFrame) -> DataFrame:
    """What each store sold in each hour: tickets, lines, units and gross sales.

    Lines of open tickets form one NULL-hour group per store.
    """
    return (
        line_sales.withColumn("hour_close", rules.hour_close(F.col("date_close")))
        .groupBy("store_id", "hour_close")
        .agg(
            F.count_distinct("ticket_id").alias("tickets"),
            F.count(F.lit(1)).alias("lines"),
            F.sum("quantity").cast("decimal(38,4)").alias("units_sold"),
            F.sum("line_total").cast("decimal(38,8)").alias("gross_sales"),
        )
    )


def latest_event_per_key(staging: DataFrame) -> DataFrame:
    """Newest event of every source row, live or deleted, with its event count.

    A ``max`` over a struct ordered like the version rule (NULL fields sort
    lowest, so they lose) is an ordinary aggregate: it combines map-side
    before the shuffle, so a key with millions of events costs one row per
    task on the wire.
    """
    keys = ["table_name", "store_id", "record_key"]
    newest = F.max(
        F.struct(
            *[F.col(c) for c in cdc.LATEST_ORDER],
            F.col("debezium_op"),
            F.col("deleted"),
        )
    )
    agg = staging.groupBy(*keys).agg(newest.alias("e"), F.count(F.lit(1)).alias("event_count"))
    e = F.col("e")
    return agg.select(
        *keys,
        e["debezium_op"].alias("debezium_op"),
        e["deleted"].alias("deleted"),
        e["sync_date"].alias("sync_date"),
        e["load_date"].alias("load_date"),
        e["filename"].alias("filename"),
        e["file_row_number"].alias("file_row_number"),
        (~cdc.is_tombstone(e["deleted"], e["debezium_op"])).alias("is_live"),
        F.col("event_count"),
    )


# Operation codes a change event may carry.
VALID_OPS = ["c", "u", "d", "r"]
ROW_COLUMNS = [
    "store_id",
    "database_name",
    "table_name",
    "sync_date",
    "process_date",
    "load_date",
    "debezium_op",
    "deleted",
    "record_key",
    "record_data",
    "filename",
    "file_row_number",
    "file_content_key",
    "file_last_modified",
]
REDELIVERY_KEY = ["table_name", "store_id", "record_key", "sync_date", "debezium_op", "record_data"]


def is_json_object(text: Column) -> Column:
    v = P.try_parse(text)
    return v.isNotNull() & F.schema_of_variant(v).startswith("OBJECT")


def staging_intake_validation(staging: DataFrame) -> DataFrame:
    """Row counts per source table and defect class of the raw change log.

    Per-row defects are counted in one pass.  Exact copies and redeliveries
    need grouping: copies are counted per group of identical rows, and
    redeliveries per group of distinct rows sharing the event identity.
    """
    op = F.col("debezium_op")
    flags = {
        "unknown_table": ~F.coalesce(F.col("table_name").isin(POS_SOURCES), F.lit(False)),
        "null_sync_date": F.col("sync_date").isNull(),
        "null_op": op.isNull(),
        "bad_op": op.isNotNull() & ~op.isin(VALID_OPS),
        "null_payload": F.col("record_data").isNull() & ~op.eqNullSafe(F.lit("d")),
        "bad_json": F.col("record_data").isNotNull() & ~is_json_object(F.col("record_data")),
    }
    per_row = staging.groupBy("table_name").agg(
        *[F.count_if(c).alias(name) for name, c in flags.items()]
    )
    per_row = per_row.select(
        "table_name",
        F.explode(
            F.array(*[F.struct(F.lit(n).alias("issue"), F.col(n).cast("bigint").alias("rows")) for n in flags])
        ).alias("x"),
    ).select("table_name", "x.issue", "x.rows")

    copies = staging.groupBy(*ROW_COLUMNS).count()
    duplicates = copies.groupBy("table_name").agg(
        F.sum(F.col("count") - 1).cast("bigint").alias("rows")
    ).select("table_name", F.lit("duplicate_row").alias("issue"), "rows")
    redelivered = (
        copies.groupBy(*REDELIVERY_KEY)
        .count()
        .groupBy("table_name")
        .agg(F.sum(F.col("count") - 1).cast("bigint").alias("rows"))
        .select("table_name", F.lit("redelivered").alias("issue"), "rows")
    )
    return per_row.unionByName(duplicates).unionByName(redelivered).where(F.col("rows") > 0)


def _audit_entries(spec: bronze.BronzeSpec, v: Column) -> list[Column]:
    entries = []
    for f in spec.fields:
        if f.type == bronze.TEXT:
            continue
        present = P.has_field_ci(v, f.key) if f.any_case else P.has_field(v, f.key)
        typed = (P.field_ci if f.any_case else P.field)(v, f.key, f.cast_type, strict=False)
        entries.append(
            F.struct(
                F.lit(f.name).alias("field"),
                present.alias("present"),
                (present & typed.isNull()).alias("bad"),
            )
        )
    return entries


def _audited(table_name: Column, v: Column) -> Column:
    """The audit entries of a payload, by the fields of its table."""
    per_table = F.lit(None)
    for s in bronze.POS_SPECS:
        per_table = F.when(table_name == s.source, F.array(*_audit_entries(s, v))).otherwise(per_table)
    return per_table


def bad_fields(table_name: Column, v: Column) -> Column:
    """Names, in ascending order, of the typed fields whose value in the payload fails its cast.

    Whether a value is there is only looked up where the cast gave none.
    """
    per_table = F.lit(None)
    for s in bronze.POS_SPECS:
        names = []
        for f in sorted((f for f in s.fields if f.type != bronze.TEXT), key=lambda f: f.name):
            typed = (P.field_ci if f.any_case else P.field)(v, f.key, f.cast_type, strict=False)
            present = P.has_field_ci(v, f.key) if f.any_case else P.has_field(v, f.key)
            names.append(F.when(typed.isNull() & present, F.lit(f.name)))
        per_table = F.when(table_name == s.source, F.array_compact(F.array(*names))).otherwise(per_table)
    return per_table


def audit_fields() -> list[tuple[str, str]]:
    """(table_name, field) of every typed, non-text bronze field."""
    return [
        (s.source, f.name) for s in bronze.POS_SPECS for f in s.fields if f.type != bronze.TEXT
    ]


def payload_type_audit(staging: DataFrame) -> DataFrame:
    """Per typed bronze field: rows holding a value, and values that fail the cast.

    One scan: each row emits one small struct per field of its table, the
    structs are exploded and counted.  The field list is joined back so a
    field with no values still reports zeros.
    """
    spark = staging.sparkSession
    rows = staging.where(F.col("table_name").isin(POS_SOURCES))
    rows = rows.select("table_name", P.try_parse(F.col("record_data")).alias("v")).where(
        F.col("v").isNotNull() & F.schema_of_variant(F.col("v")).startswith("OBJECT")
    )
    exploded = rows.select("table_name", F.explode(_audited(F.col("table_name"), F.col("v"))).alias("x"))
    counts = exploded.groupBy("table_name", F.col("x.field").alias("field")).agg(
        F.count_if("x.present").alias("present"), F.count_if("x.bad").alias("bad")
    )
    fields = spark.createDataFrame(audit_fields(), "table_name string, field string")
    out = fields.join(counts, ["table_name", "field"], "left")
    return out.select(
        "table_name",
        "field",
        F.coalesce("present", F.lit(0)).cast("bigint").alias("present"),
        F.coalesce("bad", F.lit(0)).cast("bigint").alias("bad"),
    )


# Lateness classes of change events, by calendar days from capture to processing.
LAG_BUCKETS = ["same_day", "1_day", "2_days", "3_to_7_days", "8_to_30_days", "over_30_days", "negative", "unknown"]


def late_arrival_profile(staging: DataFrame) -> DataFrame:
    """How late events land after capture, per source table and lag bucket."""
    lag = F.datediff(F.to_date("process_date"), F.to_date("sync_date"))
    bucket = (
        F.when(F.col("sync_date").isNull(), "unknown")
        .when(lag < 0, "negative")
        .when(lag == 0, "same_day")
        .when(lag == 1, "1_day")
        .when(lag == 2, "2_days")
        .when(lag <= 7, "3_to_7_days")
        .when(lag <= 30, "8_to_30_days")
        .otherwise("over_30_days")
    )
    return (
        staging.withColumn("lag_bucket", bucket)
        .groupBy("table_name", "lag_bucket")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count_distinct("store_id", "record_key").alias("keys"),
            F.max(F.timestamp_diff("MILLISECOND", F.col("sync_date"), F.col("load_date"))).alias("max_lag_ms"),
        )
    )


def org_daily_sales(report: DataFrame) -> DataFrame:
    """Organisation × sale date roll-up of the hourly report."""
    return (
        report.withColumn("sale_date", F.to_date("hour_close"))
        .groupBy("org_id", "sale_date")
        .agg(
            F.count_distinct("store_id").alias("stores"),
            F.sum("ticket_count").cast("bigint").alias("tickets"),
            F.sum("gross_sales").cast("decimal(38,8)").alias("gross_sales"),
            F.sum("net_sales").cast("decimal(38,8)").alias("net_sales"),
            F.sum("taxes").cast("decimal(38,4)").alias("taxes"),
            F.sum("cost_with_excise").cast("decimal(38,4)").alias("cost_with_excise"),
        )
    )


def full_outer_null_safe(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Full outer join on ``keys`` compared null-safely, keys coalesced."""
    r = right.select(*[F.col(k).alias(f"__r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"__r_{k}"])
        cond = c if cond is None else cond & c
    joined = left.join(r, cond, "full")
    others = [c for c in joined.columns if c not in keys and not c.startswith("__r_")]
    return joined.select(*[F.coalesce(left[k], r[f"__r_{k}"]).alias(k) for k in keys], *others)


def gross_sales_reconciliation(report: DataFrame, line_sales: DataFrame) -> DataFrame:
    """Gold gross sales beside the sum of line totals per store and hour."""
    keys = ["store_id", "hour_close"]
    gold_side = report.groupBy(*keys).agg(F.sum("gross_sales").cast("decimal(38,8)").alias("report_gross"))
    line_side = (
        line_sales.withColumn("hour_close", rules.hour_close(F.col("date_close")))
        .groupBy(*keys)
        .agg(F.sum("line_total").cast("decimal(38,8)").alias("line_gross"))
    )
    both = full_outer_null_safe(gold_side, line_side, keys)
    return both.withColumn("matches", F.col("report_gross").eqNullSafe(F.col("line_gross")))


def daily_customer_crosscheck(daily: DataFrame, report: DataFrame) -> DataFrame:
    """Daily distinct customers beside the report's summed hourly customer counts."""
    keys = ["store_id", "sale_date"]
    d = daily.select("store_id", "sale_date", F.col("unique_customer_count").alias("daily_customers"))
    h = (
        report.where(F.col("hour_close").isNotNull())
        .withColumn("sale_date", F.to_date("hour_close"))
        .groupBy(*keys)
        .agg(F.sum("customer_count").cast("bigint").alias("hourly_customer_sum"))
    )
    return full_outer_null_safe(d, h, keys).select("store_id", "sale_date", "daily_customers", "hourly_customer_sum")


def synth_key_collisions(report: DataFrame) -> DataFrame:
    """Grain hashes carried by more than one report row."""
    return (
        report.where(F.col("synth_key").isNotNull())
        .groupBy("synth_key")
        .agg(
            F.count(F.lit(1)).alias("report_rows"),
            F.count_distinct("ticket_source").alias("ticket_sources"),
        )
        .where(F.col("report_rows") > 1)
    )


# Binary logarithm of a sketch's registers: estimates deviate by about 1 %.
APPROX_LG_REGISTERS = 14


def approx_store_day_customers(tickets: DataFrame) -> DataFrame:
    """Approximate distinct customers per store and sale date (HyperLogLog).

    The sketch merges map-side, so the shuffle carries one small sketch per
    group and task instead of every distinct customer id.  A sketch grows with
    the customers it has seen, and a task holds few of them at a time, however
    many stores and days it meets.
    """
    sketches = (
        tickets.where(F.col("customer_id").isNotNull() & F.col("date_close").isNotNull())
        .withColumn("sale_date", F.to_date("date_close"))
        .groupBy("store_id", "sale_date")
        .agg(F.hll_sketch_agg("customer_id", APPROX_LG_REGISTERS).alias("sketch"))
    )
    # The estimate of a merged sketch doesn't depend on the order of its rows.
    estimate = F.hll_sketch_estimate(F.hll_union("sketch", "sketch"))
    return sketches.select("store_id", "sale_date", estimate.alias("approx_customers"))


# A store-hour is flagged when its gross sales sit this many standard
# deviations from the mean of the same store at the same hour of day.
ANOMALY_Z = 3.0
ANOMALY_MIN_HISTORY = 5


def hourly_sales_anomalies(report: DataFrame, z_threshold: float = ANOMALY_Z) -> DataFrame:
    """Store-hours whose gross sales deviate from the store's usual level at that time of the week.

    Baseline: mean and standard deviation of the store's hourly gross sales at
    the same weekday and hour in all other weeks; the hour itself is left out,
    so one extreme hour can't hide in its own baseline.  Hours with fewer than
    ``ANOMALY_MIN_HISTORY`` other hours to compare with are never flagged.
    """
    hourly = (
        report.where(F.col("hour_close").isNotNull())
        .groupBy("store_id", "hour_close")
        .agg(
            F.sum("ticket_count").cast("bigint").alias("tickets"),
            F.sum("gross_sales").cast("decimal(38,8)").alias("gross_sales"),
        )
        .withColumn("hour_of_day", F.hour("hour_close"))
    )
    w = Window.partitionBy("store_id", F.dayofweek("hour_close"), "hour_of_day")
    g = F.col("gross_sales").cast("double")
    others, spread = F.col("history_hours"), F.var_pop(g).over(w)
    # Mean and variance without the row itself, from those of the whole group.
    apart = g - F.avg(g).over(w)
    variance = ((others + 1) * spread - apart * apart * (others + 1) / others) / (others - 1)
    scored = (
        hourly.withColumn("history_hours", F.count(F.lit(1)).over(w) - 1)
        .withColumn("baseline_mean", F.when(others > 0, F.avg(g).over(w) - apart / others))
        .withColumn("baseline_stddev", F.when(others > 1, F.sqrt(F.greatest(variance, F.lit(0.0)))))
        .withColumn(
            "z_score",
            F.when(F.col("baseline_stddev") > 0, (g - F.col("baseline_mean")) / F.col("baseline_stddev")),
        )
    )
    return scored.select(
        "store_id",
        "hour_close",
        "hour_of_day",
        "tickets",
        "gross_sales",
        "baseline_mean",
        "baseline_stddev",
        "z_score",
        (
            (F.col("history_hours") >= ANOMALY_MIN_HISTORY)
            & F.coalesce(F.abs(F.col("z_score")) > z_threshold, F.lit(False))
        ).alias("is_anomaly"),
    )


def stores_of_org(*dimensions: DataFrame, org_id: str) -> DataFrame:
    """Distinct store ids whose org is ``org_id`` in any of the store dimensions."""
    out = None
    for d in dimensions:
        s = d.where(F.col("org_id") == F.lit(org_id)).select("store_id")
        out = s if out is None else out.unionByName(s)
    return out.where(F.col("store_id").isNotNull()).distinct()


def tenant_scope_filter(table: DataFrame, stores: DataFrame, org_id: str) -> DataFrame:
    """Rows of ``table`` whose store belongs to ``org_id`` in the store dimension."""
    scope = stores_of_org(stores, org_id=org_id)
    return table.join(scope, "store_id", "left_semi")


def ticket_header_reconciliation(tickets: DataFrame, line_sales: DataFrame, line_taxes: DataFrame) -> DataFrame:
    """Per live ticket: header totals from the ticket payload beside the sums of
    its enriched lines and tax entries.

    A ticket whose lines were lost, or whose header was not updated after a
    line change, shows a gap between ``header_subtotal`` and ``line_gross``
    (or between ``header_tax`` and ``line_tax``).  Lines and taxes are rolled
    up per ticket before the join, so each side is one row per ticket.
    """
    keys = ["store_id", "ticket_id"]
    lines = line_sales.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("line_total").cast("decimal(38,8)").alias("line_gross"),
        F.sum("discount_amount").cast("decimal(38,4)").alias("line_discounts"),
    )
    taxes = line_taxes.groupBy(*keys).agg(F.sum("tax_amount").cast("decimal(38,4)").alias("line_tax"))
    header = tickets.select(
        "store_id",
        F.col("id").alias("ticket_id"),
        F.col("ticket_id").alias("ticket_key"),
        F.col("subtotal").alias("header_subtotal"),
        F.col("discount_amount").alias("header_discounts"),
        F.col("tax_total").alias("header_tax"),
    )
    joined = header.join(lines, keys, "left").join(taxes, keys, "left")
    return joined.select(
        "store_id",
        "ticket_key",
        "ticket_id",
        F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
        "header_subtotal",
        "line_gross",
        "header_discounts",
        "line_discounts",
        "header_tax",
        "line_tax",
        # Narrowed before subtracting so Spark keeps every decimal place.
        (F.col("line_gross").cast("decimal(30,8)") - F.col("header_subtotal")).cast("decimal(38,8)").alias("subtotal_gap"),
        (F.col("line_tax").cast("decimal(30,4)") - F.col("header_tax")).cast("decimal(38,4)").alias("tax_gap"),
    )


def store_day_sales(report: DataFrame) -> DataFrame:
    """Per store and sale date: tickets, units, gross and net sales, tax and cost
    of goods, summed from the hourly report (hours of open tickets excluded)."""
    return (
        report.where(F.col("hour_close").isNotNull())
        .withColumn("sale_date", F.to_date("hour_close"))
        .groupBy("org_id", "store_id", "sale_date")
        .agg(
            F.sum("ticket_count").cast("bigint").alias("tickets"),
            F.sum("units_sold").cast("decimal(38,4)").alias("units_sold"),
            F.sum("gross_sales").cast("decimal(38,8)").alias("gross_sales"),
            F.sum("net_sales").cast("decimal(38,8)").alias("net_sales"),
            F.sum("taxes").cast("decimal(38,4)").alias("taxes"),
            F.sum("cost_with_excise").cast("decimal(38,4)").alias("cost_with_excise"),
        )
    )
