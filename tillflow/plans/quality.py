"""Row contracts of the stored tables and the checks built on them."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.functions.rules import VISIT_TYPES
from tillflow.operators import quality as Q
from tillflow.sources import schemas

# Required (never NULL) columns per table, keys first.
REQUIRED: dict[str, list[str]] = {
    "bronze_tickets": ["store_id", "ticket_id", "date_close", "ticket_type"],
    "bronze_ticket_lines": ["store_id", "ticketline_id", "ticket_id"],
    "bronze_tax_log": ["store_id", "tax_log_id"],
    "bronze_inventory": ["store_id", "inventory_id"],
    "bronze_invoice_line_cost": ["store_id", "invoice_line_cost_id"],
    "tenant_stores": ["store_id", "org_id", "analytics_id"],
    "ticketline_sales": ["store_id", "ticketline_id", "ticket_id", "date_close"],
    "ticket_sales": ["store_id", "ticket_id", "date_close"],
    "ticketline_taxes": ["store_id", "tax_log_id"],
    "ticketline_tax_totals": ["store_id", "ticket_id"],
    "customer_first_tx_timestamp": ["store_id", "customer_id"],
    "customer_first_tx": ["store_id", "ticket_id"],
    "daily_customer_cnt": ["store_id", "sale_date"],
    "invoice_line": ["store_id", "invoice_line_cost_id"],
    "invoice_fact": ["store_id", "ticket_id"],
    "ra_hourly_sales": [
        "synth_key",
        "org_id",
        "store_id",
        "analytics_id",
        "hour_close",
        "ticket_type",
        "revenue_source",
        "customer_type",
        "is_sample",
        "is_promo",
        "customer_count",
        "ticket_count",
        "gross_sales",
        "net_sales",
        "last_sync",
    ],
}

# Required columns of the report's row contract (the gold check's rules).
GOLD_REQUIRED = [
    "synth_key",
    "org_id",
    "store_id",
    "analytics_id",
    "hour_close",
    "ticket_type",
    "revenue_source",
    "customer_type",
    "customer_visit_type",
    "is_sample",
    "is_promo",
    "customer_count",
    "ticket_count",
    "gross_sales",
    "net_sales",
]

# Declared uniqueness rules: table -> key columns.
UNIQUE_KEYS: dict[str, list[str]] = {
    "tenant_stores": ["store_id"],
    "ticket_sales": ["store_id", "ticket_id"],
    "ticketline_taxes": ["store_id", "tax_log_id"],
    "customer_first_tx": ["store_id", "ticket_id"],
    "ra_hourly_sales": ["synth_key"],
}

VISIT_TYPE_TABLES = ["customer_first_tx", "ra_hourly_sales"]
NON_NEGATIVE_COUNTS: dict[str, list[str]] = {
    "ra_hourly_sales": ["customer_count", "ticket_count"],
    "daily_customer_cnt": ["unique_customer_count"],
}

# Sort order of the violation sample.
SAMPLE_ORDER = [
    "store_id",
    "hour_close",
    "ticket_type",
    "revenue_source",
    "ticket_source",
    "customer_type",
    "customer_visit_type",
    "is_sample",
    "is_promo",
]


def gold_row_rules() -> list[tuple[str, object]]:
    rules = Q.not_null(GOLD_REQUIRED)
    rules.append(("enum:customer_visit_type", Q.accepted_values("customer_visit_type", VISIT_TYPES)))
    rules.append(("nonnegative:customer_count", Q.non_negative("customer_count")))
    rules.append(("nonnegative:ticket_count", Q.non_negative("ticket_count")))
    return rules


def _with_schema_rule(counts: DataFrame, df: DataFrame, expected, extra: dict | None = None) -> DataFrame:
    spark = df.sparkSession
    row = {"rule": "schema", "violations": Q.schema_mismatches(df, expected)}
    if extra:
        row.update(extra)
    schema_row = spark.createDataFrame([row], counts.schema)
    return counts.unionByName(schema_row)


def _present(df: DataFrame, cols: list[str]) -> list[str]:
    return [c for c in cols if c in df.columns]


def gold_contract_check(report: DataFrame) -> DataFrame:
    """Violations of the report's row contract, one row per rule."""
    present = set(report.columns)
    rules = [(n, c) for n, c in gold_row_rules() if n.split(":", 1)[1] in present]
    counts = Q.count_rules(report, rules)
    return _with_schema_rule(counts, report, schemas.RA_HOURLY_SALES)


def table_rules(name: str, df: DataFrame) -> list[tuple[str, object]]:
    rules = Q.not_null(_present(df, REQUIRED[name]))
    if name in VISIT_TYPE_TABLES and "customer_visit_type" in df.columns:
        rules.append(("enum:customer_visit_type", Q.accepted_values("customer_visit_type", VISIT_TYPES)))
    for c in _present(df, NON_NEGATIVE_COUNTS.get(name, [])):
        rules.append((f"nonnegative:{c}", Q.non_negative(c)))
    return rules


def table_contract_check(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Row-contract violations of all sixteen tables: (table_name, rule, violations)."""
    out = None
    for name, schema in schemas.TABLE_SCHEMAS.items():
        df = tables[name]
        counts = Q.count_rules(df, table_rules(name, df))
        counts = counts.select(F.lit(name).alias("table_name"), "rule", "violations")
        counts = _with_schema_rule(counts, df, schema, {"table_name": name})
        out = counts if out is None else out.unionByName(counts)
    return out


def not_null_check(tables: Mapping[str, DataFrame]) -> DataFrame:
    """NULL counts of every required column: (table_name, column_name, null_rows)."""
    out = None
    for name, cols in REQUIRED.items():
        df = tables[name]
        counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"c{i}") for i, c in enumerate(cols)])
        rows = F.array(
            *[
                F.struct(
                    F.lit(name).alias("table_name"),
                    F.lit(c).alias("column_name"),
                    F.col(f"c{i}").cast("bigint").alias("null_rows"),
                )
                for i, c in enumerate(cols)
            ]
        )
        part = counts.select(F.inline(rows))
        out = part if out is None else out.unionByName(part)
    return out


def unique_key_check(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Duplicate key values per declared uniqueness rule."""
    out = None
    for name, keys in UNIQUE_KEYS.items():
        part = Q.duplicate_keys(tables[name], keys).select(
            F.lit(name).alias("table_name"),
            F.lit(", ".join(keys)).alias("key_columns"),
            "duplicated_keys",
            "excess_rows",
        )
        out = part if out is None else out.unionByName(part)
    return out


def accepted_values_check(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows whose visit type is not one of the allowed values, per table."""
    out = None
    for name in VISIT_TYPE_TABLES:
        part = tables[name].agg(
            F.count_if(Q.accepted_values("customer_visit_type", VISIT_TYPES)).cast("bigint").alias("bad_rows")
        ).select(F.lit(name).alias("table_name"), "bad_rows")
        out = part if out is None else out.unionByName(part)
    return out


# Report measures that may never be negative.
NON_NEGATIVE_MEASURES = ["customer_count", "ticket_count", "units_sold", "taxes", "cost_with_excise"]


def expression_check(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Row-level expectations: non-negative report measures, ticket key = payload id."""
    report_rules = [(f"{c}_nonneg", Q.non_negative(c)) for c in NON_NEGATIVE_MEASURES]
    report = Q.count_rules(tables["ra_hourly_sales"], report_rules).select(
        "rule", F.lit("ra_hourly_sales").alias("table_name"), "violations"
    )
    key_rule = [("ticket_key_equals_payload_id", ~F.col("id").eqNullSafe(F.col("ticket_id")))]
    tickets = Q.count_rules(tables["bronze_tickets"], key_rule).select(
        "rule", F.lit("bronze_tickets").alias("table_name"), "violations"
    )
    return report.unionByName(tickets)


def violation_sample(report: DataFrame, limit: int = 5) -> DataFrame:
    """The first report rows (by grain) that break the row contract, with the rules broken."""
    return Q.violation_sample(report, gold_row_rules(), SAMPLE_ORDER, limit)


def enforce_report_contract(report: DataFrame) -> None:
    """Stop the run when any report row breaks the row contract."""
    Q.raise_if_any(violation_sample(report), "ra_hourly_sales breaks its row contract")
