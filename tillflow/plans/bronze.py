"""Bronze layer: current live state of every source table.

Each POS table is a routed slice of the multiplexed change log.  A bronze
table keeps the newest event of every ``(store_id, record_key)``, drops keys
whose newest event is a tombstone, and only then types the surviving JSON
payloads, so a malformed superseded payload can never fail a run while a
kept value that cannot be cast does fail it.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.functions import payload as P
from tillflow.operators import cdc
from tillflow.sources import schemas

MONEY = "decimal(18,4)"
TEXT = "string"
EPOCH = "epoch_ms"


@dataclass(frozen=True)
class Field:
    """One typed payload field: output name, JSON key, type, key-case rule."""

    name: str
    key: str
    type: str
    any_case: bool = False

    def column(self, payload: Column, strict: bool = True) -> Column:
        get = P.field_ci if self.any_case else P.field
        if self.type == EPOCH:
            return P.from_epoch_ms(get(payload, self.key, "bigint", strict))
        return get(payload, self.key, self.type, strict)

    @property
    def cast_type(self) -> str:
        return "bigint" if self.type == EPOCH else self.type


@dataclass(frozen=True)
class BronzeSpec:
    """How one source table of the change log becomes a bronze table."""

    table: str  # bronze table name
    source: str  # table_name in the change log
    key: str  # name given to record_key
    fields: tuple[Field, ...]
    derived: tuple[tuple[str, str], ...] = ()  # (name, SQL over the typed fields)

    @property
    def keys(self) -> list[str]:
        return ["store_id", self.key]


def _money(*names: str) -> tuple[Field, ...]:
    return tuple(Field(n, n, MONEY) for n in names)


def _text(*names: str) -> tuple[Field, ...]:
    return tuple(Field(n, n, TEXT) for n in names)


TICKETS = BronzeSpec(
    "bronze_tickets",
    "posper_ticket",
    "ticket_id",
    _text("id")
    + (Field("date_close", "dateClose", EPOCH, True), Field("date_open", "dateOpen", EPOCH, True))
    + _text("ticket_type", "revenue_source", "ticket_source", "customer_type")
    + (Field("customer_id", "hints_customer_id", TEXT), Field("employee_id", "employee_id", TEXT))
    + _money(
        "subtotal",
        "total_price",
        "discount_amount",
        "return_amount",
        "tier_discount_amount",
        "tax_total",
        "gross_receipts",
    ),
)

TICKET_LINES = BronzeSpec(
    "bronze_ticket_lines",
    "posper_ticketline",
    "ticketline_id",
    _text("id")
    + (Field("ticket_id", "ticket_ticketline", TEXT),)
    + _text("product_id", "batch_id", "description", "unit_id")
    + (Field("quantity", "amount", MONEY, True), Field("unit_price", "priceSell", MONEY, True))
    + _money("discount_amount", "return_amount")
    + (Field("cost", "cost_per_unit", MONEY, True),),
    derived=(("line_total", "quantity * unit_price"),),
)

TAX_LOG = BronzeSpec(
    "bronze_tax_log",
    "crm_area_tax_ticketline_log",
    "tax_log_id",
    _text("ticket_id", "ticketline_id", "tax_name")
    + (
        Field("tax_rate", "tax_rate", "decimal(10,6)"),
        Field("tax_amount", "tax_amount", MONEY),
        Field("is_excise", "is_excise", "boolean"),
    ),
)

INVENTORY = BronzeSpec(
    "bronze_inventory",
    "tz_inventory",
    "inventory_id",
    _text("product_id", "batch_id", "invoice_line_id")
    + _money("cost_with_excise", "cost_without_excise", "quantity_on_hand"),
)

INVOICE_LINE_COST = BronzeSpec(
    "bronze_invoice_line_cost",
    "tz_invoice_line_cost",
    "invoice_line_cost_id",
    _text("invoice_line_id", "batch_id", "product_id")
    + _money("cost_with_excise", "cost_without_excise", "true_cost_without_excise", "base_cost", "quantity"),
)

POS_SPECS: tuple[BronzeSpec, ...] = (TICKETS, TICKET_LINES, TAX_LOG, INVENTORY, INVOICE_LINE_COST)
SPEC_BY_SOURCE = {s.source: s for s in POS_SPECS}
SPEC_BY_TABLE = {s.table: s for s in POS_SPECS}

CLOCKS = ["sync_date", "process_date", "load_date"]
EVENT_KEY = ["store_id", "record_key"]


def typed_rows(live: DataFrame, spec: BronzeSpec, strict: bool = True) -> DataFrame:
    """Type the payloads of live, deduplicated events into the bronze schema.

    ``strict`` fails the job on a value that cannot be cast; the lenient mode
    turns such a value into NULL instead.
    """
    payload = P.parse(F.col("record_data"))
    staged = live.select(
        "store_id", F.col("record_key").alias(spec.key), payload.alias("__payload"), *CLOCKS
    )
    v = F.col("__payload")
    cols: list[Column] = [F.col("store_id"), F.col(spec.key)]
    derived = dict(spec.derived)
    for f in spec.fields:
        cols.append(f.column(v, strict).alias(f.name))
    typed = staged.select(*cols, *CLOCKS)
    for name, sql in derived.items():
        typed = typed.withColumn(name, F.expr(sql))
    return typed.select(*[F.col(c.name) for c in schemas.TABLE_SCHEMAS[spec.table].fields])


def latest_live(events: DataFrame) -> DataFrame:
    """Newest event of every key, tombstones removed."""
    return cdc.drop_deleted(cdc.latest(events, EVENT_KEY))


def bronze_table(staging: DataFrame, spec: BronzeSpec, strict: bool = True) -> DataFrame:
    """The bronze table of ``spec`` over the whole change log."""
    return typed_rows(latest_live(cdc.route(staging, spec.source)), spec, strict)


def changed_event_keys(events: DataFrame, watermark: dt.datetime | None) -> DataFrame:
    """Keys with an event landed at or after the watermark."""
    return cdc.changed_keys(cdc.since(events, watermark), EVENT_KEY)


def rederive(events: DataFrame, changed: DataFrame, spec: BronzeSpec, strict: bool = True) -> DataFrame:
    """Bronze rows of the changed keys, from their whole history."""
    return typed_rows(latest_live(cdc.history_of(events, changed, EVENT_KEY)), spec, strict)


def apply_changes(
    target: DataFrame, events: DataFrame, changed: DataFrame, spec: BronzeSpec, strict: bool = True
) -> DataFrame:
    """New state of a bronze table after re-deriving the changed keys.

    Every changed key leaves the target; the survivors of its whole history
    come back.  So a late event older than the newest version cannot win, and
    a key whose newest event is a tombstone disappears.
    """
    keys = changed.select(F.col("store_id"), F.col("record_key").alias(spec.key))
    kept = target.join(keys, spec.keys, "left_anti")
    return kept.unionByName(rederive(events, changed, spec, strict))


# ---------------------------------------------------------------- store dimension

# Sources inside a store's internal id list that become columns.
STORE_URL_SOURCE = "storeUrl"
EXTERNAL_ID_SOURCE = "datalakeStoreId"
ID_PAIRS = "array<struct<source:string,sourceId:string>>"


def _pick(ids: Column, source: str) -> Column:
    """Greatest sourceId (binary order) among entries of ``source``."""
    return F.array_max(
        F.transform(F.filter(ids, lambda e: e["source"] == F.lit(source)), lambda e: e["sourceId"])
    )


def tenant_stores(stores: DataFrame, orgs: DataFrame) -> DataFrame:
    """Latest live version of each store with its organisation's latest name."""
    store_order = ["__source_ts_ms", "name", "organization_id", "analyticsid", "internal_ids"]
    live = cdc.latest(stores, ["id"], store_order).where(~F.coalesce(F.col("__deleted"), F.lit(False)))
    org = cdc.latest(orgs, ["id"], ["__source_ts_ms", "name"]).select(
        F.col("id").alias("__org_key"), F.col("name").alias("org_name")
    )
    ids = F.from_json(F.col("internal_ids"), ID_PAIRS)
    joined = live.join(org, live["organization_id"] == org["__org_key"], "left")
    return joined.select(
        F.col("id").cast("string").alias("store_id"),
        F.col("organization_id").cast("string").alias("org_id"),
        F.col("org_name"),
        F.col("name").alias("store_name"),
        F.col("analyticsid").alias("analytics_id"),
        P.from_epoch_ms(F.col("__source_ts_ms")).alias("sync_date"),
        _pick(ids, STORE_URL_SOURCE).alias("store_url"),
        _pick(ids, EXTERNAL_ID_SOURCE).alias("external_store_id"),
    )
