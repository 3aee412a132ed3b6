"""Pipeline runs: bronze, then silver and gold, stored in a :class:`TableStore`.

Each run is a fixed sequence of Spark jobs.  Models are computed from the
stored tables as already updated earlier in the same run, one table at a time
in build order, and each table is committed before the next one reads it.

Run kinds and what they write:

========================  ===================  ==========================  ==========================
run                       bronze               silver                      gold and daily customers
========================  ===================  ==========================  ==========================
``full_rebuild``          keys since mark      overwrite                   overwrite
``incremental_run``       keys since mark      upsert rows in the window   replace the window
``range_backfill``        keys with events     upsert rows in the window   replace the window
                          in the window
``reprocess_stores``      replace the stores   replace the stores          replace the stores
========================  ===================  ==========================  ==========================

Window runs push their date filter to the table that drives each model, so a
run touching three days reads three days of facts plus the lookups they need;
aggregates first find the groups with a row in the window, then recompute
those groups completely, then keep the groups whose result lies in the window.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillflow.functions.payload import ntz_literal
from tillflow.operators import cdc, filters
from tillflow.operators import writes as W
from tillflow.operators.relational import null_safe_keys
from tillflow.plans import bronze, gold, quality, reports, silver
from tillflow.plans.models import DERIVED_TABLES, GOLD_TABLE, compute
from tillflow.sources import schemas
from tillflow.sources.raw import RawInputs
from tillflow.sources.store import PART_COLUMN, Commit, TableStore

# Merge keys of the silver tables.
MERGE_KEYS: dict[str, list[str]] = {
    "ticketline_sales": ["store_id", "ticketline_id"],
    "ticket_sales": ["store_id", "ticket_id"],
    "ticketline_taxes": ["store_id", "tax_log_id"],
    "ticketline_tax_totals": ["store_id", "ticket_id"],
    "customer_first_tx_timestamp": ["store_id", "customer_id"],
    "customer_first_tx": ["store_id", "ticket_id"],
    "invoice_line": ["store_id", "invoice_line_cost_id"],
    "invoice_fact": ["store_id", "ticket_id"],
}

# Scope columns typed as dates (the others are timestamps).
DATE_COLUMNS = {"sale_date"}

# Tables whose date column is part of the grain: a window run replaces the
# whole window there, so a group that moved out of it disappears.
WINDOW_REPLACED: dict[str, str] = {"daily_customer_cnt": "sale_date", GOLD_TABLE: "hour_close"}

@dataclass(frozen=True)
class DateWindow:
    """Calendar dates ``start .. end``, both inclusive."""

    start: dt.date
    end: dt.date

    @classmethod
    def ending(cls, anchor: dt.date, days_before: int) -> "DateWindow":
        return cls(anchor - dt.timedelta(days=days_before), anchor)

    def contains(self, column: str) -> Column:
        """The calendar date of a timestamp column lies in the window (pushable form)."""
        return filters.in_range(column, self.start, self.end)

    def contains_date(self, column: str) -> Column:
        """A date column lies in the window."""
        return filters.in_date_range(column, self.start, self.end)

    def scope(self, column: str) -> Column:
        return self.contains_date(column) if column in DATE_COLUMNS else self.contains(column)


def clustered(df: DataFrame, folder: str, sort_by: list[str]):
    """A writer for rows that go to one folder per value of ``folder``.

    Rows of a folder are brought together, so tasks write few files; Spark
    splits a large folder over several tasks.  The folder leads the sort order:
    the writer would otherwise sort by it alone and lose the rest.
    """
    return df.hint("rebalance", F.col(folder)).sortWithinPartitions(folder, *sort_by).write


# Column each stored table is sorted by within its files: the column window
# runs filter it on, so Parquet min/max statistics let the scan skip row
# groups outside the window.  Sorting happens inside each task (no shuffle).
SORT_COLUMNS: dict[str, str] = {
    "bronze_tickets": "process_date",
    "bronze_ticket_lines": "process_date",
    "bronze_tax_log": "process_date",
    "bronze_inventory": "process_date",
    "bronze_invoice_line_cost": "process_date",
    "ticketline_sales": "process_date",
    "ticket_sales": "date_close",
    "ticketline_taxes": "process_date",
    "ticketline_tax_totals": "process_date",
    "customer_first_tx": "process_date",
    "daily_customer_cnt": "sale_date",
    "invoice_line": "process_date",
    "invoice_fact": "process_date",
}


# Column whose calendar month partitions each stored table, together with a
# bucket of stores.  A write that touches a few months or stores rewrites only
# their folders.
PARTITION_COLUMNS: dict[str, str] = {
    "bronze_tickets": "process_date",
    "bronze_ticket_lines": "process_date",
    "bronze_tax_log": "process_date",
    "bronze_inventory": "process_date",
    "bronze_invoice_line_cost": "process_date",
    "ticketline_sales": "process_date",
    "ticket_sales": "process_date",
    "ticketline_taxes": "process_date",
    "ticketline_tax_totals": "process_date",
    "customer_first_tx": "process_date",
    "daily_customer_cnt": "sale_date",
    "invoice_line": "process_date",
    "invoice_fact": "process_date",
    GOLD_TABLE: "hour_close",
}

# Buckets that the stores are dealt into, in each month.
STORE_BUCKETS = 8

# Slices of each bucket's source rows: the finest pieces in which a bucket is dealt to tasks.
ROW_SLICES = 4096
SLICE_COLUMNS = ["__bucket", "__slice"]

# A folder that has collected more parts than this (small appends of new rows)
# is rewritten as one part at the next write that touches the table.
MAX_PARTS = 8


# What is noted of the newest event of each source row.
VERSION_COLUMNS = [*bronze.EVENT_KEY, *cdc.LATEST_ORDER, "process_date"]
VERSION_SCHEMA = T.StructType([schemas.POS_STAGING[c] for c in VERSION_COLUMNS])
# Notes of single runs are merged into one table when there are more parts than this.
MAX_VERSION_PARTS = 64


def month_of(column: str) -> Column:
    return F.date_format(F.col(column), "yyyy-MM")


def store_bucket() -> Column:
    return F.pmod(F.xxhash64("store_id"), F.lit(STORE_BUCKETS)).cast("string")


def part_of(name: str) -> Column:
    """The folder of a table's row: its month (``all`` for a table without a date) and its store's bucket."""
    column = PARTITION_COLUMNS.get(name)
    month = F.coalesce(month_of(column), F.lit("none")) if column else F.lit("all")
    return F.concat_ws(".", month, store_bucket())


def in_folders(store: TableStore, name: str) -> bool:
    """The stored table is laid out by month and bucket.  One in another layout is rewritten as a whole."""
    return store.is_partitioned(name) and all("." in store.part_key(part) for part in store.parts(name))


def parts_of_stores(store: TableStore, name: str, stores: DataFrame) -> set[str] | None:
    """Folders that can hold rows of the stores; None if the table isn't laid out in folders."""
    if not in_folders(store, name):
        return None
    # One row per bucket.
    buckets = {r.b for r in stores.select(store_bucket().alias("b")).distinct().collect()}
    return {key for key in map(store.part_key, store.parts(name)) if key.rsplit(".", 1)[-1] in buckets}


def rows_to_replace(store: TableStore, name: str, replaced: set[str] | None) -> DataFrame:
    """The stored rows a write has to carry: all of them, or those of the replaced folders."""
    return store.read(name) if replaced is None else store.read_parts(name, replaced)


def write_planned(store: TableStore, name: str, planned: W.Planned, operation: str, **kwargs) -> Commit:
    """Write a planned new state of a table with its layout, folders and counts."""
    kwargs.setdefault("layout", _layout(name))
    kwargs.setdefault("counts", lambda: W.finish_replace_counts(planned.counts()))
    folder = part_of(name) if name in schemas.TABLE_SCHEMAS else None
    return store.write(name, planned.state, operation, partition_by=folder, replaced=planned.replaced, **kwargs)


def replace_stores(store: TableStore, name: str, fresh: DataFrame, stores: DataFrame) -> Commit:
    """Replace all rows of the listed stores; only folders of their buckets are rewritten."""
    replaced = parts_of_stores(store, name, stores)
    planned = W.replace_stores(rows_to_replace(store, name, replaced), fresh, stores)
    planned.replaced = replaced
    return write_planned(store, name, planned, "replace_stores")


def months_between(start: dt.date, end: dt.date) -> set[str]:
    """Month keys (``yyyy-MM``) of every date from ``start`` to ``end``."""
    out, y, m = set(), start.year, start.month
    while (y, m) <= (end.year, end.month):
        out.add(f"{y:04d}-{m:02d}")
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def by_store_bucket(events: DataFrame) -> DataFrame:
    """Events dealt to tasks by their store's bucket, and by source row within it.

    All versions of a source row meet in one task, and a task holds few buckets.
    So the newest versions can be picked and then written to their folders
    without another shuffle.  A bucket with many rows spreads over many tasks.
    """
    return events.withColumns(
        {"__bucket": store_bucket(), "__slice": F.pmod(F.xxhash64("record_key"), F.lit(ROW_SLICES))}
    ).repartitionByRange(*SLICE_COLUMNS)


def _layout(name: str, together: bool = False):
    """How a stored table's files are sorted, so date and store filters skip
    files and row groups by their min/max statistics.

    ``together`` says that the rows come as :func:`by_store_bucket` deals them."""
    columns = ["hour_close", "store_id"] if name == GOLD_TABLE else [SORT_COLUMNS[name]] if name in SORT_COLUMNS else []

    def layout(df: DataFrame):
        if PART_COLUMN in df.columns and together:
            return df.sortWithinPartitions(PART_COLUMN, *columns).write
        if PART_COLUMN in df.columns:
            return clustered(df, PART_COLUMN, columns)
        return df.sortWithinPartitions(*columns).write if columns else df.write

    return layout


class Pipeline:
    """The sixteen tables of one store root, fed from one set of raw logs."""

    def __init__(self, store: TableStore, raw: RawInputs, strict: bool = True):
        """``strict=False`` types bronze payloads leniently (an uncastable kept
        value becomes NULL instead of failing the run)."""
        self.store = store
        self.raw = raw
        self.strict = strict

    def up(self, name: str) -> DataFrame:
        return self.store.read(name)

    # ---------------------------------------------------------------- partitions
    def crowded_parts(self, name: str) -> set[str]:
        """Folders that have collected too many parts."""
        counts = Counter(map(self.store.part_key, self.store.parts(name)))
        return {k for k, n in counts.items() if n > MAX_PARTS}

    def parts_holding(self, name: str, keys: DataFrame, key_columns: list[str]) -> set[str] | None:
        """Folders of the stored table holding a row whose key (null-safe) is in
        ``keys``: the only ones a keyed replace has to rewrite.  One scan of
        the key and date columns against the keys.
        None when the table is not partitioned: everything is rewritten."""
        if not in_folders(self.store, name):
            return None
        probe = keys.select(*[F.col(k).alias(f"__key_{i}") for i, k in enumerate(key_columns)]).distinct()
        target = self.up(name).withColumn(PART_COLUMN, part_of(name))
        cond = None
        for i, k in enumerate(key_columns):
            c = target[k].eqNullSafe(probe[f"__key_{i}"])
            cond = c if cond is None else cond & c
        hit = target.join(probe, cond, "left_semi").select(PART_COLUMN)
        # One row per month and bucket.
        return {r[0] for r in hit.distinct().collect()} | self.crowded_parts(name)

    def parts_in_window(self, name: str, window: "DateWindow") -> set[str] | None:
        if not in_folders(self.store, name):
            return None
        months = months_between(window.start, window.end)
        inside = {k for k in map(self.store.part_key, self.store.parts(name)) if k.rsplit(".", 1)[0] in months}
        return inside | self.crowded_parts(name)

    def write(self, name: str, planned: W.Planned, operation: str, **kwargs) -> None:
        write_planned(self.store, name, planned, operation, **kwargs)

    # ---------------------------------------------------------------- newest versions
    def versions(self, spec: bronze.BronzeSpec, events: DataFrame) -> DataFrame:
        """Which event is the newest of every source row, live or deleted, without its payload.

        What earlier runs have noted, and the events landed since.  The first
        time, it comes from the keys and dates of the whole log.
        """
        name = f"{spec.table}_versions"
        if not self.store.exists(name):
            self._note_versions(name, cdc.latest(events.select(*VERSION_COLUMNS), bronze.EVENT_KEY))
        landed = self.landed_since(events, self.store.watermark(name)).select(*VERSION_COLUMNS)
        return self.store.read(name, VERSION_SCHEMA).unionByName(landed)

    def _note_versions(self, name: str, newest: DataFrame, everything: bool = True) -> None:
        """Store newest versions: all of them, or as an addition to what is there."""
        self.store.write(
            name,
            newest,
            "note_versions",
            watermark_col="load_date",
            partition_by=month_of("process_date"),
            replaced=None if everything else set(),
        )

    @staticmethod
    def landed_since(events: DataFrame, mark: dt.datetime | None) -> DataFrame:
        """Events landed at or after ``mark``; a log laid out by landing day is read from that day on."""
        since = cdc.since(events, mark)
        return since if mark is None else since.where(filters.in_range("process_date", mark.date()))

    def newest_of(self, spec: bronze.BronzeSpec, events: DataFrame, changed: DataFrame) -> DataFrame:
        """The newest version of each changed source row."""
        known = cdc.history_of(self.versions(spec, events), changed, bronze.EVENT_KEY)
        return self.store.stage(cdc.latest(known, bronze.EVENT_KEY), f"{spec.table}-newest")

    @staticmethod
    def on_landing_days(events: DataFrame, newest: DataFrame) -> DataFrame:
        """Events of the days on which the newest versions landed: payloads of other days aren't read."""
        # One row per day: bounded by the calendar.
        days = [r.day for r in newest.select(F.to_date("process_date").alias("day")).distinct().collect()]
        return events.where(filters.on_days("process_date", days))

    # ---------------------------------------------------------------- bronze
    def _write_bronze(self, spec: bronze.BronzeSpec, planned: W.Planned, op: str, advance: bool, **kwargs) -> None:
        self.write(spec.table, planned, op, watermark_col="load_date" if advance else None, **kwargs)

    def first_load(self, spec: bronze.BronzeSpec, events: DataFrame) -> None:
        """Fill a table that does not exist yet."""
        planned = self.load_everything(spec, events)
        self._write_bronze(spec, planned, "first_load", advance=True, layout=_layout(spec.table, together=True))

    def apply_keys(self, spec: bronze.BronzeSpec, events: DataFrame, changed: DataFrame) -> W.Planned:
        """Remove the changed keys from the stored table, insert their survivors.

        ``events`` must hold the newest version of each changed key.  The keys
        are staged once, as they feed two joins.
        """
        changed = self.store.stage(changed, f"{spec.table}-keys")
        return self.replace_rows(spec, changed, bronze.rederive(events, changed, spec, self.strict))

    def replace_rows(self, spec: bronze.BronzeSpec, changed: DataFrame, fresh: DataFrame) -> W.Planned:
        """Remove the changed keys from the stored table and insert ``fresh``; only folders that hold them are rewritten."""
        keys = changed.select(F.col("store_id"), F.col("record_key").alias(spec.key))
        replaced = self.parts_holding(spec.table, keys, spec.keys)
        target = rows_to_replace(self.store, spec.table, replaced)
        tagged = target.join(keys.withColumn("__hit", F.lit(True)), spec.keys, "left")
        t_obs, s_obs = Observation(f"{spec.table}_removed"), Observation(f"{spec.table}_staged")
        tagged = tagged.observe(t_obs, F.count_if(F.col("__hit").isNotNull()).alias("removed"))
        fresh = fresh.observe(s_obs, F.count(F.lit(1)).alias("staged"))
        state = tagged.where(F.col("__hit").isNull()).drop("__hit").unionByName(fresh)
        return W.Planned(state, {"t": t_obs, "s": s_obs}, {"updated": 0}, replaced)

    def load_everything(self, spec: bronze.BronzeSpec, events: DataFrame) -> W.Planned:
        """First load of a table that does not exist yet: every key changed.

        No key set is built or joined; the plan is the latest-version window
        over all events, which are shuffled once, in the order of the folders.
        """
        obs = Observation(f"{spec.table}_loaded")
        newest = cdc.latest(by_store_bucket(events), [*SLICE_COLUMNS, *bronze.EVENT_KEY])
        fresh = bronze.typed_rows(cdc.drop_deleted(newest), spec, self.strict)
        return W.Planned(fresh.observe(obs, F.count(F.lit(1)).alias("staged")), {"s": obs}, {"updated": 0, "removed": 0})

    def bronze_since_watermark(self) -> None:
        """Apply every event landed at or after each table's stored watermark."""
        for spec in bronze.POS_SPECS:
            events = cdc.route(self.raw.staging, spec.source)
            if not self.store.exists(spec.table):
                self.first_load(spec, events)
                continue
            self.apply_landed(spec, events)

    def apply_landed(self, spec: bronze.BronzeSpec, events: DataFrame) -> None:
        """Bring a bronze table up to date with the events landed at or after its watermark.

        A source row changes only if its newest version is among them.  A late
        event that an older landing has overtaken leaves the stored row as it is,
        so no payload landed before the watermark is read.
        """
        mark = self.store.watermark(spec.table)
        landed = self.landed_since(events, mark)
        newest = self.newest_of(spec, events, cdc.changed_keys(landed, bronze.EVENT_KEY))
        newest = newest if mark is None else newest.where(F.col("load_date") >= ntz_literal(mark))
        planned = self.apply_keys(spec, landed, newest.select(*bronze.EVENT_KEY))
        self._write_bronze(spec, planned, "apply_changes", advance=True)
        name = f"{spec.table}_versions"
        crowded = len(self.store.parts(name)) > MAX_VERSION_PARTS
        noted = self.store.read(name, VERSION_SCHEMA).unionByName(newest) if crowded else newest
        self._note_versions(name, cdc.latest(noted, bronze.EVENT_KEY), everything=crowded)

    def bronze_window(self, window: DateWindow) -> None:
        """Re-derive every key with an event processed in the window; the watermark stays."""
        for spec in bronze.POS_SPECS:
            events = cdc.route(self.raw.staging, spec.source)
            changed = cdc.changed_keys(events.where(window.contains("process_date")), bronze.EVENT_KEY)
            newest = self.newest_of(spec, events, changed)
            planned = self.apply_keys(spec, self.on_landing_days(events, newest), newest.select(*bronze.EVENT_KEY))
            self._write_bronze(spec, planned, "backfill", advance=False)

    def tenant_stores_overwrite(self) -> None:
        fresh = bronze.tenant_stores(self.raw.stores, self.raw.orgs)
        planned = W.overwrite(fresh)
        self.store.write("tenant_stores", planned.state, "overwrite",
                         counts=lambda: W.finish_replace_counts(planned.counts()))

    # ---------------------------------------------------------------- silver / gold
    def overwrite_derived(self) -> None:
        for name in DERIVED_TABLES:
            planned = W.overwrite(compute(name, self.up))
            self.write(name, planned, "overwrite", counts=lambda p=planned: W.finish_replace_counts(p.counts()))

    def refresh_window(self, window: DateWindow) -> None:
        """Upsert silver rows whose scope date lies in the window; replace the
        window in the daily customer table and the report."""
        for name in DERIVED_TABLES:
            # Staged once: the fresh rows feed both the key probe and the insert.
            fresh = self.store.stage(fresh_rows(name, self.up, window), f"{name}-fresh")
            if name in WINDOW_REPLACED:
                replaced = self.parts_in_window(name, window)
                target = rows_to_replace(self.store, name, replaced)
                planned = W.replace_where(target, fresh, window.scope(WINDOW_REPLACED[name]))
                op = "replace_window"
            else:
                replaced = self.parts_holding(name, fresh, MERGE_KEYS[name])
                target = rows_to_replace(self.store, name, replaced)
                planned = W.replace_keys(target, fresh, MERGE_KEYS[name])
                op = "upsert"
            planned.replaced = replaced
            self.write(name, planned, op, counts=lambda p=planned: W.finish_replace_counts(p.counts()))

    # ---------------------------------------------------------------- tenants
    def reprocess_stores(self, stores: DataFrame) -> None:
        """Rebuild the listed stores in every table from their full history.

        Only folders of the stores' buckets are read and rewritten."""
        stores = self.store.stage(stores.select("store_id").distinct(), "scope-stores")
        staging = self.raw.staging.join(stores, "store_id", "left_semi")
        for spec in bronze.POS_SPECS:
            replace_stores(self.store, spec.table, bronze.bronze_table(staging, spec, self.strict), stores)
        log = self.raw.stores.join(stores, F.col("id").cast("string") == stores["store_id"], "left_semi")
        planned = W.replace_stores(self.up("tenant_stores"), bronze.tenant_stores(log, self.raw.orgs), stores)
        self.store.write("tenant_stores", planned.state, "replace_stores",
                         counts=lambda p=planned: W.finish_replace_counts(p.counts()))

        def scoped(name: str) -> DataFrame:
            return rows_to_replace(self.store, name, parts_of_stores(self.store, name, stores)).join(stores, "store_id", "left_semi")

        for name in DERIVED_TABLES:
            replace_stores(self.store, name, compute(name, scoped), stores)


def _touched_groups(rows: DataFrame, keys: list[str], window: DateWindow) -> DataFrame:
    """All rows of the groups that have at least one row processed in the window."""
    hit = rows.where(window.contains("process_date")).select(*keys).distinct()
    cond = null_safe_keys(rows, hit, keys)
    return rows.join(hit, cond, "left_semi")


def fresh_rows(name: str, up: Callable[[str], DataFrame], window: DateWindow) -> DataFrame:
    """Rows of ``name`` whose scope date lies in the window (all rows for first purchases).

    Equal to ``compute(name, up)`` filtered on the scope column, but the date
    filter is applied to the driving table before the joins, or, for
    aggregates, used to pick the groups to recompute.
    """
    inw = window.contains
    if name == "ticketline_sales":
        return silver.ticketline_sales(
            up("bronze_ticket_lines").where(inw("process_date")), up("bronze_tickets"), up("tenant_stores")
        )
    if name == "ticket_sales":
        lines = _touched_groups(up("ticketline_sales"), ["store_id", "ticket_id"], window)
        return silver.ticket_sales(lines).where(inw("process_date"))
    if name == "ticketline_taxes":
        return silver.ticketline_taxes(up("bronze_tax_log").where(inw("process_date")), up("ticketline_sales"))
    if name == "ticketline_tax_totals":
        taxes = _touched_groups(up("ticketline_taxes"), ["store_id", "ticket_id", "date_close"], window)
        return silver.ticketline_tax_totals(taxes).where(inw("process_date"))
    if name == "customer_first_tx_timestamp":
        return compute(name, up)
    if name == "customer_first_tx":
        return silver.customer_first_tx(
            up("bronze_tickets").where(inw("process_date")), up("customer_first_tx_timestamp")
        )
    if name == "daily_customer_cnt":
        return silver.daily_customer_cnt(up("bronze_tickets").where(inw("date_close")))
    if name == "invoice_line":
        return silver.invoice_line(
            up("bronze_invoice_line_cost").where(inw("process_date")),
            up("bronze_inventory"),
            up("ticketline_sales"),
        )
    if name == "invoice_fact":
        lines = _touched_groups(up("invoice_line"), ["store_id", "ticket_id", "date_close"], window)
        return silver.invoice_fact(lines).where(inw("process_date"))
    if name == GOLD_TABLE:
        return gold.ra_hourly_sales(
            up("ticket_sales").where(inw("date_close")),
            up("tenant_stores"),
            up("customer_first_tx"),
            up("ticketline_tax_totals"),
            up("invoice_fact"),
        )
    raise KeyError(name)


# -------------------------------------------------------------------- runs


def _check_report(store: TableStore) -> None:
    """Stop the run (before its commit) when report rows break the row contract."""
    quality.enforce_report_contract(store.read(GOLD_TABLE))


def full_rebuild(store: TableStore, raw: RawInputs, strict: bool = True, check_contract: bool = False) -> DataFrame:
    """Apply pending changes to bronze, overwrite the store dimension, every
    silver table and the report.  Returns the stored report.

    With ``check_contract`` the new report is checked before the run commits;
    a violation stops the run and every table keeps its previous snapshot.
    """
    p = Pipeline(store, raw, strict)
    with store.transaction():
        p.bronze_since_watermark()
        p.tenant_stores_overwrite()
        p.overwrite_derived()
        if check_contract:
            _check_report(store)
    return store.read(GOLD_TABLE)


def incremental_run(
    store: TableStore, raw: RawInputs, anchor: dt.date, days_before: int = 2, check_contract: bool = False
) -> DataFrame:
    """Scheduled run: apply new events to bronze, refresh silver and gold for
    the anchor date and ``days_before`` days before it.  Against an empty store
    this is the first-run load: every target reads as empty and is created.
    ``check_contract`` works as in :func:`full_rebuild`."""
    p = Pipeline(store, raw)
    with store.transaction():
        p.bronze_since_watermark()
        p.tenant_stores_overwrite()
        p.refresh_window(DateWindow.ending(anchor, days_before))
        if check_contract:
            _check_report(store)
    return store.read(GOLD_TABLE)


def weekly_rolling_refresh(
    store: TableStore, raw: RawInputs, anchor: dt.date, days_before: int = 30, check_contract: bool = False
) -> DataFrame:
    """The incremental run over a thirty-day window, absorbing late corrections."""
    return incremental_run(store, raw, anchor, days_before, check_contract)


def range_backfill(store: TableStore, raw: RawInputs, anchor: dt.date, days_before: int) -> DataFrame:
    """Repair a past window: keys with events processed in it are re-derived
    from their whole history (so old versions never win); the watermark is
    neither used nor moved; silver and gold follow the window rules."""
    window = DateWindow.ending(anchor, days_before)
    p = Pipeline(store, raw)
    with store.transaction():
        p.bronze_window(window)
        p.tenant_stores_overwrite()
        p.refresh_window(window)
    return store.read(GOLD_TABLE)


def reprocess_store_list(store: TableStore, raw: RawInputs, store_ids: Iterable[str]) -> DataFrame:
    """Rebuild the listed stores everywhere from their full history; other stores untouched.

    A store without live rows ends with none; an unknown id changes nothing.
    """
    spark = raw.staging.sparkSession
    stores = spark.createDataFrame([(i,) for i in sorted(set(store_ids))], "store_id string")
    with store.transaction():
        Pipeline(store, raw).reprocess_stores(stores)
    return store.read(GOLD_TABLE)


def reprocess_store(store: TableStore, raw: RawInputs, store_id: str) -> DataFrame:
    """Rebuild one store everywhere from its full history; other stores untouched."""
    return reprocess_store_list(store, raw, [store_id])


def org_scope(store: TableStore, raw: RawInputs, org_id: str) -> DataFrame:
    """Stores of an organisation in the stored or the freshly built store
    dimension, so new stores and stores that changed organisation are both in."""
    fresh = bronze.tenant_stores(raw.stores, raw.orgs)
    return reports.stores_of_org(store.read("tenant_stores"), fresh, org_id=org_id)


def reprocess_org(store: TableStore, raw: RawInputs, org_id: str) -> DataFrame:
    """Rebuild every store of an organisation; the store list is resolved once
    (and staged) before any write."""
    scope = store.stage(org_scope(store, raw, org_id), "org-scope")
    with store.transaction():
        Pipeline(store, raw).reprocess_stores(scope)
    return store.read(GOLD_TABLE)


def apply_cdc_increment(
    store: TableStore, staging: DataFrame, spec: bronze.BronzeSpec = bronze.TICKETS, strict: bool = True
) -> DataFrame:
    """Apply events landed at or after the stored watermark to one bronze table,
    then advance the watermark (in the same commit as the new snapshot)."""
    p = Pipeline(store, RawInputs(staging, None, None), strict)
    events = cdc.route(staging, spec.source)
    with store.transaction():
        if store.exists(spec.table):
            p.apply_landed(spec, events)
        else:
            p.first_load(spec, events)
    return store.read(spec.table)


def daily_changes(events: DataFrame, known: Column) -> DataFrame:
    """Each landing day's newest event of every source row, unless an earlier landing has overtaken it.

    ``known`` marks the events that the stored table already reflects; they
    count as landed before.  The result has the landing day as ``landing_day``.
    """
    events = events.where(F.col("store_id").isNotNull() & F.col("record_key").isNotNull())
    events = events.withColumn("landing_day", F.to_date("process_date"))
    version = F.struct(*cdc.LATEST_ORDER)
    row = Window.partitionBy(*bronze.EVENT_KEY)
    landing = row.orderBy("landing_day", *[F.col(c).asc_nulls_first() for c in cdc.LATEST_ORDER])
    before = F.max(version).over(landing.rowsBetween(Window.unboundedPreceding, -1))
    dated = (
        events.where(F.col("landing_day").isNotNull() | known)
        .withColumn("__overtaken", F.coalesce(version < before, F.lit(False)))
        .withColumn("__known", F.max(F.when(known, version)).over(row))
        .withColumn("__next_day", F.lead("landing_day").over(landing))
    )
    last_of_day = F.col("__next_day").isNull() | (F.col("__next_day") != F.col("landing_day"))
    current = ~F.col("__overtaken") & F.coalesce(version >= F.col("__known"), F.lit(True))
    return dated.where(F.col("landing_day").isNotNull() & last_of_day & current).select(*events.columns)


def replay_daily(store: TableStore, staging: DataFrame, spec: bronze.BronzeSpec = bronze.TICKETS) -> DataFrame:
    """Catch up one landing day at a time, committing table and progress per day.

    The last committed day is kept in the control table with the snapshot, so
    a restarted replay resumes at the first uncommitted day; replaying a day
    again would change nothing.  The log is laid out by landing day once, with
    the events that change something on their day.  Each day then reads its own
    events and rewrites the folders that hold their rows.  Events that the table
    already reflects count as landed before, so a replay over a current table
    never brings an old version back.
    """
    events = cdc.route(staging, spec.source)
    # The distinct landing days: one row per day, bounded by the calendar.
    days = [
        r[0]
        for r in events.select(F.to_date("process_date").alias("d")).distinct().orderBy("d").collect()
        if r[0] is not None
    ]
    done = store.progress(spec.table)
    days = [day for day in days if done is None or day.isoformat() > done]
    mark = store.watermark(spec.table)
    known = F.lit(False) if mark is None else F.coalesce(F.col("load_date") <= ntz_literal(mark), F.lit(False))
    p = Pipeline(store, RawInputs(staging, None, None))
    if days:
        changes = daily_changes(events, known).where(F.col("landing_day") >= F.lit(days[0]))
        changes = store.stage(changes, f"{spec.table}-days", folder="landing_day")
    for day in days:
        today = changes.where(F.col("landing_day") == F.lit(day))
        fresh = bronze.typed_rows(cdc.drop_deleted(today), spec)
        planned = p.replace_rows(spec, today.select(*bronze.EVENT_KEY), fresh)
        p.write(spec.table, planned, "replay_day", layout=None, watermark_col="load_date", progress=day.isoformat())
    if not store.exists(spec.table):
        store.write(spec.table, events.sparkSession.createDataFrame([], store.read(spec.table).schema), "create")
    return store.read(spec.table)


def build_bronze(store: TableStore, raw: RawInputs) -> DataFrame:
    """Build the six bronze tables and report live rows and watermark per table and store."""
    p = Pipeline(store, raw)
    with store.transaction():
        p.bronze_since_watermark()
        p.tenant_stores_overwrite()
    parts = []
    for spec in bronze.POS_SPECS:
        parts.append(
            store.read(spec.table)
            .groupBy("store_id")
            .agg(F.count(F.lit(1)).alias("live_rows"), F.max("load_date").alias("watermark"))
            .select(F.lit(spec.source).alias("table_name"), "store_id", "live_rows", "watermark")
        )
    parts.append(
        store.read("tenant_stores")
        .groupBy("store_id")
        .agg(F.count(F.lit(1)).alias("live_rows"), F.max("sync_date").alias("watermark"))
        .select(F.lit("tenant_stores").alias("table_name"), "store_id", "live_rows", "watermark")
    )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
