"""Table maintenance jobs on a :class:`TableStore`: merges, scoped replaces,
layout and schema rewrites, watermark reports and drift checks."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillflow.functions.payload import ntz_literal
from tillflow.operators import cdc
from tillflow.operators import writes as W
from tillflow.plans import bronze, reports, runs
from tillflow.plans.runs import clustered
from tillflow.sources import schemas
from tillflow.sources.store import Commit, TableStore

COUNT_COLUMNS = ["staged", "updated", "inserted", "removed"]


def keyed_upsert(store: TableStore, name: str, source: DataFrame, keys: list[str]) -> Commit:
    """Upsert ``source`` into stored table ``name`` by ``keys`` (null-safe).

    The source is staged once; an empty source writes nothing.  A missing key
    list or a key repeated in the source fails before anything is written.
    """
    W.check_keys(source, keys, allow_duplicates=True)
    staged = store.stage(source, f"{name}-source")
    W.check_keys(staged, keys, allow_duplicates=False)
    if staged.isEmpty():
        return store.record(name, "upsert_skipped_empty", staged=0, updated=0, inserted=0, removed=0)
    planned = W.upsert(store.read(name), staged, keys)
    return store.write(name, planned.state, "upsert", counts=planned.counts)


def scoped_replace(store: TableStore, name: str, source: DataFrame, column: str, value: str) -> Commit:
    """Replace the rows of ``name`` where ``column`` equals ``value`` (a literal,
    never pasted into SQL text) with the source rows in that scope.

    A scope of one store rewrites only the folders of its bucket.
    """
    replaced = None
    if column == "store_id":
        replaced = runs.parts_of_stores(store, name, store.spark.createDataFrame([(value,)], "store_id string"))
    planned = W.replace_where(runs.rows_to_replace(store, name, replaced), source, F.col(column) == F.lit(value))
    planned.replaced = replaced
    return runs.write_planned(store, name, planned, "replace_where")


def org_replace(store: TableStore, name: str, source: DataFrame, stores_in_scope: DataFrame) -> Commit:
    """Replace the rows of all listed stores; the list is staged before writing."""
    return runs.replace_stores(store, name, source, store.stage(stores_in_scope.select("store_id").distinct(), "org-scope"))


def commit_counts(store: TableStore, commits: list[tuple[str, Commit]]) -> DataFrame:
    """Row counts of a list of (operation label, commit) as a small DataFrame."""
    rows = [(label, *[getattr(c, k) or 0 for k in COUNT_COLUMNS]) for label, c in commits]
    schema = "operation string, " + ", ".join(f"{k} bigint" for k in COUNT_COLUMNS)
    return store.spark.createDataFrame(rows, schema)


# Month key of the clustered line table's folders.
MONTH_COLUMN = "process_month"


def write_clustered(store: TableStore, name: str, df: DataFrame, date_col: str, sort_by: list[str]) -> DataFrame:
    """Store ``df`` in folders per calendar month of ``date_col``, sorted by
    ``sort_by`` within each file, and read it back with the declared schema.

    The month is written as ``yyyy-MM`` text and read back as declared text,
    so partition values are never type-inferred (``007`` stays ``007``).
    """
    schema = schemas.TABLE_SCHEMAS[name]
    month = F.date_format(F.col(date_col), "yyyy-MM")
    out = df.withColumn(MONTH_COLUMN, month)
    layout_schema = T.StructType(schema.fields + [T.StructField(MONTH_COLUMN, T.StringType())])

    def layout(frame: DataFrame):
        return clustered(frame, MONTH_COLUMN, sort_by).partitionBy(MONTH_COLUMN)

    commit = store.write(name, out, "clustered_write", layout=layout, schema=layout_schema)
    return store.spark.read.schema(layout_schema).parquet(commit.path).select(*schema.fieldNames())


def sync_schema(store: TableStore, name: str, stored_schema: T.StructType) -> DataFrame:
    """Rewrite stored table ``name`` (currently shaped ``stored_schema``) with
    its model schema: added columns NULL, removed ones dropped, retyped cast."""
    current = store.read(name, stored_schema)
    store.write(name, W.sync_columns(current, schemas.TABLE_SCHEMAS[name]), "schema_sync")
    return store.read(name)


def clean_up(store: TableStore) -> DataFrame:
    """Merge scattered files, then remove staged data and table versions that nothing uses.

    Call it at the end of a run, on the store object that the run wrote
    through: it removes only what that object wrote.  Rows, column types,
    watermarks and the record of past writes stay.  A merge is committed before
    anything is removed, so every table can be read if the job stops midway.

    Returns ``table_name, rows, removed_files`` for every table of the
    pipeline, with the rows counted afresh.
    """
    for name in schemas.TABLE_SCHEMAS:
        scattered = store.scattered_parts(name)
        if scattered:
            planned = W.overwrite(store.read_parts(name, scattered))
            planned.replaced = scattered
            runs.write_planned(store, name, planned, "merge_files")
    removed = store.remove_superseded()
    after = TableStore(store.spark, store.root)
    counts = [
        after.read(name).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), "rows", F.lit(removed.get(name, 0)).cast("bigint").alias("removed_files")
        )
        for name in schemas.TABLE_SCHEMAS
    ]
    return reduce(DataFrame.unionByName, counts)


# ------------------------------------------------------------------ watermarks


def _watermark_case(store: TableStore) -> tuple[Column, list[tuple[str, dt.datetime]]]:
    """Per source table, the bronze table's stored watermark (or the floor)."""
    marks = [(s.source, store.watermark(s.table) or cdc.WATERMARK_FLOOR) for s in bronze.POS_SPECS]
    case = None
    for source, mark in marks:
        lit = ntz_literal(mark)
        case = F.when(F.col("table_name") == source, lit) if case is None else case.when(
            F.col("table_name") == source, lit
        )
    return case, marks


def pending_events(staging: DataFrame, store: TableStore) -> DataFrame:
    """Events landed at or after their bronze table's watermark."""
    case, _ = _watermark_case(store)
    return staging.where(F.col("table_name").isin(reports.POS_SOURCES)).where(F.col("load_date") >= case)


def changed_keys_since_watermark(staging: DataFrame, store: TableStore) -> DataFrame:
    """Distinct source keys with events at or after each table's watermark."""
    return pending_events(staging, store).select("table_name", "store_id", "record_key").distinct()


def watermark_status(staging: DataFrame, store: TableStore) -> DataFrame:
    """Per source table: watermark, pending events and pending keys."""
    _, marks = _watermark_case(store)
    backlog = pending_events(staging, store).groupBy("table_name").agg(
        F.count(F.lit(1)).alias("pending_events"),
        F.count_distinct("store_id", "record_key").alias("pending_keys"),
    )
    spark = staging.sparkSession
    tables = spark.createDataFrame(marks, "table_name string, watermark timestamp_ntz")
    out = tables.join(backlog, "table_name", "left")
    return out.select(
        "table_name",
        "watermark",
        F.coalesce("pending_events", F.lit(0)).cast("bigint").alias("pending_events"),
        F.coalesce("pending_keys", F.lit(0)).cast("bigint").alias("pending_keys"),
    )


# ------------------------------------------------------------------ drift


def drift_report(incremental: DataFrame, rebuild: DataFrame) -> DataFrame:
    """Store-hours where two versions of the report disagree on tickets or gross."""
    keys = ["store_id", "hour_close"]

    def side(df: DataFrame, label: str) -> DataFrame:
        return df.groupBy(*keys).agg(
            F.sum("ticket_count").cast("bigint").alias(f"{label}_tickets"),
            F.sum("gross_sales").cast("decimal(38,8)").alias(f"{label}_gross"),
        )

    both = reports.full_outer_null_safe(side(incremental, "incremental"), side(rebuild, "rebuild"), keys)
    differs = ~F.col("incremental_tickets").eqNullSafe(F.col("rebuild_tickets")) | ~F.col(
        "incremental_gross"
    ).eqNullSafe(F.col("rebuild_gross"))
    return both.where(differs).select(
        "store_id", "hour_close", "incremental_tickets", "rebuild_tickets", "incremental_gross", "rebuild_gross"
    )
