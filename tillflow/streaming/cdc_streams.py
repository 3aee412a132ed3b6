"""Structured Streaming jobs that keep the tables current from the change logs.

The change logs are read as file streams with declared schemas.  Each
micro-batch goes through ``foreachBatch``:

1. the batch's raw rows are landed under the store root in a new folder named
   by the batch id and the run (a replayed batch lands again next to the first
   copy; copies of an event count once everywhere downstream, so a replay is
   harmless and nothing is ever overwritten);
2. the affected bronze keys are re-derived from every landed event, which is
   the same rule as a scheduled incremental run, so the result does not depend
   on how the input was split into batches or in which order it arrived;
3. for the report stream, silver and gold are recomputed for the stores the
   batch touched (all rows of those stores, so rows that must disappear do).

Progress lives in the stream's checkpoint folder: a restarted stream resumes
after the last committed batch.  Stream-stream joins, watermarks and exact
distinct counts are not used: the state lives in the stored tables, so late
corrections are always applied.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.operators import cdc
from tillflow.operators import writes as W
from tillflow.plans import bronze
from tillflow.plans.models import DERIVED_TABLES, compute
from tillflow.plans.runs import Pipeline
from tillflow.sources import schemas
from tillflow.sources.raw import ORG_LOG, POS_STAGING, STORE_LOG, RawInputs
from tillflow.sources.store import TableStore

LANDED = {POS_STAGING: schemas.POS_STAGING, STORE_LOG: schemas.STORE_LOG, ORG_LOG: schemas.ORG_LOG}


def read_log_stream(spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """A change log under ``folder`` read as a stream.

    The log is every ``<name>*.parquet``, each a file or a folder of part files.
    """
    reader = spark.readStream.schema(LANDED[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{folder.rstrip('/')}/{name}*.parquet")


class StreamState:
    """Landed raw logs plus the stored tables of one streaming pipeline."""

    def __init__(self, store: TableStore):
        self.store = store
        for name, schema in LANDED.items():
            # An empty first batch gives every landed log its schema on disk.
            path = f"{self.landed_path(name)}/batch-start-{uuid.uuid4().hex[:12]}"
            store.spark.createDataFrame([], schema).write.mode("errorifexists").parquet(path)

    def landed_path(self, name: str) -> str:
        return f"{self.store.root}/_landed/{name}"

    def land(self, name: str, batch: DataFrame, batch_id: int) -> str:
        """Write a batch's rows to a new landed folder and return its path."""
        path = f"{self.landed_path(name)}/batch-{batch_id:010d}-{uuid.uuid4().hex[:12]}"
        batch.write.mode("errorifexists").parquet(path)
        return path

    def landed(self, name: str) -> DataFrame:
        return self.store.spark.read.schema(LANDED[name]).parquet(f"{self.landed_path(name)}/batch-*")

    def raw(self) -> RawInputs:
        return RawInputs(self.landed(POS_STAGING), self.landed(STORE_LOG), self.landed(ORG_LOG))

    # ------------------------------------------------------------ bronze
    def apply_pos_batch(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Land a change-log batch and re-derive its keys in the five POS tables.

        Returns the staged distinct stores the batch touched.
        """
        path = self.land(POS_STAGING, batch, batch_id)
        history = self.landed(POS_STAGING)
        batch_events = self.store.spark.read.schema(LANDED[POS_STAGING]).parquet(path)
        pipeline = Pipeline(self.store, RawInputs(history, None, None))
        for spec in bronze.POS_SPECS:
            events = cdc.route(history, spec.source)
            changed = cdc.changed_keys(cdc.route(batch_events, spec.source), bronze.EVENT_KEY)
            planned = pipeline.apply_keys(spec, events, changed)
            pipeline.write(spec.table, planned, "stream_batch", watermark_col="load_date", progress=str(batch_id))
        return self.store.stage(batch_events.select("store_id").distinct(), "batch-stores")

    def refresh_store_dimension(self) -> None:
        """Rebuild the store dimension from everything landed so far (it is small:
        one row per store), so an organisation rename reaches all its stores."""
        raw = self.raw()
        fresh = bronze.tenant_stores(raw.stores, raw.orgs)
        self.store.write("tenant_stores", fresh, "stream_dimension")

    # ------------------------------------------------------------ silver / gold
    def refresh_stores(self, stores: DataFrame) -> None:
        """Recompute every silver table and the report for the listed stores."""
        scope = self.store.stage(stores.select("store_id").where(F.col("store_id").isNotNull()).distinct(), "scope")
        if scope.isEmpty():
            return

        def scoped(name: str) -> DataFrame:
            return self.store.read(name).join(scope, "store_id", "left_semi")

        pipeline = Pipeline(self.store, RawInputs(None, None, None))
        for name in DERIVED_TABLES:
            planned = W.replace_stores(self.store.read(name), compute(name, scoped), scope)
            pipeline.write(name, planned, "stream_refresh")


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def run_pos_bronze_stream(spark: SparkSession, folder: str, store: TableStore, refresh_derived: bool = False) -> None:
    """Consume the POS change log until caught up (available-now trigger)."""
    state = StreamState(store)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        with store.transaction():
            stores = state.apply_pos_batch(batch, batch_id)
            if refresh_derived:
                state.refresh_stores(stores)

    query = (
        read_log_stream(spark, folder, POS_STAGING)
        .writeStream.foreachBatch(on_batch)
        .option("checkpointLocation", f"{store.root}/_streams/{POS_STAGING}")
        .trigger(availableNow=True)
        .start()
    )
    _run(query)


def run_store_log_streams(spark: SparkSession, folder: str, store: TableStore, refresh_derived: bool = False) -> None:
    """Consume the store and organisation logs until caught up."""
    state = StreamState(store)

    def apply(name: str, batch: DataFrame, batch_id: int) -> None:
        before = store.read("tenant_stores")
        state.land(name, batch, batch_id)
        state.refresh_store_dimension()
        if refresh_derived:
            # Stores whose dimension row changed, appeared or disappeared.
            after = store.read("tenant_stores")
            changed = before.exceptAll(after).select("store_id").unionByName(
                after.exceptAll(before).select("store_id")
            )
            state.refresh_stores(changed)

    def handler(name: str):
        def on_batch(batch: DataFrame, batch_id: int) -> None:
            with store.transaction():
                apply(name, batch, batch_id)

        return on_batch

    for name in (STORE_LOG, ORG_LOG):
        query = (
            read_log_stream(spark, folder, name)
            .writeStream.foreachBatch(handler(name))
            .option("checkpointLocation", f"{store.root}/_streams/{name}")
            .trigger(availableNow=True)
            .start()
        )
        _run(query)


def live_keys(store: TableStore) -> DataFrame:
    """Keys and clocks of every live row of the five POS bronze tables."""
    out = None
    for spec in bronze.POS_SPECS:
        part = store.read(spec.table).select(
            F.lit(spec.source).alias("table_name"),
            "store_id",
            F.col(spec.key).alias("record_key"),
            "sync_date",
            "load_date",
        )
        out = part if out is None else out.unionByName(part)
    return out

