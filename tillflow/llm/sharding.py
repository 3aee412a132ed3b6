"""Deal documents into shards of near-equal size through fixed virtual slots.

A document's id decides its slot, once and for all.  The bytes of each slot are
summed, and a small versioned table maps slots to shards.  Rebalancing edits
that map: a slot stays where it is unless its shard is over-full or gone, so
new data or another number of shards moves few documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillflow.llm.tables import bucket
from tillflow.session import shared_root

SLOTS = 8192
SHARDS = 40
# Bytes that a record takes besides its text.
RECORD_OVERHEAD = 16


def record_size(text: Column) -> Column:
    """Bytes of a record: its UTF-8 text (none for NULL) and the overhead."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + RECORD_OVERHEAD).cast("long")


def slot_totals(records: DataFrame, slots: int = SLOTS) -> DataFrame:
    """``virtual_slot, bytes, rows`` of records with ``doc_id`` and ``size``."""
    return records.groupBy(bucket("doc_id", slots).alias("virtual_slot")).agg(
        F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows")
    )


def plan_map(totals: DataFrame, shards: int, previous: DataFrame | None = None, slack: float = 0.02) -> DataFrame:
    """Map every slot to a shard: ``virtual_slot, shard, bytes, rows``.

    Slots are placed from the largest down.  A slot keeps its shard of the
    previous map while that shard stays within ``slack`` of the mean; every
    other slot goes to the shard with the fewest bytes.  The table has one row
    per slot, a fixed number, so one array holds it.
    """
    known = (
        totals.withColumn("before", F.lit(None).cast("int"))
        if previous is None
        else totals.join(previous.select("virtual_slot", F.col("shard").alias("before")), "virtual_slot", "left")
    )
    slots = known.agg(
        F.sort_array(F.collect_list(F.struct("bytes", "virtual_slot", "rows", "before")), asc=False).alias("slots"),
        (F.sum("bytes") / F.lit(float(shards)) * (1 + slack)).alias("most"),
    )

    def place(state, slot):
        load = F.get(state["loads"], slot["before"])
        stays = (slot["before"] < shards) & (load + slot["bytes"] <= F.col("most"))
        emptiest = (F.array_position(state["loads"], F.array_min(state["loads"])) - 1).cast("int")
        return F.struct(
            state["loads"].alias("loads"),
            F.concat(state["placed"], F.array(F.when(stays, slot["before"]).otherwise(emptiest))).alias("placed"),
            slot["bytes"].alias("bytes"),
        )

    def add(state):
        last = F.try_element_at(state["placed"], F.lit(-1))
        return F.transform(state["loads"], lambda v, i: v + F.when(i == last, state["bytes"]).otherwise(F.lit(0)))

    def step(state, slot):
        # The load of the slot placed before is added first, so each choice is made once.
        return place(F.struct(add(state).alias("loads"), state["placed"].alias("placed")), slot)

    start = F.struct(
        F.array_repeat(F.lit(0).cast("long"), shards).alias("loads"),
        F.array().cast("array<int>").alias("placed"),
        F.lit(0).cast("long").alias("bytes"),
    )
    placed = slots.select("slots", F.aggregate("slots", start, step, lambda s: s["placed"]).alias("placed"))
    return placed.select(F.inline(F.arrays_zip("slots", "placed"))).select(
        "slots.virtual_slot", F.col("placed").alias("shard"), "slots.bytes", "slots.rows"
    )


def save_map(slot_map: DataFrame, path: str, version: int) -> None:
    """Store one version of the map beside the earlier ones."""
    slot_map.coalesce(1).write.parquet(f"{path}/version={version}")


def load_map(spark: SparkSession, path: str, version: int) -> DataFrame:
    return spark.read.parquet(f"{path}/version={version}")


def assign(records: DataFrame, slot_map: DataFrame, slots: int = SLOTS) -> DataFrame:
    """Add ``shard`` and ``slot``, the record's place in its shard, without gaps from 0.

    Places are counted within each virtual slot and start after the slots that
    come before it in the shard, so no task sees a whole shard.
    """
    earlier = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    offsets = slot_map.select(
        "virtual_slot", "shard", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("offset")
    )
    order = Window.partitionBy("virtual_slot").orderBy("doc_id", *[c for c in records.columns if c != "doc_id"])
    return (
        records.withColumn("virtual_slot", bucket("doc_id", slots))
        .withColumn("place", F.row_number().over(order) - 1)
        .join(offsets, "virtual_slot")
        .withColumn("slot", (F.col("offset") + F.col("place")).cast("long"))
        .drop("offset", "place")
    )


def shard_plan(docs: DataFrame, shards: int = SHARDS, map_path: str | None = None) -> DataFrame:
    """Shard and place of every document, by bytes.

    The slot map is stored as version 1 under ``map_path`` (a fresh shared
    folder by default).  Rows with a NULL id share one slot.  The checksum of a
    NULL text is that of no bytes.
    """
    spark = docs.sparkSession
    records = docs.select(
        "doc_id",
        record_size(F.col("text")).alias("size"),
        F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32"),
    )
    path = map_path or shared_root(spark, "slot-map")
    save_map(plan_map(slot_totals(records), shards), path, 1)
    return assign(records, load_map(spark, path, 1)).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )
