"""Write operators: upsert, scoped replace, counts, schema sync and look-back."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tillflow.operators import writes as W
from tillflow.plans import maintenance

SCHEMA = "store_id string, ticket_id string, v bigint"


def _frame(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_upsert_overwrites_matches_inserts_new_and_keeps_the_rest(spark, store):
    store.write("t", _frame(spark, [("1", "a", 1), ("1", "b", 2), ("1", None, 3)]), "seed", schema=None)
    source = _frame(spark, [("1", "b", 20), ("1", None, 30), ("2", "c", 40)])
    commit = maintenance.keyed_upsert(store, "t", source, ["store_id", "ticket_id"])
    got = sorted(map(tuple, store.spark.read.parquet(commit.path).collect()), key=str)
    assert got == sorted([("1", "a", 1), ("1", "b", 20), ("1", None, 30), ("2", "c", 40)], key=str)
    assert (commit.staged, commit.updated, commit.inserted, commit.removed) == (3, 2, 1, 0)


def test_upsert_refuses_missing_or_repeated_keys_before_writing(spark, store):
    store.write("t", _frame(spark, [("1", "a", 1)]), "seed", schema=None)
    with pytest.raises(W.WriteError):
        maintenance.keyed_upsert(store, "t", _frame(spark, [("1", "a", 2)]), [])
    with pytest.raises(W.WriteError):
        maintenance.keyed_upsert(store, "t", _frame(spark, [("1", "a", 2), ("1", "a", 3)]), ["store_id", "ticket_id"])
    assert store.last_commit("t").operation == "seed"


def test_empty_upsert_source_skips_the_write(spark, store):
    store.write("t", _frame(spark, [("1", "a", 1)]), "seed", schema=None)
    commit = maintenance.keyed_upsert(store, "t", _frame(spark, []), ["store_id"])
    assert commit.operation == "upsert_skipped_empty" and commit.path == store.last_commit("t").path


def test_scoped_replace_deletes_even_when_the_source_is_empty(spark, store):
    store.write("t", _frame(spark, [("1", "a", 1), ("2", "b", 2), (None, "c", 3)]), "seed", schema=None)
    commit = maintenance.scoped_replace(store, "t", _frame(spark, [("2", "z", 9)]), "store_id", "1")
    got = sorted(map(tuple, spark.read.parquet(commit.path).collect()), key=str)
    assert got == sorted([("2", "b", 2), (None, "c", 3)], key=str)
    assert (commit.staged, commit.removed, commit.inserted, commit.updated) == (0, 1, 0, 0)


def test_replace_stores_uses_the_listed_stores(spark):
    target = _frame(spark, [("1", "a", 1), ("2", "b", 2), ("3", "c", 3)])
    source = _frame(spark, [("1", "x", 10), ("3", "y", 30), ("4", "z", 40)])
    stores = spark.createDataFrame([("1",), ("3",)], "store_id string")
    planned = W.replace_stores(target, source, stores)
    rows = sorted(map(tuple, planned.state.collect()))
    assert rows == [("1", "x", 10), ("2", "b", 2), ("3", "y", 30)]
    assert planned.counts()["removed"] == 2 and planned.counts()["staged"] == 2


def test_sync_columns_adds_drops_and_casts(spark):
    from pyspark.sql import types as T

    old = spark.createDataFrame([("1", 1.23456, "POS")], "store_id string, units double, legacy string")
    model = T.StructType([
        T.StructField("store_id", T.StringType()),
        T.StructField("flag", T.BooleanType()),
        T.StructField("units", T.DecimalType(28, 4)),
    ])
    row = W.sync_columns(old, model).first()
    assert row.asDict() == {"store_id": "1", "flag": None, "units": __import__("decimal").Decimal("1.2346")}


def test_lookback_against_empty_and_filled_targets(spark):
    src = spark.createDataFrame(
        [(1, dt.datetime(2026, 5, 1)), (2, dt.datetime(2026, 5, 9)), (3, None)], "id int, process_date timestamp_ntz"
    )
    empty = spark.createDataFrame([], "process_date timestamp_ntz")
    assert W.lookback(src, empty).count() == 3
    target = spark.createDataFrame([(dt.datetime(2026, 5, 10),)], "process_date timestamp_ntz")
    assert [r.id for r in W.lookback(src, target).collect()] == [2]


def test_replay_resumes_after_the_last_committed_day(spark, store, sample_dir):
    from tillflow.plans import bronze, runs
    from tillflow.sources.raw import load_raw
    from tillflow.sources.store import TableStore

    staging = load_raw(spark, sample_dir).staging
    first_days = staging.where(F.col("process_date") < F.lit(dt.datetime(2026, 3, 20)))
    runs.replay_daily(store, first_days)
    resumed = TableStore(spark, store.root)
    done = resumed.progress("bronze_tickets")
    assert done is not None and done < "2026-03-20"
    out = runs.replay_daily(resumed, staging)
    assert out.exceptAll(bronze.bronze_table(staging, bronze.TICKETS)).isEmpty()
    assert bronze.bronze_table(staging, bronze.TICKETS).exceptAll(out).isEmpty()


def test_replace_keys_matches_the_window_upsert(spark):
    target = _frame(spark, [("1", "a", 1), ("1", "b", 2), ("1", None, 3), ("2", "b", 4)])
    source = _frame(spark, [("1", "b", 20), ("1", "b", 21), ("1", None, 30), ("3", "c", 40)])
    a = W.replace_keys(target, source, ["store_id", "ticket_id"])
    b = W.upsert(target, source, ["store_id", "ticket_id"], allow_duplicates=True)
    assert sorted(map(tuple, a.state.collect()), key=str) == sorted(map(tuple, b.state.collect()), key=str)
    assert a.counts()["removed"] == 2 and a.counts()["staged"] == 4


def test_partitioned_write_keeps_untouched_months(spark, store):
    from tillflow.sources.store import TableStore

    schema = "k string, month string, v bigint"
    first = spark.createDataFrame([("a", "2026-01", 1), ("b", "2026-02", 2), ("c", None, 3)], schema)
    store.write("m", first, "seed", schema=None, partition_by=F.col("month"))
    assert sorted(TableStore.part_key(p) for p in store.parts("m")) == sorted(
        ["2026-01", "2026-02", "__HIVE_DEFAULT_PARTITION__"]
    )
    # Rewrite January only; February and the NULL month keep their folders.
    before = {p for p in store.parts("m") if TableStore.part_key(p) != "2026-01"}
    new_jan = spark.createDataFrame([("a", "2026-01", 10), ("d", "2026-03", 4)], schema)
    store.write("m", new_jan, "upsert", schema=None, partition_by=F.col("month"), replaced={"2026-01"})
    assert before <= set(store.parts("m"))
    rows = sorted(map(tuple, store.read("m", spark.createDataFrame([], schema).schema).collect()), key=str)
    assert rows == sorted([("a", "2026-01", 10), ("b", "2026-02", 2), ("c", None, 3), ("d", "2026-03", 4)], key=str)
