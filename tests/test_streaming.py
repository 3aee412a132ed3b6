"""Streams end equal to the batch build, whatever the batch boundaries."""

from __future__ import annotations

import os
import shutil

from pyspark.sql import functions as F

from tests.conftest import same_rows
from tillflow.plans import bronze
from tillflow.plans.models import build_all
from tillflow.sources.raw import load_raw
from tillflow.streaming import cdc_streams


def _split_copy(spark, sample_dir, dest):
    """The sample's change log split into several files so the stream sees several batches."""
    staging = load_raw(spark, sample_dir).staging
    staging.repartition(3, "record_key").write.parquet(os.path.join(dest, "parts"))
    parts = sorted(p for p in os.listdir(os.path.join(dest, "parts")) if p.endswith(".parquet"))
    for i, name in enumerate(parts):
        shutil.copy(os.path.join(dest, "parts", name), os.path.join(dest, f"pos_staging-{i}.parquet"))
    for name in ("platform_organization_entity", "platform_organization_organization"):
        shutil.copy(os.path.join(sample_dir, f"{name}.parquet"), os.path.join(dest, f"{name}.parquet"))


def test_bronze_stream_in_several_batches_equals_batch_build(spark, sample_dir, store, tmp_path):
    _split_copy(spark, sample_dir, str(tmp_path))
    query_folder = str(tmp_path)
    original = cdc_streams.read_log_stream

    def one_file_per_batch(spark_, folder, name, files_per_batch=None):
        return original(spark_, folder, name, files_per_batch=1)

    cdc_streams.read_log_stream = one_file_per_batch
    try:
        cdc_streams.run_pos_bronze_stream(spark, query_folder, store)
    finally:
        cdc_streams.read_log_stream = original
    expected = build_all(load_raw(spark, sample_dir))
    for spec in bronze.POS_SPECS:
        assert same_rows(store.read(spec.table), expected[spec.table]), spec.table
    batches = store.commits().where(F.col("table_name") == "bronze_tickets").count()
    assert batches >= 2


def test_report_stream_equals_batch_build(spark, sample_dir, store):
    cdc_streams.run_store_log_streams(spark, sample_dir, store, refresh_derived=True)
    cdc_streams.run_pos_bronze_stream(spark, sample_dir, store, refresh_derived=True)
    expected = build_all(load_raw(spark, sample_dir))
    assert same_rows(store.read("ra_hourly_sales"), expected["ra_hourly_sales"])
    assert same_rows(store.read("tenant_stores"), expected["tenant_stores"])


def test_bronze_stream_restarts_without_loss_or_double_application(spark, sample_dir, store, tmp_path):
    _split_copy(spark, sample_dir, str(tmp_path / "all"))
    first, later = str(tmp_path / "first"), str(tmp_path / "all")
    os.makedirs(first)
    parts = sorted(p for p in os.listdir(later) if p.startswith("pos_staging-"))
    shutil.copy(os.path.join(later, parts[0]), os.path.join(first, parts[0]))
    # First run sees one file and stops; the restart reuses the same checkpoint
    # folder (under the store root) and must pick up only the remaining files.
    cdc_streams.run_pos_bronze_stream(spark, first, store)
    for name in parts[1:]:
        shutil.copy(os.path.join(later, name), os.path.join(first, name))
    cdc_streams.run_pos_bronze_stream(spark, first, store)
    cdc_streams.run_pos_bronze_stream(spark, first, store)
    expected = build_all(load_raw(spark, sample_dir))
    for spec in bronze.POS_SPECS:
        assert same_rows(store.read(spec.table), expected[spec.table]), spec.table
