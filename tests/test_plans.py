"""Physical plan properties: pushdown, partial top-1, no Python UDF."""

from __future__ import annotations

from tillflow.plans import bronze, jobs
from tillflow.sources.raw import load_raw


def _plan(df) -> str:
    import contextlib
    import io

    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_bronze_plan_pushes_table_filter_and_limits_before_shuffle(spark, sample_dir):
    df = bronze.bronze_table(load_raw(spark, sample_dir).staging, bronze.TICKETS)
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(table_name), EqualTo(table_name,posper_ticket)]" in plan
    assert "WindowGroupLimit" in plan
    read_schema = [line for line in plan.splitlines() if line.startswith("ReadSchema:")][0]
    assert "file_content_key" not in read_schema and "record_data" in read_schema


def test_no_python_udf_in_report_plan(spark, sample_dir):
    plan = _plan(jobs.ra_hourly_sales(spark, sample_dir))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_window_filter_reaches_the_stored_table_scan(spark, store, sample_dir):
    import datetime as dt

    from tillflow.plans import runs
    from tillflow.plans.models import build_all

    store.write("bronze_ticket_lines", build_all(load_raw(spark, sample_dir))["bronze_ticket_lines"], "seed")
    window = runs.DateWindow(dt.date(2026, 4, 1), dt.date(2026, 4, 3))
    plan = _plan(store.read("bronze_ticket_lines").where(window.contains("process_date")))
    assert "GreaterThanOrEqual(process_date,2026-04-01T00:00)" in plan
    assert "LessThan(process_date,2026-04-04T00:00)" in plan


def test_in_range_equals_calendar_date_test(spark):
    import datetime as dt

    from pyspark.sql import functions as F

    from tillflow.operators.filters import in_range

    rows = [(dt.datetime(2026, 4, d, h),) for d in (1, 2, 3, 4) for h in (0, 23)] + [(None,)]
    df = spark.createDataFrame(rows, "ts timestamp_ntz")
    a = df.where(in_range("ts", dt.date(2026, 4, 2), dt.date(2026, 4, 3))).collect()
    b = df.where(F.to_date("ts").between(dt.date(2026, 4, 2), dt.date(2026, 4, 3))).collect()
    assert sorted(a) == sorted(b) and len(a) == 4


def test_report_counts_distinct_values_without_store_texts(spark, sample_dir):
    steps = _plan(jobs.ra_hourly_sales(spark, sample_dir)).split("\n\n")
    copies = [step for step in steps if ") Expand" in step.splitlines()[0] and "Arguments" in step]
    assert copies and "hour_close" in copies[0]
    assert not any("store_name" in step or "org_name" in step for step in copies)


def test_first_load_shuffles_payloads_once(spark, store, sample_dir):
    from tillflow.plans import runs
    from tillflow.sources.store import PART_COLUMN

    raw = load_raw(spark, sample_dir)
    frames = []

    def write(name, df, operation, layout, partition_by, **kwargs):
        frames.append(layout(df.withColumn(PART_COLUMN, partition_by))._df)

    store.write = write
    runs.Pipeline(store, raw).first_load(bronze.TICKETS, raw.staging)
    steps = [line for line in _plan(frames[0]).splitlines() if ") Exchange" in line and line.startswith("(")]
    assert len(steps) == 1


def test_stored_files_are_packed_tightly(spark, store):
    from pyspark.sql import functions as F

    store.write("numbers", spark.range(10), "seed")
    files = [r.f for r in store.read("numbers").select(F.input_file_name().alias("f")).distinct().collect()]
    assert files and all(".zstd." in f for f in files)


def test_report_over_shared_tables_types_tickets_once(spark, store, sample_dir):
    from tests.conftest import same_rows
    from tillflow.plans.models import build_all, report

    raw = load_raw(spark, sample_dir)
    staged = []

    def stage(df, label):
        staged.append(_plan(df).count("EqualTo(table_name,posper_ticket)"))
        return store.stage(df, label)

    shared = report(raw, stage)
    assert sorted(staged) == [0, 1]
    assert "EqualTo(table_name,posper_ticket" not in _plan(shared)
    assert same_rows(shared, build_all(raw)["ra_hourly_sales"])
