"""Data-quality checks count planted violations exactly."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tillflow.operators import quality as Q
from tillflow.plans import quality
from tillflow.sources import schemas


def _report(spark, rows):
    base = {f.name: None for f in schemas.RA_HOURLY_SALES.fields}
    full = []
    for i, r in enumerate(rows):
        row = dict(base)
        row.update(
            synth_key=f"k{i}", org_id="o", store_id=f"s{i}", analytics_id="a", hour_close=dt.datetime(2026, 1, 1, i),
            ticket_type="SALE", revenue_source="POS", customer_type="REC", customer_visit_type="new",
            is_sample=False, is_promo=False, customer_count=1, ticket_count=1,
            gross_sales=Decimal(1), net_sales=Decimal(1),
        )
        row.update(r)
        full.append(tuple(row[f.name] for f in schemas.RA_HOURLY_SALES.fields))
    return spark.createDataFrame(full, schemas.RA_HOURLY_SALES)


def test_gold_contract_counts_each_rule(spark):
    report = _report(
        spark,
        [
            {},
            {"net_sales": None},
            {"net_sales": None, "customer_visit_type": "New"},
            {"ticket_count": -1},
            {"org_id": None, "customer_count": -2},
            {"customer_visit_type": None},
        ],
    )
    got = dict(quality.gold_contract_check(report).collect())
    assert got["required:net_sales"] == 2
    assert got["enum:customer_visit_type"] == 1
    assert got["nonnegative:ticket_count"] == 1 and got["nonnegative:customer_count"] == 1
    assert got["required:org_id"] == 1 and got["required:customer_visit_type"] == 1
    assert got["schema"] == 0 and got["required:synth_key"] == 0
    assert len(got) == 15 + 3 + 1


def test_schema_rule_counts_missing_and_retyped_columns(spark):
    report = _report(spark, [{}]).drop("last_sync").withColumn("ticket_count", F.col("ticket_count").cast("int"))
    got = dict(quality.gold_contract_check(report).collect())
    assert got["schema"] == 2


def test_violation_sample_keeps_five_smallest_with_rule_names(spark):
    rows = [{"net_sales": None, "store_id": f"s{i}"} for i in range(6)] + [{"store_id": "a-ok"}]
    rows.append({"store_id": None, "customer_visit_type": "x", "ticket_count": -1})
    sample = quality.violation_sample(_report(spark, rows)).collect()
    assert len(sample) == 5
    assert sample[0].store_id is None
    assert sample[0].failed_rules == ["required:store_id", "enum:customer_visit_type", "nonnegative:ticket_count"]
    assert [r.store_id for r in sample[1:]] == ["s0", "s1", "s2", "s3"]


def test_raise_if_any_stops_the_run(spark):
    import pytest

    sample = quality.violation_sample(_report(spark, [{"net_sales": None}]))
    with pytest.raises(Q.ContractViolation):
        Q.raise_if_any(sample, "report")
    Q.raise_if_any(quality.violation_sample(_report(spark, [{}])), "report")


def test_duplicate_keys_ignore_null_keys(spark):
    df = spark.createDataFrame(
        [("a", "1"), ("a", "1"), ("a", "1"), ("b", "2"), ("b", None), ("b", None)], "s string, t string"
    )
    row = Q.duplicate_keys(df, ["s", "t"]).first()
    assert (row.duplicated_keys, row.excess_rows) == (1, 2)
