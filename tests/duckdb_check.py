"""Runs a plain SQL statement in DuckDB over a raw sample and compares
it with a Spark result, order-insensitively."""

from __future__ import annotations

import decimal
import os

import duckdb

RAW = ["pos_staging", "platform_organization_entity", "platform_organization_organization"]


def duck_rows(folder: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for name in RAW:
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v else v
    if isinstance(v, float):
        return round(v, 9)
    return v


def normalise(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def differences(spark_rows, duck: list[tuple], limit: int = 5):
    a, b = normalise(spark_rows), normalise(duck)
    if a == b:
        return []
    from collections import Counter

    ca, cb = Counter(a), Counter(b)
    only_spark = list((ca - cb).elements())[:limit]
    only_duck = list((cb - ca).elements())[:limit]
    return [("spark", r) for r in only_spark] + [("duckdb", r) for r in only_duck]
