"""Builders of small raw change logs for tests."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import SparkSession

from tillflow.sources import schemas
from tillflow.sources.raw import RawInputs

BASE = dt.datetime(2024, 1, 10)


def ms(ts: dt.datetime) -> int:
    return int((ts - dt.datetime(1970, 1, 1)).total_seconds() * 1000)


class Log:
    """Accumulates change events; every event gets its own file row."""

    def __init__(self):
        self.rows = []
        self.n = 0

    def add(self, table, key, payload, *, store="1", op="c", sync=None, load=None, deleted=False,
            raw_text=None, filename=None, null_sync=False):
        self.n += 1
        if sync is None and not null_sync:
            sync = BASE + dt.timedelta(minutes=self.n)
        load = load or (sync or BASE) + dt.timedelta(hours=1)
        text = raw_text if raw_text is not None else (None if payload is None else json.dumps(payload))
        self.rows.append(
            (
                store,
                "db",
                table,
                sync,
                dt.datetime(load.year, load.month, load.day),
                load,
                op,
                deleted,
                key,
                text,
                filename or f"file-{self.n:05d}",
                1,
                "k",
                load,
            )
        )
        return self

    def frame(self, spark: SparkSession):
        return spark.createDataFrame(self.rows, schemas.POS_STAGING)


def stores_frame(spark, rows):
    return spark.createDataFrame(rows, schemas.STORE_LOG)


def orgs_frame(spark, rows):
    return spark.createDataFrame(rows, schemas.ORG_LOG)


def raw_inputs(spark, log: Log, stores, orgs) -> RawInputs:
    return RawInputs(log.frame(spark), stores_frame(spark, stores), orgs_frame(spark, orgs))
