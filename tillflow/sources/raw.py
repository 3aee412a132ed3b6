"""Readers for the three raw change logs.

The logs are plain Parquet datasets.  Every read declares its schema, so the
scan never infers types and Catalyst can push column selections and filters
(table name, store, load date) straight into the Parquet reader.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.sources import schemas

POS_STAGING = "pos_staging"
STORE_LOG = "platform_organization_entity"
ORG_LOG = "platform_organization_organization"


def table_path(folder: str, name: str) -> str:
    """Path of a raw table stored as ``<folder>/<name>.parquet``."""
    return os.path.join(folder, f"{name}.parquet")


def read_pos_staging(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.POS_STAGING).parquet(path).select(*schemas.POS_STAGING.fieldNames())


def write_pos_staging(events: DataFrame, path: str) -> None:
    """Add events to a log laid out by source table and landing day.

    Runs filter on both, so they read only the folders of the days they need.
    """
    folders = ["table_name", "process_date"]
    events.hint("rebalance", *map(F.col, folders)).sortWithinPartitions(*folders, "store_id", "record_key").write.mode("append").partitionBy(*folders).parquet(path)


def read_store_log(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.STORE_LOG).parquet(path)


def read_org_log(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.ORG_LOG).parquet(path)


@dataclass(frozen=True)
class RawInputs:
    """The three change logs a pipeline run consumes."""

    staging: DataFrame
    stores: DataFrame
    orgs: DataFrame

    def restrict(self, staging=None, stores=None, orgs=None) -> "RawInputs":
        """A copy with some logs replaced, e.g. filtered to one tenant."""
        return RawInputs(
            staging if staging is not None else self.staging,
            stores if stores is not None else self.stores,
            orgs if orgs is not None else self.orgs,
        )


def load_raw(spark: SparkSession, folder: str) -> RawInputs:
    """Read the three logs from ``folder`` with their declared schemas.

    A payload may repeat a key; the session is set to take its last value.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return RawInputs(
        read_pos_staging(spark, table_path(folder, POS_STAGING)),
        read_store_log(spark, table_path(folder, STORE_LOG)),
        read_org_log(spark, table_path(folder, ORG_LOG)),
    )
