"""Change-data-capture operators.

A change log holds many events per source row.  These operators pick the
newest event of each key, drop tombstones, find keys touched since a
high-watermark and re-derive them from their whole history.

Scale notes: the latest-per-key step is ``row_number() == 1`` over a window
partitioned by the key.  Catalyst rewrites it into a partial
``WindowGroupLimit`` *before* the shuffle and a final one after it, so a key
with a huge number of events (a replayed batch, a hot ticket) is reduced to
one row per map task before anything crosses the network.  Keys always
include ``store_id`` and the record key, so one large store does not land in
one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.functions.payload import ntz_literal

# Version order of change events: newest capture first, then latest landing,
# then the landing file and row; NULLs always lose.
LATEST_ORDER = ("sync_date", "load_date", "filename", "file_row_number")

# Floor of a high-watermark when the target is empty or missing.
WATERMARK_FLOOR = dt.datetime(2000, 1, 1)

# Operation code of a delete event.
DELETE_OP = "d"


def latest(df: DataFrame, keys: list[str], order: tuple[str, ...] | list[str] = LATEST_ORDER) -> DataFrame:
    """Newest row per key by ``order`` (all descending, NULLs last)."""
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).desc_nulls_last() for c in order])
    return df.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop("__rn")


def is_tombstone(deleted: Column, op: Column | None = None) -> Column:
    """A deleted flag set, or (when an op column is given) op ``d`` or NULL.

    A NULL flag counts as live.
    """
    dead = F.coalesce(deleted, F.lit(False))
    if op is not None:
        dead = dead | op.isNull() | (op == F.lit(DELETE_OP))
    return dead


def drop_deleted(df: DataFrame, deleted: str = "deleted", op: str | None = "debezium_op") -> DataFrame:
    """Keep live rows only."""
    return df.where(~is_tombstone(F.col(deleted), F.col(op) if op else None))


def route(staging: DataFrame, table_name: str) -> DataFrame:
    """Events of one source table from the multiplexed log."""
    return staging.where(F.col("table_name") == F.lit(table_name))


def changed_keys(events: DataFrame, keys: list[str]) -> DataFrame:
    """Distinct keys with at least one event."""
    return events.select(*keys).distinct()


def history_of(events: DataFrame, changed: DataFrame, keys: list[str]) -> DataFrame:
    """Every event of the changed keys (a semi join; NULL keys never match)."""
    return events.join(changed, keys, "left_semi")


def since(events: DataFrame, watermark: dt.datetime | None, column: str = "load_date") -> DataFrame:
    """Events at or after the watermark (or the floor when there is none)."""
    mark = watermark or WATERMARK_FLOOR
    return events.where(F.col(column) >= ntz_literal(mark))


def watermark_of(column: str = "load_date") -> Column:
    """Aggregate expression: greatest value of ``column`` or the floor."""
    return F.coalesce(F.max(column), ntz_literal(WATERMARK_FLOOR))
