"""Row filters written so Catalyst can push them into the Parquet scan.

Each filter compares a bare column with literals (no function wrapped around
the column), which is the form the Parquet reader can use to skip row groups
by their min/max statistics.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.functions.payload import ntz_literal


def in_stores(df: DataFrame, store_ids: Sequence[str] | None) -> DataFrame:
    """Rows of the listed stores; an empty or missing list means no filter."""
    if not store_ids:
        return df
    return df.where(F.col("store_id").isin(list(store_ids)))


def _midnight(d: dt.date) -> Column:
    return ntz_literal(dt.datetime(d.year, d.month, d.day))


def in_range(column: str, date_from: dt.date | None = None, date_to: dt.date | None = None) -> Column:
    """``date_from <= column < date_to + 1 day`` on a timestamp column; either
    bound may be absent.  Equal to "the column's calendar date lies in the
    range", but pushable."""
    cond = F.lit(True)
    if date_from is not None:
        cond = cond & (F.col(column) >= _midnight(date_from))
    if date_to is not None:
        cond = cond & (F.col(column) < _midnight(date_to + dt.timedelta(days=1)))
    return cond


def on_days(column: str, days: Iterable[dt.date]) -> Column:
    """The timestamp column's calendar date is one of ``days``: one pushable range for each run of days."""
    runs: list[list[dt.date]] = []
    for day in sorted(set(days)):
        if runs and runs[-1][1] + dt.timedelta(days=1) == day:
            runs[-1][1] = day
        else:
            runs.append([day, day])
    cond = F.lit(False)
    for first, last in runs:
        cond = cond | in_range(column, first, last)
    return cond


def in_date_range(column: str, date_from: dt.date | None = None, date_to: dt.date | None = None) -> Column:
    """``date_from <= column <= date_to`` on a date column; either bound may be absent."""
    cond = F.lit(True)
    if date_from is not None:
        cond = cond & (F.col(column) >= F.lit(date_from))
    if date_to is not None:
        cond = cond & (F.col(column) <= F.lit(date_to))
    return cond


def require(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows where every listed column is present (e.g. closed tickets of known customers)."""
    return df.dropna(subset=list(columns))
