"""Join conditions and roll-ups shared by the silver and gold models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

def sum_if(cond: Column, value: Column, type_: str) -> Column:
    """Sum of ``value`` where ``cond`` is true and of 0 where it is false or NULL.

    NULL values are skipped like in any sum, so the result is NULL only when
    every row has a true condition and a NULL value.
    """
    return F.sum(F.when(cond, value).otherwise(F.lit(0).cast(type_)))


def null_safe_keys(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    """Join condition comparing every key with ``<=>``."""
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond
