"""Sets of numbers as a bit table of fixed size, small enough to send to every task.

A table never misses a member.  Others may share a member's bit, the more so the
fuller the table, so it serves to leave out work, not to decide.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TABLE_BITS = 1 << 24


def bit_table(numbers: DataFrame, column: str) -> np.ndarray:
    """The table in which the bit of every number in the column is set."""
    at = F.pmod(column, F.lit(TABLE_BITS))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), (at % 64).cast("int"))
    cells = numbers.groupBy(F.floor(at / 64).alias("cell")).agg(F.bit_or(bit).alias("bits")).toPandas()
    table = np.zeros(TABLE_BITS // 64, np.int64)
    table[cells["cell"].to_numpy(np.int64)] = cells["bits"].to_numpy(np.int64)
    return table.view(np.uint8)


def among(table: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    """Which 64-bit numbers have their bit set."""
    at = (numbers.view(np.uint64) % np.uint64(TABLE_BITS)).astype(np.int64)
    return (table[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1
