"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.session import shared_root

# A word is a run of characters other than space, tab, line feed, vertical
# tab, form feed and carriage return.
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words of a text; none for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def bucket(key: Column | str, buckets: int, seed: int = 0) -> Column:
    """A stable bucket from 0 to ``buckets - 1`` for a key (NULL has one too)."""
    return F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(buckets)).cast("int")


def uniform(key: Column | str, seed: int = 0) -> Column:
    """A number in [0, 1) that depends only on the key and the seed."""
    return F.shiftrightunsigned(F.xxhash64(key, F.lit(seed)), 11) / F.lit(float(1 << 53))


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write an intermediate table to the cluster's shared folder and read it back.

    Later steps then start from files that outlive any executor, and Spark
    knows the table's real size when it chooses a join.
    """
    path = shared_root(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
