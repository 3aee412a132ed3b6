"""Connected components of links that may be too many for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.llm.tables import stored


def _attach(links: DataFrame) -> DataFrame:
    """Tie every neighbour of a node that is above it to the least node around it."""
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()


def _lift(links: DataFrame) -> DataFrame:
    """Tie every lower neighbour of a node, and the node, to its least neighbour."""
    least = links.groupBy("a").agg(F.min("b").alias("low"))
    moved = links.join(least, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.union(least.select("a", F.col("low").alias("b"))).distinct()


def components(links: DataFrame, label: str = "components") -> DataFrame:
    """``node, component`` for every linked node; the component is its least node.

    ``links`` has two id columns ``a`` and ``b``.  Each round turns links into
    shorter ones until every component is a star around its least node; the
    number of rounds grows with the logarithm of the longest chain.  A round's
    links are stored, so a lost executor costs one round at most.
    """
    now = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), label)
    seen = None
    while True:
        state = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                now.select("b", "b").distinct()
            )
        seen = state
        now = stored(_lift(_attach(now)), label)
