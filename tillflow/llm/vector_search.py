"""Exact nearest neighbours of binary codes by multi-index hashing.

A vector's code has one bit per coordinate: its sign.  Codes are cut into
segments, each with an index of its own.  A search looks up codes whose segment
differs from the query's in 0 bits, then 1, then 2, and so on.  Once all
segments have been searched to radius ``r``, every code at a Hamming distance
below ``segments * (r + 1)`` has been met, so a query is answered as soon as the
k-th best distance found is below that.

A code is copied once per segment, to the block of its segment value, and a
query travels only to blocks that can hold values within its radius.
"""

from __future__ import annotations

import math
from functools import cache, reduce
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.llm.tables import bucket, stored

NEIGHBOURS = 10
# A segment has about as many bits as it takes to number all vectors, so that
# one of its values stands for a few codes; within these limits.
SEGMENT_BITS = (4, 30)
# Codes, and queries, that one task holds at most, about.
ROWS_PER_TASK = 1 << 17
# How far the radius grows at a time.
STEP = 2


def codes(vectors: DataFrame, bits: int, segments: int) -> DataFrame:
    """``vec_id, code`` of every vector; those without an id or coordinates have none.

    The code is an array of segments, with the signs of ``bits`` coordinates each.
    NULL and NaN count as not positive, and so do coordinates that a shorter vector lacks.
    """

    def segment(number: Column) -> Column:
        part = F.slice("embedding", number * bits + 1, bits)
        signs = F.transform(part, lambda x, i: F.when((x > 0) & ~F.isnan(x), F.call_function("shiftleft", F.lit(1).cast("long"), i)).otherwise(F.lit(0).cast("long")))
        return F.aggregate(signs, F.lit(0).cast("long"), lambda a, b: a + b)

    code = F.transform(F.sequence(F.lit(0), F.lit(segments - 1)), segment)
    return vectors.where("vec_id IS NOT NULL AND size(embedding) > 0").select("vec_id", code.alias("code"))


@cache
def _masks(bits: int, low: int, high: int) -> np.ndarray:
    return np.array([sum(1 << b for b in c) for r in range(low, high + 1) for c in combinations(range(bits), r)], np.int64)


def met_codes(query: np.ndarray, index: np.ndarray, segment: int, values: np.ndarray, begins: np.ndarray, bits: int, low: int, high: int) -> np.ndarray:
    """Positions of the codes that this segment is the first to lead to, at a radius from ``low`` to ``high``.

    ``index`` is sorted by the segment, whose distinct values begin at ``begins``.
    """
    if sum(math.comb(bits, r) for r in range(low, high + 1)) < len(values):
        wanted = query[segment] ^ _masks(bits, low, high)
        at = np.minimum(np.searchsorted(values, wanted), len(values) - 1)
        at = at[values[at] == wanted]
    else:
        apart = np.bitwise_count(values ^ query[segment])
        at = np.flatnonzero((apart >= low) & (apart <= high))
    length = begins[at + 1] - begins[at]
    at = np.arange(length.sum()) + np.repeat(begins[at] - np.cumsum(length) + length, length)
    apart = np.bitwise_count(index[at] ^ query)
    return at[(apart >= low).all(axis=1) & (apart[:, :segment] > high).all(axis=1)]


def first_met(queries: DataFrame, index: DataFrame, bits: int, block_bits: int, k: int, low: int, high: int) -> DataFrame:
    """``query, first, distance`` of the codes that a query meets at these radii and at none before.

    Each pair comes up once in the whole search.  A task gives only the ``k``
    nearest that it holds.
    """
    near_blocks = [m for m in range(1 << block_bits) if m.bit_count() <= high]
    visits = (
        queries.select("query", "code", F.posexplode("code").alias("segment", "value"))
        .withColumn("near", F.explode(F.lit(near_blocks)))
        .select("query", "code", "segment", F.col("value").bitwiseAND(F.lit((1 << block_bits) - 1)).bitwiseXOR(F.col("near")).alias("block"))
    )
    place = ["segment", "block"]

    def tasks(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy(*place).agg(F.ceil(F.count(F.lit(1)) / ROWS_PER_TASK).cast("int").alias(name))

    # A block with very many codes or queries is split over several tasks.
    sizes = tasks(index, "code_parts").join(tasks(visits, "query_parts"), place)

    def dealt(rows: DataFrame, key: str, own: str, other: str) -> DataFrame:
        spread = F.explode(F.sequence(F.lit(0), F.col(other) - 1))
        return rows.join(sizes, place).withColumn(f"{own}_", F.pmod(F.xxhash64(key), F.col(own)).cast("int")).withColumn(f"{other}_", spread)

    def search(held: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(held) and len(asked):
            segment, known, ids = int(held["segment"].iloc[0]), np.stack(held["code"]), held["first"].to_numpy()
            order = np.argsort(known[:, segment], kind="stable")
            known, ids = known[order], ids[order]
            values, begins = np.unique(known[:, segment], return_index=True)
            begins = np.append(begins, len(known))
            for name, code in zip(asked["query"], asked["code"], strict=True):
                at = met_codes(code, known, segment, values, begins, bits, low, high)
                distance = np.bitwise_count(known[at] ^ code).sum(axis=1, dtype=np.int32)
                best = np.lexsort((ids[at], distance))[:k]
                found.append(pd.DataFrame({"query": name, "first": ids[at][best], "distance": distance[best]}))
        return pd.concat(found) if found else pd.DataFrame({"query": [], "first": [], "distance": []})

    keys = [*place, "code_parts_", "query_parts_"]
    left = dealt(index, "first", "code_parts", "query_parts").select(*keys, "first", "code")
    right = dealt(visits, "query", "query_parts", "code_parts").select(*keys, "query", "code")
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(search, "query long, first long, distance int")


def nearest_codes(queries: DataFrame, index: DataFrame, bits: int, segments: int, block_bits: int, k: int) -> DataFrame:
    """``query, best``: the k nearest codes of each query (all, if fewer), by distance and then least id.

    ``queries`` has ``query, code``; ``index`` has a row ``segment, block, code, first`` for every segment of every code.
    """
    state = queries.withColumn("best", F.array().cast("array<struct<distance:int,first:long>>"))
    answered = []
    order = Window.partitionBy("query").orderBy("distance", "first")
    for low in range(0, bits + 1, STEP):
        high = min(bits, low + STEP - 1)
        met = first_met(state, index, bits, block_bits, k, low, high)
        nearest = met.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k)
        # At most k codes for each query.
        new = nearest.groupBy("query").agg(F.collect_list(F.struct("distance", "first")).alias("new"))
        best = F.slice(F.array_sort(F.concat("best", F.coalesce("new", F.array()))), 1, k)
        state = stored(state.join(new, "query", "left").select("query", "code", best.alias("best")), f"nearest-{high}")
        sure = (F.size("best") == k) & (F.get("best", F.lit(k - 1))["distance"] < segments * (high + 1))
        done = F.lit(True) if high == bits else F.coalesce(sure, F.lit(False))
        answered.append(state.where(done))
        state = state.where(~done)
        if state.isEmpty():
            break
    return reduce(DataFrame.unionByName, answered).select("query", "best")


def top_k(vectors: DataFrame, queries: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """``query_id, rank, vec_id, distance``: the k nearest others of each query.

    Both tables have ``vec_id`` and ``embedding``, with any number of
    coordinates.  Ties go to the smaller id.  Vectors with equal codes are
    searched once: of each code only the k + 1 smallest ids can be among the
    answers (one of them may be the query).
    """
    sizes = vectors.select("embedding").unionByName(queries.select("embedding"))
    size = sizes.agg(F.count(F.lit(1)).alias("rows"), F.max(F.size("embedding")).alias("coordinates")).first()
    coordinates = max(1, size.coordinates or 0)
    least, most = SEGMENT_BITS
    bits = min(coordinates, most, max(least, round(math.log2(size.rows + 1))))
    segments = -(-coordinates // bits)

    block_bits = min(bits, max(0, math.ceil(math.log2((size.rows + 1) / ROWS_PER_TASK))))

    coded = stored(codes(vectors, bits, segments).distinct(), "codes")
    asked = codes(queries, bits, segments).distinct()
    asked = stored(asked.join(asked.groupBy("code").agg(F.min("vec_id").cast("long").alias("query")), "code"), "queries")
    by_code = Window.partitionBy("code")
    # Salted first, so that one very common code spreads over several tasks.
    ids = (
        coded.withColumn("salt", bucket("vec_id", 64))
        .withColumn("place", F.row_number().over(Window.partitionBy("code", "salt").orderBy("vec_id")))
        .where(F.col("place") <= k + 1)
        .withColumn("place", F.row_number().over(by_code.orderBy("vec_id")))
        .where(F.col("place") <= k + 1)
        .select("code", "vec_id", F.min("vec_id").over(by_code).cast("long").alias("first"))
    )
    # The least id stands for its code from here on.
    ids = stored(ids, "ids-of-codes")
    entries = ids.where("vec_id = first").select("code", "first", F.posexplode("code").alias("segment", "value"))
    block = F.col("value").bitwiseAND(F.lit((1 << block_bits) - 1))
    index = stored(entries.select("segment", block.alias("block"), "code", "first"), "segment-index")

    near = nearest_codes(asked.select("query", "code").distinct(), index, bits, segments, block_bits, k + 1)
    found = near.select("query", F.explode("best").alias("near")).select("query", "near.first", "near.distance")
    answers = found.join(ids, "first").select("query", "vec_id", "distance")
    best = Window.partitionBy("query").orderBy("distance", "vec_id")
    answers = answers.withColumn("place", F.row_number().over(best)).where(F.col("place") <= k + 1)
    ranked = Window.partitionBy("query_id").orderBy("distance", "vec_id")
    return (
        asked.select(F.col("vec_id").alias("query_id"), "query")
        .join(answers, "query")
        .where("query_id != vec_id")
        .withColumn("rank", F.row_number().over(ranked))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "distance")
    )
