"""Documents as sets of word shingles, and the exact check of how much two sets share."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.llm.word_hashes import WordHashes, window_hashes


def shingle_set(hashes: WordHashes, text: bytes, words: int) -> np.ndarray:
    """Sorted hashes of a text's distinct shingles, A-Z in lower case.

    A text of fewer words is one shingle as a whole; one without words has none.
    """
    sequence = hashes.of(text.lower().split())
    if 0 < len(sequence) < words:
        return window_hashes(sequence, len(sequence)) + np.uint64(len(sequence))
    return np.unique(window_hashes(sequence, words))


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose sets share at least ``percent`` per cent of their union."""
    left = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("right"))
    shared = F.size(F.array_intersect("left", "right"))
    sized = pairs.join(left, "a").join(right, "b").select("a", "b", shared.alias("shared"), (F.size("left") + F.size("right")).alias("sizes"))
    return sized.where(F.col("shared") * 100 >= (F.col("sizes") - F.col("shared")) * percent).select("a", "b")


def joined(groups: DataFrame, links: DataFrame) -> DataFrame:
    """Links that tie each group together and the new ones."""
    return groups.select(F.col("node").alias("a"), F.col("component").alias("b")).union(links)
