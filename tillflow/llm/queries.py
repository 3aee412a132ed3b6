"""Every corpus operator applied to the tables of a folder, with production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.llm import (
    bpe,
    collocations,
    hard_negatives,
    languages,
    mixing,
    near_dedup,
    overlap_join,
    quality_model,
    quality_rules,
    sharding,
    substring_dedup,
    token_counts,
    vector_search,
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of the sources by weight takes from every document."""
    return mixing.mixing_plan(_table(spark, folder, "documents"))


def word_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every text's token ids and of what they decode to."""
    return bpe.coding_digests(_table(spark, folder, "documents"))


def shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and place of every document in a training set of 40 shards."""
    return sharding.shard_plan(_table(spark, folder, "documents"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles."""
    return near_dedup.near_duplicates(_table(spark, folder, "documents"), words=3, percent=85)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors, by binary code, of every twentieth vector."""
    vectors = _table(spark, folder, "embeddings")
    return vector_search.top_k(vectors, vectors.where("vec_id % 20 = 0"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Learned quality score of every document."""
    return quality_model.predicted_quality(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def token_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of 1024."""
    return token_counts.token_counts(_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Main language of every document."""
    return languages.predicted_languages(_table(spark, folder, "documents"))


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """What the quality rules count in every document, and whether it is kept."""
    return quality_rules.judged(_table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that stand in an earlier one within a passage of 13 words or more."""
    return substring_dedup.removal_digests(_table(spark, folder, "documents"))


def overlapping_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 80 % of their five-word shingles, without losing a pair."""
    return overlap_join.linked_documents(_table(spark, folder, "documents"))


def mined_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for every hundredth vector; every seventh row carries a wrong label on purpose."""
    vectors = _table(spark, folder, "embeddings")
    shifted = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.hard_negatives(vectors.withColumn("label", shifted), vectors.where("vec_id % 100 = 0"))


def strong_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 strongest phrases of each language."""
    return collocations.collocations(_table(spark, folder, "documents"))
