"""Score documents for quality with averaged subword embeddings.

Words and their byte trigrams share a table of learned vectors.  A document is
the mean of the vectors of all its words and trigrams, and a softmax layer turns
the mean into the probability of good quality.  A word that only repeats the one
before it counts as a mark of its own, so text that runs in circles can be told
from prose whatever the word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.llm.languages import fold
from tillflow.llm.tables import stored, uniform
from tillflow.llm.word_features import WordRows, ngram_buckets, text_sums

BUCKETS = 1 << 16
DIMENSIONS = 8
# Labelled documents that the model is fitted on, about.
LEARNED_DOCUMENTS = 6000
ACCEPTED_SCORE = 0.3
# The word that stands for a repetition; texts can't hold it, since it has a blank.
REPEATED = b"same again"


def word_buckets(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the trigrams and of the word itself, and where each word's begin."""
    found, starts = ngram_buckets(words, BUCKETS)
    whole = np.fromiter((xxhash.xxh32_intdigest(w) % BUCKETS for w in words), np.int64, len(words))
    return np.insert(found, starts, whole), starts + np.arange(len(words))


def marked_words(text: bytes | None) -> list[bytes]:
    """A text's words, with those that repeat the one before replaced by the mark."""
    words = (text or b"").split()
    return [REPEATED if a == b else b for a, b in zip([None, *words], words, strict=False)]


@dataclass(frozen=True)
class QualityModel:
    weights: np.ndarray  # one per bucket: what its vector adds to the logit
    bias: float


def fit(features: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, epochs: int = 5, rate: float = 20.0) -> QualityModel:
    """Stochastic gradient descent over documents given as buckets and their shares."""
    random = np.random.default_rng(7)
    vectors = random.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (BUCKETS, DIMENSIONS)).astype(np.float32)
    layer = np.zeros((DIMENSIONS, 2), np.float32)
    bias = np.zeros(2, np.float32)
    batch = 32
    steps, done = epochs * -(-len(labels) // batch), 0
    for _ in range(epochs):
        order = random.permutation(len(labels))
        for start in range(0, len(labels), batch):
            chosen = order[start : start + batch]
            found = np.concatenate([features[i][0] for i in chosen])
            share = np.concatenate([features[i][1] for i in chosen])
            sizes = np.array([len(features[i][0]) for i in chosen])
            mean = text_sums(vectors[found] * share[:, None], sizes)
            logits = mean @ layer + bias
            odds = np.exp(logits - logits.max(axis=1, keepdims=True))
            error = odds / odds.sum(axis=1, keepdims=True)
            error[np.arange(len(chosen)), labels[chosen]] -= 1
            step = rate * (1 - done / steps) / len(chosen)
            back = np.repeat(error @ layer.T, sizes, axis=0) * share[:, None]
            layer -= step * mean.T @ error
            bias -= 0.1 * step * error.sum(axis=0)
            for d in range(DIMENSIONS):
                vectors[:, d] -= len(chosen) * step * np.bincount(found, back[:, d], BUCKETS)
            done += 1
    difference = layer[:, 1] - layer[:, 0]
    return QualityModel((vectors @ difference).astype(np.float32), float(bias[1] - bias[0]))


def learn(docs: DataFrame, labels: DataFrame, documents: int = LEARNED_DOCUMENTS) -> QualityModel:
    """Fit a model on about ``documents`` labelled rows, chosen by a hash of the id.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad).  Without labels
    every score is one half.
    """
    known = labels.where("quality IN (0, 1) AND doc_id IS NOT NULL").select("doc_id", "quality")
    share = documents / max(1, known.count())
    sample = stored(known.where(uniform("doc_id", 11) < share), "quality-sample")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(1):
                words = marked_words(text.as_py())
                rows.append(np.unique(word_buckets(words)[0], return_counts=True) if words else (np.empty(0, int),) * 2)
            found = pa.array([r[0].astype(np.int32) for r in rows], pa.list_(pa.int32()))
            times = pa.array([r[1].astype(np.int32) for r in rows], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column(0), found, times], ["quality", "found", "times"])

    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text")).join(sample, "doc_id")
    rows = texts.select(F.col("quality").cast("int").alias("quality"), "text").mapInArrow(
        count, "quality int, found array<int>, times array<int>"
    )
    table = rows.toArrow()
    if not len(table):
        return QualityModel(np.zeros(BUCKETS, np.float32), 0.0)
    features = []
    for found, times in zip(table["found"], table["times"], strict=True):
        counts = times.values.to_numpy().astype(np.float32)
        features.append((found.values.to_numpy(), counts / max(1.0, counts.sum())))
    return fit(features, table["quality"].to_numpy())


def quality_scores(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id, score``: the probability of good quality; a text without words gets the bias alone."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, bias = shared.value.weights, shared.value.bias

        def add_up(words: list[bytes]) -> np.ndarray:
            found, starts = word_buckets(words)
            return np.column_stack([np.add.reduceat(weights[found], starts), np.diff([*starts, len(found)])])

        rows = WordRows(2, add_up)
        for batch in batches:
            for start in range(0, len(batch), 1000):
                part = batch.slice(start, 1000)
                at, sizes = rows.of([marked_words(text.as_py()) for text in part.column(1)])
                sums = text_sums(rows.rows[at], sizes)
                logit = sums[:, 0] / np.maximum(sums[:, 1], 1) + bias
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(1 / (1 + np.exp(-logit)))], ["doc_id", "score"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(score, f"doc_id {id_type}, score double")


def predicted_quality(docs: DataFrame, labels: DataFrame, folds: int = 5, held_out: int = 0) -> DataFrame:
    """Learn from all folds but one and score every document: ``doc_id, held_out, score, predicted``."""
    model = learn(docs, labels.where(fold("doc_id", folds) != held_out))
    return quality_scores(docs, model).select(
        "doc_id",
        (fold("doc_id", folds) == held_out).alias("held_out"),
        "score",
        (F.col("score") >= ACCEPTED_SCORE).cast("int").alias("predicted"),
    )
