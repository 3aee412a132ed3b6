"""Remove passages that an earlier document holds already.

A passage counts as repeated from a given number of words on.  Windows of that
length are found by doubling: first windows of half the length are compared
across the corpus, and only those that stand in two documents or more are
extended to the full length and compared again.  At the half length it is enough
to compare, of the half windows inside each full window, the one with the least
hash: equal full windows choose the same one, and about a quarter of all half
windows are chosen at all.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.llm.tables import stored
from tillflow.llm.word_hashes import WordHashes, window_hashes

WINDOW_WORDS = 13

_HASHES = pa.list_(pa.int64())


def chosen_halves(sequence: np.ndarray, window: int) -> np.ndarray:
    """For every full window, the least hash of the half windows inside it."""
    half = (window + 1) // 2
    halves = window_hashes(sequence, half)
    inside = window - half + 1
    if len(halves) < inside:
        return halves[:0]
    size = 1
    while size < inside:
        step = min(size, inside - size)
        halves = np.minimum(halves[: len(halves) - step], halves[step:])
        size += step
    return halves


def held(hashes: np.ndarray, marks: np.ndarray) -> np.ndarray:
    """Which hashes are among the marks."""
    marks = np.sort(marks)
    return marks[np.minimum(np.searchsorted(marks, hashes), len(marks) - 1)] == hashes


def covered(starts: np.ndarray, words: int, window: int) -> np.ndarray:
    """Which words lie in a window that begins at one of ``starts`` (a mask over the windows)."""
    steps = np.zeros(words + 1, np.int32)
    at = np.flatnonzero(starts)
    steps[at] += 1
    np.subtract.at(steps, at + window, 1)
    return np.cumsum(steps[:-1]) > 0


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", F.col("text").cast("binary").alias("text"))


def _hash_rows(rows: DataFrame, choose) -> DataFrame:
    """``hash, doc_id`` for the hashes that ``choose`` picks from each row's words."""

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            for start in range(0, len(batch), 512):
                part = batch.slice(start, 512)
                marks = part.column(2) if part.num_columns > 2 else [None] * len(part)
                found = [
                    choose(hashes.of((text or b"").split()), mark)
                    for text, mark in zip(part.column(1).to_pylist(), marks, strict=True)
                ]
                ids = np.repeat(part.column(0).to_numpy(), [len(x) for x in found])
                flat = np.concatenate([*found, np.empty(0, np.uint64)]).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(flat), pa.array(ids)], ["hash", "doc_id"])

    return rows.mapInArrow(pick, "hash long, doc_id long")


def _marks(scalar: pa.Scalar) -> np.ndarray:
    return scalar.values.to_numpy(zero_copy_only=False).view(np.uint64)


def shared_hashes(hashes: DataFrame, later_only: bool) -> DataFrame:
    """Per document, the hashes that other documents (or earlier ones only) hold too."""
    span = hashes.groupBy("hash").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    found = hashes.join(span.select("hash", "first"), "hash")
    if later_only:
        found = found.where("doc_id > first")
    return found.groupBy("doc_id").agg(F.collect_set("hash").alias("marks"))


def repeated_windows(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """``doc_id, marks``: hashes of the document's windows that start in an earlier document.

    Rows without an id give and get nothing.
    """
    texts = _texts(docs.where("doc_id IS NOT NULL"))

    def halve(sequence: np.ndarray, _) -> np.ndarray:
        # Windows side by side mostly choose the same half window: one row for each run.
        chosen = chosen_halves(sequence, window)
        return chosen[np.r_[True, chosen[1:] != chosen[:-1]]] if len(chosen) else chosen

    halves = _hash_rows(texts, halve)
    survivors = texts.join(shared_hashes(halves, later_only=False), "doc_id")

    def extend(sequence: np.ndarray, marks: pa.Scalar) -> np.ndarray:
        alive = held(chosen_halves(sequence, window), _marks(marks))
        return window_hashes(sequence, window)[alive]

    full = stored(_hash_rows(survivors, extend), "full-windows")
    return stored(shared_hashes(full, later_only=True), "repeated-windows")


def _reduced(docs: DataFrame, window: int, schema: str, output) -> DataFrame:
    """Apply ``output(text, words, removed)`` to every document; ``removed`` is a mask or None."""
    names = [c.split()[0] for c in schema.split(", ")]

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            for start in range(0, len(batch), 512):
                part = batch.slice(start, 512)
                rows = []
                for text, marks in zip(part.column(1), part.column(2), strict=True):
                    raw = text.as_py()
                    words = (raw or b"").split()
                    removed = None
                    if marks.is_valid:
                        starts = held(window_hashes(hashes.of(words), window), _marks(marks))
                        removed = covered(starts, len(words), window)
                    rows.append(output(raw, words, removed))
                values = [pa.array(list(v)) for v in zip(*rows, strict=True)]
                yield pa.RecordBatch.from_arrays([part.column(0), *values], names)

    marked = _texts(docs).join(repeated_windows(docs, window), "doc_id", "left")
    return marked.mapInArrow(reduce, schema)


def removal_digests(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """``doc_id, n_words, n_removed, kept_sha256`` of every document.

    A word goes if a window that covers it also starts in a document with a
    smaller id.  A NULL text has no words.
    """

    def digest(_, words: list[bytes], removed: np.ndarray | None) -> tuple[int, int, str]:
        gone = 0 if removed is None else int(removed.sum())
        kept = words if not gone else [w for w, out in zip(words, removed.tolist(), strict=True) if not out]
        return len(words), gone, hashlib.sha256(b" ".join(kept)).hexdigest()

    return _reduced(docs, window, "doc_id long, n_words long, n_removed long, kept_sha256 string", digest)


def without_repeats(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """The documents without repeated passages; texts that lose nothing stay as they are.

    What is left of a shortened text is joined by single blanks, and a column
    ``n_chars`` follows the new length.
    """
    marked = docs.join(repeated_windows(docs, window).withColumnRenamed("marks", "_marks"), "doc_id", "left")
    schema = docs.schema
    place = docs.columns.index("text")

    def shorten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            texts = []
            for text, marks in zip(batch.column(place), batch.column(len(schema)), strict=True):
                new = text.as_py()
                if marks.is_valid and new is not None:
                    words = new.encode().split()
                    starts = held(window_hashes(hashes.of(words), window), _marks(marks))
                    removed = covered(starts, len(words), window)
                    if removed.any():
                        new = b" ".join([w for w, out in zip(words, removed.tolist(), strict=True) if not out]).decode()
                texts.append(new)
            columns = [pa.array(texts, pa.string()) if i == place else batch.column(i) for i in range(len(schema))]
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    kept = marked.select(*docs.columns, "_marks").mapInArrow(shorten, schema)
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.coalesce(F.length("text"), F.col("n_chars")).cast(schema["n_chars"].dataType))
    return kept
