"""Find near-duplicate documents with an LSH forest over MinHash signatures.

A document is the set of its word shingles.  Documents with equal sets are taken
together first.  The others get a MinHash signature, cut into several paths.
For each path all documents are put in the order of their paths, where those
with the longest common prefix stand side by side: in a crowded region the
order resolves ever deeper hashes, in an empty one the first few are enough.
Neighbours in any of the orders are candidates, and a candidate pair is linked
only if the full shingle sets are similar enough.  In a region so crowded that a
document does not stand beside all its equals, its documents are joined once
more by the overlap of their sets, which finds every similar pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.llm.bit_table import bit_table
from tillflow.llm.components import components
from tillflow.llm.overlap_join import link_all, points, sets_of
from tillflow.llm.shingle_sets import confirmed, shingle_set
from tillflow.llm.tables import stored
from tillflow.llm.word_hashes import WordHashes

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80
# Orders of the forest.
ORDERS = 14
# A candidate shares at least so many leading hashes and is among so many next documents.
LEAST_PREFIX = 3
NEIGHBOURS = 2
# A path is its leading hashes in full, then one byte of each deeper hash: enough to
# put the closest documents side by side.
DEEPER = 20
PATH_BYTES = 4 * LEAST_PREFIX + DEEPER

_random = np.random.default_rng(20240229)
# Every order has leading hashes of its own; the deeper ones are drawn from the others.
_HASHES = ORDERS * LEAST_PREFIX + DEEPER
_FLIP = _random.integers(0, 1 << 32, _HASHES, dtype=np.uint32)
_SCALE = _random.integers(0, 1 << 31, _HASHES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_LEADING = np.arange(ORDERS * LEAST_PREFIX).reshape(ORDERS, LEAST_PREFIX)
_DEEPER = np.array([_random.permutation(np.setdiff1d(np.arange(_HASHES), own))[:DEEPER] for own in _LEADING])


def signature(shingles: np.ndarray) -> bytes:
    """The document's path in each order, from the least value of its shingles under each hash function."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(_HASHES, 0xFFFFFFFF, np.uint32)
    for start in range(0, len(short), 2048):
        part = short[start : start + 2048, None]
        np.minimum(least, ((part ^ _FLIP) * _SCALE).min(axis=0), out=least)
    return np.hstack([least[_LEADING].view(np.uint8), least[_DEEPER].astype(np.uint8)]).tobytes()


def sketches(docs: DataFrame, words: int) -> DataFrame:
    """``doc_id, n_shingles, set_key, signature`` of every document; no key without words."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            sizes, keys, signatures = [], [], []
            for text in batch.column(1):
                shingles = shingle_set(hashes, text.as_py() or b"", words)
                sizes.append(len(shingles))
                keys.append(xxhash.xxh3_128_digest(shingles.tobytes()) if len(shingles) else None)
                signatures.append(signature(shingles) if len(shingles) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), pa.array(signatures, pa.binary())],
                ["doc_id", "n_shingles", "set_key", "signature"],
            )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(
        sketch, f"doc_id {id_type}, n_shingles long, set_key binary, signature binary"
    )


_RUN = pa.schema([("tree", pa.int32()), ("path", pa.binary()), ("a", pa.int64()), ("b", pa.int64())])


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of documents close to each other in a sorted run, crowded documents, and the run's ends.

    A row without ``b`` is a document with more neighbours than are paired or, if
    it has a ``path``, one of the first or last of the run, which may have
    neighbours in the runs beside it.
    """
    reach = NEIGHBOURS + 1

    def found(a: np.ndarray, b: np.ndarray | None = None) -> pa.RecordBatch:
        none = [pa.nulls(len(a), pa.int32()), pa.nulls(len(a), pa.binary())]
        return pa.RecordBatch.from_arrays([*none, pa.array(a), pa.nulls(len(a), pa.int64()) if b is None else pa.array(b)], schema=_RUN)

    def end(rows: pa.Table) -> pa.RecordBatch:
        columns = [rows[c].combine_chunks() for c in ("tree", "path", "a")]
        return pa.RecordBatch.from_arrays([*columns, pa.nulls(len(rows), pa.int64())], schema=_RUN)

    tail = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        if not len(rows):
            continue
        if tail is None:
            yield end(rows.slice(0, reach))
        start = len(tail) if tail is not None else 0
        rows = pa.concat_tables([tail, rows]) if start else rows
        ids = rows["a"].to_numpy()
        paths = np.frombuffer(b"".join(rows["path"].to_pylist()), np.uint32).reshape(len(rows), -1)
        paths = np.column_stack([rows["tree"].to_numpy().astype(np.uint32), paths[:, :LEAST_PREFIX]])
        pairs = [np.empty((0, 2), np.int64)]
        for k in range(1, min(NEIGHBOURS, len(rows) - 1) + 1):
            close = (paths[k:] == paths[:-k]).all(axis=1)
            close[: max(0, start - k)] = False  # both were in the batch before
            pairs.append(np.column_stack([ids[:-k][close], ids[k:][close]]))
        yield found(*np.unique(np.sort(np.concatenate(pairs), axis=1), axis=0).T)
        if len(rows) > reach:
            full = np.flatnonzero((paths[reach:] == paths[:-reach]).all(axis=1))
            yield found(np.unique(ids[full[:, None] + np.arange(reach + 1)]))
        tail = rows.slice(max(0, len(rows) - reach))
    if tail is not None:
        yield end(tail)


def candidates(texts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Pairs ``a < b`` of documents that stand close in some order of the forest, and the ``doc_id`` of crowded ones."""
    paths = F.transform(
        F.sequence(F.lit(0), F.lit(ORDERS - 1)), lambda i: F.substring("signature", i * PATH_BYTES + 1, F.lit(PATH_BYTES))
    )
    rows = texts.select(F.posexplode(paths).alias("tree", "path"), F.col("doc_id").alias("a"))
    schema = "tree int, path binary, a long, b long"
    runs = stored(
        rows.repartitionByRange("tree", "path", "a").sortWithinPartitions("tree", "path", "a").mapInArrow(_neighbours, schema),
        "forest-runs",
    )
    # The ends of the runs are a few rows for each task; put in order, they show the pairs across runs.
    ends = runs.where("path IS NOT NULL").select("tree", "path", "a").distinct().coalesce(1).sortWithinPartitions("tree", "path", "a")
    seen = runs.union(ends.mapInArrow(_neighbours, schema)).where("path IS NULL")
    return seen.where("a < b").select("a", "b").distinct(), seen.where("b IS NULL").select(F.col("a").alias("doc_id")).distinct()


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` of every document.

    Documents are linked if their shingle sets overlap by ``percent`` or more;
    the component is the least ``doc_id`` that links lead to, and that document
    is the one to keep.  A document without words is linked with nothing.  Rows
    that repeat a ``doc_id`` are one document; rows without an id join no pair
    and are kept unless a document with an id has the same words.
    """
    sketched = stored(sketches(docs, words), "sketches")
    texts = stored(
        sketched.where("set_key IS NOT NULL")
        .groupBy("set_key")
        .agg(F.min("doc_id").alias("doc_id"), F.min("signature").alias("signature")),
        "distinct-texts",
    )
    pairs, crowded = candidates(texts.where("doc_id IS NOT NULL"))
    pairs = stored(pairs, "candidates")
    groups = components(stored(confirmed(pairs, sets_of(docs, pairs, words), percent), "links"))
    # Beside a crowded document not all its equals have stood.
    keyed = stored(points(docs, words, percent, bit_table(crowded, "doc_id")), "crowded-points")
    groups = link_all(docs, keyed.join(texts.select("set_key", "doc_id"), ["set_key", "doc_id"], "left_semi"), words, percent, groups)

    found = texts.join(groups, texts.doc_id == groups.node, "left").select(
        "set_key", F.coalesce("component", "doc_id").alias("component_id")
    )
    return sketched.join(found, "set_key", "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("component_id", "doc_id").alias("component_id"),
        F.col("doc_id").eqNullSafe(F.coalesce("component_id", "doc_id")).alias("kept"),
    )


def without_near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """The documents without near-duplicates: of each group the one with the least id stays.

    Rows without an id can't be told apart and stay.
    """
    gone = near_duplicates(docs, words, percent).where("NOT kept").select("doc_id").distinct()
    return docs.join(stored(gone, "duplicates"), "doc_id", "left_anti").select(*docs.columns)
