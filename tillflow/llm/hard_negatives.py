"""Mine hard negatives: rows of another label that score nearly as high as a positive.

Scores are inner products of whole-number vectors, so they are exact.  Vectors
of one label are packed into boxes by sort-tile-recursive order, and boxes into
larger boxes.  A box gives an interval for the inner product with any anchor:
coordinate by coordinate, the lesser and the greater of the two products with
the box's edges.  A search takes boxes from a queue, the most promising first.
It leaves out boxes whose interval misses every score window, and it ends when no
box can still reach the k-th best score found; one that can only tie is opened,
as the tie goes to the lower id.

The boxes are dealt over parts of bounded size.  Each part answers for itself,
and the best of all answers count.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillflow.llm.tables import bucket, stored

SCALE = 256
POSITIVES = 5
NEGATIVES = 5
# Scores of negatives, in per cent of the positive's score.
LEAST_PERCENT, MOST_PERCENT = 80, 100
# Vectors in a leaf, children of a node, and vectors and anchors that one task holds, about.
LEAF, FANOUT = 128, 12
PART_VECTORS, PART_ANCHORS = 100_000, 20_000

_BOX = "part int, label long, ids binary, points binary"


def whole_numbers(vectors: DataFrame) -> DataFrame:
    """``vec_id, label, point`` of the rows that take part, each coordinate as ``floor(256 * x)``.

    Rows without an id, a label or coordinates, or with a coordinate that is
    NULL or not finite, take no part.  Of rows that repeat an id, the one with the
    least label and coordinates counts.
    """
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    point = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("double"))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("embedding") > 0) & sound)
    one = rows.select(F.col("vec_id").cast("long").alias("vec_id"), F.struct(F.col("label").cast("long").alias("label"), point.alias("point")).alias("row"))
    return one.groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*")


def matrix(points: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Vectors as rows; shorter ones are filled up with 0."""
    rows = [p.values.to_numpy() for p in points]
    table = np.zeros((len(rows), max(map(len, rows), default=0)))
    for i, row in enumerate(rows):
        table[i, : len(row)] = row
    return table


def tiles(points: np.ndarray, rows: np.ndarray) -> Iterator[np.ndarray]:
    """Cut rows into slabs along their widest coordinate, and each slab again, down to leaves."""
    if len(rows) <= LEAF:
        yield rows
        return
    widest = np.argmax(np.ptp(points[rows], axis=0))
    slabs = int(np.ceil(np.sqrt(len(rows) / LEAF)))
    for slab in np.array_split(rows[np.argsort(points[rows, widest], kind="stable")], max(2, slabs)):
        yield from tiles(points, slab)


def boxes(points: DataFrame) -> DataFrame:
    """``part, label, ids, points``: leaves of vectors that have one label and lie close together."""
    parts = -(-points.count() // PART_VECTORS)
    first = F.col("point")[0]
    dealt = points.repartitionByRange(max(parts, 8), "label", first, "vec_id").withColumn("part", F.spark_partition_id())

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(list(batches)) if (batches := list(batches)) else None
        if rows is None or not len(rows):
            return
        labels, ids, points = rows["label"].to_numpy(), rows["vec_id"].to_numpy(), matrix(rows["point"].combine_chunks())
        for label in np.unique(labels):
            leaves = list(tiles(points, np.flatnonzero(labels == label)))
            columns = [
                pa.array([rows["part"][0].as_py()] * len(leaves), pa.int32()),
                pa.array([label] * len(leaves), pa.int64()),
                pa.array([ids[leaf].tobytes() for leaf in leaves], pa.binary()),
                pa.array([points[leaf].tobytes() for leaf in leaves], pa.binary()),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["part", "label", "ids", "points"])

    return dealt.mapInArrow(pack, _BOX)


@dataclass
class BoxTree:
    """The leaves of one part and the boxes around them; level 0 holds the leaves."""

    leaves: list[tuple[int, np.ndarray, np.ndarray]]
    low: list[np.ndarray]
    high: list[np.ndarray]

    @classmethod
    def of(cls, rows: pa.Table, width: int) -> BoxTree:
        leaves = []
        for label, ids, points in zip(*(rows[c].to_pylist() for c in ("label", "ids", "points")), strict=True):
            at = np.frombuffer(ids, np.int64)
            held = np.frombuffer(points, np.float64).reshape(len(at), -1)
            leaves.append((label, at, np.pad(held, ((0, 0), (0, max(0, width - held.shape[1]))))[:, :width]))
        leaves.sort(key=lambda leaf: leaf[0])
        low, high = [np.array([p.min(axis=0) for *_, p in leaves])], [np.array([p.max(axis=0) for *_, p in leaves])]
        while len(low[-1]) > FANOUT:
            cuts = np.arange(0, len(low[-1]), FANOUT)
            low.append(np.minimum.reduceat(low[-1], cuts, axis=0))
            high.append(np.maximum.reduceat(high[-1], cuts, axis=0))
        return cls(leaves, low, high)

    def search(self, anchor: int, point: np.ndarray, label: int, same: bool, windows: np.ndarray, k: int) -> list[list[tuple[float, int]]]:
        """For each window of scores, the best ``k`` as ``(-score, id)`` among the other rows of the same label, or of different ones."""
        found: list[list[tuple[float, int]]] = [[] for _ in windows]
        least, most = windows[:, 0].min(), windows[:, 1].max()
        up, down = np.maximum(point, 0), np.minimum(point, 0)
        queue: list[tuple[float, int, int]] = []

        def push(level: int, start: int, end: int) -> None:
            low, high = self.low[level][start:end], self.high[level][start:end]
            best, worst = high @ up + low @ down, low @ up + high @ down
            for i in np.flatnonzero((best >= least) & (worst <= most)).tolist():
                heapq.heappush(queue, (-best[i], level, start + i))

        def wanted(best: float) -> bool:
            """Some window can still take a score as high as this."""
            return any(best >= low and (len(top) < k or best >= -top[-1][0]) for (low, _), top in zip(windows, found, strict=True))

        push(len(self.low) - 1, 0, len(self.low[-1]))
        while queue and wanted(-queue[0][0]):
            _, level, i = heapq.heappop(queue)
            if level:
                push(level - 1, i * FANOUT, (i + 1) * FANOUT)
                continue
            of, ids, points = self.leaves[i]
            if (of == label) != same:
                continue
            scores = points @ point
            for w in np.flatnonzero((scores.max() >= windows[:, 0]) & (scores.min() <= windows[:, 1])).tolist():
                inside = np.flatnonzero((scores >= windows[w, 0]) & (scores <= windows[w, 1]) & (ids != anchor))
                if len(inside):
                    found[w] = heapq.nsmallest(k, [*found[w], *zip((-scores[inside]).tolist(), ids[inside].tolist(), strict=True)])
        return found


def _answers(tree: DataFrame, asked: DataFrame, same: bool, k: int) -> DataFrame:
    """``anchor_id, turn, vec_id, score``: the best ``k`` of every part for each anchor's windows.

    ``asked`` has ``anchor_id, label, point`` and ``windows``, an array of score limits.
    Parts and anchors meet in cells that hold a bounded number of both.
    """
    last = tree.agg(F.max("part")).first()[0]
    cells = -(-asked.count() // PART_ANCHORS) or 1
    left = tree.withColumn("cell", F.explode(F.sequence(F.lit(0), F.lit(cells - 1))))
    right = asked.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(last)))).withColumn("cell", bucket("anchor_id", cells))

    def search(boxes: pa.Table, anchors: pa.Table) -> pa.Table:
        rows: list[tuple[int, int, int, int]] = []
        if len(boxes) and len(anchors):
            points = matrix(anchors["point"].combine_chunks())
            held = BoxTree.of(boxes, points.shape[1])
            for anchor, label, point, windows in zip(
                anchors["anchor_id"].to_pylist(), anchors["label"].to_pylist(), points, anchors["windows"].to_pylist(), strict=True
            ):
                for turn, top in enumerate(held.search(anchor, point, label, same, np.array(windows, float), k)):
                    rows += [(anchor, turn, vec_id, int(-score)) for score, vec_id in top]
        columns = zip(*rows, strict=True) if rows else [[]] * 4
        return pa.table({n: pa.array(c, t) for n, c, t in zip(("anchor_id", "turn", "vec_id", "score"), columns, (pa.int64(), pa.int32(), pa.int64(), pa.int64()), strict=True)})

    met = left.groupBy("part", "cell").cogroup(right.groupBy("part", "cell"))
    rows = met.applyInArrow(search, "anchor_id long, turn int, vec_id long, score long")
    order = Window.partitionBy("anchor_id", "turn").orderBy(F.desc("score"), "vec_id")
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = POSITIVES, negatives: int = NEGATIVES) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``vectors`` has ``vec_id, label, embedding``; ``anchors`` has the ``vec_id``
    of the rows to search for.  An anchor's positives are the other rows of its
    label with the highest scores.  A positive's negatives are the rows of other
    labels with the highest scores from 80 % of the positive's score up to all of
    it.  Of equal scores, the lower id comes first.  Scores are exact up to 2^53.
    """
    points = stored(whole_numbers(vectors), "points")
    tree = stored(boxes(points), "boxes")
    asked = points.join(anchors.select("vec_id").distinct(), "vec_id", "left_semi").withColumnRenamed("vec_id", "anchor_id")
    if tree.isEmpty():
        none = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
        return vectors.sparkSession.createDataFrame([], none)
    everything = F.array(F.array(F.lit(float("-inf")), F.lit(float("inf"))))
    best = stored(_answers(tree, asked.withColumn("windows", everything), True, positives), "positives")
    # Windows follow the order of the positives, so that a window's number tells its positive.
    score = F.col("score").cast("double")
    windows = best.groupBy("anchor_id").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("rank", (F.ceil(score * LEAST_PERCENT / 100)).cast("double").alias("low"), (F.floor(score * MOST_PERCENT / 100)).cast("double").alias("high")))), lambda w: F.array(w["low"], w["high"])).alias("windows")
    )
    found = _answers(tree, asked.join(windows, "anchor_id"), False, negatives)
    positive = best.select("anchor_id", (F.col("rank") - 1).alias("turn"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    return found.join(positive, ["anchor_id", "turn"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
