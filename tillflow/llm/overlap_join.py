"""Join documents whose shingle sets overlap by a given share, and lose no pair.

Shingles are hashed into groups, and a document is a point: its number of
shingles in each group.  Two sets share at most the sum of the lesser of their
counts over all groups, so a pair whose sum is too small needs no further look.
An R-tree of such points bounds whole branches at once: the greatest counts
inside a box stand for all its documents.

Only documents that can be similar meet in a tree.  Two similar sets differ in
few shingles, so most groups hold the very same shingles in both; the content of
a group is a key, and a similar pair shares one of the least keys of both.
Where a shared passage brings many different documents together, the tree tells
them apart.

Documents that are linked already need no further links.  Each document is first
held against its most alike partner, which joins most of a large group; then all
pairs that are still apart are settled one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.llm.bit_table import among, bit_table
from tillflow.llm.components import components
from tillflow.llm.shingle_sets import confirmed, joined, shingle_set
from tillflow.llm.tables import stored
from tillflow.llm.word_hashes import FOLD, SPREAD, WordHashes

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80
# Sets are compared within size classes; each class is half as large again as the one before.
CLASS_GROWTH = 1.5
# Shingles in a group at most, on average.  Classes below the given size have a group for each
# shingle: their sets are too small to fill groups evenly.
GROUP_LOAD = 2.0
GROUPED_FROM = 100
# Below this similarity, too few groups of two similar sets are alike; each shingle is a group then.
GROUPED_PERCENT = 75
# Children of a tree node, and documents of one tree.
FANOUT = 8
TREE_ROWS = 4000
# Parts of the keys that are joined in turn before all of them are.
TURNS = 8
# Shingles in a group at most, on average, when counts are compared: few enough to tell
# near misses apart under a crowded key, and many where few documents meet.
FINE_LOAD, COARSE_LOAD = 2, 16
# Counts compared at a time.
COMPARED = 1 << 23
# Pairs of tree nodes opened at a time.
OPENED = 4096


def size_class(size: int) -> int:
    return int(np.log(max(size, 1)) / np.log(CLASS_GROWTH) + 1e-9)


def content_keys(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Keys of which two sets with ``percent`` of their union in common share one at least.

    The sets differ in at most ``n * (100 - percent) / percent`` shingles, each
    of which changes one group.  So of the keys in ascending order, one more
    than that are enough.
    """
    n = len(shingles)
    differing = n * (100 - percent) // percent
    found = []
    for c in range(size_class(-(-n * percent // 100)), size_class(n) + 1):
        largest = CLASS_GROWTH ** (c + 1) * 100 / percent
        if CLASS_GROWTH**c >= GROUPED_FROM and percent >= GROUPED_PERCENT:
            # Sorted shingles fall into groups side by side.
            group = ((shingles >> np.uint64(32)) * np.uint64(largest / GROUP_LOAD)) >> np.uint64(32)
            starts = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
            keys = np.add.reduceat((shingles ^ (shingles >> np.uint64(31))) * SPREAD, starts)
        else:
            keys = shingles
        keys = (keys + np.uint64(c + 1)) * FOLD
        keys ^= keys >> np.uint64(29)
        found.append(np.partition(keys, differing)[: differing + 1] if len(keys) > differing + 1 else keys)
    return np.concatenate(found)


def group_counts(shingles: np.ndarray, load: int) -> np.ndarray:
    """Number of shingles in each group; there is a power of two of groups, with up to ``load`` shingles on average."""
    groups = 1 << max(3, int(len(shingles) // load).bit_length())
    at = ((shingles >> np.uint64(32)) * np.uint64(groups)) >> np.uint64(32)
    return np.minimum(np.bincount(at.astype(np.int64), minlength=groups), 255).astype(np.uint8)


def folded(counts: np.ndarray, groups: int) -> np.ndarray:
    """The same counts over fewer groups."""
    return counts.reshape(groups, -1).sum(axis=1, dtype=np.uint16).clip(max=255).astype(np.uint8)


def tile_order(counts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sort-tile-recursive order: slabs of like size, in each of them slabs of like first half, then by first quarter."""
    n, groups = counts.shape
    width = max(FANOUT, int(np.ceil(n ** (2 / 3))))
    slab = np.empty(n, np.int64)
    slab[np.argsort(sizes, kind="stable")] = np.arange(n) // width
    half = counts[:, : groups // 2].sum(axis=1)
    inner = np.empty(n, np.int64)
    inner[np.lexsort((half, slab))] = np.arange(n) // max(FANOUT, int(np.ceil(n ** (1 / 3))))
    return np.lexsort((counts[:, : groups // 4].sum(axis=1), inner))


class CountTree:
    """An R-tree of count vectors, packed from documents in tile order.

    Level 0 holds the documents; each node above stands for ``FANOUT`` below it.
    """

    def __init__(self, counts: np.ndarray, sizes: np.ndarray, owners: np.ndarray):
        self.top, self.least, self.low, self.high = [counts], [sizes], [owners], [owners]
        while len(self.top[-1]) > FANOUT:
            cuts = np.arange(0, len(self.top[-1]), FANOUT)
            self.top.append(np.maximum.reduceat(self.top[-1], cuts, axis=0))
            self.least.append(np.minimum.reduceat(self.least[-1], cuts))
            self.low.append(np.minimum.reduceat(self.low[-1], cuts))
            self.high.append(np.maximum.reduceat(self.high[-1], cuts))

    def pairs(self, percent: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Blocks of documents ``a, b`` of different owners that may be similar, and how much they can share.

        The tree is searched depth first, so memory doesn't grow with the number of pairs.
        """
        level = len(self.top) - 1
        a, b, shared = self._possible(level, *np.triu_indices(len(self.top[level])), percent)
        waiting = [(level, a, b, shared)]
        while waiting:
            level, a, b, shared = waiting.pop()
            if not level:
                yield a, b, shared
                continue
            if len(a) > OPENED:
                waiting.append((level, a[OPENED:], b[OPENED:], shared[OPENED:]))
            below = self._children(level - 1, a[:OPENED], b[:OPENED])
            waiting.append((level - 1, *self._possible(level - 1, *below, percent)))

    def _possible(self, level: int, a: np.ndarray, b: np.ndarray, percent: int) -> tuple[np.ndarray, ...]:
        low, high, least, top = self.low[level], self.high[level], self.least[level], self.top[level]
        # Nodes whose documents all have one owner need no look.
        apart = (low[a] != high[b]) | (low[b] != high[a])
        a, b = a[apart], b[apart]
        needed = percent * (least[a] + least[b])
        shared = np.empty(len(a), np.int64)
        step = max(1, COMPARED // top.shape[1])
        for i in range(0, len(a), step):
            shared[i : i + step] = np.minimum(top[a[i : i + step]], top[b[i : i + step]]).sum(axis=1, dtype=np.int64)
        near = shared * (100 + percent) >= needed
        return a[near], b[near], shared[near]

    def _children(self, level: int, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        i, j = np.divmod(np.arange(FANOUT * FANOUT), FANOUT)
        below_a, below_b = (a[:, None] * FANOUT + i).ravel(), (b[:, None] * FANOUT + j).ravel()
        real = (below_a < len(self.top[level])) & (below_b < len(self.top[level])) & (below_a <= below_b)
        if not level:
            real &= below_a != below_b
        return below_a[real], below_b[real]


def met_before(earlier: pa.ChunkedArray) -> np.ndarray:
    """For each row its earlier keys as bits, without those that no other row has."""
    lengths = pc.fill_null(pc.list_value_length(earlier), 0).to_numpy()
    row = np.repeat(np.arange(len(earlier)), lengths)
    _, key, times = np.unique(pc.list_flatten(earlier).to_numpy(), return_inverse=True, return_counts=True)
    place = np.cumsum(times > 1) - 1
    bits = np.zeros((len(earlier), np.count_nonzero(times > 1) // 8 + 1), np.uint8)
    row, key = row[times[key] > 1], place[key[times[key] > 1]]
    np.bitwise_or.at(bits, (row, key >> 3), np.uint8(1) << (key & 7).astype(np.uint8))
    return bits


def first_meeting(bits: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which pairs of rows have no earlier key in common."""
    first = np.empty(len(a), bool)
    step = max(1, COMPARED // bits.shape[1])
    for i in range(0, len(a), step):
        first[i : i + step] = ~(bits[a[i : i + step]] & bits[b[i : i + step]]).any(axis=1)
    return first


def tree_pairs(rows: pa.Table, percent: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Blocks of rows ``a, b`` of one key that may be similar and lie in different components, and how much they can share.

    If the rows tell their earlier keys, a pair that meets under one of those too is left to it.
    """
    bits = met_before(rows["earlier"]) if "earlier" in rows.column_names else None
    vectors = [np.frombuffer(v, np.uint8) for v in rows["counts"].to_pylist()]
    groups = min(map(len, vectors))
    counts = np.stack([v if len(v) == groups else folded(v, groups) for v in vectors])
    owners, slices, sizes = (rows[c].to_numpy() for c in ("component", "slice", "size"))
    order = tile_order(counts, sizes)
    for a, b, shared in CountTree(counts[order], sizes[order], owners[order]).pairs(percent):
        a, b = order[a], order[b]
        # A cell of two slices joins one with the other; pairs within a slice have a cell of their own.
        across = (slices[a] != slices[b]) | (slices.min() == slices.max())
        a, b, shared = a[across], b[across], shared[across]
        if bits is not None:
            first = first_meeting(bits, a, b)
            a, b, shared = a[first], b[first], shared[first]
        yield a, b, shared


def few_pairs(rows: pa.Table, runs: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The same for many keys at once whose documents would fill a single node; ``runs`` tells the keys apart."""
    owners, sizes, vectors = rows["component"].to_numpy(), rows["size"].to_numpy(), rows["counts"].to_pylist()
    pairs = [np.empty((0, 2), np.int64)]
    for k in range(1, min(FANOUT, len(rows))):
        at = np.flatnonzero((runs[k:] == runs[:-k]) & (owners[k:] != owners[:-k]))
        pairs.append(np.column_stack([at, at + k]))
    a, b = np.concatenate(pairs).T
    groups = np.fromiter(map(len, vectors), np.int64, len(vectors))
    width = np.minimum(groups[a], groups[b])
    shared = np.zeros(len(a), np.int64)
    for w in np.unique(width):
        chosen = np.flatnonzero(width == w)
        for i in range(0, len(chosen), max(1, COMPARED // w)):
            part = chosen[i : i + max(1, COMPARED // w)]
            used, at = np.unique(np.r_[a[part], b[part]], return_inverse=True)
            counts = np.stack([folded(np.frombuffer(vectors[u], np.uint8), w) for u in used.tolist()])
            shared[part] = np.minimum(counts[at[: len(part)]], counts[at[len(part) :]]).sum(axis=1, dtype=np.int64)
    near = shared * (100 + percent) >= percent * (sizes[a] + sizes[b])
    return a[near], b[near], shared[near]


def most_alike(a: np.ndarray, b: np.ndarray, likeness: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each id on either side, the pair with its most alike partner."""
    return best_partner(np.r_[a, b], np.r_[b, a], np.r_[likeness, likeness])


def best_partner(one: np.ndarray, other: np.ndarray, likeness: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each id in ``one``, the pair with its most alike partner."""
    order = np.lexsort((other, -likeness, one))
    one, other, likeness = one[order], other[order], likeness[order]
    first = np.flatnonzero(np.r_[True, one[1:] != one[:-1]][: len(one)])
    return one[first], other[first], likeness[first]


def whole_keys(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Rows in which no key is cut, from sorted batches that may cut through one; and where each key begins."""

    def starts(rows: pa.Table) -> np.ndarray:
        new = np.zeros(len(rows) - 1, bool)
        for key in keys:
            values = rows[key].to_numpy()
            new |= values[1:] != values[:-1]
        return np.r_[0, np.flatnonzero(new) + 1]

    held = None
    for batch in batches:
        rows = pa.Table.from_batches([batch] if held is None else [*held.to_batches(), batch])
        if len(rows):
            at = starts(rows)
            if len(at) > 1:
                yield rows.slice(0, at[-1]), at[:-1]
            held = rows.slice(at[-1])
    if held is not None:
        yield held, np.array([0])


def points(docs: DataFrame, words: int, percent: int, only: np.ndarray | None = None) -> DataFrame:
    """``doc_id, n_shingles, set_key, keys, fine, coarse`` of every document: keys to meet under, and group counts; no key without words.

    With ``only``, a bit table of ids, just the documents in it.
    """

    shared = docs.sparkSession.sparkContext.broadcast(only)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            if shared.value is not None:
                batch = batch.filter(pa.array(among(shared.value, batch.column(0).to_numpy())))
            for start in range(0, len(batch), 512):
                part = batch.slice(start, 512)
                sets = [shingle_set(hashes, text.as_py() or b"", words) for text in part.column(1)]
                columns = [
                    part.column(0),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], pa.binary()),
                    pa.array([content_keys(s, percent).view(np.int64) if len(s) else [] for s in sets], pa.list_(pa.int64())),
                ]
                columns += [pa.array([group_counts(s, load).tobytes() for s in sets], pa.binary()) for load in (FINE_LOAD, COARSE_LOAD)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "set_key", "keys", "fine", "coarse"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(build, "doc_id long, n_shingles long, set_key binary, keys array<long>, fine binary, coarse binary")


def meetings(texts: DataFrame) -> DataFrame:
    """``key, doc_id`` for keys that several documents may have.

    The rows of one key may be dealt over several tasks, so the first and last
    key of a task always stay.
    """

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, last = None, None
        for batch in batches:
            if not len(batch):
                continue
            # With the last row of the batch before, whose key may go on here.
            part = pa.Table.from_batches([batch] if last is None else [last, batch])
            keys = part["key"].to_numpy()
            first = keys[0] if first is None else first
            alike = keys[1:] == keys[:-1]
            chosen = np.r_[False, alike] | np.r_[alike, False] | (keys == first) | (keys == keys[-1])
            chosen[0] &= last is None
            last = batch.slice(len(batch) - 1)
            yield pa.RecordBatch.from_arrays([pa.array(part[c].to_numpy()[chosen]) for c in ("key", "doc_id")], ["key", "doc_id"])

    keyed = texts.select(F.explode("keys").alias("key"), "doc_id")
    return keyed.repartitionByRange("key", "doc_id").sortWithinPartitions("key", "doc_id").mapInArrow(meet, "key long, doc_id long")


def sets_of(docs: DataFrame, pairs: DataFrame, words: int) -> DataFrame:
    """``doc_id, shingles`` (whole sets) of the documents in ``pairs``, and perhaps some others.

    Tasks know the documents from a bit table, so the texts aren't shuffled.
    """
    shared = docs.sparkSession.sparkContext.broadcast(bit_table(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")), "doc_id"))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            wanted = batch.filter(pa.array(among(shared.value, batch.column(0).to_numpy())))
            for start in range(0, len(wanted), 256):
                part = wanted.slice(start, 256)
                sets = [shingle_set(hashes, text.as_py() or b"", words).view(np.int64) for text in part.column(1)]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(sets, pa.list_(pa.int64()))], ["doc_id", "shingles"])

    texts = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(build, "doc_id long, shingles array<long>")


def short_key() -> Column:
    """The upper half of a key."""
    return F.shiftright("key", 32).cast("int")


def open_cells(met: DataFrame, vectors: DataFrame, groups: DataFrame, once: bool = False) -> DataFrame:
    """The documents of each key that joins different components, with their counts, dealt out and sorted by key.

    With ``once``, documents of a crowded key also tell under which lesser crowded keys they
    meet others: near misses share many keys, and need a look under the first one only.
    """
    of = groups.select(F.col("node").alias("doc_id"), "component")
    owned = stored(met.join(of, "doc_id", "left").select("key", "doc_id", F.coalesce("component", "doc_id").alias("component")), "owned-keys")
    # Keys whose documents are all linked already have nothing left to join.
    open_keys = (
        owned.groupBy("key")
        .agg(F.count(F.lit(1)).alias("rows"), F.min("component").alias("low"), F.max("component").alias("high"))
        .where("low < high")
        .select("key", (F.col("rows") > FANOUT).alias("crowded"), F.ceil(F.col("rows") / TREE_ROWS).cast("int").alias("slices"))
    )
    # A key with very many documents is cut into slices, and every two slices meet in a cell.
    sliced = owned.join(open_keys, "key").withColumn("slice", F.pmod(F.xxhash64("doc_id"), F.col("slices")).cast("int"))
    cells = sliced.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("slices") - 1))).select(
        "key", F.least("slice", "other").alias("i"), F.greatest("slice", "other").alias("j"), "slice", "doc_id", "component", "crowded"
    )
    if once:
        # Half of each key is enough to name it, as long as no other crowded key has the same half:
        # pairs that meet under those are just listed again.
        named = open_keys.where("crowded").groupBy(short_key().alias("short")).agg(F.min("key").alias("key"), F.count(F.lit(1)).alias("keys"))
        named = named.where("keys = 1").select("key", "short")
        # A document has a bounded number of keys.
        under = owned.join(named, "key").groupBy("doc_id").agg(F.collect_set("short").alias("under"))
        vectors = vectors.join(under, "doc_id", "left")
    counted = cells.join(vectors, "doc_id").withColumn("counts", F.when(F.col("crowded"), F.col("fine")).otherwise(F.col("coarse")))
    if once:
        earlier = F.when(F.col("crowded"), F.filter("under", lambda short: short < short_key()))
        counted = counted.withColumn("earlier", earlier).drop("under")
    return counted.drop("fine", "coarse", "crowded").repartition("key", "i", "j").sortWithinPartitions("key", "i", "j")


def tree_join(cells: DataFrame, percent: int, best: bool) -> DataFrame:
    """``a, b, likeness`` of the documents in each cell that can overlap enough by their counts.

    With ``best``, of each document only the pair with its most alike partner.
    """

    def batch(pairs: tuple[np.ndarray, ...]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(list(map(pa.array, pairs)), ["a", "b", "likeness"])

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, starts in whole_keys(batches, ["key", "i", "j"]):
            sizes, ids = rows["size"].to_numpy(), rows["doc_id"].to_numpy()
            lengths = np.diff(np.r_[starts, len(rows)])

            def pairs(at: np.ndarray, found: tuple[np.ndarray, ...]) -> tuple[np.ndarray, ...]:
                a, b, shared = at[found[0]], at[found[1]], found[2]
                a, b, likeness = ids[a], ids[b], shared / (sizes[a] + sizes[b])
                return most_alike(a, b, likeness) if best else (a, b, likeness)

            few = np.flatnonzero(np.repeat(lengths <= FANOUT, lengths))
            if len(few):
                runs = np.repeat(np.arange(len(starts)), lengths)[few]
                yield batch(pairs(few, few_pairs(rows.take(few), runs, percent)))
            for start, length in zip(starts[lengths > FANOUT].tolist(), lengths[lengths > FANOUT].tolist(), strict=True):
                at, chosen = np.arange(start, start + length), None
                for found in tree_pairs(rows.slice(start, length), percent):
                    block = pairs(at, found)
                    if not best:
                        yield batch(block)
                    else:
                        chosen = block if chosen is None else best_partner(*map(np.concatenate, zip(chosen, block, strict=True)))
                if chosen is not None:
                    yield batch(chosen)

    return cells.mapInArrow(join, "a long, b long, likeness double")


def link_all(docs: DataFrame, texts: DataFrame, words: int, percent: int, groups: DataFrame | None = None) -> DataFrame:
    """``node, component`` of every linked document among ``texts``, which come from :func:`points` with a set each.

    ``groups`` are components that are known already; they take up the new links.
    """
    met = stored(meetings(texts), "meetings")
    vectors = stored(texts.select("doc_id", F.col("n_shingles").alias("size"), "fine", "coarse").dropDuplicates(["doc_id"]), "count-vectors")
    if groups is None:
        groups = docs.sparkSession.createDataFrame([], "node long, component long")

    def links_among(pairs: DataFrame) -> DataFrame:
        pairs = stored(pairs, "possible-pairs")
        return stored(confirmed(pairs, sets_of(docs, pairs, words), percent), "links")

    # Each document is held against its most alike partner, under a part of the keys at a time,
    # until that links few more; most documents of a large group are in one component then.
    turn, held = F.pmod(F.xxhash64("key"), F.lit(TURNS)), vectors.count()
    for k in range(TURNS):
        near = tree_join(open_cells(met.where(turn == k), vectors, groups), percent, best=True)
        links = links_among(near.groupBy("a").agg(F.max_by("b", F.struct("likeness", "b")).alias("b")))
        groups = components(joined(groups, links))
        if links.count() * 100 <= held:
            break
    rest = tree_join(open_cells(met, vectors, groups, once=True), percent, best=False).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    return components(joined(groups, links_among(rest.distinct())))


def linked_documents(docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """``doc_id, n_shingles, component_id`` of every document.

    Two documents are linked if ``100 * shared >= percent * union`` holds for
    their sets of ``words``-word shingles, A-Z in lower case; a text of fewer
    words is one shingle as a whole.  The component is the least ``doc_id`` that
    links lead to.  A document without words (or a NULL text) has no shingle and
    no link.  Rows that repeat a ``doc_id`` are one document, and a row without
    an id belongs to the component of the documents with the same words.
    """
    everything = stored(points(docs, words, percent), "points")
    texts = everything.where("set_key IS NOT NULL AND doc_id IS NOT NULL")
    chosen = stored(texts.groupBy("set_key").agg(F.min("doc_id").alias("doc_id")), "distinct-sets")
    groups = link_all(docs, texts.join(chosen, ["set_key", "doc_id"], "left_semi"), words, percent)
    owner = chosen.join(groups, chosen.doc_id == groups.node, "left").select("set_key", F.coalesce("component", "doc_id").alias("component_id"))
    return everything.join(owner, "set_key", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
