"""Find phrases whose words stand together more often than chance would have it.

The counts of all phrases up to a given length are those of the nodes of a
suffix tree cut off at that depth.  The tree is never held as a whole.  The
beginnings of phrases are grouped so that each group fits a task's memory: all
suffixes, cut off at the depth, are put in order and dealt out in ranges.  A task
builds the subtrees of its range alone and reads a phrase's count from the total
of the leaves below it.  A beginning that is too common for one range runs over
several, which add up.

A phrase is no more common than any two words in it.  So words are counted first,
then pairs of common words, and only suffixes that begin with two common pairs
are put in order, up to where the next pair is rare.  Tasks know common words and
pairs from a bit table of fixed size, which lets some rare ones through and never
holds back a common one.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillflow.llm.bit_table import among, bit_table
from tillflow.llm.tables import stored
from tillflow.llm.token_pieces import slices
from tillflow.llm.word_hashes import FOLD, SPREAD, WordHashes

LONGEST = 5
LEAST_COUNT = 100
# A phrase goes if a longer one accounts for so many per cent of its occurrences.
ABSORBED_PERCENT = 100
REPORTED = 2000
NO_LANGUAGE = "und"
# Characters of the texts that are counted together, and distinct words that a task counts at a time.
RUN_CHARACTERS = 4_000_000
COUNTED_WORDS = 500_000

# Phrases don't reach over these marks and line ends.
_BREAK = re.compile(rb"[.,;:!?\n-\r]+")
# Stands for a break between words; no text in UTF-8 holds this byte.
_MARK = b"\xff"
_DEPTHS = [f"w{i}" for i in range(1, LONGEST + 1)]


def word_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[bytes]]]:
    """Language and words of runs of texts, A-Z in lower case, with a mark wherever a phrase must end."""
    for batch in batches:
        langs, texts = batch.column(0).to_pylist(), (text.as_py() for text in batch.column(1))
        done = 0
        for run in slices(texts, RUN_CHARACTERS):
            of: dict[str, list[bytes]] = {}
            for lang, text in zip(langs[done : done + len(run)], run, strict=True):
                of.setdefault(lang, []).append(text)
            done += len(run)
            for lang, held in of.items():
                yield lang, _BREAK.sub(b" \xff ", b"\n".join(held).lower()).split()


def count_words(texts: DataFrame) -> DataFrame:
    """``lang, hash, word, n`` of every word."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, Counter[bytes]] = {}

        def rows() -> Iterator[pa.RecordBatch]:
            hashes = WordHashes()
            for lang, found in counts.items():
                found.pop(_MARK, None)
                words = list(found)
                columns = [pa.array([lang] * len(words)), pa.array(hashes.of(words).view(np.int64)), pa.array(words, pa.binary()), pa.array(found.values(), pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "hash", "word", "n"])
            counts.clear()

        for lang, words in word_lists(batches):
            counts.setdefault(lang, Counter()).update(words)
            if sum(map(len, counts.values())) > COUNTED_WORDS:
                yield from rows()
        yield from rows()

    found = texts.mapInArrow(count, "lang string, hash long, word binary, n long")
    return found.groupBy("lang", "hash", "word").agg(F.sum("n").alias("n"))


def pair_hashes(lang: str, hashes: np.ndarray) -> np.ndarray:
    """A hash of each word and the one after it, different in every language."""
    seed = np.uint64(WordHashes()[lang.encode()])
    mixed = (hashes[:-1] ^ (hashes[:-1] >> np.uint64(29)) ^ seed) * SPREAD + hashes[1:]
    mixed = (mixed ^ (mixed >> np.uint64(32))) * FOLD
    return mixed ^ (mixed >> np.uint64(29))


def _common_words(texts: DataFrame, words: np.ndarray, output: Callable, schema: str) -> DataFrame:
    """Apply ``output(lang, hashes, common)`` to runs of words; ``common`` tells common words from rare ones and marks."""
    shared = texts.sparkSession.sparkContext.broadcast(words)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        mark = np.uint64(hashes[_MARK])
        for lang, found in word_lists(batches):
            sequence = hashes.of(found)
            if len(sequence) > 1:
                yield output(lang, sequence, among(shared.value, sequence) & (sequence != mark))

    return texts.mapInArrow(run, schema)


def count_pairs(texts: DataFrame, words: np.ndarray) -> DataFrame:
    """``lang, w1, w2, n`` of every pair of common words that stand side by side."""

    def pairs(lang: str, sequence: np.ndarray, common: np.ndarray) -> pa.RecordBatch:
        at = np.flatnonzero(common[:-1] & common[1:])
        _, first, n = np.unique(pair_hashes(lang, sequence)[at], return_index=True, return_counts=True)
        left, right = sequence[at[first]], sequence[at[first] + 1]
        return pa.RecordBatch.from_arrays([pa.array([lang] * len(n), pa.string()), *(pa.array(w.view(np.int64)) for w in (left, right)), pa.array(n)], ["lang", "w1", "w2", "n"])

    found = _common_words(texts, words, pairs, "lang string, w1 long, w2 long, n long")
    return found.groupBy("lang", "w1", "w2").agg(F.sum("n").alias("n"))


def hashed_pairs(pairs: DataFrame) -> DataFrame:
    """The ``hash`` by which tasks know each pair."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = np.column_stack([batch.column(i).to_numpy().view(np.uint64) for i in (1, 2)])
            found = [pair_hashes(lang, both)[0] for lang, both in zip(batch.column(0).to_pylist(), words, strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array(np.array(found, np.uint64).view(np.int64))], ["hash"])

    return pairs.select("lang", "w1", "w2").mapInArrow(hashed, "hash long")


def suffixes(texts: DataFrame, words: np.ndarray, pairs: np.ndarray) -> DataFrame:
    """``lang, w1 .. w5, n``: the words from each place on, as far as common pairs go, and how often a run of texts has them.

    Places after the end of a suffix hold 0.
    """
    shared = texts.sparkSession.sparkContext.broadcast(pairs)

    def cut(lang: str, sequence: np.ndarray, common: np.ndarray) -> pa.RecordBatch:
        goes_on = common[:-1] & common[1:]
        goes_on &= among(shared.value, pair_hashes(lang, sequence))
        # A pair that stands alone has been counted already.
        starts = np.flatnonzero(goes_on[:-1] & goes_on[1:])
        padded, goes_on = np.r_[sequence, np.zeros(LONGEST, np.uint64)], np.r_[goes_on, np.zeros(LONGEST, bool)]
        rows, alive = np.zeros((len(starts), LONGEST), np.uint64), np.ones(len(starts), bool)
        for depth in range(LONGEST):
            alive = alive & (goes_on[starts + depth - 1] if depth else True)
            rows[alive, depth] = padded[starts[alive] + depth]
        distinct, n = np.unique(rows.view(f"V{8 * LONGEST}").ravel(), return_counts=True)
        columns = distinct.view(np.int64).reshape(-1, LONGEST).T
        return pa.RecordBatch.from_arrays([pa.array([lang] * len(n), pa.string()), *map(pa.array, columns.copy()), pa.array(n)], ["lang", *_DEPTHS, "n"])

    return _common_words(texts, words, cut, f"lang string, {', '.join(f'{w} long' for w in _DEPTHS)}, n long")


def subtree_counts(ordered: DataFrame, least: int) -> DataFrame:
    """``lang, words, n`` of the phrases of three words or more that are common in a range of ordered suffixes.

    A phrase at either end of a range may go on beyond it, so its part is always given.
    """

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            levels = np.column_stack([batch.column(c).to_numpy() for c in range(1, LONGEST + 1)])
            langs = batch.column(0).dictionary_encode()
            n, known = batch.column(LONGEST + 1).to_numpy(), langs.indices.to_numpy()
            new = np.r_[True, known[1:] != known[:-1]]
            new[1:] |= (levels[1:, :2] != levels[:-1, :2]).any(axis=1)
            for depth in range(3, LONGEST + 1):
                new[1:] |= levels[1:, depth - 1] != levels[:-1, depth - 1]
                starts = np.flatnonzero(new)
                totals = np.add.reduceat(n, starts)
                chosen = totals >= least
                chosen[[0, -1]] = True
                chosen &= levels[starts, depth - 1] != 0
                phrases = levels[starts[chosen], :depth]
                lists = pa.ListArray.from_arrays(np.arange(0, phrases.size + 1, depth, dtype=np.int32), phrases.ravel())
                yield pa.RecordBatch.from_arrays([langs.take(pa.array(starts[chosen])).cast(pa.string()), lists, pa.array(totals[chosen])], ["lang", "words", "n"])

    return ordered.mapInArrow(build, "lang string, words array<long>, n long")


def common_phrases(docs: DataFrame, least: int = LEAST_COUNT) -> tuple[DataFrame, DataFrame]:
    """Common phrases as ``lang, words, a`` (word hashes and count), and all words as ``lang, hash, word, n``."""
    lang = F.coalesce(F.col("lang"), F.lit(NO_LANGUAGE)).alias("lang")
    texts = docs.where("text IS NOT NULL").select(lang, F.col("text").cast("binary").alias("text"))
    words = stored(count_words(texts), "word-counts")
    common = words.where(F.col("n") >= least)
    word_bits = bit_table(common, "hash")
    pairs = stored(count_pairs(texts, word_bits).where(F.col("n") >= least), "common-pairs")
    cut = stored(suffixes(texts, word_bits, bit_table(hashed_pairs(pairs), "hash")), "suffixes")
    ordered = cut.repartitionByRange("lang", *_DEPTHS).sortWithinPartitions("lang", *_DEPTHS)
    found = subtree_counts(ordered, least).groupBy("lang", "words").agg(F.sum("n").alias("a")).where(F.col("a") >= least)
    singles = common.select("lang", F.array("hash").alias("words"), F.col("n").alias("a"))
    doubles = pairs.select("lang", F.array("w1", "w2"), "n")
    return stored(found.union(doubles).union(singles), "common-phrases"), words


def collocations(docs: DataFrame, least: int = LEAST_COUNT, reported: int = REPORTED, absorbed: int = ABSORBED_PERCENT) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score`` of the strongest phrases of each language.

    ``a`` counts the phrase, ``l`` and ``r`` its two parts at the weakest cut,
    and ``n`` all words of the language; the score is ``1000 * a * n / (l * r)``,
    rounded down.  A phrase has 2 to 5 words and occurs ``least`` times or more.
    It goes if a longer phrase around it accounts for ``absorbed`` per cent of its
    occurrences.  A NULL text has no words, and documents without a language
    share one of their own, ``und``.
    """
    phrases, words = common_phrases(docs, least)
    longer = phrases.where(F.size("words") > 1)
    inner = (
        phrases.where(F.size("words") > 2)
        .select("lang", F.explode(F.array(F.expr("slice(words, 1, size(words) - 1)"), F.expr("slice(words, 2, size(words) - 1)"))).alias("words"), "a")
        .groupBy("lang", "words")
        .agg(F.max("a").alias("around"))
    )
    kept = longer.join(inner, ["lang", "words"], "left").where(F.coalesce(F.col("around") * 100 < F.col("a") * absorbed, F.lit(True))).drop("around")
    cuts = kept.withColumn("k", F.explode(F.expr("sequence(1, size(words) - 1)"))).select(
        "*", F.expr("slice(words, 1, k)").alias("left"), F.expr("slice(words, k + 1, size(words) - k)").alias("right")
    )
    part = phrases.withColumnRenamed("words", "part")
    of_left = part.select("lang", F.col("part").alias("left"), F.col("a").alias("l"))
    of_right = part.select("lang", F.col("part").alias("right"), F.col("a").alias("r"))
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    # Decimals hold the products, which may pass 64 bits.
    score = F.expr("(cast(1000 * a AS decimal(19,0)) * cast(n AS decimal(19,0))) div (cast(l AS decimal(19,0)) * cast(r AS decimal(19,0)))")
    scored = cuts.join(of_left, ["lang", "left"]).join(of_right, ["lang", "right"]).join(totals, "lang").withColumn("score", score)
    weakest = scored.groupBy("lang", "words", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    spelled = (
        weakest.select("*", F.posexplode("words").alias("at", "hash"))
        .join(words.select("lang", "hash", "word"), ["lang", "hash"])
        .groupBy("lang", "words", "a", "n", "cut")
        .agg(F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("at", "word"))), lambda w: w["word"].cast("string")), " ").alias("phrase"))
    )
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = spelled.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= reported)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
