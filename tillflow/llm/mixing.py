"""Mix the sources of a corpus to target weights.

Each source gets a target number of words in proportion to its weight.  A
document is repeated as often as its source's target asks: the whole part of
the rate always, the fraction as the chance of one more copy, drawn from a hash
of the document's id.  No source is repeated more than ``max_repeats`` times;
what it cannot fill goes to the other sources by weight.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillflow.llm.tables import stored, uniform, word_count

MAX_REPEATS = 3


def source_sizes(docs: DataFrame) -> DataFrame:
    """Words per source: ``source, source_size``.  A NULL source is a source of its own."""
    return docs.groupBy("source").agg(F.sum(word_count(F.col("text"))).alias("source_size"))


def cycled_weights(sizes: DataFrame, weights: tuple[float, ...] = (1.0, 2.0, 3.0)) -> DataFrame:
    """Give the sources, in name order with NULL last, the weights in turn."""
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    return sizes.withColumn("weight", F.get(cycle, turn % len(weights)))


def source_targets(weighted: DataFrame, share: float = 1.0, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Add ``target`` (words) and ``rate`` (copies per document) to each source.

    ``share`` of all words is dealt out by weight.  Sources are taken in the
    order in which they reach their limit of ``max_repeats`` times their size:
    one whose fair part of what is left exceeds the limit stops there, and the
    rest is shared among the others.  A source without words gets 0.  The table
    has one row per source, so the running sums need no distribution.
    """
    limit = F.col("source_size") * F.lit(float(max_repeats))
    before = Window.orderBy((F.col("limit") / F.col("weight")), F.col("source").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    everything = Window.partitionBy()

    def total(value, window):
        return F.coalesce(F.sum(value).over(window), F.lit(0.0))

    staged = (
        weighted.withColumn("limit", limit)
        .withColumn("words", total(F.col("source_size") * F.lit(float(share)), everything))
        .withColumn("weights", total(F.col("weight"), everything))
        .withColumn(
            "part",
            F.col("weight")
            * (F.col("words") - total(F.col("limit"), before))
            / (F.col("weights") - total(F.col("weight"), before)),
        )
        .withColumn("full", F.col("limit") <= F.col("part"))
    )
    open_weight = total(F.when(~F.col("full"), F.col("weight")), everything)
    left = F.col("words") - total(F.when(F.col("full"), F.col("limit")), everything)
    target = F.when(F.col("full"), F.col("limit")).otherwise(F.try_divide(F.col("weight") * left, open_weight))
    return staged.withColumn("target", target).select(
        "source",
        "source_size",
        "weight",
        "target",
        F.coalesce(F.try_divide(F.col("target"), F.col("source_size")), F.lit(0.0)).alias("rate"),
    )


def copies(docs: DataFrame, targets: DataFrame, seed: int = 17) -> DataFrame:
    """Add a struct ``_mix`` with ``source_size``, ``target`` and ``copies`` to every document.

    The extra copy depends on the id and the seed alone, so a rerun takes the
    same documents; rows that repeat an id share its draw.  The document's own
    columns keep their values, whatever their names.
    """
    extra = uniform("doc_id", seed) < F.col("_of.rate") - F.floor("_of.rate")
    rates = targets.select(F.col("source").alias("_source"), F.struct("source_size", "target", "rate").alias("_of"))
    number = (F.floor("_of.rate") + extra.cast("long")).alias("copies")
    return (
        docs.join(rates, F.col("source").eqNullSafe(F.col("_source")), "left")
        .withColumn("_mix", F.struct("_of.source_size", "_of.target", number))
        .drop("_source", "_of")
    )


def mix(docs: DataFrame, seed: int = 17) -> DataFrame:
    """The mixed corpus: every document as many times as its source's rate says."""
    targets = stored(source_targets(cycled_weights(source_sizes(docs))), "mixing-targets")
    taken = copies(docs, targets, seed).where("_mix.copies > 0")
    return taken.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_mix.copies").cast("int")))).select(*docs.columns)


def mixing_plan(docs: DataFrame, seed: int = 17) -> DataFrame:
    """What the mix takes of every document: ``doc_id, size, source_size, target, taken``."""
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    targets = stored(source_targets(cycled_weights(source_sizes(docs))), "mixing-targets")
    taken = (F.col("size") * F.col("_mix.copies")).alias("taken")
    return copies(sized, targets, seed).select(
        "doc_id", "size", "_mix.source_size", "_mix.target", taken, "source", "_mix.copies"
    )
