"""Tell the languages of documents, including documents that mix several.

Each language has a model of byte trigrams.  A document is seen as a mixture:
expectation-maximisation estimates which share of its words comes from which
language.  A language stays in the mixture only if it raises the likelihood by
more than a penalty that grows with the logarithm of the document's length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillflow.llm.tables import uniform
from tillflow.llm.token_pieces import slices
from tillflow.llm.word_features import WordRows, ngram_buckets, text_sums

BUCKETS = 1 << 16
# Documents that each language's model is learned from, about.
LEARNED_PER_LANGUAGE = 2000
UNDETERMINED = "und"
# Neighbouring trigrams share two bytes, so their evidence counts a third.
EVIDENCE = 1 / 3
PENALTY = 2.0


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    log_probability: np.ndarray  # bucket x language


def learn(labelled: DataFrame, per_language: int = LEARNED_PER_LANGUAGE) -> LanguageModel:
    """Trigram models from ``doc_id, text, lang``; rows without text or language teach nothing.

    A language with more than ``per_language`` documents is learned from about
    so many, chosen by a hash of the id.
    """
    known = labelled.where("text IS NOT NULL AND lang IS NOT NULL")
    sizes = {r.lang: r.n for r in known.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    names = sorted(sizes)
    if not names:
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32))
    share = F.element_at(F.create_map(*[F.lit(x) for name in names for x in (name, per_language / sizes[name])]), F.col("lang"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                words = text.as_py().lower().split()
                if words:
                    found, _ = ngram_buckets(words, BUCKETS)
                    counts[lang] = counts.get(lang, 0) + np.bincount(found, minlength=BUCKETS)
        for lang, table in counts.items():
            at = np.flatnonzero(table)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(at)), pa.array(at), pa.array(table[at])], ["lang", "bucket", "n"])

    sample = known.where(uniform("doc_id", 5) < share).select("lang", F.col("text").cast("binary").alias("text"))
    counted = (
        sample.repartition(8)
        .mapInArrow(count, "lang string, bucket long, n long")
        .groupBy("lang", "bucket")
        .agg(F.sum("n").alias("n"))
        .toPandas()
    )
    table = np.full((BUCKETS, len(names)), 0.1)
    table[counted["bucket"], [names.index(x) for x in counted["lang"]]] += counted["n"]
    return LanguageModel(names, np.log(table / table.sum(axis=0)).astype(np.float32))


def mixtures(evidence: np.ndarray, sizes: np.ndarray, rounds: int = 8) -> np.ndarray:
    """Share of each language in each text, from the log-likelihood of every word in every language."""
    languages = evidence.shape[1]
    top = evidence.max(axis=1, keepdims=True)
    likelihood = np.exp(evidence - top)
    owner = np.repeat(np.arange(len(sizes)), sizes)

    def fit(shares: np.ndarray, words: np.ndarray, of: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Shares after some rounds from a start, and the log-likelihood they reach."""
        for _ in range(rounds):
            parts = words * shares[of]
            parts /= parts.sum(axis=1, keepdims=True)
            shares = text_sums(parts, counts) / np.maximum(counts, 1)[:, None]
            shares = np.where(shares > 1e-6, shares, 0).astype(np.float32)
            shares /= np.maximum(shares.sum(axis=1, keepdims=True), 1e-9)
        return shares, text_sums(np.log((words * shares[of]).sum(axis=1) + 1e-30), counts)

    # One language alone is enough for most texts.
    alone = text_sums(np.maximum(evidence - top, -60), sizes)
    shares = np.eye(languages, dtype=np.float32)[alone.argmax(axis=1)]
    reached = alone.max(axis=1)
    penalty = PENALTY * np.log(np.maximum(sizes, 2))
    open_texts = np.flatnonzero(-reached > penalty)  # a mixture reaches 0 at best
    while len(open_texts) and languages > 1:
        chosen = np.isin(owner, open_texts)
        counts, words = sizes[open_texts], likelihood[chosen]
        of = np.repeat(np.arange(len(open_texts)), counts)
        now = shares[open_texts]
        # Try the language that explains best what the present ones explain badly.
        missing = text_sums(words / ((words * now[of]).sum(axis=1, keepdims=True) + 1e-9), counts)
        extra = np.where(now > 0, -1, missing).argmax(axis=1)
        rows = np.arange(len(open_texts))
        more = (now > 0) | (np.arange(languages) == extra[:, None])
        tried, likely = fit((more / more.sum(axis=1, keepdims=True)).astype(np.float32), words, of, counts)
        better = (likely - reached[open_texts] > penalty[open_texts]) & (now[rows, extra] == 0)
        shares[open_texts[better]] = tried[better]
        reached[open_texts[better]] = likely[better]
        open_texts = open_texts[better & (more.sum(axis=1) < languages)]
    return shares


TOLD = T.StructType().add("lang_pred", "string").add("score", "double").add("languages", T.ArrayType(T.StringType()))
# Characters of the texts that are judged together, about.
RUN_CHARACTERS = 1_000_000


def told(text: str, model: LanguageModel) -> Column:
    """What :func:`identify` says of the text column, as one struct.

    Only the text goes to Python, in batches; the other columns of the table stay where they are.
    """
    shared = SparkSession.active().sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        names, table = shared.value.languages, shared.value.log_probability * EVIDENCE

        def score(words: list[bytes]) -> np.ndarray:
            found, starts = ngram_buckets(words, BUCKETS)
            return np.add.reduceat(table[found], starts, axis=0)

        rows = WordRows(len(names), score)
        for batch in batches:
            best, share, mixed = [], [], []
            for run in slices((text.as_py() or b"" for text in batch), RUN_CHARACTERS):
                at, sizes = rows.of([text.lower().split() for text in run])
                shares = mixtures(rows.rows[at], sizes)
                known = sizes > 0
                best += [names[b] if ok else UNDETERMINED for b, ok in zip(shares.argmax(axis=1), known, strict=True)]
                share.append(np.where(known, shares.max(axis=1), 0.0))
                mixed += [[names[i] for i in np.flatnonzero(s)] if ok else [] for s, ok in zip(shares, known, strict=True)]
            scores = pa.array(np.concatenate([*share, np.empty(0)]), pa.float64())
            yield pa.StructArray.from_arrays([pa.array(best, pa.string()), scores, pa.array(mixed, pa.list_(pa.string()))], TOLD.names)

    # Marked so that a filter on the result doesn't make Spark judge every text twice.
    judge = F.arrow_udf(predict, TOLD).asNondeterministic()
    return judge(F.when(F.col(text).rlike(r"\p{L}"), F.col(text).cast("binary")))


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, lang_pred, score, languages`` of every document.

    The prediction is the language with the largest share, ``score`` that
    share, and ``languages`` all that the text mixes.  Without a letter, or
    without a model, the language is undetermined and the score 0.
    """
    if not model.languages:
        nothing = F.array().cast("array<string>")
        return docs.select("doc_id", F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"), nothing.alias("languages"))
    return docs.select("doc_id", told("text", model).alias("_told")).select("doc_id", "_told.*")


def fold(doc_id: str, folds: int) -> Column:
    """The part of a fixed split that a document belongs to, by its id."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % folds


def predicted_languages(docs: DataFrame, folds: int = 4, held_out: int = 2) -> DataFrame:
    """Learn from all folds but one and predict every document: ``doc_id, held_out, lang_pred, score, languages``."""
    model = learn(docs.where(fold("doc_id", folds) != held_out))
    return identify(docs, model).select(
        "doc_id", (fold("doc_id", folds) == held_out).alias("held_out"), "lang_pred", "score", "languages"
    )


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The documents whose language can be told, with that language as their ``lang``.

    Documents without text, or without a letter in it, go.  Without a model no
    language can be told, and ``lang`` stays as it is.
    """
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    judged = docs.withColumn("_told", told("text", model)).where(F.col("_told.lang_pred") != UNDETERMINED)
    return judged.withColumn("lang", F.col("_told.lang_pred")).select(*docs.columns)
