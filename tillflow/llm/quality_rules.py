"""Judge documents by rules that vote, weighed by how reliable each turns out to be.

Each rule says good, bad or nothing.  No labels are needed: expectation-
maximisation over all documents finds how each rule votes on good and on bad
ones from how the rules agree with each other, and every document gets the probability that it is
good.  Everything is column expressions, so the work stays in the JVM.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.llm.tables import WORD, stored

WINDOW = 8
LEAST_WORDS = 20
MOST_REPEATED_PERCENT = 30
KEPT_PROBABILITY = 0.5


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _covered_words(hashes: Column) -> Column:
    """Words in windows whose hash occurs twice or more, each word once."""

    def twice(ordered: Column) -> Column:
        def at(x: Column, i: Column) -> Column:
            same = x["hash"].eqNullSafe(F.get(ordered, i + 1)["hash"]) | x["hash"].eqNullSafe(F.get(ordered, i - 1)["hash"])
            return F.when(same, x["at"])

        return F.sort_array(F.filter(F.transform(ordered, at), lambda p: p.isNotNull()))

    def add(state: Column, start: Column) -> Column:
        new = F.least(F.lit(WINDOW), start + WINDOW - state["end"])
        return F.struct((start + WINDOW).alias("end"), (state["words"] + new).alias("words"))

    pairs = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
    nothing = F.struct(F.lit(0).alias("end"), F.lit(0).alias("words"))
    return F.aggregate(_let(pairs, twice), nothing, add, lambda s: s["words"])


def measured(docs: DataFrame) -> DataFrame:
    """``doc_id`` and what the rules look at; a NULL text has no words."""
    text = F.coalesce(F.col("text"), F.lit(""))
    words = docs.select("doc_id", text.alias("text"), F.regexp_extract_all(text, F.lit(WORD), F.lit(0)).alias("words"))
    starts = F.when(F.size("words") >= WINDOW, F.sequence(F.lit(1), F.size("words") - WINDOW + 1)).otherwise(F.array().cast("array<int>"))
    windows = words.withColumn("windows", F.transform(starts, lambda i: F.xxhash64(F.slice("words", i, WINDOW)))).withColumn(
        "lines", F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD))
    )
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": F.regexp_count("text", F.lit(r"[#*$%&|<>]")),
        "n_symbol_words": F.size(F.filter("words", lambda word: word.rlike(r"[#*$%&|<>]"))),
        "n_letters": F.length(F.regexp_replace("text", r"[^\p{L}\p{M}]+", "")),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_copied_chars": F.length(F.array_join("lines", "")) - F.length(F.array_join(F.array_distinct("lines"), "")),
        "n_repeat_words": F.when(repeats, _covered_words(F.col("windows"))).otherwise(0),
        "n_lines": F.size("lines"),
        "n_capitals": F.regexp_count("text", F.lit(r"\p{Lu}")),
        "n_calls": F.regexp_count("text", F.lit(r"[!?]{2}")),
    }
    return windows.select("doc_id", *[c.cast("long").alias(name) for name, c in counts.items()])


def rules() -> dict[str, Column]:
    """Votes: 1 good, 0 bad, NULL no opinion.

    Most rules know one fault and are silent without it.  Several rules look at
    the same fault from different sides, so a real fault shows in their
    agreement, and a harmless mark only in a single vote: the bars of a table add
    up to many symbols, but most words stay free of them.
    """

    def vote(bad: str, good: str = "false") -> Column:
        return F.when(F.expr(bad), 0).when(F.expr(good), 1)

    return {
        "word_length": vote("word_chars < 2 * n_words OR word_chars > 14 * n_words", "word_chars BETWEEN 3 * n_words AND 10 * n_words"),
        "repeated_words": vote("4 * n_repeat_words > n_words"),
        "repeated_lines": vote("2 * n_dup_lines > n_lines"),
        "line_copies": vote("10 * n_dup_lines > 3 * n_lines"),
        "copied_text": vote("8 * n_copied_chars > word_chars"),
        "symbols": vote("10 * n_symbols > n_words"),
        "symbol_words": vote("3 * n_symbol_words > n_words"),
        "letters": vote("8 * n_letters < 7 * word_chars"),
        "capitals": vote("2 * n_capitals > word_chars"),
        "calls": vote("10 * n_calls > n_words"),
    }


# How often rules vote bad, vote good or are silent: on good and on bad documents.
# The search for the real figures starts here.
START = {"good": (0.002, 0.5, 0.498), "bad": (0.3, 0.3, 0.4)}
Habits = dict[str, dict[str, tuple[float, ...]]]


def _outcomes(rule: str) -> tuple[Column, ...]:
    return F.col(rule).eqNullSafe(0), F.col(rule).eqNullSafe(1), F.col(rule).isNull()


def _probability(habits: Habits, prior: float) -> Column:
    """Probability of good quality from the votes."""
    evidence = F.lit(math.log(prior / (1 - prior)))
    for rule, habit in habits.items():
        for outcome, good, bad in zip(_outcomes(rule), habit["good"], habit["bad"], strict=True):
            evidence = evidence + F.when(outcome, math.log(good / bad)).otherwise(0.0)
    return 1 / (1 + F.exp(-evidence))


def learn_habits(votes: DataFrame, rounds: int = 10) -> tuple[Habits, float]:
    """How each rule votes on good and on bad documents, and the share of good ones.

    Documents with the same votes are counted together: at most 3 to the power
    of the number of rules.  The starting figures weigh as much as one document
    in a thousand, so a rule that hardly ever speaks keeps a sensible weight.
    A rule that often blames documents alone, against all others, loses its weight.
    """
    patterns = stored(votes.groupBy(*rules()).agg(F.count(F.lit(1)).alias("n")).coalesce(1), "vote-patterns")
    cast = F.explode(F.array(*[F.struct(F.lit(rule).alias("rule"), F.col(rule).alias("vote")) for rule in rules()])).alias("cast")
    habits, prior = {rule: START for rule in rules()}, 0.8
    for _ in range(rounds):
        good = (F.col("n") * _probability(habits, prior)).alias("good")
        sums = {
            (r.rule, r.vote): {"good": r.good, "bad": r.n - r.good}
            for r in patterns.select("n", good, cast)
            .groupBy("cast.rule", "cast.vote")
            .agg(F.sum("good").alias("good"), F.sum("n").alias("n"))
            .collect()
        }
        if not sums:
            break

        def habit(rule: str, side: str) -> tuple[float, ...]:
            found = [sums[rule, vote][side] if (rule, vote) in sums else 0.0 for vote in (0, 1, None)]
            start = 1 + sum(map(sum, (x.values() for x in sums.values()))) / len(habits) / 1000
            bad, good, _ = ((n + start * p) / (sum(found) + start) for n, p in zip(found, START[side], strict=True))
            return bad, good, 1 - bad - good

        habits = {rule: {side: habit(rule, side) for side in START} for rule in habits}
        total = {side: sum(x[side] for x in sums.values()) for side in START}
        prior = min(0.95, max(0.05, total["good"] / (total["good"] + total["bad"])))
    return habits, prior


def judged(docs: DataFrame) -> DataFrame:
    """Counts, votes, ``quality`` (probability) and the verdict ``kept`` of every document.

    ``base_failed`` marks texts of fewer than 20 words and texts of which more
    than 30 % stand in repeated passages; they are never kept.
    """
    votes = stored(measured(docs).withColumns(rules()), "votes")
    habits, prior = learn_habits(votes)
    failed = reduce(
        Column.__or__,
        [F.col("n_words") < LEAST_WORDS, F.col("n_repeat_words") * 100 > F.col("n_words") * MOST_REPEATED_PERCENT],
    )
    return votes.withColumn("quality", _probability(habits, prior)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & (F.col("quality") >= KEPT_PROBABILITY)).alias("kept"),
        "quality",
        *rules(),
    )
