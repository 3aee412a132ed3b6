"""Overlap join, hard negatives and collocations against brute force, on small made-up rows."""

from __future__ import annotations

import itertools
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillflow.llm import collocations, hard_negatives, overlap_join

SCHEMA = "doc_id long, text string, lang string, component_id string, n int, key string, word string"


def _frame(spark, texts, langs=None):
    """Documents with columns whose names clash with those of the operators."""
    return spark.createDataFrame([(i, t, (langs or {}).get(i), "x", 1, "y", "z") for i, t in texts.items()], SCHEMA)


def _shingles(text, words):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if 0 < len(found) < words:
        return {tuple(found)}
    return {tuple(found[i : i + words]) for i in range(len(found) - words + 1)}


def _components(texts, words, percent):
    sets = {i: _shingles(t, words) for i, t in texts.items()}
    of = {i: i for i in texts}

    def root(i):
        while of[i] != i:
            i = of[i]
        return i

    for a, b in itertools.combinations(sorted(texts), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            low, high = sorted((root(a), root(b)))
            of[high] = low
    return {i: (len(sets[i]), root(i)) for i in texts}


def _edited(words, rnd, edits):
    out = list(words)
    for _ in range(edits):
        at = rnd.randrange(len(out))
        out[at : at + rnd.choice([0, 1, 1])] = [f"new{rnd.randrange(10**6)}"] * rnd.choice([0, 1, 1])
    return " ".join(out)


@pytest.mark.parametrize("percent", [80, 60])
def test_overlap_join_equals_brute_force(spark, percent):
    rnd = random.Random(percent)
    passage = [f"common{i}" for i in range(40)]
    texts = {1: None, 2: "", 3: " \t\n ", 4: "One two", 5: "one TWO", 6: "one two three", 7: "same " * 30, 8: "same " * 90}
    for group in range(25):
        base = [f"w{rnd.randrange(3000)}" for _ in range(rnd.choice([6, 12, 40, 120, 400, 1500]))] + passage * (group % 2)
        for _ in range(6):
            texts[len(texts) + 1] = _edited(base, rnd, rnd.randrange(1 + len(base) // 20))
    found = overlap_join.linked_documents(_frame(spark, texts), percent=percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == _components(texts, 5, percent)


def test_overlap_join_settles_a_large_group_and_a_shared_template(spark, monkeypatch):
    # Small limits, so that keys are cut into slices and trees have several levels.
    monkeypatch.setattr(overlap_join, "TREE_ROWS", 60)
    rnd = random.Random(5)
    template = [f"t{i}" for i in range(300)]
    texts = {}
    for k in range(150):
        texts[k] = _edited(template, rnd, 4)
        texts[1000 + k] = " ".join([*(f"t{i}" for i in range(225)), *(f"own{k}x{i}" for i in range(90))])
    found = overlap_join.linked_documents(_frame(spark, texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == _components(texts, 5, 80)


def test_near_misses_that_share_many_keys_are_listed_once(spark):
    rnd = random.Random(5)
    template = [f"field{i}" for i in range(160)]
    texts = {i: _edited(template, rnd, 2) for i in range(60)}
    points = overlap_join.points(_frame(spark, texts), 5, 80)
    met = overlap_join.meetings(points)
    # Keys under which many documents meet, and no others.
    crowded = met.groupBy("key").count().where(F.col("count") > overlap_join.FANOUT).select("key")
    vectors = points.select("doc_id", F.col("n_shingles").alias("size"), "fine", "coarse")
    groups = spark.createDataFrame([], "node long, component long")
    cells = overlap_join.open_cells(met.join(crowded, "key", "left_semi"), vectors, groups, once=True)
    pairs = [tuple(sorted((r.a, r.b))) for r in overlap_join.tree_join(cells, 80, best=False).collect()]
    sets = {i: _shingles(t, 5) for i, t in texts.items()}
    alike = {(a, b) for a, b in itertools.combinations(texts, 2) if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])}
    keys = {r.doc_id: set(r["keys"]) for r in points.collect()}
    many = {r.key for r in crowded.collect()}
    assert len(pairs) == len(set(pairs))
    assert {p for p in alike if keys[p[0]] & keys[p[1]] & many} <= set(pairs) and len(alike & set(pairs)) > 100


def test_keys_with_the_same_half_lose_no_pair(spark):
    rnd = random.Random(7)
    template = [f"field{i}" for i in range(160)]
    texts = {i: _edited(template, rnd, 2) for i in range(40)}
    points = overlap_join.points(_frame(spark, texts), 5, 80)
    # Every other key gets the same upper half.
    met = overlap_join.meetings(points).withColumn("key", F.expr("if(key % 2 = 0, key & 4294967295L, key)"))
    crowded = met.groupBy("key").count().where(F.col("count") > overlap_join.FANOUT).select("key")
    vectors = points.select("doc_id", F.col("n_shingles").alias("size"), "fine", "coarse")
    groups = spark.createDataFrame([], "node long, component long")
    cells = overlap_join.open_cells(met.join(crowded, "key", "left_semi"), vectors, groups, once=True)
    assert cells.schema["earlier"].dataType.simpleString() == "array<int>"
    found = {tuple(sorted((r.a, r.b))) for r in overlap_join.tree_join(cells, 80, best=False).collect()}
    sets = {i: _shingles(t, 5) for i, t in texts.items()}
    keys = {r.doc_id: set(r["keys"]) for r in met.join(crowded, "key").groupBy("doc_id").agg(F.collect_set("key").alias("keys")).collect()}
    alike = {(a, b) for a, b in itertools.combinations(texts, 2) if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])}
    together = {(a, b) for a, b in alike if keys.get(a, set()) & keys.get(b, set())}
    assert together and together <= found


def test_pairs_of_a_large_group_come_in_blocks(monkeypatch):
    monkeypatch.setattr(overlap_join, "OPENED", 10)
    n = 500
    tree = overlap_join.CountTree(np.full((n, 8), 5, np.uint8), np.full(n, 40), np.arange(n))
    blocks = [(a, b) for a, b, _ in tree.pairs(80)]
    assert max(len(a) for a, _ in blocks) <= 10 * overlap_join.FANOUT**2
    found = Counter((min(p), max(p)) for a, b in blocks for p in zip(a.tolist(), b.tolist(), strict=True))
    assert found == Counter(itertools.combinations(range(n), 2))


def test_overlap_join_of_empty_tables(spark):
    assert overlap_join.linked_documents(_frame(spark, {1: "x"}).where("false")).count() == 0
    assert [r.component_id for r in overlap_join.linked_documents(_frame(spark, {7: None})).collect()] == [7]


def _negatives(rows, anchors):
    points = {i: ([math.floor(256 * float(x)) for x in v], label) for i, v, label in rows}
    out = set()
    for a in anchors:
        point, label = points[a]
        scores = {i: sum(x * y for x, y in zip(point, p)) for i, (p, _) in points.items() if i != a}
        ranked = sorted(scores, key=lambda i: (-scores[i], i))
        for p in [i for i in ranked if points[i][1] == label][:5]:
            inside = [i for i in ranked if points[i][1] != label and 80 * scores[p] <= 100 * scores[i] <= 100 * scores[p]]
            out |= {(a, p, rank, i, scores[p], scores[i]) for rank, i in enumerate(inside[:5], 1)}
    return out


def test_hard_negatives_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "LEAF", 8)
    monkeypatch.setattr(hard_negatives, "FANOUT", 3)
    rnd = np.random.default_rng(2)
    centres = rnd.normal(size=(6, 12))
    rows = [(i, (centres[i % 6] + rnd.normal(size=12) * 0.4).tolist(), int(i % 5)) for i in range(600)]
    rows += [(600 + i, rows[0][1], int(i % 2)) for i in range(40)]  # ties
    odd = [(900, None, 1), (901, [None] * 12, 1), (902, [float("nan")] * 12, 1), (903, [float("inf")] * 12, 1), (904, rows[1][1], None), (None, rows[1][1], 1)]
    frame = spark.createDataFrame([(*r, 0, "x") for r in [*rows, *odd, rows[5]]], "vec_id long, embedding array<double>, label int, score int, rank string")
    anchors = frame.where("vec_id % 20 = 0")
    found = hard_negatives.hard_negatives(frame, anchors)
    columns = ("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
    expected = _negatives(rows, range(0, 640, 20))
    assert len(expected) > 300
    assert sorted(tuple(r[c] for c in columns) for r in found.collect()) == sorted(expected)
    assert hard_negatives.hard_negatives(frame.where("false"), anchors).count() == 0
    assert hard_negatives.hard_negatives(frame, anchors.where("false")).count() == 0


def _phrases(texts, langs, least, reported):
    counts, totals = {}, Counter()
    for i, text in texts.items():
        lang = langs.get(i) or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for k in range(1, 6):
                counts.setdefault(lang, Counter()).update(tuple(words[j : j + k]) for j in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        scored = []
        for p, a in f.items():
            if len(p) < 2 or a < least:
                continue
            around = [q for q, b in f.items() if len(p) < len(q) and b >= a and any(q[i : i + len(p)] == p for i in range(len(q)))]
            score, k = min((1000 * a * totals[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            if not around:
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:reported], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


def test_collocations_equal_brute_force(spark):
    rnd = random.Random(8)
    words = ["ba", "De", "fi", "go", "É", "lu", "ma"]
    idioms = ["kith and kin", "to and fro and back again", "aa aa aa aa", "New  York", "x\ty", "é z"]
    texts = {1: None, 2: "", 3: " ,;\n", 4: "und so", 5: "a,b;c:d!e?f\rg\vh\fi\x1cj"}
    langs = {4: "und"}
    for i in range(6, 260):
        parts = [rnd.choice(words) if rnd.random() < 0.6 else rnd.choice(idioms) for _ in range(30)]
        texts[i], langs[i] = "".join(p + rnd.choice([" ", " ", "  ", ", ", "\n", "."]) for p in parts), rnd.choice(["en", "fr", None])
    found = collocations.collocations(_frame(spark, texts, langs), least=20, reported=60)
    columns = ("lang", "rank", "phrase", "a", "l", "r", "n", "score")
    expected = _phrases(texts, langs, 20, 60)
    assert len(expected) > 20
    assert sorted(tuple(r[c] for c in columns) for r in found.collect()) == expected
    assert collocations.collocations(_frame(spark, texts).where("false")).count() == 0
