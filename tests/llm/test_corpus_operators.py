"""Every corpus operator on small made-up texts, against brute force where a plain version exists."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest

from tillflow.llm import (
    bpe,
    languages,
    mixing,
    near_dedup,
    quality_model,
    quality_rules,
    sharding,
    substring_dedup,
    token_counts,
    vector_search,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, rate string, path string"
WORDS = [a + b for a in ("ba", "de", "fi", "go", "lu", "ma") for b in ("n", "r", "st", "x", "ck", "lm")]


def _prose(seed: int, words: int) -> str:
    rnd = random.Random(seed)
    return " ".join(rnd.choice(WORDS) + rnd.choice(["", "", "ta", "ri"]) for _ in range(words))


def _texts() -> dict[int, str | None]:
    base, passage = _prose(1, 120), _prose(2, 60)
    near = base.split()
    near[50] = "changed"
    return {
        1: base,
        2: base,
        3: " ".join(near),
        4: None,
        5: "",
        6: " \n\t ",
        7: "two words",
        8: "Two  WORDS",
        9: _prose(3, 40) + " " + passage,
        10: passage + "\n" + _prose(4, 40),
        11: _prose(5, 30_000),
        12: "<|endoftext|> ends É é 's 12 \x1c aaaa",
    }


@pytest.fixture(scope="module")
def docs(spark):
    """Odd rows: NULL and empty texts, copies, a very long text, and columns whose names clash with results."""
    rows = [(i, t, None, None if i % 5 == 0 else f"s{i % 3}", 0, "x", "y", "z") for i, t in _texts().items()]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("false")


def _by_id(df, *columns):
    return {r["doc_id"]: tuple(r[c] for c in columns) for r in df.collect()}


def test_mixing_meets_targets_by_weight_and_never_triples_a_source(spark, docs, empty):
    sizes = spark.createDataFrame([("a", 100), ("b", 1000), (None, 10)], "source string, source_size long")
    targets = {r.source: r.target for r in mixing.source_targets(mixing.cycled_weights(sizes)).collect()}
    # NULL (weight 3) stops at 30 words, and the other 1080 go 1 : 2, where "a" stops at 300.
    assert targets == {None: 30.0, "a": 300.0, "b": 780.0}
    plan = mixing.mixing_plan(docs).collect()
    assert len(plan) == docs.count() and all(r.taken <= 3 * r.size for r in plan)
    assert plan == mixing.mixing_plan(docs).collect()
    assert mixing.mix(docs).columns == docs.columns
    assert mixing.mixing_plan(empty).count() == 0


def test_shards_are_balanced_and_places_have_no_gaps(spark, empty):
    rows = [(i, "x" * (i * 37 % 900)) for i in range(2000)]
    plan = sharding.shard_plan(spark.createDataFrame(rows, "doc_id long, text string"), shards=7).toPandas()
    sizes = plan.groupby("shard")["size"].sum()
    assert sizes.max() - sizes.min() < 1000
    for _, part in plan.groupby("shard"):
        assert sorted(part["slot"]) == list(range(len(part)))
    assert sharding.shard_plan(empty).count() == 0


def test_rebalancing_moves_few_slots(spark):
    totals = spark.createDataFrame([(i, 100 + i % 7, 1) for i in range(800)], "virtual_slot int, bytes long, rows long")
    first = sharding.plan_map(totals, 8).toPandas().set_index("virtual_slot")["shard"]
    grown = sharding.plan_map(totals, 9, previous=sharding.plan_map(totals, 8)).toPandas().set_index("virtual_slot")["shard"]
    assert set(grown) == set(range(9))
    assert (first != grown).mean() < 0.2


def _tokenizer(name):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def test_word_codes_equal_the_library_and_decode_alike(docs, empty):
    library = _tokenizer("word_bpe_49k.json")
    found = _by_id(bpe.coding_digests(docs), "ids_sha256", "decoded_sha256")
    for i, text in _texts().items():
        ids = library.encode(text or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        assert found[i] == (hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest())
    assert bpe.encoded(empty).count() == 0


def test_token_counts_equal_the_library(docs, empty):
    library = _tokenizer("byte_bpe_50k.json")
    found = _by_id(token_counts.token_counts(docs), "n_tokens")
    assert found == {i: (len(library.encode(t or "", add_special_tokens=False).ids),) for i, t in _texts().items()}
    assert token_counts.token_counts(empty).count() == 0


def test_tokenizers_agree_with_the_library_on_random_characters():
    rnd = random.Random(4)
    parts = ["a", "É", " ", "  ", "\n", "\x85", "\xa0", "\x1c", "　", "'s", "12", "中", "Σ", "İ", "́", "🙂", "<|endoftext|>", "aaaa"]
    texts = ["".join(rnd.choices(parts, k=rnd.randint(0, 20))) for _ in range(1500)]
    words, pieces = _tokenizer("word_bpe_49k.json"), _tokenizer("byte_bpe_50k.json")
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        coder = bpe.WordCoder(f.read())
    counts = token_counts.PieceCounts(pieces)
    for text, ids in zip(texts, coder.encode(texts), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == words.encode(text, add_special_tokens=False).ids
        assert counts.of(text) == len(pieces.encode(text, add_special_tokens=False).ids)


def test_near_duplicates_form_groups_around_the_least_id(docs, empty):
    found = _by_id(near_dedup.near_duplicates(docs, 3, 85), "component_id", "kept")
    assert {i for i, (c, _) in found.items() if c == 1} == {1, 2, 3}
    assert found[7] == (7, True) and found[8] == (7, False)
    assert all(found[i] == (i, True) for i in (4, 5, 6, 9, 10, 11, 12))
    assert near_dedup.near_duplicates(empty).count() == 0
    kept = near_dedup.without_near_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == docs.count() - 3


def test_a_large_group_of_near_copies_stays_one_group(spark):
    base = _prose(8, 150).split()
    texts = [" ".join([*base[:k], "other", *base[k + 1 :]]) for k in range(140)]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert near_dedup.near_duplicates(frame).where("kept").count() == 1


def test_copies_that_resemble_only_their_original_form_one_group(spark):
    original = _prose(9, 150).split()
    texts = [" ".join(original)]
    for k in range(200):
        copy, rnd = list(original), random.Random(k)
        for part in range(3):
            copy[50 * part + rnd.randrange(3, 47)] = f"own{k}"
        texts.append(" ".join(copy))
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert near_dedup.near_duplicates(frame, 3, 85).where("component_id = 0").count() == len(texts)


def test_pairs_inside_a_shared_template_are_all_found(spark):
    template, texts = _prose(11, 330), []
    for k in range(400):
        own = [f"own{k}x{i}" for i in range(70)]
        texts.append(" ".join([template, *own]))
        texts.append(" ".join([template, *own[:36], *[f"other{k}x{i}" for i in range(34)]]))
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = near_dedup.near_duplicates(frame, 3, 84)
    assert found.where("component_id = doc_id - doc_id % 2").count() == len(texts)


def test_repeated_passages_equal_brute_force(docs, empty):
    found = _by_id(substring_dedup.removal_digests(docs), "n_words", "n_removed", "kept_sha256")
    first: dict[tuple, int] = {}
    for i, text in sorted(_texts().items()):
        words = (text or "").encode().split()
        gone = set()
        for k in range(len(words) - 12):
            if first.setdefault(tuple(words[k : k + 13]), i) < i:
                gone.update(range(k, k + 13))
        kept = b" ".join(w for k, w in enumerate(words) if k not in gone)
        assert found[i] == (len(words), len(gone), hashlib.sha256(kept).hexdigest())
    assert substring_dedup.removal_digests(empty).count() == 0
    texts = _by_id(substring_dedup.without_repeats(docs), "text")
    assert texts[1] == (_texts()[1],) and texts[2] == ("",)


def test_languages_are_told_on_texts_not_learned_from(spark, docs, empty):
    letters = {"xx": "abcde", "yy": "mnopq"}

    def text(lang, seed):
        rnd = random.Random(seed)
        return " ".join("".join(rnd.choices(letters[lang], k=5)) for _ in range(60))

    rows = [(i, text(lang, i), lang) for i, lang in enumerate(["xx", "yy"] * 60)]
    model = languages.learn(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    asked = [(1000, text("xx", 1000)), (1001, text("yy", 1001) + " " + text("xx", 7)[:90]), (1002, "12 !"), (1003, None)]
    found = _by_id(languages.identify(spark.createDataFrame(asked, "doc_id long, text string"), model), "lang_pred", "languages")
    assert found == {1000: ("xx", ["xx"]), 1001: ("yy", ["xx", "yy"]), 1002: ("und", []), 1003: ("und", [])}
    assert languages.predicted_languages(docs).where("lang_pred != 'und'").count() == 0  # no labels, no model
    assert languages.identify(empty, model).count() == 0
    wrong = spark.createDataFrame([(1000, text("xx", 1000), "yy"), (1001, text("yy", 1001), None)], "doc_id long, text string, lang string")
    assert _by_id(languages.with_language(wrong, model), "lang") == {1000: ("xx",), 1001: ("yy",)}


def test_documents_stay_if_no_language_is_known(docs):
    kept = _by_id(languages.with_language(docs, languages.learn(docs)), "lang")
    assert kept == {i: (None,) for i in (1, 2, 3, 7, 8, 9, 10, 11, 12)}


def test_quality_is_learned_from_labels(spark, docs, empty):
    good = [(i, _prose(i, 50)) for i in range(0, 300, 2)]
    bad = [(i, _prose(i, 5) + f" {WORDS[i % 36]}" * 45) for i in range(1, 300, 2)]
    texts = spark.createDataFrame(good + bad, "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(300)], "doc_id long, quality int")
    found = quality_model.predicted_quality(texts, labels).where("held_out").collect()
    assert np.mean([r.predicted == 1 - r.doc_id % 2 for r in found]) > 0.9
    assert quality_model.predicted_quality(docs, labels.where("false")).where("score = 0.5").count() == docs.count()
    assert quality_model.predicted_quality(empty, labels).count() == 0


def test_rules_count_and_reject_plain_faults(spark, empty):
    line = _prose(6, 12)
    rows = {
        1: _prose(7, 80),
        2: None,
        3: "\n".join([line, line, _prose(9, 60)]),
        4: _prose(10, 80).replace(" ", "### "),
        5: ("same words " * 60).strip(),
    }
    fill = [(i, _prose(i, 80)) for i in range(10, 60)] + [(i, _prose(i, 80).replace(" ", "$$ ")) for i in range(60, 70)]
    frame = spark.createDataFrame([*rows.items(), *fill], "doc_id long, text string")
    found = _by_id(quality_rules.judged(frame), "n_words", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
    assert found[1] == (80, 0, 0, 0, False, True)
    assert found[2] == (0, 0, 0, 0, True, False)
    assert found[3] == (84, 0, 1, 24, False, False)
    assert found[4][1] == 237 and found[4][5] is False
    assert found[5] == (120, 0, 0, 120, True, False)
    assert quality_rules.judged(empty).count() == 0


def test_a_rule_that_blames_many_good_documents_loses_its_weight(spark):
    # Made-up texts: a ruler line is harmless, symbols at every word and shouting are faults.
    ruled = {i: _prose(i, 80) + "\n" + "#" * 12 for i in range(100)}
    plain = {i: _prose(i, 80) for i in range(100, 400)}
    marked = {i: _prose(i, 80).replace(" ", "$$ ") for i in range(400, 430)}
    shouted = {i: _prose(i, 80).upper().replace(" ", "!! ") for i in range(430, 460)}
    frame = spark.createDataFrame([*{**ruled, **plain, **marked, **shouted}.items()], "doc_id long, text string")
    found = quality_rules.judged(frame)
    assert found.where("doc_id < 100 AND symbols = 0").count() == 100
    assert [r.doc_id for r in found.where("kept").orderBy("doc_id").collect()] == list(range(400))


def test_clean_texts_that_end_in_a_table_are_kept(spark):
    # Made-up texts: plain ones, two kinds of faulty ones, and plain ones with a small table drawn with bars.
    def table(i: int) -> str:
        return "\n".join(f"| {_prose(50 * i + k, 1)} | {(i * 7 + k) % 99} |" for k in range(6))

    plain = {i: _prose(i, 80) for i in range(300)}
    marked = {i: _prose(i, 80).replace(" ", "$$ ") for i in range(300, 315)}
    shouted = {i: _prose(i, 80).upper().replace(" ", "!! ") for i in range(315, 330)}
    tables = {i: _prose(i, 80) + "\n" + table(i) for i in range(330, 430)}
    texts = {**plain, **marked, **shouted, **tables}
    found = _by_id(quality_rules.judged(spark.createDataFrame([*texts.items()], "doc_id long, text string")), "kept")
    assert {i for i, (kept,) in found.items() if kept} == plain.keys() | tables.keys()


def test_rule_counts_equal_brute_force(docs):
    found = _by_id(quality_rules.judged(docs), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    for i, text in _texts().items():
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        windows = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
        often = Counter(windows)
        covered = {k + j for k, window in enumerate(windows) if often[window] > 1 for j in range(8)}
        symbols = sum((text or "").count(c) for c in "#*$%&|<>")
        assert found[i] == (len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered))


@pytest.mark.parametrize(("coordinates", "rows_per_task"), [(3, 1 << 17), (100, 60)])
def test_vector_search_equals_brute_force(spark, monkeypatch, coordinates, rows_per_task):
    # Few rows per task make many blocks, and the forty copies in one place split theirs.
    monkeypatch.setattr(vector_search, "ROWS_PER_TASK", rows_per_task)
    rnd = np.random.default_rng(3)
    vectors = rnd.normal(size=(400, coordinates))
    vectors[50:90] = vectors[50]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(1000, None), (None, [1.0]), (1001, [])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = vector_search.top_k(frame, frame.where("vec_id % 20 = 0"), k=5).collect()
    for q in range(0, 400, 20):
        distance = ((vectors > 0) != (vectors[q] > 0)).sum(axis=1)
        best = [i for i in np.lexsort((np.arange(400), distance)).tolist() if i != q][:5]
        assert [r.vec_id for r in sorted(found, key=lambda r: r.rank) if r.query_id == q] == best
    assert vector_search.top_k(frame.where("false"), frame.where("false")).count() == 0


def test_the_pipeline_keeps_columns_whose_names_its_stages_use(spark, docs, tmp_path):
    import corpus_pipeline

    # Made-up documents with columns named like results of the stages.
    named = docs.selectExpr("doc_id", "text", "lang", "source", "n_chars", "doc_id AS target", "-doc_id AS copies", "'own' AS score", "'x' AS languages", "1 AS source_size")
    named.write.parquet(str(tmp_path / "documents.parquet"))
    kept = named
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.schema.names == named.schema.names, name
        assert kept.where("NOT (target = doc_id AND copies = -doc_id AND score = 'own' AND languages = 'x' AND source_size = 1)").count() == 0
    coded = corpus_pipeline.run(spark, str(tmp_path))
    assert coded.count() == kept.count() > 0
    assert coded.where("n_tokens * 4 != length(ids)").count() == 0
