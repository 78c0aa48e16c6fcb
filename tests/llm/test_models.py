"""Language ID, language-model scores, search, URL rules, chats and licences on small rows
made up for the tests."""

import os
import re
import tracemalloc
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from obsflow.llm import chats, language, licenses, scoring, search, urls


def documents(spark):
    return spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "documents.parquet"))


def test_language_of_held_out_texts(spark):
    parts = documents(spark).withColumn("held_out", language.hash_part("doc_id", 4) == 2)
    model = language.learn_languages(parts.filter("not held_out"))
    judged = parts.filter("held_out and lang is not null").select("lang", model.predict(F.col("text")).alias("p")).collect()
    assert np.mean([r.lang == r.p.language for r in judged]) > 0.95
    odd = spark.createDataFrame([(None,), ("",), ("12 !?",)], "text string").select(model.predict(F.col("text")).alias("p")).collect()
    assert [(r.p.language, r.p.score) for r in odd] == [("und", 0.0)] * 3


def test_language_without_labels(spark):
    none = spark.createDataFrame([("some text", None)], "text string, lang string")
    assert none.select(language.learn_languages(none).predict(F.col("text")).alias("p")).first().p.language == "und"


def test_documents_without_labels_are_kept(spark):
    rows = [(1, "some text", None), (2, "漢字", None), (3, "12 !?", None), (4, "", None), (5, None, None)]
    kept = corpus_pipeline.with_a_language(spark, spark.createDataFrame(rows, "doc_id long, text string, lang string"), "")
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2]


def test_scores_beat_the_unigram_model_and_sum_to_the_likelihood(spark):
    scored = scoring.score_texts(documents(spark).withColumn("new", language.hash_part("doc_id", 7) == 2), ~F.col("new"))
    held_out = scored.filter("new").agg(F.sum("score"), F.sum("base_score")).first()
    assert held_out[0] > held_out[1]
    odd = spark.createDataFrame([(None,), ("",), ("a",), ("a",)], "text string")
    rows = scoring.score_texts(odd, F.lit(True)).collect()
    assert sorted((r.n_tokens, r.n_known, r.train_tokens) for r in rows) == [(1, 1, 6), (1, 1, 6), (2, 2, 6), (2, 2, 6)]
    rows = scoring.score_texts(odd, F.lit(False)).collect()
    assert all(r.n_known == r.train_tokens == 0 and np.isfinite(r.score) for r in rows)


def test_forward_recursion_equals_sum_over_paths():
    rng = np.random.default_rng(1)
    unit = lambda *shape: (x := rng.random(shape)) / x.sum(axis=-1, keepdims=True)
    model = scoring.HiddenMarkovModel(unit(2), unit(2, 2), unit(2, 3).T)
    text, total = [0, 2, 1, 1], 0.0
    for path in np.ndindex(2, 2, 2, 2):
        p = model.start[path[0]]
        for k, state in enumerate(path):
            p *= model.emissions[text[k], state] * (model.moves[path[k - 1], state] if k else 1)
        total += p
    assert np.allclose(model.log_likelihoods(np.array([1, *text]), np.array([1, 4]))[1], np.log10(total))


def test_memory_of_a_large_block_stays_small():
    rng = np.random.default_rng(7)
    lengths = np.full(40_000, 100, np.int32)
    tokens = rng.integers(0, 50, lengths.sum(), np.int32)
    model = scoring.HiddenMarkovModel(np.full(8, 1 / 8), np.full((8, 8), 1 / 8), np.full((50, 8), 1 / 50)).in_single_precision()
    tracemalloc.start()
    try:
        _, _, emitted, likelihood = model.expected_counts(tokens, lengths)
        logs = model.log_likelihoods(tokens, lengths)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 30 * len(tokens)
    assert np.allclose(emitted.sum(axis=1), np.bincount(tokens), rtol=1e-4)
    assert np.allclose(logs, 100 * np.log10(1 / 50), rtol=1e-4) and np.isclose(logs.sum(), likelihood, rtol=1e-4)


def test_expected_counts_equal_sums_over_paths():
    rng = np.random.default_rng(5)
    unit = lambda *shape: (x := rng.random(shape)) / x.sum(axis=-1, keepdims=True)
    model = scoring.HiddenMarkovModel(unit(2), unit(2, 2), unit(2, 3).T)
    start, moves, emitted, likelihood = np.zeros(2), np.zeros((2, 2)), np.zeros((3, 2)), 0.0
    texts = [[2], [0, 2, 1, 1, 0], [1, 1], [0, 1]]
    for text in texts:
        chances = {}
        for path in np.ndindex(*[2] * len(text)):
            p = model.start[path[0]]
            for k, state in enumerate(path):
                p *= model.emissions[text[k], state] * (model.moves[path[k - 1], state] if k else 1)
            chances[path] = p
        total = sum(chances.values())
        likelihood += np.log10(total)
        for path, p in chances.items():
            start[path[0]] += p / total
            for k, state in enumerate(path):
                emitted[text[k], state] += p / total
                if k:
                    moves[path[k - 1], state] += p / total
    found = model.expected_counts(np.concatenate(texts), np.array([len(t) for t in texts]))
    assert all(np.allclose(a, b) for a, b in zip(found, (start, moves, emitted, likelihood)))


@pytest.mark.parametrize("small", [False, True])
def test_base_scores_and_known_tokens(spark, monkeypatch, small):
    if small:  # many blocks and parts; the tasks get these sizes with the function that they run
        monkeypatch.setattr(scoring, "PART_WORDS", 5)
    rng = np.random.default_rng(6)
    texts = [None, "", " \n", "A a\x0bÀ", "only here", *[" ".join(f"W{k}" for k in rng.integers(0, 60, 40) ** 2) for _ in range(30)]]
    rows = [(k, t, k % 3 != 0, "x", {"a": k}) for k, t in enumerate(texts)]
    scored = scoring.score_texts(spark.createDataFrame(rows, "id int, text string, trains boolean, score string, more struct<a: int>").repartition(5), F.col("trains")).collect()
    words = [re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) + ["\n"] for t in texts]
    counts = Counter(w for row, some in zip(rows, words) if row[2] for w in some)
    assert len(scored) == len(rows)
    for r in scored:
        some = words[r.id]
        base = sum(np.log10((counts[w] + 1) / (counts.total() + len(counts) + 1)) for w in some)
        assert (r.n_tokens, r.n_known, r.train_tokens, r.more.a) == (len(some), sum(w in counts for w in some), counts.total(), r.id)
        assert np.isclose(r.base_score, base)


def test_search_equals_brute_force(spark):
    rng = np.random.default_rng(2)
    data = rng.integers(-40, 40, (500, 12))
    data[100:140] = data[0]  # ties
    rows = [(k, v.tolist()) for k, v in enumerate(data)] + [(900, None), (901, [1, None]), (902, [])]
    found = search.top_k(spark.createDataFrame(rows, "vec_id long, vector array<long>"), F.col("vec_id") % 50 == 0, 10)
    got = {}
    for r in found.orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    data = np.vstack([data, np.zeros((1, 12), int)])
    ids = np.append(np.arange(500), 902)
    for q in range(0, 500, 50):
        scores = data @ data[q]
        best = [k for k in np.lexsort((ids, -scores)) if ids[k] != q][:10]
        assert got[q] == [(ids[k], scores[k]) for k in best]
    assert 900 not in got


def test_url_rules(spark):
    pages = spark.createDataFrame([(k, u, "old") for k, u in enumerate([
        "https://WWW.Example.com/en/a?x#y", "http://example.com/en/", "http://a.b.example.com/en", "http://example.com",
        "ftp://x.net/fr/1", "no url", None, "http://notexample.com/en/", "http://com/", "http:///en/"])], "page_id int, url string, host string")
    judged = urls.judge_urls(pages, spark.createDataFrame(urls.DEFAULT_RULES, "host string, path string, verdict string"))
    rows = judged.orderBy("page_id").select("rule", "verdict").collect()
    assert [tuple(r) for r in rows] == [
        ("www.example.com/en/", "allow"), ("example.com/en/", "block"), ("com/", "allow"), (None, "allow"), ("net/fr/", "block"),
        (None, "allow"), (None, "allow"), ("com/", "allow"), ("com/", "allow"), (None, "allow")]


def test_chats_keep_control_strings_apart(spark):
    # Made-up turns that hold the template's own marks.
    turns = [(1, 0, "user", r"[INST] <\/s> [\INST]"), (1, 1, "assistant", "</s><<SYS>>"), (2, 1, None, None), (2, 0, "to[TURN:ol", "[")]
    formatted = chats.format_chats(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string"))
    read = {r.conv_id: r for r in chats.read_turns(formatted).collect()}
    assert [(t.role, t.text, t.loss) for t in read[1].turns] == [(*turns[0][2:], False), (*turns[1][2:], True)]
    assert [(t.role, t.text) for t in read[2].turns] == [("to[TURN:ol", "["), ("", "")]
    assert read[1].valid_order and not read[2].valid_order
    assert read[1].formatted.count("[INST]") == read[1].formatted.count("</s>") == 1


def test_licences_are_inherited_from_the_nearest_directory(spark):
    files = [("LICENSE", "x\nReleased under the MIT License."), ("a/b.py", "code"), ("a/c/LICENSE.txt", "Licensed under CC BY-NC 4.0."),
             ("a/c/d/e.py", ""), ("a/c/f.py", "# Licensed under the Apache License, Version 2.0"), (None, None)]
    found = licenses.find_licenses(spark.createDataFrame(files, "path string, text string"))
    assert {r.path: r.license for r in found.collect()} == {
        "LICENSE": "MIT", "a/b.py": "MIT", "a/c/LICENSE.txt": "CC-BY-NC-4.0", "a/c/d/e.py": "CC-BY-NC-4.0", "a/c/f.py": "Apache-2.0", None: None}


def test_licence_files_are_known_by_their_full_text(spark):
    texts = {name: f"{name} License\n\nCopyright (c) 2020 Some One\n\n{text}" for name, text in licenses.license_texts()}
    files = [(f"{name}/LICENSE", text) for name, text in texts.items()] + [(f"{name}/src/a.py", "code") for name in texts]
    found = licenses.find_licenses(spark.createDataFrame(files, "path string, text string")).collect()
    assert len(found) == 2 * len(texts) > 60
    assert all(r.license == r.path.split("/")[0] and r.licensed_by == f"{r.license}/LICENSE" for r in found)


def test_licence_versions_in_headers_and_unrecognised_licence_files(spark):
    header = """# it under the terms of the GNU General Public License as published by
# the Free Software Foundation; either version 2 of the License, or
# (at your option) any later version."""
    files = [("LICENSE", "Released under the MIT License."), ("a.c", "GNU General Public License, version 2"), ("b.c", header),
             ("own/LICENSE", "You may look at this but not use it."), ("own/c.c", "code"), ("own/deep/d.c", None),
             ("tool/license.py", "code"), ("tool/e.c", "code")]
    found = licenses.find_licenses(spark.createDataFrame(files, "path string, text string"))
    assert {r.path: (r.license, r.licensed_by) for r in found.collect()} == {
        "LICENSE": ("MIT", "LICENSE"), "a.c": ("GPL-2.0", "a.c"), "b.c": ("GPL-2.0", "b.c"),
        "own/LICENSE": (None, None), "own/c.c": (None, None), "own/deep/d.c": (None, None),
        "tool/license.py": ("MIT", "LICENSE"), "tool/e.c": ("MIT", "LICENSE")}


def test_copies_of_one_text_leave_the_states_apart(spark):
    rng = np.random.default_rng(3)
    texts = spark.createDataFrame([(" ".join(f"w{k}" for k in rng.integers(0, 300, 30)),) for _ in range(200)], "text string")
    lowest = texts.orderBy(F.xxhash64("text")).limit(1)
    texts = texts.union(lowest.crossJoin(spark.range(1000)).select("text"))
    parameters, parts = scoring.train(scoring.packed_texts(texts, F.lit(True), "text"))
    chances = np.concatenate([scoring.unpacked_counts(r.counts) for r in parts.collect()]) / parameters.totals
    gaps = [abs(chances[:, a] - chances[:, b]).sum() for a in range(scoring.STATES) for b in range(a)]
    assert min(gaps) > 0.01


def test_states_tell_rare_words_apart(spark):
    # Two made-up vocabularies, alike in counts and endings, rarer than 20,500 other words.
    rng = np.random.default_rng(4)
    first, second = [[f"{name}{k}xx" for k in range(200)] for name in "ab"]
    common = [f"c{k}" for k in range(20_500)]
    rows = [(" ".join(rng.permutation(words)), True) for words in (first, second) for _ in range(3)]
    rows += [(" ".join(common[k:k + 100]), True) for k in range(0, 20_500, 100) for _ in range(4)]
    rows += [(" ".join(first[:40]), False), (" ".join(x for pair in zip(first[:20], second[:20]) for x in pair), False)]
    texts = spark.createDataFrame([(k, *row) for k, row in enumerate(rows)], "id int, text string, trains boolean")
    alike, mixed = scoring.score_texts(texts, F.col("trains")).filter("not trains").orderBy("id").collect()
    assert np.isclose(alike.base_score, mixed.base_score) and alike.score > mixed.score + 1
