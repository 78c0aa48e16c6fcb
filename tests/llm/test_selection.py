"""Resampling, filter audits and near-duplicate vectors against plain-Python versions, on small
rows made up for the tests."""

import hashlib
import math
import random
from collections import Counter
from itertools import permutations
from zlib import crc32

import numpy as np
import pytest
import regex

from obsflow.llm import embeddings, filter_audit, resampling

RANDOM = random.Random(6)


def prose(n, kinds=300):
    return " ".join(f"w{RANDOM.randrange(kinds)}" for _ in range(n))


ODD = [None, "", " \n", "one", "Über-NAÏVE x\0y", prose(3000), "z" * 5000, *[prose(40)] * 3]


def features(text):
    lower = regex.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = regex.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    runs = [" ".join(words[k:k + n]) for n in (1, 2, 3) for k in range(len(words) - n + 1)]
    return len(words), [crc32(r.encode()) % 10000 for r in runs]


@pytest.mark.parametrize("piece", [1, 300, 1 << 20])
def test_features_do_not_cross_texts_or_depend_on_pieces(monkeypatch, piece):
    monkeypatch.setattr(resampling, "BYTES_AT_ONCE", piece)
    found = [Counter() for _ in ODD]
    for _, numbers, buckets in resampling.feature_buckets([(t or "").encode() for t in ODD]):
        for number, bucket in zip(numbers.tolist(), buckets.tolist()):
            found[number][bucket] += 1
    assert found == [Counter(features(t)[1]) for t in ODD]


def test_resampling_draws_the_highest_scores(spark):
    texts = ODD + [prose(RANDOM.randrange(15, 60)) for _ in range(150)]
    rows = [(k, t, "extra", 1) for k, t in enumerate(texts)] + [(None, prose(30), "extra", 1)]
    target = [("a", prose(90, 20)), ("b", None)]
    found = resampling.resample(spark.createDataFrame(rows, "doc_id long, text string, rank string, weight int"),
                                spark.createDataFrame(target, "item_id string, text string")).collect()
    s, t = (Counter(b for text in part for b in features(text)[1]) for part in ([r[1] for r in rows], [r[1] for r in target]))
    all_s, all_t = s.total() + 10000, t.total() + 10000
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * all_s / ((s[b] + 1) * all_t)))
    expected, eligible = {}, []
    for k, text, *_ in rows[:-1]:
        n, buckets = features(text)
        h = int(hashlib.sha256(f"42:{k}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, buckets))
        expected[k] = [len(buckets), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
        if n >= 20:
            eligible.append(k)
    eligible.sort(key=lambda k: (-expected[k][2], k))
    for rank, k in enumerate(eligible[:5 * len(eligible) // 100], 1):
        expected[k][3] = rank
    assert {r.doc_id: [r.n_features, r.weight, r.score, r["rank"]] for r in found if r.doc_id is not None} == expected
    assert len(found) == len(rows) and [(r.score, r["rank"]) for r in found if r.doc_id is None] == [(None, None)]


def test_filters_in_every_order(spark):
    varied = " ".join(f"w{k}" for k in range(250))
    pool = ["", "short", "SHORT", "a#b", varied, varied + " |", "A B C " + varied, "x " * 300, "X " * 300, "X* " * 300]
    rows = [(k, RANDOM.choice(pool + [None]), RANDOM.choice(["s", "t", None, ""]), 0) for k in range(120)] + [(7, "twice", "s", 0)] * 2
    labels = [(k, RANDOM.choice([0, 1, None]), RANDOM.choice([0, 1])) for k in range(0, 120, 2)]
    found = filter_audit.audit_filters(spark.createDataFrame(rows, "doc_id long, text string, source string, step int"),
                                       spark.createDataFrame(labels, "doc_id long, quality int, toxic int"), filter_audit.F.col("source")).collect()
    good, toxic = {k for k, q, _ in labels if q == 1}, {k for k, _, t in labels if t == 1}
    first = {}
    for k, text, *_ in rows:
        first[text or ""] = min(first.get(text or "", k), k)

    def fails(k, text):
        text = text or ""
        words = regex.findall(r"[^\x20\x09-\x0D]+", text)
        return {name for name, bad in zip("ABCDE", [
            len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * len(regex.findall("[A-Z]", text)) > 2 * len(text),
            bool(regex.search("[#$%&*|]", text)), first[text] < k]) if bad}

    expected, shapley = {}, Counter()
    for part in {r[2] or "" for r in rows}:
        documents = [(k, fails(k, text)) for k, text, source, _ in rows if (source or "") == part]
        for order in map("".join, permutations("ABCDE")):
            left = documents
            for step, name in enumerate(order, 1):
                out = [d for d in left if name in d[1]]
                left = [d for d in left if name not in d[1]]
                failing = sum(name in f for _, f in documents)
                expected[part, order, step] = (len(left), len(out), failing - len(out), sum(f == {name} for _, f in documents),
                                               sum(k in good for k, _ in out), sum(k in toxic for k, _ in out))
                shapley[part, name] += len(out)
    assert {(r.part, r.filter_order, r.step): tuple(r[3:9]) for r in found} == expected
    assert len(found) == len(expected) and all(r.shapley == shapley[r.part, r.filter_order[r.step - 1]] for r in found)


@pytest.mark.parametrize("block", [8, 2048])
def test_near_duplicate_vectors(spark, monkeypatch, block):
    if block == 8:  # small blocks split the crowded buckets
        monkeypatch.setattr(embeddings, "BLOCK", block)
    rng = np.random.default_rng(7)
    centres = rng.normal(size=(30, 20))
    data = np.concatenate([centres + rng.normal(size=centres.shape) * s for s in (0, 0.02, 0.1)] + [centres[:1] + rng.normal(size=(40, 20)) * 0.15, centres[:5] * 1e200])
    rows = [(k, v.tolist(), 1) for k, v in enumerate(data)] + [(900 + k, data[3].tolist(), 1) for k in range(9)]
    odd = [(2000, None, 1), (2001, [0.0] * 20, 1), (2002, [1.0, None], 1), (2003, [math.nan, 1.0], 1), (2004, [math.inf], 1), (2005, [], 1)]
    found = {r.vec_id: r for r in embeddings.near_duplicate_vectors(spark.createDataFrame(rows + odd, "vec_id long, vector array<double>, node int")).collect()}
    ids = np.array([r[0] for r in rows])
    unit = np.array([np.array(r[1]) / np.abs(r[1]).max() for r in rows])
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    linked = unit @ unit.T >= 0.95
    group = ids.copy()
    for _ in ids:
        group = np.array([group[row].min() for row in linked])
    assert [found[k].n_links for k in ids] == (linked.sum(axis=1) - 1).tolist()
    assert [found[k].component_id for k in ids] == group.tolist()
    assert all(r.kept == (r.vec_id == r.component_id) for r in found.values())
    assert [tuple(found[r[0]]) for r in odd] == [(r[0], 0, r[0], True) for r in odd]


def test_empty_tables(spark):
    documents = spark.createDataFrame([], "doc_id long, text string, source string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert resampling.resample(documents, documents).count() == 0
    assert filter_audit.audit_filters(documents, labels, documents.source).count() == 0
    assert embeddings.near_duplicate_vectors(spark.createDataFrame([], "vec_id long, vector array<float>")).count() == 0
