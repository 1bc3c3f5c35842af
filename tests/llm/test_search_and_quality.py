"""Whitening, quality rules and ranked search against plain Python. All texts and vectors are made up for the tests."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from spacetally.llm import lexical_search, quality_rules, whitening
from tests.llm.test_corpus import ODD, made, prose

VECTORS = "vec_id long, embedding array<float>, x string, a string"


def test_whitening_counts_each_distinct_vector_once(spark):
    draw = np.random.default_rng(4)
    vectors = [draw.normal(size=5).astype("float32").tolist() for _ in range(60)]
    rows = [(i, vectors[i % 60] if i < 90 else vectors[0], "", "") for i in range(400)]  # one vector makes up most rows
    odd = [None, [], [1.0, None, 0.0, 0.0, 0.0], [math.nan] * 5, [math.inf] * 5, [1.0, 2.0]]
    rows += [(1000 + i, v, None, None) for i, v in enumerate(odd)] + [(3, vectors[3], "", ""), (None, vectors[5], "", "")]
    fit = whitening.whiten(spark.createDataFrame(rows, VECTORS), most=3)
    x = np.floor(np.array(vectors, float) * 256).astype(int)
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    expected = (x - x.mean(axis=0)) @ axes[:, ::-1][:, :3] / np.sqrt(values[::-1][:3])
    apart = ((60 * x - x.sum(axis=0)) ** 2).sum(axis=1)
    got = fit.rows.collect()
    assert fit.distinct == 60 and len(got) == 402 and fit.identity_error < 1e-9
    assert fit.explained == pytest.approx((values[::-1][:3] / values.sum()).tolist())
    signs = None
    for row in got:
        i = {None: 5}.get(row.vec_id, row.vec_id)
        i = i % 60 if i < 90 else 0
        signs = np.sign(np.array(row.whitened) / expected[i]) if signs is None else signs
        assert row.whitened == pytest.approx((signs * expected[i]).tolist()) and row.deviation == apart[i]


def test_whitening_weighted_by_rows(spark):
    rows = [(i, [float(v)], "", "") for i, v in enumerate([0, 0, 0, 4])]
    fit = whitening.whiten(spark.createDataFrame(rows, VECTORS), weighted=True)
    assert fit.distinct == 4 and sum(r.whitened[0] for r in fit.rows.collect()) == pytest.approx(0)


@pytest.mark.parametrize("vectors, rows", [([], 0), ([[1.0, 2.0]], 1), ([[1.0, 2.0]] * 3, 3), ([[3e38, 1.0], [1.0, 2.0]], 2)])
def test_whitening_of_few_vectors(spark, vectors, rows):
    fit = whitening.whiten(spark.createDataFrame([(i, v, "", "") for i, v in enumerate(vectors)], VECTORS))
    assert fit.rows.count() == rows and len(fit.explained) == (len(set(map(tuple, vectors))) > 1)


def counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    again = {i + j for i, run in enumerate(runs) if runs.count(run) > 1 for j in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again)


def test_text_counts_match_brute_force(spark, monkeypatch):
    texts = [None, "", " \n\t", "a", "a a a", "a a a a", "é| é| é|\né| é| é|\n\n \n", "x\x1fy\x0bz\x85 w", "a b c\na b c\na b c", prose(1, 40) + "\n" + prose(1, 40)]
    for piece in (quality_rules.PIECE, 7):  # also with texts read in many pieces
        monkeypatch.setattr(quality_rules, "PIECE", piece)
        assert [quality_rules.measure_text((t or "").encode())[:5] for t in texts] == [counts(t or "") for t in texts]
    rows = made(spark, list(enumerate(texts))).select(quality_rules.measured("text").alias("m")).collect()
    assert [tuple(r.m)[:5] for r in rows] == [counts(t or "") for t in texts]


def test_chance_is_the_binomial_distribution():
    for trials, rate in ((1, 0.3), (30, 0.05), (200, 0.9)):
        for k in range(trials + 1):
            exact = sum(math.comb(trials, i) * rate**i * (1 - rate) ** (trials - i) for i in range(k + 1))
            assert quality_rules.chance(k, trials, rate) == pytest.approx(exact, rel=1e-9)
    assert quality_rules.chance(50_000, 1_000_000, 0.05) == pytest.approx(0.5, abs=0.01)


def test_quality_cutoffs_are_proven_on_held_out_labels(spark):
    shout = lambda i: " ".join(w.upper() + "$" for w in prose(i, 60).split())
    rows = [(i, shout(i) if i % 5 == 0 else prose(i, 60), "aa") for i in range(1000)]
    rows += [(2000 + i, shout(i + 3000), "few") for i in range(20)] + [(3000, prose(1, 20), None), (3001, "a b c " * 40, "aa"), *ODD]
    labels = spark.createDataFrame([(i, int(i % 5 > 0), "t") for i in range(900)] + [(2000, 0, "t"), (None, 1, "t"), (7, None, "t")], "doc_id long, quality int, text string")
    got = quality_rules.judge(made(spark, rows), labels).collect()
    kept = {r.doc_id: r.kept for r in got}
    assert len(got) == len(rows)
    assert not any(kept[i] for i in range(900, 1000, 5)) and sum(kept[i] for i in range(900, 1000) if i % 5) >= 76  # not seen with labels
    assert all(kept[2000 + i] for i in range(20)) and not kept[3000] and not kept[3001]  # nothing is proven for "few"
    assert all(r.kept for r in quality_rules.judge(made(spark, rows[:900]), labels.limit(0)).collect())
    assert quality_rules.judge(made(spark, []), labels).count() == 0


def ranked(docs, items, most):
    terms = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    found = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    sizes = [sum(c.values()) for _, c in found]
    n, length, result = sum(s > 0 for s in sizes), sum(sizes), []
    holding = Counter(t for _, c in found for t in c)
    for item, text in items:
        scores = []
        for (doc_id, c), size in zip(found, sizes):
            norm = 50 + 50 * size * n // length
            parts = [math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * norm)) for t in set(terms(text)) if t in c]
            if sum(parts) and doc_id is not None:
                scores.append((-sum(parts), doc_id))
        result += [(item, i + 1, doc_id, -score) for i, (score, doc_id) in enumerate(sorted(scores)[:most])]
    return sorted(result)


@pytest.mark.parametrize("block", [5000, 2])
def test_ranked_search_matches_brute_force(spark, block):
    docs = [(i, prose(i % 150, 5 + i % 40)) for i in range(200)] + [(500, "MILL mill, É-mill 7"), *ODD]
    items = [(1, prose(3, 12)), (2, "the mill THE É"), (3, None), (4, "nowhere"), (5, prose(9, 60))]
    queries = spark.createDataFrame([(i, t, "x") for i, t in items], "item_id long, text string, doc_id string")
    got = lexical_search.search(made(spark, docs), queries, most=7, block=block).collect()
    assert sorted(map(tuple, got)) == ranked(docs, [q for q in items if q[1]], 7)


def test_ranked_search_without_documents_or_queries(spark):
    queries = spark.createDataFrame([(1, "mill")], "item_id long, text string")
    assert lexical_search.search(made(spark, []), queries).count() == 0
    assert lexical_search.search(made(spark, ODD), queries.limit(0)).count() == 0


def test_balls_prune_documents_that_cannot_score():
    parts = np.zeros((1000, 4), np.int64)
    parts[:500, 0], parts[500:, 1] = 10 + np.arange(500) % 3, 1000 + np.arange(500)
    best = []
    scored = lexical_search.BallTree(parts).search(np.array([1]), np.arange(1000), best, 5)
    assert sorted(best) == [(1495 + i, -995 - i) for i in range(5)] and scored < 200


def test_balls_find_the_best_of_sparse_vectors(monkeypatch):
    monkeypatch.setattr(lexical_search, "LEAF", 2)
    draw = np.random.default_rng(8)
    parts = draw.integers(0, 40, (300, 12)) * (draw.random((300, 12)) < 0.2)
    tree, keys = lexical_search.BallTree(parts), np.arange(300) * 3
    for terms in (np.array([0]), np.array([1, 5, 7]), np.arange(12)):
        best = []
        tree.search(terms, keys, best, 9)
        assert sorted(best, reverse=True) == sorted(((int(s), -int(k)) for s, k in zip(parts[:, terms].sum(axis=1), keys) if s), reverse=True)[:9]
