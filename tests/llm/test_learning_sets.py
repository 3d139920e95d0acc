"""Toxicity, spelling variants and hard negatives on small tables that the tests build."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from loglens.llm import hard_negatives, spelling, toxicity


def brute_variants(texts, ratio=5):
    def near(a, b):
        if len(a) > len(b):
            a, b = b, a
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))

    counts = Counter(word for text in texts for word in (text or "").split())
    known = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    out, forms = {}, {}
    for word, n in known.items():
        others = sorted((-m, other) for other, m in known.items() if near(word, other))
        best = others[0] if others and -others[0][0] >= ratio * n else (None, None)
        forms[word] = best[1]
        out[word] = [best[1], n, len(others), None if best[0] is None else -best[0]]
    for word in out:
        root = word
        while forms[root]:
            root = forms[root]
        out[word].append(root)
    return out


@pytest.mark.parametrize("most", [500, 3])
def test_variants_equal_brute_force(spark, monkeypatch, most):
    monkeypatch.setattr(spelling, "MOST_WORDS", most)
    random.seed(1)
    # Made-up words over few letters, so that many are near each other.
    words = {"".join(random.choice("abé") for _ in range(random.randrange(5, 10))) for _ in range(250)}
    words |= {"a" * n for n in range(4, 12)} | {"x" * 3000, "x" * 3001}
    texts = [" ".join([w] * random.choice([1, 4, 5, 6, 30, 160, 900])) for w in sorted(words)] + [None, "", "12 !?"]
    texts += ["rstuvw " * 5, "rstuvx " * 30, "rstuyx " * 160]
    docs = spark.createDataFrame([(t, "own") for t in texts], "text string, word string")
    got = {r.word: [r.form, r.n, r.n_near, r.form_n, r.root] for r in spelling.spelling_variants(docs).collect()}
    assert got == brute_variants(texts) and any(v[0] != v[4] for v in got.values() if v[0])


def test_words_are_runs_of_letters_in_lower_case(spark):
    docs = spark.createDataFrame([("Straßen9STRAßEN-straßen_ÉTUDIER étudier",)] * 3, "text string")
    assert {tuple(r) for r in spelling.count_words(docs, least_count=3).collect()} == {
        ("straßen", 9), ("Étudier", 3), ("étudier", 3)}
    assert spelling.spelling_variants(docs.limit(0)).isEmpty()


def test_toxic_texts_are_told_apart(spark):
    random.seed(2)
    plain = [f"w{i}" for i in range(300)]
    # Made-up insults.
    rude = ["blorgface", "snizzle"]
    rows = []
    for i in range(1500):
        said = random.choices(plain, k=random.randrange(0, 60))
        toxic = i % 5 == 0
        if toxic:
            said.insert(random.randrange(len(said) + 1), random.choice(rude))
        rows.append((i, " ".join(said) or None, int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    labels = docs.filter("doc_id < 1000").select("doc_id", "toxic").unionAll(
        spark.createDataFrame([(None, 1), (3, None), (5000, 1), (4, 7)], "doc_id long, toxic int"))
    weights = toxicity.learn_toxicity(docs.drop("toxic"), labels)
    assert weights == toxicity.learn_toxicity(docs.drop("toxic"), labels) and len(weights) < 200
    score = toxicity.toxicity_scorer(weights)
    held_out = docs.filter("doc_id >= 1000").select("toxic", score("text").alias("score")).collect()
    assert all((r.score >= 0.5) == bool(r.toxic) and 0 <= r.score <= 1 for r in held_out)
    long = spark.createDataFrame([("w1 " * 400_000 + "snizzle",), ("w1 " * 400_000,), ("",), (None,)], "text string")
    assert [r[0] >= 0.5 for r in long.select(score("text")).collect()] == [True, False, False, False]


def test_without_labels_nothing_is_toxic(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    for labels in ([], [(1, 0)]):
        weights = toxicity.learn_toxicity(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
        assert all(r[0] < 0.5 for r in docs.select(toxicity.toxicity_scorer(weights)("text")).collect())
    assert docs.limit(0).select(toxicity.toxicity_scorer({1: 0.5})("text")).isEmpty()


def brute_negatives(rows, is_anchor):
    ids, labels = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
    table = np.floor(256 * np.array([r[2] for r in rows])).astype(np.int64)
    out = set()
    for a in np.flatnonzero(is_anchor(ids)):
        score = table @ table[a]
        order = np.lexsort((ids, -score))
        for p in [j for j in order if labels[j] == labels[a] and j != a][:5]:
            close = [j for j in order if labels[j] != labels[a] and 30 * score[p] <= 100 * score[j] <= 90 * score[p]]
            out |= {(ids[a], ids[p], rank + 1, ids[j], score[p], score[j]) for rank, j in enumerate(close[:10])}
    return out


@pytest.mark.parametrize("spread, scale, most", [(0.05, 1, 10**6), (1.0, 3e4, 400)])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, spread, scale, most):
    monkeypatch.setattr(hard_negatives, "WINDOW", 32)
    monkeypatch.setattr(hard_negatives, "MOST_BROADCAST", most)
    random.seed(3)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(6, 12))
    rows = [(i, int(rng.integers(4)), (scale * (centres[i % 6] + spread * rng.normal(size=12))).tolist()) for i in range(700)]
    # A third of the rows are the same vector, and one row is all zeros.
    rows = [(i, label, rows[0][2] if i % 3 == 0 else v) for i, label, v in rows] + [(900, 1, [0.0] * 12)]
    odd = [(910, None, rows[1][2]), (911, 1, None), (912, 1, [float("nan")] * 12), (913, 1, [None] * 12),
           (914, 2, [float("inf")] * 12), (None, 1, rows[1][2]), rows[0]]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, label int, embedding array<double>").withColumn("id", F.lit("own"))
    found = hard_negatives.hard_negatives(vectors, F.col("vec_id") % 50 == 0).collect()
    assert {tuple(r) for r in found} == brute_negatives(rows, lambda ids: ids % 50 == 0)
    assert len(found) == len(set(found))


def test_few_windows_are_scored():
    rng = np.random.default_rng(4)
    references = np.eye(2, 3)
    anchors, rows = rng.integers(-900, 900, (200, 3)), rng.integers(-900, 900, (50, 3)) // 50 + [800, 10, 5]
    norms, angles = hard_negatives._angles(anchors, references)
    row_norms, row_angles = hard_negatives._angles(rows, references)
    low, high = hard_negatives.score_bounds(norms, angles, row_norms.min(), row_norms.max(), row_angles.min(0), row_angles.max(0))
    scores = anchors @ rows.T
    assert (low <= scores.min(1)).all() and (scores.max(1) <= high).all()
    assert (high < 0.9 * norms * row_norms.max()).mean() > 0.5


def test_no_vectors_or_anchors_give_no_negatives(spark):
    vectors = spark.createDataFrame([(1, 1, [1.0]), (2, 2, [0.5])], "vec_id long, label int, embedding array<double>")
    assert hard_negatives.hard_negatives(vectors.limit(0), F.lit(True)).isEmpty()
    assert hard_negatives.hard_negatives(vectors, F.lit(False)).isEmpty()
    assert hard_negatives.hard_negatives(vectors, F.lit(True)).isEmpty()
