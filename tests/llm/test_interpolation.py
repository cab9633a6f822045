"""Language-model scores against counts in plain Python."""

from collections import Counter

import numpy as np
import pytest

from adfeeds.llm import interpolation

COLUMNS = "doc_id long, text string, teaches boolean, n_tokens string"


@pytest.fixture()
def small_blocks(monkeypatch):
    monkeypatch.setattr(interpolation, "FIRST", 2000)
    monkeypatch.setattr(interpolation, "BLOCK", 5000)
    monkeypatch.setattr(interpolation, "SHARE", 20000)


def tokens(text):
    return [*(text or "").encode().lower().split(), None]


def test_counts_and_base_score_equal_plain_counts(spark, prose, staging, small_blocks):
    texts = [None, "", " \t\n", "É é A a", prose(1), prose(1), "odd " * 3000, *(prose(i) for i in range(60))]
    rows = [(i if i != 5 else None, t, i % 5 != 0 if i != 2 else None, "x") for i, t in enumerate(texts)]
    found = interpolation.score_texts(spark.createDataFrame(rows, COLUMNS), staging).collect()
    counts = Counter(w for _, t, teaches, _ in rows if teaches for w in tokens(t))
    n, v = sum(counts.values()), len(counts)
    expected = sorted(
        (str(i), len(tokens(t)), sum(counts[w] > 0 for w in tokens(t)), n, round(sum(np.log10((counts[w] + 0.1) / (n + 0.1 * (v + 1))) for w in tokens(t)), 6))
        for i, t, _, _ in rows
    )
    assert sorted((str(r["doc_id"]), r["n_tokens"], r["n_known"], r["train_tokens"], round(r["base_score"], 6)) for r in found) == expected
    assert all(r["score"] < 0 for r in found)


def test_unseen_texts_get_better_scores_from_word_order(spark, staging, small_blocks):
    """A made-up language in which each word has three followers."""
    rng = np.random.default_rng(2)
    texts = []
    for _ in range(400):
        at, words = 0, []
        for _ in range(60):
            at = (3 * at + int(rng.integers(1, 4))) % 50
            words.append(f"w{at}")
        texts.append(" ".join(words))
    rows = [(i, t, i < 300, "x") for i, t in enumerate(texts)]
    held = [r for r in interpolation.score_texts(spark.createDataFrame(rows, COLUMNS), staging).collect() if r["doc_id"] >= 300]
    assert len(held) == 100 and sum(r["score"] for r in held) > 0.6 * sum(r["base_score"] for r in held)


def test_probabilities_of_all_words_sum_to_one():
    word, pair = np.array([5, 3, 2, 0]), np.array([1, 0, 2, 0])  # the last word is unknown
    weights = interpolation.learn_weights(np.array([2, 0]), np.array([[0.5, 1.0, 1.0], [0.0, 2.0, 1.0]]), np.array([9, 9]))
    for before, followers in ((3, pair), (0, 0 * pair)):
        level, shares = interpolation.estimates(word, np.full(4, before), followers, 10, 3)
        assert np.isclose((weights[level] * shares).sum(), 1)


def test_weights_reach_the_best_likelihood():
    rng = np.random.default_rng(5)
    ratios = np.column_stack([rng.choice([0, 5, 40], 200), rng.uniform(0.1, 9, 200), np.ones(200)])
    n = rng.integers(1, 50, 200)
    weights = interpolation.learn_weights(np.ones(200, int), ratios, n)
    assert np.allclose(weights.sum(axis=1), 1) and weights[0, 0] == 0

    def likelihood(w):
        return n @ np.log(ratios @ w) + np.log(w).sum()

    best = max(likelihood(np.array([a, b, 1 - a - b])) for a in np.arange(0.01, 1, 0.01) for b in np.arange(0.01, 0.995 - a, 0.01))
    assert likelihood(weights[1]) > best - 0.01 * n.sum() / 100


def test_no_texts_and_nothing_to_learn_from(spark, staging):
    assert interpolation.score_texts(spark.createDataFrame([], COLUMNS), staging).count() == 0
    found = interpolation.score_texts(spark.createDataFrame([(1, "a b", False, "x")], COLUMNS), f"{staging}-one").collect()
    assert [(r["n_tokens"], r["n_known"], r["train_tokens"]) for r in found] == [(3, 0, 0)] and found[0]["score"] == pytest.approx(3 * np.log10(0.5), abs=1)
