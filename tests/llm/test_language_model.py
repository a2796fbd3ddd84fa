"""The hidden Markov language model against sums over all state paths and plain counts."""

from __future__ import annotations

import math
import random
from collections import Counter
from itertools import product

import numpy as np
import pytest

from riderisk.llm import language_model as lm


@pytest.fixture(scope="module")
def tiny():
    """Made-up parameters: three states, four symbols and the row for no token."""
    rng = np.random.default_rng(3)
    emit = rng.dirichlet(np.ones(4), 3).T
    return lm.Parameters(rng.dirichlet(np.ones(3)), rng.dirichlet(np.ones(3)), rng.dirichlet(np.ones(3), 3), np.vstack([emit, np.ones(3)]))


def _paths(parameters, symbols, first):
    for path in product(range(3), repeat=len(symbols)):
        p = first[path[0]] * parameters.emit[symbols[0], path[0]]
        for before, now, symbol in zip(path, path[1:], symbols[1:]):
            p *= parameters.step[before, now] * parameters.emit[symbol, now]
        yield path, p


def test_likelihood_and_expected_counts_equal_sums_over_paths(tiny):
    texts = [[2], [0, 1, 3, 1], [3, 3], [1, 2, 0, 0, 2]]
    found = lm.log10_likelihood(np.concatenate(texts), np.array(list(map(len, texts))), tiny)
    assert found == pytest.approx([math.log10(sum(p for _, p in _paths(tiny, t, tiny.first))) for t in texts])
    expected = lm.Expected(tiny)
    expected.add(np.array([t + [4] * (5 - len(t)) for t in texts]), np.array([True, True, False, True]))
    emit, step, first = np.zeros((5, 3)), np.zeros((3, 3)), np.zeros(3)
    for text, starts in zip(texts, (True, True, False, True)):
        paths = list(_paths(tiny, text, tiny.first if starts else tiny.anywhere))
        total = sum(p for _, p in paths)
        for path, p in paths:
            first[path[0]] += starts * p / total
            for symbol, state in zip(text, path):
                emit[symbol, state] += p / total
            for before, now in zip(path, path[1:]):
                step[before, now] += p / total
    assert expected.emit[:4] == pytest.approx(emit[:4])
    assert expected.step == pytest.approx(step) and expected.first == pytest.approx(first)


def test_stretches_hold_every_token_once():
    sizes = np.array([1, lm.STRETCH, lm.STRETCH + 1, 5])
    symbols = np.arange(sizes.sum())
    rows, starts = lm.stretches(symbols, sizes)
    assert starts.tolist() == [True, True, True, False, True]
    assert rows[rows <= sizes.sum()].tolist() == symbols.tolist()


def test_scores(spark, make_docs):
    """Made-up texts in two languages, one text with more different words than have symbols."""
    rng = random.Random(5)
    words = [[f"{start}{i}" for i in range(40)] for start in "AÉ"]
    texts = [" ".join(rng.choices(rng.choice(words), k=60)) for _ in range(300)] + [" ".join(f"w{i}" for i in range(70_000))]
    model = lm.fit(make_docs(texts + [None]))
    counts = Counter(w for t in texts for w in t.replace("A", "a").split())
    total, different = counts.total() + len(texts) + 1, len(counts) + 1
    assert (model.tokens, model.different) == (total, different)
    asked = [" ".join(rng.choices(own, k=50)) for own in words for _ in range(20)] + [None, "", " new\tA1\x0bw69999  w5 É2", "A1"] * 2
    rows = lm.score(make_docs(asked, "score"), model).orderBy("doc_id").collect()
    assert rows[0].asDict().keys() == {"doc_id", "lang", "source", "n_tokens", "n_known", "base_score", "score"}
    for row, text in zip(rows, asked, strict=True):
        own = (text or "").replace("A", "a").split()
        c = [counts[w] for w in own] + [len(texts) + 1]
        assert (row["n_tokens"], row["n_known"]) == (len(c), sum(n > 0 for n in c))
        assert row["base_score"] == pytest.approx(sum(math.log10((n + 1) / (total + different + 1)) for n in c))
    assert all(row["score"] > row["base_score"] + 5 for row in rows[:40])
    assert rows[40]["score"] == rows[41]["score"] == rows[44]["score"]


def test_all_single_words_together_have_at_most_probability_one(spark, make_docs):
    model = lm.fit(make_docs(["a b c", "b é", "c c"]))
    rows = lm.score(make_docs(["", "a", "b", "c", "é", "unknown"]), model).collect()
    assert 0 < sum(10 ** row["score"] for row in rows) <= 1


def test_nothing_to_learn_from_or_to_score(spark, make_docs):
    model = lm.fit(make_docs([]))
    rows = lm.score(make_docs(["a b", None]), model).collect()
    assert [(r["n_known"], r["base_score"]) for r in rows] == [(0, 0), (0, 0)] and all(r["score"] < 0 for r in rows)
    assert lm.score(make_docs([]), model).isEmpty()
