"""The language model: base scores against plain Python, probabilities that sum to one, and what it has learned."""

from __future__ import annotations

import random
from collections import Counter
from math import log10

import numpy as np
import pytest

from candlespark.llm import likelihood as L

R = random.Random(3)
#: Two made-up languages that share no word.
LANGUAGES = [["".join(R.choice(letters) for _ in range(R.randint(1, 6))) for _ in range(400)] for letters in ("abcdef", "uvwxyz")]
TEXTS = [" ".join(R.choice(words[: R.choice([8, 400])]) for _ in range(R.randint(5, 80))) for words in LANGUAGES for _ in range(400)]
TRAINED, HELD_OUT = TEXTS[::2], TEXTS[1::2]
ODD = [None, "", " \t\n", "Äé ß", "unseen " * 20_000, "q" * 50_000, TEXTS[0], TEXTS[0]]


@pytest.fixture(scope="module")
def learned(spark):
    return L.learn_likelihoods(spark.createDataFrame([(t,) for t in TRAINED], "text string").repartition(4))


def test_scores_equal_plain_counts_and_beat_them(spark, learned, monkeypatch):
    rows = [(i, "x", t) for i, t in enumerate(HELD_OUT + ODD)]
    got = L.log_likelihood(spark.createDataFrame(rows, "doc_id long, score string, text string"), learned).collect()
    counts = Counter(w for t in TRAINED for w in [*t.split(), ""])
    n, v = sum(counts.values()), len(counts)
    assert (learned.vocabulary.tokens, learned.vocabulary.words) == (n, v)
    assert len(got) == len(rows)
    for r in got:
        tokens = [*(rows[r.doc_id][2] or "").lower().split(), ""]
        assert (r.n_tokens, r.n_known) == (len(tokens), sum(w in counts for w in tokens))
        assert r.base_score == pytest.approx(sum(log10((counts[w] + 1) / (n + v + 1)) for w in tokens))
        assert np.isfinite(r.score) and r.score < 0
    real = [r for r in got if r.doc_id < len(HELD_OUT)]
    # Knowing the language of the words before saves nearly half of the choices.
    assert sum(r.score - r.base_score for r in real) / sum(r.n_tokens for r in real) > 0.15


def test_words_that_tasks_do_not_know_by_heart_score_alike(spark, monkeypatch):
    train, docs = (spark.createDataFrame(list(enumerate(t)), "doc_id long, text string").coalesce(1) for t in (TRAINED[:50], HELD_OUT[:20]))
    expected = L.log_likelihood(docs, L.learn_likelihoods(train)).orderBy("doc_id").toPandas()
    monkeypatch.setattr(L, "LISTED", 100)
    got = L.log_likelihood(docs, L.learn_likelihoods(train)).orderBy("doc_id").toPandas()
    for c in expected:
        assert np.allclose(got[c], expected[c])


def test_probabilities_of_all_next_tokens_sum_to_one(learned):
    v = learned.vocabulary
    before = L.Codes(v)
    classes = before.classes[before.of([w.encode() for w in TRAINED[0].split()[:6]])]
    total = 0.0
    for c in range(v.classes - 1):
        p = np.exp(learned.model.log_probabilities(np.append(classes, c).astype(np.int16))[-1])
        total += p
    assert total == pytest.approx(1, abs=1e-4)
    # Within a class, all words and one share for unseen ones.
    k = v.class_of(b"zzzzzzzzz")
    own = [n for w, n in v.listed.items() if v.class_of(w) == k]
    assert sum(n + 1 for n in own) + 1 == v.class_tokens[k] + v.class_words[k] + 1


def test_empty_tables(spark, learned):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert L.log_likelihood(none, learned).count() == 0
    (row,) = L.log_likelihood(spark.createDataFrame([(1, "a b")], "doc_id long, text string"), L.learn_likelihoods(none)).collect()
    assert (row.n_tokens, row.n_known, row.base_score) == (3, 0, 0) and np.isfinite(row.score)
