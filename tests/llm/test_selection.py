"""Resampling and ranked search against plain Python over the same rows."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter
from math import floor, log
from zlib import crc32

import pytest

from candlespark.llm import importance, ranked_search

R = random.Random(7)
WORDS = ["".join(R.choice("abcdé") for _ in range(R.randint(1, 4))) for _ in range(60)]


def made_up_text(n: int) -> str:
    return " ".join(R.choice(WORDS[: R.choice([5, 60])]) for _ in range(n))


DOCS = [(i, made_up_text(R.randint(0, 60))) for i in range(300)] + [
    (300, None), (301, ""), (302, "..."), (303, "ABC abc-Abc"), (304, made_up_text(30_000)), (305, "x" * 70_000), (306, WORDS[0]), (306, WORDS[0]),
]
ITEMS = [(i, made_up_text(R.randint(1, 25))) for i in range(30)] + [(30, None), (31, "nowhere"), (32, WORDS[0]), (32, WORDS[0]), (None, WORDS[1])]


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_crcs_of_word_runs_follow_from_two_prefixes():
    words = [w.encode() for w in WORDS] + [b"x" * 5000]
    expected = [crc32(b" ".join(words[i : i + n])) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    assert importance.run_crcs(words, 1, 3).tolist() == expected
    assert importance.run_crcs([b"a"], 2, 3).tolist() == importance.run_crcs([], 1, 3).tolist() == []


@pytest.mark.parametrize("longest", [1, 2])
def test_resampling_equals_plain_python(spark, longest):
    buckets, percent = 500, 10
    words = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
    runs = lambda text: [crc32(" ".join(w[i : i + n]).encode()) % buckets for w in [words(text)] for n in range(1, longest + 1) for i in range(len(w) - n + 1)]
    corpus, target = (Counter(b for _, text in rows for b in runs(text)) for rows in (DOCS, ITEMS))
    s, t = sum(corpus.values()), sum(target.values())
    gain = {b: floor(1000 * log((target[b] + 1) * (s + buckets) / ((corpus[b] + 1) * (t + buckets)))) for b in range(buckets)}
    rows = []
    for i, text in DOCS:
        found = runs(text)
        weight = sum(gain[b] for b in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        rows.append((i, len(found), weight, weight + floor(-1000 * log(-log((h + 0.5) / 2**32))), len(words(text))))
    fit = sorted((r for r in rows if r[4] >= 20), key=lambda r: (-r[3], r[0]))
    rank = {r[0]: k + 1 for k, r in enumerate(fit[: percent * len(fit) // 100])}
    docs = spark.createDataFrame([(i, t, 5) for i, t in DOCS], "doc_id long, text string, score int")
    got = importance.resample(docs, spark.createDataFrame(ITEMS, "item_id long, text string"), percent, 20, "7", 1, longest, buckets)
    got = got.select("doc_id", "n_features", "weight", "score", "n_words", "rank").collect()
    order = lambda rows: sorted(rows, key=str)
    assert order(map(tuple, got)) == order((*r, rank.get(r[0])) for r in rows)


def test_search_equals_scoring_every_document(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "QUERIES_AT_ONCE", 20)
    terms = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower(text))
    counts = [(i, Counter(terms(text))) for i, text in DOCS if terms(text)]
    n, all_words = len(counts), sum(sum(c.values()) for _, c in counts)
    held = Counter(w for _, c in counts for w in c)
    expected = set()
    for item, text in dict(ITEMS).items():
        scored = []
        for i, c in counts:
            m = 100 - 90 + 90 * sum(c.values()) * n // all_words
            score = sum(floor(1000 * log((2 * n + 2) / (2 * held[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 8 * m)) for w in set(terms(text)) if w in c)
            scored += [(-score, i)] * (score > 0)
        expected |= {(item, k + 1, i, -s) for k, (s, i) in enumerate(sorted(scored)[:10])}
    docs = spark.createDataFrame([(i, t, "x") for i, t in DOCS], "doc_id long, text string, rank string").repartition(3)
    for block in (8_192, 7):
        monkeypatch.setattr(ranked_search, "BLOCK_DOCS", block)
        got = ranked_search.search(docs, spark.createDataFrame(ITEMS, "item_id long, text string")).collect()
        assert len(got) == len(expected) and set(map(tuple, got)) == expected


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    items, docs = spark.createDataFrame(ITEMS, "item_id long, text string"), spark.createDataFrame(DOCS, "doc_id long, text string")
    assert importance.resample(none, items).count() == ranked_search.search(none, items).count() == 0
    assert ranked_search.search(docs, items.limit(0)).count() == 0
    assert importance.resample(docs, items.limit(0)).count() == len(DOCS)
