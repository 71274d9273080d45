"""Similarity joins and decontamination against plain Python over small made-up texts."""

from __future__ import annotations

import random
import re

import numpy as np

from candlespark.llm import line_parts
from candlespark.llm.leaks import contamination
from candlespark.llm.near_duplicates import near_duplicates
from candlespark.llm.repeated_lines import ROUNDS, remove_repeated_lines, repeated_lines, shared_pairs
from candlespark.session import Scratch

ODD = [(901, None), (902, ""), (903, " \n"), (904, "a b"), (905, "A  b"), (906, "a b c")]
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def runs(text, lower=True):
    words = re.findall(r"[^\x20\x09-\x0D]+", text.translate(LOWER) if lower else text)
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def similar(a, b):
    return bool(a) and bool(b) and 5 * len(a & b) >= 4 * len(a | b)


def edited_texts(seed, n, most_words):
    """Made-up texts: a few originals, each copied often with up to three changed words."""
    r = random.Random(seed)
    words = [f"w{i}" for i in range(200)]
    originals = [[r.choice(words) for _ in range(r.randint(1, most_words))] for _ in range(8)]
    for _ in range(n):
        text = list(r.choice(originals))
        for _ in range(r.randint(0, 3)):
            text[r.randrange(len(text))] = r.choice(words)
        yield " ".join(text)


def test_groups_are_those_of_all_pairs(spark):
    rows = [*enumerate(edited_texts(1, 160, 70)), *ODD]
    sets = {i: runs(t or "") for i, t in rows}
    group = {i: i for i in sets}
    changed = True
    links = [(a, b) for a in sets for b in sets if a < b and similar(sets[a], sets[b])]
    while changed:
        changed = False
        for a, b in links:
            low = min(group[a], group[b])
            changed |= group[a] != low or group[b] != low
            group[a] = group[b] = low
    # Columns that the operator has itself inside don't disturb it.
    docs = spark.createDataFrame([(i, t, "x", 7) for i, t in rows], "doc_id long, text string, token string, n int")
    assert {tuple(r) for r in near_duplicates(docs).collect()} == {(i, len(sets[i]), group[i]) for i in sets}
    assert near_duplicates(docs.limit(0)).count() == 0


def test_pairs_count_alike_in_either_order(spark):
    """Many copies ask for several common shingles, whose first documents are in different groups."""
    words = [f"w{i}" for i in range(13)]
    texts = [" ".join(words[:10]), *(" ".join([*words, f"end{i}"]) for i in range(200))]
    docs = spark.createDataFrame([*enumerate(texts, 1)], "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in near_duplicates(docs).collect()} == {1: 1} | dict.fromkeys(range(2, 202), 2)


def test_edited_copies_are_compared_with_their_original_not_with_each_other(spark, monkeypatch):
    """Each copy is similar to the original, which comes last, and to no other copy; or to none at all."""
    r, words = random.Random(5), [f"w{i}" for i in range(150)]

    def copy(i, edits):
        text = list(words)
        for k in r.sample(range(1, 24), edits):
            text[6 * k] = f"edit{i}at{k}"
        return " ".join(text)

    texts = [*(copy(i, 3) for i in range(200)), *(copy(i, 4) for i in range(200, 300)), " ".join(words)]
    compared, stage = [], Scratch.stage

    def staged(work, df, name, by=None):
        rows = stage(work, df, name, by)
        if name in ("pairs", "similar-candidates"):
            compared.append(rows.count())
        return rows

    monkeypatch.setattr(Scratch, "stage", staged)
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    groups = {r.doc_id: r.component_id for r in near_duplicates(docs).collect()}
    assert groups == dict.fromkeys([*range(200), 300], 0) | {i: i for i in range(200, 300)}
    assert max(compared) < 2 * len(texts)


def test_later_lines_go_if_similar_to_an_earlier_one(spark):
    texts = list(edited_texts(2, 240, 40))
    rows = [(i, "\n".join(texts[3 * i : 3 * i + 3])) for i in range(80)] + ODD
    seen, expected = [], set()
    for i, text in rows:
        for k, line in enumerate((text or "").split("\n")):
            now = set(re.findall(r"[^ \t\n\r\f\v]+", line))
            if any(now and 5 * len(now & x) >= 4 * len(now | x) for x in seen):
                expected.add((i, k))
            seen.append(now)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {tuple(r) for r in repeated_lines(docs).collect()} == expected
    left = {r.doc_id: (r.text, r.n_removed) for r in remove_repeated_lines(docs).collect()}
    for i, text in rows:
        lines = [x for k, x in enumerate((text or "").split("\n")) if (i, k) not in expected]
        assert left[i] == (None if text is None else "\n".join(lines), sum(d == i for d, _ in expected))
    assert remove_repeated_lines(docs.limit(0)).count() == 0


def test_a_line_with_one_changed_word_goes_and_many_lines_take_time_in_proportion(spark):
    words = [f"word{i}" for i in range(20)]
    lines = [" ".join(words), " ".join([*words[:7], "other", *words[8:]]), " ".join(reversed(words)), " ".join([*words[:16], "a", "b", "c", "d"])]
    docs = spark.createDataFrame([(1, "\n".join(lines), 0), (2, "same line\nkept\n" * 30_000, 0)], "doc_id long, text string, gone int")
    left = {r.doc_id: (r.text, r.n_removed) for r in remove_repeated_lines(docs).collect()}
    assert left[1] == ("\n".join([lines[0], lines[3]]), 2)
    assert left[2] == ("same line\nkept\n", 59_998)


def test_short_lines_with_a_word_more_or_less_go(spark, monkeypatch):
    """Each length up to 14, with words left out at all places; and no plan holds tables of words."""
    texts = []
    for n in range(3, 15):
        words = [f"{'x' * (i % 4)}{n}w{i}" for i in range(n)]
        texts += [" ".join(words), *(" ".join(words[:i] + words[i + 1 :]) for i in range(n)), " ".join(words[2:]), " ".join([*words, "more"])]
    seen, expected = [], set()
    for k, text in enumerate(texts):
        now = set(text.split())
        if any(5 * len(now & x) >= 4 * len(now | x) for x in seen):
            expected.add((1, k))
        seen.append(now)
    plans, stage = [], Scratch.stage

    def staged(work, df, name, by=None):
        plans.append(len(df._jdf.queryExecution().toString()))
        return stage(work, df, name, by)

    monkeypatch.setattr(Scratch, "stage", staged)
    docs = spark.createDataFrame([(1, "\n".join(texts))], "doc_id long, text string")
    assert {tuple(r) for r in repeated_lines(docs).collect()} == expected
    assert max(plans) < 200_000


def test_similar_lines_have_a_key_in_common_and_few_different_bits():
    """Made-up lines of 1 to 130 words, each with a copy as different as similar lines can be."""
    r = random.Random(3)
    lines = []
    for n in [*range(1, 131)] * 4:
        words = [f"w{r.randrange(10**6)}" for _ in range(n)]
        shared = r.randint(-(-4 * n // 5), n)
        more = (5 * shared - 4 * n) // 4
        lines += [" ".join(words).encode(), " ".join([*words[:shared], *(f"more{i}" for i in range(r.randint(0, more)))]).encode()]
    described = line_parts.distinct_words(lines)
    assert described.n.tolist() == [len(set(x.split())) for x in lines]
    size, keys = line_parts.join_keys(described)
    keys = [set(k.tolist()) for k in np.split(keys, np.cumsum(size)[:-1])]
    bits = line_parts.bitmaps(described)
    pairs = [(a, a + 1) for a in range(0, len(lines), 2) if similar(set(lines[a].split()), set(lines[a + 1].split()))]
    assert len(pairs) > 400 and all(keys[a] & keys[b] for a, b in pairs)
    assert all(np.bitwise_count((bits[a] ^ bits[b]).view(np.uint64)).sum() <= len(set(lines[a].split()) ^ set(lines[b].split())) for a, b in pairs)


def test_edited_lines_that_are_not_similar_are_not_compared(spark, monkeypatch):
    """Made-up copies of one line, each with a quarter of its words changed at places of its own."""
    r, words, lines = random.Random(9), [f"{'x' * (i % 5)}word{i}" for i in range(80)], []
    for i in range(150):
        text = list(words)
        for k in r.sample(range(80), 20):
            text[k] = f"edit{i}at{k}"
        lines.append(" ".join(text))
    compared, stage = [], Scratch.stage

    def staged(work, df, name, by=None):
        rows = stage(work, df, name, by)
        if name == "candidates":
            compared.append(rows.count())
        return rows

    monkeypatch.setattr(Scratch, "stage", staged)
    assert repeated_lines(spark.createDataFrame([(1, "\n".join(lines))], "doc_id long, text string")).count() == 0
    assert sum(compared) < len(lines)


def test_pairs_of_lines_are_shuffled_once_and_in_rounds(spark, monkeypatch):
    pairs = [(7, 3, 30, 0), (7, 1, 20, 4), (7, 2, 25, 1), (8, 1, 20, 5), (-9, 2, 25, 2), (-9, 5, 28, 3)]
    rows = spark.createDataFrame(pairs, "pair long, at long, n int, place int")
    with Scratch(spark) as work:
        plans, stage = [], work.stage

        def staged(df, name):
            plans.append(df._jdf.queryExecution().executedPlan().toString())
            return stage(df, name)

        monkeypatch.setattr(work, "stage", staged)
        found = {(r.pair, r.at, tuple(r.first)) for r in shared_pairs(rows, work).collect()}
    assert found == {(7, 1, (1, 20, 4)), (7, 2, (1, 20, 4)), (7, 3, (1, 20, 4)), (-9, 2, (2, 25, 2)), (-9, 5, (2, 25, 2))}
    assert len(plans) == ROUNDS and all(p.count("Exchange") == 1 for p in plans)


def test_items_are_found_at_every_place_and_length(spark):
    ten = "one two three four five six seven eight nine ten"
    items = [(1, "alpha beta"), (2, f"{ten} eleven"), (3, None), (4, "..."), (5, "Été été")]
    docs = [
        (1, "Alpha, BETA! gamma alpha beta", 5, 4, ["1"]),
        (2, f"x {ten.upper()} y", 12, 10, ["2"]),
        (3, None, 0, 0, []),
        (4, "two three four five six seven eight nine ten eleven", 10, 10, ["2"]),
        (5, "one two three four five six seven eight nine nein", 10, 0, []),
        (6, f"Été été {ten} eleven", 13, 13, ["2", "5"]),
    ]
    table = spark.createDataFrame([d[:2] for d in docs], "doc_id long, text string")
    found = contamination(table, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.n_words, r.n_hit, r["items"]) for r in found) == [(d[0], *d[2:]) for d in docs]
    assert all(r.contaminated == (r.n_hit > 0) for r in found)
    assert contamination(table, spark.createDataFrame([], "item_id long, text string")).where("contaminated").count() == 0
