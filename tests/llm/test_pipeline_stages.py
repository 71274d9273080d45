"""Each stage of the corpus pipeline on made-up documents: what goes, what stays, and the columns."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline as P

R = random.Random(11)
WORDS = ["".join(R.choice("abcdefghijklmnop") for _ in range(R.randint(2, 9))) for _ in range(3000)]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(n: int = 80) -> str:
    return " ".join(R.choice(WORDS) for _ in range(n)) + "."


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "en", "made up", len(t or "")) for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(1, " ".join(WORDS[:30]))], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    texts = [*(prose() for _ in range(30)), None, "", "too short", "word " * 200]
    documents(spark, texts).write.parquet(f"{path}/documents.parquet")
    return path


def ids(df):
    return sorted(r["doc_id"] for r in df.select("doc_id").collect())


def test_quality_keeps_prose(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = P.keep_good(spark, docs, folder)
    assert kept.columns == docs.columns and ids(kept) == list(range(30))


def test_lines_that_came_before_go_and_blank_rests_with_them(spark, folder):
    line, other = prose(), prose()
    kept = {r["doc_id"]: r for r in P.drop_repeated_lines(spark, documents(spark, [line, f"{line}\n\t", f"{other}\n{line}", None]), folder).collect()}
    assert {i: r["text"] for i, r in kept.items()} == {0: line, 2: other, 3: None}
    assert kept[2]["n_chars"] == len(other)


def test_one_document_of_each_group_and_none_with_benchmark_text_stays(spark, folder):
    text = prose()
    assert ids(P.keep_one_of_each(spark, documents(spark, [text, prose(), text, f"{text} more"]), folder)) == [0, 1]
    assert ids(P.drop_leaks(spark, documents(spark, [text, f"{text} {' '.join(WORDS[5:20])}"]), folder)) == [0]


def test_the_whole_pipeline_gives_token_ids(spark, folder):
    rows = P.run(spark, folder).collect()
    assert len(rows) == 30 and all(r["pieces"] for r in rows)
    assert P.encode(spark, documents(spark, []), folder).count() == 0
