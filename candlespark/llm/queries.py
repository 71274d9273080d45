"""The operators applied to the tables of one folder: ``job(spark, folder)`` returns the result."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession, functions as F

from candlespark.llm import (
    importance, language, leaks, likelihood, near_duplicates, pieces, pseudonyms, quality_votes, ranked_search, repeated_lines,
    token_counts, url_rules,
)

#: Of the tokenizer files in the folder that TOKENIZER_DIR names.
PIECE_MODEL = "piece_bpe_32k.model"
#: Host, path and verdict.
URL_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)
TOKEN_LIMIT = 4096


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def piece_model() -> bytes:
    return token_counts.read_model(os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of every document, and whether decoding them gives its text back."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    decoded = pieces.decode(pieces.encode(docs, piece_model()), piece_model())
    return decoded.select("doc_id", "pieces", F.size("pieces").alias("n_pieces"), F.col("text").eqNullSafe(F.col("decoded")).alias("restored"))


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Which rule decides on each page's address, and how."""
    pages = table(spark, folder, "pages").select("page_id", "url")
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    judged = url_rules.judge_urls(pages, rules).withColumnRenamed("url", "judged_url")
    return pages.join(judged, F.col("url").eqNullSafe(F.col("judged_url"))).select("page_id", "host", "path", "rule", "verdict")


def pseudonymous_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with personal data replaced. Without a key in PSEUDONYM_KEY, one is drawn that nobody keeps."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return pseudonyms.pseudonymise(docs, os.environ.get("PSEUDONYM_KEY") or secrets.token_hex(32))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2
    model = language.learn_languages(docs.where(~held_out).select(F.col("doc_id").alias("key"), "text", "lang"))
    return language.predict_languages(docs.select("doc_id", held_out.alias("held_out"), "text"), model)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 4096 tokens."""
    docs = table(spark, folder, "documents")
    docs = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "text")
    return token_counts.count_tokens(docs, piece_model()).withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    return near_duplicates.near_duplicates(table(spark, folder, "documents"))


def leaked_benchmarks(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document is benchmark text, and a digest of the items it holds."""
    found = leaks.contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", "n_items", F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts behind the quality rules and the verdict on every document."""
    return quality_votes.judge_quality(table(spark, folder, "documents"), keep=["doc_id"]).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality"
    )


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the lines that an earlier document, or an earlier place, has already."""
    return repeated_lines.remove_repeated_lines(table(spark, folder, "documents").select("doc_id", "text"))


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the documents, drawn in proportion to how much they look like the benchmark."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    drawn = importance.resample(docs, table(spark, folder, "benchmark"), percent=10, seed="2024")
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def documents_for_items(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return ranked_search.search(table(spark, folder, "documents"), table(spark, folder, "benchmark"), top=10)


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """How probable each document is under a language model learned from six sevenths of them."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(7)) == 2
    learned = likelihood.learn_likelihoods(docs.where(~held_out))
    scored = likelihood.log_likelihood(docs.withColumn("held_out", held_out), learned)
    tokens = F.lit(learned.vocabulary.tokens).cast("long").alias("train_tokens")
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", tokens, "base_score", "score")
