"""From raw documents to token ids: filter, deduplicate, decontaminate, encode.

``run(spark, folder)`` applies all stages to the documents of a folder. A stage
takes (spark, docs, folder) and returns documents with the same columns; the
last one adds their token ids. Each stage's result is written to the shared
folder before the next reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from candlespark.llm import leaks, near_duplicates, pieces, quality_votes, repeated_lines
from candlespark.llm.queries import piece_model, table
from candlespark.session import Scratch, stage


#: Ids up to this number are broadcast, so that the texts stay where they are.
MAX_BROADCAST = 500_000


def bounded(ids: DataFrame) -> DataFrame:
    """``ids``, broadcast if they are few."""
    return F.broadcast(ids) if ids.count() <= MAX_BROADCAST else ids


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that the quality rules reject."""
    # Only ids and verdicts are staged; the text tells rows that share an id apart.
    key = F.xxhash64("text").alias("text_key")
    judged = quality_votes.judge_quality(docs.select("doc_id", "text", key), keep=["doc_id", "text_key"])
    bad = judged.where("NOT kept").select(F.struct("doc_id", "text_key").alias("bad"))
    same = F.col("doc_id").eqNullSafe(F.col("bad.doc_id")) & (F.xxhash64("text") == F.col("bad.text_key"))
    return docs.join(bounded(bad), same, "left_anti").select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Removes lines that came before, and documents that had nothing else."""
    left = repeated_lines.remove_repeated_lines(docs).where((F.col("n_removed") == 0) | F.col("text").rlike(r"[^ \t\n\x0B\f\r]"))
    return left.withColumn("n_chars", F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("n_chars")).cast("long")).select(docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the first document of each group of near-duplicates."""
    others = near_duplicates.near_duplicates(docs).where("doc_id != component_id").select("doc_id")
    return docs.join(bounded(others), "doc_id", "left_anti").select(docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that hold benchmark text."""
    found = leaks.hits(docs, table(spark, folder, "benchmark")).select("doc_id").distinct()
    return docs.join(stage(found, spark, "leaks"), "doc_id", "left_anti").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Adds the token ids of each document."""
    return pieces.encode(docs, piece_model())


STAGES = [
    ("quality rules", keep_good),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", drop_leaks),
    ("token ids", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages, applied to the documents of ``folder``."""
    docs, last = table(spark, folder, "documents"), None
    with Scratch(spark) as work:
        for name, step in STAGES:
            docs = work.stage(step(spark, docs, folder), name.replace(" ", "-"))
            if last is not None:
                work.drop(last)
            last = docs
        return work.keep(docs)
