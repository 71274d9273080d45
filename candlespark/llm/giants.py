"""Giant texts: one row each, but too much work for one task.

Ordinary texts are handled where they are. Giant ones are cut into chunks that
are dealt out over all tasks, and what the chunks give is put together again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

#: Characters from which a text is cut into chunks.
GIANT = 32_768


def text_key(text: Column) -> Column:
    return F.sha2(text, 256)


def giant_texts(docs: DataFrame, giant: int = GIANT) -> DataFrame:
    """The distinct texts of over ``giant`` characters: key, text, length."""
    texts = docs.where(F.length("text") > giant).select("text").distinct()
    return texts.select(text_key(F.col("text")).alias("key"), "text", F.length("text").alias("length"))


def chunks(texts: DataFrame, size: int, before: int, after: int) -> DataFrame:
    """Chunks of ``size`` characters with up to ``before`` and ``after`` of their surroundings.

    key, length (of the text), chunk (from 0), start (of the chunk in the text), first
    (position of the returned characters in the text) and text.
    """
    at = F.explode(F.sequence(F.lit(0), F.floor((F.col("length") - 1) / size).cast("int"))).alias("chunk")
    start = F.col("chunk") * size
    first = F.greatest(start - before, F.lit(0))
    cut = texts.select("key", "length", "text", at).select(
        "key", "length", "chunk", start.alias("start"), first.alias("first"),
        F.substr("text", first + 1, start + size + after - first).alias("text"),
    )
    return cut.repartition("key", "chunk")


def joined_back(docs: DataFrame, results: DataFrame, column: str, giant: int = GIANT) -> DataFrame:
    """The giant rows of ``docs`` with ``column`` from ``results`` (key and that column)."""
    rows = docs.where(F.length("text") > giant).drop(column)
    found = results.select(F.col("key").alias("_giant_key"), column)
    return rows.join(found, text_key(F.col("text")) == F.col("_giant_key")).select(*rows.columns, column)
