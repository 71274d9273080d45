"""Benchmark items inside training texts, found by winnowed fingerprints.

Of every ten words in a row, the run of five with the least hash is a
fingerprint. Two texts that share ten words in a row pick the same fingerprint
from them, so none is missed, while most runs of the corpus never enter the
join. From a common fingerprint the match is extended word by word to both
sides; ten equal words or more are a hit.

An item of fewer than ten words must occur as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from candlespark.llm.words import hashes, over_windows, window_hashes
from candlespark.session import stage

WINDOW = 10
RUN = 5
#: Runs that a fingerprint is chosen from.
CHOICE = WINDOW - RUN + 1
#: Fingerprints up to this number are broadcast (about 200 bytes each).
MAX_BROADCAST = 100_000


def plain_words(text: Column) -> Column:
    """Runs of digits, letters a-z (A-Z lower-cased) and characters beyond ASCII."""
    lower = F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.array_remove(F.split(lower, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def consecutive(conditions: list[Column]) -> Column:
    """How many of the conditions hold before the first that doesn't."""
    n = F.lit(len(conditions))
    for i, c in reversed(list(enumerate(conditions))):
        n = F.when(F.coalesce(c, F.lit(False)), n).otherwise(i)
    return n


def fingerprints(texts: DataFrame) -> DataFrame:
    """Adds print, one row for each distinct fingerprint of ``words``, an array of word hashes."""
    prints = F.array_distinct(over_windows(window_hashes(F.col("words"), RUN), CHOICE, F.least))
    return texts.select(*texts.columns, F.explode(prints).alias("print"))


def placed(found: DataFrame) -> DataFrame:
    """Adds at, one row for each place (from 0) where the run ``print`` occurs in ``words``."""
    same = F.transform(window_hashes(F.col("words"), RUN), lambda x, i: F.when(x == F.col("print"), i))
    return found.select(*found.columns, F.explode(F.array_compact(same)).alias("at"))


def around(words: Column, at: Column) -> Column:
    """The hashes of a fingerprint's words and of up to five to each side; NULL beyond the text."""
    return F.array(*(F.get(words, at + k) for k in range(1 - CHOICE, RUN + CHOICE - 1)))


def hits(docs: DataFrame, items: DataFrame) -> DataFrame:
    """doc_id, item_id, start and end (word positions, from 0, end excluded) of what ``docs`` hold of ``items``.

    Both tables have a text beside their id; other columns are not read. Every
    word inside an occurrence is in some hit, and hits may overlap.
    """
    items = items.select("item_id", hashes(plain_words(F.col("text"))).alias("words")).where(F.size("words") > 0)
    prints = placed(fingerprints(items)).select("item_id", "print", around(F.col("words"), F.col("at")).alias("item_words"))
    prints = stage(prints, docs.sparkSession, "benchmark-prints")
    texts = docs.select("doc_id", hashes(plain_words(F.col("text"))).alias("words"))
    if prints.count() <= MAX_BROADCAST:
        found = fingerprints(texts).join(F.broadcast(prints), "print")
    else:  # only fingerprints are shuffled, and the texts that share one
        found = texts.join(fingerprints(texts).select("doc_id", "print").join(prints, "print"), "doc_id")
    found = placed(found).withColumn("doc_words", around(F.col("words"), F.col("at")))
    side = CHOICE - 1
    same = lambda k: F.get("doc_words", F.lit(k)) == F.get("item_words", F.lit(k))
    left = consecutive([same(side - k) for k in range(1, side + 1)])
    right = consecutive([same(side + RUN - 1 + k) for k in range(1, side + 1)])
    found = found.withColumns({"left": left, "right": right}).where(F.col("left") + F.col("right") + RUN >= WINDOW)
    found = found.select("doc_id", "item_id", (F.col("at") - F.col("left")).alias("start"), (F.col("at") + F.col("right") + RUN).alias("end"))
    short = items.where(F.size("words") < WINDOW).withColumn("n", F.size("words"))
    for (n,) in short.select("n").distinct().collect():  # nine lengths at most
        whole = short.where(F.col("n") == n).select("item_id", F.get(window_hashes(F.col("words"), n), F.lit(0)).alias("print"))
        places = texts.select("doc_id", F.posexplode(window_hashes(F.col("words"), n)).alias("start", "print"))
        found = found.unionByName(places.join(whole, "print").select("doc_id", "item_id", "start", (F.col("start") + n).alias("end")))
    return found


def contamination(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Per row of ``docs``: doc_id, n_words, n_hit, n_items, items (ids as sorted strings) and contaminated.

    ``n_hit`` counts the words inside occurrences of items, ``n_items`` the items
    that occur. A NULL text has no words. Rows that share a doc_id share the
    places that are hit in any of them. Items without an id are not reported but their words count.
    """
    found = stage(hits(docs, items), docs.sparkSession, "benchmark-hits")
    n_hit = found.select("doc_id", F.explode(F.sequence("start", F.col("end") - 1)).alias("at")).distinct().groupBy("doc_id").agg(F.count("*").alias("n_hit"))
    names = found.select("doc_id", F.col("item_id").cast("string").alias("item")).distinct()
    names = names.groupBy("doc_id").agg(F.sort_array(F.collect_list("item")).alias("items"))
    per_doc = n_hit.join(names, "doc_id").withColumnRenamed("doc_id", "hit_id")
    return docs.select("doc_id", F.size(plain_words(F.col("text"))).cast("long").alias("n_words")).join(per_doc, F.col("doc_id") == F.col("hit_id"), "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce(F.size("items"), F.lit(0)).cast("long").alias("n_items"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        F.col("n_hit").isNotNull().alias("contaminated"),
    )
