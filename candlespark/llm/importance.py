"""Draws the documents that look most like a target collection.

Every run of a few words is a feature, hashed into a bucket by the CRC-32 of its
bytes. How much commoner a bucket is in the target than in the documents is its
gain; a document's weight is the mean gain of its features. Random noise (from
the Gumbel distribution) is added to the weights, so that the highest sums are a
sample in proportion to importance, not just the top of a ranking.

A document is scanned once, whatever the lengths of the runs: its words, with
one space before each, give running CRCs. A CRC is linear, so that of a run
follows from those at its two ends: the first, shifted by the run's length over
the polynomials modulo 2, cancels out of the second.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate
from math import floor, log
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window as W, functions as F, types as T

from candlespark.llm.byte_words import plain_words
from candlespark.session import stage

#: Of the CRC-32 that zlib computes, lowest bit first.
POLYNOMIAL = 0xEDB88320


@lru_cache(maxsize=1)
def byte_steps() -> np.ndarray:
    """What each value of the lowest byte turns into when a zero byte is appended."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = (table >> 1) ^ (table & 1) * np.uint32(POLYNOMIAL)
    return table


@lru_cache(maxsize=64)
def shift_table(power: int) -> np.ndarray:
    """For each byte of a CRC and each value of it: its part of the CRC after 2**power zero bytes."""
    parts = np.arange(256, dtype=np.uint32) << (8 * np.arange(4, dtype=np.uint32)[:, None])
    if power == 0:
        return byte_steps()[parts & 255] ^ (parts >> 8)
    half = shift_table(power - 1)
    return applied(half, applied(half, parts))


def applied(table: np.ndarray, crcs: np.ndarray) -> np.ndarray:
    out = table[0][crcs & 255]
    for k in (1, 2, 3):
        out = out ^ table[k][(crcs >> (8 * k)) & 255]
    return out


def shifted(crcs: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The CRCs after as many zero bytes as ``lengths`` says."""
    for power in range(int(lengths.max(initial=0)).bit_length()):
        crcs = np.where((lengths >> power) & 1, applied(shift_table(power), crcs), crcs)
    return crcs


def run_crcs(words: list[bytes], shortest: int, longest: int) -> np.ndarray:
    """CRC-32 of every run of ``shortest`` to ``longest`` words joined by a space."""
    ends = np.fromiter(accumulate(words, lambda crc, word: crc32(word, crc32(b" ", crc)), initial=0), np.uint32, len(words) + 1)
    register = ~ends[:-1]
    starts = ~(byte_steps()[(register ^ 0x20) & 255] ^ (register >> 8))  # after the space before each word
    places = np.cumsum([0, *(len(w) + 1 for w in words)])
    runs = [
        ends[n:] ^ shifted(starts[: len(words) - n + 1], places[n:] - places[: len(words) - n + 1] - 1)
        for n in range(shortest, min(longest, len(words)) + 1)
    ]
    return np.concatenate([np.zeros(0, np.uint32), *runs])


def bucket_counts(texts: DataFrame, shortest: int, longest: int, buckets: int) -> np.ndarray:
    """How many features of all ``texts`` fall into each bucket."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch.column("text"):
                total += np.bincount(run_crcs(plain_words(text.as_py()), shortest, longest) % buckets, minlength=buckets)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(buckets)), pa.array(total)], ["bucket", "n"])

    rows = texts.select("text").mapInArrow(counted, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(buckets, np.int64)
    counts[rows["bucket"].to_numpy(int)] = rows["n"]
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the logarithm of how much commoner each bucket is in the target, rounded down; each count plus one."""
    all_corpus, all_target, n = int(corpus.sum()), int(target.sum()), len(corpus)
    ratio = lambda s, t: (t + 1) * (all_corpus + n) / ((s + 1) * (all_target + n))
    return np.array([floor(1000 * log(ratio(s, t))) for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def importance(docs: DataFrame, target: DataFrame, shortest: int = 1, longest: int = 1, buckets: int = 10_000) -> DataFrame:
    """``docs`` with n_words, n_features and weight in place of ``text``.

    ``target`` has a text column. Features are all runs of ``shortest`` to
    ``longest`` words, repeats counted. NULL and empty texts have none and weigh 0.
    Other columns are kept; those with the names of results are replaced.
    """
    added = ["n_words", "n_features", "weight"]
    docs = docs.drop(*added)
    gains = bucket_gains(bucket_counts(docs, shortest, longest, buckets), bucket_counts(target, shortest, longest, buckets))

    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text in batch.column("text"):
                words = plain_words(text.as_py())
                crcs = run_crcs(words, shortest, longest)
                found.append((len(words), len(crcs), int(gains[crcs % buckets].sum()) // max(len(crcs), 1)))
            values = np.array(found, np.int64).reshape(-1, 3)
            rest = batch.select([c for c in batch.schema.names if c != "text"])
            for k, name in enumerate(added):
                rest = rest.append_column(name, pa.array(values[:, k]))
            yield rest

    return docs.mapInArrow(weighed, T.StructType([*docs.drop("text").schema, *(T.StructField(c, T.LongType()) for c in added)]))


def resample(
    docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, seed: str = "0", shortest: int = 1, longest: int = 1, buckets: int = 10_000
) -> DataFrame:
    """:func:`importance`, with score (weight plus noise) and rank, which only drawn documents have.

    Of the documents with at least ``least_words`` words, ``percent`` in a hundred
    are drawn, highest scores first, equal ones by doc_id. The noise depends on
    ``seed`` and doc_id alone, so a document keeps it in any run; a NULL id counts
    as empty, and rows that share an id are drawn one by one.
    """
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    part = F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((part + 0.5) / 2.0**32)))
    scored = importance(docs, target, shortest, longest, buckets).drop("score", "rank").withColumn("score", F.col("weight") + noise)
    scored = stage(scored, docs.sparkSession, "importance")
    # Scores are whole numbers between -70,000 and 70,000, if there are fewer than 2**64 features: their counts are few.
    counts = scored.where(F.col("n_words") >= least_words).groupBy("score").count().toPandas().sort_values("score", ascending=False)
    drawn = percent * int(counts["count"].sum()) // 100
    counts["above"] = counts["count"].cumsum() - counts["count"]
    counts = counts[counts["above"] < drawn]
    above = docs.sparkSession.createDataFrame([tuple(map(int, x)) for x in counts[["score", "above"]].itertuples(index=False)], "score long, above long")
    fits = F.col("above").isNotNull() & (F.col("n_words") >= least_words)
    placed = scored.join(F.broadcast(above), "score", "left").select(*scored.columns, "above")
    rank = F.col("above") + F.row_number().over(W.partitionBy("score").orderBy("doc_id"))
    best = placed.where(fits).withColumn("rank", F.when(rank <= drawn, rank))
    return best.unionByName(placed.where(~fits).withColumn("rank", F.lit(None).cast("long"))).drop("above")
