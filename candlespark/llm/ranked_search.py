"""Ranked lexical search: the best documents for each query, exactly, without scoring most of them.

The corpus is indexed in blocks of documents. A block lists for each term the
documents that hold it and their impacts (what the term adds to their scores),
and for pairs of terms that queries bring together the highest joint impact of
any document. Two common terms rarely reach their own maxima in one document, so
the joint one is a tighter bound than the sum of both.

A task searches its blocks one after the other. Once ten documents are known for
a query, most of its terms together can't lift a document past the tenth; only
documents with one of the other terms are looked at, and dropped as soon as the
bounds of the terms still to come don't suffice.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window as W, functions as F

from candlespark.llm.byte_words import plain_words
from candlespark.session import stage

#: Documents, and postings, from which a block is full.
BLOCK_DOCS = 8_192
BLOCK_POSTINGS = 2_000_000
#: Queries that tasks search for at a time; more are taken in several passes.
QUERIES_AT_ONCE = 5_000
#: Share of the length correction in a hundred.
LENGTH_SHARE = 90

INDEX = "block long, docs binary, words binary, first binary, holders binary, times binary"
BOUNDED = "block long, docs binary, first binary, holders binary, impacts binary, pairs binary"


def packed(values: np.ndarray | list[int], kind: type) -> bytes:
    return np.asarray(values, kind).tobytes()


def postings(docs: DataFrame, terms: dict[bytes, int]) -> DataFrame:
    """The index of ``terms`` over all ``docs``: a row for each block of documents.

    docs (ids) and words (their number, with repeats) of its documents; first (for each term the
    place of its first posting), holders (places of documents in docs) and times.
    """

    def indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids: list[int] = []
        lengths: list[int] = []
        found: list[np.ndarray] = []

        def block(full: int) -> pa.RecordBatch:
            term, holder, times = np.concatenate([np.zeros((3, 0), np.int32), *found], axis=1)
            order = np.argsort(term, kind="stable")
            first = np.searchsorted(term[order], np.arange(len(terms) + 1))
            row = [full, packed(ids, np.int64), packed(lengths, np.int64), packed(first, np.int32), packed(holder[order], np.int32), packed(times[order], np.int32)]
            ids.clear(), lengths.clear(), found.clear()
            return pa.RecordBatch.from_arrays([pa.array([x]) for x in row], [c.split()[0] for c in INDEX.split(", ")])

        full = held = 0
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                words = plain_words(text.as_py())
                if not words:
                    continue
                counts = Counter(filter(terms.__contains__, words))
                found.append(np.array([[terms[w] for w in counts], [len(ids)] * len(counts), list(counts.values())], np.int32).reshape(3, -1))
                ids.append(doc_id)
                lengths.append(len(words))
                held += len(counts)
                if len(ids) == BLOCK_DOCS or held >= BLOCK_POSTINGS:
                    yield block(full)
                    full, held = full + 1, 0
        if ids:
            yield block(full)

    return docs.select(F.col("doc_id").cast("long"), "text").where("doc_id IS NOT NULL").mapInArrow(indexed, INDEX)


def totals(index: DataFrame, n_terms: int) -> tuple[int, int, np.ndarray]:
    """Of all documents: their number, their words, and for each term how many hold it."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n_terms + 2, np.int64)
        for batch in batches:
            for row in batch.to_pylist():
                words = np.frombuffer(row["words"], np.int64)
                total += [*np.diff(np.frombuffer(row["first"], np.int32)), len(words), words.sum()]
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(n_terms + 2)), pa.array(total)], ["of", "n"])

    rows = index.select("words", "first").mapInArrow(counted, "of long, n long").groupBy("of").agg(F.sum("n").alias("n")).toPandas()
    found = np.zeros(n_terms + 2, np.int64)
    found[rows["of"].to_numpy(int)] = rows["n"]
    return int(found[-2]), int(found[-1]), found[:-2]


def with_bounds(index: DataFrame, pairs: np.ndarray, n_docs: int, n_words: int, holders: np.ndarray) -> DataFrame:
    """The index with impacts in place of counts, and for each of ``pairs`` the highest joint impact of a document."""
    weights = np.floor(1000 * np.log((2 * n_docs + 2) / (2 * holders + 1))).astype(np.int64)

    def bounded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                lengths, first = np.frombuffer(row["words"], np.int64), np.frombuffer(row["first"], np.int32)
                held, times = np.frombuffer(row["holders"], np.int32), np.frombuffer(row["times"], np.int32).astype(np.int64)
                measure = 100 - LENGTH_SHARE + np.array([LENGTH_SHARE * n * n_docs // n_words for n in lengths.tolist()], np.int64)
                impacts = np.repeat(weights, np.diff(first)) * (1_000_000_000 * times // (1000 * times + 8 * measure[held]))
                joint = np.zeros(len(pairs), np.int64)
                of_first = np.zeros(len(lengths), np.int64)  # impacts of a pair's first term, by document
                last = -1
                for k, (a, b) in enumerate(pairs.tolist()):  # sorted, so that pairs with the same first term follow each other
                    if a != last:
                        of_first[:] = 0
                        of_first[held[first[a] : first[a + 1]]] = impacts[first[a] : first[a + 1]]
                        last = a
                    both = of_first[held[first[b] : first[b + 1]]]
                    joint[k] = np.where(both > 0, both + impacts[first[b] : first[b + 1]], 0).max(initial=0)
                out = [row["block"], row["docs"], row["first"], row["holders"], impacts.tobytes(), joint.tobytes()]
                yield pa.RecordBatch.from_arrays([pa.array([x]) for x in out], [c.split()[0] for c in BOUNDED.split(", ")])

    return index.mapInArrow(bounded, BOUNDED)


class Block:
    """One block of the index, opened for queries."""

    def __init__(self, row: dict) -> None:
        self.docs = np.frombuffer(row["docs"], np.int64)
        self.first = np.frombuffer(row["first"], np.int32)
        self.holders = np.frombuffer(row["holders"], np.int32)
        self.impacts = np.frombuffer(row["impacts"], np.int64)
        self.joint = np.frombuffer(row["pairs"], np.int64)
        held = np.diff(self.first) > 0
        self.highest = np.zeros(len(held), np.int64)
        if held.any():
            self.highest[held] = np.maximum.reduceat(self.impacts, self.first[:-1][held])
        self.scores = np.zeros(len(self.docs), np.int64)

    def postings(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        part = slice(self.first[term], self.first[term + 1])
        return self.holders[part], self.impacts[part]

    def search(self, units: list[tuple[int, int, int]], least: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the documents that reach ``least`` (1 or more).

        ``units`` are pairs of terms and the number of the pair, or a term, -1 and -1.
        """
        terms = np.array(units, np.int64).reshape(-1, 3)
        alone = terms[:, 1] < 0
        bounds = np.maximum(self.highest[terms[:, 0]], np.where(alone, 0, self.highest[terms[:, 1]]))
        bounds = np.maximum(bounds, np.where(alone, 0, self.joint[terms[:, 2]]) if len(self.joint) else 0)
        order = np.argsort(bounds, kind="stable")
        reach = np.cumsum(bounds[order])  # of a document that has only the units up to here
        optional = int(np.searchsorted(reach, least))
        if optional == len(order):
            return self.docs[:0], self.scores[:0]
        scores = self.scores
        scores[:] = 0
        for unit in order[optional:]:
            for term in terms[unit, : 1 if alone[unit] else 2]:
                holders, impacts = self.postings(term)
                scores[holders] += impacts
        found = np.flatnonzero(scores)
        for k in range(optional - 1, -1, -1):
            found = found[scores[found] + reach[k] >= least]
            if not len(found):
                break
            unit = order[k]
            for term in terms[unit, : 1 if alone[unit] else 2]:
                holders, impacts = self.postings(term)
                if len(holders):
                    at = np.minimum(np.searchsorted(holders, found), len(holders) - 1)
                    scores[found] += np.where(holders[at] == found, impacts[at], 0)
        found = found[scores[found] >= least]
        return self.docs[found], scores[found]


def best(index: DataFrame, queries: list[tuple[int, list[tuple[int, int, int]]]], top: int) -> DataFrame:
    """query, doc_id and score of the ``top`` documents of each task for each query."""

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = [np.zeros(0, np.int64) for _ in queries]
        scores = list(ids)
        for batch in batches:
            for row in batch.to_pylist():
                block = Block(row)
                for k, (_, units) in enumerate(queries):
                    docs, found = block.search(units, int(scores[k][-1]) if len(scores[k]) == top else 1)
                    if len(docs):
                        docs, found = np.concatenate([ids[k], docs]), np.concatenate([scores[k], found])
                        order = np.lexsort((docs, -found))[:top]
                        ids[k], scores[k] = docs[order], found[order]
        numbers = np.repeat([q for q, _ in queries], [len(x) for x in ids]).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (numbers, np.concatenate(ids), np.concatenate(scores))], ["query", "doc_id", "score"])

    return index.mapInArrow(searched, "query long, doc_id long, score long")


def searched_for(docs: DataFrame, rows: list[tuple[int, str | None]], top: int) -> DataFrame:
    words = {query: set(plain_words(text)) for query, text in rows}
    terms = {w: k for k, w in enumerate(sorted(set().union(*words.values())))}
    index = stage(postings(docs, terms), docs.sparkSession, "postings")
    n_docs, n_words, holders = totals(index, len(terms))
    # Terms that about as many documents hold form a pair; the commonest ones first, as their sums are bounded worst.
    units = {}
    for query, own in words.items():
        order = sorted((terms[w] for w in own), key=lambda t: (-holders[t], t))
        units[query] = [tuple(sorted(order[i : i + 2])) for i in range(0, len(order), 2)]
    pairs = sorted({u for own in units.values() for u in own if len(u) == 2})
    number = {pair: k for k, pair in enumerate(pairs)}
    queries = [(query, [(*u, number[u]) if len(u) == 2 else (*u, -1, -1) for u in own]) for query, own in units.items() if own]
    index = stage(with_bounds(index, np.array(pairs, np.int64).reshape(-1, 2), n_docs, n_words, holders), docs.sparkSession, "bounded-postings")
    return best(index, queries, top)


def search(docs: DataFrame, queries: DataFrame, top: int = 10) -> DataFrame:
    """item_id, rank (from 1), doc_id and score of the ``top`` documents for each item of ``queries``.

    ``docs`` has doc_id and text, ``queries`` item_id and text; other columns are
    not read. A term is a run of digits, letters (A-Z lower-cased) and characters
    beyond ASCII; a query's terms count once each. Only scores above 0 are
    returned, equal ones by doc_id. NULL and empty texts hold no term, documents
    without an id are left out, and rows that share one are ranked one by one.
    Rows of ``queries`` that share an item_id, NULL too, are one query with the terms of all.
    """
    spark = docs.sparkSession
    items = queries.groupBy("item_id").agg(F.array_join(F.collect_set("text"), " ").alias("text"))
    numbered = stage(items.withColumn("query", F.monotonically_increasing_id()), spark, "queries")
    passes = -(-numbered.count() // QUERIES_AT_ONCE)
    turn = F.pmod(F.xxhash64("query"), F.lit(max(passes, 1)))
    found = spark.createDataFrame([], "query long, doc_id long, score long")
    for k in range(passes):
        rows = [(r["query"], r["text"]) for r in numbered.where(turn == k).select("query", "text").collect()]
        found = found.unionByName(searched_for(docs, rows, top))
    place = F.row_number().over(W.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
    ranked = found.withColumn("rank", place).where(F.col("rank") <= top)
    return ranked.join(numbered.select("query", "item_id"), "query").select("item_id", "rank", "doc_id", "score")
