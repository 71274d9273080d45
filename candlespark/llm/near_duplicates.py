"""Groups of near-duplicate documents: an exact similarity join on five-word shingles.

Two documents link if their sets of shingles have a Jaccard similarity of at
least 0.8; a group is what links connect. No link is missed, and no group is
ever expanded into all its pairs:

1. Documents with equal sets are one class and go on as one document.
2. Shingles are ordered by rarity. Two linked documents share at least ``k`` of
   the first ``n - ceil(0.8 n) + k``. Every document picks its own ``k``: the more
   candidates its rarest shingles promise, the longer its prefix and the more
   common ones are asked for before a pair is compared.
3. Each document is compared with the hub of every shingle in its prefix: the
   document that has fewest rarer ones. In a group of edited copies that is the one with
   fewest edits of its own, which most others are similar to. So one comparison per
   document settles large groups.
4. Only where a shingle still joins different groups are further pairs compared, and only
   if the shingle comes early enough in both documents for their sizes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from candlespark.session import Scratch

WORDS = 5
#: Rarity is counted in this many buckets, whatever the number of shingles. Rare ones
#: share buckets evenly; one that a notable share of all documents has stands out.
BUCKETS = 65_536
MOST_MATCHES = 4
#: Distinct words that a Python worker remembers from one task to the next, about 30 MB.
REMEMBERED = 200_000
#: Expected candidates from which a document asks for one more common shingle.
CANDIDATES = 64
#: Pairs or ids of documents up to this number are broadcast, so that texts without a candidate stay where they are.
MAX_BROADCAST = 500_000


class WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = h = xxhash.xxh64_intdigest(word)
        return h


@lru_cache(maxsize=1)
def word_hashes() -> WordHashes:
    """Hashes of words that a Python worker has met, kept from one task to the next."""
    return WordHashes()


def shingles(text: str | None) -> np.ndarray:
    """Distinct hashes of all runs of five words, A-Z lower-cased; of all words if there are fewer."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    h = np.fromiter(map(word_hashes().__getitem__, words), np.uint64, len(words))
    width = min(WORDS, len(words))
    runs = np.full(len(words) - width + 1, width, np.uint64)
    for k in range(width):
        runs = (runs ^ h[k : len(words) - width + 1 + k]) * np.uint64(0x9E3779B97F4A7C15)
        runs ^= runs >> np.uint64(29)
    return np.unique(runs)


def similar(a: np.ndarray, b: np.ndarray) -> bool:
    common = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * common >= 80 * (len(a) + len(b) - common)


def prefix(runs: np.ndarray, counts: np.ndarray, usual: float) -> tuple[int, np.ndarray]:
    """How many common shingles a document asks for, and its prefix, rarest first."""
    n = len(runs)
    seen = counts[runs >> np.uint64(48)]
    needed = -(-4 * n // 5)
    most = min(MOST_MATCHES, needed)
    first = np.lexsort((runs, seen))[: n - needed + most]
    expected = np.cumsum(np.maximum(seen[first] - usual, 0))
    k = 1
    while k < most and expected[n - needed + k - 1] > CANDIDATES * k:
        k += 1
    return k, runs[first[: n - needed + k]]


def shingle_counts(docs: DataFrame) -> np.ndarray:
    """How many documents' shingles fall into each bucket, over the whole table."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text in batch.column("text"):
                total += np.bincount((shingles(text.as_py()) >> np.uint64(48)).astype(np.int64), minlength=BUCKETS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(total)], ["bucket", "n"])

    rows = docs.select("text").mapInArrow(counted, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(BUCKETS)
    counts[rows["bucket"].to_numpy(int)] = rows["n"]
    return counts


def described(docs: DataFrame) -> DataFrame:
    """doc_id, n (of shingles), set_a and set_b (equal for equal sets), k and tokens (the prefix)."""
    counts = shingle_counts(docs)
    usual = float(counts.mean() + 4 * np.sqrt(counts.mean()))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[tuple] = []
            for text in batch.column("text"):
                runs = shingles(text.as_py())
                k, tokens = prefix(runs, counts, usual) if len(runs) else (0, runs)
                mixed = (runs ^ (runs >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
                sums = (runs.sum(dtype=np.uint64), (mixed ^ (mixed >> np.uint64(27))).sum(dtype=np.uint64))
                out.append((len(runs), *np.array(sums, np.uint64).view(np.int64).tolist(), k, tokens.view(np.int64)))
            n, a, b, k, tokens = zip(*out) if out else ((),) * 5
            values = [batch.column("doc_id"), pa.array(n, pa.int64()), pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(k, pa.int32()), pa.array(tokens, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(values, ["doc_id", "n", "set_a", "set_b", "k", "tokens"])

    schema = "doc_id long, n long, set_a long, set_b long, k int, tokens array<long>"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(rows, schema)


def verified(pairs: DataFrame, docs: DataFrame, work: Scratch) -> DataFrame:
    """Those of ``pairs`` (a, b) whose texts are similar."""
    pairs = work.stage(pairs.select("a", "b").distinct(), "similar-candidates")
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text")
    small = F.broadcast if pairs.count() <= MAX_BROADCAST else (lambda x: x)
    left = texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")).join(small(pairs), "a")
    right = texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")).join(small(pairs.select("b").distinct()), "b", "left_semi")
    both = left.join(right, "b").select("a", "b", "text_a", "text_b")

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, known = None, np.zeros(0, np.uint64)  # pairs with the same b often follow each other
        for batch in batches:
            same = []
            for a, b_id, b in zip(batch.column("text_a"), batch.column("b").to_pylist(), batch.column("text_b")):
                if b_id != last:
                    last, known = b_id, shingles(b.as_py())
                same.append(similar(shingles(a.as_py()), known))
            yield batch.select(["a", "b"]).filter(pa.array(same, pa.bool_()))

    return both.mapInArrow(compared, "a long, b long")


def connected(links: DataFrame, work: Scratch) -> DataFrame:
    """id and component (its smallest id) of everything in ``links`` (a, b).

    Each round takes the smallest label among neighbours and then that label's
    own label, so paths shorten by more than half.
    """
    links = work.stage(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    moved = work.stage(links.groupBy(F.col("a").alias("id")).agg(F.least("id", F.min("b")).alias("component")), "components")
    labels = moved
    while True:
        near = links.join(labels.withColumnRenamed("id", "b"), "b").groupBy(F.col("a").alias("id")).agg(F.min("component").alias("near"))
        lower = labels.join(near, "id").select("id", "component", F.least("component", "near").alias("low"))
        jump = labels.select(F.col("id").alias("low"), F.col("component").alias("lowest"))
        last = moved
        moved = lower.join(jump, "low").select("id", F.col("lowest").alias("component"), (F.col("lowest") < F.col("component")).alias("moved"))
        moved = work.stage(moved, "components")
        work.drop(last)
        labels = moved.select("id", "component")
        if moved.where("moved").isEmpty():
            work.drop(links)
            return labels


def near_duplicates(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: doc_id (long), n_shingles and component_id, the smallest doc_id of its group.

    NULL texts and texts without words have no shingles and no links. Rows that
    share a doc_id stand for the same document. Other columns are not read. A very
    long text is read whole, by one task; its shingles are held as numbers.
    """
    with Scratch(docs.sparkSession) as work:
        return grouped(docs, work)


def grouped(docs: DataFrame, work: Scratch) -> DataFrame:
    prefixes = work.stage(described(docs), "shingle-prefixes")
    all_docs = work.stage(prefixes.select("doc_id", "n", "set_a", "set_b"), "shingle-sets")
    sets = ["set_a", "set_b", "n"]
    classes = work.stage(all_docs.where("n > 0").groupBy(*sets).agg(F.min("doc_id").alias("first_id")), "equal-sets")
    # A posting holds its document, its place in the prefix, and how many common shingles the document asks for.
    copies = all_docs.select("doc_id", *sets).join(classes, sets).where("doc_id != first_id").select("doc_id")
    copies = work.stage(copies, "copies")
    if copies.count() <= MAX_BROADCAST:
        copies = F.broadcast(copies)
    postings = prefixes.join(copies, "doc_id", "left_anti").select("doc_id", "n", "k", F.posexplode("tokens").alias("at", "token"))
    postings = postings.select("token", "doc_id", F.col("n").cast("int").alias("n"), (F.col("at") * 8 + F.col("k")).cast("int").alias("rank"))
    shared = postings.groupBy("token").count().where("count > 1").select("token")
    common = work.stage(postings.join(shared, "token", "left_semi"), "shared-shingles")
    work.drop(prefixes)
    hubs = common.groupBy("token").agg(F.min_by(F.struct("doc_id", "rank", "n"), F.struct("rank", "doc_id")).alias("hub"))
    postings = work.stage(common.join(hubs, "token"), "shared-shingles")
    work.drop(common)

    place = lambda side: F.floor(F.col(f"rank_{side}") / 8)
    # Shingles at the first n - ceil(0.8 n) + k places count for documents that ask for k.
    level = lambda side: place(side) - (F.col(f"n_{side}") - F.ceil(F.col(f"n_{side}") * 4 / 5)) + 1

    def candidates(pairs: DataFrame) -> DataFrame:
        """Pairs (a, b) that share as many shingles as the less demanding of the two asks for.

        A pair counts as one in either order: which document is the hub can differ from shingle to shingle.
        """
        k = F.least(F.col("rank_a") % 8, F.col("rank_b") % 8)
        counts = F.greatest(level("a"), level("b")) <= k
        fits = 5 * F.least("n_a", "n_b") >= 4 * F.greatest("n_a", "n_b")
        pair = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
        return pairs.where(fits & counts).groupBy(*pair).agg(F.count("*").alias("common"), F.max(k).alias("k")).where("common >= k")

    def promising(pairs: DataFrame) -> DataFrame:
        """Those of ``pairs`` (a, b) whose whole prefixes have enough in common.

        Of the prefix that ends first in the common order, what the other prefix lacks is missing from all of the other document.
        """
        pairs = work.stage(pairs.select("a", "b").distinct(), "pairs")
        ids = work.stage(pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct(), "paired")
        ids = F.broadcast(ids) if ids.count() <= MAX_BROADCAST else ids
        after = (F.ceil(F.col("n") * 4 / 5) - F.col("rank") % 8).alias("after")
        docs = postings.select("doc_id", "token", "n", after).join(ids, "doc_id")
        docs = work.stage(docs.groupBy("doc_id", "n", "after").agg(F.collect_list("token").alias("tokens")), "paired-prefixes")
        named = lambda side: docs.select(F.col("doc_id").alias(side), *(F.col(c).alias(f"{c}_{side}") for c in ("n", "after", "tokens")))
        most = F.size(F.array_intersect("tokens_a", "tokens_b")) + F.greatest("after_a", "after_b")
        return pairs.join(named("a"), "a").join(named("b"), "b").where(9 * most >= 4 * (F.col("n_a") + F.col("n_b"))).select("a", "b")

    one = lambda side, source: [F.col(f"{source}{c}").alias(f"{n}{side}") for c, n in (("rank", "rank_"), ("n", "n_"))]
    stars = postings.where("doc_id != hub.doc_id").select(F.col("doc_id").alias("a"), F.col("hub.doc_id").alias("b"), *one("a", ""), *one("b", "hub."))
    links = work.stage(verified(promising(candidates(stars)), docs, work), "links")
    groups = connected(links, work)

    group = lambda column: F.coalesce(f"{column}_group", column)
    known = postings.join(groups.toDF("doc_id", "doc_id_group"), "doc_id", "left").select("token", "doc_id", "n", "rank", "hub", group("doc_id").alias("of"))
    hubs = groups.toDF("hub_id", "hub_id_group")
    open_rows = known.withColumn("hub_id", F.col("hub.doc_id")).join(hubs, "hub_id", "left").where(F.col("of") != group("hub_id"))
    open_rows = work.stage(open_rows.select("token", F.col("doc_id").alias("a"), *one("a", ""), F.col("of").alias("of_a"), group("hub_id").alias("of_hub")), "open-shingles")
    others = known.select("token", F.col("doc_id").alias("b"), *one("b", ""), F.col("of").alias("of_b"))
    # Each pair once: the larger group of a shingle is its hub's.
    once = (F.col("of_a") != F.col("of_b")) & ((F.col("of_b") == F.col("of_hub")) | (F.col("a") < F.col("b")))
    both = F.col("n_a") + F.col("n_b")
    # Similar documents have a common shingle before either has more shingles of its own than their sizes allow. In a large
    # group, one that differs too much from its hub meets no other member there: its first shingles are its own edits.
    early = lambda side, at: at <= F.col(f"n_{side}") - F.ceil(both * 4 / 9)
    fits = 5 * F.least("n_a", "n_b") >= 4 * F.greatest("n_a", "n_b")
    sizes = others.groupBy("token", "n_b").agg(F.min(place("b")).alias("first_b"))
    more = open_rows.join(sizes, "token").where(fits & early("a", place("a")) & early("b", F.col("first_b"))).drop("first_b")
    more = more.join(others, ["token", "n_b"]).where(once & early("b", place("b")))
    more = more.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    more = more.join(links, ["a", "b"], "left_anti")
    more = work.stage(verified(promising(more), docs, work), "links")
    if not more.isEmpty():
        groups = connected(links.unionByName(more), work)
    groups = classes.join(groups.toDF("first_id", "group"), "first_id", "left").select(*sets, F.coalesce("group", "first_id").alias("component_id"))
    rows = all_docs.select("doc_id", *sets).join(groups, sets, "left")
    rows = rows.select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))
    return work.keep(work.stage(rows, "similar-documents"))
