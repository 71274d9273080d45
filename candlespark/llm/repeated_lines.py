"""Removes lines that repeat an earlier line of the corpus, exactly or nearly.

Lines are compared by their sets of words. A line goes if an earlier one (by
document id, then position) has a Jaccard similarity of at least 0.8. The join
is exact:

1. Equal lines are counted as one.
2. The words of a line are dealt into parts by their hash, more parts than similar lines
   can differ in. So similar lines have an equal part (see :mod:`candlespark.llm.line_parts`).
   Nothing has to be counted over the corpus beforehand, and most parts belong to one line.
3. Lines with an equal part are candidates, if their numbers of words and their bitmaps
   still allow the similarity. Each line is compared with the closest of the
   earliest lines of its parts, and only if that leaves it undecided with others.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame, Window, functions as F

from candlespark.llm import line_parts
from candlespark.llm.words import let, words
from candlespark.session import Scratch

#: Places of lines up to this number are broadcast, so that the text of all other lines stays where it is.
MAX_BROADCAST = 500_000
#: Parts are sorted out in this many rounds, so that only a part of them is on disk at a time.
ROUNDS = 4
#: The columns of a line's bitmap.
BITS = [f"bits{i}" for i in range(line_parts.BITMAP)]


def text_lines(docs: DataFrame, described: bool = False) -> DataFrame:
    """The lines of ``docs`` (doc_id, text) as :func:`line_parts.text_lines` gives them, their key as ``line``."""
    fields = f"a long, b long, doc_id {docs.schema['doc_id'].dataType.simpleString()}, line_no int"
    if described:
        fields += ", n int, " + "".join(f"{b} long, " for b in BITS) + "keys array<long>"
    rows = docs.select("doc_id", "text").mapInArrow(functools.partial(line_parts.text_lines, described=described), fields)
    return rows.select(F.struct("a", "b").alias("line"), *rows.columns[2:])


def repeated_lines(docs: DataFrame) -> DataFrame:
    """doc_id and line_no (from 0) of each line that is at least 0.8 similar to an earlier one.

    Lines without a word are never reported. Rows that share a doc_id should not
    differ; their lines count as one. Documents without an id are not looked at.
    Lines of a very long text are spread over all tasks like any others.
    """
    with Scratch(docs.sparkSession) as work:
        return work.keep(work.stage(found_lines(docs.where("doc_id IS NOT NULL").select("doc_id", "text"), work), "repeated-lines"))


def shared_pairs(pair_rows: DataFrame, work: Scratch) -> DataFrame:
    """The rows of hashes (``pair``) that pair several lines, with ``first``: the other columns of the earliest of them.

    Lines are in the order of those other columns.
    """
    line = [c for c in pair_rows.columns if c != "pair"]

    def shared(rows: DataFrame) -> DataFrame:
        in_order = Window.partitionBy("pair").orderBy(*line)
        seen = rows.select("*", F.lag("pair").over(in_order).alias("before"), F.lead("pair").over(in_order).alias("next"))
        # Most hashes belong to one line, so the rest is worked out for few.
        several = seen.where("before IS NOT NULL OR next IS NOT NULL").drop("before", "next")
        first = F.first(F.struct(*line)).over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        return several.select("*", first.alias("first"))

    rounds = [shared(pair_rows.where(F.pmod("pair", F.lit(ROUNDS)) == k)) for k in range(ROUNDS)]
    return functools.reduce(DataFrame.unionByName, [work.stage(rows, "line-parts") for rows in rounds])


def few(rows: DataFrame) -> DataFrame:
    """``rows``, broadcast if they are few."""
    return F.broadcast(rows) if rows.count() <= MAX_BROADCAST else rows


def found_lines(docs: DataFrame, work: Scratch) -> DataFrame:
    at = F.struct("doc_id", "line_no")
    described = F.struct("n", *BITS, "keys").alias("x")
    lines = text_lines(docs, described=True).select("line", at.alias("at"), described)
    firsts = lines.groupBy("line").agg(F.min("at").alias("at"), F.count("*").alias("many"), F.first("x").alias("x"))
    firsts = work.stage(firsts.select("line", "at.*", "many", "x.*"), "distinct-lines")

    # From here on a line is known by its first place.
    postings = shared_pairs(firsts.select(F.explode("keys").alias("pair"), "doc_id", "line_no", "n", *BITS), work)
    doubles = work.stage(firsts.where("many > 1").select("line", at.alias("first_at")), "double-lines")
    work.drop(firsts)

    def differing(other: str) -> Column:
        """Bits in which a line differs from another, whose columns start with ``other``."""
        return functools.reduce(Column.__add__, [F.bit_count(F.col(b).bitwiseXOR(F.col(other + b))) for b in BITS])

    def possible(other: str) -> Column:
        """Whether the two can differ in a ninth of the words of both at most."""
        n, other_n = F.col("n"), F.col(f"{other}n")
        return (5 * F.least(n, other_n) >= 4 * F.greatest(n, other_n)) & (9 * differing(other) <= n + other_n)

    def near(candidates: DataFrame) -> DataFrame:
        """Those of ``candidates`` (at, other) that are similar to the other line: at."""
        candidates = work.stage(candidates, "candidates")
        # Only the words of candidates are read again.
        where = candidates.select("at.*").union(candidates.select("other.*")).groupBy("doc_id").agg(F.collect_set("line_no").alias("places"))
        where = work.stage(where, "candidate-lines")
        texts = docs.join(few(where), "doc_id").select("doc_id", F.split("text", "\n").alias("lines"), "places")
        texts = texts.select("doc_id", F.explode(F.transform("places", lambda i: F.struct(i.alias("line_no"), F.get("lines", i).alias("line")))).alias("x"))
        texts = texts.select(F.struct("doc_id", "x.line_no").alias("at"), F.array_distinct(words(F.col("x.line"))).alias("words"))
        texts = work.stage(texts.dropDuplicates(["at"]), "candidate-words")
        both = candidates.join(texts, "at").join(texts.toDF("other", "other_words"), "other")
        common = F.size(F.array_intersect("words", "other_words"))
        return both.where(5 * common >= 4 * (F.size("words") + F.size("other_words") - common)).select("at").distinct()

    first = F.struct("first.doc_id", "first.line_no")
    closest = F.min_by(first, differing("first.")).alias("other")
    found = work.stage(near(postings.where((first < at) & possible("first.")).groupBy(at.alias("at")).agg(closest)), "near-lines")
    undecided = postings.drop("first").join(few(found.select("at.*")), ["doc_id", "line_no"], "left_anti")
    others = postings.drop("first").select("pair", *(F.col(c).alias(f"other_{c}") for c in ["doc_id", "line_no", "n", *BITS]))
    other = F.struct(F.col("other_doc_id").alias("doc_id"), F.col("other_line_no").alias("line_no"))
    more = undecided.join(others, "pair").where((other < at) & possible("other_"))
    found = found.unionByName(near(more.select(at.alias("at"), other.alias("other")).distinct()))

    # Every copy of a line but the first goes, and the first too if it is near an earlier line.
    copies = text_lines(docs).join(few(doubles), "line").select(at.alias("at"), "first_at").where("at != first_at").select("at")
    return copies.unionByName(found).select("at.doc_id", "at.line_no").distinct()


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` without the lines of :func:`repeated_lines`, and ``n_removed``, their number.

    A text of which every line goes becomes empty; NULL stays NULL. Other
    columns are kept, one named ``n_removed`` is replaced.
    """
    gone = repeated_lines(docs).groupBy("doc_id").agg(F.collect_list("line_no").alias("lines"))
    gone = gone.select(F.struct("doc_id", "lines").alias("_gone"))
    rows = docs.drop("n_removed").join(gone, F.col("doc_id") == F.col("_gone.doc_id"), "left")

    def without(lines: Column) -> Column:
        """The stretches between removed lines, so that the cost grows with the lines, not with their square."""
        gone = F.array_sort("_gone.lines")
        starts, ends = F.concat(F.array(F.lit(-1)), gone), F.concat(gone, F.array(F.size(lines)))
        return F.flatten(F.zip_with(starts, ends, lambda start, end: F.slice(lines, start + 2, end - start - 1)))

    kept = let(F.split("text", "\n"), without)
    return rows.select(
        *(F.when(F.col("_gone").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")).alias(c) if c == "text" else c for c in docs.columns if c != "n_removed"),
        F.coalesce(F.size("_gone.lines"), F.lit(0)).alias("n_removed"),
    )
