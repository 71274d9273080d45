"""Quality rules that vote, weighed by how well they agree.

Each rule votes for a text (1), against it (0) or abstains (NULL). No text has
to pass every rule: expectation-maximisation estimates from all votes how often
each rule is right on good and on bad texts, and a text is kept if it is more
probably good than bad. No labels are needed.

The estimation needs only how often each combination of votes occurs, at most
``3 ** number of rules`` rows, whatever the number of documents.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

from candlespark.llm.words import WHITE_SPACE, hashes, let, spaced, window_hashes
from candlespark.session import stage

#: Texts shorter than this, or with a larger share of repeated words, are rejected without a vote.
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
#: Words in a run that counts as repeated.
RUN = 8

#: (name, value, good up to, bad from): between the two limits a rule abstains.
RULES = (
    ("symbols", "n_symbols / n_words", 0.02, 0.1),
    ("repeated_lines", "n_dup_lines / n_lines", 0.1, 0.4),
    ("repeated_words", "n_repeat_words / n_words", 0.05, 0.2),
    ("capitals", "n_capitals / word_chars", 0.2, 0.5),
    ("marks", "n_marks / word_chars", 0.05, 0.1),
    ("word_length", "abs(word_chars / n_words - 6)", 4.0, 9.0),
)


def repeated_words(runs: Column) -> Column:
    """Number of words inside runs that occur twice or more, given the hash of the run at each word."""

    def covered(pairs: Column) -> Column:
        same = lambda x, i: x["hash"] == F.get(pairs, i)["hash"]
        twice = F.filter(pairs, lambda x, i: F.coalesce(same(x, i - 1), F.lit(False)) | F.coalesce(same(x, i + 1), F.lit(False)))
        return F.aggregate(
            F.sort_array(F.transform(twice, lambda x: x["at"])),
            F.struct(F.lit(0).alias("words"), F.lit(0).alias("end")),
            lambda s, at: F.struct((s["words"] + at + RUN - F.greatest(at, s["end"])).alias("words"), (at + RUN).alias("end")),
            lambda s: s["words"],
        )

    pairs = F.transform(runs, lambda x, i: F.struct(x.alias("hash"), i.alias("at")))
    return F.when(F.size(F.array_distinct(runs)) == F.size(runs), 0).otherwise(let(F.sort_array(pairs), covered))


def text_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the counts that the rules use, all long; NULL texts count as empty.

    n_words, word_chars (characters in words), n_symbols (of ``#*$%&|<>``),
    n_lines (lines with a word), n_dup_lines (those equal to an earlier one),
    n_repeat_words (words in runs of eight that occur twice or more in the
    text), n_capitals and n_marks (neither letters, digits nor white space). Columns so named are replaced.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda x: F.btrim(x, F.lit(WHITE_SPACE)) != "")
    count = lambda pattern: F.regexp_count(whole, F.lit(pattern)).cast("long")
    docs = docs.withColumns({"n_words": F.array_remove(F.split(spaced(F.col(text)), " "), ""), "n_lines": lines})
    docs = docs.withColumn("n_repeat_words", window_hashes(hashes(F.col("n_words")), RUN))
    return docs.withColumns(
        {
            "n_words": F.size("n_words").cast("long"),
            "word_chars": F.length(F.replace(spaced(F.col(text)), F.lit(" "), F.lit(""))).cast("long"),
            "n_symbols": count(r"[#*$%&|<>]"),
            "n_dup_lines": (F.size("n_lines") - F.size(F.array_distinct("n_lines"))).cast("long"),
            "n_lines": F.size("n_lines").cast("long"),
            "n_repeat_words": repeated_words(F.col("n_repeat_words")).cast("long"),
            "n_capitals": count(r"\p{Lu}"),
            "n_marks": count(r"[^\p{L}\p{N}\s]"),
        }
    )


def vote_weights(votes: Sequence[tuple[Sequence[int | None], int]], rounds: int = 50) -> tuple[float, list[dict[int, float]]]:
    """Prior and rule weights (log odds of a good text) from combinations of votes and their counts.

    Good texts seldom get votes against them, while bad ones mostly break several
    rules. So the first guess is good without a vote against, open with one, bad
    with more. How often a rule agrees with the others then decides what its lone
    votes are worth. No rule is taken to be wrong more often than right, which
    keeps the two classes from changing places.
    """
    n_rules = len(votes[0][0]) if votes else 0
    good = [(0.95, 0.5, 0.05)[min(2, sum(v == 0 for v in row))] for row, _ in votes]
    prior, weights = 0.0, [{1: 0.0, 0: 0.0} for _ in range(n_rules)]
    for _ in range(rounds):
        n_good = sum(n * g for (_, n), g in zip(votes, good))
        n_bad = sum(n * (1 - g) for (_, n), g in zip(votes, good))
        prior = math.log((n_good + 1) / (n_bad + 1))
        for k in range(n_rules):
            for_good, against_good, for_bad, against_bad = 2.0, 1.0, 1.0, 2.0
            for (row, n), g in zip(votes, good):
                if row[k] == 1:
                    for_good, for_bad = for_good + n * g, for_bad + n * (1 - g)
                elif row[k] == 0:
                    against_good, against_bad = against_good + n * g, against_bad + n * (1 - g)
            right_on_good, right_on_bad = for_good / (for_good + against_good), against_bad / (for_bad + against_bad)
            weights[k] = {
                1: max(0.0, math.log(right_on_good / (1 - right_on_bad))),
                0: min(0.0, math.log((1 - right_on_good) / right_on_bad)),
            }
        odds = [prior + sum(weights[k][v] for k, v in enumerate(row) if v is not None) for row, _ in votes]
        good = [1 / (1 + math.exp(-min(50.0, max(-50.0, x)))) for x in odds]
    return prior, weights


def judge_quality(docs: DataFrame, keep: Sequence[str] | None = None) -> DataFrame:
    """``docs`` with the counts of :func:`text_counts`, base_failed, quality and kept.

    ``quality`` is the probability that a text is good, ``kept`` whether it is at
    least one half and ``base_failed`` is false. ``keep`` names the columns of
    ``docs`` to return (default: all). Result columns replace columns of the same
    name. Repeated rows are judged alike; an empty table gives an empty result.
    """
    counts = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_capitals", "n_marks"]
    kept = [c for c in (docs.columns if keep is None else keep) if c not in counts]
    counted = stage(text_counts(docs).select(*kept, *counts), docs.sparkSession, "quality-counts")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))

    def vote(value: str, good: float, bad: float) -> Column:
        ratio = F.expr(value)
        return F.when(F.col("n_words") > 0, F.when(ratio <= good, 1).when(ratio >= bad, 0))

    votes = [vote(*rule[1:]).alias(f"vote_{rule[0]}") for rule in RULES]
    seen = counted.groupBy(*votes).count().collect()
    prior, weights = vote_weights([(tuple(row[:-1]), row[-1]) for row in seen])
    odds = F.lit(prior)
    for v, w in zip(votes, weights):
        odds = odds + F.when(v == 1, w[1]).when(v == 0, w[0]).otherwise(0.0)
    return counted.withColumns({"base_failed": failed, "quality": 1 / (1 + F.exp(-odds))}).withColumn(
        "kept", ~F.col("base_failed") & (F.col("quality") >= 0.5)
    )
