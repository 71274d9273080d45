"""Column expressions on words, shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, functions as F

#: Space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = " \t\n\x0b\f\r"


def spaced(text: Column) -> Column:
    """The text with every white-space character as a space; NULL counts as empty."""
    text = F.coalesce(text, F.lit(""))
    for ch in WHITE_SPACE[1:]:
        text = F.replace(text, F.lit(ch), F.lit(" "))
    return text


def words(text: Column) -> Column:
    """Runs of characters other than white space, in order; an empty array for NULL."""

    def split(line: Column) -> Column:
        parts = F.split(line, " ")
        gaps = (line == "") | line.contains("  ") | line.startswith(" ") | line.endswith(" ")
        return F.when(gaps, F.array_remove(parts, "")).otherwise(parts)

    return let(spaced(text), split)


def hashes(items: Column) -> Column:
    return F.transform(items, lambda x: F.xxhash64(x))


def over_windows(items: Column, width: int, combine: Callable[..., Column]) -> Column:
    """One value for each run of ``width`` items, in order; an empty array if there are fewer.

    Values of two neighbouring runs combine into that of their union, so the
    cost grows with the logarithm of the width.
    """

    def joined(step: int) -> Callable[[Column], Column]:
        def both(runs: Column) -> Column:
            n = F.greatest(F.size(runs) - step, F.lit(0))
            return F.zip_with(F.slice(runs, 1, n), F.slice(runs, step + 1, n), lambda a, b: combine(a, b))

        return both

    runs, covered = items, 1
    while covered < width:
        step = min(covered, width - covered)
        runs = let(runs, joined(step))
        covered += step
    return runs


def window_hashes(word_hashes: Column, width: int) -> Column:
    """One hash for each run of ``width`` words."""
    return over_windows(word_hashes, width, F.xxhash64)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` applied to ``value``, which is evaluated once however often it is used."""
    return F.get(F.transform(F.array(value), body), F.lit(0))
