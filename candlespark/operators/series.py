"""Series building blocks that stay parallel when one product is very large.

A window over a whole product's history would send that product to a single
task. ``running_sum`` instead splits each series into blocks (UTC days by
default): it sums inside each block with a small window, adds the totals of
earlier blocks from a much smaller per-block table, and joins the two. Sums
are exact decimals, so the result does not depend on how the work is split.

``trailing_aggregates`` (and ``trailing_median`` on it) uses the same blocks
for a sliding window: each row is also copied into the following blocks its
window can reach, so a block holds all the rows its windows need and is
computed on its own.

``top_n_per_group`` relies on Spark's window group limit: a ``row_number() <=
n`` filter is planned with a partial per-partition limit before the shuffle,
so at most ``n`` rows per group and partition cross the network.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlespark.functions.timeutil import DAY_SECONDS


def running_sum(
    df: DataFrame,
    group: str,
    order: str,
    value: Column,
    out: str,
    block_seconds: int = DAY_SECONDS,
    scale: int = 4,
) -> DataFrame:
    """Add ``out`` = sum of ``value`` over the group's rows with ``order`` up
    to and including this row's.

    ``order`` is an epoch-second column, unique within a group; rows without a
    group or order have no place in a series and are left out. Each value is
    taken as a ``scale``-place decimal, so the sum is exact before it is turned
    back into a double. The block totals join on the columns that the rows are
    already partitioned and sorted by, so the rows are shuffled once.
    """
    dec = f"decimal(38,{scale})"
    block = F.floor(F.col(order) / F.lit(block_seconds)).cast("long")
    rows = df.where(F.col(group).isNotNull() & F.col(order).isNotNull()).withColumn("_block", block).withColumn("_v", value.cast(dec))

    within = Window.partitionBy(group, "_block").orderBy(order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    summed = rows.withColumn("_in_block", F.sum("_v").over(within))

    totals = rows.groupBy(group, "_block").agg(F.sum("_v").alias("_block_total"))
    earlier = Window.partitionBy(group).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        F.col(group).alias("_group"),
        F.col("_block").alias("_at"),
        F.coalesce(F.sum("_block_total").over(earlier), F.lit(0).cast(dec)).alias("_offset"),
    )
    same_block = (F.col(group) == F.col("_group")) & (F.col("_block") == F.col("_at"))
    joined = summed.join(offsets, same_block, "inner")
    result = (F.col("_in_block") + F.col("_offset")).cast("double")
    return joined.withColumn(out, result).drop("_block", "_v", "_in_block", "_offset", "_group", "_at")


def trailing_aggregates(
    df: DataFrame,
    group: str,
    order: str,
    lower: int,
    upper: int,
    aggregates: dict[str, Column],
    block_seconds: int = DAY_SECONDS,
) -> DataFrame:
    """Add one column per aggregate, taken over the group's rows whose
    ``order`` lies in ``[order + lower, order + upper]`` (``lower <= upper <= 0``).

    ``order`` is a non-NULL epoch-second column. Rows are split into blocks
    of ``block_seconds``; every row is also copied into the next
    ``ceil(-lower / block_seconds)`` blocks as context, so each (group,
    block) partition carries its windows whole and no task holds more than a
    few blocks of one group. Context copies are dropped from the result.
    """
    if not lower <= upper <= 0:
        raise ValueError("a trailing window needs lower <= upper <= 0")
    reach = -(lower // block_seconds)
    own = F.floor(F.col(order) / F.lit(block_seconds)).cast("long")
    rows = df.select("*", F.explode(F.sequence(F.lit(0), F.lit(reach))).alias("_shift")).withColumn(
        "_block", own + F.col("_shift")
    )
    w = Window.partitionBy(group, "_block").orderBy(order).rangeBetween(lower, upper)
    for name, aggregate in aggregates.items():
        rows = rows.withColumn(name, aggregate.over(w))
    return rows.where(F.col("_shift") == 0).drop("_shift", "_block")


def trailing_median(
    df: DataFrame,
    group: str,
    order: str,
    value: str,
    window: int,
    out_median: str,
    out_count: str,
    block_seconds: int = DAY_SECONDS,
) -> DataFrame:
    """Add the exact median and the count of non-NULL ``value`` over the
    group's rows whose ``order`` lies in ``[order - window, order - 1]``."""
    aggregates = {out_median: F.percentile(value, 0.5), out_count: F.count(value)}
    return trailing_aggregates(df, group, order, -window, -1, aggregates, block_seconds)


def top_n_per_group(df: DataFrame, group: str, order: list[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows of each group in ``order``, numbered from 1."""
    w = Window.partitionBy(group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)
