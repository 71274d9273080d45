"""Missing hours as runs between stored neighbours.

Neighbours are found within blocks of a product's history and then between
blocks, so a long or heavy product is spread over many tasks, and the work grows
with the stored rows: one candle far from the others adds one run, however many
hours lie before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlespark.functions.timeutil import HOUR_SECONDS

#: Hours in a block, about a month.
BLOCK_HOURS = 720
#: Hours listed from one row, so that a very long run is listed by many rows.
LISTED_AT_ONCE = 10_000


def hour_gaps(candles: DataFrame) -> DataFrame:
    """Runs of whole hours without a row inside each product's stored span.

    product, first (epoch seconds of the first missing hour) and hours. Rows off
    the hour bound the span but fill no hour; rows without a product or time are left out.
    """
    rows = candles.where("product IS NOT NULL AND timestamp IS NOT NULL").select("product", "timestamp")
    hour = lambda at: (at / HOUR_SECONDS).cast("long")
    span = rows.groupBy("product").agg(F.min("timestamp").alias("lo"), F.max("timestamp").alias("hi"))
    ends = F.explode(F.array(F.floor(F.col("lo") / HOUR_SECONDS), F.ceil(F.col("hi") / HOUR_SECONDS))).alias("hour")
    filled = rows.where(F.col("timestamp") % HOUR_SECONDS == 0).select("product", hour(F.col("timestamp")).alias("hour"))
    # The hours at or around both ends of the span close it, stored or not.
    filled = filled.unionByName(span.select("product", ends)).withColumn("block", F.floor(F.col("hour") / BLOCK_HOURS))
    in_block = Window.partitionBy("product", "block").orderBy("hour")
    within = filled.select("product", F.lag("hour").over(in_block).alias("before"), "hour")
    blocks = filled.groupBy("product", "block").agg(F.min("hour").alias("hour"), F.max("hour").alias("last"))
    between = blocks.select("product", F.lag("last").over(Window.partitionBy("product").orderBy("block")).alias("before"), "hour")
    gaps = within.unionByName(between).where(F.col("hour") - F.col("before") > 1)
    return gaps.select(
        "product", ((F.col("before") + 1) * HOUR_SECONDS).alias("first"), (F.col("hour") - F.col("before") - 1).alias("hours")
    )


def missing_hours(candles: DataFrame) -> DataFrame:
    """Each whole hour strictly inside a product's stored span that has no row: product, timestamp."""
    parts = F.explode(F.sequence(F.lit(0).cast("long"), F.col("hours") - 1, F.lit(LISTED_AT_ONCE).cast("long"))).alias("part")
    some = hour_gaps(candles).select("product", "first", "hours", parts)
    last = F.least(F.col("hours") - 1, F.col("part") + LISTED_AT_ONCE - 1)
    return some.select("product", "first", F.explode(F.sequence("part", last)).alias("k")).select(
        "product", (F.col("first") + F.col("k") * HOUR_SECONDS).alias("timestamp")
    )
