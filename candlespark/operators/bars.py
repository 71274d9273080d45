"""Open-high-low-close-volume bars from trade ticks, and daily roll-ups.

Trades are ticks with distinct ``trade_id`` (a re-delivered trade repeats its
whole row and counts once); ticks with a NULL price or size are ignored and a
zero price is kept. A trade's bucket is ``floor(epoch seconds / g) * g``.
Open and close are the prices of the first and last trade in
``(ts, trade_id)`` order, so arrival order never matters.

Plan: re-deliveries are removed by a distinct over the trade's columns (a
hash aggregate, map-side partial, so a burst of copies collapses before the
shuffle), then bars are a second partial aggregation on ``(product,
bucket)``. No step puts a whole product into one task.
"""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Bar widths of the multi-width job, in seconds: 1 minute, 5 minutes,
# 15 minutes, 1 hour and 1 day.
STANDARD_GRANULARITIES = [60, 300, 900, 3600, 86400]

# More than the number of possible trade ids, so ids of one microsecond never reach the next.
ID_RANGE = Decimal(2 * 10**19)


def distinct_trades(ticks: DataFrame) -> DataFrame:
    """One row per ``trade_id`` with a usable price and size.

    A re-delivered trade repeats its whole row, so a distinct over the
    trade's columns removes copies; it plans as a hash aggregate that drops
    copies map-side before the shuffle.
    Columns: trade_id, product, us (epoch microseconds of ts), price, size.
    """
    usable = ticks.where(F.col("price").isNotNull() & F.col("size").isNotNull())
    return usable.select("trade_id", "product", F.unix_micros("ts").alias("us"), "price", "size").distinct()


def _bucket(us_col: str, g: int):
    return F.floor(F.col(us_col) / F.lit(g * 1_000_000)).cast("long") * F.lit(g)


def _trade_order():
    """Trade time, then trade id, as one number; a missing id or time comes first.

    Aggregates over a number hash; over a struct they would sort every trade.
    """
    time = F.coalesce("us", F.lit(0)).cast("decimal(18,0)") * F.lit(ID_RANGE)
    trade = F.coalesce("trade_id", F.lit(-(2**63))).cast("decimal(19,0)")
    return (time + trade).cast("decimal(38,0)")


def trade_bars(trades: DataFrame, granularity: int) -> DataFrame:
    """Bars of one width from ``distinct_trades`` rows, with open/close keys.

    Besides the bar columns, keeps ``first_trade`` and ``last_trade``, the
    order of the first and last trade, so bars can be rolled up exactly.
    """
    trades = trades.withColumn("_order", _trade_order())
    return trades.groupBy("product", _bucket("us", granularity).alias("timestamp")).agg(
        F.min_by("price", "_order").alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", "_order").alias("close"),
        F.sum("size").alias("volume"),
        F.count(F.lit(1)).alias("trades"),
        F.min("_order").alias("first_trade"),
        F.max("_order").alias("last_trade"),
    )


def roll_up(bars: DataFrame, granularity: int, group: list[str] | None = None) -> DataFrame:
    """Merge bars that carry open/close keys into wider (or equal) buckets.

    Exact: open is the open of the bar whose first trade is earliest, and so
    on. Also merges partial bars of the same bucket (streaming updates).
    """
    group = list(group or [])
    bucket = F.floor(F.col("timestamp") / F.lit(granularity)).cast("long") * F.lit(granularity)
    return bars.groupBy(*group, "product", bucket.alias("timestamp")).agg(
        F.min_by("open", "first_trade").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", "last_trade").alias("close"),
        F.sum("volume").alias("volume"),
        F.sum("trades").alias("trades"),
        F.min("first_trade").alias("first_trade"),
        F.max("last_trade").alias("last_trade"),
    )


BAR_COLUMNS = ["product", "timestamp", "open", "high", "low", "close", "volume", "trades"]


def ohlcv_bars(ticks: DataFrame, granularity: int = 3600) -> DataFrame:
    """Bars of width ``granularity`` seconds per product from trade ticks."""
    return trade_bars(distinct_trades(ticks), granularity).select(*BAR_COLUMNS)


def multi_granularity_bars(ticks: DataFrame, granularities: list[int] | None = None) -> DataFrame:
    """Bars at several widths in one job, from one scan of the ticks.

    Trades become bars of the finest width first. These are shuffled once, so
    that all fine bars of a product's span (a day, for the standard widths) are
    in one task; there each is fanned out to its bucket at every width and
    merged, without shuffling a copy for each width. Every width must be a
    multiple of the finest.
    """
    widths = sorted(granularities or STANDARD_GRANULARITIES)
    finest = widths[0]
    if any(g % finest for g in widths):
        raise ValueError("every granularity must be a multiple of the finest one")
    fine = trade_bars(distinct_trades(ticks), finest)
    # No bucket of any width crosses the border of a span.
    span = F.floor(F.col("timestamp") / F.lit(math.lcm(*widths))).alias("_span")
    fine = fine.select("*", span).repartition("product", "_span")
    fanned = fine.withColumn("granularity", F.explode(F.array(*[F.lit(g) for g in widths])))
    fanned = fanned.withColumn(
        "timestamp",
        F.floor(F.col("timestamp") / F.col("granularity")).cast("long") * F.col("granularity"),
    )
    merged = roll_up(fanned, 1, group=["granularity", "_span"])
    return merged.select(F.col("granularity").cast("int"), *BAR_COLUMNS)


def daily_candles(candles: DataFrame) -> DataFrame:
    """Roll stored hourly candles up to UTC days per product.

    ``(product, timestamp)`` is unique, so open and close can be picked by
    ``timestamp`` alone, which keeps this a hash aggregate.
    """
    day = F.floor(F.col("timestamp") / F.lit(86400)).cast("long") * F.lit(86400)
    return candles.groupBy("product", day.alias("day_start")).agg(
        F.min_by("open", "timestamp").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", "timestamp").alias("close"),
        F.sum("volume").alias("volume"),
        F.count(F.lit(1)).alias("hours"),
    )
