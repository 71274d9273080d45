"""Series reports over the stored candle table: the data behind the charts,
plus per-product summaries and audits.

Every function takes the candle table as a DataFrame and returns a lazy
DataFrame; nothing is collected. Reports include every product. The chart
series are ordered by product, then datetime (a range-partitioned sort, so
ordering scales with the data).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlespark.functions import mid_price, spread, spread_pct
from candlespark.functions.timeutil import HOUR_SECONDS
from candlespark.operators.series import running_sum, top_n_per_group, trailing_aggregates, trailing_median

SERIES_ORDER = ["product", "datetime"]

# Metrics a product comparison can show.
COMPARABLE_METRICS = ["volume", "avg_price", "close", "price_change_pct"]


def hourly_volume(candles: DataFrame) -> DataFrame:
    """Traded volume per product and hour, as stored."""
    return candles.select("product", "datetime", "volume").orderBy(*SERIES_ORDER)


def average_price(candles: DataFrame) -> DataFrame:
    """The stored (rounded) average price per product and hour."""
    return candles.select("product", "datetime", "avg_price").orderBy(*SERIES_ORDER)


def volatility_columns(candles: DataFrame) -> DataFrame:
    """Each hour's high-low band, spread, mid price and spread as % of mid.

    Unrounded; a range measure, not a standard deviation.
    """
    h, lo = F.col("high"), F.col("low")
    return candles.select(
        "product",
        "timestamp",
        "datetime",
        "high",
        "low",
        spread(h, lo).alias("spread"),
        mid_price(h, lo).alias("mid_price"),
        spread_pct(h, lo).alias("spread_pct"),
    )


def price_volatility(candles: DataFrame) -> DataFrame:
    """Series behind the volatility chart."""
    return volatility_columns(candles).drop("timestamp").orderBy(*SERIES_ORDER)


def price_change_trends(candles: DataFrame, ordered: bool = True) -> DataFrame:
    """Each hour's stored open-to-close percentage and its running sum.

    The running sum is a plain sum of each candle's own percentage (no
    compounding, no gap filling), each taken as its 4-place decimal.
    """
    base = candles.select("product", "timestamp", "datetime", "price_change_pct")
    out = running_sum(base, "product", "timestamp", F.col("price_change_pct"), "cumulative_change")
    out = out.select("product", "datetime", "price_change_pct", "cumulative_change")
    return out.orderBy(*SERIES_ORDER) if ordered else out


def product_comparison(candles: DataFrame, products: list[str] | None = None, metric: str = "volume") -> DataFrame:
    """One metric of chosen products (all by default) on a shared hourly axis.

    Hours are the distinct datetimes of the chosen products' rows; every hour
    gets one row per chosen product, with NULL where it has no candle.
    All products are found by a subquery, so their names don't pass through the driver.
    """
    if metric not in COMPARABLE_METRICS:
        raise ValueError(f"metric must be one of {COMPARABLE_METRICS}")
    chosen = candles if products is None else candles.where(F.col("product").isin(products))
    hours = chosen.select("datetime").distinct()
    names = candles.agg(F.collect_set("product")).scalar() if products is None else F.array(*[F.lit(p) for p in products])
    grid = hours.select("datetime", F.explode(names).alias("product"))
    values = chosen.select("datetime", "product", F.col(metric).cast("double").alias("value"))
    return grid.join(values, ["datetime", "product"], "left")


def rolling_return_volatility(candles: DataFrame, window_hours: int = 24) -> DataFrame:
    """Per product and stored hour, the sample standard deviation of hourly
    close-to-close returns over the trailing ``window_hours`` hours.

    An hour's return is its close over the close stored exactly one hour
    earlier, minus one; it is NULL when that candle is missing or its close is
    zero. ``volatility`` covers the returns of hours in ``[t - (window_hours -
    1) h, t]`` and is NULL with fewer than two; ``returns`` counts them. The
    previous close comes from a join on the unique (product, hour) key, and
    the window is computed per (product, day) block, so a long or heavy
    product is spread over many tasks.
    """
    closes = (
        candles.where(F.col("product").isNotNull() & F.col("timestamp").isNotNull())
        .select("product", "timestamp", "datetime", "close")
        .distinct()
    )
    earlier = closes.select(
        "product", (F.col("timestamp") + F.lit(HOUR_SECONDS)).alias("timestamp"), F.col("close").alias("_prev")
    )
    hourly = closes.join(earlier, ["product", "timestamp"], "left").select(
        "product",
        "timestamp",
        "datetime",
        "close",
        F.when(F.col("_prev") != 0, F.col("close") / F.col("_prev") - 1).alias("hourly_return"),
    )
    lower = -(window_hours - 1) * HOUR_SECONDS
    windowed = trailing_aggregates(
        hourly,
        "product",
        "timestamp",
        lower,
        0,
        {"volatility": F.stddev_samp("hourly_return"), "returns": F.count("hourly_return")},
    )
    return windowed.select(
        "product", "timestamp", "datetime", "close", "hourly_return", "volatility", F.col("returns").cast("int")
    )


def product_summary(candles: DataFrame) -> DataFrame:
    """Per product: span, candle count, price extremes, total volume, last close."""
    return candles.groupBy("product").agg(
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"),
        F.count(F.lit(1)).alias("candles"),
        F.min("low").alias("low"),
        F.max("high").alias("high"),
        F.sum("volume").alias("volume"),
        F.max_by("close", "timestamp").alias("last_close"),
    )


def product_counts(candles: DataFrame) -> DataFrame:
    """Stored candle count per product."""
    return candles.groupBy("product").agg(F.count(F.lit(1)).alias("candles"))


def distinct_products(candles: DataFrame) -> DataFrame:
    """Products present in the table, compared exactly."""
    return candles.select("product").distinct()


def last_timestamps(candles: DataFrame) -> DataFrame:
    """Largest stored timestamp per product (the resume point)."""
    return candles.groupBy("product").agg(F.max("timestamp").alias("last_timestamp"))


def most_volatile_hours(candles: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` hours of widest spread relative to mid price per product.

    Ties go to the earlier timestamp. Rows with NULL spread_pct are skipped.
    """
    vol = volatility_columns(candles).where(F.col("spread_pct").isNotNull())
    top = top_n_per_group(vol, "product", [F.col("spread_pct").desc(), F.col("timestamp").asc()], n)
    return top.select("product", F.col("rank").cast("int"), "timestamp", "spread_pct")


def volume_outliers(
    candles: DataFrame, window_hours: int = 24, min_hours: int = 12, ratio: float = 5.0
) -> DataFrame:
    """Hours whose volume is at least ``ratio`` times the median volume of
    the same product's previous ``window_hours`` hours.

    Such hours often come from duplicated or mis-merged candles. An hour is
    judged only when at least ``min_hours`` earlier hours with a volume lie in
    its window and their median is above zero. The median is exact, computed
    per (product, day) block with the previous day copied in as context.
    """
    base = candles.where(F.col("product").isNotNull() & F.col("timestamp").isNotNull()).select(
        "product", "timestamp", "volume"
    )
    judged = trailing_median(
        base, "product", "timestamp", "volume", window_hours * HOUR_SECONDS, "median_volume", "prior_hours"
    )
    flagged = judged.where(
        (F.col("prior_hours") >= min_hours)
        & (F.col("median_volume") > 0)
        & (F.col("volume") >= F.lit(ratio) * F.col("median_volume"))
    )
    return flagged.select(
        "product",
        "timestamp",
        "volume",
        "median_volume",
        F.col("prior_hours").cast("int"),
        (F.col("volume") / F.col("median_volume")).alias("ratio"),
    )


def volume_percentiles(candles: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles of hourly volume per product.

    A mergeable quantile sketch per product (partial aggregation), so no
    product's volumes are ever gathered in one place. Each answer is an
    actual volume of that product with rank error at most 1/accuracy.
    """
    q = F.percentile_approx("volume", [0.5, 0.9, 0.99], accuracy)
    return candles.groupBy("product").agg(q.alias("_q")).select(
        "product",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )


def candle_slice(
    candles: DataFrame,
    products: list[str] | None = None,
    start: int | None = None,
    end: int | None = None,
) -> DataFrame:
    """Stored candles of chosen products within ``[start, end]`` epoch seconds.

    No products (or an empty list) means all; missing bounds are unbounded.
    The filters reach the Parquet scan as pushed filters; on the stored
    candle table use ``CandleTable.slice``, which also prunes its periods.
    """
    out = candles
    if products:
        out = out.where(F.col("product").isin(list(products)))
    if start is not None:
        out = out.where(F.col("timestamp") >= F.lit(int(start)))
    if end is not None:
        out = out.where(F.col("timestamp") <= F.lit(int(end)))
    return out
