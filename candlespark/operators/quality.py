"""One line per product on the state of its data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlespark.functions.timeutil import HOUR_SECONDS
from candlespark.operators.gaps import hour_gaps
from candlespark.operators.validate import with_reason

COUNTS = ["fetched", "rejected", "stored", "missing", "longest_gap", "off_hour", "outside_range", "zero_volume"]


def data_quality(products: DataFrame, raw: DataFrame, candles: DataFrame) -> DataFrame:
    """What was fetched, rejected, stored, missing, stale or suspicious, for every product in any table.

    Each source is counted on its own; the counts, a row per product, are then
    added up in one aggregation, so no table is joined with another.
    ``hours_behind`` compares a product's last stored hour with the latest of
    all; it is NULL if nothing is stored.
    """
    open_, close, low, high = (F.col(c) for c in ("open", "close", "low", "high"))
    outside = (open_ < low) | (open_ > high) | (close < low) | (close > high)
    catalog = products.select("product").distinct().withColumn("in_catalog", F.lit(True))
    fetched = with_reason(raw).groupBy("product").agg(F.count(F.lit(1)).alias("fetched"), F.count("reason").alias("rejected"))
    stored = candles.groupBy("product").agg(
        F.count(F.lit(1)).alias("stored"),
        F.count_if(F.col("timestamp") % HOUR_SECONDS != 0).alias("off_hour"),
        F.count_if(outside).alias("outside_range"),
        F.count_if(F.col("volume") == 0).alias("zero_volume"),
        F.max("timestamp").alias("last"),
    )
    gaps = hour_gaps(candles).groupBy("product").agg(F.sum("hours").alias("missing"), F.max("hours").alias("longest_gap"))
    parts = catalog
    for part in (fetched, stored, gaps):
        parts = parts.unionByName(part, allowMissingColumns=True)
    latest = candles.agg(F.max("timestamp")).scalar()
    return (
        parts.groupBy("product")
        .agg(F.coalesce(F.max("in_catalog"), F.lit(False)).alias("in_catalog"), *(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in COUNTS), F.max("last").alias("last"))
        .select("product", "in_catalog", *COUNTS, F.floor((latest - F.col("last")) / HOUR_SECONDS).alias("hours_behind"))
    )
