"""Every version of each candle, with the period in which it was the latest known."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candlespark.functions.timeutil import period_start
from candlespark.schema import KEY, PRICE_COLUMNS


def candle_revisions(stored: DataFrame, received: DataFrame) -> DataFrame:
    """Revisions of stored candles and of ``received`` ones (clean, with ``version``).

    product, timestamp, revision (from 1), valid_from, valid_to and the five
    values. A stored row, and a received one that the request log lacks, is known
    from no certain time: its valid_from is NULL, and it comes first. Of versions
    known from the same time only the last counts, and one that repeats the
    values before it is no revision. The latest revision has no valid_to.
    """
    values = F.struct(*PRICE_COLUMNS).alias("values")
    # Where the request log has no fetch time, versions hold the least number there is.
    known = F.when(F.col("version.at") > -(2**63), F.timestamp_micros("version.at"))
    first = stored.select(*KEY, F.lit(None).cast("timestamp").alias("valid_from"), F.struct(F.lit(0).alias("received"), F.lit(None).cast(received.schema["version"].dataType).alias("version")).alias("order"), values)
    later = received.select(*KEY, known.alias("valid_from"), F.struct(F.lit(1).alias("received"), "version").alias("order"), values)
    versions = first.unionByName(later).groupBy(*KEY, "valid_from").agg(F.max_by("values", "order").alias("values"))
    in_order = Window.partitionBy(*KEY).orderBy(F.asc_nulls_first("valid_from"))
    before = versions.withColumn("before", F.lag("values").over(in_order))
    same = F.lit(True)
    for c in PRICE_COLUMNS:
        same = same & (F.col(f"values.{c}") == F.col(f"before.{c}"))
    changed = before.where(F.col("before").isNull() | ~same)
    return changed.select(
        *KEY, F.row_number().over(in_order).alias("revision"), "valid_from", F.lead("valid_from").over(in_order).alias("valid_to"), "values.*"
    )


def write_revisions(spark: SparkSession, revisions: DataFrame, path: str) -> DataFrame:
    """Write the revision table by UTC day and read it back."""
    days = revisions.withColumn("period", period_start(F.col("timestamp")))
    days = days.hint("rebalance", "period").sortWithinPartitions("period", *KEY, "revision")
    days.write.mode("overwrite").partitionBy("period").parquet(path)
    return spark.read.schema(days.schema).parquet(path).drop("period")


def as_of(revisions: DataFrame, moment: datetime) -> DataFrame:
    """The candles as they were known at ``moment``: one row per key that had one."""
    at = F.lit(moment)
    known = F.col("valid_from").isNull() | (F.col("valid_from") <= at)
    return revisions.where(known & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))
