"""Hourly bars from trade ticks arriving as a stream.

No trade is dropped for lateness and a re-delivered trade counts once, so
bars cannot be finalized by a watermark. Instead each micro-batch:

1. appends its trades that are new (an anti join on ``trade_id`` against the
   trade store, read only for the UTC days the batch touches) to a
   day-partitioned store of distinct trades;
2. recomputes the bars of the (product, hour) pairs the batch touched from
   that store and upserts them into the bar table;
3. writes those updated bars under ``<updates>/batch=<id>``.

Step 2 always recomputes from the store, so replaying a batch, or a stop
between steps, leaves the same bars; the store stays deduplicated because
re-delivered and replayed trades fail the anti join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from candlespark.operators.bars import BAR_COLUMNS, distinct_trades, trade_bars
from candlespark.session import stage
from candlespark.sources.keyed import read_or_empty, upsert_by_key

TRADE_STORE_SCHEMA = T.StructType(
    [
        T.StructField("trade_id", T.LongType()),
        T.StructField("product", T.StringType()),
        T.StructField("us", T.LongType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("size", T.DoubleType()),
        T.StructField("day", T.DateType()),
    ]
)

BAR_STORE_SCHEMA = T.StructType(
    [
        T.StructField("product", T.StringType()),
        T.StructField("timestamp", T.LongType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.DoubleType()),
        T.StructField("trades", T.LongType()),
        T.StructField("day", T.DateType()),
    ]
)


def _day_of_us(us):
    return F.date_from_unix_date(F.floor(us / F.lit(86_400_000_000)).cast("int"))


def _hour_of_us(us):
    return F.floor(us / F.lit(3_600_000_000)) * 3600


def merge_tick_batch(
    spark: SparkSession, batch: DataFrame, trades_path: str, bars_path: str, updates_path: str, batch_id: int
) -> None:
    """Fold one micro-batch of ticks into the trade store and the bar table."""
    arrived = stage(distinct_trades(batch).withColumn("day", _day_of_us(F.col("us"))), spark, "tick-batch")
    days = sorted(r[0] for r in arrived.select("day").distinct().collect())
    if not days:
        return
    store = read_or_empty(spark, trades_path, TRADE_STORE_SCHEMA)
    known = store.where(F.col("day").isin(days)).select("trade_id")
    new = arrived.join(known, "trade_id", "left_anti").select(*TRADE_STORE_SCHEMA.fieldNames())
    new.hint("rebalance", "day").write.mode("append").partitionBy("day").parquet(trades_path)

    touched = arrived.select("product", _hour_of_us(F.col("us")).alias("timestamp")).distinct()
    stored = read_or_empty(spark, trades_path, TRADE_STORE_SCHEMA).where(F.col("day").isin(days))
    in_touched_hours = (
        stored.withColumn("timestamp", _hour_of_us(F.col("us")))
        .join(touched, ["product", "timestamp"], "left_semi")
        .drop("timestamp")
    )
    bars = trade_bars(distinct_trades_from_store(in_touched_hours), 3600)
    bars = bars.select(*BAR_COLUMNS).withColumn("day", F.date_from_unix_date(F.floor(F.col("timestamp") / 86400).cast("int")))
    updated = stage(bars, spark, "tick-bars")
    updated.write.mode("overwrite").parquet(f"{updates_path}/batch={batch_id}")
    upsert_by_key(spark, bars_path, updated, ["product", "timestamp"], "day", BAR_STORE_SCHEMA)


def distinct_trades_from_store(trades: DataFrame) -> DataFrame:
    """The store holds one row per trade; collapse any duplicate a failed commit left."""
    return trades.groupBy("trade_id").agg(
        F.first("product").alias("product"), F.first("us").alias("us"), F.first("price").alias("price"), F.first("size").alias("size")
    )


def start_tick_bar_stream(
    spark: SparkSession,
    tick_stream: DataFrame,
    trades_path: str,
    bars_path: str,
    updates_path: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the streaming bar job; ``tick_stream`` is a streaming DataFrame of ticks."""

    def each(batch: DataFrame, batch_id: int) -> None:
        merge_tick_batch(spark, batch, trades_path, bars_path, updates_path, batch_id)

    writer = tick_stream.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_bars(spark: SparkSession, bars_path: str) -> DataFrame:
    return read_or_empty(spark, bars_path, BAR_STORE_SCHEMA).select(*BAR_COLUMNS)
