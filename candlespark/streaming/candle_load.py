"""Keeping the candle table current from raw candles arriving as a stream.

Each micro-batch is validated, enriched, reduced to its last version per key
and merged with a *versioned* upsert: a stored row is replaced only by a
version that is not older. The final table therefore equals one batch upsert
of the whole stream, however the rows are cut into micro-batches, and a
replayed batch (after a failure between the write and the checkpoint commit)
changes nothing. Unlike the incremental run, late and corrected hours are
applied. Progress lives in the checkpoint; per-batch reject counts are
written under ``<audit>/batch=<id>``, replaced if the batch is replayed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from candlespark.operators.clean import enrich
from candlespark.operators.validate import reason_counts, with_reason
from candlespark.operators.versions import latest_per_key, with_fetch_version
from candlespark.session import stage
from candlespark.sources.candle_table import CandleTable


def merge_raw_batch(
    spark: SparkSession, table: CandleTable, batch: DataFrame, responses: DataFrame, audit_path: str, batch_id: int
) -> None:
    """Validate, reduce and merge one micro-batch of raw candle rows."""
    validated = with_reason(with_fetch_version(batch, responses))
    reason_counts(validated, ["product"]).withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(
        f"{audit_path}/batch={batch_id}"
    )
    clean = enrich(validated.where(F.col("reason").isNull()), carry=["version"])
    latest = stage(latest_per_key(clean, keep_version=True), spark, "stream-batch")
    if not latest.isEmpty():
        table.upsert(latest, versioned=True)


def start_candle_stream(
    spark: SparkSession,
    raw_stream: DataFrame,
    responses: DataFrame,
    table: CandleTable,
    checkpoint: str,
    audit_path: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the streaming load; ``raw_stream`` is a streaming DataFrame of raw rows."""
    table.create_if_absent()

    def each(batch: DataFrame, batch_id: int) -> None:
        merge_raw_batch(spark, table, batch, responses, audit_path, batch_id)

    writer = raw_stream.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
