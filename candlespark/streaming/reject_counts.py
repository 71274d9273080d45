"""Running validation counts per product over raw candles arriving as a stream.

A streaming aggregation keeps one state row per product in the checkpointed
state store, so a restart resumes without double counting. Each trigger
writes the full current counts (one row per product, a size bounded by the
catalog) over the previous result, which makes a replayed batch harmless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from candlespark.operators.validate import reason_counts, with_reason
from candlespark.schema import REJECT_COUNT_COLUMNS


def start_reject_count_stream(
    spark: SparkSession, raw_stream: DataFrame, out_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    counts = reason_counts(with_reason(raw_stream), ["product"]).select("product", *REJECT_COUNT_COLUMNS)

    def each(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out_path)

    writer = counts.writeStream.outputMode("complete").foreachBatch(each).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
