"""Streaming jobs over a folder of loader tables.

Each job reads its input table as a file stream (in file order, many files per
micro-batch), runs to the end of the available data, and returns the result it
maintains, read back from the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candlespark import schema as S
from candlespark.jobs import working_table
from candlespark.session import new_work_path
from candlespark.sources.tables import Tables
from candlespark.streaming.candle_load import start_candle_stream
from candlespark.streaming.reject_counts import start_reject_count_stream
from candlespark.streaming.tick_bars import read_bars, start_tick_bar_stream


#: About as many bytes of files go into a micro-batch when a whole table is streamed. Each batch merges into
#: stored days and has a fixed cost, so a batch per file would make both grow with the number of files.
BATCH_BYTES = 1 << 30


def file_stream(spark: SparkSession, folder: str, schema, glob: str = "*.parquet", files_per_batch: int = 1) -> DataFrame:
    """A streaming read of the Parquet files in ``folder`` whose names match
    ``glob``, oldest file first, ``files_per_batch`` files per micro-batch."""
    return (
        spark.readStream.schema(schema)
        .option("pathGlobFilter", glob)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


def table_stream(spark: SparkSession, folder: str, name: str, schema) -> DataFrame:
    """A streaming read of one table, stored as a single file or as a folder of files.

    Raises ``FileNotFoundError`` if there is no such table, rather than waiting for it.
    """
    path = f"{folder}/{name}.parquet"
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = at.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(at):
        raise FileNotFoundError(path)
    if files.getFileStatus(at).isDirectory():
        size = files.getContentSummary(at)
        return file_stream(spark, path, schema, files_per_batch=max(1, size.getFileCount() * BATCH_BYTES // max(1, size.getLength())))
    return file_stream(spark, folder, schema, f"{name}.parquet")


def streaming_candle_load_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    table = working_table(spark, t)
    stream = table_stream(spark, t.folder, "raw_candles", S.RAW_CANDLE_SCHEMA)
    q = start_candle_stream(
        spark, stream, t.responses(), table, new_work_path(spark, "ckpt-candles"), new_work_path(spark, "audit")
    )
    q.awaitTermination()
    return table.read()


def streaming_tick_bars_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    bars_path = new_work_path(spark, "bars")
    q = start_tick_bar_stream(
        spark,
        table_stream(spark, t.folder, "ticks", S.TICK_SCHEMA),
        new_work_path(spark, "trades"),
        bars_path,
        new_work_path(spark, "bar-updates"),
        new_work_path(spark, "ckpt-bars"),
    )
    q.awaitTermination()
    return read_bars(spark, bars_path)


def streaming_reject_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    out = new_work_path(spark, "reject-counts")
    q = start_reject_count_stream(
        spark, table_stream(spark, t.folder, "raw_candles", S.RAW_CANDLE_SCHEMA), out, new_work_path(spark, "ckpt-rejects")
    )
    q.awaitTermination()
    return spark.read.parquet(out)
