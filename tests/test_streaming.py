"""Streaming jobs equal their batch counterparts across restarts, batch cuts
and replays."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from candlespark import schema as S
from candlespark.operators.bars import ohlcv_bars
from candlespark.operators.validate import reason_counts, with_reason
from candlespark.plans.load import upsert_raw
from candlespark.session import new_work_path
from candlespark.sources.candle_table import CandleTable
from candlespark.sources.tables import Tables
from candlespark.streaming.candle_load import merge_raw_batch, start_candle_stream
from candlespark.streaming.jobs import file_stream, streaming_candle_load_job, streaming_reject_counts_job, streaming_tick_bars_job, table_stream
from candlespark.streaming.reject_counts import start_reject_count_stream
from candlespark.streaming.tick_bars import read_bars, start_tick_bar_stream
from tests.conftest import scale_dir


def land(df, folder, chunks: int, seed_col: str):
    """Write ``df`` into ``folder`` as ``chunks`` files, in a shuffled order."""
    keyed = df.withColumn("_chunk", F.abs(F.xxhash64(seed_col)) % chunks)
    for k in range(chunks):
        keyed.where(F.col("_chunk") == k).drop("_chunk").coalesce(1).write.mode("append").parquet(folder)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_candle_stream_restart_equals_batch_upsert(spark):
    t = Tables(spark, scale_dir("sf0.001"))
    raw = t.raw_candles()
    landing = new_work_path(spark, "landing")
    first, second = raw.where(F.col("seq") % 2 == 0), raw.where(F.col("seq") % 2 == 1)
    land(first, landing, 3, "response_id")
    table = CandleTable(spark, new_work_path(spark, "stream-table"))
    table.replace_all(t.candle_history())
    ckpt, audit = new_work_path(spark, "ckpt"), new_work_path(spark, "audit")
    start_candle_stream(spark, file_stream(spark, landing, S.RAW_CANDLE_SCHEMA), t.responses(), table, ckpt, audit).awaitTermination()
    land(second, landing, 2, "response_id")
    start_candle_stream(spark, file_stream(spark, landing, S.RAW_CANDLE_SCHEMA), t.responses(), table, ckpt, audit).awaitTermination()

    expected = CandleTable(spark, new_work_path(spark, "batch-table"))
    expected.replace_all(t.candle_history())
    upsert_raw(spark, expected, raw, t.responses())
    assert rows(table.read()) == rows(expected.read())
    batches = spark.read.parquet(audit).select("batch_id").distinct().count()
    assert batches == 5


def test_replayed_batch_changes_nothing(spark):
    t = Tables(spark, scale_dir("sf0.001"))
    table = CandleTable(spark, new_work_path(spark, "replay"))
    table.replace_all(t.candle_history())
    batch = t.raw_candles().where(F.col("seq") < 50)
    audit = new_work_path(spark, "audit")
    merge_raw_batch(spark, table, batch, t.responses(), audit, 0)
    once = rows(table.read())
    merge_raw_batch(spark, table, batch, t.responses(), audit, 0)
    assert rows(table.read()) == once


def test_tick_bar_stream_counts_redelivered_trades_once(spark):
    t = Tables(spark, scale_dir("sf0.01"))
    ticks = t.ticks()
    landing = new_work_path(spark, "tick-landing")
    land(ticks, landing, 2, "ts")
    land(ticks.limit(500), landing, 1, "ts")  # re-delivered again, in a later file
    paths = [new_work_path(spark, n) for n in ("trades", "bars", "updates", "ckpt")]
    start_tick_bar_stream(spark, file_stream(spark, landing, S.TICK_SCHEMA), *paths).awaitTermination()
    got = read_bars(spark, paths[1])
    want = ohlcv_bars(ticks, 3600)
    assert got.count() == want.count()
    assert got.select("product", "timestamp", "open", "high", "low", "close", "trades").exceptAll(
        want.select("product", "timestamp", "open", "high", "low", "close", "trades")
    ).count() == 0
    diff = got.alias("g").join(want.alias("w"), ["product", "timestamp"]).where(
        F.abs(F.col("g.volume") - F.col("w.volume")) > 1e-9 * F.abs(F.col("w.volume"))
    )
    assert diff.count() == 0


def test_reject_count_stream_restart_does_not_double_count(spark):
    raw = Tables(spark, scale_dir("sf0.001")).raw_candles()
    landing = new_work_path(spark, "reject-landing")
    out, ckpt = new_work_path(spark, "reject-out"), new_work_path(spark, "reject-ckpt")
    land(raw.where(F.col("seq") < 100), landing, 2, "response_id")
    start_reject_count_stream(spark, file_stream(spark, landing, S.RAW_CANDLE_SCHEMA), out, ckpt).awaitTermination()
    land(raw.where(F.col("seq") >= 100), landing, 2, "response_id")
    start_reject_count_stream(spark, file_stream(spark, landing, S.RAW_CANDLE_SCHEMA), out, ckpt).awaitTermination()
    got = spark.read.parquet(out)
    want = reason_counts(with_reason(raw), ["product"]).select(*got.columns)
    assert rows(got) == rows(want)


def test_tables_of_several_files_stream_whole(spark):
    single = scale_dir("sf0.001")
    folder = new_work_path(spark, "tables")
    for name in ("products", "responses", "raw_candles", "candle_history", "ticks"):
        spark.read.parquet(f"{single}/{name}.parquet").repartition(3).write.parquet(f"{folder}/{name}.parquet")
    for job in (streaming_candle_load_job, streaming_tick_bars_job, streaming_reject_counts_job):
        assert rows(job(spark, folder)) == rows(job(spark, single))


def test_small_files_of_a_table_share_a_batch(spark):
    folder = new_work_path(spark, "small-files")
    Tables(spark, scale_dir("sf0.001")).raw_candles().repartition(6).write.parquet(f"{folder}/raw_candles.parquet")
    sizes = []
    stream = table_stream(spark, folder, "raw_candles", S.RAW_CANDLE_SCHEMA).writeStream.trigger(availableNow=True)
    stream.option("checkpointLocation", new_work_path(spark, "ckpt")).foreachBatch(lambda batch, _: sizes.append(batch.count())).start().awaitTermination()
    assert sizes == [Tables(spark, folder).raw_candles().count()]


def test_a_missing_table_is_an_error(spark):
    with pytest.raises(FileNotFoundError):
        table_stream(spark, new_work_path(spark, "nothing"), "ticks", S.TICK_SCHEMA)
