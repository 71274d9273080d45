"""Spark-native engine for hourly market candles.

Reads raw candles (ranged responses, saved JSON archives) or builds them from
trade ticks, validates and enriches them, keeps them in a keyed,
day-partitioned Parquet table through idempotent incremental, full-refresh,
backfill and streaming loads, and returns per-product series reports as
DataFrames.
"""

from candlespark.schema import CANDLE_COLUMNS, CANDLE_SCHEMA

__all__ = ["CANDLE_COLUMNS", "CANDLE_SCHEMA"]
