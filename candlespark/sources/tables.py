"""Readers for the loader's input tables, each with its fixed schema.

``Tables(spark, folder)`` reads ``<folder>/<name>.parquet``. Reads are lazy, so
Catalyst prunes columns and pushes filters into each Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candlespark import schema as S
from candlespark.session import use_utc


class Tables:
    """The loader's tables in one folder: products, responses, raw candles,
    the stored candle table, trade ticks, saved raw archives and recorded
    answers of the candle service."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = use_utc(spark)
        self.folder = folder.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def _read(self, name: str, schema) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(name))

    def products(self) -> DataFrame:
        return self._read("products", S.PRODUCT_SCHEMA)

    def responses(self) -> DataFrame:
        return self._read("responses", S.RESPONSE_SCHEMA)

    def raw_candles(self) -> DataFrame:
        return self._read("raw_candles", S.RAW_CANDLE_SCHEMA)

    def candle_history(self) -> DataFrame:
        return self._read("candle_history", S.CANDLE_SCHEMA)

    def ticks(self) -> DataFrame:
        return self._read("ticks", S.TICK_SCHEMA)

    def archive_docs(self) -> DataFrame:
        return self._read("archive_docs", S.ARCHIVE_DOC_SCHEMA)

    def service_pages(self) -> DataFrame:
        return self._read("service_pages", S.SERVICE_PAGE_SCHEMA)
