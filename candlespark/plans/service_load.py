"""Loading candles from the candle service into the stored table.

The answers of a run are saved first, each asked for once, and everything else
is read from there: a run that fails later can be repeated from what it saved,
and what the service said can be looked up.
"""

from __future__ import annotations

import logging
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlespark.plans.load import LoadResult, merge_validated, validated_rows
from candlespark.sources.candle_table import CandleTable
from candlespark.sources.service import HttpService, RecordedService, answered_candles, product_ranges

log = logging.getLogger(__name__)


def service_load(
    spark: SparkSession,
    table: CandleTable,
    service: HttpService | RecordedService,
    products: DataFrame,
    answers_path: str,
    end: int,
    first: int,
    start: int | None = None,
) -> LoadResult:
    """Ask for each product's range up to ``end``, and merge the answers into the table.

    A range begins at ``start``, or else one second after the product's last
    stored hour, or at ``first`` if it has none. The raw answers of the run are
    saved under ``answers_path`` in a folder of their own. Of candles with one
    key, the last by answer, then position, replaces the stored row; nothing is
    deleted. A second run asks only for what is newer and changes nothing else.
    """
    table.create_if_absent()
    table.recover()
    run_id = f"service-{uuid.uuid4().hex[:12]}"
    ranges = product_ranges(products, table, end, first, start)
    path = f"{answers_path.rstrip('/')}/{run_id}"
    service.answers(ranges).write.parquet(path)
    saved = spark.read.parquet(path)
    log.info("answers saved to %s", path)
    return load_answers(spark, table, saved, run_id)


def load_answers(spark: SparkSession, table: CandleTable, answers: DataFrame, run_id: str) -> LoadResult:
    """Validate, enrich and merge saved answers."""
    candles = answered_candles(answers)
    version = F.struct(
        F.lit(time.time_ns() // 1000).cast("long").alias("at"), F.col("source").alias("source"), F.col("position").alias("pos")
    )
    return merge_validated(spark, table, validated_rows(spark, candles.withColumn("version", version)), run_id)
