"""Loads beyond the regular run: gap filling, archive ingest, candles built
from ticks, and catching up day by day."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlespark.functions.timeutil import DAY_SECONDS, HOUR_SECONDS
from candlespark.operators.bars import ohlcv_bars
from candlespark.operators.clean import enrich
from candlespark.operators.validate import YEAR_10000, raw_time, reason_counts, with_reason
from candlespark.operators.versions import archive_version, latest_per_key, with_fetch_version
from candlespark.plans.load import (
    LoadResult, broadcast_bounded, fetch_window, let_through, merge_validated, skipped_counts, validated_rows,
)
from candlespark.session import stage
from candlespark.schema import CANDLE_COLUMNS, KEY
from candlespark.sources.archive import archive_candles, parsed_archive, unparseable_bodies
from candlespark.sources.candle_table import CandleTable


def gap_fill(spark: SparkSession, table: CandleTable, raw: DataFrame, responses: DataFrame, products: DataFrame):
    """Add raw candles for whole hours missing strictly inside each product's
    stored span; no stored row changes.

    Candidates are the last version per key of the run products' raw rows
    whose key is such a gap: on the hour, inside the span, and not stored
    (an anti join on the full key). Returns (filled rows, filled per product).
    Running it again adds nothing.
    """
    table.create_if_absent()
    stored = table.read()
    fetched = fetch_window(raw, products, "full")
    clean = enrich(with_reason(with_fetch_version(fetched, responses)).where(F.col("reason").isNull()), carry=["version"])
    latest = latest_per_key(clean, keep_version=True)
    span = stored.groupBy("product").agg(F.min("timestamp").alias("_lo"), F.max("timestamp").alias("_hi"))
    inside = latest.join(broadcast_bounded(span, table.last_timestamps().count()), "product", "inner").where(
        (F.col("timestamp") % HOUR_SECONDS == 0) & (F.col("timestamp") > F.col("_lo")) & (F.col("timestamp") < F.col("_hi"))
    ).drop("_lo", "_hi")
    gaps = inside.join(stored.select(*KEY), KEY, "left_anti")
    filled = stage(gaps, spark, "gap-fill")
    per_product = filled.groupBy("product").agg(F.count(F.lit(1)).alias("filled"))
    if not filled.isEmpty():
        table.append_new(filled)
    return filled, per_product


@dataclass
class ArchiveIngestResult:
    load: LoadResult
    rejects: DataFrame
    quarantined: DataFrame


def archive_ingest(spark: SparkSession, table: CandleTable, docs: DataFrame, quarantine_path: str) -> ArchiveIngestResult:
    """Load saved archive documents with the same validation, enrichment and merge.

    The last version per key wins by (saved_at, doc_id, position). Bodies that
    do not parse are written to ``quarantine_path``; reject counts are kept
    per document and product. Each body is parsed once.
    """
    parsed = stage(parsed_archive(docs), spark, "archive")
    unparseable_bodies(parsed).write.mode("overwrite").parquet(quarantine_path)
    rows = archive_candles(parsed)
    rejects = reason_counts(with_reason(rows), ["doc_id", "product"])
    versioned = rows.withColumn("version", archive_version(F.col("saved_at"), F.col("doc_id"), F.col("position")))
    result = merge_validated(spark, table, validated_rows(spark, versioned), "archive")
    return ArchiveIngestResult(result, rejects, spark.read.parquet(quarantine_path))


def tick_candles(ticks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Hourly candles from trade ticks, validated and enriched like fetched ones.

    Each hourly bar becomes the raw candle ``[timestamp, low, high, open,
    close, volume]``; bars with a zero price are rejected as ``price``.
    Returns (candle rows, reject counts per product).
    """
    bars = ohlcv_bars(ticks, HOUR_SECONDS)
    raw = bars.select(
        "product",
        F.array(
            F.col("timestamp").cast("double"), "low", "high", "open", "close", "volume"
        ).alias("candle"),
    )
    validated = with_reason(raw)
    candles = enrich(validated.where(F.col("reason").isNull())).select(*CANDLE_COLUMNS)
    return candles, reason_counts(validated, ["product"])


def tick_candle_load(spark: SparkSession, table: CandleTable, ticks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Build hourly candles from ticks and write them as the table's content."""
    candles, rejects = tick_candles(ticks)
    table.replace_all(candles)
    return table.read(), rejects


def sliced_catch_up(
    spark: SparkSession, table: CandleTable, raw: DataFrame, responses: DataFrame, products: DataFrame
) -> list[LoadResult]:
    """Catch the table up one UTC day at a time, until the last valid candle.

    Each run loads what an incremental run up to the next UTC midnight
    (inclusive) would, and writes the table. The source is read once: its new
    rows are staged by the run that takes them, and days without a valid candle
    have no run. Bad candles without a usable time count in the first.
    """
    table.create_if_absent()
    table.recover()
    smallest = table.last_timestamps().agg(F.min("last_timestamp")).first()[0]
    fetched = fetch_window(raw, products, "incremental", table)
    rows = with_reason(with_fetch_version(fetched, responses)).select("product", "candle", "version", "reason")
    second = F.floor(raw_time(F.col("candle")))
    midnight = F.ceil(second / DAY_SECONDS).cast("long") * DAY_SECONDS
    first = F.lit(0 if smallest is None else (smallest // DAY_SECONDS + 1) * DAY_SECONDS)
    usable = ~let_through(raw_time(F.col("candle"))) & (second < YEAR_10000)
    rows = rows.withColumn("until", F.when(usable, F.greatest(midnight, first)).otherwise(0).cast("long"))
    staged = stage(rows, spark, "catch-up", by="until")
    bounds = sorted(r[0] for r in staged.where(F.col("reason").isNull()).select("until").distinct().collect())
    results, done = [], -1
    for bound in bounds:
        run = staged.where((F.col("until") > done) & (F.col("until") <= bound)).drop("until")
        results.append(merge_validated(spark, table, run, f"until-{bound}"))
        done = bound
    return results


def clean_and_count(spark: SparkSession, raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Candle-table rows of the valid candles, with response_id and seq, and the skipped counts per product.

    Rows are ordered by time within each product. Both come from one read of ``raw``.
    """
    validated = stage(with_reason(raw), spark, "validated")
    clean = enrich(validated.where(F.col("reason").isNull()), carry=["response_id", "seq"])
    return clean.orderBy("product", "timestamp", "response_id", "seq"), skipped_counts(validated)
