"""Ready-to-run jobs over a folder of loader tables.

Each job takes a session and the folder holding ``products``, ``responses``,
``raw_candles``, ``candle_history``, ``ticks`` and ``archive_docs`` (one
Parquet table each) and returns a lazy DataFrame. Jobs that write work on a
candle table of their own, created under the shared folder and started from
``candle_history``, and return that table as read back, so the input folder
is never modified.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlespark.operators import audits, bars, reports, validate
from candlespark.operators.clean import clean_batch
from candlespark.operators.gaps import missing_hours
from candlespark.operators.market import market_comovement, trading_hour_patterns
from candlespark.operators.merge_audit import late_corrections, replaced_rows
from candlespark.operators.quality import data_quality
from candlespark.operators.revisions import candle_revisions, write_revisions
from candlespark.operators.series import running_sum
from candlespark.operators.table_check import table_problems
from candlespark.operators.versions import duplicate_keys, latest_per_key, with_fetch_version
from candlespark.plans import load as L
from candlespark.plans import maintenance as M
from candlespark.plans.daily import DAY_KEY, DailyTable, changed_days
from candlespark.plans.reporting import load_and_report, report_sets
from candlespark.plans.service_load import service_load
from candlespark.schema import REJECT_COUNT_COLUMNS
from candlespark.session import new_work_path
from candlespark.sources import archive as A
from candlespark.sources import ranged
from candlespark.sources.candle_table import CandleTable
from candlespark.sources.service import RecordedService, answered_candles
from candlespark.sources.tables import Tables


def _epoch(iso: str) -> int:
    return int(datetime.fromisoformat(iso.replace("Z", "+00:00")).astimezone(timezone.utc).timestamp())


# Default range of a run over the recorded data: 2025-01-01T00:00:00Z to
# 2025-03-31T23:59:59Z, and the week the backfill job reloads.
DEFAULT_START = _epoch("2025-01-01T00:00:00Z")
DEFAULT_END = _epoch("2025-03-31T23:59:59Z")
BACKFILL_START = _epoch("2025-03-25T00:00:00Z")
BACKFILL_END = _epoch("2025-03-31T23:59:59Z")


def working_table(spark: SparkSession, t: Tables, name: str = "candles") -> CandleTable:
    """A new candle table under the shared folder, holding ``candle_history``."""
    table = CandleTable(spark, new_work_path(spark, name))
    table.replace_all(t.candle_history())
    return table


def _versioned_clean(t: Tables) -> DataFrame:
    return clean_batch(with_fetch_version(t.raw_candles(), t.responses()), carry=["response_id", "seq", "version"])


def latest_batch(t: Tables) -> DataFrame:
    """The last version per key over every raw row."""
    return latest_per_key(_versioned_clean(t))


# -- bars from ticks --------------------------------------------------------


def ohlcv_bars_job(spark: SparkSession, folder: str) -> DataFrame:
    return bars.ohlcv_bars(Tables(spark, folder).ticks(), 3600)


def multi_granularity_bars_job(spark: SparkSession, folder: str) -> DataFrame:
    return bars.multi_granularity_bars(Tables(spark, folder).ticks())


def daily_candles_job(spark: SparkSession, folder: str) -> DataFrame:
    return bars.daily_candles(Tables(spark, folder).candle_history())


def tick_price_trends_job(spark: SparkSession, folder: str) -> DataFrame:
    candles, _ = M.tick_candles(Tables(spark, folder).ticks())
    trends = running_sum(candles, "product", "timestamp", F.col("price_change_pct"), "cumulative_change")
    return trends.select("product", "datetime", "price_change_pct", "cumulative_change")


def tick_candle_load_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    table = CandleTable(spark, new_work_path(spark, "tick-candles"))
    out, _ = M.tick_candle_load(spark, table, t.ticks())
    return out


def tick_quality_job(spark: SparkSession, folder: str) -> DataFrame:
    return audits.tick_quality(Tables(spark, folder).ticks())


def approx_distinct_trades_job(spark: SparkSession, folder: str) -> DataFrame:
    return audits.approx_distinct_trades(Tables(spark, folder).ticks())


# -- reports over the stored table ------------------------------------------


def hourly_volume_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.hourly_volume(Tables(spark, folder).candle_history())


def average_price_report_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.average_price(Tables(spark, folder).candle_history())


def price_volatility_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.price_volatility(Tables(spark, folder).candle_history())


def price_change_trends_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.price_change_trends(Tables(spark, folder).candle_history())


def product_comparison_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.product_comparison(Tables(spark, folder).candle_history(), metric="volume")


def rolling_return_volatility_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.rolling_return_volatility(Tables(spark, folder).candle_history())


def product_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.product_summary(Tables(spark, folder).candle_history())


def product_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.product_counts(Tables(spark, folder).candle_history())


def distinct_products_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.distinct_products(Tables(spark, folder).candle_history())


def missing_hours_job(spark: SparkSession, folder: str) -> DataFrame:
    return missing_hours(Tables(spark, folder).candle_history())


def most_volatile_hours_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.most_volatile_hours(Tables(spark, folder).candle_history())


def volume_outliers_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.volume_outliers(Tables(spark, folder).candle_history())


def approx_volume_percentiles_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.volume_percentiles(Tables(spark, folder).candle_history())


def candle_slice_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.candle_slice(Tables(spark, folder).candle_history())


def sql_preview_job(spark: SparkSession, folder: str) -> DataFrame:
    Tables(spark, folder).candle_history().createOrReplaceTempView("candles")
    return spark.sql("SELECT * FROM candles LIMIT 10")


def report_sets_job(spark: SparkSession, folder: str) -> DataFrame:
    return report_sets(spark, Tables(spark, folder).candle_history(), new_work_path(spark, "reports"), "all")


def candle_table_open_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return CandleTable(spark, t.path("candle_history")).open()


def table_layout_report_job(spark: SparkSession, folder: str) -> DataFrame:
    return working_table(spark, Tables(spark, folder)).layout()


def candle_table_check_job(spark: SparkSession, folder: str) -> DataFrame:
    return table_problems(Tables(spark, folder).candle_history())


def market_comovement_job(spark: SparkSession, folder: str) -> DataFrame:
    return market_comovement(Tables(spark, folder).candle_history())


def trading_hour_patterns_job(spark: SparkSession, folder: str) -> DataFrame:
    return trading_hour_patterns(Tables(spark, folder).candle_history())


def data_quality_report_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return data_quality(t.products(), t.raw_candles(), t.candle_history())


def candle_revision_history_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return write_revisions(spark, candle_revisions(t.candle_history(), _versioned_clean(t)), new_work_path(spark, "revisions"))


# -- raw candles: decode, validate, clean -----------------------------------


def decode_raw_candles_job(spark: SparkSession, folder: str) -> DataFrame:
    decoded = validate.decode(Tables(spark, folder).raw_candles())
    return decoded.select("response_id", "product", "seq", "n_elements", "time", "low", "high", "open", "close", "volume")


def validate_candles_job(spark: SparkSession, folder: str) -> DataFrame:
    v = validate.with_reason(Tables(spark, folder).raw_candles())
    return v.select("response_id", "product", "seq", "reason")


def reject_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    v = validate.with_reason(Tables(spark, folder).raw_candles())
    return validate.reason_counts(v, ["product"]).select("product", *REJECT_COUNT_COLUMNS)


def reject_quarantine_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    path = new_work_path(spark, "quarantine")
    L.upsert_raw(spark, working_table(spark, t), t.raw_candles(), t.responses(), quarantine=path)
    return spark.read.parquet(path)


def clean_batch_job(spark: SparkSession, folder: str) -> DataFrame:
    clean, skipped = M.clean_and_count(spark, Tables(spark, folder).raw_candles())
    L.log_skipped(skipped)
    return clean


def latest_per_key_job(spark: SparkSession, folder: str) -> DataFrame:
    return latest_batch(Tables(spark, folder))


def duplicate_keys_job(spark: SparkSession, folder: str) -> DataFrame:
    return duplicate_keys(clean_batch(Tables(spark, folder).raw_candles(), carry=["response_id", "seq"]))


def replaced_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return replaced_rows(t.candle_history(), latest_batch(t))


def late_corrections_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return late_corrections(t.candle_history(), latest_batch(t))


# -- sources ------------------------------------------------------------------


def ranged_source_read_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return ranged.ranged_source_read(t.raw_candles(), t.responses(), t.products())


def resume_points_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return ranged.resume_point_report(t.products(), t.candle_history())


def fetch_plan_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return ranged.fetch_plan(t.products(), t.candle_history(), DEFAULT_END, DEFAULT_START)


def listing_fetch_plan_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return ranged.fetch_plan(t.products(), t.candle_history(), DEFAULT_END, DEFAULT_START, respect_listing=True)


def response_errors_job(spark: SparkSession, folder: str) -> DataFrame:
    return audits.response_errors(Tables(spark, folder).responses())


def archive_scan_job(spark: SparkSession, folder: str) -> DataFrame:
    return A.archive_scan(Tables(spark, folder).archive_docs())


def archive_reject_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    v = validate.with_reason(A.archive_scan(Tables(spark, folder).archive_docs()))
    counts = validate.reason_counts(v, ["doc_id", "product"])
    return counts.select("doc_id", "product", F.col("fetched").alias("candles"), *REJECT_COUNT_COLUMNS[1:])


def raw_archive_write_job(spark: SparkSession, folder: str) -> DataFrame:
    path = new_work_path(spark, "raw-archive")
    A.write_raw_archive(Tables(spark, folder).raw_candles(), path)
    return A.read_raw_archive(spark, path)


def service_candles_job(spark: SparkSession, folder: str) -> DataFrame:
    """What the service answers for every catalog product over the default range."""
    t = Tables(spark, folder)
    whole = t.products().select("product", F.lit(DEFAULT_START).alias("start"), F.lit(DEFAULT_END).alias("end"))
    return answered_candles(RecordedService(t.service_pages()).answers(whole))


# -- loads ------------------------------------------------------------------


def service_load_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    table = working_table(spark, t)
    service_load(
        spark, table, RecordedService(t.service_pages()), t.products(), new_work_path(spark, "answers"), DEFAULT_END, DEFAULT_START
    )
    return table.read()


def upsert_candles_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    table = working_table(spark, t)
    L.upsert_raw(spark, table, t.raw_candles(), t.responses())
    return table.read()


def daily_table_refresh_job(spark: SparkSession, folder: str) -> DataFrame:
    """The daily table after a load and its refresh, with the days that the load changed."""
    t = Tables(spark, folder)
    table, daily = working_table(spark, t), DailyTable(spark, new_work_path(spark, "daily"))
    daily.build(table)
    validated = L.validated_rows(spark, with_fetch_version(t.raw_candles(), t.responses()))
    changes = changed_days(table, L.valid_candles(validated), L.run_counts(validated)["periods"])
    L.merge_validated(spark, table, validated, "daily")
    daily.refresh(table, changes)
    marked = daily.read().join(changes.withColumn("changed", F.lit(True)), DAY_KEY, "left")
    return marked.withColumn("refreshed", F.col("changed").isNotNull()).drop("changed")


def incremental_load_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    table = working_table(spark, t)
    L.incremental_load(spark, table, t.raw_candles(), t.responses(), t.products())
    return table.read()


def full_refresh_load_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    table = working_table(spark, t)
    L.full_refresh_load(spark, table, t.raw_candles(), t.responses(), t.products())
    return table.read()


def range_backfill_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    table = working_table(spark, t)
    L.range_backfill(spark, table, t.raw_candles(), t.responses(), t.products(), BACKFILL_START, BACKFILL_END)
    return table.read()


def run_stats_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    table = working_table(spark, t)
    result = L.incremental_load(spark, table, t.raw_candles(), t.responses(), t.products())
    return result.stats_frame(spark)


def gap_fill_load_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    table = working_table(spark, t)
    M.gap_fill(spark, table, t.raw_candles(), t.responses(), t.products())
    return table.read()


def archive_ingest_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    table = working_table(spark, t)
    M.archive_ingest(spark, table, t.archive_docs(), new_work_path(spark, "archive-quarantine"))
    return table.read()


def sliced_catch_up_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    table = working_table(spark, t)
    M.sliced_catch_up(spark, table, t.raw_candles(), t.responses(), t.products())
    return table.read()


def load_and_report_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    table = working_table(spark, t)
    _, counts = load_and_report(
        spark, table, t.raw_candles(), t.responses(), t.products(), new_work_path(spark, "reports")
    )
    return counts


# -- audits of the catalog and of stored candles against the trade feed -------


def catalog_coverage_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return audits.catalog_coverage(t.products(), t.candle_history())


def tick_candle_drift_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    rebuilt, _ = M.tick_candles(t.ticks())
    return audits.candle_drift(t.candle_history(), rebuilt)


def catalog_display_names_job(spark: SparkSession, folder: str) -> DataFrame:
    return audits.display_name_problems(Tables(spark, folder).products())
