"""Each job's rows equal the rows its stated SQL gives over the same tables."""

from __future__ import annotations

import pytest

from candlespark import expected_sql as X
from candlespark import jobs as J
from candlespark.streaming import jobs as SJ
from tests.conftest import assert_same_rows, duckdb_rows, scale_dir

JOBS = {
    "candle_revision_history": J.candle_revision_history_job,
    "daily_table_refresh": J.daily_table_refresh_job,
    "data_quality_report": J.data_quality_report_job,
    "market_comovement": J.market_comovement_job,
    "trading_hour_patterns": J.trading_hour_patterns_job,
    "rolling_return_volatility": J.rolling_return_volatility_job,
    "volume_outliers": J.volume_outliers_job,
    "listing_fetch_plan": J.listing_fetch_plan_job,
    "catalog_display_names": J.catalog_display_names_job,
    "catalog_coverage": J.catalog_coverage_job,
    "tick_candle_drift": J.tick_candle_drift_job,
    "ohlcv_bars": J.ohlcv_bars_job,
    "multi_granularity_bars": J.multi_granularity_bars_job,
    "daily_candles": J.daily_candles_job,
    "tick_price_trends": J.tick_price_trends_job,
    "tick_quality": J.tick_quality_job,
    "most_volatile_hours": J.most_volatile_hours_job,
    "streaming_candle_load": SJ.streaming_candle_load_job,
    "streaming_tick_bars": SJ.streaming_tick_bars_job,
    "streaming_reject_counts": SJ.streaming_reject_counts_job,
    "validate_candles": J.validate_candles_job,
    "reject_counts": J.reject_counts_job,
    "reject_quarantine": J.reject_quarantine_job,
    "clean_batch": J.clean_batch_job,
    "latest_per_key": J.latest_per_key_job,
    "duplicate_keys": J.duplicate_keys_job,
    "upsert_candles": J.upsert_candles_job,
    "replaced_rows": J.replaced_rows_job,
    "late_corrections": J.late_corrections_job,
    "run_stats": J.run_stats_job,
    "incremental_load": J.incremental_load_job,
    "full_refresh_load": J.full_refresh_load_job,
    "range_backfill": J.range_backfill_job,
    "load_and_report": J.load_and_report_job,
    "report_sets": J.report_sets_job,
    "tick_candle_load": J.tick_candle_load_job,
    "sliced_catch_up": J.sliced_catch_up_job,
    "raw_archive_write": J.raw_archive_write_job,
    "gap_fill_load": J.gap_fill_load_job,
    "hourly_volume": J.hourly_volume_job,
    "average_price_report": J.average_price_report_job,
    "price_volatility": J.price_volatility_job,
    "price_change_trends": J.price_change_trends_job,
    "product_comparison": J.product_comparison_job,
    "product_summary": J.product_summary_job,
    "product_counts": J.product_counts_job,
    "distinct_products": J.distinct_products_job,
    "missing_hours": J.missing_hours_job,
    "candle_slice": J.candle_slice_job,
    "ranged_source_read": J.ranged_source_read_job,
    "fetch_plan": J.fetch_plan_job,
    "resume_points": J.resume_points_job,
    "response_errors": J.response_errors_job,
    "decode_raw_candles": J.decode_raw_candles_job,
    "candle_table_open": J.candle_table_open_job,
    "candle_table_check": J.candle_table_check_job,
}

SLOW = {"sliced_catch_up"}


@pytest.mark.parametrize("name", sorted(n for n in X.EXPECTED_SQL if n in JOBS))
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_job_matches_sql(spark, name, sf):
    folder = scale_dir("sf0.001" if name in SLOW else sf)
    got = JOBS[name](spark, folder).collect()
    want = duckdb_rows(folder, X.EXPECTED_SQL[name])
    assert_same_rows([tuple(r) for r in got], want)
