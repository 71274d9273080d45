"""Physical plans: no Python in hot paths, pushdown, pruning, partial limits."""

from __future__ import annotations

from pyspark.sql import functions as F

from candlespark import jobs as J
from candlespark.operators import reports
from candlespark.operators.series import running_sum
from candlespark.session import new_work_path
from candlespark.sources.candle_table import CandleTable
from candlespark.sources.tables import Tables
from tests.conftest import scale_dir


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")

HOT = [
    "ohlcv_bars", "multi_granularity_bars", "tick_price_trends", "validate_candles", "reject_counts", "clean_batch",
    "latest_per_key", "duplicate_keys", "price_change_trends", "price_volatility", "missing_hours",
    "most_volatile_hours", "daily_candles", "late_corrections", "replaced_rows", "archive_scan", "tick_quality",
]


def test_no_python_evaluation_in_hot_queries(spark):
    folder = scale_dir("sf0.001")
    for name in HOT:
        text = plan(getattr(J, f"{name}_job")(spark, folder))
        assert not any(node in text for node in PYTHON_NODES), name


def test_top_n_limits_before_the_shuffle(spark):
    text = plan(J.most_volatile_hours_job(spark, scale_dir("sf0.001")))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_running_sum_never_windows_a_whole_product(spark):
    text = plan(J.price_change_trends_job(spark, scale_dir("sf0.001")))
    for line in text.splitlines():
        if "Window [" in line and "_in_block" in line:
            assert "_block" in line.split("windowspecdefinition(")[1].split(",")[1]


def test_running_sum_shuffles_its_rows_once(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        rows = spark.read.parquet(scale_dir("sf0.001") + "/candle_history.parquet")
        text = plan(running_sum(rows, "product", "timestamp", F.col("price_change_pct"), "total"))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    # The rows by block; the block totals by block, by product and back.
    exchanges = [line for line in text.splitlines() if "Exchange hashpartitioning" in line]
    assert "SortMergeJoin" in text and len(exchanges) <= 4
    assert text.index("SortMergeJoin") < text.index("Window [") < text.index("Exchange hashpartitioning")


def test_bars_hash_instead_of_sorting_trades(spark):
    for job in (J.ohlcv_bars_job, J.multi_granularity_bars_job):
        assert "SortAggregate" not in plan(job(spark, scale_dir("sf0.001")))


def test_slice_filters_reach_the_scan_and_prune_days(spark):
    t = Tables(spark, scale_dir("sf0.01"))
    table = CandleTable(spark, new_work_path(spark, "pruned"))
    table.replace_all(t.candle_history())
    df = reports.candle_slice(table.stored().withColumn("d", F.col("period")), ["KYR-USD"], 1742169600, 1742255999)
    df = df.where(F.col("period") == F.lit("2025-03-17").cast("date"))
    text = plan(df)
    assert "PushedFilters: [IsNotNull(product), IsNotNull(timestamp), EqualTo(product,KYR-USD)" in text
    assert "PartitionFilters: [isnotnull(period" in text


def test_column_pruning_reads_only_needed_columns(spark):
    text = plan(J.hourly_volume_job(spark, scale_dir("sf0.001")))
    assert "ReadSchema: struct<product:string,datetime:timestamp,volume:double>" in text


def test_bounded_sides_are_broadcast(spark):
    from candlespark.plans.load import fetch_window

    t = Tables(spark, scale_dir("sf0.001"))
    table = CandleTable(spark, new_work_path(spark, "bcast"))
    table.replace_all(t.candle_history())
    text = plan(fetch_window(t.raw_candles(), t.products(), "incremental", table))
    assert text.count("BroadcastHashJoin") >= 2
