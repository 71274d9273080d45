"""Gaps, revisions, daily refresh and market figures on small hand-worked series (made up for the tests)."""

from __future__ import annotations

import os
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from candlespark import jobs as J
from candlespark.operators.gaps import hour_gaps, missing_hours
from candlespark.operators.market import market_comovement, trading_hour_patterns
from candlespark.operators.quality import data_quality
from candlespark.operators.revisions import as_of
from candlespark.plans.daily import DailyTable, changed_days
from candlespark.schema import CANDLE_SCHEMA
from candlespark.session import new_work_path, stage
from candlespark.sources.tables import Tables
from tests.conftest import scale_dir

H = 3600
START = 1_742_169_600  # 2025-03-17T00:00:00Z, a Monday


def candles(spark, rows):
    """Candles from (product, seconds after START, close)."""
    full = [(p, START + s, datetime.fromtimestamp(START + s, timezone.utc), c, c, c, c, 2.0, c, 0.0, 0.5) for p, s, c in rows]
    return spark.createDataFrame(full, CANDLE_SCHEMA)


def test_gaps_are_runs_between_neighbours_across_blocks(spark):
    far = 10_000_000 * H
    rows = [("A", 0, 1.0), ("A", 3 * H, 1.0), ("A", 4 * H, 1.0), ("A", far, 1.0), ("B", 10, 1.0), ("B", 2 * H + 10, 1.0), ("C", 5, 1.0)]
    got = {(r["product"], (r["first"] - START) // H, r["hours"]) for r in hour_gaps(candles(spark, rows)).collect()}
    assert got == {("A", 1, 2), ("A", 5, 10_000_000 - 5), ("B", 1, 2)}
    listed = missing_hours(candles(spark, rows).where("product != 'A' OR timestamp < 1800000000"))
    assert sorted((r["product"], (r["timestamp"] - START) // H) for r in listed.collect()) == [("A", 1), ("A", 2), ("B", 1), ("B", 2)]
    assert hour_gaps(candles(spark, rows).limit(0)).count() == 0


def test_quality_report_names_products_of_every_table(spark):
    raw = spark.createDataFrame([("raw", None), ("raw", [1.0] * 6)], "product string, candle array<double>")
    catalog = spark.createDataFrame([("listed",), ("A",)], "product string")
    rows = {r["product"]: r for r in data_quality(catalog, raw, candles(spark, [("A", 0, 1.0), ("A", 5 * H + 1, 1.0), ("b", H, 1.0)])).collect()}
    assert set(rows) == {"raw", "listed", "A", "b"}
    assert tuple(rows["A"])[1:] == (True, 0, 0, 2, 5, 5, 1, 0, 0, 0)
    assert tuple(rows["raw"])[1:] == (False, 2, 1, 0, 0, 0, 0, 0, 0, None)
    assert rows["b"]["hours_behind"] == 4


def test_comovement_of_opposite_constant_and_short_series(spark):
    up, down = [100.0, 110.0, 110.0, 132.0], [100.0, 100.0, 90.0, 90.0]
    rows = [("up", k * H, c) for k, c in enumerate(up)] + [("down", k * H, c) for k, c in enumerate(down)]
    rows += [("flat", k * H, 5.0) for k in range(4)] + [("short", 0, 1.0), ("short", H, 2.0), ("gap", 0, 1.0), ("gap", 2 * H, 1.0), ("zero", 0, 0.0), ("zero", H, 1.0)]
    got = {r["product"]: r for r in market_comovement(candles(spark, rows)).collect()}
    assert {p: r["hours"] for p, r in got.items()} == {"up": 3, "down": 3, "flat": 3, "short": 1}
    assert got["flat"]["correlation"] is None and got["flat"]["beta"] == pytest.approx(0)
    assert got["short"]["correlation"] is got["short"]["beta"] is None
    assert got["up"]["correlation"] == pytest.approx(0.3178, abs=0.0001)


def test_patterns_by_weekday_and_hour(spark):
    week = 7 * 24 * H
    got = {(r["weekday"], r["hour"]): r for r in trading_hour_patterns(candles(spark, [("A", 0, 1.0), ("A", week, 1.0), ("A", 6 * 24 * H + 23 * H + 5, 1.0)])).collect()}
    assert set(got) == {(1, 0), (7, 23)}
    assert (got[1, 0]["candles"], got[1, 0]["avg_volume"], got[1, 0]["avg_spread_pct"], got[1, 0]["avg_change_pct"]) == (2, 2.0, 0.0, 0.5)


def test_latest_revisions_are_the_merged_table_and_the_past_can_be_read(spark):
    folder = scale_dir("sf0.001")
    revisions = J.candle_revision_history_job(spark, folder)
    columns = ["product", "timestamp", "open", "high", "low", "close", "volume"]
    merged, latest = J.upsert_candles_job(spark, folder).select(columns), revisions.where("valid_to IS NULL").select(columns)
    assert merged.exceptAll(latest).isEmpty() and latest.exceptAll(merged).isEmpty()
    first = as_of(revisions, datetime(1990, 1, 1, tzinfo=timezone.utc)).select(columns)
    history = Tables(spark, folder).candle_history()
    assert first.count() == history.count() and first.exceptAll(history.select(columns)).isEmpty()


def test_a_refresh_touches_only_changed_days(spark):
    t = Tables(spark, scale_dir("sf0.001"))
    table, daily = J.working_table(spark, t), DailyTable(spark, new_work_path(spark, "daily"))
    daily.build(table)
    stored = table.read().orderBy("product", "timestamp").first()
    day = stored["timestamp"] // 86400 * 86400
    again = table.read().where(F.col("product") == stored["product"])
    again = again.withColumn("version", F.struct(F.lit(1).cast("long").alias("at"), F.lit(1).cast("long").alias("source"), F.lit(1).cast("long").alias("pos")))
    batch = again.withColumn("close", F.when(F.col("timestamp") == stored["timestamp"], F.col("close") + 1).otherwise(F.col("close")))
    batch = stage(batch, spark, "corrections")
    files = lambda: {os.path.join(d, f) for d, _, names in os.walk(daily.path.removeprefix("file:")) for f in names if f.endswith(".parquet")}
    before, periods = files(), table.touched_periods(batch)
    changes = changed_days(table, batch, periods)
    assert [tuple(r) for r in changes.collect()] == [(stored["product"], day)]
    table.upsert(batch, periods=periods)
    daily.refresh(table, changes)
    name = datetime.fromtimestamp(day, timezone.utc).date().isoformat()
    assert {f for f in before - files()} == {f for f in before if f"period={name}" in f}
    expected = DailyTable(spark, new_work_path(spark, "rebuilt"))
    expected.build(table)
    assert sorted(map(tuple, daily.read().collect())) == sorted(map(tuple, expected.read().collect()))
    assert changed_days(table, batch, periods).isEmpty()
