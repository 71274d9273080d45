"""A hand-worked sequence of loads on one table, plus storage properties.

Products A and B and their candles are made up for the test; hN is N hours
after h0.
"""

from __future__ import annotations

import os
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F
from candlespark.plans.load import full_refresh_load, incremental_load, range_backfill, upsert_raw
from candlespark.session import new_work_path
from candlespark.sources.candle_table import CandleTable

H0 = 1763337600


def h(n: int) -> float:
    return float(H0 + 3600 * n)


def candle(n: int, close: float = 105.0, volume: float = 1.0, valid: bool = True):
    low = 90.0 if valid else 120.0  # low above high makes the candle invalid
    return [h(n), low, 110.0, 100.0, close, volume]


def tables(spark, rows, start_id: int):
    """Raw rows [(product, candle)] as one response per product, fetched in order."""
    raw, responses = [], []
    base = datetime(2025, 11, 20, tzinfo=timezone.utc)
    by_product: dict = {}
    for product, c in rows:
        by_product.setdefault(product, []).append(c)
    for i, (product, candles) in enumerate(sorted(by_product.items())):
        rid = start_id + i
        responses.append((rid, product, base, base, 3600, base + timedelta(seconds=rid), 200, None))
        raw += [(rid, product, seq, c) for seq, c in enumerate(candles)]
    raw_df = spark.createDataFrame(raw, "response_id long, product string, seq long, candle array<double>")
    resp_df = spark.createDataFrame(
        responses,
        "response_id long, product string, requested_start timestamp, requested_end timestamp, "
        "granularity int, fetched_at timestamp, http_status int, error_message string",
    )
    return raw_df, resp_df


def products(spark):
    return spark.createDataFrame([("A",), ("B",)], "product string")


def state(table):
    return {(r["product"], r["timestamp"]): (r["close"], r["volume"]) for r in table.read().collect()}


def test_scenario(spark):
    table = CandleTable(spark, new_work_path(spark, "scenario"))
    p = products(spark)

    raw, resp = tables(spark, [("A", candle(0)), ("A", candle(1)), ("A", candle(3))], 100)
    r = incremental_load(spark, table, raw, resp, p)
    assert r.stats() == {"fetched": 3, "transformed": 3, "loaded": 3}
    assert sorted(state(table)) == [("A", int(h(0))), ("A", int(h(1))), ("A", int(h(3)))]

    r = incremental_load(spark, table, raw, resp, p)
    assert r.stats() == {"fetched": 0, "transformed": 0, "loaded": 0}

    step3 = [("A", candle(0)), ("A", candle(1, close=99.0)), ("A", candle(2)), ("A", candle(3)), ("A", candle(4)),
             ("B", candle(0)), ("B", candle(1, valid=False))]
    raw3, resp3 = tables(spark, step3, 200)
    r = incremental_load(spark, table, raw3, resp3, p)
    assert r.stats() == {"fetched": 3, "transformed": 2, "loaded": 2}
    s = state(table)
    assert ("A", int(h(4))) in s and ("B", int(h(0))) in s and ("A", int(h(2))) not in s
    assert s[("A", int(h(1)))][0] == 105.0

    r = range_backfill(spark, table, raw3, resp3, p, h(2), h(2))
    assert r.stats() == {"fetched": 1, "transformed": 1, "loaded": 1}
    assert ("A", int(h(2))) in state(table)

    raw5, resp5 = tables(spark, [("A", candle(1, close=99.0))], 300)
    r = full_refresh_load(spark, table, raw5, resp5, p)
    assert r.stats() == {"fetched": 1, "transformed": 1, "loaded": 1}
    s = state(table)
    assert len(s) == 6 and s[("A", int(h(1)))][0] == 99.0

    raw6, resp6 = tables(spark, [("A", candle(5, volume=1.0)), ("A", candle(5, volume=2.0))], 400)
    r = incremental_load(spark, table, raw6, resp6, p)
    assert r.stats() == {"fetched": 2, "transformed": 2, "loaded": 2}
    s = state(table)
    assert len(s) == 7 and s[("A", int(h(5)))][1] == 2.0


def _files(path):
    out = {}
    for root, _, names in os.walk(path):
        for n in names:
            if n.endswith(".parquet"):
                full = os.path.join(root, n)
                out[full] = os.stat(full).st_mtime_ns
    return out


def test_untouched_days_keep_their_files_and_reruns_change_nothing(spark):
    table = CandleTable(spark, new_work_path(spark, "days"))
    p = products(spark)
    first = [("A", candle(n)) for n in range(0, 72, 6)]  # three UTC days
    raw, resp = tables(spark, first, 500)
    upsert_raw(spark, table, raw, resp)
    before = _files(table.path)
    day0 = {f: m for f, m in before.items() if "period=2025-11-17" in f}
    assert day0

    later = [("A", candle(50, close=101.0))]  # only the third day
    raw2, resp2 = tables(spark, later, 600)
    upsert_raw(spark, table, raw2, resp2)
    after = _files(table.path)
    assert all(after.get(f) == m for f, m in day0.items())

    snapshot = sorted(tuple(r) for r in table.read().collect())
    upsert_raw(spark, table, raw2, resp2)
    assert sorted(tuple(r) for r in table.read().collect()) == snapshot
    assert table.read().groupBy("product", "timestamp").count().where(F.col("count") > 1).count() == 0


def test_split_incremental_equals_one_load(spark):
    p = products(spark)
    rows = [("A", candle(n)) for n in range(10)] + [("B", candle(n)) for n in range(3, 8)]
    raw, resp = tables(spark, rows, 700)
    whole = CandleTable(spark, new_work_path(spark, "whole"))
    incremental_load(spark, whole, raw, resp, p)
    split = CandleTable(spark, new_work_path(spark, "split"))
    incremental_load(spark, split, raw, resp, p, end=h(4))
    incremental_load(spark, split, raw, resp, p)
    assert sorted(tuple(r) for r in whole.read().collect()) == sorted(tuple(r) for r in split.read().collect())


def test_an_empty_resume_index_falls_back_to_the_table(spark):
    table = CandleTable(spark, new_work_path(spark, "resume"))
    raw, resp = tables(spark, [("A", candle(3)), ("B", candle(1))], 900)
    incremental_load(spark, table, raw, resp, products(spark))
    points = sorted(tuple(r) for r in table.last_timestamps().collect())
    assert points == [("A", int(h(3))), ("B", int(h(1)))]
    table.last_timestamps().limit(0).write.mode("overwrite").parquet(table.index_path)
    assert sorted(tuple(r) for r in table.last_timestamps().collect()) == points


def test_empty_batch_leaves_table_untouched(spark):
    table = CandleTable(spark, new_work_path(spark, "empty"))
    raw, resp = tables(spark, [("A", candle(0, valid=False))], 800)
    r = upsert_raw(spark, table, raw, resp)
    assert r.loaded == 0 and r.periods == []
    assert table.read().count() == 0
