"""Bars from ticks against a brute-force pandas computation.

The ticks are made up for the test: ties on ts, re-delivered copies, NULL
price or size, a zero price, and late arrivals.
"""

from __future__ import annotations

import math
from datetime import datetime, timedelta, timezone

import pandas as pd

from candlespark.operators.bars import daily_candles, multi_granularity_bars, ohlcv_bars

T0 = datetime(2025, 3, 17, tzinfo=timezone.utc)


def ticks_rows():
    rows = []
    tid = 1000
    for i in range(400):
        ts = T0 + timedelta(seconds=37 * i + (i % 7) * 0.25)
        product = "HOT-USD" if i % 3 else "COLD-USD"
        rows.append((tid, product, ts, 100.0 + (i % 13) - (i % 5), 0.5 + (i % 4), "buy"))
        tid += 1
    tie_ts = T0 + timedelta(seconds=600)
    rows += [(1, "HOT-USD", tie_ts, 90.0, 1.0, "buy"), (2, "HOT-USD", tie_ts, 95.0, 1.0, "sell")]
    rows += [rows[5], rows[6], rows[6]]  # re-delivered copies
    rows += [(9001, "HOT-USD", T0 + timedelta(seconds=50), None, 1.0, "buy")]
    rows += [(9002, "HOT-USD", T0 + timedelta(seconds=51), 5.0, None, "buy")]
    rows += [(9003, "COLD-USD", T0 + timedelta(seconds=52), 0.0, 2.0, "sell")]
    rows.reverse()  # arrival order must not matter
    return rows


def brute_force(rows, g):
    df = pd.DataFrame(rows, columns=["trade_id", "product", "ts", "price", "size", "side"])
    df = df.dropna(subset=["price", "size"]).drop_duplicates("trade_id")
    df["us"] = df["ts"].map(lambda t: int(round(t.timestamp() * 1_000_000)))
    df["bucket"] = (df["us"] // (g * 1_000_000)) * g
    out = {}
    for (p, b), grp in df.groupby(["product", "bucket"]):
        grp = grp.sort_values(["us", "trade_id"])
        out[(p, int(b))] = (
            grp["price"].iloc[0], grp["price"].max(), grp["price"].min(), grp["price"].iloc[-1],
            grp["size"].sum(), len(grp),
        )
    return out


def _ticks(spark):
    return spark.createDataFrame(
        ticks_rows(), "trade_id long, product string, ts timestamp, price double, size double, side string"
    )


def _check(got_rows, want):
    got = {(r["product"], r["timestamp"]): (r["open"], r["high"], r["low"], r["close"], r["volume"], r["trades"])
           for r in got_rows}
    assert got.keys() == want.keys()
    for k in want:
        g, w = got[k], want[k]
        assert g[:4] == w[:4] and g[5] == w[5] and math.isclose(g[4], w[4], rel_tol=1e-12)


def test_hourly_and_minute_bars_match_brute_force(spark):
    for g in (60, 3600):
        _check(ohlcv_bars(_ticks(spark), g).collect(), brute_force(ticks_rows(), g))


def test_multi_granularity_matches_each_width(spark):
    out = multi_granularity_bars(_ticks(spark)).collect()
    for g in (60, 300, 900, 3600, 86400):
        _check([r for r in out if r["granularity"] == g], brute_force(ticks_rows(), g))


def test_tie_on_ts_is_broken_by_trade_id(spark):
    bars = {(r["product"], r["timestamp"]): r for r in ohlcv_bars(_ticks(spark), 60).collect()}
    minute = bars[("HOT-USD", int(T0.timestamp()) + 600)]
    assert minute["open"] == 90.0  # trade 1 before trade 2 at the same instant


def test_daily_candles_roll_up_hours(spark):
    rows = [("A", 1742169600 + 3600 * i, 10.0 + i, 20.0 + i, 5.0 + i, 11.0 + i, 1.0) for i in range(30)]
    df = spark.createDataFrame(rows, "product string, timestamp long, open double, high double, low double, close double, volume double")
    out = {r["day_start"]: r for r in daily_candles(df).collect()}
    first = out[1742169600]
    assert (first["open"], first["close"], first["high"], first["low"], first["hours"]) == (10.0, 34.0, 43.0, 5.0, 24)
    assert out[1742169600 + 86400]["hours"] == 6


def test_bars_of_all_widths_are_shuffled_before_they_are_fanned_out(spark):
    plan = multi_granularity_bars(_ticks(spark))._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan[: plan.index("Generate")]
