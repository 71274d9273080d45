"""Approximate answers against exact counts, and audits on the test tables."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from candlespark import jobs as J
from candlespark.sources.tables import Tables
from tests.conftest import scale_dir


def test_approx_distinct_trades_within_bounds(spark):
    for sf in ("sf0.01", "sf0.1"):
        folder = scale_dir(sf)
        approx = J.approx_distinct_trades_job(spark, folder)
        exact = Tables(spark, folder).ticks().groupBy("product", F.to_date("ts").alias("day")).agg(
            F.countDistinct("trade_id").alias("exact")
        )
        rows = approx.join(exact, ["product", "day"], "full_outer").collect()
        assert all(r["trades"] is not None and r["exact"] is not None for r in rows)
        errors = [abs(r["trades"] - r["exact"]) / r["exact"] for r in rows]
        assert max(errors) <= 0.10
        assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_volume_percentiles_are_values_with_rank_in_bounds(spark):
    folder = scale_dir("sf0.01")
    got = {r["product"]: r for r in J.approx_volume_percentiles_job(spark, folder).collect()}
    volumes: dict = {}
    for r in Tables(spark, folder).candle_history().select("product", "volume").collect():
        volumes.setdefault(r["product"], []).append(r["volume"])
    assert got.keys() == volumes.keys()
    for product, vals in volumes.items():
        vals.sort()
        n = len(vals)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = got[product][col]
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks, f"{product} {col} is not one of its volumes"
            target = math.ceil(q * n)
            assert min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9


def test_sql_preview_returns_ten_distinct_table_rows(spark):
    folder = scale_dir("sf0.01")
    rows = [tuple(r) for r in J.sql_preview_job(spark, folder).collect()]
    table = {tuple(r) for r in Tables(spark, folder).candle_history().collect()}
    assert len(rows) == 10 == len(set(rows)) and set(rows) <= table
    assert spark.catalog.tableExists("candles")


def test_product_comparison_has_every_hour_for_every_product(spark):
    folder = scale_dir("sf0.01")
    out = J.product_comparison_job(spark, folder)
    hours = out.select("datetime").distinct().count()
    products = out.select("product").distinct().count()
    assert out.count() == hours * products


def test_reject_quarantine_keeps_rows_exactly(spark):
    folder = scale_dir("odd")
    out = J.reject_quarantine_job(spark, folder)
    assert out.where(F.col("reason").isNull()).count() == 0
    raw = Tables(spark, folder).raw_candles()
    joined = out.drop("reason").exceptAll(raw)
    assert joined.count() == 0


def test_response_errors_flags_covering_retries(spark):
    rows = [
        (1, "A", "2025-03-01 00:00:00", "2025-03-02 00:00:00", "2025-03-02 00:01:00", 429),
        (2, "A", "2025-03-01 00:00:00", "2025-03-03 00:00:00", "2025-03-02 00:05:00", 200),
        (3, "A", "2025-03-05 00:00:00", "2025-03-06 00:00:00", "2025-03-06 00:01:00", 502),
        (4, "A", "2025-03-05 01:00:00", "2025-03-06 00:00:00", "2025-03-06 00:05:00", 200),
        (5, "B", "2025-03-01 00:00:00", "2025-03-02 00:00:00", "2025-03-02 00:01:00", 504),
        (6, "B", "2025-02-28 00:00:00", "2025-03-02 00:00:00", "2025-03-01 00:05:00", 200),
    ]
    df = spark.createDataFrame(rows, "response_id long, product string, s string, e string, f string, http_status int").select(
        "response_id", "product", F.to_timestamp("s").alias("requested_start"), F.to_timestamp("e").alias("requested_end"),
        F.lit(3600).alias("granularity"), F.to_timestamp("f").alias("fetched_at"), "http_status",
        F.lit(None).cast("string").alias("error_message"),
    )
    from candlespark.operators.audits import response_errors

    got = {r["response_id"]: r["retried"] for r in response_errors(df).collect()}
    assert got == {1: True, 3: False, 5: False}


def _brute_trailing(rows, window):
    """Median and count of non-NULL values in [t - window, t - 1], row by row."""
    out = []
    for g, t, v in rows:
        prior = sorted(pv for pg, pt, pv in rows if pg == g and t - window <= pt <= t - 1 and pv is not None)
        n = len(prior)
        if n == 0:
            med = None
        elif n % 2:
            med = prior[n // 2]
        else:
            med = (prior[n // 2 - 1] + prior[n // 2]) / 2
        out.append((g, t, v, med, n))
    return sorted(out, key=lambda r: (r[0], r[1], -1 if r[2] is None else r[2]))


def test_trailing_median_matches_brute_force_across_blocks(spark):
    from candlespark.operators.series import trailing_median

    # Hours on both sides of day boundaries, a repeated timestamp, NULL
    # values, a lone group and a gap longer than the window.
    day = 86400
    rows = [("a", day - 3600 * k, float(k)) for k in range(1, 8)]
    rows += [("a", day + 3600 * k, float(10 * k)) for k in range(0, 6)]
    rows += [("a", day + 7200, 99.0), ("a", day + 3 * 3600, None), ("a", 5 * day, 7.0)]
    rows += [("b", 2 * day, 1.0), ("b", 2 * day + 1, None)]
    df = spark.createDataFrame(rows, "g string, t long, v double")
    for window, block in [(4 * 3600, day), (2 * day, day), (3 * 3600, 3600)]:
        got = trailing_median(df, "g", "t", "v", window, "med", "n", block_seconds=block)
        got_rows = sorted(
            ((r.g, r.t, r.v, r.med, r.n) for r in got.collect()),
            key=lambda r: (r[0], r[1], -1 if r[2] is None else r[2]),
        )
        want = _brute_trailing(rows, window)
        assert len(got_rows) == len(want)
        for a, b in zip(got_rows, want):
            assert a[:3] == b[:3] and a[4] == b[4]
            assert (a[3] is None and b[3] is None) or math.isclose(a[3], b[3], rel_tol=1e-12)


def test_listing_fetch_plan_stays_inside_listing_window(spark):
    folder = scale_dir("sf0.01")
    t = Tables(spark, folder)
    plan = J.listing_fetch_plan_job(spark, folder)
    joined = plan.join(t.products().select("product", "listed_at", "delisted_at"), "product")
    outside = joined.where(
        (F.col("delisted_at").isNotNull() & (F.col("slice_end") >= F.unix_seconds("delisted_at")))
        | (F.col("listed_at").isNotNull() & (F.col("slice_end") < F.unix_seconds("listed_at")))
    )
    assert outside.count() == 0
    unguarded = J.fetch_plan_job(spark, folder).select("product").distinct().count()
    assert plan.select("product").distinct().count() <= unguarded


def test_rolling_return_volatility_matches_brute_force(spark):
    import statistics

    from candlespark.operators.reports import rolling_return_volatility

    # Made-up closes: a zero close, a missing hour, a NULL close, a gap
    # longer than the window, hours across day boundaries, a second product.
    day, h = 86400, 3600
    closes = {("a", day - 5 * h + k * h): 100.0 + k * (-1) ** k for k in range(40)}
    closes[("a", day + 3 * h)] = 0.0
    del closes[("a", day + 10 * h)]
    closes[("a", day + 12 * h)] = None
    closes[("a", 4 * day)] = 50.0
    closes[("a", 4 * day + h)] = 55.0
    closes.update({("b", 2 * day + k * h): 10.0 + k for k in range(5)})
    rows = [(p, t, c) for (p, t), c in closes.items()]
    df = spark.createDataFrame(rows, "product string, timestamp long, close double").withColumn(
        "datetime", F.timestamp_seconds("timestamp")
    )
    for hours in (24, 3, 30):
        got = {
            (r.product, r.timestamp): (r.hourly_return, r.volatility, r.returns)
            for r in rolling_return_volatility(df, hours).collect()
        }
        returns = {}
        for (p, t), c in closes.items():
            prev = closes.get((p, t - h))
            returns[(p, t)] = c / prev - 1 if c is not None and prev not in (None, 0.0) else None
        assert set(got) == set(closes)
        for (p, t), r in returns.items():
            inside = [x for (q, u), x in returns.items() if q == p and t - (hours - 1) * h <= u <= t and x is not None]
            want_vol = statistics.stdev(inside) if len(inside) > 1 else None
            got_r, got_vol, got_n = got[(p, t)]
            assert got_n == len(inside)
            assert (got_r is None and r is None) or math.isclose(got_r, r, rel_tol=1e-12)
            assert (got_vol is None and want_vol is None) or math.isclose(got_vol, want_vol, rel_tol=1e-9, abs_tol=1e-12)
