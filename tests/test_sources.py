"""The ranged source: replay, failure on a failed latest request, request
planning, and the candle-service data source (without a network).

Product names, URLs and payloads here are made up for the test.
"""

from __future__ import annotations


import pytest
from pyspark.sql import functions as F

from candlespark import jobs as J
from candlespark.sources.ranged import FailedResponseError, ranged_source_read
from candlespark.sources.tables import Tables
from tests.conftest import scale_dir


def test_fetch_plan_slices_tile_each_range(spark):
    out = J.fetch_plan_job(spark, scale_dir("sf0.01")).collect()
    by_product: dict = {}
    for r in out:
        by_product.setdefault(r["product"], []).append((r["slice_no"], r["slice_start"], r["slice_end"]))
    for slices in by_product.values():
        slices.sort()
        assert [s[0] for s in slices] == list(range(len(slices)))
        for (_, _, end), (_, start, _) in zip(slices, slices[1:]):
            assert start == end + 1
        assert slices[-1][2] == J.DEFAULT_END


def test_ranged_read_filters_and_lets_bad_times_through(spark):
    t = Tables(spark, scale_dir("odd"))
    out = ranged_source_read(t.raw_candles(), t.responses(), t.products(), ["KYR-USD"], 1742169600, 1742256000)
    times = [r["candle"][0] if r["candle"] else None for r in out.collect()]
    assert times and all(r is None or r != r or r <= 0 or 1742169600 <= r <= 1742256000 for r in times)
    assert out.select("product").distinct().collect()[0][0] == "KYR-USD"


def test_ranged_read_fails_when_latest_request_failed(spark):
    t = Tables(spark, scale_dir("sf0.001"))
    latest = t.responses().orderBy(F.col("fetched_at").desc()).limit(1).select("response_id", "product").first()
    responses = t.responses().withColumn(
        "http_status", F.when(F.col("response_id") == latest["response_id"], F.lit(502)).otherwise(F.col("http_status"))
    )
    with pytest.raises(FailedResponseError):
        ranged_source_read(t.raw_candles(), responses, t.products(), [latest["product"]])
