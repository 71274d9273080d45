"""Validation reasons and stored metrics on hand-built raw candles.

The rows are made up for the test; each exercises one boundary of a rule.
"""

from __future__ import annotations

import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from candlespark.functions import exact_round
from candlespark.operators.clean import clean_batch
from candlespark.operators.validate import decode, reason_counts, with_reason

NAN, INF = float("nan"), float("inf")

KEPT = [
    # raw candle, avg_price, price_change, price_change_pct
    ([1763337600, 90, 110, 100, 105, 12.5], 101.25, 5.0, 5.0),
    ([1763341200, 100, 106, 105, 101, 0], 103.0, -4.0, -3.8095),
    ([1763344800, 50, 50, 50, 50, 1], 50.0, 0.0, 0.0),
    ([1763348400, 90, 110, 120, 80, 1], 100.0, -40.0, -33.3333),
    ([1763352000, 1, 1.5, 1, 1, 1], 1.12, 0.0, 0.0),
    ([1763355600, 2.675, 2.675, 2.675, 2.675, 1], 2.67, 0.0, 0.0),
    ([1763359200, 99, 101, 100.004, 100, 1], 100.0, 0.0, -0.004),
    ([1763362800.5, 90, 110, 100, 105, 1], 101.25, 5.0, 5.0),
    ([1763366400, 0.001, 0.002, 0.001, 0.001, 1], 0.0, 0.0, 0.0),
]

SKIPPED = [
    ([1763366400, 90, 110, 100, 105], "arity"),
    ([1763366400, 90, 110, 100, 105, 1, 7], "arity"),
    ([], "arity"),
    ([0, 90, 110, 100, 105, 1], "timestamp"),
    ([1763370000, 0, 110, 100, 105, 1], "price"),
    ([1763373600, 90, 110, -1, 105, 1], "price"),
    ([1763377200, 90, 110, 100, 105, -0.1], "volume"),
    ([1763380800, 110, 90, 100, 105, 1], "range"),
    ([-5, 110, 90, 100, 105, -1], "timestamp"),
    ([1763384400, None, 110, 100, 105, 1], "malformed"),
    (None, "malformed"),
    ([1763391600, 90, NAN, 100, 105, 1], "malformed"),
    ([1763391600, 90, INF, 100, 105, 1], "malformed"),
    ([1763391600000, 90, 110, 100, 105, 1], "malformed"),
    ([-INF, 90, 110, 100, 105, 1], "malformed"),
]


def _raw(spark, candles):
    rows = [("P", i, None if c is None else [None if x is None else float(x) for x in c]) for i, c in enumerate(candles)]
    return spark.createDataFrame(rows, "product string, seq long, candle array<double>")


def test_reasons(spark):
    candles = [c for c, *_ in KEPT] + [c for c, _ in SKIPPED]
    expected = [None] * len(KEPT) + [r for _, r in SKIPPED]
    got = {r["seq"]: r["reason"] for r in with_reason(_raw(spark, candles)).collect()}
    assert [got[i] for i in range(len(candles))] == expected


def test_counts_law(spark):
    candles = [c for c, *_ in KEPT] + [c for c, _ in SKIPPED]
    row = reason_counts(with_reason(_raw(spark, candles)), ["product"]).first()
    assert row["fetched"] == len(candles)
    assert row["kept"] == len(KEPT)
    assert row["fetched"] == sum(row[c] for c in ["kept", "malformed", "arity", "timestamp", "price", "volume", "range"])


def test_enrich_values(spark):
    out = clean_batch(_raw(spark, [c for c, *_ in KEPT]), carry=["seq"]).orderBy("seq").collect()
    assert len(out) == len(KEPT)
    for row, (candle, avg, change, pct) in zip(out, KEPT):
        assert row["timestamp"] == int(candle[0])
        assert (row["low"], row["high"], row["open"], row["close"]) == tuple(float(x) for x in candle[1:5])
        assert (row["avg_price"], row["price_change"], row["price_change_pct"]) == (avg, change, pct)
        assert math.copysign(1.0, row["price_change"]) == 1.0 or row["price_change"] != 0
    fractional = out[7]["datetime"]
    assert fractional.microsecond == 500000 and fractional.hour == 7


def test_decode_names_positions(spark):
    raw = _raw(spark, [[1, 2, 3, 4, 5, 6, 7], [1, 2], None])
    rows = decode(raw).orderBy("seq").collect()
    assert (rows[0]["n_elements"], rows[0]["time"], rows[0]["low"], rows[0]["volume"]) == (7, 1.0, 2.0, 6.0)
    assert (rows[1]["n_elements"], rows[1]["high"]) == (2, None)
    assert rows[2]["n_elements"] is None and rows[2]["time"] is None


@settings(max_examples=30, deadline=None)
@given(st.lists(st.floats(min_value=-1e6, max_value=1e6, allow_nan=False), min_size=1, max_size=200))
def test_exact_round_equals_python_round(spark, values):
    ties = [round(v, 3) + 0.005 for v in values] + values
    df = spark.createDataFrame([(v,) for v in ties], "x double")
    out = df.select("x", exact_round(F.col("x"), 2).alias("r2"), exact_round(F.col("x"), 4).alias("r4")).collect()
    for r in out:
        assert r["r2"] == round(r["x"], 2) and r["r4"] == round(r["x"], 4)
