"""Decoding and validation of raw candles.

A raw candle is the positional array ``[time, low, high, open, close, volume]``.
Validation gives the first failed rule, or NULL when the candle is kept:

1. ``malformed``  the array is NULL
2. ``arity``      it does not hold exactly 6 elements
3. ``malformed``  an element is NULL, NaN or infinite, or time is at or after
                  year 10000 (a millisecond time lands there)
4. ``timestamp``  time <= 0
5. ``price``      any of low, high, open, close <= 0
6. ``volume``     volume < 0
7. ``range``      high < low

Zero volume, high = low, open or close outside low..high, fractional time and
time off the hour all pass. Bad candles are counted and skipped, never fatal.
Every rule is a plain column expression evaluated in one ``CASE WHEN``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlespark.schema import RAW_FIELDS, REASONS

# Epoch seconds of 10000-01-01T00:00:00Z: times at or beyond it are malformed.
YEAR_10000 = 253402300800

_INF = float("inf")


def element(candle: Column, i: int) -> Column:
    """Element ``i`` of a raw candle; NULL when the array is NULL or too short."""
    return F.get(candle, i)


def raw_time(candle: Column) -> Column:
    """The time element (position 0) of a raw candle, or NULL."""
    return element(candle, 0)


def _bad_number(x: Column) -> Column:
    return x.isNull() | F.isnan(x) | (x == F.lit(_INF)) | (x == F.lit(-_INF))


def rejection_reason(candle: Column) -> Column:
    """First failed validation rule of a raw candle, or NULL when it is kept."""
    t, low, high, open_, close, vol = (element(candle, i) for i in range(6))
    any_bad = _bad_number(t)
    for x in (low, high, open_, close, vol):
        any_bad = any_bad | _bad_number(x)
    return (
        F.when(candle.isNull(), F.lit("malformed"))
        .when(F.size(candle) != 6, F.lit("arity"))
        .when(any_bad | (t >= F.lit(float(YEAR_10000))), F.lit("malformed"))
        .when(t <= 0, F.lit("timestamp"))
        .when((low <= 0) | (high <= 0) | (open_ <= 0) | (close <= 0), F.lit("price"))
        .when(vol < 0, F.lit("volume"))
        .when(high < low, F.lit("range"))
    )


def decode(raw: DataFrame, candle_col: str = "candle") -> DataFrame:
    """Name the positional elements of each raw candle.

    Adds ``n_elements`` (NULL for a NULL array) and ``time, low, high, open,
    close, volume`` (elements 0-5, NULL where missing); values are untouched.
    """
    c = F.col(candle_col)
    cols = [F.when(c.isNotNull(), F.size(c)).cast("int").alias("n_elements")]
    cols += [element(c, i).alias(name) for i, name in enumerate(RAW_FIELDS)]
    return raw.select("*", *cols)


def with_reason(raw: DataFrame, candle_col: str = "candle") -> DataFrame:
    """Add the ``reason`` column (NULL for kept candles)."""
    return raw.withColumn("reason", rejection_reason(F.col(candle_col)))


def reason_counts(validated: DataFrame, group_cols: list[str]) -> DataFrame:
    """Per group: fetched, kept and one count per reason.

    A single hash aggregate with map-side partial counts, so a product holding
    a large share of the rows does not overload one task.
    Law: fetched = kept + the six reason counts.
    """
    r = F.col("reason")
    aggs = [F.count(F.lit(1)).alias("fetched"), F.count_if(r.isNull()).alias("kept")]
    aggs += [F.count_if(r == F.lit(name)).alias(name) for name in REASONS]
    return validated.groupBy(*group_cols).agg(*aggs)
