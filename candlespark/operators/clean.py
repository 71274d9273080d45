"""Turning kept raw candles into rows of the candle table.

``enrich`` names the positional fields, truncates the time to the integer key,
keeps the fraction in ``datetime`` and adds the three stored metrics.
``clean_batch`` is validate + enrich: one narrow, codegen'd stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlespark.functions import (
    average_price,
    epoch_seconds_to_timestamp,
    price_change,
    price_change_pct,
)
from candlespark.operators.validate import element, with_reason
from candlespark.schema import CANDLE_COLUMNS


def enrich(kept: DataFrame, candle_col: str = "candle", carry: list[str] | None = None) -> DataFrame:
    """Candle-table rows from valid raw candles.

    ``carry`` names input columns to keep in front (such as ``response_id``
    and ``seq``); ``product`` is always taken from the input.
    """
    c = F.col(candle_col)
    t, low, high, open_, close, vol = (element(c, i) for i in range(6))
    carry = list(carry or [])
    return kept.select(
        *carry,
        "product",
        t.cast("long").alias("timestamp"),
        epoch_seconds_to_timestamp(t).alias("datetime"),
        open_.alias("open"),
        high.alias("high"),
        low.alias("low"),
        close.alias("close"),
        vol.alias("volume"),
        average_price(high, low, open_, close).alias("avg_price"),
        price_change(open_, close).alias("price_change"),
        price_change_pct(open_, close).alias("price_change_pct"),
    )


def clean_batch(raw: DataFrame, candle_col: str = "candle", carry: list[str] | None = None) -> DataFrame:
    """Validate raw candles and enrich the kept ones.

    Returns candle-table rows (plus ``carry`` columns) for every kept raw row,
    repeats included. Count the skipped rows with ``reason_counts`` over
    ``with_reason(raw)``.
    """
    validated = with_reason(raw, candle_col)
    return enrich(validated.where(F.col("reason").isNull()), candle_col, carry)


def candle_columns(df: DataFrame) -> DataFrame:
    """Exactly the candle table's columns, in order."""
    return df.select(*CANDLE_COLUMNS)
