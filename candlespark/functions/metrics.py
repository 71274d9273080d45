"""Derived price metrics stored with every candle, and the volatility measures.

Rounding follows the decimal nearest the *exact binary value* of the double,
ties to even: 2.675 is stored as 2.67499999... and rounds to 2.67, while 1.125
is an exact tie and rounds to 1.12. Spark's ``round`` and ``bround`` both work
on the shortest decimal text instead and give 2.68. ``format_number`` with a
``0.00`` pattern formats the exact value half-even, so parsing its text back
gives the right double. A rounded zero is returned as +0.0.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def exact_round(x: Column, places: int) -> Column:
    """Round a double to ``places`` decimals, half-even on its exact binary value.

    Non-finite input gives NULL rather than an error, so the expression is safe
    even if the optimizer evaluates it before a validity filter.
    """
    pattern = "0." + "0" * places if places > 0 else "0"
    text = F.call_function("format_number", x, F.lit(pattern))
    return text.try_cast("double") + F.lit(0.0)


def average_price(high: Column, low: Column, open_: Column, close: Column) -> Column:
    """Mean of the four prices, added high + low + open + close, 2 places."""
    return exact_round((high + low + open_ + close) / F.lit(4.0), 2)


def price_change(open_: Column, close: Column) -> Column:
    """Close minus open, 2 places."""
    return exact_round(close - open_, 2)


def price_change_pct(open_: Column, close: Column) -> Column:
    """(close - open) / open * 100 from the unrounded change, 4 places; 0 when open is 0."""
    pct = F.when(open_ != 0, (close - open_) / open_ * F.lit(100.0)).otherwise(F.lit(0.0))
    return exact_round(pct, 4)


def spread(high: Column, low: Column) -> Column:
    """High minus low, unrounded."""
    return high - low


def mid_price(high: Column, low: Column) -> Column:
    """(high + low) / 2, unrounded."""
    return (high + low) / F.lit(2.0)


def spread_pct(high: Column, low: Column) -> Column:
    """Spread as a percentage of mid price; a range measure, not a deviation.

    NULL where the mid price is 0, which a valid table cannot hold.
    """
    mid = mid_price(high, low)
    return F.when(mid != 0, spread(high, low) / mid * F.lit(100.0))
