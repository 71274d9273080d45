"""Strict reading of raw candles from JSON text.

Spark's own JSON functions turn a quoted number into a number and a quoted array
into an array. Here every value keeps its JSON type, so that a damaged element is
seen as damaged. The literals NaN and Infinity are read, as the service writes them.
"""

from __future__ import annotations

import json


def parse_json(text: str | None):
    """The value of a whole JSON text; ValueError if it isn't one. Of a repeated key, the last value counts."""
    try:
        return json.loads(text or "")
    except RecursionError:
        raise ValueError("nested too deeply") from None


def number(value) -> float | None:
    """A JSON number as a double, infinite beyond its range; None for anything else."""
    if isinstance(value, bool) or not isinstance(value, (int, float)):
        return None
    try:
        return float(value)
    except OverflowError:
        return float("inf") if value > 0 else float("-inf")


def candle_values(element) -> list[float | None] | None:
    """The values of a raw candle in order; None unless it is an array of numbers and nulls."""
    if not isinstance(element, list):
        return None
    values = [number(x) for x in element]
    return values if all(v is not None or x is None for v, x in zip(values, element)) else None


def element_time(element) -> float | None:
    """The time of a raw candle, also of one with other values that are damaged."""
    return number(element[0]) if isinstance(element, list) and element else None
