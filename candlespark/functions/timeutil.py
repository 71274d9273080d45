"""UTC time helpers for epoch-second candle times."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_SECONDS = 86400
HOUR_SECONDS = 3600


def epoch_seconds_to_timestamp(seconds: Column) -> Column:
    """The instant ``seconds`` after 1970-01-01T00:00:00Z, kept to the microsecond.

    A fractional time keeps its fraction (rounded to the nearest microsecond).
    """
    return F.timestamp_micros(F.round(seconds * F.lit(1_000_000.0)).cast("long"))


def utc_day_start(seconds: Column) -> Column:
    """First second of the UTC day holding ``seconds``, as epoch seconds."""
    return F.floor(seconds / F.lit(DAY_SECONDS)).cast("long") * F.lit(DAY_SECONDS)


def period_start(seconds: Column, period: str = "day") -> Column:
    """Storage period (a UTC date) of an epoch-second time: its day or month."""
    day = F.date_from_unix_date(F.floor(seconds / F.lit(DAY_SECONDS)).cast("int"))
    if period == "day":
        return day
    if period == "month":
        return F.trunc(day, "month")
    raise ValueError(f"unknown period {period!r}; use 'day' or 'month'")


def iso_utc(seconds: Column) -> Column:
    """Epoch seconds as UTC text ``yyyy-MM-ddTHH:mm:ss+00:00``, as ranged requests carry it."""
    ts = F.timestamp_seconds(seconds)
    return F.concat(F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss"), F.lit("+00:00"))
