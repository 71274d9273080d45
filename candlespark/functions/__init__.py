"""Column expressions: exact rounding, price metrics and UTC time helpers.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from candlespark.functions.metrics import (
    average_price,
    exact_round,
    mid_price,
    price_change,
    price_change_pct,
    spread,
    spread_pct,
)
from candlespark.functions.timeutil import (
    epoch_seconds_to_timestamp,
    iso_utc,
    period_start,
    utc_day_start,
)

__all__ = [
    "average_price",
    "epoch_seconds_to_timestamp",
    "exact_round",
    "iso_utc",
    "mid_price",
    "period_start",
    "price_change",
    "price_change_pct",
    "spread",
    "spread_pct",
    "utc_day_start",
]
