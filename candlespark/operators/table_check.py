"""Checks of the stored table's promises.

One row per problem: ``null`` (a NULL anywhere), ``duplicate_key`` (a key held
by several rows, one row per key), ``datetime`` (not the instant ``timestamp``
seconds after the epoch), and ``avg_price`` / ``price_change`` /
``price_change_pct`` (the stored value differs from the rule applied to the
stored prices; 0.0 and -0.0 are equal). All checks are row-local except the
key check, a partial-aggregating count on the key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlespark.functions import average_price, price_change, price_change_pct
from candlespark.schema import CANDLE_COLUMNS, KEY


def table_problems(candles: DataFrame) -> DataFrame:
    """Every broken promise of the candle table, one row per problem."""
    o, h, lo, c = F.col("open"), F.col("high"), F.col("low"), F.col("close")
    any_null = reduce(lambda a, b: a | b, [F.col(x).isNull() for x in CANDLE_COLUMNS])
    checks = [
        ("null", any_null),
        ("datetime", F.col("datetime") != F.timestamp_seconds(F.col("timestamp"))),
        ("avg_price", F.col("avg_price") != average_price(h, lo, o, c)),
        ("price_change", F.col("price_change") != price_change(o, c)),
        ("price_change_pct", F.col("price_change_pct") != price_change_pct(o, c)),
    ]
    flags = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks])
    row_problems = candles.select(*KEY, F.explode(F.array_compact(flags)).alias("problem"))
    dup = (
        candles.groupBy(*KEY)
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
        .select(*KEY, F.lit("duplicate_key").alias("problem"))
    )
    return row_problems.unionByName(dup)
