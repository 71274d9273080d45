"""A stored table of daily candles, kept current from what each load changed.

Before a load is merged, its rows are compared with the stored ones; the
product-days where they differ are the load's changes. After the merge only these
days are computed again, from the candle table's own days, and only the daily
table's files of these days are rewritten. Changes are saved first, so a stopped
refresh can be repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candlespark.functions.timeutil import period_start, utc_day_start
from candlespark.operators.bars import daily_candles
from candlespark.operators.versions import latest_per_key
from candlespark.schema import KEY, PRICE_COLUMNS
from candlespark.session import stage
from candlespark.sources.candle_table import CandleTable
from candlespark.sources.keyed import read_or_empty, upsert_by_key

DAY_KEY = ["product", "day_start"]
DAILY_SCHEMA = T.StructType(
    [T.StructField("product", T.StringType()), T.StructField("day_start", T.LongType())]
    + [T.StructField(c, T.DoubleType()) for c in PRICE_COLUMNS]
    + [T.StructField("hours", T.LongType()), T.StructField("period", T.DateType())]
)


def changed_days(table: CandleTable, batch: DataFrame, periods: list) -> DataFrame:
    """The product-days to which ``batch`` would add an hour or bring other values.

    ``batch`` holds clean candles with their version, ``periods`` its storage
    periods. The result is saved: call this before the batch is merged.
    """
    new = latest_per_key(batch).select(*KEY, *PRICE_COLUMNS)
    old = table.stored().where(F.col("period").isin(periods)).select(*KEY, F.struct(*PRICE_COLUMNS).alias("old"))
    same = F.col("old").isNotNull()
    for c in PRICE_COLUMNS:
        same = same & (F.col(c) == F.col(f"old.{c}"))
    days = new.join(old, KEY, "left").where(~same).select("product", utc_day_start(F.col("timestamp")).alias("day_start"))
    return stage(days.distinct(), table.spark, "changed-days")


class DailyTable:
    """Daily candles at ``path``, stored by UTC day."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def read(self) -> DataFrame:
        return read_or_empty(self.spark, self.path, DAILY_SCHEMA).drop("period")

    def _merge(self, daily: DataFrame) -> None:
        rows = stage(daily.withColumn("period", period_start(F.col("day_start"))), self.spark, "daily")
        upsert_by_key(self.spark, self.path, rows, DAY_KEY, "period", DAILY_SCHEMA)

    def build(self, table: CandleTable) -> None:
        """Compute every day of the candle table."""
        self._merge(daily_candles(table.read()))

    def refresh(self, table: CandleTable, changes: DataFrame) -> None:
        """Compute the changed product-days again; others keep their rows, and days without a change their files."""
        days = sorted(r[0] for r in changes.select(period_start(F.col("day_start"), table.period)).distinct().collect())
        if not days:
            return
        rows = table.stored().where(F.col("period").isin(days)).withColumn("day_start", utc_day_start(F.col("timestamp")))
        self._merge(daily_candles(rows.join(changes, DAY_KEY, "left_semi")))
