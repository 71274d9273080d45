"""What a merge would do to the stored table, before or after running it.

Both audits join a batch (one row per key) with the stored table on the full
key ``(product, timestamp)``, a shuffle that spreads evenly because keys are
product-hours.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlespark.plans.load import broadcast_bounded, resume_points
from candlespark.schema import KEY, PRICE_COLUMNS


def _differs(left: str, right: str):
    return reduce(lambda a, b: a | b, [F.col(f"{left}.{c}") != F.col(f"{right}.{c}") for c in PRICE_COLUMNS])


def replaced_rows(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Stored candles a merge overwrites, with old and new close and volume.

    ``changed`` is true when any of open, high, low, close, volume differs.
    """
    s, b = stored.alias("s"), batch.alias("b")
    j = s.join(b, KEY, "inner")
    return j.select(
        *KEY,
        F.col("s.close").alias("old_close"),
        F.col("b.close").alias("new_close"),
        F.col("s.volume").alias("old_volume"),
        F.col("b.volume").alias("new_volume"),
        _differs("s", "b").alias("changed"),
    )


def late_corrections(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Batch candles at or before their product's last stored hour.

    An incremental load never fetches these: corrections (``stored``, and
    ``differs`` when a value changed) and late-filled gaps (not stored).
    Products without stored rows give none. The resume points (one row per
    product) are broadcast once their count is checked.
    """
    resume = resume_points(stored)
    late = batch.join(broadcast_bounded(resume, resume.count()), "product", "inner").where(F.col("timestamp") <= F.col("last_timestamp"))
    b = late.alias("b")
    s = stored.select(*KEY, *PRICE_COLUMNS).withColumn("_stored", F.lit(True)).alias("s")
    j = b.join(s, KEY, "left")
    is_stored = F.coalesce(F.col("s._stored"), F.lit(False))
    return j.select(
        *KEY,
        is_stored.alias("stored"),
        (is_stored & F.coalesce(_differs("b", "s"), F.lit(False))).alias("differs"),
        *[F.col(f"b.{c}").alias(c) for c in PRICE_COLUMNS],
    )
