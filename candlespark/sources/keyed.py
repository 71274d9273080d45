"""Keyed upserts for small derived tables partitioned by a period column.

Used for tables other than the candle table (bars, streaming trade stores):
read the touched periods, drop stored rows whose key is in the batch, add the
batch, and overwrite only those periods (dynamic partition overwrite).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException


def read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e) or "Path does not exist" in str(e):
            return spark.createDataFrame([], schema)
        raise


def upsert_by_key(
    spark: SparkSession, path: str, batch: DataFrame, key: list[str], period: str, schema: StructType
) -> list:
    """Merge ``batch`` (one row per key, with ``period``) into the table at ``path``.

    ``batch`` is read twice and should be staged. Returns the periods rewritten.
    """
    periods = sorted(r[0] for r in batch.select(period).distinct().collect())
    if not periods:
        return []
    cols = schema.fieldNames()
    stored = read_or_empty(spark, path, schema).where(F.col(period).isin(periods))
    merged = stored.join(batch.select(*key), key, "left_anti").select(*cols).unionByName(batch.select(*cols))
    (
        merged.hint("rebalance", period)
        .sortWithinPartitions(period, *key)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(period)
        .parquet(path)
    )
    return periods
