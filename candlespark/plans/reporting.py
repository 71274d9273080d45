"""Report sets and the load-then-report run.

A report set writes each series report to its own folder, ordered by product
then datetime, for charting. Nothing is cached: each report scans only the
columns that it shows, and its rows are counted from the files' footers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candlespark.operators import reports as R
from candlespark.plans.load import LoadResult, incremental_load
from candlespark.sources.candle_table import CandleTable

REQUIRED = ["hourly_volume", "average_price_report"]
ADDITIONAL = ["price_volatility", "price_change_trends"]
REPORT_SETS = {"required": REQUIRED, "additional": ADDITIONAL, "all": REQUIRED + ADDITIONAL}

BUILDERS = {
    "hourly_volume": R.hourly_volume,
    "average_price_report": R.average_price,
    "price_volatility": R.price_volatility,
    "price_change_trends": R.price_change_trends,
}


def report_sets(spark: SparkSession, candles: DataFrame, out_dir: str, which: str = "all") -> DataFrame:
    """Write the chosen report set under ``out_dir``; one row per report with its row count."""
    if which not in REPORT_SETS:
        raise ValueError(f"report set is one of {sorted(REPORT_SETS)}")
    counts = []
    for name in REPORT_SETS[which]:
        # Each report scans only the columns that it shows.
        path = f"{out_dir.rstrip('/')}/{name}"
        BUILDERS[name](candles).write.mode("overwrite").parquet(path)
        counts.append((name, spark.read.parquet(path).count()))
    return spark.createDataFrame(counts, "report string, rows long")


def load_and_report(
    spark: SparkSession,
    table: CandleTable,
    raw: DataFrame,
    responses: DataFrame,
    products: DataFrame,
    out_dir: str,
    which: str = "all",
    skip_load: bool = False,
    skip_reports: bool = False,
) -> tuple[LoadResult | None, DataFrame]:
    """Run the incremental load, then the report set over the table it leaves.

    A failed load raises before any report runs.
    """
    result = None
    if not skip_load:
        result = incremental_load(spark, table, raw, responses, products)
    if skip_reports:
        return result, spark.createDataFrame([], "report string, rows long")
    table.create_if_absent()
    return result, report_sets(spark, table.read(), out_dir, which)
