"""Loads of raw candles into the stored candle table.

One plan serves every mode; only the fetch window differs:

* **incremental** (the default run): per product, rows after its last stored
  hour (resume point + 1 s); a product without stored rows has no lower
  bound. Late and corrected hours at or before the resume point are never
  picked up -- use a full refresh, a range backfill or a gap fill for those.
* **full refresh**: every raw row of the run products; nothing is truncated.
* **range backfill**: rows with time in ``[start, end]``, whatever the mode.
* **per-product ranges**: explicit ``(product, start, end)`` windows, used to
  recover a stopped load.

Rows whose time is missing, NULL, non-finite or <= 0 are always let through,
so validation rejects and counts them.

Plan: the run products and resume points are broadcast (their size is bounded
by the product catalog, and checked); raw rows are filtered in one narrow
stage, tagged with their version from the request log, validated, enriched
and staged under the shared folder with the rule that each one failed. So the
source is read once, and the run counters, the skipped counts, the quarantine
and the batch all come from the same committed rows, whatever tasks were
repeated while they were written. Resume points are read before anything is
written. The upsert then reduces the batch to the last version per key and
rewrites only the touched periods. A manifest of each product's fetch range is
written before the upsert and marked complete after it, so a stopped run can
be recovered.
"""

from __future__ import annotations

import logging
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from candlespark.functions.timeutil import period_start
from candlespark.operators.clean import enrich
from candlespark.operators.validate import raw_time, reason_counts, with_reason
from candlespark.operators.versions import with_fetch_version
from candlespark.session import stage
from candlespark.sources.candle_table import CandleTable

log = logging.getLogger(__name__)

# Largest product list that is broadcast to every task (rows of about 100 bytes).
MAX_BROADCAST_PRODUCTS = 1_000_000

# Added to the last kept key of a run so a fractional time in that second is covered.
_SECOND_FRACTION = 0.999999


@dataclass
class LoadResult:
    """Counters of one run, and the periods it rewrote."""

    fetched: int
    transformed: int
    loaded: int
    periods: list
    run_id: str
    skipped: DataFrame | None = None
    validated: DataFrame | None = None

    def stats(self) -> dict:
        return {"fetched": self.fetched, "transformed": self.transformed, "loaded": self.loaded}

    def stats_frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(
            [(self.fetched, self.transformed, self.loaded)], "fetched long, transformed long, loaded long"
        )


def broadcast_bounded(df: DataFrame, bound_rows: int, limit: int = MAX_BROADCAST_PRODUCTS) -> DataFrame:
    """Broadcast ``df`` when ``bound_rows`` (a proven upper bound on its rows)
    is within ``limit``; otherwise leave the join to a shuffle."""
    return F.broadcast(df) if bound_rows <= limit else df


def let_through(time) -> F.Column:
    """Raw times that are not a usable instant: validation must still see them."""
    inf = float("inf")
    return time.isNull() | F.isnan(time) | (time == F.lit(inf)) | (time == F.lit(-inf)) | (time <= 0)


def run_products(products: DataFrame) -> DataFrame:
    return products.select("product").distinct()


def resume_points(candles: DataFrame) -> DataFrame:
    """Largest stored timestamp per product; column ``last_timestamp``."""
    return candles.groupBy("product").agg(F.max("timestamp").alias("last_timestamp"))


def fetch_window(
    raw: DataFrame,
    products: DataFrame,
    mode: str = "incremental",
    table: CandleTable | None = None,
    start: float | None = None,
    end: float | None = None,
    ranges: DataFrame | None = None,
) -> DataFrame:
    """Raw rows a run fetches.

    ``mode`` is ``incremental`` (needs ``table``), ``full``, ``range`` (needs
    ``start``/``end``) or ``ranges`` (needs ``ranges`` with product, start,
    end). An explicit ``end`` also bounds incremental and full runs.
    """
    names = run_products(products)
    bound = names.count()
    fetched = raw.join(broadcast_bounded(names, bound), "product", "left_semi")
    t = raw_time(F.col("candle"))
    keep = let_through(t)
    # Bounds of a run are whole seconds, and so is the key: a fraction of the last second belongs to it.
    upto = lambda last: F.floor(t) <= F.lit(int(last))
    if mode == "incremental":
        if table is None:
            raise ValueError("an incremental run needs the table for its resume points")
        resume = table.last_timestamps().join(names, "product", "left_semi")
        fetched = fetched.join(broadcast_bounded(resume, bound), "product", "left")
        window = F.col("last_timestamp").isNull() | (t >= F.col("last_timestamp") + 1)
        if end is not None:
            window = window & upto(end)
        fetched = fetched.where(keep | window).drop("last_timestamp")
    elif mode == "full":
        if end is not None:
            fetched = fetched.where(keep | upto(end))
    elif mode == "range":
        if start is None or end is None:
            raise ValueError("a range run needs start and end")
        fetched = fetched.where(keep | t.between(F.lit(float(start)), F.lit(float(end))))
    elif mode == "ranges":
        if ranges is None:
            raise ValueError("a ranges run needs a (product, start, end) DataFrame")
        r = ranges.select("product", F.col("start").alias("_rs"), F.col("end").alias("_re"))
        fetched = fetched.join(broadcast_bounded(r, bound), "product", "left")
        fetched = fetched.where(keep | t.between(F.col("_rs"), F.col("_re"))).drop("_rs", "_re")
    else:
        raise ValueError(f"unknown mode {mode!r}")
    return fetched


def validated_rows(spark: SparkSession, versioned: DataFrame) -> DataFrame:
    """Raw rows with the rule that each failed, written once: product, candle, version, reason."""
    rows = with_reason(versioned).select("product", "candle", "version", "reason")
    return stage(rows, spark, "validated")


def valid_candles(validated: DataFrame) -> DataFrame:
    """Candle-table rows, with their version, of the rows that failed no rule."""
    return enrich(validated.where(F.col("reason").isNull()), carry=["version"])


def run_counts(validated: DataFrame, period: str = "day") -> dict:
    """``fetched``, ``transformed`` and ``periods`` (the storage periods of the kept rows, at most one per day of their span)."""
    kept = F.col("reason").isNull()
    counts = validated.agg(
        F.count(F.lit(1)).alias("fetched"),
        F.count_if(kept).alias("transformed"),
        F.collect_set(F.when(kept, period_start(raw_time(F.col("candle")), period))).alias("periods"),
    ).first()
    return counts.asDict() | {"periods": sorted(counts["periods"])}


def skipped_counts(validated: DataFrame) -> DataFrame:
    """Per product with bad candles: fetched, kept and a count for each reason."""
    return reason_counts(validated, ["product"]).where(F.col("kept") < F.col("fetched"))


def log_skipped(skipped: DataFrame) -> None:
    for row in skipped.select("product", "fetched", "kept").toLocalIterator():
        log.warning("%s: skipped %d bad candles", row["product"], row["fetched"] - row["kept"])


def merge_validated(spark: SparkSession, table: CandleTable, validated: DataFrame, run_id: str) -> LoadResult:
    """Merge the last version per key of staged rows into the table, and count and log what was skipped."""
    counts, skipped = run_counts(validated, table.period), skipped_counts(validated)
    log_skipped(skipped)
    n = counts["transformed"]
    periods = table.upsert(valid_candles(validated), periods=counts["periods"]) if n else []
    return LoadResult(counts["fetched"], n, n, periods, run_id, skipped, validated)


def _manifest_path(table: CandleTable, run_id: str) -> str:
    return f"{table.path}/_runs/{run_id}"


def write_manifest(spark: SparkSession, table: CandleTable, run_id: str, ranges: DataFrame) -> DataFrame:
    """Record each product's fetch range before the table is written; returns it as read back."""
    path = f"{_manifest_path(table, run_id)}/ranges"
    ranges.repartition(1).write.mode("overwrite").parquet(path)
    return spark.read.schema(ranges.schema).parquet(path)


def mark_complete(spark: SparkSession, table: CandleTable, run_id: str) -> None:
    spark.createDataFrame([(run_id,)], "run_id string").write.mode("overwrite").parquet(
        f"{_manifest_path(table, run_id)}/complete"
    )


def stopped_ranges(spark: SparkSession, table: CandleTable, run_id: str) -> DataFrame | None:
    """The fetch ranges of ``run_id`` if it never completed, else None."""
    base = _manifest_path(table, run_id)
    try:
        spark.read.parquet(f"{base}/complete")
        return None
    except AnalysisException as e:
        if "PATH_NOT_FOUND" not in str(e):
            raise
    return spark.read.parquet(f"{base}/ranges")


@dataclass
class PreparedRun:
    """A run whose rows are staged but not yet merged."""

    run_id: str
    mode: str
    validated: DataFrame
    ranges: DataFrame | None

    @property
    def batch(self) -> DataFrame:
        return valid_candles(self.validated)


def prepare_run(
    spark: SparkSession,
    table: CandleTable,
    raw: DataFrame,
    responses: DataFrame,
    products: DataFrame,
    mode: str = "incremental",
    start: float | None = None,
    end: float | None = None,
    ranges: DataFrame | None = None,
) -> PreparedRun:
    """Read resume points, fetch, clean and stage one run's batch; write nothing to the table.

    Also works out each product's fetch range (its fetch start through its
    latest fetched candle) for the run manifest.
    """
    run_id = f"run-{uuid.uuid4().hex[:12]}"
    table.create_if_absent()
    table.recover()
    fetched = fetch_window(raw, products, mode, table, start, end, ranges)
    validated = validated_rows(spark, with_fetch_version(fetched, responses))
    span = None
    if not validated.where(F.col("reason").isNull()).isEmpty():
        last = valid_candles(validated).groupBy("product").agg((F.max("timestamp") + F.lit(_SECOND_FRACTION)).alias("end"))
        if mode == "incremental":
            lower = table.last_timestamps().select(
                "product", (F.col("last_timestamp") + 1).cast("double").alias("start")
            )
            span = last.join(lower, "product", "left").select(
                "product", F.coalesce(F.col("start"), F.lit(float("-inf"))).alias("start"), "end"
            )
        else:
            lo = float(start) if (mode == "range" and start is not None) else float("-inf")
            span = last.select("product", F.lit(lo).alias("start"), "end")
        span = write_manifest(spark, table, run_id, span)
    return PreparedRun(run_id, mode, validated, span)


def run_load(
    spark: SparkSession,
    table: CandleTable,
    raw: DataFrame,
    responses: DataFrame,
    products: DataFrame,
    mode: str = "incremental",
    start: float | None = None,
    end: float | None = None,
    ranges: DataFrame | None = None,
) -> LoadResult:
    """Fetch, clean, reduce and merge one run; returns its counters."""
    run = prepare_run(spark, table, raw, responses, products, mode, start, end, ranges)
    result = merge_validated(spark, table, run.validated, run.run_id)
    if run.ranges is None:
        log.info("no new candles; the table is left untouched")
    else:
        mark_complete(spark, table, run.run_id)
    return result


def upsert_raw(
    spark: SparkSession, table: CandleTable, raw: DataFrame, responses: DataFrame, quarantine: str | None = None
) -> LoadResult:
    """Merge every raw row's last version per key into the table.

    ``quarantine`` names a folder for the rows that fail a rule: response_id,
    product, seq, candle as it came, and reason. They are written before the
    others are merged.
    """
    run_id = f"upsert-{uuid.uuid4().hex[:12]}"
    validated = validated_rows(spark, with_fetch_version(raw, responses))
    if quarantine:
        rejected = validated.where(F.col("reason").isNotNull())
        rejected = rejected.select(F.col("version.source").alias("response_id"), "product", F.col("version.pos").alias("seq"), "candle", "reason")
        rejected.write.mode("overwrite").parquet(quarantine)
    return merge_validated(spark, table, validated, run_id)


def incremental_load(spark, table, raw, responses, products, end=None, **kw) -> LoadResult:
    """Load raw candles newer than each product's last stored hour."""
    return run_load(spark, table, raw, responses, products, "incremental", end=end, **kw)


def full_refresh_load(spark, table, raw, responses, products, end=None, **kw) -> LoadResult:
    """Reload every run product from the start and merge; delete nothing."""
    return run_load(spark, table, raw, responses, products, "full", end=end, **kw)


def range_backfill(spark, table, raw, responses, products, start, end, **kw) -> LoadResult:
    """Reload ``[start, end]`` (epoch seconds, inclusive) for every run product."""
    return run_load(spark, table, raw, responses, products, "range", start=start, end=end, **kw)


def recover_stopped_load(spark, table, raw, responses, products, run_id: str) -> list[LoadResult]:
    """Finish a load that stopped midway through its write.

    Reloads each product's recorded fetch range (a per-product backfill),
    then runs the incremental load; the table ends as if the run had finished
    once. Does nothing for a run that completed.
    """
    ranges = stopped_ranges(spark, table, run_id)
    results = []
    if ranges is not None:
        results.append(run_load(spark, table, raw, responses, products, "ranges", ranges=ranges))
        mark_complete(spark, table, run_id)
    results.append(incremental_load(spark, table, raw, responses, products))
    return results
