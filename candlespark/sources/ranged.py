"""The ranged candle source, replayed from recorded responses, and request planning.

A ranged request asks the candle service for one product, a time range and a
granularity. Recorded runs keep the request log (``responses``) and each
payload's elements (``raw_candles``); replaying them is a filtered scan, so
product and time bounds reach the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlespark.functions.timeutil import iso_utc
from candlespark.operators.validate import raw_time
from candlespark.plans.load import broadcast_bounded, let_through, resume_points


class FailedResponseError(RuntimeError):
    """A listed product's latest request to the candle service failed."""


def latest_failures(responses: DataFrame, products: DataFrame) -> DataFrame:
    """Listed products whose latest request (by fetched_at, then id) failed."""
    latest = responses.groupBy("product").agg(
        F.max_by("http_status", F.struct("fetched_at", "response_id")).alias("status")
    )
    return latest.where(F.col("status") != 200).join(products.select("product"), "product", "left_semi")


def ranged_source_read(
    raw: DataFrame,
    responses: DataFrame,
    products: DataFrame,
    names: list[str] | None = None,
    start: float | None = None,
    end: float | None = None,
) -> DataFrame:
    """Raw candles of chosen products with time in ``[start, end]``.

    ``names`` (default: every product row; an empty list means the default)
    match exactly. Rows whose time is missing, NULL, non-finite or <= 0 are
    always returned so validation sees them. Fails when a listed product's
    latest request is a failed attempt: the replay would be incomplete.
    """
    listed = products.select("product")
    if names:
        listed = listed.where(F.col("product").isin(list(names)))
    failures = latest_failures(responses, listed).limit(5).collect()
    if failures:
        shown = ", ".join(f"{r['product']} (HTTP {r['status']})" for r in failures)
        raise FailedResponseError(f"latest request failed for: {shown}")
    bound = listed.count()
    out = raw.join(broadcast_bounded(listed.distinct(), bound), "product", "left_semi")
    t = raw_time(F.col("candle"))
    window = F.lit(True)
    if start is not None:
        window = window & (t >= F.lit(float(start)))
    if end is not None:
        window = window & (t <= F.lit(float(end)))
    return out.where(let_through(t) | window).select("response_id", "product", "seq", "candle")


def resume_point_report(
    products: DataFrame,
    candles: DataFrame,
    mode: str = "incremental",
    start: int | None = None,
) -> DataFrame:
    """Where each product's next request starts.

    One row per product in the catalog or in the table: ``last_timestamp``
    (NULL without stored rows), ``fetch_start`` = last + 1 in incremental
    mode, NULL (no lower bound) without rows or in ``full`` mode; an explicit
    ``start`` overrides both. ``fetch_start_iso`` is the request's UTC text.
    """
    last = resume_points(candles)
    everyone = products.select("product").unionByName(last.select("product")).distinct()
    joined = everyone.join(last, "product", "left")
    if start is not None:
        fetch_start = F.lit(int(start)).cast("long")
    elif mode == "full":
        fetch_start = F.lit(None).cast("long")
    elif mode == "incremental":
        fetch_start = F.col("last_timestamp") + 1
    else:
        raise ValueError("mode is 'incremental' or 'full'")
    out = joined.withColumn("fetch_start", fetch_start)
    return out.select("product", "last_timestamp", "fetch_start", iso_utc(F.col("fetch_start")).alias("fetch_start_iso"))


def fetch_plan(
    products: DataFrame,
    candles: DataFrame,
    end: int,
    default_start: int,
    slice_candles: int = 300,
    granularity: int = 3600,
    respect_listing: bool = False,
) -> DataFrame:
    """The ranged requests of a run: per product, slices of ``slice_candles``.

    A product starts after its last stored hour (or at ``default_start``);
    slice k covers ``start + k*w`` through ``min(start + (k+1)*w - 1, end)``
    with ``w = slice_candles * granularity``. The slices tile ``[start, end]``.

    With ``respect_listing`` the catalog's listing window bounds each product
    too: requests begin no earlier than the candle holding ``listed_at`` and
    end one second before ``delisted_at``, so no slice asks for hours that
    cannot hold trades. A product whose window is empty gets no slices.
    """
    width = slice_candles * granularity
    last = resume_points(candles)
    start = F.coalesce(F.col("last_timestamp") + 1, F.lit(int(default_start)))
    stop = F.lit(int(end)).cast("long")
    catalog = products.select("product").distinct()
    if respect_listing:
        listing = products.groupBy("product").agg(
            F.max(F.unix_seconds("listed_at")).alias("_listed"), F.min(F.unix_seconds("delisted_at")).alias("_delisted")
        )
        catalog = listing
        first_candle = F.floor(F.col("_listed") / F.lit(granularity)).cast("long") * F.lit(granularity)
        start = F.greatest(start, F.coalesce(first_candle, start))
        stop = F.least(stop, F.coalesce(F.col("_delisted") - 1, stop))
    starts = catalog.join(last, "product", "left").select(
        "product", start.alias("_start"), stop.alias("_stop")
    )
    n = F.floor((F.col("_stop") - F.col("_start")) / F.lit(width)).cast("int")
    slices = starts.where(F.col("_start") <= F.col("_stop")).select(
        "product", "_start", "_stop", F.explode(F.sequence(F.lit(0), n)).alias("slice_no")
    )
    s = F.col("_start") + F.col("slice_no").cast("long") * F.lit(width)
    return slices.select(
        "product",
        F.col("slice_no").cast("int"),
        s.alias("slice_start"),
        F.least(s + F.lit(width - 1), F.col("_stop")).cast("long").alias("slice_end"),
    )
