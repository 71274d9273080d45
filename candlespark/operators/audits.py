"""Audits of the trade feed and of the request log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlespark.functions.timeutil import DAY_SECONDS


def tick_quality(ticks: DataFrame) -> DataFrame:
    """Per product: rows, distinct trades, re-deliveries, NULL price or size,
    zero prices, and the first and last trade time.

    The exact distinct count is planned as a two-level aggregation (by
    product and trade, then by product), both with map-side partials.
    """
    return ticks.groupBy("product").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("trade_id").alias("trades"),
        F.count_if(F.col("price").isNull()).alias("null_price"),
        F.count_if(F.col("size").isNull()).alias("null_size"),
        F.count_if(F.col("price") == 0).alias("zero_price"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    ).select(
        "product",
        "rows",
        "trades",
        (F.col("rows") - F.col("trades")).alias("redelivered"),
        "null_price",
        "null_size",
        "zero_price",
        "first_ts",
        "last_ts",
    )


def approx_distinct_trades(ticks: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct trades per product and UTC day (HyperLogLog++).

    Re-delivered ticks repeat their ``trade_id`` and so count once. Sketches
    merge map-side, so a busy product-day costs one small sketch per task.
    """
    day = F.to_date(F.col("ts"))
    return ticks.groupBy("product", day.alias("day")).agg(
        F.approx_count_distinct("trade_id", rsd).cast("long").alias("trades")
    )


def response_errors(responses: DataFrame) -> DataFrame:
    """Failed requests, and whether a later successful request of the same
    product covered the failed range.

    A covering success must span the failed request's start day, so each
    success is listed under the UTC days its range touches (bounded by the
    range length, not by the data) and matched on (product, day) with a
    semi join, which stops at the first match and never emits pairs.
    """
    start_s = F.unix_seconds(F.col("requested_start"))
    end_s = F.unix_seconds(F.col("requested_end"))
    failed = responses.where(F.col("http_status") != 200).select(
        "response_id",
        "product",
        "fetched_at",
        "http_status",
        "requested_start",
        "requested_end",
        F.floor(start_s / DAY_SECONDS).alias("day"),
    )
    ok = responses.where(F.col("http_status") == 200).select(
        F.col("product").alias("s_product"),
        F.col("fetched_at").alias("s_fetched_at"),
        F.col("requested_start").alias("s_start"),
        F.col("requested_end").alias("s_end"),
        F.explode(
            F.sequence(F.floor(start_s / DAY_SECONDS), F.floor(end_s / DAY_SECONDS))
        ).alias("s_day"),
    ).where(F.col("s_start") <= F.col("s_end"))
    cond = (
        (failed["product"] == ok["s_product"])
        & (failed["day"] == ok["s_day"])
        & (ok["s_fetched_at"] > failed["fetched_at"])
        & (ok["s_start"] <= failed["requested_start"])
        & (ok["s_end"] >= failed["requested_end"])
    )
    retried = failed.join(ok, cond, "left_semi").select("response_id", F.lit(True).alias("retried"))
    return failed.join(retried, "response_id", "left").select(
        "response_id",
        "product",
        "fetched_at",
        "http_status",
        F.coalesce(F.col("retried"), F.lit(False)).alias("retried"),
    )


def catalog_coverage(products: DataFrame, candles: DataFrame) -> DataFrame:
    """Per catalog product: its status, stored span and candle count, and the
    stored candles that fall outside its listing window (before ``listed_at``
    or at or after ``delisted_at``), which a load should not have fetched.

    One aggregation over the table's product and time columns, joined to the
    catalog (one row per product) on ``product``.
    """
    per_product = candles.select("product", "timestamp").join(
        products.select("product", "listed_at", "delisted_at"), "product", "inner"
    )
    ts = F.col("timestamp")
    stored = per_product.groupBy("product").agg(
        F.count(F.lit(1)).alias("candles"),
        F.min(ts).alias("first_timestamp"),
        F.max(ts).alias("last_timestamp"),
        F.count_if(F.col("listed_at").isNotNull() & (ts < F.unix_seconds(F.col("listed_at")))).alias("before_listing"),
        F.count_if(F.col("delisted_at").isNotNull() & (ts >= F.unix_seconds(F.col("delisted_at")))).alias(
            "after_delisting"
        ),
    )
    out = products.select("product", "status").join(stored, "product", "left")
    return out.select(
        "product",
        "status",
        F.coalesce(F.col("candles"), F.lit(0)).cast("long").alias("candles"),
        "first_timestamp",
        "last_timestamp",
        F.coalesce(F.col("before_listing"), F.lit(0)).cast("long").alias("before_listing"),
        F.coalesce(F.col("after_delisting"), F.lit(0)).cast("long").alias("after_delisting"),
    )


def candle_drift(stored: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Stored candles against candles rebuilt from the trade feed.

    One row per (product, timestamp) present in both: the stored and rebuilt
    close and volume, and the differences of close, high, low and volume
    (stored minus rebuilt). A shuffled join on the full key.
    """
    s = stored.select("product", "timestamp", "close", "high", "low", "volume").alias("s")
    r = rebuilt.select("product", "timestamp", "close", "high", "low", "volume").alias("r")
    j = s.join(r, ["product", "timestamp"], "inner")
    return j.select(
        "product",
        "timestamp",
        F.col("s.close").alias("stored_close"),
        F.col("r.close").alias("rebuilt_close"),
        (F.col("s.close") - F.col("r.close")).alias("close_diff"),
        (F.col("s.high") - F.col("r.high")).alias("high_diff"),
        (F.col("s.low") - F.col("r.low")).alias("low_diff"),
        F.col("s.volume").alias("stored_volume"),
        F.col("r.volume").alias("rebuilt_volume"),
        (F.col("s.volume") - F.col("r.volume")).alias("volume_diff"),
    )


def display_name_problems(products: DataFrame) -> DataFrame:
    """Catalog rows whose display name disagrees with the product id.

    The display name is the catalog's only free-text column. It is cleaned
    (trimmed, upper case) and compared with ``BASE/QUOTE`` from the two
    currency columns; the id itself should read ``BASE-QUOTE``. One row per
    problem: ``missing_name`` (NULL or blank), ``name_mismatch`` (the
    cleaned name differs) or ``id_mismatch`` (the id differs from its
    halves). A projection and filter; no shuffle.
    """
    base = F.upper(F.trim(F.col("base_currency")))
    quote = F.upper(F.trim(F.col("quote_currency")))
    cleaned = F.nullif(F.upper(F.trim(F.col("display_name"))), F.lit(""))
    expected = F.concat_ws("/", base, quote)
    checks = [
        ("missing_name", cleaned.isNull()),
        ("name_mismatch", cleaned.isNotNull() & (cleaned != expected)),
        ("id_mismatch", ~F.coalesce(F.col("product") == F.concat_ws("-", base, quote), F.lit(False))),
    ]
    flags = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]))
    return products.select(
        "product",
        "display_name",
        cleaned.alias("cleaned_name"),
        expected.alias("expected_name"),
        F.explode(flags).alias("problem"),
    )
