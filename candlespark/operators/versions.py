"""Choosing one version per product-hour.

The table keeps one row per ``(product, timestamp)``; when a batch holds the
same hour several times, the last one received wins, as a replace-on-conflict
load does. "Received" order is an explicit version, never row order:

* fetched batches: the response's ``fetched_at`` (a response missing from the
  request log sorts first), then ``response_id``, then ``seq``;
* archives: ``saved_at``, then ``doc_id``, then position.

The winner is chosen by an aggregation (``max_by`` over the version), which
combines map-side before the shuffle; a key repeated very many times never
lands in one task as a whole group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlespark.schema import CANDLE_COLUMNS, KEY, PRICE_COLUMNS

# Sorts before every real fetch time: a response absent from the request log.
_EARLIEST = -(2**63)


def fetch_version(fetched_at: Column, response_id: Column, seq: Column) -> Column:
    """Version of a fetched raw row: (fetched_at, response_id, seq), absent fetch first."""
    return F.struct(
        F.coalesce(F.unix_micros(fetched_at), F.lit(_EARLIEST)).alias("at"),
        response_id.cast("long").alias("source"),
        seq.cast("long").alias("pos"),
    )


def archive_version(saved_at: Column, doc_id: Column, position: Column) -> Column:
    """Version of an archived raw row: (saved_at, doc_id, position)."""
    return F.struct(
        F.coalesce(F.unix_micros(saved_at), F.lit(_EARLIEST)).alias("at"),
        doc_id.cast("long").alias("source"),
        position.cast("long").alias("pos"),
    )


def with_fetch_version(raw: DataFrame, responses: DataFrame) -> DataFrame:
    """Attach ``version`` to raw rows from the request log.

    The request log has one row per request, far fewer than raw rows; Spark
    broadcasts it when its size statistics are under the broadcast threshold
    and otherwise plans a shuffled join (with skew splitting under adaptive
    execution).
    """
    fetched = responses.select("response_id", "fetched_at")
    joined = raw.join(fetched, "response_id", "left")
    return joined.withColumn("version", fetch_version(F.col("fetched_at"), F.col("response_id"), F.col("seq"))).drop(
        "fetched_at"
    )


def latest_per_key(clean: DataFrame, version: str = "version", keep_version: bool = False) -> DataFrame:
    """One row per ``(product, timestamp)``: the one with the greatest version."""
    payload = F.struct(*[F.col(c) for c in CANDLE_COLUMNS if c not in KEY])
    aggs = [F.max_by(payload, F.col(version)).alias("_w")]
    if keep_version:
        aggs.append(F.max(F.col(version)).alias(version))
    out = clean.groupBy(*KEY).agg(*aggs)
    cols = [*KEY, *[F.col(f"_w.{c}").alias(c) for c in CANDLE_COLUMNS if c not in KEY]]
    if keep_version:
        cols.append(version)
    return out.select(*cols)


def duplicate_keys(clean: DataFrame) -> DataFrame:
    """Product-hours that arrive more than once, and whether the copies disagree.

    ``copies`` counts rows, ``versions`` distinct (open, high, low, close,
    volume) tuples and ``responses`` distinct response ids.
    """
    values = F.struct(*[F.col(c) for c in PRICE_COLUMNS])
    return (
        clean.groupBy(*KEY)
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.countDistinct(values).alias("versions"),
            F.countDistinct("response_id").alias("responses"),
        )
        .where(F.col("copies") > 1)
    )
