"""Saved raw archives: reading JSON documents and writing audit saves.

An archive document is one JSON object, product -> array of raw candles.
:func:`parsed_archive` reads each body once, keeping JSON types, and gives a row
for each element, for each product value that is no array and for each body
that does not parse. The other readers select from it; a job that needs several
of them stages it first.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlespark.functions.json_candles import candle_values, parse_json
from candlespark.schema import RAW_CANDLE_SCHEMA

PARSED_SCHEMA = (
    "doc_id long, saved_at timestamp, product string, position long, candle array<double>, problem string, value string"
)
NO_OBJECT, NO_ARRAY = "body is not a JSON object", "value is not an array"


def _archive_rows(body: str | None) -> Iterator[tuple]:
    """(product, position, candle, problem, value) of everything in one document."""
    try:
        found = parse_json(body)
    except ValueError:
        found = None
    if not isinstance(found, dict):
        yield None, None, None, NO_OBJECT, body
        return
    for product, value in found.items():
        if isinstance(value, list):
            for position, element in enumerate(value):
                yield product, position, candle_values(element), None, None
        else:
            yield product, None, None, NO_ARRAY, json.dumps(value)


def parsed_archive(docs: DataFrame) -> DataFrame:
    """Everything in the documents; ``problem`` is NULL for elements of a product's array.

    ``value`` holds the text of a body or product value with a problem. NULL
    bodies do not parse. Documents are read one at a time, on all tasks.
    """

    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k, body in enumerate(batch.column("body")):
                rows = list(_archive_rows(body.as_py()))
                columns = list(zip(*rows)) or [()] * 5
                kinds = (pa.string(), pa.int64(), pa.list_(pa.float64()), pa.string(), pa.string())
                ids = batch.slice(k, 1).take(pa.array([0] * len(rows), pa.int64()))
                arrays = [ids.column("doc_id"), ids.column("saved_at"), *(pa.array(c, t) for c, t in zip(columns, kinds))]
                yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "saved_at", "product", "position", "candle", "problem", "value"])

    return docs.select("doc_id", "saved_at", "body").mapInArrow(parsed, PARSED_SCHEMA)


def archive_candles(parsed: DataFrame) -> DataFrame:
    """One row per element of each product's array: doc_id, saved_at, product, position, candle.

    ``product`` is the key as written, ``position`` counts from 0, and ``candle``
    is NULL when the element is not an array of numbers and nulls.
    """
    return parsed.where(F.col("problem").isNull()).select("doc_id", "saved_at", "product", "position", "candle")


def archive_scan(docs: DataFrame) -> DataFrame:
    """:func:`archive_candles` of saved documents."""
    return archive_candles(parsed_archive(docs))


def unparseable_bodies(parsed: DataFrame) -> DataFrame:
    """Documents whose body does not parse as a JSON object (to quarantine)."""
    return parsed.where(F.col("problem") == NO_OBJECT).select("doc_id", "saved_at", F.col("value").alias("body"))


def non_array_values(parsed: DataFrame) -> DataFrame:
    """Product values that are not arrays, such as an error object."""
    return parsed.where(F.col("problem") == NO_ARRAY).select("doc_id", "product", "value")


def write_raw_archive(raw: DataFrame, path: str) -> None:
    """Save raw candle rows for audit as JSON lines, one folder per product.

    A product written now replaces its previous save; products not in this
    save keep theirs (dynamic partition overwrite). Rows are dealt by product
    first, so a product's save is a few large files. NaN and infinity are
    written as JSON's non-numeric literals so they read back unchanged.
    """
    (
        raw.select(*RAW_CANDLE_SCHEMA.fieldNames())
        .hint("rebalance", "product")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("ignoreNullFields", "false")
        .partitionBy("product")
        .json(path)
    )


def read_raw_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read a raw archive save back with the raw candle schema."""
    return (
        spark.read.schema(RAW_CANDLE_SCHEMA)
        .option("allowNonNumericNumbers", "true")
        .json(path)
        .select(*RAW_CANDLE_SCHEMA.fieldNames())
    )
