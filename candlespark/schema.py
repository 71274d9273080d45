"""Schemas of every table the engine reads or writes.

Every read uses an explicit schema: nothing is inferred, so a file with a
drifted type fails loudly instead of silently changing a column.
"""

from pyspark.sql import types as T

# Key of the candle table: one row per product and candle start.
KEY = ["product", "timestamp"]

CANDLE_SCHEMA = T.StructType(
    [
        T.StructField("product", T.StringType()),
        T.StructField("timestamp", T.LongType()),
        T.StructField("datetime", T.TimestampType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.DoubleType()),
        T.StructField("avg_price", T.DoubleType()),
        T.StructField("price_change", T.DoubleType()),
        T.StructField("price_change_pct", T.DoubleType()),
    ]
)
CANDLE_COLUMNS = [f.name for f in CANDLE_SCHEMA.fields]
PRICE_COLUMNS = ["open", "high", "low", "close", "volume"]

# Position of each field inside a raw candle array. The service sends
# [time, low, high, open, close, volume] -- not OHLC order.
RAW_FIELDS = ["time", "low", "high", "open", "close", "volume"]

RAW_CANDLE_SCHEMA = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("product", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("candle", T.ArrayType(T.DoubleType())),
    ]
)

RESPONSE_SCHEMA = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("product", T.StringType()),
        T.StructField("requested_start", T.TimestampType()),
        T.StructField("requested_end", T.TimestampType()),
        T.StructField("granularity", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("error_message", T.StringType()),
    ]
)

PRODUCT_SCHEMA = T.StructType(
    [
        T.StructField("product", T.StringType()),
        T.StructField("base_currency", T.StringType()),
        T.StructField("quote_currency", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("listed_at", T.TimestampType()),
        T.StructField("delisted_at", T.TimestampType()),
        T.StructField("price_increment", T.DoubleType()),
        T.StructField("display_name", T.StringType()),
    ]
)

TICK_SCHEMA = T.StructType(
    [
        T.StructField("trade_id", T.LongType()),
        T.StructField("product", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("size", T.DoubleType()),
        T.StructField("side", T.StringType()),
    ]
)

ARCHIVE_DOC_SCHEMA = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("saved_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

SERVICE_PAGE_SCHEMA = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("product", T.StringType()),
        T.StructField("page_start", T.TimestampType()),
        T.StructField("page_end", T.TimestampType()),
        T.StructField("failed_statuses", T.ArrayType(T.IntegerType())),
        T.StructField("body", T.StringType()),
    ]
)

BAR_SCHEMA = T.StructType(
    [
        T.StructField("product", T.StringType()),
        T.StructField("timestamp", T.LongType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.DoubleType()),
        T.StructField("trades", T.LongType()),
    ]
)

REJECT_COUNT_COLUMNS = [
    "fetched",
    "kept",
    "malformed",
    "arity",
    "timestamp",
    "price",
    "volume",
    "range",
]

# Validation reasons in the order they are tested; the first that applies wins.
REASONS = ["malformed", "arity", "timestamp", "price", "volume", "range"]
