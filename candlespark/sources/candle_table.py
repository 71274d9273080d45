"""The stored candle table: keyed, UTC-period-partitioned Parquet.

Parquet has no primary key, ``MERGE`` or enforced ``NOT NULL``; this module
supplies all three:

* **Key.** One row per ``(product, timestamp)``. An upsert reads only the
  periods (UTC days by default) the batch touches, drops stored rows whose key
  is in the batch (an anti join), adds the batch, and overwrites just those
  periods with dynamic partition overwrite. Other periods are never read or
  rewritten, and rerunning an upsert changes nothing.
* **Lossless commits.** The merged periods are first written whole beside the
  table (``_pending``) and named in a marker (``_commit``). Only then are the
  table's own periods overwritten. A write that stops in between, even after
  it removed a period's files, is finished from there by the next write or by
  :meth:`CandleTable.recover`.
* **NOT NULL.** Every write and every guarded read fails the job on a NULL.
* **Versions.** Rows loaded from a raw source keep the version they were
  received with, so a streaming merge can let the newer version win whatever
  order batches arrive in.
* **Resume index.** ``_resume`` beside the data is an append-only log of
  each product's largest stored timestamp, written after every committed
  write, so an incremental run reads about one row per product instead of
  scanning the table. It may lag
  the data after a failure (which only makes the next run re-fetch rows it
  then upserts idempotently) but is never ahead of it. Without the index, or
  with an empty one, the resume points are computed from the table.

Files are sorted by product and time inside each period, so a product or time
filter skips row groups by their statistics. One writer at a time is assumed,
and a reader may see some periods before and some after a running write.
"""

from __future__ import annotations

import functools
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from candlespark.functions.timeutil import period_start
from candlespark.operators.reports import candle_slice
from candlespark.schema import CANDLE_COLUMNS, CANDLE_SCHEMA, KEY
from candlespark.session import stage

VERSION_TYPE = T.StructType(
    [
        T.StructField("at", T.LongType()),
        T.StructField("source", T.LongType()),
        T.StructField("pos", T.LongType()),
    ]
)

STORED_SCHEMA = T.StructType(
    list(CANDLE_SCHEMA.fields)
    + [T.StructField("version", VERSION_TYPE), T.StructField("period", T.DateType())]
)

# Upper bound on rows per output file, so a dense period splits into several files.
MAX_RECORDS_PER_FILE = 5_000_000

# Files the resume-index log may hold before it is compacted into one.
MAX_INDEX_FILES = 64

RESUME_SCHEMA = T.StructType(
    [T.StructField("product", T.StringType()), T.StructField("last_timestamp", T.LongType())]
)


COMMIT_SCHEMA = "pending string, done boolean"

LAYOUT_SCHEMA = "period date, files long, rows long, products long, first_timestamp long, last_timestamp long"


def null_guard(df: DataFrame, columns: list[str], what: str = "candle table") -> DataFrame:
    """Fail the job on any row with a NULL in ``columns``; otherwise pass rows through."""
    any_null = functools.reduce(lambda a, b: a | b, [F.col(c).isNull() for c in columns])
    msg = F.lit(f"NULL value in the {what}")
    return df.where(F.when(any_null, F.raise_error(msg)).otherwise(F.lit(True)))


def _laid_out(rows: DataFrame) -> DataFrame:
    """Rebalance on the period, then sort each task's rows by key.

    Adaptive execution sizes the write tasks from the shuffled bytes: a
    period holding a large share of the rows is split over several tasks,
    small periods are packed together, so files stay near the advisory
    partition size whatever the data's size. Unlike range partitioning this
    needs no sampling pass over the rows before the shuffle.
    """
    return rows.hint("rebalance", "period").sortWithinPartitions("period", "product", "timestamp")


class CandleTable:
    """A candle table at ``path``, partitioned by UTC ``period`` ('day' or 'month')."""

    def __init__(self, spark: SparkSession, path: str, period: str = "day"):
        self.spark = spark
        self.path = path.rstrip("/")
        self.period = period
        self._known_to_exist = False

    # -- reading ---------------------------------------------------------

    def _read_stored(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(STORED_SCHEMA).parquet(self.path)
        except AnalysisException as e:
            if "PATH_NOT_FOUND" in str(e) or "Path does not exist" in str(e):
                return None
            raise

    def exists(self) -> bool:
        if not self._known_to_exist:
            self._known_to_exist = self._read_stored() is not None
        return self._known_to_exist

    def create_if_absent(self) -> None:
        """Create the table empty when it does not exist yet."""
        if not self.exists():
            empty = self.spark.createDataFrame([], STORED_SCHEMA)
            empty.write.mode("overwrite").partitionBy("period").parquet(self.path)
            self._known_to_exist = True

    def stored(self) -> DataFrame:
        """All stored columns, including ``version`` and ``period``; empty if absent."""
        df = self._read_stored()
        return df if df is not None else self.spark.createDataFrame([], STORED_SCHEMA)

    @property
    def index_path(self) -> str:
        return f"{self.path}/_resume"

    def last_timestamps(self) -> DataFrame:
        """Largest stored timestamp per product (``product, last_timestamp``)."""
        try:
            log = self.spark.read.schema(RESUME_SCHEMA).parquet(self.index_path)
        except AnalysisException:
            log = None
        if log is None or log.isEmpty():
            return self.read().groupBy("product").agg(F.max("timestamp").alias("last_timestamp"))
        return log.groupBy("product").agg(F.max("last_timestamp").alias("last_timestamp"))

    def _refresh_index(self, written: DataFrame | None) -> None:
        """Record the per-product maxima of ``written`` rows; rebuild from the table when None.

        The index is an append-only log: maxima only grow between full
        rewrites, so readers take the largest entry per product. A log with
        many files is compacted into one.
        """
        if written is None:
            maxes = self.read().groupBy("product").agg(F.max("timestamp").alias("last_timestamp"))
            maxes.repartition(1).write.mode("overwrite").parquet(self.index_path)
            return
        fresh = written.groupBy("product").agg(F.max("timestamp").alias("last_timestamp"))
        fresh.repartition(1).write.mode("append").parquet(self.index_path)
        entries = self.spark.read.schema(RESUME_SCHEMA).parquet(self.index_path)
        if len(entries.inputFiles()) > MAX_INDEX_FILES:
            compact = stage(self.last_timestamps(), self.spark, "resume-index")
            compact.coalesce(1).write.mode("overwrite").parquet(self.index_path)

    def read(self, guard_nulls: bool = False) -> DataFrame:
        """The candle columns only. With ``guard_nulls`` the job fails on a NULL."""
        df = self.stored().select(*CANDLE_COLUMNS)
        return null_guard(df, CANDLE_COLUMNS) if guard_nulls else df

    def slice(
        self, products: list[str] | None = None, start: int | None = None, end: int | None = None
    ) -> DataFrame:
        """Candles of chosen products within ``[start, end]`` epoch seconds.

        Besides the ``timestamp`` bounds, the storage periods holding them are
        bounded too, so the scan skips every day (or month) folder outside the
        range instead of opening its files.
        """
        stored = self.stored()
        if start is not None:
            stored = stored.where(F.col("period") >= period_start(F.lit(int(start)), self.period))
        if end is not None:
            stored = stored.where(F.col("period") <= period_start(F.lit(int(end)), self.period))
        return candle_slice(stored.select(*CANDLE_COLUMNS), products, start, end)

    def layout(self) -> DataFrame:
        """Per storage period: its data files, rows, products and time span.

        Days that many small appends or partial rewrites left in many small
        files show up with a high ``files`` count for their ``rows``; they
        are the ones worth rewriting. File paths come from the scan's own
        metadata column, so only the key columns are read.
        """
        stored = self._read_stored()
        if stored is None:
            return self.spark.createDataFrame([], LAYOUT_SCHEMA)
        rows = stored.select("period", "product", "timestamp", F.col("_metadata.file_path").alias("_file"))
        return rows.groupBy("period").agg(
            F.countDistinct("_file").alias("files"),
            F.count(F.lit(1)).alias("rows"),
            F.countDistinct("product").alias("products"),
            F.min("timestamp").alias("first_timestamp"),
            F.max("timestamp").alias("last_timestamp"),
        )

    def open(self) -> DataFrame:
        """Create the table if absent, finish a stopped write, and read it, refusing NULLs."""
        self.create_if_absent()
        self.recover()
        return self.read(guard_nulls=True)

    # -- writing ---------------------------------------------------------

    def _with_storage_columns(self, rows: DataFrame) -> DataFrame:
        if "version" not in rows.columns:
            rows = rows.withColumn("version", F.lit(None).cast(VERSION_TYPE))
        rows = rows.withColumn("period", period_start(F.col("timestamp"), self.period))
        return rows.select(*CANDLE_COLUMNS, "version", "period")

    def _write(self, rows: DataFrame, mode: str, path: str) -> None:
        (
            null_guard(rows, CANDLE_COLUMNS)
            .write.mode(mode)
            .option("partitionOverwriteMode", "dynamic")
            .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
            .partitionBy("period")
            .parquet(path)
        )

    def replace_all(self, rows: DataFrame) -> None:
        """Write ``rows`` (candle columns, one per key) as the table's whole content."""
        checked = null_guard(self._with_storage_columns(rows), CANDLE_COLUMNS)
        (
            _laid_out(checked)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "static")
            .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
            .partitionBy("period")
            .parquet(self.path)
        )
        self._known_to_exist = True
        self._refresh_index(None)

    def touched_periods(self, batch: DataFrame) -> list:
        """Distinct storage periods of a batch: at most one per day of its span."""
        prepared = self._with_storage_columns(batch)
        return sorted(r[0] for r in prepared.select("period").distinct().collect())

    def upsert(self, batch: DataFrame, versioned: bool = False, periods: list | None = None) -> list:
        """Merge ``batch`` into the table; returns the periods rewritten.

        Default: batch rows replace stored rows with the same key whole, other
        keys are added, nothing is deleted. With ``versioned`` a batch row
        replaces a stored row only if its version is not older (rows without
        a version are oldest), so batches may arrive in any order or twice.
        Of several batch rows with one key, the latest version counts.
        ``periods`` may name the batch's storage periods when already known;
        the batch is then read once.
        """
        self.create_if_absent()
        self.recover()
        prepared = self._with_storage_columns(batch)
        periods = self.touched_periods(batch) if periods is None else sorted(periods)
        if not periods:
            return []
        stored = self.stored().where(F.col("period").isin(periods))
        both = stored.withColumn("_is_batch", F.lit(0)).unionByName(prepared.withColumn("_is_batch", F.lit(1)))
        order = F.struct("version", "_is_batch") if versioned else F.struct("_is_batch", "version")
        payload = F.struct(*[c for c in CANDLE_COLUMNS if c not in KEY], "version", "period")
        merged = both.groupBy(*KEY).agg(F.max_by(payload, order).alias("_w")).select(*KEY, "_w.*")
        self.replace_periods(merged)
        return periods

    def replace_periods(self, rows: DataFrame) -> None:
        """Make ``rows`` (all stored columns) the whole content of every period that they touch, losing none if stopped."""
        pending = f"_pending/{uuid.uuid4().hex[:12]}"
        self._write(_laid_out(rows.select(*CANDLE_COLUMNS, "version", "period")), "errorifexists", f"{self.path}/{pending}")
        self._mark(pending, done=False)
        self._apply(pending)

    def _mark(self, pending: str, done: bool) -> None:
        marker = self.spark.createDataFrame([(pending, done)], COMMIT_SCHEMA)
        marker.coalesce(1).write.mode("overwrite").parquet(f"{self.path}/_commit")

    def _apply(self, pending: str) -> None:
        """Overwrite the table's periods with the pending ones."""
        rows = self.spark.read.schema(STORED_SCHEMA).parquet(f"{self.path}/{pending}")
        # Laid out already: files are copied as they are, without a shuffle.
        self._write(rows.sortWithinPartitions("period", "product", "timestamp"), "overwrite", self.path)
        self._refresh_index(rows)
        self._mark(pending, done=True)

    def recover(self) -> bool:
        """Finish a write that stopped after its rows were pending; says whether there was one.

        Without a complete marker the table's own periods were not touched yet,
        or all were written.
        """
        try:
            last = self.spark.read.schema(COMMIT_SCHEMA).parquet(f"{self.path}/_commit").first()
        except AnalysisException:
            return False
        if last is None or last["done"]:
            return False
        self._apply(last["pending"])
        return True

    def compact(self, file_bytes: int = 128 * 1024 * 1024) -> DataFrame:
        """Merge small files: give each period as few files as its size needs at ``file_bytes`` a file.

        Periods that are already so keep their files. Returns one row per
        period: period, rows, files_before and files_after.
        """
        self.recover()
        before = stage(self._files(), self.spark, "layout")
        needed = F.greatest(F.lit(1), F.ceil(F.col("bytes") / F.lit(file_bytes)))
        fragmented = sorted(r[0] for r in before.where(F.col("files") > needed).select("period").collect())
        if fragmented:
            self.replace_periods(self.stored().where(F.col("period").isin(fragmented)))
        after = self._files().select("period", F.col("files").alias("files_after"))
        return before.select("period", "rows", F.col("files").alias("files_before")).join(after, "period")

    def _files(self) -> DataFrame:
        """period, rows, files and bytes of the data files in use."""
        rows = self.stored().select("period", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("size"))
        per_file = rows.groupBy("period", "file", "size").agg(F.count(F.lit(1)).alias("n"))
        return per_file.groupBy("period").agg(
            F.sum("n").alias("rows"), F.count(F.lit(1)).alias("files"), F.sum("size").alias("bytes")
        )

    def append_new(self, rows: DataFrame) -> None:
        """Add rows whose keys are known to be absent (no stored row changes)."""
        self.create_if_absent()
        prepared = self._with_storage_columns(rows)
        self._write(_laid_out(prepared), "append", self.path)
        self._refresh_index(prepared)
