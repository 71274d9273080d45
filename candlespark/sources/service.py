"""The ranged candle service: one request plan, asked over HTTP or from recorded answers.

A run asks for each product's own range. The ranges are a DataFrame, so planning,
asking and reading the answers are spread over all tasks, and no product list
passes through the driver. A service turns ranges (product, start and end in epoch
seconds, both inclusive) into answers: product, source (orders the answers of a
product), attempts, and body, the answer's JSON text. Failed attempts are
repeated; a request that stays unanswered fails the read, so a run never loads
a silently incomplete range.
"""

from __future__ import annotations

import json
import math
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlespark.functions.json_candles import candle_values, element_time, parse_json
from candlespark.sources.candle_table import CandleTable

RETRY_STATUSES = {429, 500, 502, 503, 504}
ANSWER_SCHEMA = "product string, source long, attempts int, body string"
ANSWERED_CANDLE_SCHEMA = "product string, source long, position long, candle array<double>"

#: Answers that a task holds at once, whatever the size of Spark's own batches.
ANSWERS_AT_ONCE = 64

Answer = TypeVar("Answer")


class Refused(Exception):
    """An attempt that the service did not answer."""

    def __init__(self, status: int | None, why: str):
        super().__init__(why)
        self.status = status


def to_epoch(value: str) -> int:
    """Epoch seconds from an integer string or ISO-8601 text (UTC if no zone)."""
    text = str(value).strip()
    if text.lstrip("-").isdigit():
        return int(text)
    parsed = datetime.fromisoformat(text.replace("Z", "+00:00"))
    if parsed.tzinfo is None:
        parsed = parsed.replace(tzinfo=timezone.utc)
    return int(parsed.timestamp())


def with_retries(ask: Callable[[int], Answer], retries: int, backoff: float) -> tuple[Answer, int]:
    """The answer of ``ask(attempt)`` and the attempts it took; throttling and server errors are repeated."""
    attempt = 0
    while True:
        try:
            return ask(attempt), attempt + 1
        except Refused as e:
            if attempt >= retries or (e.status is not None and e.status not in RETRY_STATUSES):
                raise
        time.sleep(backoff * 2**attempt)
        attempt += 1


def get_text(url: str, timeout: float) -> str:
    try:
        with urllib.request.urlopen(url, timeout=timeout) as response:
            return response.read().decode("utf-8")
    except urllib.error.HTTPError as e:
        raise Refused(e.code, f"{url}: status {e.code}") from e
    except (urllib.error.URLError, TimeoutError) as e:
        raise Refused(None, f"{url}: {e}") from e


def in_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches``, at most ``ANSWERS_AT_ONCE`` at a time, without copying them."""
    for batch in batches:
        for first in range(0, batch.num_rows, ANSWERS_AT_ONCE):
            yield batch.slice(first, ANSWERS_AT_ONCE)


def answers_of(batch: pa.RecordBatch, found: list[tuple]) -> pa.RecordBatch:
    """``found`` holds (source, attempts, body) for each row of ``batch``."""
    source, attempts, body = zip(*found) if found else ((),) * 3
    columns = [batch.column("product"), pa.array(source, pa.int64()), pa.array(attempts, pa.int32()), pa.array(body, pa.string())]
    return pa.RecordBatch.from_arrays(columns, ["product", "source", "attempts", "body"])


@dataclass(frozen=True)
class HttpService:
    """The live service at ``base_url``; ranges are asked in slices of at most ``candles`` candles."""

    base_url: str
    granularity: int = 3600
    candles: int = 300
    timeout: float = 10
    retries: int = 5
    backoff: float = 1.0
    get: Callable[[str, float], str] = get_text

    def url(self, product: str, start: int, end: int) -> str:
        iso = lambda seconds: datetime.fromtimestamp(seconds, tz=timezone.utc).isoformat()
        query = urllib.parse.urlencode({"start": iso(start), "end": iso(end), "granularity": self.granularity})
        return f"{self.base_url.rstrip('/')}/products/{urllib.parse.quote(product, safe='')}/candles?{query}"

    def slices(self, ranges: DataFrame) -> DataFrame:
        """Consecutive inclusive slices that cover each range without gap or overlap."""
        width = F.lit(self.granularity * self.candles).cast("long")
        starts = F.explode(F.sequence("start", "end", width)).alias("start")
        cut = ranges.where("start <= end").select("product", starts, "end")
        return cut.withColumn("end", F.least("end", F.col("start") + width - 1))

    def answers(self, ranges: DataFrame) -> DataFrame:
        def asked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in in_parts(batches):
                found = []
                for r in batch.to_pylist():
                    url = self.url(r["product"], r["start"], r["end"])
                    body, attempts = with_retries(lambda _: self.get(url, self.timeout), self.retries, self.backoff)
                    found.append((r["start"], attempts, body))
                yield answers_of(batch, found)

        # Few, slow requests: dealt out evenly instead of by size.
        slices = self.slices(ranges)
        return slices.repartition(slices.sparkSession.sparkContext.defaultParallelism, "product", "start").mapInArrow(asked, ANSWER_SCHEMA)


@dataclass(frozen=True)
class RecordedService:
    """Recorded pages, to run loads without the service: page_id, product, failed_statuses and body.

    Asked for a range, it answers with those elements of the product's pages
    whose time, cut to whole seconds, lies in it. The failures that were recorded
    before a page happen again. A page is read once, whatever the range's size.
    """

    pages: DataFrame
    retries: int = 5

    def answers(self, ranges: DataFrame) -> DataFrame:
        retries = self.retries

        def asked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in in_parts(batches):
                found = []
                for r in batch.to_pylist():

                    def ask(attempt: int, r: dict = r) -> str:
                        failures = r["failed_statuses"] or []
                        if attempt < len(failures):
                            raise Refused(failures[attempt], f"page {r['page_id']}: status {failures[attempt]}")
                        return part_of_page(r["body"], r["start"], r["end"])

                    body, attempts = with_retries(ask, retries, 0)
                    found.append((r["page_id"], attempts, body))
                yield answers_of(batch, found)

        asked_for = self.pages.select("page_id", "product", "failed_statuses", "body").join(ranges.where("start <= end"), "product")
        return asked_for.mapInArrow(asked, ANSWER_SCHEMA)


def parse_answer(body: str | None) -> list:
    try:
        found = parse_json(body)
    except ValueError:
        found = None
    if not isinstance(found, list):
        raise ValueError(f"an answer is not a JSON array: {(body or '')[:80]!r}")
    return found


def part_of_page(body: str | None, start: int, end: int) -> str:
    """The JSON array of a page's elements with a time from ``start`` to ``end``, in order."""
    inside = lambda t: t is not None and math.isfinite(t) and start <= math.floor(t) <= end
    return json.dumps([x for x in parse_answer(body) if inside(element_time(x))])


def answered_candles(answers: DataFrame) -> DataFrame:
    """One row per element of each answer: product, source, position (from 0) and candle.

    ``candle`` is NULL unless the element is an array of numbers and nulls. A body
    that is no JSON array fails the job.
    """

    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            named = batch.select(["product", "source"])
            for k, body in enumerate(batch.column("body")):
                candles = [candle_values(x) for x in parse_answer(body.as_py())]
                same = named.take(pa.array([k] * len(candles), pa.int64()))
                columns = [same.column("product"), same.column("source"), pa.array(range(len(candles)), pa.int64()), pa.array(candles, pa.list_(pa.float64()))]
                yield pa.RecordBatch.from_arrays(columns, ["product", "source", "position", "candle"])

    return answers.select("product", "source", "body").mapInArrow(parsed, ANSWERED_CANDLE_SCHEMA)


def product_ranges(products: DataFrame, table: CandleTable, end: int, first: int, start: int | None = None) -> DataFrame:
    """What to ask for, per product: from ``start``, or else from its last stored hour plus one second, up to ``end``.

    Products without a stored hour begin at ``first``. Names are compared exactly.
    """
    names = products.select("product").where("product IS NOT NULL").distinct()
    last = F.coalesce(F.col("last_timestamp") + 1, F.lit(first)) if start is None else F.lit(start)
    ranges = names.join(table.last_timestamps(), "product", "left")
    return ranges.select("product", last.cast("long").alias("start"), F.lit(end).cast("long").alias("end")).where("start <= end")
