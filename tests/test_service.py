"""The candle service: planning, retries, recorded answers, and loads from them."""

from __future__ import annotations

import json

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from candlespark import jobs as J
from candlespark.plans.service_load import load_answers, service_load
from candlespark.session import new_work_path
from candlespark.sources import service as S
from candlespark.sources.candle_table import CandleTable
from candlespark.sources.tables import Tables
from tests.conftest import scale_dir

H = 1_742_169_600  # 2025-03-17T00:00:00Z


def candle(hour: float, close: float = 5.0) -> list:
    return [H + hour * 3600, 1, 9, 4, close, 10]


def pages(spark, rows):
    """Made-up recorded pages: (page_id, product, failed_statuses, elements)."""
    rows = [(i, p, f, e if isinstance(e, str) else json.dumps(e)) for i, p, f, e in rows]
    return spark.createDataFrame(rows, "page_id long, product string, failed_statuses array<int>, body string")


def names(spark, *products):
    return spark.createDataFrame([(p,) for p in products], "product string")


def load(spark, table, service, products, **kw):
    return service_load(spark, table, service, products, new_work_path(spark, "answers"), kw.pop("end", H + 99 * 3600), H, **kw)


def stored(table):
    return {(r["product"], (r["timestamp"] - H) / 3600): r["close"] for r in table.read().collect()}


def test_urls_and_times():
    url = S.HttpService("https://candles.example/").url("A,B/C USD", H, H + 3600)
    assert url.startswith("https://candles.example/products/A%2CB%2FC%20USD/candles?start=2025-03-17T00%3A00%3A00%2B00%3A00")
    assert S.to_epoch("2025-03-17T00:00:00Z") == H == S.to_epoch(str(H))


def test_retries_throttling_and_gives_up():
    def fails(statuses):
        def ask(attempt):
            if attempt < len(statuses):
                raise S.Refused(statuses[attempt], "no")
            return "[]"

        return ask

    assert S.with_retries(fails([429, 503]), 2, 0) == ("[]", 3)
    for statuses, retries in (([429, 503], 1), ([404], 5)):
        with pytest.raises(S.Refused):
            S.with_retries(fails(statuses), retries, 0)


def test_live_service_is_asked_for_each_slice_once(spark, tmp_path):
    calls = str(tmp_path)

    def get(url, timeout):
        import os
        import urllib.parse
        import uuid

        with open(os.path.join(calls, uuid.uuid4().hex), "w") as f:
            f.write(url)
        query = urllib.parse.parse_qs(urllib.parse.urlparse(url).query)
        start, end = (S.to_epoch(query[k][0]) for k in ("start", "end"))
        return json.dumps([[t, 1, 9, 4, 5, 10] for t in range(end - end % 3600, start - 1, -3600) if t >= start])

    table = CandleTable(spark, new_work_path(spark, "live"))
    service = S.HttpService("http://made.up", candles=10, get=get)
    result = load(spark, table, service, names(spark, "A, B", "C"), end=H + 24 * 3600)
    assert result.stats() == {"fetched": 50, "transformed": 50, "loaded": 50}
    urls = [p.read_text() for p in tmp_path.iterdir()]
    assert len(urls) == len(set(urls)) == 6
    assert set(stored(table)) == {(p, float(h)) for p in ("A, B", "C") for h in range(25)}


def test_load_resumes_per_product_and_the_last_answer_wins(spark):
    table = CandleTable(spark, new_work_path(spark, "service"))
    first = pages(spark, [(1, "A", None, [candle(2), candle(1), candle(0)]), (2, "B", [429, 502, 504], [candle(0)])])
    assert load(spark, table, S.RecordedService(first), names(spark, "A", "B")).loaded == 4
    later = pages(spark, [
        (1, "A", None, [candle(4, 6.0), candle(3.5 / 3600 + 2), candle(1, 7.0)]),
        (2, "A", [503], [candle(4, 7.0), [H + 18000, "1", 9, 4, 5, 10], [H + 18000, 1, 9], None, 7, [None, 1], [(H + 3600) * 1000, 1, 9, 4, 5, 6]]),
        (3, "B", None, []), (4, "other", None, [candle(1)]),
    ])
    result = load(spark, table, S.RecordedService(later), names(spark, "A", "B"))
    assert result.stats() == {"fetched": 5, "transformed": 3, "loaded": 3}
    assert [(r["product"], r["malformed"], r["arity"]) for r in result.skipped.collect()] == [("A", 1, 1)]
    expected = {("A", 0.0): 5.0, ("A", 1.0): 5.0, ("A", 2.0): 5.0, ("A", 2 + 3 / 3600): 5.0, ("A", 4.0): 7.0, ("B", 0.0): 5.0}
    assert stored(table) == pytest.approx(expected)
    assert load(spark, table, S.RecordedService(later), names(spark, "A", "B")).transformed == 0
    assert stored(table) == pytest.approx(expected)
    load(spark, table, S.RecordedService(later), names(spark, "A"), start=H)
    assert stored(table)[("A", 1.0)] == 7.0


@pytest.mark.parametrize("page", [(1, "A", None, '{"message": "no"}'), (1, "A", None, "[[1, 2"), (1, "A", [429] * 9, [])])
def test_a_run_with_an_unusable_or_missing_answer_fails(spark, page):
    table = CandleTable(spark, new_work_path(spark, "failing"))
    with pytest.raises(Exception, match="not a JSON array|status 429"):
        load(spark, table, S.RecordedService(pages(spark, [page])), names(spark, "A"))
    assert table.read().count() == 0


def test_saved_answers_can_be_loaded_again(spark):
    t = Tables(spark, scale_dir("sf0.001"))
    table, again = J.working_table(spark, t), J.working_table(spark, t)
    path = new_work_path(spark, "answers")
    service_load(spark, table, S.RecordedService(t.service_pages()), t.products(), path, J.DEFAULT_END, J.DEFAULT_START)
    load_answers(spark, again, spark.read.parquet(f"{path}/*"), "again")
    assert table.read().exceptAll(again.read()).isEmpty() and again.read().exceptAll(table.read()).isEmpty()
    assert table.read().count() > t.candle_history().count()


def test_each_load_reads_its_source_once(spark):
    """The source counts its reads by the rows that pass an accumulator."""
    t = Tables(spark, scale_dir("sf0.001"))
    reads = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            reads.add(batch.num_rows)
            yield batch

    from candlespark.plans import load as L
    from candlespark.plans.maintenance import sliced_catch_up

    raw = t.raw_candles()
    n = raw.join(t.products().select("product"), "product", "left_semi").count()
    source = raw.mapInArrow(counted, raw.schema)
    for run in (L.full_refresh_load, sliced_catch_up):
        reads.value = 0
        run(spark, J.working_table(spark, t), source, t.responses(), t.products())
        assert n <= reads.value <= raw.count()


def test_catch_up_takes_a_fraction_of_the_last_second_and_skips_empty_days(spark):
    from candlespark.plans.maintenance import sliced_catch_up

    midnight = H + 86_400
    times = [H, midnight + 0.5, midnight + 3600, midnight + 40 * 86_400]
    raw = spark.createDataFrame([(1, "A", k, [float(t), 1.0, 9.0, 4.0, 5.0, 10.0]) for k, t in enumerate(times)], "response_id long, product string, seq long, candle array<double>")
    responses = spark.createDataFrame([(1,)], "response_id long").withColumn("fetched_at", F.current_timestamp())
    table = CandleTable(spark, new_work_path(spark, "catch-up"))
    runs = sliced_catch_up(spark, table, raw, responses, names(spark, "A"))
    assert [r.loaded for r in runs] == [1, 1, 1, 1]
    assert sorted(r["timestamp"] for r in table.read().collect()) == [int(t) for t in times]


def test_a_task_holds_few_answers_at_once():
    pages = pa.RecordBatch.from_pydict({"page": list(range(1000))})
    parts = list(S.in_parts(iter([pages, pages.slice(0, 0), pages.slice(0, 3)])))
    assert max(p.num_rows for p in parts) == S.ANSWERS_AT_ONCE
    assert [x for p in parts for x in p.column("page").to_pylist()] == [*range(1000), 0, 1, 2]
