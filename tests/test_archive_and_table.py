"""Archive documents, the raw-archive sink and the candle table's guarantees.

Archive bodies and candle rows here are made up for the test.
"""

from __future__ import annotations

import datetime
import math

import pytest
from pyspark.sql import functions as F

from candlespark import jobs as J
from candlespark.operators.table_check import table_problems
from candlespark.plans.maintenance import archive_ingest
from candlespark.session import new_work_path
from candlespark.sources.archive import (
    archive_scan, non_array_values, parsed_archive, read_raw_archive, unparseable_bodies, write_raw_archive,
)
from candlespark.sources.candle_table import CandleTable
from candlespark.sources.tables import Tables
from tests.conftest import scale_dir

DOC_SCHEMA = "doc_id long, saved_at timestamp, body string"

BODY_1 = """{
  "A-USD": [[1763341200, 90, 110, 100, 105, 1], ["90.5", 1, 2, 3, 4, 5], 7,
            [1763337600, 90, 110, 100, NaN, 1], [1763337600000, 1, 2, 1, 1, 1], [1763344800, 1, 2, 1]],
  "B-USD": {"message": "NotFound"},
  "C-USD": []
}"""
BODY_2 = '{"A-USD": [[1763341200, 90, 110, 100, 104, 3]]}'
BODY_BAD = '{"A-USD": [[1763341200, 90, 110'


def _docs(spark):
    rows = [(1, "2025-03-01 00:00:00", BODY_1), (2, "2025-03-02 00:00:00", BODY_2), (3, "2025-03-03 00:00:00", BODY_BAD)]
    return spark.createDataFrame(rows, "doc_id long, saved_at string, body string").select(
        "doc_id", F.to_timestamp("saved_at").alias("saved_at"), "body"
    )


def test_archive_scan_rows(spark):
    rows = {(r["doc_id"], r["product"], r["position"]): r["candle"] for r in archive_scan(_docs(spark)).collect()}
    assert len(rows) == 7
    assert rows[(1, "A-USD", 0)] == [1763341200.0, 90.0, 110.0, 100.0, 105.0, 1.0]
    assert rows[(1, "A-USD", 1)] is None and rows[(1, "A-USD", 2)] is None
    assert str(rows[(1, "A-USD", 3)][4]) == "nan"
    assert rows[(1, "A-USD", 4)][0] == 1763337600000.0 and len(rows[(1, "A-USD", 5)]) == 4
    assert [r["doc_id"] for r in unparseable_bodies(parsed_archive(_docs(spark))).collect()] == [3]
    assert [r["product"] for r in non_array_values(parsed_archive(_docs(spark))).collect()] == ["B-USD"]


def test_archive_scan_keeps_json_types(spark):
    good = "[1, 2, 3, 4, 5, 6]"
    bodies = [
        '{"A": ["[1, 2, 3, 4, 5, 6]"]}',  # a quoted array
        '{"A": [[1, "NaN", 3, 4, 5, 6], [1, NaN, 3, 4, 5, 6], [1, true, 3, 4, 5, 6]]}',
        '{"A": "[[1, 2, 3, 4, 5, 6]]"}',  # a string in place of an array
        f'{{"A": [{good}]}} more',
        f'{{"A": [[9, 9, 9, 9, 9, 9]], "A": [{good}]}}',
        f"[{good}]", None, "", "7",
    ]
    docs = spark.createDataFrame(list(enumerate(bodies)), "doc_id long, body string").withColumn("saved_at", F.current_timestamp())
    parsed = parsed_archive(docs)
    rows = {(r["doc_id"], r["position"]): r["candle"] for r in archive_scan(docs).collect()}
    assert set(rows) == {(0, 0), (1, 0), (1, 1), (1, 2), (4, 0)}
    assert rows[0, 0] is rows[1, 0] is rows[1, 2] is None
    assert math.isnan(rows[1, 1][1]) and rows[4, 0] == [1.0, 2.0, 3.0, 4.0, 5.0, 6.0]
    assert sorted(r["doc_id"] for r in unparseable_bodies(parsed).collect()) == [3, 5, 6, 7, 8]
    assert [r["doc_id"] for r in non_array_values(parsed).collect()] == [2]


def test_archive_reject_law_and_ingest_last_save_wins(spark):
    table = CandleTable(spark, new_work_path(spark, "archive"))
    result = archive_ingest(spark, table, _docs(spark), new_work_path(spark, "archive-q"))
    counts = result.rejects.collect()
    for r in counts:
        assert r["fetched"] == r["kept"] + sum(r[c] for c in ["malformed", "arity", "timestamp", "price", "volume", "range"])
    stored = {r["timestamp"]: r for r in table.read().collect()}
    assert list(stored) == [1763341200]
    assert stored[1763341200]["close"] == 104.0 and stored[1763341200]["volume"] == 3.0
    assert [r["doc_id"] for r in result.quarantined.collect()] == [3]


def test_raw_archive_round_trip_and_per_product_replace(spark):
    folder = scale_dir("odd")
    raw = Tables(spark, folder).raw_candles()
    path = new_work_path(spark, "raw-save")
    write_raw_archive(raw, path)
    back = read_raw_archive(spark, path)
    assert raw.exceptAll(back).count() == 0 and back.exceptAll(raw).count() == 0
    one = raw.where(F.col("product") == "KYR-USD").limit(3)
    write_raw_archive(one, path)
    again = read_raw_archive(spark, path)
    assert again.where(F.col("product") == "KYR-USD").count() == 3
    assert again.where(F.col("product") != "KYR-USD").count() == raw.where(F.col("product") != "KYR-USD").count()


def test_open_missing_table_creates_it_empty(spark):
    table = CandleTable(spark, new_work_path(spark, "missing"))
    assert not table.exists()
    assert table.open().count() == 0
    assert table.exists()


def test_nulls_are_refused(spark):
    folder = scale_dir("sf0.001")
    rows = Tables(spark, folder).candle_history().limit(3).withColumn(
        "volume", F.when(F.col("timestamp") > 0, F.lit(None).cast("double"))
    )
    path = new_work_path(spark, "nulls")
    rows.write.parquet(path)
    with pytest.raises(Exception, match="NULL"):
        CandleTable(spark, path).open().collect()
    table = CandleTable(spark, new_work_path(spark, "refuse"))
    with pytest.raises(Exception, match="NULL"):
        table.replace_all(rows)


def test_table_check_finds_each_problem(spark):
    good = Tables(spark, scale_dir("sf0.001")).candle_history().orderBy("product", "timestamp").limit(3).collect()
    r0, r1, r2 = (r.asDict() for r in good)
    r1["avg_price"] += 0.01
    r2["datetime"] = r0["datetime"]
    dup = dict(r0)
    nulled = dict(r0, timestamp=r0["timestamp"] + 7, volume=None)
    df = spark.createDataFrame([r0, r1, r2, dup, nulled], schema=Tables(spark, scale_dir("sf0.001")).candle_history().schema)
    got = sorted((r["timestamp"] - r0["timestamp"], r["problem"]) for r in table_problems(df).collect())
    assert got == sorted([(0, "duplicate_key"), (r1["timestamp"] - r0["timestamp"], "avg_price"),
                          (r2["timestamp"] - r0["timestamp"], "datetime"), (7, "null"), (7, "datetime")])


def test_report_sets_write_ordered_folders(spark):
    folder = scale_dir("sf0.01")
    out = new_work_path(spark, "reports")
    from candlespark.plans.reporting import report_sets

    counts = {r["report"]: r["rows"] for r in report_sets(spark, Tables(spark, folder).candle_history(), out, "additional").collect()}
    n = Tables(spark, folder).candle_history().count()
    assert counts == {"price_volatility": n, "price_change_trends": n}
    written = spark.read.parquet(f"{out}/price_change_trends").collect()
    keys = [(r["product"], r["datetime"]) for r in written]
    assert keys == sorted(keys)


def test_load_and_report_counts_equal_table_rows(spark):
    folder = scale_dir("sf0.001")
    counts = {r["report"]: r["rows"] for r in J.load_and_report_job(spark, folder).collect()}
    n = J.incremental_load_job(spark, folder).count()
    assert set(counts.values()) == {n} and len(counts) == 4


@pytest.mark.parametrize("period", ["day", "month"])
def test_slice_prunes_periods_and_equals_a_plain_filter(spark, period):
    history = Tables(spark, scale_dir("sf0.001")).candle_history()
    table = CandleTable(spark, new_work_path(spark, f"slice-{period}"), period=period)
    table.replace_all(history)
    lo, hi = history.agg(F.min("timestamp"), F.max("timestamp")).first()
    start, end = lo + (hi - lo) // 3 + 1234, hi - (hi - lo) // 3 - 1
    name = history.select("product").orderBy("product").first()[0]
    for products in (None, [name]):
        got = table.slice(products, start, end)
        expected = table.read().where(F.col("timestamp").between(start, end))
        if products:
            expected = expected.where(F.col("product").isin(products))
        assert got.count() == expected.count() > 0
        assert got.exceptAll(expected).count() == 0
    plan = table.slice(None, start, end)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(period" in plan and "period#" in plan.split("PartitionFilters:")[1].split("]")[0]
    assert table.slice(None, hi + 1, hi + 10).count() == 0


def _synthetic_candles(spark, n, first_hour):
    """``n`` flat candles, made up for the test, over 50 products from ``first_hour``."""
    ids = spark.range(n)
    ts = F.lit(first_hour) + (F.col("id") / 50).cast("long") * 3600
    return ids.select(
        F.concat(F.lit("P"), F.lpad((F.col("id") % 50).cast("string"), 2, "0")).alias("product"),
        ts.alias("timestamp"),
        F.timestamp_seconds(ts).alias("datetime"),
        *[F.lit(1.0).alias(c) for c in ("open", "high", "low", "close", "volume", "avg_price")],
        F.lit(0.0).alias("price_change"),
        F.lit(0.0).alias("price_change_pct"),
    )


def test_a_hot_day_is_split_over_several_write_tasks(spark):
    day = 1_763_337_600
    hot = _synthetic_candles(spark, 1200, day)
    cold = _synthetic_candles(spark, 50, day + 5 * 86_400)
    table = CandleTable(spark, new_work_path(spark, "hot-day"))
    key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(key)
    spark.conf.set(key, "4096")
    try:
        table.replace_all(hot.unionByName(cold))
    finally:
        spark.conf.set(key, before)
    stored = table.stored().withColumn("file", F.input_file_name())
    files = {r["period"]: r["files"] for r in stored.groupBy("period").agg(F.countDistinct("file").alias("files")).collect()}
    assert files[datetime.date(2025, 11, 17)] > 1
    assert table.read().count() == 1250
    assert table.read().exceptAll(hot.unionByName(cold)).count() == 0


def test_layout_counts_each_days_files_rows_and_products(spark):
    import os

    day = 1_763_337_600
    rows = _synthetic_candles(spark, 600, day).unionByName(_synthetic_candles(spark, 75, day + 3 * 86_400))
    table = CandleTable(spark, new_work_path(spark, "layout"))
    assert table.layout().collect() == []
    table.replace_all(rows)
    table.append_new(_synthetic_candles(spark, 20, day + 13 * 3600))
    got = {r["period"]: r for r in table.layout().collect()}
    want = {
        r["period"]: r
        for r in table.stored()
        .groupBy("period")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.countDistinct("product").alias("products"),
            F.min("timestamp").alias("lo"),
            F.max("timestamp").alias("hi"),
        )
        .collect()
    }
    assert set(got) == set(want) and len(got) == 2
    assert got[datetime.date(2025, 11, 17)]["files"] > 1
    for period, w in want.items():
        g = got[period]
        folder = os.path.join(table.path.removeprefix("file:"), f"period={period.isoformat()}")
        on_disk = [f for f in os.listdir(folder) if f.endswith(".parquet")]
        assert g["files"] == len(on_disk) > 0
        assert (g["rows"], g["products"], g["first_timestamp"], g["last_timestamp"]) == (
            w["rows"], w["products"], w["lo"], w["hi"]
        )


def test_a_write_that_stops_after_removing_a_day_loses_nothing(spark, monkeypatch):
    import shutil

    day = 1_763_337_600
    old, new = _synthetic_candles(spark, 300, day), _synthetic_candles(spark, 100, day + 5 * 3600).withColumn("close", F.lit(2.0))
    table, expected = (CandleTable(spark, new_work_path(spark, name)) for name in ("stopped", "finished"))
    for t in (table, expected):
        t.replace_all(old)
    expected.upsert(new)

    def stops(self, pending):
        shutil.rmtree(f"{self.path.removeprefix('file:')}/period=2025-11-17")
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(CandleTable, "_apply", stops)
        with pytest.raises(RuntimeError):
            table.upsert(new)
    assert table.read().count() == 0
    assert CandleTable(spark, table.path).recover()
    assert not table.recover()
    assert sorted(map(tuple, table.read().collect())) == sorted(map(tuple, expected.read().collect()))


def test_compaction_merges_small_files_and_keeps_every_row(spark):
    day = 1_763_337_600
    table = CandleTable(spark, new_work_path(spark, "fragments"))
    table.replace_all(_synthetic_candles(spark, 50, day + 2 * 86_400))
    for hour in range(4):
        table.append_new(_synthetic_candles(spark, 50, day + hour * 3600))
    before = sorted(map(tuple, table.stored().collect()))
    rows = {str(r["period"]): (r["rows"], r["files_before"], r["files_after"]) for r in table.compact().collect()}
    assert rows == {"2025-11-17": (200, 4, 1), "2025-11-19": (50, 1, 1)}
    assert sorted(map(tuple, table.stored().collect())) == before
    files = set(table.stored().inputFiles())
    table.compact().collect()
    assert set(table.stored().inputFiles()) == files
