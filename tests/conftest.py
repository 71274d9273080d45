"""Shared fixtures: one local Spark session and the test table folders.

``TEST_DATA_DIR`` names the folder that holds ``sf0.001``, ``sf0.01`` and
``sf0.1``; it has no default.
"""

from __future__ import annotations

import math
import os
import tempfile
from collections import Counter

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ["products", "responses", "raw_candles", "candle_history", "ticks", "archive_docs"]


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


def scale_dir(sf: str) -> str:
    """``sf0.001``, ``sf0.01``, ``sf0.1``, or ``odd`` (a small copy with nulls and repeats)."""
    return os.path.join(data_dir(), sf)


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="candlespark-test-")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("candlespark-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", checkpoints)
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def duckdb_rows(folder: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return 0.0 if v == 0.0 else v
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    if hasattr(v, "as_tuple") and not isinstance(v, (int, str)):
        return float(v)
    return v


def _split(row):
    """(exact part, float part) of a normalized row."""
    exact = tuple("<f>" if isinstance(v, float) else v for v in row)
    floats = tuple(v for v in row if isinstance(v, float))
    return exact, floats


def _close(a, b, rel=1e-9) -> bool:
    return all(math.isclose(x, y, rel_tol=rel, abs_tol=1e-12) for x, y in zip(a, b))


def multiset(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same_rows(spark_rows, sql_rows, limit: int = 5, rel: float = 1e-9):
    """Rows match as multisets; floats may differ by float addition order."""
    got, want = multiset(spark_rows), multiset(sql_rows)
    if got == want:
        return
    groups: dict = {}
    for side, rows in (("got", got), ("want", want)):
        for row, n in rows.items():
            exact, floats = _split(row)
            groups.setdefault(exact, {"got": [], "want": []})[side].extend([floats] * n)
    bad = []
    for exact, g in groups.items():
        a, b = sorted(g["got"]), sorted(g["want"])
        if len(a) != len(b) or not all(_close(x, y, rel) for x, y in zip(a, b)):
            bad.append((exact, a[:2], b[:2]))
    if bad:
        raise AssertionError(
            f"spark {sum(got.values())} rows vs sql {sum(want.values())} rows; "
            f"{len(bad)} differing groups, e.g. {bad[:limit]}"
        )
