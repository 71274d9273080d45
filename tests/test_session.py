"""Staged results and what they leave behind."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import functions as F

from candlespark.session import DROP_SHUFFLE_FILES, stage


def shuffle_files(spark):
    dirs = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString()
    return {p for d in dirs for p in Path(d).rglob("shuffle_*")}


def test_staging_leaves_no_shuffle_files(spark):
    counts = spark.range(10_000).groupBy((F.col("id") % 100).alias("k")).count()
    before, setting = shuffle_files(spark), spark.conf.get(DROP_SHUFFLE_FILES)
    staged = stage(counts, spark, "counts")
    assert shuffle_files(spark) <= before
    assert staged.count() == 100
    assert counts.count() == 100  # the staged query can run again
    assert spark.conf.get(DROP_SHUFFLE_FILES) == setting
