"""Session settings and the shared work folder.

All candle times are UTC. Jobs that stage data or keep table state write
under the cluster's shared checkpoint folder (``spark.checkpoint.dir``), never
under a machine-local temporary folder, so a lost executor or a restarted
driver still finds them.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

#: Spark deletes the shuffle files of a finished query at once, not when its driver next collects garbage.
DROP_SHUFFLE_FILES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC; candle hours and days are UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Only a local-mode session without that setting gets a folder of its own
    (as tests do); a cluster session without it is refused, since a
    machine-local folder would not survive the loss of that machine.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder for staging and table state"
            )
        base = tempfile.mkdtemp(prefix="candlespark-")
        spark.sparkContext.setCheckpointDir(base)
        base = spark.sparkContext.getCheckpointDir() or base
    return base.rstrip("/")


def new_work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unused path under the shared folder."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def stage(df: DataFrame, spark: SparkSession, name: str, by: str | None = None) -> DataFrame:
    """Write ``df`` under the shared folder, in folders of ``by`` if given, and read it back.

    Cuts lineage and pins the result, so later steps neither recompute nor
    re-read the source, and an executor loss afterwards costs nothing. The
    shuffle files behind the result are not needed again and go right away.
    """
    return _staged(df, spark, new_work_path(spark, name), by)


def _staged(df: DataFrame, spark: SparkSession, path: str, by: str | None) -> DataFrame:
    before = spark.conf.get(DROP_SHUFFLE_FILES, "false")
    spark.conf.set(DROP_SHUFFLE_FILES, "true")
    try:
        (df.write.partitionBy(by) if by else df.write).parquet(path)
    finally:
        spark.conf.set(DROP_SHUFFLE_FILES, before)
    return spark.read.schema(df.schema).parquet(path)


class Scratch:
    """Staged results that are removed as soon as they are not needed.

    Used as a context: what is still staged when it ends goes, but for results
    named in :meth:`keep`. Only folders that this object wrote are ever removed.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._paths: dict[int, tuple[DataFrame, str]] = {}

    def stage(self, df: DataFrame, name: str, by: str | None = None) -> DataFrame:
        path = new_work_path(self.spark, name)
        staged = _staged(df, self.spark, path, by)
        self._paths[id(staged)] = (staged, path)
        return staged

    def keep(self, staged: DataFrame) -> DataFrame:
        """Leave ``staged`` to whoever reads it after this work."""
        del self._paths[id(staged)]
        return staged

    def drop(self, *staged: DataFrame) -> None:
        """Remove results that no later step reads."""
        for df in staged:
            _, path = self._paths.pop(id(df))
            folder = self.spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(folder, True)

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *_) -> None:
        self.drop(*(df for df, _ in list(self._paths.values())))
