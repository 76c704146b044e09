"""Session settings shared by the jobs.

All reading times are UTC wall clock.  Jobs pin the session time zone so that
hour and day buckets, date rendering and parsing agree whatever the cluster's
default zone is.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def build_session(app_name: str = "millrace", master: str | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    use_utc(spark)
    return spark


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC; bucket and render times in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from the session (the context's checkpoint directory, or
    ``spark.checkpoint.dir``).  Without either the call fails: a folder on one
    machine's disk would be invisible to the other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def fresh_location(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared checkpoint root."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def materialise(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` once as Parquet in a new folder under the shared checkpoint root
    and read it back: a lineage cut that computes the plan a single time."""
    path = fresh_location(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


#: Partition folders that a task writes to at once; it sorts only what is left beyond them.
_OPEN_PARTITIONS = 64


@contextmanager
def open_partitions(spark: SparkSession) -> Iterator[None]:
    """Tasks write to several partition folders at once while this is in force.

    Otherwise each sorts all its rows by partition first.  Compressed files hold
    many rows a task, so that sort takes much memory and spills.
    """
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting)
    spark.conf.set(setting, _OPEN_PARTITIONS)
    try:
        yield
    finally:
        spark.conf.set(setting, before)


class Scratch:
    """Intermediate tables in the shared checkpoint folder, removed on exit.

    ``with Scratch(spark) as scratch: step = scratch.write(df)`` computes
    ``df`` once and cuts its lineage.  Only the folders written through the
    object are deleted, so whatever outlives the block must be written
    elsewhere first (``materialise``).
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._paths: list[str] = []

    def __enter__(self) -> Scratch:
        return self

    def write(self, df: DataFrame, name: str = "step", partition_by: list[str] | None = None) -> DataFrame:
        path = fresh_location(self._spark, name)
        self._paths.append(path)
        with open_partitions(self._spark):
            df.write.parquet(path, partitionBy=partition_by)
        return self._spark.read.schema(df.schema).parquet(path).select(*df.columns)

    def keep_last(self) -> str:
        """Leave the table written last in place; returns its path."""
        return self._paths.pop()

    def __exit__(self, *exc) -> None:
        jvm = self._spark.sparkContext._jvm
        for path in self._paths:
            target = jvm.org.apache.hadoop.fs.Path(path)
            target.getFileSystem(self._spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)
