"""Cleanup of bronze after repeated runs.

Bronze only grows: a run that is started again appends its files again.  Silver
is unaffected, as equal copies give way to one another, but every later rebuild
reads them.  The cleanup keeps each landed file as its newest run stored it.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from millrace.plans.recall import BRONZE_PARTITION
from millrace.session import Scratch
from millrace.sources.tables import overwrite_table, read_table

#: The same path landed at another time is another file.
FILE = ["source_file", "landed_at"]


def drop_older_runs(spark: SparkSession, bronze_path: str) -> int:
    """Keep each landed file's rows of its newest run only; returns how many rows went.

    ``bronze_path`` is partitioned by landing day, and only days that hold a
    file twice are rewritten.  Rows repeated within a run stay repeated.  A
    second cleanup finds nothing to do.
    """
    bronze = read_table(spark, bronze_path)
    runs = bronze.groupBy(BRONZE_PARTITION, *FILE).agg(F.max("ingested_at").alias("newest"), F.min("ingested_at").alias("oldest"))
    with Scratch(spark) as scratch:
        repeated = scratch.write(runs.where("oldest < newest").drop("oldest"), "repeated")
        days = repeated.select(BRONZE_PARTITION).distinct()
        rows = bronze.join(days, BRONZE_PARTITION, "left_semi")
        newest = rows.join(repeated.drop(BRONZE_PARTITION), FILE, "left")
        kept = scratch.write(newest.where("newest is null or ingested_at = newest").select(*bronze.columns), "kept")
        removed = rows.count() - kept.count()
        if removed:
            overwrite_table(kept, bronze_path, replace_schema=False, partition_by=[BRONZE_PARTITION], dynamic_partitions=True)
    return removed
