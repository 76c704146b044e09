"""Running totals over large groups without putting a group into one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running_total(rows: DataFrame, group: str, bucket: str, order: list[str], value: str, name: str) -> DataFrame:
    """Adds ``name``: the sum of ``value`` over the earlier rows of the same ``group``.

    Rows are ordered by ``bucket``, then by ``order``.  Each (group, bucket) is
    summed on its own and offset by the totals of the buckets before it, so
    the caller bounds a task's work by the number of buckets.
    """
    before = Window.partitionBy(group).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    within = Window.partitionBy(group, bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    totals = (rows.groupBy(group, bucket).agg(F.sum(value).alias("_total"))
              .select(F.col(group).alias("_group"), F.col(bucket).alias("_bucket"),
                      F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_before")))
    inside = rows.withColumn(name, F.coalesce(F.sum(value).over(within), F.lit(0)))
    return (inside.join(totals, inside[group].eqNullSafe(totals["_group"]) & (inside[bucket] == totals["_bucket"]))
            .withColumn(name, F.col(name) + F.col("_before")).drop("_group", "_bucket", "_before"))


def bucket_count(rows: int, rows_per_bucket: int = 4_000) -> int:
    """Buckets for ``running_total`` so that one of them holds about ``rows_per_bucket`` rows."""
    return max(1, -(-rows // rows_per_bucket))
