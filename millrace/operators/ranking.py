"""Groups of even size along a global order, without sorting the table in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.operators.sequence import running_sum
from millrace.session import Scratch


def even_groups(df: DataFrame, order: list[Column], groups: int, name: str, scratch: Scratch) -> DataFrame:
    """Add ``name``: which of ``groups`` even parts of the order a row is in, from 1.

    Sizes differ by at most one, the larger parts first.  ``order`` must tell
    all rows apart.  Spark deals the rows to ranges of the order that hold
    about as many rows each; positions are counted within a range and offset by
    the rows of the ranges before it.
    """
    keys = {f"_order{k}": c for k, c in enumerate(order)}
    ranged = df.withColumns(keys).repartitionByRange(*keys).withColumn("_range", F.spark_partition_id())
    placed = running_sum(scratch.write(ranged.withColumn("_one", F.lit(1)), "ranges"), [], list(keys), "_one", "_place",
                         bucket=F.col("_range"))
    small, larger = divmod(df.count(), groups)
    # The first ``larger`` parts hold one row more than the others.
    ahead = larger * (small + 1)
    part = F.when(F.col("_place") <= ahead, F.ceil(F.col("_place") / (small + 1))).otherwise(
        larger + F.ceil((F.col("_place") - ahead) / max(small, 1)))
    return placed.withColumn(name, part.cast("int")).drop("_one", "_place", "_range", *keys)
