"""Gold metrics: time-bucketed rollups with counts and an overheating flag."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.time import time_bucket

OVERHEAT_THRESHOLD = 150.0
ERROR_STATUS = "ERROR"


def gold_metrics(error_status: str = ERROR_STATUS) -> list[Column]:
    """Aggregates of one gold group: means, peak, row and error counts.

    Means and the peak include NaN (which then wins); vibration and pressure
    means skip NULLs.  ``error_count`` counts the exact, case-sensitive
    status text.
    """
    return [
        F.avg("temperature_celsius").alias("avg_temp"),
        F.max("temperature_celsius").alias("max_temp"),
        F.avg("vibration_ms2").alias("avg_vibration"),
        F.avg("pressure_bar").alias("avg_pressure"),
        F.count(F.lit(1)).alias("reading_count"),
        F.count_if(F.col("status") == F.lit(error_status)).cast("bigint").alias("error_count"),
    ]


def flag_above(df: DataFrame, column: str, threshold: float, name: str) -> DataFrame:
    """Mark rows whose ``column`` is strictly above ``threshold`` (NaN counts as above)."""
    return df.withColumn(name, F.col(column) > F.lit(threshold))


def rollup_by_time(df: DataFrame, keys: list[str], time_col: str = "timestamp",
                   unit: str = "hour", bucket_name: str = "hour",
                   threshold: float = OVERHEAT_THRESHOLD,
                   error_status: str = ERROR_STATUS) -> DataFrame:
    """One row per key and time bucket with gold's metrics and the anomaly flag.

    NULL times form one NULL bucket per key; empty buckets yield no row.
    Planned as a partial and a final hash aggregate around one shuffle.
    """
    bucketed = df.withColumn(bucket_name, time_bucket(F.col(time_col), unit))
    out = bucketed.groupBy(*keys, bucket_name).agg(*gold_metrics(error_status))
    return flag_above(out, "max_temp", threshold, "anomaly_flag")
