"""Lasting temperature alarms: raised above one limit, cleared only below a lower one.

A reading between the limits changes nothing, so only readings beyond them
matter, and of those below the lower limit only the first after one above.
Runs of them are numbered bucket by bucket, so a busy machine's readings are
spread over tasks by day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.parsing import is_finite
from millrace.operators.sequence import previous_row, running_sum
from millrace.session import use_utc
from millrace.sources.inputs import load


def lasting_alarms(silver: DataFrame, raise_above: float = 150.0, clear_below: float = 120.0) -> DataFrame:
    """One row per alarm of a machine, in time order of its readings.

    ``cleared_at`` is NULL while the alarm is on.  ``readings_above`` counts the
    readings above ``raise_above`` during the alarm.  Readings without a time
    or a finite temperature take no part.
    """
    t, key, order = F.col("temperature_celsius"), ["machine_id"], ["timestamp"]
    beyond = (silver.where(F.col("timestamp").isNotNull() & is_finite(t) & ((t > raise_above) | (t < clear_below)))
              .select("machine_id", "timestamp", "temperature_celsius", (t > raise_above).alias("above")))
    was_above = F.coalesce("prev_above", F.lit(False))
    steps = previous_row(beyond, key, order, ["above"]).where(F.col("above") | was_above).withColumn(
        "raises", (~was_above).cast("int"))
    hot = F.when(F.col("above"), F.col("temperature_celsius"))
    return (running_sum(steps, key, order, "raises", "alarm").groupBy("machine_id", "alarm")
            .agg(F.min("timestamp").alias("raised_at"),
                 F.max(F.when(~F.col("above"), F.col("timestamp"))).alias("cleared_at"),
                 F.max(hot).alias("peak_temp"), F.count(hot).alias("readings_above")).drop("alarm"))


def temperature_alarms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alarms of the December snapshot, raised above 150 degrees and cleared below 120."""
    use_utc(spark)
    return lasting_alarms(load(spark, tables_dir, "curated_readings"))
