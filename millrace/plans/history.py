"""Correction history of readings: what silver held at any past instant.

Every landing can correct a reading, so silver as known last week differs from
silver today.  The history gives each value a reading has had its stretch of
landing time.  It comes from all landings in one pass: the copies of a key are
sorted once by landing, and every step works on that order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.functions.time import time_bucket
from millrace.operators.cleaning import SURVIVOR_ORDER, parse_readings
from millrace.schemas import MEASURE_COLUMNS
from millrace.session import use_utc
from millrace.sources.inputs import load

KEY = ["machine_id", "timestamp"]
VALUES = [*MEASURE_COLUMNS, "status"]


def reading_history(raw: DataFrame) -> DataFrame:
    """One row per reading and longest stretch in which silver held the same values for it.

    ``valid_from`` is the landing that brought the values and ``valid_to`` the
    one that replaced them, NULL while they hold.  While the newest landing of
    a key has no temperature, no row covers the key.  Rows that hold at an
    instant are silver cleaned from what had landed by then.
    """
    rows = parse_readings(raw.where("machine_id is not null and landed_at is not null"))
    within = [F.col(c).desc_nulls_last() for c in SURVIVOR_ORDER if c not in ("landed_at", "ingested_at")]
    by_copy = Window.partitionBy(*KEY).orderBy("landed_at", *within)
    by_landing = Window.partitionBy(*KEY).orderBy("landed_at")
    values = F.struct(*VALUES)
    survivors = rows.withColumn("_earlier", F.lag("landed_at").over(by_copy)).where(
        F.col("_earlier").isNull() | (F.col("_earlier") < F.col("landed_at")))
    changes = survivors.withColumn("_before", F.lag(values).over(by_landing)).where(
        F.col("_before").isNull() | ~F.col("_before").eqNullSafe(values))
    return (changes.withColumn("valid_to", F.lead("landed_at").over(by_landing))
            .where(F.col("temperature_celsius").isNotNull())
            .select(*KEY, *VALUES, F.col("landed_at").alias("valid_from"), "valid_to"))


def silver_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All values that silver has held for each landed reading, and from when to when."""
    use_utc(spark)
    return reading_history(load(spark, tables_dir, "raw_readings"))


def settling_times(history: DataFrame) -> DataFrame:
    """Per machine and hour: when its readings first and last changed, and how often in between.

    ``wait_hours`` counts from the end of the hour to the last change.  Hours
    whose readings all vanished again keep their row, with ``in_gold`` false.
    """
    hour = time_bucket("timestamp", "hour").alias("hour")
    changed = history.select("machine_id", hour, F.col("valid_to").isNull().alias("holds"),
                             F.explode(F.array_compact(F.array("valid_from", "valid_to"))).alias("at"))
    # Counting per instant first spreads an hour with many readings over the map side.
    instants = changed.groupBy("machine_id", "hour", "at").agg(F.max("holds").alias("holds"))
    waited = F.unix_micros("settled_at") - F.unix_micros("hour") - 3_600_000_000
    return (instants.groupBy("machine_id", "hour")
            .agg(F.min("at").alias("first_at"), F.max("at").alias("settled_at"),
                 (F.count(F.lit(1)) - 1).alias("revisions"), F.max("holds").alias("in_gold"))
            .select("machine_id", "hour", "first_at", "settled_at", "revisions",
                    (waited / 3.6e9).alias("wait_hours"), "in_gold"))


def gold_settling_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long each machine-hour's gold figures kept changing after the hour had ended."""
    return settling_times(silver_history(spark, tables_dir))
