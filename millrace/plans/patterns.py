"""Courses of status and temperature that stand out: signs before repairs, unusual days."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.functions.parsing import is_finite, strip_whitespace
from millrace.functions.time import time_bucket
from millrace.operators.sequence import recent_values
from millrace.plans.incremental import silver_upsert
from millrace.plans.repairs import LEAD_HOURS, logged_repairs
from millrace.session import use_utc
from millrace.sources.inputs import load

STATUS_WORDS = ["OK", "WARN", "ERROR"]
LONGEST_PATTERN = 4
_DAYS_AT_ONCE = 1_024


def status_patterns(readings: DataFrame, repairs: DataFrame) -> DataFrame:
    """Runs of two to four successive statuses, and how often a repair followed them within a day.

    ``lift`` compares a pattern's share of followed occurrences with that of
    all patterns of its length.  Spellings of a status count as one, anything
    else as OTHER.
    """
    word = F.upper(strip_whitespace("status"))
    day = F.to_date("timestamp")
    worded = readings.where("timestamp is not null").select(
        "machine_id", "timestamp", F.when(word.isin(STATUS_WORDS), word).otherwise("OTHER").alias("word"))
    runs = recent_values(worded, ["machine_id"], ["timestamp"], "word", LONGEST_PATTERN, "run").withColumn("day", day)
    # A repair can follow readings of its own day and of the day before.
    due = (repairs.select("machine_id", "opened_at", F.explode(F.array(F.to_date("opened_at"), F.date_sub("opened_at", 1))).alias("day"))
           .groupBy("machine_id", "day").agg(F.collect_set("opened_at").alias("due")))
    until = F.col("timestamp") + F.make_dt_interval(hours=F.lit(LEAD_HOURS))
    followed = F.coalesce(F.exists("due", lambda t: (t >= F.col("timestamp")) & (t < until)), F.lit(False))
    lengths = F.sequence(F.lit(2), F.size("run"))
    patterns = F.transform(lengths, lambda k: F.struct(
        F.array_join(F.slice("run", -k, k), ">").alias("pattern"), k.cast("long").alias("length")))
    counted = (runs.join(due, ["machine_id", "day"], "left").where(F.size("run") > 1)
               .select(followed.alias("followed"), F.inline(patterns))
               .groupBy("pattern", "length").agg(F.count(F.lit(1)).alias("occurrences"), F.count_if("followed").alias("followed")))
    alike = Window.partitionBy("length")  # a few hundred patterns in all
    overall = F.sum("followed").over(alike) / F.sum("occurrences").over(alike)
    return counted.withColumn("overall", overall).select(
        "pattern", "length", "occurrences", "followed",
        (F.col("followed") / F.col("occurrences") / F.nullif("overall", F.lit(0.0))).alias("lift"))


def status_patterns_before_repairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which short runs of statuses come before repairs more often than elsewhere."""
    machines = load(spark, tables_dir, "machines")
    readings = silver_upsert(spark, tables_dir).join(machines.select("machine_id"), "machine_id", "left_semi")
    return status_patterns(readings, logged_repairs(load(spark, tables_dir, "service_orders"), machines))


def most_similar_days(readings: DataFrame) -> DataFrame:
    """For each complete day of a machine, its most similar other day by the course of hourly medians.

    ``similarity`` is the Pearson correlation of the two courses, so neither
    the level nor the range of a day counts.  Days with an hour without
    readings, or without any change, are left out.  A machine's days are
    compared by matrix products over 24 numbers a day, whatever its readings.
    """
    t = F.col("temperature_celsius")
    hourly = (readings.where(F.col("timestamp").isNotNull() & is_finite(t))
              .groupBy("machine_id", time_bucket("timestamp", "hour").alias("hour"))
              .agg(F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY temperature_celsius)").alias("median")))
    course = F.sort_array(F.collect_list(F.struct("hour", "median")))
    days = (hourly.groupBy("machine_id", F.to_date("hour").alias("day"))
            .agg(F.transform(course, lambda h: h["median"]).alias("course"))
            .where((F.size("course") == 24) & (F.array_min("course") < F.array_max("course"))))

    def compare(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(tables).sort_by("day")
        course = rows["course"].combine_chunks().flatten().to_numpy().reshape(-1, 24)
        # Scaled first, so that very large values stay in range.
        course = course / np.abs(course).max(1, keepdims=True)
        course = course - course.mean(1, keepdims=True)
        course /= np.sqrt((course ** 2).sum(1, keepdims=True))
        for start in range(0, len(course) if len(course) > 1 else 0, _DAYS_AT_ONCE):
            alike = course[start: start + _DAYS_AT_ONCE] @ course.T
            own = np.arange(len(alike))
            alike[own, own + start] = -np.inf
            best = alike.argmax(1)
            part = rows.slice(start, len(alike))
            yield pa.RecordBatch.from_arrays(
                [part["machine_id"].combine_chunks(), part["day"].combine_chunks(), pa.array(np.clip(alike[own, best], -1, 1)),
                 rows["day"].take(pa.array(best)).combine_chunks()], ["machine_id", "day", "similarity", "nearest_day"])

    return days.groupBy("machine_id").applyInArrow(compare, "machine_id string, day date, similarity double, nearest_day date")


def unusual_day_courses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How similar each machine's daily temperature course is to that of its most similar other day."""
    use_utc(spark)
    return most_similar_days(silver_upsert(spark, tables_dir))
