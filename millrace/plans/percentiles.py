"""Percentiles of days and weeks from small hourly summaries kept beside gold.

Medians cannot be rolled up from hourly medians, and sorting silver again for
every report costs a full read.  Each machine-hour keeps a quantile sketch
instead: a few hundred temperatures at most, which merge into days and weeks with
a rank error well within one percent.  A silver merge renews only the sketches
of the hours that it touched.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.time import time_bucket
from millrace.plans.incremental import (
    GOLD_PARTITION,
    cleaned_batch,
    read_silver_snapshot,
    replace_groups,
    replace_readings,
    touched_hours,
    write_silver_snapshot,
)
from millrace.plans.params import RUN_AT
from millrace.session import fresh_location, materialise, use_utc
from millrace.sources.inputs import load
from millrace.sources.tables import overwrite_table, read_table

COLUMNS = ["machine_id", "hour", "summary"]
#: Size of a sketch; up to so many temperatures are kept exactly.
SKETCH_SIZE = 800
QUANTILES = {"q50": 0.5, "q95": 0.95, "q99": 0.99}


def temperature_summaries(silver: DataFrame) -> DataFrame:
    """A sketch of the temperatures of each machine and hour; rows without a time and NaN are left out."""
    t = F.col("temperature_celsius")
    return silver.where(F.col("timestamp").isNotNull() & t.isNotNull() & ~F.isnan(t)).groupBy(
        "machine_id", time_bucket("timestamp", "hour").alias("hour")).agg(
        F.kll_sketch_agg_double(t, F.lit(SKETCH_SIZE)).alias("summary"))


def write_summaries(summaries: DataFrame, path: str) -> int:
    return overwrite_table(summaries.select(*COLUMNS).withColumn(GOLD_PARTITION, F.to_date("hour")), path,
                           partition_by=[GOLD_PARTITION])


def refresh_summaries(spark: SparkSession, path: str, silver: DataFrame, new_rows: DataFrame) -> int:
    """Renew the stored summaries of the machine-hours that ``new_rows`` fell into; returns rows written."""
    touched, fresh = touched_hours(silver, new_rows, temperature_summaries)
    return replace_groups(spark, path, fresh, touched, COLUMNS)


def percentiles_by(summaries: DataFrame, unit: str) -> DataFrame:
    """Count, median, 95th and 99th percentile per machine and ``unit``, from hourly summaries alone."""
    merged = summaries.groupBy("machine_id", time_bucket("hour", unit).alias("bucket")).agg(
        F.kll_merge_agg_double("summary", F.lit(SKETCH_SIZE)).alias("merged"))
    quantiles = [F.kll_sketch_get_quantile_double("merged", F.lit(p)).alias(name) for name, p in QUANTILES.items()]
    return merged.select(F.lit(unit).alias("unit"), "machine_id", "bucket",
                         F.kll_sketch_get_n_double("merged").alias("n"), *quantiles)


def gold_percentile_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily and weekly temperature percentiles after the landed readings were merged into December's snapshot."""
    use_utc(spark)
    root = fresh_location(spark, "percentiles")
    silver_path, path = f"{root}/silver", f"{root}/summaries"
    december = load(spark, tables_dir, "curated_readings")
    write_silver_snapshot(december, silver_path)
    write_summaries(temperature_summaries(december), path)
    new_rows = materialise(cleaned_batch(load(spark, tables_dir, "raw_readings"), RUN_AT), "batch")
    replace_readings(spark, silver_path, new_rows, new_rows)
    refresh_summaries(spark, path, read_silver_snapshot(spark, silver_path), new_rows)
    return reduce(DataFrame.unionByName, [percentiles_by(read_table(spark, path), unit) for unit in ("day", "week")])
