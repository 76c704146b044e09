"""Withdrawal of faulty landed files from all three layers.

Only what the files touched is rewritten: their landing days in bronze, the
reading days of changed readings in silver, and the days of changed hours in
gold.  The layers change from gold back to bronze.  Until its last step a
stopped recall thus still finds the faulty rows, and can simply run again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.parsing import parse_timestamp
from millrace.plans.incremental import (
    KEY,
    Instant,
    key_match,
    merge_rows,
    read_gold,
    read_silver_snapshot,
    refresh_gold,
    replace_readings,
    write_gold,
    write_silver_snapshot,
)
from millrace.plans.medallion import to_bronze, to_gold, to_silver
from millrace.plans.params import RECALLED_FOLDER, RUN_AT, SECOND_RUN_AT
from millrace.schemas import MEASURE_COLUMNS, SNAPSHOT_COLUMNS
from millrace.session import Scratch, fresh_location, use_utc
from millrace.sources.inputs import load
from millrace.sources.tables import append_table, is_among, read_table, replace_partitions, values_of

BRONZE_PARTITION = "landed_date"


def write_bronze(bronze: DataFrame, path: str) -> int:
    """Append bronze rows to a table partitioned by landing day."""
    return append_table(bronze.withColumn(BRONZE_PARTITION, F.to_date("landed_at")), path,
                        partition_by=[BRONZE_PARTITION])


def changed_readings(bronze: DataFrame, silver: DataFrame, recalled: F.Column, at: Instant,
                     scratch: Scratch) -> DataFrame:
    """Keys whose silver row differs once the ``recalled`` bronze rows are gone.

    ``row`` is the new silver row, or NULL if the key leaves silver.
    """
    keys = scratch.write(
        bronze.where(recalled & F.col("machine_id").isNotNull())
        .select("machine_id", parse_timestamp("timestamp").alias("timestamp")).distinct(), "keys")
    # Only readings of these days are compared; no others are shuffled.
    days = values_of(keys.select(F.to_date("timestamp").alias("day")), "day")
    silver = silver.where(is_among(F.to_date("timestamp"), days))
    others = (bronze.where(~recalled).withColumn("_read_at", parse_timestamp("timestamp"))
              .where(is_among(F.to_date("_read_at"), days)))
    copies = others.join(keys, (others["machine_id"] == keys["machine_id"])
                         & others["_read_at"].eqNullSafe(keys["timestamp"]), "left_semi")
    content = F.struct(*MEASURE_COLUMNS, "status", "source_file")
    before = silver.join(keys, key_match(silver, keys), "left_semi").select(*KEY, content.alias("before"))
    after = to_silver(copies.drop("_read_at"), at=at).select(
        *KEY, F.struct(*SNAPSHOT_COLUMNS).alias("row"), content.alias("after"))
    both = before.join(after, key_match(before, after), "full")
    return scratch.write(
        both.where(~F.col("before").eqNullSafe(F.col("after")))
        .select(*[F.coalesce(before[k], after[k]).alias(k) for k in KEY], "row"), "changed")


def recall_files(spark: SparkSession, bronze_path: str, silver_path: str, gold_path: str,
                 folder: str, at: Instant) -> None:
    """Bring all layers to the state they would have without the files under ``folder``.

    ``folder`` is compared as exact text with the start of ``source_file``.
    An older copy that a recalled one had replaced takes its place again.
    """
    bronze = read_table(spark, bronze_path)
    silver = read_silver_snapshot(spark, silver_path)
    recalled = F.coalesce(F.col("source_file").startswith(folder), F.lit(False))
    with Scratch(spark) as scratch:
        changed = changed_readings(bronze.drop(BRONZE_PARTITION), silver, recalled, at, scratch)
        back = changed.where("row is not null").select("row.*")
        refresh_gold(spark, gold_path, merge_rows(silver, back, changed), changed, at)
        replace_readings(spark, silver_path, changed, back)
        days = scratch.write(bronze.where(recalled).select(BRONZE_PARTITION).distinct(), "days")
        in_days = bronze.where(is_among(BRONZE_PARTITION, values_of(days, BRONZE_PARTITION)))
        replace_partitions(in_days.where(~recalled), days, bronze_path, BRONZE_PARTITION)


def recall_landed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build all layers from the landed readings, recall one folder of files; return gold."""
    use_utc(spark)
    root = fresh_location(spark, "recall")
    paths = f"{root}/bronze", f"{root}/silver", f"{root}/gold"
    write_bronze(to_bronze(load(spark, tables_dir, "raw_readings"), at=RUN_AT), paths[0])
    write_silver_snapshot(to_silver(read_table(spark, paths[0]).drop(BRONZE_PARTITION), at=RUN_AT), paths[1])
    write_gold(to_gold(read_silver_snapshot(spark, paths[1]), at=RUN_AT), paths[2])
    recall_files(spark, *paths, RECALLED_FOLDER, SECOND_RUN_AT)
    return read_gold(spark, paths[2])
