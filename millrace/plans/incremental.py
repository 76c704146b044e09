"""Incremental maintenance of the layers.

Full rebuilds reread all history.  These jobs touch only what changed:

* silver and gold tables are partitioned by day (of the reading time, or of
  the gold hour), so a merge or refresh rewrites only the day partitions
  that new readings touch (dynamic partition overwrite) and leaves every
  other file as it was;
* bronze ingest keeps a durable ledger of landed files: each batch is first
  recorded as an intent (its file list), written into its own batch folder,
  then committed.  Readers see committed batches only.  A run that dies
  mid-batch leaves an uncommitted intent, which the next run rewrites in
  full before taking new files, so every landed file enters bronze exactly
  once.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.parsing import strip_whitespace
from millrace.operators.cleaning import deduplicate, stamp
from millrace.plans.medallion import to_bronze, to_gold, to_silver
from millrace.plans.params import BACKFILL_END, BACKFILL_START, RUN_AT, SECOND_RUN_AT
from millrace.schemas import BRONZE, GOLD_COLUMNS, MEASURE_COLUMNS, SNAPSHOT_COLUMNS
from millrace.session import Scratch, fresh_location, materialise, use_utc
from millrace.sources.inputs import load
from millrace.sources.tables import (
    append_table,
    is_among,
    overwrite_table,
    read_table,
    replace_partitions,
    table_exists,
    values_of,
)

Instant = dt.datetime | str | None
SILVER_PARTITION = "reading_date"
GOLD_PARTITION = "hour_date"
KEY = ["machine_id", "timestamp"]


def key_match(left: DataFrame, right: DataFrame):
    return (left["machine_id"] == right["machine_id"]) & left["timestamp"].eqNullSafe(right["timestamp"])


# ---------------------------------------------------------------------------
# Silver: merge by key
# ---------------------------------------------------------------------------


def write_silver_snapshot(snapshot: DataFrame, path: str) -> int:
    """Store a silver snapshot partitioned by reading date."""
    rows = snapshot.select(*SNAPSHOT_COLUMNS).withColumn(SILVER_PARTITION, F.to_date("timestamp"))
    return overwrite_table(rows, path, partition_by=[SILVER_PARTITION])


def read_silver_snapshot(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path).select(*SNAPSHOT_COLUMNS)


def merge_rows(old: DataFrame, new: DataFrame, keys: DataFrame | None = None) -> DataFrame:
    """Old rows whose key is not in ``keys`` (those of ``new``, if not given), plus all new rows.

    NULL times match per machine.
    """
    keys = new if keys is None else keys
    kept = old.join(keys.select(*KEY), key_match(old, keys), "left_anti")
    return kept.select(*SNAPSHOT_COLUMNS).unionByName(new.select(*SNAPSHOT_COLUMNS))


def _materialised(df: DataFrame) -> DataFrame:
    """Cut ``df``'s lineage with a table written once in the shared checkpoint folder."""
    return materialise(df, "batch")


def merge_into_silver(spark: SparkSession, path: str, new_rows: DataFrame) -> int:
    """Upsert cleaned rows into the stored snapshot by (machine_id, timestamp).

    Only the reading-date partitions holding new keys are rewritten.  The
    batch is used three times (touched days, keys to replace, rows to add),
    so it is materialised once in the shared checkpoint folder.  Returns
    rows written.
    """
    new = _materialised(new_rows.select(*SNAPSHOT_COLUMNS))
    return replace_readings(spark, path, new, new)


def replace_readings(spark: SparkSession, path: str, keys: DataFrame, new: DataFrame) -> int:
    """Swap the stored rows of ``keys`` for ``new``, which has rows of these keys only.

    Only the reading dates of ``keys`` are rewritten, and only keys of dates
    that the table has are compared with its rows.  Both are read more than
    once and should be stored tables.  Returns rows written.
    """
    touched = keys.select(F.to_date("timestamp").alias(SILVER_PARTITION)).distinct()
    stored = read_table(spark, path)
    in_touched = stored.where(is_among(SILVER_PARTITION, values_of(touched, SILVER_PARTITION)))
    known = keys.where(is_among(F.to_date("timestamp"), values_of(stored, SILVER_PARTITION)))
    merged = merge_rows(in_touched, new, known).withColumn(SILVER_PARTITION, F.to_date("timestamp"))
    return replace_partitions(merged, touched, path, SILVER_PARTITION)


def cleaned_batch(raw: DataFrame, at: Instant) -> DataFrame:
    """Raw rows cleaned as silver cleaning does, ingested and processed at ``at``."""
    return to_silver(to_bronze(raw, at=at), at=at).select(*SNAPSHOT_COLUMNS)


def silver_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the cleaned landed readings into the December snapshot; return the snapshot."""
    use_utc(spark)
    path = fresh_location(spark, "silver")
    write_silver_snapshot(load(spark, tables_dir, "curated_readings"), path)
    merge_into_silver(spark, path, cleaned_batch(load(spark, tables_dir, "raw_readings"), RUN_AT))
    return read_silver_snapshot(spark, path)


def repair_machine_ids(silver: DataFrame, machines: DataFrame, at: Instant) -> DataFrame:
    """``silver`` with rows of misspelt machine ids moved to the registered machine.

    An id moves if it is not registered but is once trimmed and upper-cased.
    Where both spellings have a row for one reading time the newest ingest
    stays, then the greater values, then the row that did not move.  Moved
    rows are stamped ``at``; a second repair changes nothing.
    """
    registered = machines.select("machine_id").distinct()
    # Spellings are few, so they are resolved once each and not per reading.
    spelt = silver.select("machine_id").distinct().join(registered, "machine_id", "left_anti")
    moves = (spelt.withColumn("moved_to", F.upper(strip_whitespace("machine_id")))
             .join(registered.withColumnRenamed("machine_id", "moved_to"), "moved_to"))
    moved = F.col("moved_to").isNotNull()
    renamed = stamp(silver, "_now", at).join(moves, "machine_id", "left").withColumns({
        "machine_id": F.coalesce("moved_to", "machine_id"),
        "processed_at": F.when(moved, F.col("_now")).otherwise(F.col("processed_at")),
        "_stayed": ~moved})
    prefer = ["ingested_at", *MEASURE_COLUMNS, "status", "source_file", "_stayed"]
    return deduplicate(renamed, KEY, prefer).select(*SNAPSHOT_COLUMNS)


def silver_id_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repair the machine ids of the stored December snapshot; return the snapshot."""
    use_utc(spark)
    path = fresh_location(spark, "silver")
    write_silver_snapshot(load(spark, tables_dir, "curated_readings"), path)
    write_silver_snapshot(
        repair_machine_ids(read_silver_snapshot(spark, path), load(spark, tables_dir, "machines"), RUN_AT), path)
    return read_silver_snapshot(spark, path)


def silver_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Per machine: reading times gained, lost, changed in value and unchanged from ``old`` to ``new``."""
    values = F.struct(*MEASURE_COLUMNS, "status")
    before, after = old.select(*KEY, values.alias("before")), new.select(*KEY, values.alias("after"))
    both = before.join(after, key_match(before, after), "full").select(
        F.coalesce(before["machine_id"], after["machine_id"]).alias("machine_id"), "before", "after")
    was, now = F.col("before").isNotNull(), F.col("after").isNotNull()
    same = F.col("before").eqNullSafe(F.col("after"))
    return both.groupBy("machine_id").agg(
        F.count_if(was).alias("old_rows"), F.count_if(now).alias("new_rows"),
        F.count_if(~was).alias("added"), F.count_if(~now).alias("removed"),
        F.count_if(was & now & ~same).alias("changed"), F.count_if(was & now & same).alias("unchanged"))


def rebuild_silver(spark: SparkSession, path: str, raw: DataFrame, at: Instant) -> DataFrame:
    """Replace the silver table at ``path``, schema included, by a rebuild from ``raw``; return what changed."""
    with Scratch(spark) as scratch:
        rebuilt = scratch.write(to_silver(to_bronze(raw, at=at), at=at), "rebuilt")
        changes = materialise(silver_changes(read_table(spark, path), rebuilt), "changes")
        overwrite_table(rebuilt, path, staged=scratch)
    return changes


def silver_rebuild_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the stored December snapshot from the landed readings; what changed per machine."""
    use_utc(spark)
    path = fresh_location(spark, "silver")
    overwrite_table(load(spark, tables_dir, "curated_readings").select(*SNAPSHOT_COLUMNS), path)
    return rebuild_silver(spark, path, load(spark, tables_dir, "raw_readings"), RUN_AT)


# ---------------------------------------------------------------------------
# Gold: refresh touched groups, backfill a range
# ---------------------------------------------------------------------------


def write_gold(gold: DataFrame, path: str) -> int:
    rows = gold.select(*GOLD_COLUMNS).withColumn(GOLD_PARTITION, F.to_date("hour"))
    return overwrite_table(rows, path, partition_by=[GOLD_PARTITION])


def read_gold(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path).select(*GOLD_COLUMNS)


def replace_groups(spark: SparkSession, gold_path: str, fresh: DataFrame,
                   touched_groups: DataFrame, columns: list[str] = GOLD_COLUMNS) -> int:
    """Rewrite the day partitions holding ``touched_groups`` with ``fresh`` rows for them.

    Any table with a row per machine and hour will do, given its ``columns``.
    """
    fresh = fresh.select(*columns).withColumn(GOLD_PARTITION, F.to_date("hour"))
    groups = touched_groups.select("machine_id", "hour").distinct()
    days = groups.select(F.to_date("hour").alias(GOLD_PARTITION)).distinct()
    in_days = read_table(spark, gold_path).where(is_among(GOLD_PARTITION, values_of(days, GOLD_PARTITION)))
    untouched = in_days.join(groups, (in_days["machine_id"] == groups["machine_id"])
                             & in_days["hour"].eqNullSafe(groups["hour"]), "left_anti")
    merged = untouched.select(*columns, GOLD_PARTITION).unionByName(fresh)
    return replace_partitions(merged, days, gold_path, GOLD_PARTITION)


def touched_hours(silver: DataFrame, new_rows: DataFrame,
                  summarise: Callable[[DataFrame], DataFrame]) -> tuple[DataFrame, DataFrame]:
    """The (machine, hour) groups that ``new_rows`` fell into, and what ``summarise`` makes of silver for them.

    The days that hold them are summarised before the groups are picked, since a
    machine's hours are far fewer than its readings.
    """
    touched = new_rows.select("machine_id", F.date_trunc("hour", "timestamp").alias("hour")).distinct()
    days = values_of(new_rows.select(F.to_date("timestamp").alias("day")), "day")
    hours = summarise(silver.where(is_among(F.to_date("timestamp"), days)))
    return touched, hours.join(touched, (hours["machine_id"] == touched["machine_id"])
                               & hours["hour"].eqNullSafe(touched["hour"]), "left_semi")


def refresh_gold(spark: SparkSession, gold_path: str, silver: DataFrame, new_rows: DataFrame,
                 at: Instant) -> int:
    """Recompute only the (machine, hour) groups that merged rows fell into."""
    touched, fresh = touched_hours(silver, new_rows, lambda rows: to_gold(rows, at=at))
    return replace_groups(spark, gold_path, fresh, touched)


def gold_incremental_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold from the December snapshot, then a silver merge of the landed readings and a
    refresh of just the machine-hours it touched; return the whole gold table."""
    use_utc(spark)
    root = fresh_location(spark, "refresh")
    silver_path, gold_path = f"{root}/silver", f"{root}/gold"
    curated = load(spark, tables_dir, "curated_readings")
    write_silver_snapshot(curated, silver_path)
    write_gold(to_gold(curated, at=RUN_AT), gold_path)
    new_rows = _materialised(cleaned_batch(load(spark, tables_dir, "raw_readings"),
                                           SECOND_RUN_AT))
    replace_readings(spark, silver_path, new_rows, new_rows)
    refresh_gold(spark, gold_path, read_silver_snapshot(spark, silver_path), new_rows, SECOND_RUN_AT)
    return read_gold(spark, gold_path)


def backfill_gold(spark: SparkSession, gold_path: str, silver: DataFrame, start: str, end: str,
                  at: Instant) -> int:
    """Recompute gold rows with hour in ``[start, end)`` and replace exactly those rows."""
    lo, hi = F.lit(start).try_cast("timestamp"), F.lit(end).try_cast("timestamp")
    in_range = silver.where((F.col("timestamp") >= lo) & (F.col("timestamp") < hi))
    fresh = to_gold(in_range, at=at)
    stored = read_gold(spark, gold_path)
    old_groups = stored.where((F.col("hour") >= lo) & (F.col("hour") < hi)).select("machine_id", "hour")
    return replace_groups(spark, gold_path, fresh, old_groups.unionByName(fresh.select("machine_id", "hour")))


def gold_backfill_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold from the snapshot, then hours 2025-12-10 to 2025-12-17 rebuilt; return gold."""
    use_utc(spark)
    path = fresh_location(spark, "gold")
    silver = load(spark, tables_dir, "curated_readings")
    write_gold(to_gold(silver, at=RUN_AT), path)
    backfill_gold(spark, path, silver, BACKFILL_START, BACKFILL_END, SECOND_RUN_AT)
    return read_gold(spark, path)


# ---------------------------------------------------------------------------
# Bronze: exactly-once ingest of landed files
# ---------------------------------------------------------------------------

BATCH_COLUMN = "ingest_batch"
FILE_KEY = ["source_file", "landed_at"]


class FileLedger:
    """Durable record of which landed files went into which bronze batch.

    ``intents`` holds (batch, source_file, landed_at) written before a batch's
    rows; ``commits`` holds the batch ids whose rows were fully written.
    Both are small append-only tables next to bronze.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.intents_path = f"{path}/intents"
        self.commits_path = f"{path}/commits"

    def _read(self, path: str, schema: str) -> DataFrame:
        if table_exists(self.spark, path):
            return read_table(self.spark, path)
        return self.spark.createDataFrame([], schema)

    def intents(self) -> DataFrame:
        return self._read(self.intents_path,
                          f"{BATCH_COLUMN} string, source_file string, landed_at timestamp")

    def commits(self) -> DataFrame:
        return self._read(self.commits_path, f"{BATCH_COLUMN} string")

    def pending_batches(self) -> list[str]:
        open_ = self.intents().select(BATCH_COLUMN).distinct().join(
            self.commits(), BATCH_COLUMN, "left_anti")
        return sorted(r[BATCH_COLUMN] for r in open_.collect())

    def plan(self, files: DataFrame) -> str:
        batch = uuid.uuid4().hex
        append_table(files.select(F.lit(batch).alias(BATCH_COLUMN), *FILE_KEY), self.intents_path)
        return batch

    def commit(self, batch: str) -> None:
        append_table(self.spark.createDataFrame([(batch,)], f"{BATCH_COLUMN} string"),
                     self.commits_path)


def write_batch(raw: DataFrame, ledger: FileLedger, batch: str, bronze_path: str,
                at: Instant) -> int:
    """(Re)write all rows of a planned batch's files into the batch's own folder."""
    files = ledger.intents().where(F.col(BATCH_COLUMN) == batch).select(*FILE_KEY)
    rows = raw.join(files, FILE_KEY, "left_semi")
    return overwrite_table(to_bronze(rows, at=at), f"{bronze_path}/{BATCH_COLUMN}={batch}")


def ingest_landed_files(raw: DataFrame, bronze_path: str, ledger_path: str, at: Instant,
                        landed_by: str | None = None) -> int:
    """Ingest every landed file not yet in bronze, exactly once; returns rows written.

    Unfinished batches of an earlier run are rewritten in full first, then
    the files not yet planned (landed by ``landed_by``) form a new batch.
    """
    spark = raw.sparkSession
    ledger = FileLedger(spark, ledger_path)
    written = 0
    for batch in ledger.pending_batches():
        written += write_batch(raw, ledger, batch, bronze_path, at)
        ledger.commit(batch)
    landed = raw if landed_by is None else raw.where(
        F.col("landed_at") <= F.lit(landed_by).try_cast("timestamp"))
    files = landed.select(*FILE_KEY).distinct().join(ledger.intents(), FILE_KEY, "left_anti")
    if files.limit(1).count() == 0:
        return written
    batch = ledger.plan(files)
    written += write_batch(raw, ledger, batch, bronze_path, at)
    ledger.commit(batch)
    return written


def read_bronze(spark: SparkSession, bronze_path: str, ledger_path: str) -> DataFrame:
    """Bronze rows of committed batches only."""
    if not table_exists(spark, bronze_path):
        return spark.createDataFrame([], BRONZE)
    stored = read_table(spark, bronze_path)
    committed = FileLedger(spark, ledger_path).commits()
    return stored.join(committed, BATCH_COLUMN, "left_semi").select(*[f.name for f in BRONZE.fields])
