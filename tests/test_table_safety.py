"""Writes that must not lose, retype or keep stale rows."""

import datetime as dt

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from millrace.functions.formatting import format_decimal
from millrace.plans.incremental import backfill_gold, read_gold, write_gold
from millrace.plans.landing_audit import conflicting_copies
from millrace.plans.medallion import run_pipeline, to_gold
from millrace.plans.reports import trailing_hour_stats
from millrace.schemas import RAW, SILVER
from millrace.session import Scratch
from millrace.sources.tables import (
    OverwriteError,
    SchemaDriftError,
    overwrite_table,
    read_table,
    replace_partitions,
)
from tests.support import rows_of, spark_rows

DAY = dt.datetime(2026, 1, 5)


def _raw(spark, *measures):
    """Made-up landed rows of one machine and time."""
    return spark.createDataFrame(
        [("MACHINE_000002", "2026-01-05T10:00:00", t, v, "5.0", "OK", "f.csv", DAY) for t, v in measures], RAW)


def test_shifted_nulls_are_a_conflict(spark):
    assert conflicting_copies(_raw(spark, ("5.0", None), (None, "5.0"))).count() == 1
    assert conflicting_copies(_raw(spark, ("5.0", None), ("5.0", None))).count() == 0


def test_drifting_batches_leave_bronze_unchanged(spark, scratch_dir):
    paths = [f"{scratch_dir}/drift/{layer}" for layer in ("bronze", "silver", "gold")]
    good = _raw(spark, ("70.5", "1.0"))
    run_pipeline(spark, good, *paths)
    for bad in (good.withColumn("extra", F.lit(1)), good.drop("status"),
                good.withColumn("temperature_celsius", F.col("temperature_celsius").cast("double"))):
        with pytest.raises(SchemaDriftError):
            run_pipeline(spark, bad, *paths)
    assert read_table(spark, paths[0]).count() == 1


@pytest.mark.parametrize("name", ["with space", "per%cent", "plus+and#"])
def test_table_overwritten_from_itself(spark, scratch_dir, name):
    path = f"{scratch_dir}/{name}"
    overwrite_table(spark.range(10), path)
    assert overwrite_table(read_table(spark, path).where("id < 4"), path) == 4
    assert read_table(spark, path).count() == 4


def test_failed_overwrite_keeps_the_old_table(spark, scratch_dir):
    path = f"{scratch_dir}/kept"
    overwrite_table(spark.range(10), path)
    with pytest.raises(Exception, match="broken"):
        overwrite_table(spark.range(5).withColumn("id", F.raise_error(F.lit("broken")).cast("long")), path)
    assert read_table(spark, path).count() == 10


def test_unwritable_partition_keeps_the_old_table(spark, scratch_dir):
    path = f"{scratch_dir}/kept-partitions"
    rows = spark.range(10).withColumn("site", F.lit("north"))
    overwrite_table(rows, path, partition_by=["site"])
    with pytest.raises(Exception):  # no file system takes a folder name this long
        overwrite_table(rows.withColumn("site", F.repeat(F.lit("x"), 5_000)), path, partition_by=["site"])
    assert read_table(spark, path).count() == 10


def test_failed_last_copy_names_the_new_rows(spark, scratch_dir, monkeypatch):
    path = f"{scratch_dir}/copied"
    overwrite_table(spark.range(10), path)
    saved = DataFrameWriter.save

    def fails(writer, target=None, **options):
        if target == path:
            raise OSError("disk full")
        return saved(writer, target, **options)

    monkeypatch.setattr(DataFrameWriter, "save", fails)
    with pytest.raises(OverwriteError) as error:
        overwrite_table(spark.range(7), path)
    assert spark.read.parquet(str(error.value).rsplit(" ", 1)[1]).count() == 7


def test_backfill_drops_a_day_that_vanished(spark, scratch_dir):
    path = f"{scratch_dir}/backfill"
    rows = [("M", DAY + dt.timedelta(days=d), 70.0, 1.0, 5.0, "OK", DAY, "f") for d in range(3)]
    silver = spark.createDataFrame(rows, "machine_id string, timestamp timestamp, temperature_celsius double, "
                                   "vibration_ms2 double, pressure_bar double, status string, "
                                   "ingested_at timestamp, source_file string")
    assert set(SILVER.names) >= {"machine_id", "timestamp"}
    write_gold(to_gold(silver), path)
    left = silver.where(F.to_date("timestamp") != F.lit("2026-01-06").cast("date"))
    backfill_gold(spark, path, left, "2026-01-06T00:00:00Z", "2026-01-07T00:00:00Z", "2026-02-01T00:00:00Z")
    assert sorted(r["hour"].day for r in read_gold(spark, path).collect()) == [5, 7]


def test_replaced_partitions_are_written_once(spark, scratch_dir, monkeypatch):
    path = f"{scratch_dir}/replaced"
    overwrite_table(spark.range(12).withColumn("part", F.when(F.col("id") > 2, F.col("id") % 3)), path, partition_by=["part"])

    def second_copy(*_):
        raise AssertionError("rows were written twice")

    monkeypatch.setattr(Scratch, "write", second_copy)
    stored = read_table(spark, path).where("part is null or part = 1")
    assert replace_partitions(stored.where("id > 1"), stored.select("part"), path, "part") == 4
    assert sorted(r["id"] for r in read_table(spark, path).collect()) == list(range(2, 12))


def test_staged_rows_are_not_copied_again(spark, scratch_dir, monkeypatch):
    path = f"{scratch_dir}/staged"
    overwrite_table(spark.range(10), path)
    with Scratch(spark) as scratch:
        rows = scratch.write(spark.range(3))
        monkeypatch.setattr(Scratch, "write", lambda *_: pytest.fail("rows were copied again"))
        assert overwrite_table(rows, path, staged=scratch) == 3
    assert read_table(spark, path).count() == 3


def test_null_partition_left_without_rows_goes(spark, scratch_dir):
    path = f"{scratch_dir}/emptied"
    overwrite_table(spark.range(12).withColumn("part", F.when(F.col("id") > 2, F.col("id") % 3)), path, partition_by=["part"])
    stored = read_table(spark, path).where("part is null or part = 1")
    replace_partitions(stored.where("part = 1"), stored.select("part"), path, "part")
    assert sorted(r["id"] for r in read_table(spark, path).collect()) == list(range(3, 12))


def test_partitioned_writes_need_no_sort(spark, scratch_dir, monkeypatch):
    path, seen = f"{scratch_dir}/unsorted", []
    saved = DataFrameWriter.save

    def save(writer, target=None, **options):
        seen.append(int(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")))
        return saved(writer, target, **options)

    monkeypatch.setattr(DataFrameWriter, "save", save)
    before = spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")
    overwrite_table(spark.range(200).withColumn("part", F.col("id") % 100), path, partition_by=["part"])
    assert seen[0] > 1 and spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == before
    assert read_table(spark, path).count() == 200


def test_trailing_hour_by_brute_force(spark):
    # Made-up times around minute, hour and day edges, with a tie, a NaN and a missing temperature.
    offsets = [0, 0, 59, 60, 61, 3599, 3600, 3601, 3660, 7199, 7200, 86399, 86400, 89999, 90000, 90001]
    values = [1.0, 2.0, None, 9.0, 3.0, 4.0, 5.0, 6.0, float("nan"), 8.0, 1.5, 7.0, 2.5, 3.5, 4.5, 5.5]
    rows = [("M", DAY + dt.timedelta(seconds=s), v) for s, v in zip(offsets, values)]
    df = spark.createDataFrame(rows, "machine_id string, timestamp timestamp, temperature_celsius double")
    df.createOrReplaceTempView("trailing")
    want = spark.sql("""
        select a.machine_id, a.timestamp, a.temperature_celsius, b.* from
          (select row_number() over (order by timestamp, temperature_celsius) as r, * from trailing) a,
          lateral (select avg(temperature_celsius) mean_1h, max(temperature_celsius) max_1h, count(*) n_1h
                   from trailing t where t.timestamp > a.timestamp - interval 1 hour and t.timestamp <= a.timestamp) b""")
    assert rows_of(spark_rows(trailing_hour_stats(df)).round(9)) == rows_of(spark_rows(want).round(9))


def test_large_numbers_keep_their_text(spark):
    text = spark.createDataFrame([(1e40,)], "x double").select(format_decimal("x", 2)).first()[0]
    assert float(text) == 1e40 and "e" not in text.lower()
