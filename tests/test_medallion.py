"""The three stages on hand-built edge rows, the pipeline's writes, and DuckDB comparisons."""

import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F

from millrace.operators.cleaning import deduplicate
from millrace.plans import medallion, medallion_sql
from millrace.plans.medallion import run_pipeline, to_bronze, to_gold, to_silver
from millrace.schemas import RAW_CSV
from millrace.sources.tables import SchemaDriftError, append_table, overwrite_table, read_table
from tests.support import assert_same_rows, data_dir

AT = "2026-02-06T00:00:00Z"

# Made-up sensor readings covering copies, bad text and boundary cases.
EDGE_ROWS = [
    ("A", "2026-01-01T00:00:00", "70.0", "2.0", "5.0", "OK"),
    ("A", "2026-01-01T00:00:00", "70.0", "2.0", "5.0", "OK"),
    ("A", "2026-01-01 00:00:00", "70.0", "2.0", "5.0", "OK"),
    ("A", "2026-01-01T00:05:00", "80.0", None, "6.0", "ERROR"),
    ("A", "2026-01-01T00:10:00", None, "2.5", "5.0", "ERROR"),
    ("A", "2026-01-01T00:59:59", "150.0", "4.0", "4.0", "WARN"),
    ("A", "2026-01-01T01:00:00", "150.01", None, "5.0", "error"),
    ("B", "2026-01-01T00:00:00", "75.0", "2.0", "5.0", "OK"),
    ("B", "2026-01-01T00:00:00", "200.0", "2.0", "5.0", "OK"),
    ("B", "2026-01-01T00:05:00", None, "3.0", "5.0", "OK"),
    ("B", "2026-01-01T00:05:00", "60.0", "3.0", "5.0", None),
    ("B", "2026-01-01T00:10:00", "abc", "1.0", "5.0", "OK"),
    (None, "2026-01-01T00:00:00", "70.0", "2.0", "5.0", "OK"),
    ("C", "bad", "71.0", "1.0", "x", "OK"),
    ("C", None, "72.0", "1.5", "5.0", "ERROR"),
    ("D", "2026-01-01T00:00:00", "NaN", "2.0", "5.0", "OK"),
]


@pytest.fixture(scope="module")
def edge_raw(spark):
    df = spark.createDataFrame(EDGE_ROWS, RAW_CSV)
    return df.withColumn("source_file", F.lit("landing/edge.csv")).withColumn(
        "landed_at", F.lit("2026-01-02T00:00:00Z").try_cast("timestamp"))


def test_edge_rows_through_all_layers(spark, edge_raw):
    bronze = to_bronze(edge_raw, at=AT)
    assert bronze.count() == 16
    silver = to_silver(bronze, at=AT)
    assert silver.count() == 8
    gold = {(r["machine_id"], r["hour"]): r for r in to_gold(silver, at=AT).collect()}
    assert len(gold) == 5
    h0, h1 = dt.datetime(2026, 1, 1, 0), dt.datetime(2026, 1, 1, 1)
    a0 = gold[("A", h0)]
    assert (a0.avg_temp, a0.max_temp, a0.avg_vibration, a0.avg_pressure) == (100.0, 150.0, 3.0, 5.0)
    assert (a0.reading_count, a0.error_count, a0.anomaly_flag) == (3, 1, False)
    a1 = gold[("A", h1)]
    assert (a1.avg_temp, a1.avg_vibration, a1.error_count, a1.anomaly_flag) == (150.01, None, 0, True)
    b0 = gold[("B", h0)]
    assert (b0.avg_temp, b0.max_temp, b0.avg_vibration, b0.reading_count) == (130.0, 200.0, 2.5, 2)
    assert b0.anomaly_flag
    c = gold[("C", None)]
    assert (c.avg_temp, c.avg_vibration, c.avg_pressure, c.reading_count, c.error_count) == (
        72.0, 1.5, 5.0, 1, 1)
    d = gold[("D", h0)]
    assert math.isnan(d.avg_temp) and math.isnan(d.max_temp) and d.anomaly_flag


def test_survivor_is_newest_landing(spark, edge_raw):
    newer = edge_raw.where(F.col("machine_id") == "B").withColumn(
        "temperature_celsius", F.lit("10.0")).withColumn(
        "landed_at", F.lit("2026-01-03T00:00:00Z").try_cast("timestamp"))
    silver = to_silver(to_bronze(edge_raw.unionByName(newer), at=AT), at=AT)
    temps = {r["temperature_celsius"] for r in silver.where("machine_id = 'B'").collect()}
    assert temps == {10.0}


def test_pipeline_reruns_grow_bronze_only(spark, edge_raw, scratch_dir):
    root = os.path.join(scratch_dir, "pipeline")
    paths = [f"{root}/bronze", f"{root}/silver", f"{root}/gold"]
    first = {r["layer"]: r for r in run_pipeline(spark, edge_raw, *paths, at=AT).collect()}
    second = {r["layer"]: r for r in run_pipeline(spark, edge_raw, *paths, at=AT).collect()}
    assert first["bronze"].table_rows == 16 and second["bronze"].table_rows == 32
    assert second["bronze"].rows_written == 16
    assert first["silver"].table_rows == second["silver"].table_rows == 8
    assert first["gold"].table_rows == second["gold"].table_rows == 5


def test_blank_location_refused_before_io(spark, edge_raw, scratch_dir):
    with pytest.raises(ValueError):
        run_pipeline(spark, edge_raw, f"{scratch_dir}/b", " ", f"{scratch_dir}/g")
    assert not os.path.exists(f"{scratch_dir}/b")


def test_schema_drift_refused(spark, edge_raw, scratch_dir):
    path = f"{scratch_dir}/drift-bronze"
    bronze = to_bronze(edge_raw, at=AT)
    assert append_table(bronze, path) == 16
    with pytest.raises(SchemaDriftError):
        append_table(bronze.withColumn("extra", F.lit(1)), path)
    with pytest.raises(SchemaDriftError):
        append_table(bronze.drop("status"), path)
    with pytest.raises(SchemaDriftError):
        overwrite_table(bronze.withColumn("landed_at", F.lit("x")), path, replace_schema=False)
    assert read_table(spark, path).count() == 16


def test_overwrite_of_own_input_is_safe(spark, edge_raw, scratch_dir):
    path = f"{scratch_dir}/self-overwrite"
    overwrite_table(to_bronze(edge_raw, at=AT), path)
    stored = read_table(spark, path)
    overwrite_table(stored.where("machine_id = 'A'"), path)
    assert read_table(spark, path).count() == 7


CASES = [
    ("bronze_ingest", medallion.bronze_ingest, medallion_sql.BRONZE_ROWS_SQL),
    ("silver_clean", medallion.silver_clean, medallion_sql.SILVER_ROWS_SQL),
    ("gold_hourly", medallion.gold_hourly, medallion_sql.GOLD_HOURLY_SQL),
    ("layer_counts", medallion.layer_counts, medallion_sql.LAYER_COUNTS_SQL),
    ("medallion_end_to_end", medallion.medallion_end_to_end, medallion_sql.MEDALLION_COUNTS_SQL),
]


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_jobs_match_duckdb(spark, data, name, job, sql):
    d = data_dir(data)
    assert_same_rows(job(spark, d), sql, d)


def test_copies_are_sorted_only_after_the_shuffle(spark):
    rows = spark.range(100).selectExpr("id % 9 as k", "id as v")
    newest = deduplicate(rows, ["k"], ["v"])
    assert newest._jdf.queryExecution().executedPlan().toString().count("Sort [") == 1
    assert {tuple(r) for r in newest.collect()} == {(v % 9, v) for v in range(91, 100)}
