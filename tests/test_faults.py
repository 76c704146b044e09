"""Sampling and fault injection laws; CSV landing round trips."""

import os

import pytest
from pyspark.sql import functions as F

from millrace.operators.sampling import inject_duplicates, sample_rows, sample_size
from millrace.plans import faults, faults_sql
from millrace.sources.csv import read_raw_csv, write_raw_csv
from millrace.sources.inputs import load
from tests.support import assert_same_rows, data_dir, rows_of, spark_rows

KEY = ["machine_id", "timestamp"]


def test_sample_size_rounds_half_up():
    assert sample_size(10, fraction=0.25) == 3
    assert sample_size(10, fraction=0.15) == 2
    assert sample_size(2217, fraction=0.1) == 222
    assert sample_size(5, n=9) == 5


def test_sample_is_repeatable_nested_and_exact(spark):
    cur = load(spark, data_dir("odd"), "curated_readings")
    n = cur.count()
    big = sample_rows(cur, KEY, 21, fraction=0.1)
    again = sample_rows(cur.repartition(7).orderBy(F.rand(3)), KEY, 21, fraction=0.1)
    small = sample_rows(cur.coalesce(1), KEY, 21, n=100)
    other = sample_rows(cur, KEY, 22, n=100)
    assert big.count() == sample_size(n, fraction=0.1)
    assert big.exceptAll(again).count() == 0 and again.exceptAll(big).count() == 0
    assert small.count() == 100 and small.exceptAll(big).count() == 0
    assert other.exceptAll(small).count() > 0


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_injection_laws(spark, data):
    d = data_dir(data)
    cur = load(spark, d, "curated_readings")
    n = cur.count()
    nulled = faults.inject_nulls_job(spark, d)
    assert nulled.count() == n
    before = cur.where("temperature_celsius IS NULL").count()
    after = nulled.where("temperature_celsius IS NULL").count()
    k = sample_size(n, fraction=0.03)
    assert k - before <= after - before <= k
    dup = faults.inject_duplicates_job(spark, d)
    assert dup.count() == n + sample_size(n, fraction=0.01)
    copies = dup.where("copy_no = 1").drop("copy_no")
    assert copies.exceptAll(cur).count() == 0
    hit = faults.inject_outliers_job(spark, d)
    assert hit.count() == n
    assert hit.where("temperature_celsius = 200.0").count() >= sample_size(n, fraction=0.002)
    assert hit.drop("temperature_celsius").exceptAll(cur.drop("temperature_celsius")).count() == 0


def test_chain_shape(spark):
    d = data_dir("sf0.001")
    cur = load(spark, d, "curated_readings")
    n = cur.count()
    chain = faults.fault_injection_chain(spark, d)
    assert chain.count() == n + sample_size(n, fraction=0.01)
    originals = chain.where("copy_no = 0").select("machine_id", "timestamp", "pressure_bar", "status",
                                                  "source_file")
    assert originals.exceptAll(cur.select(*originals.columns)).count() == 0
    hot = "temperature_celsius = 200.0"
    # Outliers come last, so they outnumber the readings that already had the value and were not blanked.
    planted = chain.where(hot).count() - cur.where(hot).count()
    assert 0.5 * sample_size(n, fraction=0.002) <= planted <= sample_size(n, fraction=0.002) + 1


def test_stress_test_loses_blanked_keys(spark):
    d = data_dir("sf0.001")
    out = faults.cleaning_stress_test(spark, d)
    counts = {r["outcome"]: r["count"] for r in out.groupBy("outcome").count().collect()}
    truth = load(spark, d, "curated_readings").where("timestamp IS NOT NULL").count()
    assert sum(counts.values()) == truth
    assert counts.get("lost", 0) >= 1 and counts.get("kept", 0) > counts.get("changed", 0)


def test_csv_round_trip_of_awkward_text(spark, scratch_dir):
    # Made-up text values with separators, quotes, line breaks and padding.
    rows = [("a,b", 'say "hi"', "line1\nline2", "  padded  ", "\ttab", ""),
            (None, "x", "", " ", "y", None)]
    cols = ["machine_id", "timestamp", "temperature_celsius", "vibration_ms2", "pressure_bar", "status"]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in cols))
    path = os.path.join(scratch_dir, "awkward-csv")
    assert write_raw_csv(df, path) == 2
    back = read_raw_csv(spark, path, cols)
    want = [tuple(None if v == "" else v for v in r) for r in rows]
    assert sorted(map(str, [tuple(r) for r in back.collect()])) == sorted(map(str, want))


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", ["csv_landing_export", "format_readings"])
def test_text_jobs_match_duckdb(spark, data, name):
    d = data_dir(data)
    assert_same_rows(getattr(faults, name)(spark, d), getattr(faults_sql, name.upper() + "_SQL"), d)


def test_duplicates_marked(spark):
    df = spark.createDataFrame([(str(i), i) for i in range(50)], "machine_id string, timestamp int")
    out = inject_duplicates(df, KEY, n=5, seed=1)
    assert out.count() == 55 and out.where("copy_no = 1").count() == 5
    assert rows_of(spark_rows(out.where("copy_no = 0").drop("copy_no"))) == rows_of(spark_rows(df))
