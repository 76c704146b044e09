"""Incremental merges, refreshes and backfills equal full rebuilds."""

import pytest

from millrace.plans import incremental, incremental_sql
from millrace.plans.incremental import (
    cleaned_batch,
    merge_into_silver,
    read_silver_snapshot,
    write_silver_snapshot,
)
from millrace.sources.inputs import load
from tests.support import assert_same_rows, data_dir, rows_of, spark_rows

JOBS = ["silver_upsert", "gold_incremental_refresh", "gold_backfill_range",
        "silver_id_repair", "silver_rebuild_diff"]


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", JOBS)
def test_incremental_matches_duckdb(spark, data, name):
    d = data_dir(data)
    assert_same_rows(getattr(incremental, name)(spark, d),
                     getattr(incremental_sql, name.upper() + "_SQL"), d)


def test_merge_twice_changes_nothing(spark, scratch_dir):
    d = data_dir("sf0.001")
    path = f"{scratch_dir}/merge-twice"
    write_silver_snapshot(load(spark, d, "curated_readings"), path)
    batch = cleaned_batch(load(spark, d, "raw_readings"), "2026-02-06T00:00:00Z")
    merge_into_silver(spark, path, batch)
    once = spark_rows(read_silver_snapshot(spark, path))
    merge_into_silver(spark, path, batch)
    twice = spark_rows(read_silver_snapshot(spark, path))
    assert rows_of(once) == rows_of(twice)
