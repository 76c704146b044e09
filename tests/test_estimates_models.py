"""Sketch estimates within their stated bounds; models reach their defining properties."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from millrace.plans import estimates, estimates_sql
from millrace.sources.inputs import load
from tests.support import assert_same_rows, data_dir, spark_rows


@pytest.mark.parametrize("name", ["approx_distinct_machines", "approx_top_error_machines"])
def test_estimates_exact_at_small_scale(spark, name):
    d = data_dir("sf0.01")
    assert_same_rows(getattr(estimates, name)(spark, d), getattr(estimates_sql, name.upper() + "_SQL"), d)


def test_quantiles_within_rank_error(spark):
    d = data_dir("odd")
    got = {r["machine_id"]: r for r in estimates.approx_temperature_quantiles(spark, d).collect()}
    cur = spark_rows(load(spark, d, "curated_readings").select("machine_id", "temperature_celsius"))
    cur = cur[cur.temperature_celsius.notna() & ~np.isnan(cur.temperature_celsius.astype(float))]
    for machine, part in cur.groupby("machine_id"):
        values = np.sort(part.temperature_celsius.to_numpy(dtype=float))
        n = len(values)
        row = got[machine]
        assert row["n"] == n
        for name, p in (("q50", 0.5), ("q95", 0.95), ("q99", 0.99)):
            target = math.ceil(p * n)
            ranks = np.nonzero(values == row[name])[0] + 1
            assert len(ranks) and np.min(np.abs(ranks - target)) <= 0.01 * n + 1e-9


def test_sampled_means_within_bound(spark):
    d = data_dir("odd")
    est = spark_rows(estimates.approx_gold_from_sample(spark, d))
    cur = load(spark, d, "curated_readings")
    t = F.col("temperature_celsius")
    truth = spark_rows(cur.where(~F.isnan(t)).groupBy(
        "machine_id", F.date_trunc("hour", "timestamp").alias("hour")).agg(
        F.avg(t).alias("mu"), F.stddev_pop(t).alias("s")))
    merged = est.merge(truth, on=["machine_id", "hour"])
    big = merged[merged.sampled >= 30]
    if len(big):
        ok = (big.avg_temp_est - big.mu).abs() <= 3 * big.s / np.sqrt(big.sampled) + 1e-9
        assert ok.mean() >= 0.95
