"""Status patterns, daily courses and percentiles from summaries against plain computations."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from millrace.plans.incremental import silver_upsert
from millrace.plans.patterns import most_similar_days, status_patterns_before_repairs, unusual_day_courses
from millrace.plans.patterns_sql import STATUS_PATTERNS_BEFORE_REPAIRS_SQL
from millrace.plans.percentiles import gold_percentile_refresh, percentiles_by, temperature_summaries
from tests.support import assert_same_rows, data_dir


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_status_patterns_match_duckdb(spark, data):
    assert_same_rows(status_patterns_before_repairs(spark, data_dir(data)), STATUS_PATTERNS_BEFORE_REPAIRS_SQL, data_dir(data))


def _check_ranks(rows, values):
    """Each quantile lies within one percent of the values from its exact position."""
    for r in rows:
        found = np.sort(values[r["unit"], r["machine_id"], r["bucket"]])
        assert len(found) == r["n"]
        for name, p in (("q50", 0.5), ("q95", 0.95), ("q99", 0.99)):
            low, high = np.searchsorted(found, r[name], "left") + 1, np.searchsorted(found, r[name], "right")
            at, slack = math.ceil(p * len(found)), math.ceil(0.01 * len(found))
            assert low <= high and low - slack <= at <= high + slack, (r, at)


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_refreshed_percentiles_equal_silver(spark, data):
    rows = gold_percentile_refresh(spark, data_dir(data)).collect()
    silver = silver_upsert(spark, data_dir(data)).where("timestamp is not null and not isnan(temperature_celsius)")
    values = {}
    for unit in ("day", "week"):
        for r in silver.groupBy("machine_id", F.date_trunc(unit, "timestamp").alias("b")).agg(
                F.collect_list("temperature_celsius").alias("t")).collect():
            values[unit, r["machine_id"], r["b"]] = r["t"]
    assert len(rows) == len(values) > 0
    _check_ranks(rows, values)


def test_percentiles_of_a_busy_machine(spark):
    # Invented: 300,000 readings in one day, more than a sketch can hold.
    start = F.lit("2026-01-05T00:00:00Z").cast("timestamp")
    rows = spark.range(300_000).select(F.lit("M").alias("machine_id"), (start + F.make_dt_interval(secs=F.col("id") / 4)).alias("timestamp"),
                                       ((F.col("id") * 7_919) % 300_007).cast("double").alias("temperature_celsius"))
    found = percentiles_by(temperature_summaries(rows), "day").collect()
    _check_ranks(found, {("day", "M", found[0]["bucket"]): [r[0] for r in rows.select("temperature_celsius").collect()]})


def test_a_planted_course_stands_out(spark):
    random = np.random.default_rng(3)
    rows, courses = [], {}
    for day in range(12):
        # Invented days that warm up at noon; one warms up at night instead.
        shape = np.cos((np.arange(24) - (0 if day == 7 else 12)) * np.pi / 12) * 5 + 60 + 10 * day + random.normal(0, 0.3, 24)
        for hour, value in enumerate(shape):
            time = dt.datetime(2026, 1, 1 + day, hour)
            rows += [("M", time + dt.timedelta(minutes=m), float(value + d)) for m, d in ((0, 0), (10, 5), (20, -5))]
        courses[dt.date(2026, 1, 1 + day)] = shape
    rows += [("M", dt.datetime(2026, 1, 20, h), 50.0) for h in range(24)] + [("N", dt.datetime(2026, 1, 1, 5), 1.0), ("N", None, 1.0)]
    found = most_similar_days(spark.createDataFrame(rows, "machine_id string, timestamp timestamp, temperature_celsius double")).collect()
    assert {r["day"] for r in found} == set(courses)
    assert min(found, key=lambda r: r["similarity"])["day"] == dt.date(2026, 1, 8)
    for r in found:
        alike = {d: np.corrcoef(courses[r["day"]], c)[0, 1] for d, c in courses.items() if d != r["day"]}
        assert r["similarity"] == pytest.approx(max(alike.values())) == pytest.approx(alike[r["nearest_day"]])


def test_day_courses_run_on_odd_rows(spark):
    rows = unusual_day_courses(spark, data_dir("odd")).collect()
    assert rows and all(-1 <= r["similarity"] <= 1 and r["day"] != r["nearest_day"] for r in rows)
