"""Correction history, settling times, alarms and survival equal independent statements and loops."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from millrace.plans.alarms import lasting_alarms, temperature_alarms
from millrace.plans.alarms_sql import TEMPERATURE_ALARMS_SQL
from millrace.plans.history import KEY, VALUES, gold_settling_times, reading_history, silver_history
from millrace.plans.history_sql import GOLD_SETTLING_TIMES_SQL, SILVER_HISTORY_SQL
from millrace.plans.medallion import to_bronze, to_silver
from millrace.plans.repairs import repair_free_survival, survival_by_model
from millrace.plans.repairs_sql import REPAIR_FREE_SURVIVAL_SQL
from millrace.sources.inputs import load
from tests.support import assert_same_rows, data_dir, rows_of, same_rows, spark_rows


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
@pytest.mark.parametrize("job, sql", [
    (silver_history, SILVER_HISTORY_SQL), (gold_settling_times, GOLD_SETTLING_TIMES_SQL),
    (temperature_alarms, TEMPERATURE_ALARMS_SQL), (repair_free_survival, REPAIR_FREE_SURVIVAL_SQL)])
def test_job_matches_duckdb(spark, data, job, sql):
    assert_same_rows(job(spark, data_dir(data)), sql, data_dir(data))


@pytest.mark.parametrize("instant", ["2026-01-03T05:00:00Z", "2026-01-20T12:00:00Z", "2030-01-01T00:00:00Z"])
def test_history_gives_silver_as_known_at_an_instant(spark, instant):
    raw = load(spark, data_dir("odd"), "raw_readings")
    at = F.lit(instant).cast("timestamp")
    held = reading_history(raw).where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))
    silver = to_silver(to_bronze(raw.where(F.col("landed_at") <= at), at=instant), at=instant)
    sides = [rows_of(spark_rows(rows.select(*KEY, *VALUES))) for rows in (held, silver)]
    assert sides[0] and same_rows(*sides) == ([], [])


def test_alarms_equal_a_loop_over_readings(spark):
    random = np.random.default_rng(4)
    start = dt.datetime(2026, 1, 1)
    # Invented temperatures around both limits, over days with and without readings.
    rows = [(f"M{k % 3}", start + dt.timedelta(hours=int(k + 30 * (k // 200))), float(random.choice(
        [100, 119.9, 120, 135, 150, 150.1, 180, math.nan]))) for k in range(900)]
    want, on = [], {}
    for machine, time, t in sorted(rows, key=lambda r: r[:2]):
        if math.isnan(t):
            continue
        if machine in on and t < 120:
            on.pop(machine)[1] = time
        elif t > 150:
            if machine not in on:
                on[machine] = [time, None, t, 0]
                want.append((machine, on[machine]))
            on[machine][2:] = max(t, on[machine][2]), on[machine][3] + 1
    table = spark.createDataFrame(rows, "machine_id string, timestamp timestamp, temperature_celsius double")
    found = {tuple(r) for r in lasting_alarms(table).collect()}
    assert len(want) > 50 and found == {(m, *alarm) for m, alarm in want}


def test_survival_of_a_small_fleet(spark):
    day = [dt.datetime(2026, 1, 1) + dt.timedelta(days=k) for k in range(11)]
    machines = spark.createDataFrame([("A", "x", None, None), ("B", "x", day[4], None), ("C", "x", None, day[5]), ("D", None, None, None)],
                                     "machine_id string, model string, installed_at timestamp, retired_at timestamp")
    # Invented orders: A fails after 3 days and after 3 more; its last 4 days, B's 6 and C's 5 are unfinished.
    orders = spark.createDataFrame([("a ", "repair", day[3]), ("A", "REPAIR", day[6]), ("A", "REPAIR", day[6]), ("B", "INSPECTION", day[6])],
                                   "machine_id string, kind string, opened_at timestamp")
    found = survival_by_model(orders, machines, "2026-01-01T00:00:00Z", "2026-01-11T00:00:00Z").collect()
    assert [tuple(r) for r in found] == [("x", 3, 5, 2, pytest.approx(0.6))]
