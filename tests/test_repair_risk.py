"""Repair risks look only backwards and rank well; deciles are even."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from millrace.operators.ranking import even_groups
from millrace.plans.repair_risk import error_risk_repair_lift, repair_lift, repair_risk_model, repair_risks
from millrace.session import Scratch
from millrace.sources.inputs import load
from tests.support import data_dir


@pytest.mark.parametrize("rows", [0, 7, 1_003])
def test_even_groups_follow_the_order(spark, rows):
    # Half of the values tie.
    table = spark.range(rows).withColumn("value", F.when(F.col("id") % 2 == 0, F.lit(-1)).otherwise(F.col("id") * 7 % 501))
    with Scratch(spark) as scratch:
        found = even_groups(table.repartition(5), [F.col("value"), F.col("id")], 10, "part", scratch).collect()
    ranked = sorted(found, key=lambda r: (r["value"], r["id"]))
    small, larger = divmod(rows, 10)
    want = [k + 1 for k in range(10) for _ in range(small + (k < larger))]
    assert [r["part"] for r in ranked] == want


def test_lift_of_a_known_ranking(spark):
    hours = [dt.datetime(2026, 1, 1, k) for k in range(24)]
    risks = spark.createDataFrame([("A", h, 0.9) for h in hours] + [("B", h, 0.1) for h in hours],
                                  "machine_id string, hour timestamp, risk double")
    # An invented repair at 04:30 follows the four full hours before it.
    repairs = spark.createDataFrame([("A", dt.datetime(2026, 1, 1, 4, 30))], "machine_id string, opened_at timestamp")
    rows = sorted(repair_lift(risks, repairs).collect())
    assert [r["machine_hours"] for r in rows] == [5] * 8 + [4] * 2
    assert sum(r["followed"] for r in rows) == sum(r["followed"] for r in rows[:5]) == 4
    assert sum(r["machine_hours"] * r["lift"] for r in rows) == pytest.approx(48)
    assert all(r["lift"] is None for r in repair_lift(risks, repairs.where("false")).collect())


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_lift_covers_every_hour(spark, data):
    rows = sorted(error_risk_repair_lift(spark, data_dir(data)).collect())
    assert [r["decile"] for r in rows] == list(range(1, 11))
    sizes, means = [r["machine_hours"] for r in rows], [r["mean_risk"] for r in rows]
    assert sizes == sorted(sizes, reverse=True) and sizes[0] - sizes[-1] <= 1
    assert means == sorted(means, reverse=True)
    risks = repair_risk_model(spark, data_dir(data))
    assert (sum(sizes), sum(r["followed"] for r in rows)) == (risks.count(), risks.where("followed").count())


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_riskiest_hours_are_followed_more_often(spark, data):
    rows = repair_risk_model(spark, data_dir(data)).toPandas()
    assert rows["risk"].between(0, 1).all()
    top = rows.nlargest(max(10, len(rows) // 1_000), "risk")
    assert top["followed"].mean() >= 2 * rows["followed"].mean() > 0


def test_later_readings_and_orders_change_no_risk(spark):
    silver = load(spark, data_dir("sf0.001"), "curated_readings")
    start = dt.datetime(2025, 12, 20)
    repairs = silver.where("status = 'ERROR'").groupBy("machine_id").agg(F.min("timestamp").alias("opened_at"))
    cut = "2025-12-24T12:00:00Z"
    later = F.col("timestamp") >= F.lit(cut).cast("timestamp")
    changed = silver.withColumn("temperature_celsius", F.when(later, 999.0).otherwise(F.col("temperature_celsius")))
    window = (str(start), str(start), cut)
    more = repairs.unionByName(silver.where(later).select("machine_id", F.col("timestamp").alias("opened_at")))
    before, after = ({(r["machine_id"], r["hour"]): r["risk"] for r in repair_risks(s, r, *window).collect()}
                     for s, r in ((silver, repairs), (changed, more)))
    assert before and before == pytest.approx(after)
