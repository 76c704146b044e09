"""Whether service work helps: a machine's readings before an order against those after the work."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.parsing import is_finite, strip_whitespace
from millrace.plans.incremental import silver_upsert
from millrace.sources.inputs import load


def service_effects(orders: DataFrame, machines: DataFrame, readings: DataFrame) -> DataFrame:
    """One row per finished order of a registered machine, with both days' readings.

    ``_before`` covers the 24 hours up to the order's opening and ``_after``
    those from its closing.  Readings meet orders by machine and date, so no
    reading is compared with orders of other days.  A reading counts for every
    order whose day it lies in; an order without readings has counts of 0.
    """
    done = (orders.where(F.col("closed_at") >= F.col("opened_at"))
            .select("order_id", F.upper(strip_whitespace("machine_id")).alias("machine_id"),
                    F.upper(strip_whitespace("kind")).alias("kind"), "opened_at", "closed_at")
            .join(machines.select("machine_id"), "machine_id", "left_semi"))
    day = F.expr("interval 24 hours")
    sides = done.select("order_id", "machine_id", F.inline(F.array(
        F.struct(F.lit(True).alias("before"), (F.col("opened_at") - day).alias("start"), F.col("opened_at").alias("end")),
        F.struct(F.lit(False).alias("before"), F.col("closed_at").alias("start"), (F.col("closed_at") + day).alias("end")))))
    dated = sides.withColumn("date", F.explode(F.sequence(F.to_date("start"), F.to_date("end"))))
    t, vibration = F.col("temperature_celsius"), F.col("vibration_ms2")
    seen = readings.where("timestamp is not null").select(
        "machine_id", F.to_date("timestamp").alias("date"), "timestamp", (F.col("status") == "ERROR").alias("error"),
        F.when(is_finite(t), t).alias("t"), F.when(is_finite(vibration), vibration).alias("vibration"))
    within = seen.join(dated, ["machine_id", "date"]).where("timestamp >= start and timestamp < end")

    def only(value: str, before: bool) -> Column:
        return F.when(F.col("before") == before, F.col(value))

    measures = []
    for name, before in (("before", True), ("after", False)):
        median = F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY CASE WHEN before = {before} THEN t END)")
        measures += [F.count_if(F.col("before") == before).alias(f"readings_{name}"),
                     F.count_if(only("error", before)).alias(f"errors_{name}"), median.alias(f"median_temp_{name}"),
                     F.avg(only("vibration", before)).alias(f"avg_vibration_{name}")]
    found = done.join(within.groupBy("order_id").agg(*measures), "order_id", "left")

    def both(column: str) -> list[str]:
        return [f"{column}_before", f"{column}_after"]

    rates = [(F.col(f"errors_{side}") / F.nullif(F.col(f"readings_{side}"), F.lit(0))).alias(f"error_rate_{side}")
             for side in ("before", "after")]
    return found.select("order_id", "machine_id", "kind", *[F.coalesce(c, F.lit(0)).alias(c) for c in both("readings")], *rates,
                        *both("median_temp"), *both("avg_vibration"))


def service_effect_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Errors, temperature and vibration in the day before each service order and in the day after the work."""
    readings = silver_upsert(spark, tables_dir)
    return service_effects(load(spark, tables_dir, "service_orders"), load(spark, tables_dir, "machines"), readings)
