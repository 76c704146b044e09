"""What the repairs that technicians logged say about warnings, wear and early signs of failure."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.functions.parsing import strip_whitespace
from millrace.plans.incremental import silver_upsert
from millrace.plans.medallion import to_gold
from millrace.plans.params import LANDING_END, RUN_AT, SNAPSHOT_START
from millrace.session import use_utc
from millrace.sources.inputs import load

#: A repair belongs to the hours that ended less than so many hours before it was opened.
LEAD_HOURS = 24


def logged_repairs(orders: DataFrame, machines: DataFrame) -> DataFrame:
    """``machine_id`` and ``opened_at`` of the repairs of registered machines; double entries count once."""
    return (orders.where(F.upper(strip_whitespace("kind")) == "REPAIR")
            .select(F.upper(strip_whitespace("machine_id")).alias("machine_id"), "opened_at").distinct()
            .join(machines.select("machine_id"), "machine_id", "left_semi"))


def hours_before(repairs: DataFrame, hours: int = LEAD_HOURS) -> DataFrame:
    """Adds each of the ``hours`` full hours before a repair as a row of its own.

    Repairs can then be joined to machine-hours by equality.
    """
    back = F.explode(F.sequence(F.lit(1), F.lit(hours)))
    return (repairs.select("*", back.alias("_back"))
            .withColumn("hour", F.date_trunc("hour", "opened_at") - F.make_dt_interval(hours=F.col("_back")))
            .drop("_back"))


def warning_scores(gold: DataFrame, orders: DataFrame, machines: DataFrame) -> DataFrame:
    """Per machine model: repairs that a flagged hour announced, how early, and false warnings."""
    flagged = (gold.where("hour is not null").join(machines.select("machine_id"), "machine_id", "left_semi")
               .select("machine_id", "hour", "anomaly_flag"))
    before = hours_before(logged_repairs(orders, machines))
    first_end = F.min(F.when(F.col("anomaly_flag"), F.col("hour"))) + F.expr("interval 1 hour")
    lead = (F.unix_micros("opened_at") - F.unix_micros("first_end")) / 3.6e9
    announced = (
        before.join(flagged, ["machine_id", "hour"], "left").groupBy("machine_id", "opened_at")
        .agg(F.count("anomaly_flag").alias("hours"), first_end.alias("first_end"))
        .groupBy("machine_id").agg(
            F.count(F.lit(1)).alias("repairs"), F.count("first_end").alias("warned"),
            F.count_if(F.col("hours") == 0).alias("unseen"), F.sum(lead).alias("lead")))
    repaired = before.select("machine_id", "hour").distinct().withColumn("repaired", F.lit(True))
    warnings = (
        flagged.where("anomaly_flag").join(repaired, ["machine_id", "hour"], "left")
        .groupBy("machine_id").agg(F.count(F.lit(1)).alias("warnings"),
                                   F.count_if(F.col("repaired").isNull()).alias("false_warnings")))

    def total(name: str) -> F.Column:
        return F.coalesce(F.sum(name), F.lit(0)).alias(name)

    return (machines.select("machine_id", "model").join(announced, "machine_id", "left")
            .join(warnings, "machine_id", "left").groupBy("model")
            .agg(total("repairs"), total("warned"), total("unseen"),
                 (F.sum("lead") / F.nullif(F.sum("warned"), F.lit(0))).alias("mean_lead_hours"),
                 total("warnings"), total("false_warnings")))


def repair_warning_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well the overheating flag of December and January announced repairs, per model."""
    gold = to_gold(silver_upsert(spark, tables_dir), at=RUN_AT)
    return warning_scores(gold, load(spark, tables_dir, "service_orders"), load(spark, tables_dir, "machines"))


def survival_by_model(orders: DataFrame, machines: DataFrame, start: str, end: str) -> DataFrame:
    """Per model and number of days: how many machines run that long without repair (Kaplan-Meier).

    A machine is watched from ``start`` or its installation to ``end`` or its
    retirement.  Each repair ends a spell and begins the next; the last spell
    is unfinished and counts as at risk for as long as it lasted.
    """
    begun = F.greatest(F.lit(start).cast("timestamp"), "installed_at")
    ended = F.least(F.lit(end).cast("timestamp"), "retired_at")
    watched = machines.select("machine_id", "model", begun.alias("begun"), ended.alias("ended")).where("begun < ended")
    repaired = (logged_repairs(orders, machines).join(watched, "machine_id")
                .where("opened_at > begun and opened_at < ended").withColumn("begun", F.col("opened_at")).drop("opened_at"))
    next_repair = F.lead("begun").over(Window.partitionBy("machine_id").orderBy("begun"))
    spells = watched.unionByName(repaired).withColumn("repair", next_repair)
    lasted = F.unix_micros(F.coalesce("repair", "ended")) - F.unix_micros("begun")
    by_days = spells.groupBy("model", F.floor(lasted / 86_400_000_000).alias("days")).agg(
        F.count("repair").alias("repairs"), F.count(F.lit(1)).alias("spells"))
    longer = Window.partitionBy("model").orderBy(F.desc("days"))
    shorter = Window.partitionBy("model").orderBy("days")
    return (by_days.withColumn("at_risk", F.sum("spells").over(longer)).where("repairs > 0")
            .withColumn("survival", F.product(1 - F.col("repairs") / F.col("at_risk")).over(shorter))
            .select("model", "days", "at_risk", "repairs", "survival"))


def repair_free_survival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability per model that a machine runs a number of days without repair, December and January."""
    use_utc(spark)
    return survival_by_model(load(spark, tables_dir, "service_orders"), load(spark, tables_dir, "machines"),
                             SNAPSHOT_START, LANDING_END)
