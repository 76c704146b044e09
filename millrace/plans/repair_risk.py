"""Risk scores of machine-hours held against the repairs that followed."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.functions.parsing import is_finite
from millrace.functions.time import time_bucket
from millrace.operators.ranking import even_groups
from millrace.plans.medallion import to_bronze, to_silver
from millrace.plans.models import error_risk_classifier
from millrace.plans.params import RUN_AT, SNAPSHOT_END
from millrace.plans.repairs import hours_before, logged_repairs
from millrace.session import Scratch, materialise, use_utc
from millrace.sources.inputs import load

JANUARY = ("2026-01-01T00:00:00Z", "2026-02-01T00:00:00Z")
#: December hours that end by then have had a full day for a repair to follow.
LEARN_UNTIL = "2025-12-31T00:00:00Z"
#: Temperatures are counted in degrees above this level.
_WARM = 80.0


def _instant(text: str) -> Column:
    return F.lit(text).cast("timestamp")


def _followed(hours: DataFrame, repairs: DataFrame) -> DataFrame:
    """Add ``followed``: a repair was opened within a day after the hour's end."""
    before = hours_before(repairs).select("machine_id", "hour").distinct().withColumn("followed", F.lit(True))
    return hours.join(before, ["machine_id", "hour"], "left").withColumn("followed", F.coalesce("followed", F.lit(False)))


def repair_lift(risks: DataFrame, repairs: DataFrame) -> DataFrame:
    """Per decile of falling ``risk``: machine-hours, mean risk and how many a repair followed.

    ``lift`` is the decile's share of followed hours over that of all hours.
    """
    with Scratch(risks.sparkSession) as scratch:
        scored = scratch.write(_followed(risks, repairs), "scored")
        order = [-F.col("risk"), F.xxhash64("machine_id", "hour"), F.col("machine_id"), F.col("hour")]
        deciles = even_groups(scored, order, 10, "decile", scratch).groupBy("decile").agg(
            F.count(F.lit(1)).alias("machine_hours"), F.avg("risk").alias("mean_risk"),
            F.count_if("followed").alias("followed"))
        rate = F.col("followed") / F.col("machine_hours")
        everything = Window.partitionBy()  # ten rows
        overall = F.sum("followed").over(everything) / F.sum("machine_hours").over(everything)
        return materialise(
            deciles.withColumns({"repair_rate": rate, "overall": overall})
            .withColumn("lift", F.col("repair_rate") / F.nullif("overall", F.lit(0.0))).drop("overall"), "repair-lift")


def error_risk_repair_lift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often a repair followed January's machine-hours, by decile of their predicted error risk."""
    use_utc(spark)
    machines = load(spark, tables_dir, "machines")
    risks = (error_risk_classifier(spark, tables_dir).where(F.col("hour") < _instant(JANUARY[1]))
             .join(machines.select("machine_id"), "machine_id", "left_semi")
             .select("machine_id", "hour", F.col("p_error_next_hour").alias("risk")))
    return repair_lift(risks, logged_repairs(load(spark, tables_dir, "service_orders"), machines))


SIGNS = ["warm", "warmest", "hot_share", "error_share", "silent"]


def machine_hour_signs(silver: DataFrame) -> DataFrame:
    """What each machine-hour and the 23 hours before it show of trouble.

    ``warm`` is how far the median temperature lies above normal, which single
    faulty values do not move, and ``warmest`` its maximum over the day;
    ``hot_share`` and ``error_share`` are shares of overheated and of ERROR
    readings, ``silent`` that of hours without readings.  Nothing later than
    the hour enters.
    """
    t = F.col("temperature_celsius")
    hourly = (silver.where("timestamp is not null").groupBy("machine_id", time_bucket("timestamp", "hour").alias("hour")).agg(
        F.median(F.when(is_finite(t), t)).alias("median"), F.avg((t > 150).cast("int")).alias("hot_share"),
        F.count_if(F.col("status") == "ERROR").alias("errors"), F.count(F.lit(1)).alias("readings")))
    day = Window.partitionBy("machine_id").orderBy(F.unix_seconds("hour")).rangeBetween(-23 * 3600, 0)
    warm = F.greatest(F.lit(0.0), F.least(F.lit(150.0), F.coalesce("median", F.lit(_WARM))) - _WARM) / 10
    return hourly.withColumn("warm", warm).select(
        "machine_id", "hour", "warm", F.max("warm").over(day).alias("warmest"), "hot_share",
        (F.sum("errors").over(day) / F.sum("readings").over(day)).alias("error_share"),
        (1 - F.count(F.lit(1)).over(day) / 24).alias("silent"))


def repair_risks(silver: DataFrame, repairs: DataFrame, learn_until: str, start: str, end: str) -> DataFrame:
    """Probability that a repair follows within a day, for each machine-hour from ``start`` up to ``end``.

    The model learns from hours that end by ``learn_until`` and from repairs
    opened less than a day later, so it knows nothing of the scored months.
    Without a single repair to learn from every risk is 0.
    """
    with Scratch(silver.sparkSession) as scratch:
        signs = scratch.write(machine_hour_signs(silver), "signs")
        hour_end = F.col("hour") + F.expr("interval 1 hour")
        known = _followed(signs.where(hour_end <= _instant(learn_until)),
                          repairs.where(F.col("opened_at") < _instant(learn_until) + F.expr("interval 1 day")))
        known = VectorAssembler(inputCols=SIGNS, outputCol="features").transform(
            known.withColumn("label", F.col("followed").cast("double")))
        risk = F.lit(0.0)
        if not known.where("followed").isEmpty():
            model = LogisticRegression(regParam=1e-4, maxIter=100).fit(known)
            margin = F.lit(model.intercept)
            for weight, sign in zip(model.coefficients.toArray(), SIGNS):
                margin = margin + F.lit(float(weight)) * F.col(sign)
            risk = 1 / (1 + F.exp(-margin))
        scored = signs.where((F.col("hour") >= _instant(start)) & (F.col("hour") < _instant(end)))
        return materialise(_followed(scored, repairs).select("machine_id", "hour", risk.alias("risk"), "followed"), "repair-risks")


def repair_risk_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Risk of a repair within a day for January's machine-hours, learnt from December's."""
    use_utc(spark)
    machines = load(spark, tables_dir, "machines")
    january = to_silver(to_bronze(load(spark, tables_dir, "raw_readings"), at=RUN_AT), at=RUN_AT)
    december = load(spark, tables_dir, "curated_readings").where(F.col("timestamp") < _instant(SNAPSHOT_END))
    columns = ["machine_id", "timestamp", "temperature_celsius", "status"]
    silver = (december.select(*columns).unionByName(january.where(F.col("timestamp") >= _instant(SNAPSHOT_END)).select(*columns))
              .join(machines.select("machine_id"), "machine_id", "left_semi"))
    return repair_risks(silver, logged_repairs(load(spark, tables_dir, "service_orders"), machines), LEARN_UNTIL, *JANUARY)
