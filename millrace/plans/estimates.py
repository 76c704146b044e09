"""Fast approximate answers: mergeable sketches and seeded samples.

* distinct machines per site and hour with HyperLogLog sketches (exact
  below a few hundred distinct ids, and mergeable across hours or sites);
* per-machine temperature quantiles within a small rank error;
* machines with most errors, with counts;
* hourly means from a seeded 10% sample with a stated error bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.parsing import is_finite, parse_timestamp
from millrace.operators.sampling import sample_size, with_sample_flag
from millrace.session import use_utc
from millrace.sources.inputs import load

# log2 of the HLL sketch's bucket count: 4096 buckets, about 1.6% standard error.
HLL_LG_K = 12
# Rank accuracy of the quantile summaries: rank error about n / 1000.
QUANTILE_ACCURACY = 1000
SAMPLE_SEED = 21


def site_hour_sketches(raw: DataFrame, machines: DataFrame) -> DataFrame:
    """Per (site, UTC hour): an HLL sketch of the registered machine ids reporting."""
    ts = parse_timestamp("timestamp")
    rows = (raw.select("machine_id", ts.alias("ts")).where(F.col("ts").isNotNull())
            .join(machines.select("machine_id", "site"), "machine_id"))
    return rows.groupBy("site", F.date_trunc("hour", "ts").alias("hour")).agg(
        F.hll_sketch_agg("machine_id", HLL_LG_K).alias("sketch"))


def distinct_machines(raw: DataFrame, machines: DataFrame) -> DataFrame:
    sketches = site_hour_sketches(raw, machines)
    return sketches.select("site", "hour",
                           F.hll_sketch_estimate("sketch").cast("bigint").alias("machines_est"))


def approx_distinct_machines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct reporting machines per site and hour."""
    use_utc(spark)
    return distinct_machines(load(spark, tables_dir, "raw_readings"), load(spark, tables_dir, "machines"))


def quantiles(readings: DataFrame, probs: dict[str, float]) -> DataFrame:
    """Per machine over non-NaN temperatures: exact n and approximate quantiles."""
    t = F.col("temperature_celsius")
    kept = readings.where(t.isNotNull() & ~F.isnan(t))
    qs = F.percentile_approx(t, list(probs.values()), QUANTILE_ACCURACY)
    out = kept.groupBy("machine_id").agg(F.count(F.lit(1)).alias("n"), qs.alias("q"))
    return out.select("machine_id", "n", *[F.col("q")[i].alias(name)
                                           for i, name in enumerate(probs)])


def approx_temperature_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate temperature median, 95th and 99th percentiles per machine."""
    use_utc(spark)
    return quantiles(load(spark, tables_dir, "curated_readings"),
                     {"q50": 0.50, "q95": 0.95, "q99": 0.99})


def top_error_machines(raw: DataFrame, k: int = 20, floor_share: float = 0.001) -> DataFrame:
    """The ``k`` machines with most exact-'ERROR' rows, among those above ``floor_share`` of all.

    Counts come from a partial and final hash aggregate; only the ``k`` best
    rows reach the driver-side limit.
    """
    errors = raw.where(F.col("machine_id").isNotNull() & (F.col("status") == "ERROR"))
    per_machine = errors.groupBy("machine_id").agg(F.count(F.lit(1)).alias("errors_est"))
    total = errors.count()
    floor = F.lit(total * floor_share)
    return (per_machine.where(F.col("errors_est") > floor)
            .orderBy(F.col("errors_est").desc(), F.col("machine_id")).limit(k))


def approx_top_error_machines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Machines with the most ERROR readings over all landed rows."""
    use_utc(spark)
    return top_error_machines(load(spark, tables_dir, "raw_readings"))


def sampled_hourly_means(silver: DataFrame, fraction: float = 0.10,
                         seed: int = SAMPLE_SEED) -> DataFrame:
    """Per (machine, hour) with a sampled row: sample size and mean of finite sampled temperatures.

    The error bound for a group with ``sampled`` rows and true standard
    deviation s is about 3 s / sqrt(sampled).
    """
    size = sample_size(silver.count(), fraction=fraction)
    flagged = with_sample_flag(silver, ["machine_id", "timestamp"], seed, size, "_picked")
    t = F.col("temperature_celsius")
    picked = flagged.where(F.col("_picked"))
    return picked.groupBy("machine_id", F.date_trunc("hour", "timestamp").alias("hour")).agg(
        F.count(F.lit(1)).alias("sampled"),
        F.avg(F.when(is_finite(t), t)).alias("avg_temp_est"))


def approx_gold_from_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly mean temperatures estimated from a seeded 10% sample of silver rows."""
    use_utc(spark)
    return sampled_hourly_means(load(spark, tables_dir, "curated_readings"))
