"""Reports over the curated silver snapshot (and the machine registry).

Each job reads ``curated_readings`` (one typed row per machine and reading
time) and answers one operational question: daily summaries, rollups,
status behaviour, reporting gaps, overheating and rolling statistics.
Per-machine time-ordered logic uses :mod:`millrace.operators.sequence`, so
a machine that reports far more often than others is spread over many
tasks by day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.functions.parsing import is_finite
from millrace.functions.time import time_bucket
from millrace.operators.grid import ticks_between, time_grid
from millrace.operators.metrics import ERROR_STATUS, OVERHEAT_THRESHOLD, gold_metrics
from millrace.operators.smoothing import ewma
from millrace.operators.sequence import (
    previous_row,
    running_sum,
    sessions,
)
from millrace.plans.medallion import to_gold
from millrace.plans.params import (
    AS_OF_INSTANT,
    LANDING_END,
    LANDING_START,
    RUN_AT,
    SNAPSHOT_END,
    SNAPSHOT_START,
)
from millrace.schemas import SNAPSHOT_COLUMNS
from millrace.session import use_utc
from millrace.sources.inputs import load

HOUR_US = 3_600_000_000
# Percentile levels are taken as multiples of 1/10000 so ranks are exact.
_RANK_DENOMINATOR = 10_000


def _instant(text: str):
    return F.lit(text).try_cast("timestamp")


def _curated(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return load(spark, tables_dir, "curated_readings")


def _timed(df: DataFrame) -> DataFrame:
    return df.where(F.col("timestamp").isNotNull())


def _is_error(status: str = "status"):
    return F.col(status) == F.lit(ERROR_STATUS)


# ---------------------------------------------------------------------------
# Summaries and rollups
# ---------------------------------------------------------------------------


def daily_summary(readings: DataFrame) -> DataFrame:
    """Per machine and UTC day: counts, temperature mean/min/max, errors, overheated hours.

    Aggregates to machine-hours first (partial and final hash aggregates),
    then to days, so the hour maxima for ``overheated_hours`` cost no extra
    pass over the readings.
    """
    hourly = (
        _timed(readings)
        .groupBy("machine_id", F.date_trunc("hour", "timestamp").alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum("temperature_celsius").alias("sum_t"),
            F.min("temperature_celsius").alias("min_t"),
            F.max("temperature_celsius").alias("max_t"),
            F.sum("vibration_ms2").alias("sum_v"),
            F.count("vibration_ms2").alias("n_v"),
            F.count_if(_is_error()).alias("errors"),
        )
    )
    return hourly.groupBy("machine_id", F.to_date("hour").alias("day")).agg(
        F.sum("n").alias("readings"),
        F.try_divide(F.sum("sum_t"), F.sum("n")).alias("avg_temp"),
        F.min("min_t").alias("min_temp"),
        F.max("max_t").alias("max_temp"),
        F.try_divide(F.sum("sum_v"), F.sum("n_v")).alias("avg_vibration"),
        F.sum("errors").cast("bigint").alias("error_count"),
        F.count_if(F.col("max_t") > F.lit(OVERHEAT_THRESHOLD)).cast("bigint").alias("overheated_hours"),
    )


def machine_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each machine's day: readings, temperature mean and extremes, errors, overheated hours."""
    return daily_summary(_curated(spark, tables_dir))


def site_rollup(readings: DataFrame, machines: DataFrame) -> DataFrame:
    """Hourly rollup by (site, machine), site subtotals and an all-sites total.

    Readings are first aggregated per (hour, machine) -- the only pass
    over the raw rows -- and the subtotals are rolled up from those partial
    sums, so the grouping-set expansion works on the small table.
    """
    registry = machines.select("machine_id", "site")
    per_machine = (
        _timed(readings)
        .groupBy(F.date_trunc("hour", "timestamp").alias("hour"), "machine_id")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(_is_error()).alias("errors"),
            F.sum("temperature_celsius").alias("sum_t"),
            F.max("temperature_celsius").alias("max_t"),
        )
        .join(registry, "machine_id", "left")
    )
    rolled = per_machine.rollup("hour", "site", "machine_id").agg(
        F.grouping_id().alias("gid"),
        F.sum("n").alias("readings"),
        F.sum("errors").cast("bigint").alias("error_count"),
        F.try_divide(F.sum("sum_t"), F.sum("n")).alias("avg_temp"),
        F.max("max_t").alias("max_temp"),
    )
    level = (F.when(F.col("gid") == 0, "machine").when(F.col("gid") == 1, "site")
             .when(F.col("gid") == 3, "all"))
    return rolled.where(F.col("gid").isin(0, 1, 3)).select(
        "hour", level.alias("level"), "site", "machine_id", "readings", "error_count",
        "avg_temp", "max_temp",
    )


def site_hourly_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly readings by site and machine with site subtotals and an hourly grand total."""
    return site_rollup(_curated(spark, tables_dir), load(spark, tables_dir, "machines"))


def daily_from_gold(gold: DataFrame) -> DataFrame:
    """Per machine and UTC day, rolled up from hourly gold rows (no rescan of silver).

    The day's mean temperature is the reading-weighted mean of the hourly
    means, equal to the mean over the day's readings.  NULL-hour groups have
    no day and are left out.
    """
    hourly = gold.where(F.col("hour").isNotNull())
    weighted = F.col("avg_temp") * F.col("reading_count")
    return hourly.groupBy("machine_id", F.to_date("hour").alias("day")).agg(
        F.count(F.lit(1)).alias("hours"),
        F.sum("reading_count").cast("bigint").alias("readings"),
        F.try_divide(F.sum(weighted), F.sum("reading_count")).alias("avg_temp"),
        F.max("max_temp").alias("max_temp"),
        F.sum("error_count").cast("bigint").alias("error_count"),
        F.count_if(F.col("anomaly_flag")).cast("bigint").alias("flagged_hours"))


def gold_daily_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily machine metrics rolled up from the hourly gold rows of the curated snapshot."""
    return daily_from_gold(to_gold(_curated(spark, tables_dir), at=RUN_AT))


def status_pivot(readings: DataFrame) -> DataFrame:
    """Per machine and day: readings per status, one column per expected status."""
    st = F.col("status")
    return _timed(readings).groupBy("machine_id", F.to_date("timestamp").alias("day")).agg(
        F.count_if(st == "OK").cast("bigint").alias("ok"),
        F.count_if(st == "WARN").cast("bigint").alias("warn"),
        F.count_if(st == "ERROR").cast("bigint").alias("error"),
        F.count_if(st.isNotNull() & ~st.isin("OK", "WARN", "ERROR")).cast("bigint").alias("other"),
        F.count_if(st.isNull()).cast("bigint").alias("missing"),
    )


def status_pivot_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily reading counts per status, unexpected spellings and NULL counted apart."""
    return status_pivot(_curated(spark, tables_dir))


def rollup_units(readings: DataFrame, units: tuple[str, ...] = ("minute", "hour", "day", "week"),
                 threshold: float = OVERHEAT_THRESHOLD) -> DataFrame:
    """Gold metrics per (unit, machine, bucket) for several time units in one aggregation.

    The readings are scanned once; each row is expanded to one copy per unit
    before the partial aggregate.
    """
    unit_names = F.array(*[F.lit(u) for u in units])
    bucket = F.coalesce(*[F.when(F.col("unit") == u, time_bucket("timestamp", u)) for u in units])
    expanded = readings.withColumn("unit", F.explode(unit_names)).withColumn("bucket", bucket)
    out = expanded.groupBy("unit", "machine_id", "bucket").agg(*gold_metrics())
    return out.withColumn("anomaly_flag", F.col("max_temp") > F.lit(threshold))


def rollup_by_time_unit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold's metrics per machine at minute, hour, day and week buckets."""
    return rollup_units(_curated(spark, tables_dir))


# ---------------------------------------------------------------------------
# Latest state
# ---------------------------------------------------------------------------


def latest_per_machine(readings: DataFrame) -> DataFrame:
    """Each machine's reading with the greatest timestamp (partial aggregation per machine)."""
    row = F.struct(*[F.col(c) for c in SNAPSHOT_COLUMNS])
    latest = _timed(readings).groupBy("machine_id").agg(
        F.max_by(row, F.col("timestamp")).alias("r"))
    return latest.select(*[F.col("r").getField(c).alias(c) for c in SNAPSHOT_COLUMNS])


def latest_reading_per_machine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each machine's last known reading and status."""
    return latest_per_machine(_curated(spark, tables_dir))


def state_as_of(readings: DataFrame, instant: str) -> DataFrame:
    """Each machine's last reading at or before ``instant`` with its age in whole seconds."""
    q = _instant(instant)
    before = readings.where(F.col("timestamp") <= q)
    latest = latest_per_machine(before)
    age = F.floor((F.unix_micros(q) - F.unix_micros("timestamp")) / F.lit(1_000_000))
    return latest.withColumn("age", age.cast("bigint"))


def as_of_machine_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each machine's state as of 2025-12-20T12:00:00 UTC."""
    return state_as_of(_curated(spark, tables_dir), AS_OF_INSTANT)


def top_error_days(readings: DataFrame, k: int = 10) -> DataFrame:
    """Per UTC day, the ``k`` machines with most errors (ties by machine id)."""
    daily = _timed(readings).groupBy(F.to_date("timestamp").alias("day"), "machine_id").agg(
        F.count_if(_is_error()).alias("errors"), F.count(F.lit(1)).alias("readings"))
    w = Window.partitionBy("day").orderBy(F.col("errors").desc(), F.col("machine_id").asc())
    ranked = daily.where(F.col("errors") > 0).withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select(
        "day", F.col("rank").cast("int"), "machine_id", F.col("errors").cast("bigint"),
        "readings", (F.col("errors") / F.col("readings")).alias("error_rate"))


def top_error_machines_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten machines with most errors each day."""
    return top_error_days(_curated(spark, tables_dir))


# ---------------------------------------------------------------------------
# Distributions
# ---------------------------------------------------------------------------


def exact_percentiles(readings: DataFrame, probs: dict[str, float]) -> DataFrame:
    """Nearest-rank percentiles per machine over non-NaN temperatures, exactly.

    Rows are first reduced to (machine, distinct value, count) by a partial
    aggregate.  Ranks are running counts over a machine's distinct values,
    computed per (machine, whole degree) and stitched across degrees, so no
    task ever holds a machine's whole range of values.
    """
    t = F.col("temperature_celsius")
    counts = readings.where(t.isNotNull() & ~F.isnan(t)).groupBy("machine_id", t.alias("v")).agg(
        F.count(F.lit(1)).alias("c"))
    degree = F.floor(F.least(F.greatest(F.col("v"), F.lit(-1e15)), F.lit(1e15)))
    ranked = running_sum(counts, ["machine_id"], ["v"], "c", "cum", bucket=degree)
    totals = counts.groupBy("machine_id").agg(F.sum("c").alias("n"))
    ranked = ranked.join(totals, "machine_id")
    aggs = []
    for name, p in probs.items():
        num = int(round(p * _RANK_DENOMINATOR))
        # ceil(p * n) in exact integer arithmetic.
        target = F.floor((F.lit(num) * F.col("n") + F.lit(_RANK_DENOMINATOR - 1))
                         / F.lit(_RANK_DENOMINATOR))
        hit = (F.col("cum") >= target) & (F.col("cum") - F.col("c") < target)
        aggs.append(F.max(F.when(hit, F.col("v"))).alias(name))
    return ranked.groupBy("machine_id").agg(F.max("n").cast("bigint").alias("n"), *aggs)


def exact_temperature_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact median, 95th and 99th temperature percentiles per machine."""
    return exact_percentiles(_curated(spark, tables_dir),
                             {"p50": 0.50, "p95": 0.95, "p99": 0.99})


def temperature_bins(readings: DataFrame, width: float = 10.0) -> DataFrame:
    """Daily reading counts per machine in fixed-width temperature bins."""
    t = F.col("temperature_celsius")
    kept = _timed(readings).where(is_finite(t))
    return kept.groupBy(
        "machine_id", F.to_date("timestamp").alias("day"),
        (F.floor(t / F.lit(width)) * F.lit(width)).cast("double").alias("bin_low"),
    ).agg(F.count(F.lit(1)).alias("readings"))


def temperature_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each machine's daily readings in ten-degree temperature bins."""
    return temperature_bins(_curated(spark, tables_dir))


def zscore_outliers(readings: DataFrame, limit: float = 3.0) -> DataFrame:
    """Readings more than ``limit`` sample standard deviations from their machine's mean."""
    t = F.col("temperature_celsius")
    finite = readings.where(is_finite(t))
    stats = finite.groupBy("machine_id").agg(F.avg(t).alias("mu"), F.stddev_samp(t).alias("sd"))
    scored = finite.join(stats, "machine_id").where(F.col("sd") > 0)
    z = (t - F.col("mu")) / F.col("sd")
    return scored.where(F.abs(t - F.col("mu")) > F.lit(limit) * F.col("sd")).select(
        "machine_id", "timestamp", "temperature_celsius", z.alias("z"))


def temperature_zscore_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings more than three standard deviations from their machine's mean."""
    return zscore_outliers(_curated(spark, tables_dir))


def crossings(readings: DataFrame, threshold: float = OVERHEAT_THRESHOLD) -> DataFrame:
    """Per machine and hour: readings strictly above ``threshold`` (NaN excluded)."""
    t = F.col("temperature_celsius")
    above = _timed(readings).where((t > F.lit(threshold)) & ~F.isnan(t))
    return above.groupBy("machine_id", F.date_trunc("hour", "timestamp").alias("hour")).agg(
        F.count(F.lit(1)).alias("above"), F.min("timestamp").alias("first_above"),
        F.max(t).alias("peak"))


def threshold_crossings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings above 150 degrees per machine and hour, with the first crossing."""
    return crossings(_curated(spark, tables_dir))


# ---------------------------------------------------------------------------
# Consecutive readings
# ---------------------------------------------------------------------------


def transitions(readings: DataFrame) -> DataFrame:
    """Status changes between consecutive readings, by (from, to) per machine."""
    paired = previous_row(_timed(readings), ["machine_id"], ["timestamp"], ["status"])
    changed = paired.where(F.col("prev_timestamp").isNotNull()
                           & ~F.col("prev_status").eqNullSafe(F.col("status")))
    return changed.groupBy("machine_id", F.col("prev_status").alias("from_status"),
                           F.col("status").alias("to_status")).agg(
        F.count(F.lit(1)).alias("transitions"), F.min("timestamp").alias("first_at"))


def status_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of status changes between consecutive readings of each machine."""
    return transitions(_curated(spark, tables_dir))


def durations(readings: DataFrame) -> DataFrame:
    """Time each machine held each status, a status lasting until the next reading."""
    paired = previous_row(_timed(readings), ["machine_id"], ["timestamp"], ["status"])
    held = paired.where(F.col("prev_timestamp").isNotNull())
    secs = (F.unix_micros("timestamp") - F.unix_micros("prev_timestamp")) / F.lit(1_000_000.0)
    return held.groupBy("machine_id", F.col("prev_status").alias("status")).agg(
        F.sum(secs).alias("seconds"), F.count(F.lit(1)).alias("spells"))


def status_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seconds each machine spent in each status."""
    return durations(_curated(spark, tables_dir))


def gaps(readings: DataFrame, machines: DataFrame, factor: float = 2.0) -> DataFrame:
    """Consecutive readings farther apart than ``factor`` times the machine's interval."""
    # The registry joins after the window; before it, all rows of a busy machine would share a partition.
    paired = previous_row(_timed(readings), ["machine_id"], ["timestamp"], []).where(
        F.col("prev_timestamp").isNotNull()).join(machines.select("machine_id", "interval_ms"), "machine_id")
    diff_us = F.unix_micros("timestamp") - F.unix_micros("prev_timestamp")
    step_us = F.col("interval_ms") * F.lit(1000)
    found = paired.where(diff_us > F.lit(factor) * step_us)
    return found.select(
        "machine_id", F.col("prev_timestamp").alias("gap_start"),
        F.col("timestamp").alias("gap_end"),
        (F.floor(diff_us / step_us) - F.lit(1)).cast("bigint").alias("missed"))


def reading_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reporting gaps longer than twice a machine's nominal interval."""
    return gaps(_curated(spark, tables_dir), load(spark, tables_dir, "machines"))


def uptime_by_day(readings: DataFrame, machines: DataFrame, factor: float = 2.0) -> DataFrame:
    """Per registry machine and UTC day: seconds reporting versus in outage.

    The time between consecutive readings counts as reporting when the gap
    is at most ``factor`` times the nominal interval, and as outage
    otherwise.  A gap crossing midnight is split exactly between the days
    it spans.  Time before the first and after the last reading is not
    counted.
    """
    start, end = F.unix_micros("prev_timestamp"), F.unix_micros("timestamp")
    spans = (previous_row(_timed(readings), ["machine_id"], ["timestamp"], []).where(F.col("prev_timestamp").isNotNull())
             .withColumn("day", F.explode(F.sequence(F.to_date("prev_timestamp"), F.to_date("timestamp")))))
    day_start = F.unix_micros(F.col("day").cast("timestamp"))
    inside = F.greatest(F.least(end, day_start + F.lit(86_400_000_000)) - F.greatest(start, day_start), F.lit(0))
    # A machine's gaps have few lengths, so summing by length leaves little to join with the registry.
    lengths = spans.groupBy("machine_id", "day", (end - start).alias("gap")).agg(F.sum(inside).alias("inside"))
    outage = F.col("gap") > F.lit(factor) * F.col("interval_ms") * F.lit(1000)

    def seconds(counts: Column) -> Column:
        return F.sum(F.when(counts, F.col("inside")).otherwise(0)) / 1e6

    out = lengths.join(machines.select("machine_id", "interval_ms"), "machine_id").groupBy("machine_id", "day").agg(
        seconds(~outage).alias("reporting_seconds"), seconds(outage).alias("outage_seconds"))
    total = F.col("reporting_seconds") + F.col("outage_seconds")
    return out.withColumn("uptime", F.when(total > 0, F.col("reporting_seconds") / total))


def machine_uptime_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily reporting versus outage time per registry machine over the curated readings."""
    return uptime_by_day(_curated(spark, tables_dir), load(spark, tables_dir, "machines"))


def outage_overlap(readings: DataFrame, machines: DataFrame) -> DataFrame:
    """Machines in an outage at once, per site and UTC hour that an outage touches.

    Many at once point to the site's network or power, one to the machine.
    ``machines`` counts the site's registered machines that had begun to
    report and had not yet stopped for good; ``most_since`` is the first
    instant at which ``most_at_once`` is reached.  Starts and ends of outages
    are summed by instant and then accumulated within the hour, so no outages
    are paired with each other.
    """
    hour_step = F.expr("interval 1 hour")
    sites = machines.select("machine_id", "site")
    last_instant = F.timestamp_micros(F.unix_micros("gap_end") - 1)
    hours = F.sequence(F.date_trunc("hour", "gap_start"), F.date_trunc("hour", last_instant), hour_step)
    pieces = (gaps(readings, machines).join(sites, "machine_id")
              .select("site", "machine_id", "gap_start", "gap_end", F.explode(hours).alias("hour")))
    out = pieces.groupBy("site", "hour").agg(F.count_distinct("machine_id").alias("machines_out"))

    edges = F.explode(F.array(
        F.struct(F.greatest("gap_start", "hour").alias("at"), F.lit(1).alias("step")),
        F.struct(F.col("gap_end").alias("at"), F.lit(-1).alias("step"))))
    within = Window.partitionBy("site", "hour").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    most = (
        pieces.select("site", "hour", edges.alias("edge")).where(F.col("edge.at") < F.col("hour") + hour_step)
        .groupBy("site", "hour", F.col("edge.at").alias("at")).agg(F.sum("edge.step").alias("step"))
        .withColumn("n", F.sum("step").over(within))
        .groupBy("site", "hour").agg(F.max("n").alias("most_at_once"),
                                     F.min_by("at", F.struct(-F.col("n"), "at")).alias("most_since")))

    spans = _timed(readings).groupBy("machine_id").agg(
        F.date_trunc("hour", F.min("timestamp")).alias("first"), F.date_trunc("hour", F.max("timestamp")).alias("last"))
    changes = F.explode(F.array(
        F.struct(F.col("first").alias("hour"), F.lit(1).alias("step")),
        F.struct((F.col("last") + hour_step).alias("hour"), F.lit(-1).alias("step"))))
    changed = (spans.join(sites, "machine_id").select("site", changes.alias("change"))
               .groupBy("site", F.col("change.hour").alias("hour")).agg(F.sum("change.step").alias("step")))
    so_far = Window.partitionBy("site").orderBy("hour").rowsBetween(Window.unboundedPreceding, 0)
    return (out.join(most, ["site", "hour"]).join(changed, ["site", "hour"], "full")
            .withColumn("machines", F.sum(F.coalesce("step", F.lit(0))).over(so_far))
            .where(F.col("machines_out").isNotNull())
            .select("site", "hour", "machines", "machines_out", "most_at_once", "most_since"))


def site_outage_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many machines of a site were in an outage at once, per hour."""
    return outage_overlap(_curated(spark, tables_dir), load(spark, tables_dir, "machines"))


def error_bursts(readings: DataFrame, max_gap_seconds: float = 600.0) -> DataFrame:
    """ERROR readings grouped into bursts separated by more than ``max_gap_seconds``."""
    errs = _timed(readings).where(_is_error())
    numbered = sessions(errs, ["machine_id"], "timestamp", max_gap_seconds, "burst_no")
    return numbered.groupBy("machine_id", "burst_no").agg(
        F.min("timestamp").alias("burst_start"), F.max("timestamp").alias("burst_end"),
        F.count(F.lit(1)).alias("errors")).drop("burst_no")


def error_burst_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bursts of ERROR readings at most ten minutes apart."""
    return error_bursts(_curated(spark, tables_dir))


def episodes(gold: DataFrame) -> DataFrame:
    """Runs of consecutive flagged hours per machine.

    Consecutive hours share ``hour_index - running_count``, so a running
    count per machine turns runs into plain groups.
    """
    flagged = gold.where(F.col("anomaly_flag") & F.col("hour").isNotNull()).withColumn("_one", F.lit(1))
    counted = running_sum(flagged, ["machine_id"], ["hour"], "_one", "_pos", unit="week")
    island = F.floor(F.unix_micros("hour") / F.lit(HOUR_US)) - F.col("_pos")
    return counted.groupBy("machine_id", island.alias("_island")).agg(
        F.min("hour").alias("first_hour"), F.max("hour").alias("last_hour"),
        F.count(F.lit(1)).alias("hours"), F.max("max_temp").alias("peak_temp"),
        F.sum("reading_count").cast("bigint").alias("readings")).drop("_island")


def overheat_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overheating episodes: consecutive flagged gold hours per machine."""
    return episodes(to_gold(_curated(spark, tables_dir), at=RUN_AT))


# ---------------------------------------------------------------------------
# Rolling and smoothed series
# ---------------------------------------------------------------------------


def trailing_hour_stats(readings: DataFrame) -> DataFrame:
    """Mean, max and count over each machine's readings in ``(t - 1h, t]``.

    A window is the part of the current minute up to ``t``, the 59 whole
    minutes before it, and the part of the minute before those that lies after
    ``t - 1h``.  The parts are running aggregates within one machine and
    minute, so the work grows with the readings and a busy machine spreads
    over many tasks.  For the oldest part every reading comes a second time,
    one hour later, as the moment it leaves the window.
    """
    minute_us = 60_000_000
    t = F.col("temperature_celsius")
    timed = _timed(readings).select("machine_id", "timestamp", "temperature_celsius",
                                    F.unix_micros("timestamp").alias("_us"))

    def minute(us: str) -> F.Column:
        return F.floor(F.col(us) / minute_us)

    whole = timed.groupBy("machine_id", minute("_us").alias("_minute")).agg(
        F.sum(t).alias("sum"), F.count(t).alias("known"), F.max(t).alias("max"), F.count(F.lit(1)).alias("n"))
    day = F.floor(F.col("_minute") / 1440)
    # The next day's first hour also looks back at this day's last.
    days = whole.withColumn("_day", day).withColumn("_own", F.lit(True)).unionByName(
        whole.where(F.col("_minute") % 1440 >= 1380).withColumn("_day", day + 1).withColumn("_own", F.lit(False)))
    before = Window.partitionBy("machine_id", "_day").orderBy("_minute").rangeBetween(-59, -1)
    middle = days.select("machine_id", "_minute", "_own", *[
        combine(c).over(before).alias(f"mid_{c}")
        for c, combine in (("sum", F.sum), ("known", F.sum), ("max", F.max), ("n", F.sum))]).where("_own").drop("_own")

    both = timed.withColumn("_leaves", F.lit(0)).unionByName(
        timed.withColumn("_us", F.col("_us") + HOUR_US).withColumn("_leaves", F.lit(1))).withColumn(
        "_minute", minute("_us"))
    part = Window.partitionBy("machine_id", "_minute")
    new = part.orderBy("_us").rangeBetween(Window.unboundedPreceding, 0)
    old = part.orderBy(F.desc("_us"), "_leaves").rowsBetween(Window.unboundedPreceding, 0)
    columns = []
    for name, leaves, window in (("new", 0, new), ("old", 1, old)):
        inside = F.col("_leaves") == leaves
        value = F.when(inside, t)
        columns += [F.sum(value).over(window).alias(f"{name}_sum"), F.count(value).over(window).alias(f"{name}_known"),
                    F.max(value).over(window).alias(f"{name}_max"), F.count_if(inside).over(window).alias(f"{name}_n")]
    edges = both.select("*", *columns).where("_leaves = 0")

    def total(name: str) -> F.Column:
        return sum((F.coalesce(f"{k}_{name}", F.lit(0)) for k in ("mid", "old")), F.coalesce(f"new_{name}", F.lit(0)))

    return edges.join(middle, ["machine_id", "_minute"]).select(
        "machine_id", "timestamp", "temperature_celsius",
        F.when(total("known") > 0, total("sum") / total("known")).alias("mean_1h"),
        F.greatest("new_max", "mid_max", "old_max").alias("max_1h"), total("n").cast("bigint").alias("n_1h"))


def rolling_temperature_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each reading with its machine's trailing-hour temperature mean, max and count."""
    return trailing_hour_stats(_curated(spark, tables_dir))


def smoothed_temperatures(readings: DataFrame, alpha: float = 0.2) -> DataFrame:
    """EWMA of each machine's temperatures in time order; NULL times and NaN left out."""
    t = F.col("temperature_celsius")
    kept = _timed(readings).where(t.isNotNull() & ~F.isnan(t))
    return ewma(kept, "temperature_celsius", alpha)


def ewma_temperature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each machine's temperature series smoothed with an EWMA (alpha 0.2)."""
    return smoothed_temperatures(_curated(spark, tables_dir))


# ---------------------------------------------------------------------------
# Schedules, resampling and completeness
# ---------------------------------------------------------------------------


def machine_schedule(machines: DataFrame, start: str, end: str) -> DataFrame:
    """Every registry machine's ticks at its nominal interval in ``[start, end)``."""
    return time_grid(machines, start, end, "interval_ms")


def machine_time_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected reporting schedule for January 2026: one row per machine and tick."""
    use_utc(spark)
    return machine_schedule(load(spark, tables_dir, "machines"), LANDING_START, LANDING_END)


def _reporting_registry(readings: DataFrame, machines: DataFrame) -> DataFrame:
    seen = _timed(readings).select("machine_id").distinct()
    return machines.join(seen, "machine_id", "left_semi")


def covered_ticks(readings: DataFrame, machines: DataFrame, start: str, end: str) -> DataFrame:
    """Each grid tick with the reading at or before it and the reading after it.

    A reading covers the ticks from its own time up to (not including) the
    next reading of its machine; ticks before a machine's first reading are
    covered by nothing.  The grid is never materialised on its own: each
    interval between consecutive readings explodes into the ticks it covers,
    so the work is proportional to the output.  Columns: machine_id,
    tick_at, ``r0`` (struct of the reading at or before, NULL if none) and
    ``r1`` (struct of the next reading, NULL if none).
    """
    reg = _reporting_registry(readings, machines).select("machine_id", "interval_ms")
    timed = _timed(readings)
    point = F.struct("timestamp", "temperature_celsius", "vibration_ms2", "pressure_bar", "status")
    paired = previous_row(timed, ["machine_id"], ["timestamp"],
                          ["temperature_celsius", "vibration_ms2", "pressure_bar", "status"])
    prev_point = F.struct(*[F.col(f"prev_{c}").alias(c) for c in
                            ("timestamp", "temperature_celsius", "vibration_ms2", "pressure_bar", "status")])
    body = paired.where(F.col("prev_timestamp").isNotNull()).select(
        "machine_id", prev_point.alias("r0"), point.alias("r1"))
    ends = timed.groupBy("machine_id").agg(F.min_by(point, "timestamp").alias("first"),
                                           F.max_by(point, "timestamp").alias("last"))
    null_point = F.lit(None).cast(paired.select(prev_point.alias("p")).schema["p"].dataType)
    head = ends.select("machine_id", null_point.alias("r0"), F.col("first").alias("r1"))
    tail = ends.select("machine_id", F.col("last").alias("r0"), null_point.alias("r1"))
    intervals = body.unionByName(head).unionByName(tail).join(reg, "machine_id")

    s_us = F.unix_micros(_instant(start))
    e_us = F.unix_micros(_instant(end))
    step = F.col("interval_ms") * F.lit(1000)
    n = F.ceil((e_us - s_us) / step)
    lo = F.when(F.col("r0").isNull(), F.lit(0)).otherwise(
        F.greatest(F.lit(0), F.ceil((F.unix_micros("r0.timestamp") - s_us) / step)))
    hi = F.when(F.col("r1").isNull(), n).otherwise(
        F.least(n, F.ceil((F.unix_micros("r1.timestamp") - s_us) / step)))
    bounded = intervals.select("machine_id", "r0", "r1", step.alias("_step"),
                               lo.cast("bigint").alias("_lo"), hi.cast("bigint").alias("_hi"))
    ticks = bounded.where(F.col("_hi") > F.col("_lo")).withColumn(
        "_k", F.explode(F.sequence("_lo", F.col("_hi") - F.lit(1))))
    return ticks.select("machine_id", F.timestamp_micros(s_us + F.col("_k") * F.col("_step")).alias("tick_at"),
                        "r0", "r1")


def resample_last(readings: DataFrame, machines: DataFrame, start: str, end: str) -> DataFrame:
    """Each machine's tick grid with the last reading at or before each tick (as-of join)."""
    ticks = covered_ticks(readings, machines, start, end)
    return ticks.select(
        "machine_id", "tick_at",
        *[F.col("r0").getField(c).alias(c) for c in
          ("temperature_celsius", "vibration_ms2", "pressure_bar", "status")],
        F.col("r0.timestamp").alias("source_at"))


def resample_forward_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """December readings resampled to each machine's tick grid, last value carried forward."""
    return resample_last(_curated(spark, tables_dir), load(spark, tables_dir, "machines"),
                         SNAPSHOT_START, SNAPSHOT_END)


def interpolate_ticks(readings: DataFrame, machines: DataFrame, start: str, end: str) -> DataFrame:
    """Temperature at each tick, linearly interpolated between neighbouring readings."""
    ticks = covered_ticks(readings, machines, start, end)
    t0, v0 = F.col("r0.timestamp"), F.col("r0.temperature_celsius")
    t1, v1 = F.col("r1.timestamp"), F.col("r1.temperature_celsius")
    exact = F.coalesce(t0 == F.col("tick_at"), F.lit(False))
    frac = (F.unix_micros("tick_at") - F.unix_micros(t0)) / (F.unix_micros(t1) - F.unix_micros(t0))
    value = F.when(exact, v0).when(t0.isNotNull() & t1.isNotNull(), v0 + (v1 - v0) * frac)
    return ticks.select("machine_id", "tick_at", value.alias("temperature"), (~exact).alias("filled"))


def gap_fill_interpolation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """December temperature series on each machine's tick grid, gaps interpolated."""
    return interpolate_ticks(_curated(spark, tables_dir), load(spark, tables_dir, "machines"),
                             SNAPSHOT_START, SNAPSHOT_END)


def completeness(readings: DataFrame, machines: DataFrame, start: str, end: str) -> DataFrame:
    """Per machine and hour: expected ticks (by interval and service window) vs actual readings.

    Expected counts are computed arithmetically per hour, without building
    the tick grid.
    """
    reg = _reporting_registry(readings, machines)
    s_us = F.unix_micros(_instant(start))
    e_us = F.unix_micros(_instant(end))
    lo_m = F.greatest(s_us, F.coalesce(F.unix_micros("installed_at"), s_us))
    hi_m = F.least(e_us, F.coalesce(F.unix_micros("retired_at"), e_us))
    windows = reg.select("machine_id", (F.col("interval_ms") * 1000).alias("step_us"),
                         lo_m.alias("lo"), hi_m.alias("hi")).where(F.col("hi") > F.col("lo"))
    first_h = F.floor(F.col("lo") / F.lit(HOUR_US)).cast("bigint")
    last_h = F.floor((F.col("hi") - F.lit(1)) / F.lit(HOUR_US)).cast("bigint")
    hours = windows.withColumn("h", F.explode(F.sequence(first_h, last_h)))
    h_lo = F.greatest(F.col("h") * F.lit(HOUR_US), F.col("lo"))
    h_hi = F.least((F.col("h") + 1) * F.lit(HOUR_US), F.col("hi"))
    expected = hours.select(
        "machine_id", F.timestamp_micros(F.col("h") * F.lit(HOUR_US)).alias("hour"),
        ticks_between(h_lo, h_hi, s_us, F.col("step_us")).alias("expected"),
    ).where(F.col("expected") > 0)
    actual = (_timed(readings)
              .groupBy("machine_id", F.date_trunc("hour", "timestamp").alias("hour"))
              .agg(F.count_distinct("timestamp").alias("actual"))
              .join(reg.select("machine_id"), "machine_id", "left_semi"))
    both = expected.join(actual, ["machine_id", "hour"], "full_outer")
    exp = F.coalesce(F.col("expected"), F.lit(0).cast("bigint"))
    act = F.coalesce(F.col("actual"), F.lit(0).cast("bigint"))
    return both.select("machine_id", "hour", exp.alias("expected"), act.alias("actual"),
                       F.when(exp > 0, act / exp).alias("completeness"))


def hourly_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Actual vs expected readings per machine and hour over December."""
    return completeness(_curated(spark, tables_dir), load(spark, tables_dir, "machines"),
                        SNAPSHOT_START, SNAPSHOT_END)
