"""Audits of the landed raw readings and the machine registry.

These jobs explain what arrives before cleaning: copies and conflicting
values, late and re-delivered files, unparseable text, unknown machine ids,
and what silver cleaning removes.  They parse with exactly the rules silver
cleaning uses (:mod:`millrace.functions.parsing`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.parsing import (
    is_blank,
    is_finite,
    is_finite_measure,
    measure_parse_kind,
    parse_measure,
    parse_timestamp,
    strip_whitespace,
)
from millrace.operators.cleaning import SURVIVOR_ORDER, deduplicate, parse_readings
from millrace.plans.medallion import to_bronze, to_silver
from millrace.plans.params import RUN_AT
from millrace.schemas import MEASURE_COLUMNS, READING_COLUMNS
from millrace.session import fresh_location, use_utc
from millrace.sources.inputs import load
from millrace.sources.tables import append_table, read_table

_SALTS = 32
_RAW_COLUMNS = READING_COLUMNS + ["source_file", "landed_at"]


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return load(spark, tables_dir, "raw_readings")


def _unpivot(df: DataFrame, columns: list[str]) -> DataFrame:
    """Long form (column_name, text) of the given text columns."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("text"))
                      for c in columns])
    return df.select(F.inline(pairs))


def conflicting_copies(raw: DataFrame) -> DataFrame:
    """Keys (machine_id, parsed time) delivered more than once with differing values.

    A first aggregate keeps only keys whose least and greatest row of values
    differ; the exact variant and file counts then run over those keys' rows
    alone.
    """
    parsed = parse_readings(raw).where(F.col("machine_id").isNotNull()
                                       & F.col("timestamp").isNotNull())
    values = F.struct(*[F.col(c) for c in MEASURE_COLUMNS + ["status"]])
    suspects = (parsed.groupBy("machine_id", "timestamp")
                .agg(F.min(values).alias("least"), F.max(values).alias("greatest"))
                .where(~F.col("least").eqNullSafe(F.col("greatest"))).select("machine_id", "timestamp"))
    rows = parsed.join(suspects, ["machine_id", "timestamp"], "left_semi")
    per_key = rows.groupBy("machine_id", "timestamp").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct(values).alias("variants"),
        F.count_distinct("source_file", "landed_at").alias("files"),
        F.min("landed_at").alias("first_landed"),
        F.max("landed_at").alias("last_landed"),
    )
    return per_key.where(F.col("variants") > 1)


def conflicting_copies_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings delivered more than once with differing values."""
    return conflicting_copies(_raw(spark, tables_dir))


def late_arrivals(raw: DataFrame, machines: DataFrame, late_seconds: int = 3600) -> DataFrame:
    """Delay from reading time to landing, per site and landing day."""
    parsed = raw.withColumn("ts", parse_timestamp("timestamp")).where(F.col("ts").isNotNull())
    sited = parsed.join(machines.select("machine_id", "site"), "machine_id")
    delay = (F.unix_micros("landed_at") - F.unix_micros("ts")) / F.lit(1_000_000.0)
    return sited.withColumn("delay", delay).groupBy(
        "site", F.to_date("landed_at").alias("landing_day")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(F.col("delay") > F.lit(late_seconds)).cast("bigint").alias("late"),
        F.max("delay").alias("max_delay"),
        F.avg("delay").alias("avg_delay"),
    )


def late_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How late readings land, per site and landing day."""
    return late_arrivals(_raw(spark, tables_dir), load(spark, tables_dir, "machines"))


def file_audit(raw: DataFrame) -> DataFrame:
    """Per landed file: rows, bad ids, times and temperatures, machines and time span."""
    ts = parse_timestamp("timestamp")
    return raw.withColumn("ts", ts).groupBy("source_file", "landed_at").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("machine_id").isNull() | is_blank("machine_id")).cast("bigint").alias("bad_id"),
        F.count_if(F.col("ts").isNull()).cast("bigint").alias("bad_time"),
        F.count_if(parse_measure("temperature_celsius").isNull()).cast("bigint").alias("bad_temperature"),
        F.count_distinct("machine_id").alias("machines"),
        F.min("ts").alias("first_reading"),
        F.max("ts").alias("last_reading"),
    )


def file_ingest_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One audit row per landed file."""
    return file_audit(_raw(spark, tables_dir))


def redeliveries(raw: DataFrame) -> DataFrame:
    """Paths that landed more than once, with the rows that changed between landings.

    ``changed`` counts rows of the last landing (as text tuples, with
    multiplicity) that the first landing does not hold.
    """
    files = raw.groupBy("source_file").agg(
        F.count_distinct("landed_at").alias("landings"),
        F.min("landed_at").alias("first_landed"),
        F.max("landed_at").alias("last_landed"),
    ).where(F.col("landings") >= 2)
    rows = raw.join(files, "source_file")
    in_first = F.col("landed_at") == F.col("first_landed")
    in_last = F.col("landed_at") == F.col("last_landed")
    per_tuple = rows.groupBy("source_file", *READING_COLUMNS).agg(
        F.count_if(in_first).alias("n_first"), F.count_if(in_last).alias("n_last"))
    changed = per_tuple.groupBy("source_file").agg(
        F.sum(F.greatest(F.col("n_last") - F.col("n_first"), F.lit(0))).cast("bigint").alias("changed"),
        F.sum("n_first").cast("bigint").alias("rows_first"),
        F.sum("n_last").cast("bigint").alias("rows_last"),
    )
    return files.join(changed, "source_file").select(
        "source_file", "landings", "first_landed", "last_landed", "rows_first", "rows_last",
        "changed")


def redelivered_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files landed more than once under one path, and the rows that changed."""
    return redeliveries(_raw(spark, tables_dir))


def quality_profile(raw: DataFrame) -> DataFrame:
    """Per raw text column: rows, NULLs, blanks, unparseable, distinct texts, longest text.

    Texts are first counted per distinct value; the parse rules then run
    once per distinct text rather than once per row.
    """
    long = _unpivot(raw, READING_COLUMNS)
    per_text = long.groupBy("column_name", "text").agg(F.count(F.lit(1)).alias("n"))
    parsed = (
        F.when(F.col("column_name") == "timestamp", parse_timestamp("text").isNull())
        .when(F.col("column_name").isin(*MEASURE_COLUMNS), parse_measure("text").isNull())
        .otherwise(F.lit(False))
    )
    flagged = per_text.withColumn("unparseable", F.col("text").isNotNull() & parsed)
    out = flagged.groupBy("column_name").agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.sum(F.when(F.col("text").isNull(), F.col("n")).otherwise(0)).cast("bigint").alias("nulls"),
        F.sum(F.when(is_blank("text"), F.col("n")).otherwise(0)).cast("bigint").alias("blanks"),
        F.sum(F.when(F.col("unparseable"), F.col("n")).otherwise(0)).cast("bigint").alias("unparseable"),
        F.count("text").cast("bigint").alias("distinct"),
        F.max(F.length("text")).cast("bigint").alias("max_length"),
    )
    return out


def raw_quality_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile of every raw reading column."""
    return quality_profile(_raw(spark, tables_dir))


def cast_audit(raw: DataFrame) -> DataFrame:
    """Distinct measure texts that parse to NULL, NaN or an infinity, with counts."""
    long = _unpivot(raw, MEASURE_COLUMNS).where(F.col("text").isNotNull())
    per_text = long.groupBy("column_name", "text").agg(F.count(F.lit(1)).alias("rows"))
    kind = measure_parse_kind(parse_measure("text"))
    return per_text.withColumn("parsed", kind).where(F.col("parsed").isNotNull())


def measure_cast_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw measure texts that parsing turns into NULL or a non-finite value."""
    return cast_audit(_raw(spark, tables_dir))


def unknown_ids(raw: DataFrame, machines: DataFrame) -> DataFrame:
    """Raw machine ids with no registry row, with the registered id they likely mean."""
    registry = machines.select("machine_id")
    unknown = (raw.where(F.col("machine_id").isNotNull())
               .join(registry, "machine_id", "left_anti")
               .groupBy("machine_id").agg(F.count(F.lit(1)).alias("rows")))
    keyed = unknown.withColumn("_norm", F.upper(strip_whitespace("machine_id")))
    suggestions = registry.select(F.col("machine_id").alias("suggested"),
                                  F.col("machine_id").alias("_norm"))
    return keyed.join(suggestions, "_norm", "left").select("machine_id", "rows", "suggested")


def unknown_machine_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw readings from machine ids missing from the registry."""
    return unknown_ids(_raw(spark, tables_dir), load(spark, tables_dir, "machines"))


def coverage(silver: DataFrame, machines: DataFrame) -> DataFrame:
    """Per registry machine: readings, first/last, readings outside its service window."""
    # The registry comes once per salt, so that a busy machine's rows join in many partitions.
    timed = silver.where(F.col("timestamp").isNotNull()).select(
        "machine_id", "timestamp", F.pmod(F.xxhash64("timestamp"), F.lit(_SALTS)).cast("int").alias("salt"))
    window = machines.select("machine_id", "installed_at", "retired_at",
                             F.explode(F.sequence(F.lit(0), F.lit(_SALTS - 1))).alias("salt"))
    per_machine = timed.join(window, ["machine_id", "salt"]).groupBy("machine_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.min("timestamp").alias("first_reading"),
        F.max("timestamp").alias("last_reading"),
        F.count_if(F.col("timestamp") < F.col("installed_at")).cast("bigint").alias("before_install"),
        F.count_if(F.col("timestamp") >= F.col("retired_at")).cast("bigint").alias("after_retire"),
    )
    out = machines.select("machine_id").join(per_machine, "machine_id", "left")
    zero = F.lit(0).cast("bigint")
    return out.select(
        "machine_id", F.coalesce("readings", zero).alias("readings"), "first_reading",
        "last_reading", F.coalesce("before_install", zero).alias("before_install"),
        F.coalesce("after_retire", zero).alias("after_retire"),
        F.coalesce(F.col("readings") == 0, F.col("readings").isNull()).alias("silent"))


def registry_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The registry checked against cleaned readings: silent machines, out-of-service readings."""
    raw = _raw(spark, tables_dir)
    silver = to_silver(to_bronze(raw, at=RUN_AT), at=RUN_AT)
    return coverage(silver, load(spark, tables_dir, "machines"))


def key_loss(raw: DataFrame) -> DataFrame:
    """Per raw machine id: raw rows, keys, collapsed copies, keys dropped, silver rows."""
    survivors = deduplicate(parse_readings(to_bronze(raw, at=RUN_AT)),
                            ["machine_id", "timestamp"], SURVIVOR_ORDER)
    per_id = survivors.groupBy("machine_id").agg(
        F.count(F.lit(1)).alias("keys"),
        F.count_if(F.col("temperature_celsius").isNull()).cast("bigint").alias("dropped_no_temperature"),
        F.count_if(F.col("temperature_celsius").isNotNull()
                   & F.col("machine_id").isNotNull()).cast("bigint").alias("silver_rows"),
    )
    raw_rows = raw.groupBy("machine_id").agg(F.count(F.lit(1)).alias("raw_rows"))
    joined = raw_rows.join(per_id, raw_rows["machine_id"].eqNullSafe(per_id["machine_id"]))
    return joined.select(
        raw_rows["machine_id"], "raw_rows", "keys",
        (F.col("raw_rows") - F.col("keys")).alias("copies_removed"),
        "dropped_no_temperature", "silver_rows")


def silver_key_loss_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What cleaning removed, per raw machine id."""
    return key_loss(_raw(spark, tables_dir))


def validation_reason(df: DataFrame) -> DataFrame:
    """Add ``reason`` (first failed check, NULL when valid) and ``quarantined``."""
    def bad_optional(c: str):
        return F.col(c).isNotNull() & ~is_finite_measure(c)

    reason = (
        F.when(F.col("machine_id").isNull() | is_blank("machine_id"), "missing_machine_id")
        .when(parse_timestamp("timestamp").isNull(), "bad_timestamp")
        .when(F.col("temperature_celsius").isNull(), "missing_temperature")
        .when(bad_optional("temperature_celsius"), "bad_temperature")
        .when(bad_optional("vibration_ms2"), "bad_vibration")
        .when(bad_optional("pressure_bar"), "bad_pressure")
        .when(~F.coalesce(F.col("status").isin("OK", "WARN", "ERROR"), F.lit(False)), "bad_status")
    )
    return df.withColumn("reason", reason).withColumn("quarantined", F.col("reason").isNotNull())


def quarantine(raw: DataFrame, bronze_path: str, quarantine_path: str,
               at: str | None = None) -> tuple[int, int]:
    """Append valid rows to bronze and rejected rows (with reason) to a quarantine table."""
    checked = validation_reason(raw.select(*_RAW_COLUMNS))
    good = append_table(to_bronze(checked.where(~F.col("quarantined")).select(*_RAW_COLUMNS), at=at),
                        bronze_path)
    bad = append_table(checked.where(F.col("quarantined")), quarantine_path)
    return good, bad


def raw_validation_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate raw rows: valid ones go to bronze, the rest to quarantine with a reason."""
    raw = _raw(spark, tables_dir)
    root = fresh_location(spark, "validation")
    quarantine(raw, f"{root}/bronze", f"{root}/quarantine", at=RUN_AT)
    passed = read_table(spark, f"{root}/bronze").select(
        *_RAW_COLUMNS, F.lit(None).cast("string").alias("reason"), F.lit(False).alias("quarantined"))
    held = read_table(spark, f"{root}/quarantine").select(*_RAW_COLUMNS, "reason", "quarantined")
    return passed.unionByName(held)


def hour_of_day_scores(history: DataFrame, recent: DataFrame) -> DataFrame:
    """Score recent readings against each machine's mean temperature for that hour of day."""
    t = F.col("temperature_celsius")
    usable = F.col("timestamp").isNotNull() & is_finite(t)
    baseline = history.where(usable).groupBy("machine_id", F.hour("timestamp").alias("hod")).agg(
        F.avg(t).alias("baseline_mean"), F.count(F.lit(1)).alias("baseline_n"))
    scored = recent.where(usable).withColumn("hod", F.hour("timestamp"))
    return scored.join(baseline, ["machine_id", "hod"]).select(
        "machine_id", "timestamp", "temperature_celsius", "baseline_mean",
        (t - F.col("baseline_mean")).alias("deviation"), "baseline_n")


def hour_of_day_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned landed readings scored against the December hour-of-day baseline."""
    raw = _raw(spark, tables_dir)
    recent = to_silver(to_bronze(raw, at=RUN_AT), at=RUN_AT)
    return hour_of_day_scores(load(spark, tables_dir, "curated_readings"), recent)
