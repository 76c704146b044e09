"""Sampling, fault injection and landing-format jobs.

These stress a cleaning job with known faults at full scale: blank some
measures, copy some rows, overwrite some temperatures with an outlier,
render the result as landed text and check what cleaning does with it.
The rates and seeds default to those of the original landing simulator:
3% of temperatures (seed 7) and 2% of vibrations (seed 13) blanked, 1% of
rows copied (seed 21), 0.2% of temperatures set to 200.0 (seed 42).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.formatting import format_decimal, format_timestamp
from millrace.operators.grid import time_grid
from millrace.operators.sampling import (
    inject_duplicates,
    inject_nulls,
    inject_outliers,
    sample_rows,
)
from millrace.plans.medallion import to_bronze, to_silver
from millrace.plans.params import LANDING_START, RUN_AT
from millrace.schemas import READING_COLUMNS
from millrace.session import fresh_location, materialise, use_utc
from millrace.sources.csv import read_raw_csv, write_raw_csv
from millrace.sources.inputs import load

KEY = ["machine_id", "timestamp"]

# Fault rates and seeds of the landing simulator.
NULL_TEMPERATURE_RATE, NULL_TEMPERATURE_SEED = 0.03, 7
NULL_VIBRATION_RATE, NULL_VIBRATION_SEED = 0.02, 13
DUPLICATE_RATE, DUPLICATE_SEED = 0.01, 21
OUTLIER_RATE, OUTLIER_SEED, OUTLIER_VALUE = 0.002, 42, 200.0
SAMPLE_SEED = 21
# Decimals of each measure in the landed text layout.
MEASURE_DECIMALS = {"temperature_celsius": 2, "vibration_ms2": 3, "pressure_bar": 2}


def _curated(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return load(spark, tables_dir, "curated_readings")


def _cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise an intermediate result once in the shared checkpoint folder."""
    return materialise(df, "faults")


def seeded_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A repeatable 10% sample (seed 21) of the curated readings."""
    return sample_rows(_curated(spark, tables_dir), KEY, SAMPLE_SEED, fraction=0.10)


def blank_measures(df: DataFrame, id_cols: list[str] | None = None) -> DataFrame:
    """Blank 3% of temperatures (seed 7), then 2% of vibrations (seed 13)."""
    ids = id_cols or KEY
    step1 = inject_nulls(df, "temperature_celsius", ids, NULL_TEMPERATURE_RATE, NULL_TEMPERATURE_SEED)
    return inject_nulls(_cut_lineage(step1), "vibration_ms2", ids, NULL_VIBRATION_RATE,
                        NULL_VIBRATION_SEED)


def inject_nulls_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curated readings with 3% of temperatures and 2% of vibrations blanked."""
    return blank_measures(_curated(spark, tables_dir))


def inject_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curated readings plus exact copies of a seeded 1%, marked with copy_no."""
    return inject_duplicates(_curated(spark, tables_dir), KEY, fraction=DUPLICATE_RATE,
                             seed=DUPLICATE_SEED).withColumn("copy_no", F.col("copy_no").cast("int"))


def inject_outliers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curated readings with a seeded 0.2% of temperatures overwritten by 200.0."""
    return inject_outliers(_curated(spark, tables_dir), "temperature_celsius", OUTLIER_VALUE, KEY,
                           fraction=OUTLIER_RATE, seed=OUTLIER_SEED)


def fault_chain(df: DataFrame, id_cols: list[str] | None = None) -> DataFrame:
    """Nulls, then duplicates, then outliers, each sized on its own input's rows.

    Outliers are chosen among (id, copy_no), so one copy of a pair may be
    hit alone.  Output has N + round(0.01 N) rows and a ``copy_no`` column.
    """
    ids = id_cols or KEY
    nulled = _cut_lineage(blank_measures(df, ids))
    copied = _cut_lineage(inject_duplicates(nulled, ids, fraction=DUPLICATE_RATE,
                                            seed=DUPLICATE_SEED))
    hit = inject_outliers(copied, "temperature_celsius", OUTLIER_VALUE, ids + ["copy_no"],
                          fraction=OUTLIER_RATE, seed=OUTLIER_SEED)
    return hit.withColumn("copy_no", F.col("copy_no").cast("int"))


def fault_injection_chain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A dirty copy of the curated readings with the simulator's faults, in its order."""
    return fault_chain(_curated(spark, tables_dir))


def render_readings(df: DataFrame) -> DataFrame:
    """Typed readings as landed text: ISO UTC times, measures at 2, 3 and 2 decimals."""
    return df.select(
        F.col("machine_id").cast("string").alias("machine_id"),
        format_timestamp("timestamp").alias("timestamp"),
        *[format_decimal(c, d).alias(c) for c, d in MEASURE_DECIMALS.items()],
        F.col("status").cast("string").alias("status"),
    )


def format_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The curated readings rendered back into the landed text layout."""
    return render_readings(_curated(spark, tables_dir))


def stress_outcomes(truth: DataFrame, landed_at: str = RUN_AT) -> DataFrame:
    """Inject faults into clean readings, render, clean, and compare with the truth.

    Outcome per truth key: 'kept' (same rounded values after cleaning),
    'changed' (present with other values) or 'lost' (absent).
    """
    truth = truth.where(F.col("timestamp").isNotNull())
    landed = (render_readings(fault_chain(truth))
              .withColumn("source_file", F.lit("stress-test"))
              .withColumn("landed_at", F.lit(landed_at).try_cast("timestamp")))
    cleaned = to_silver(to_bronze(landed, at=landed_at), at=landed_at)
    expected = truth.select(
        *KEY, *[F.round(c, d).alias(f"e_{c}") for c, d in MEASURE_DECIMALS.items()],
        F.col("status").alias("e_status"))
    got = cleaned.select(*KEY, *[F.col(c).alias(f"g_{c}") for c in MEASURE_DECIMALS],
                         F.col("status").alias("g_status"))
    joined = expected.join(got.withColumn("_present", F.lit(True)), KEY, "left")
    same = F.lit(True)
    for c in list(MEASURE_DECIMALS) + ["status"]:
        same = same & F.col(f"e_{c}").eqNullSafe(F.col(f"g_{c}"))
    outcome = (F.when(F.col("_present").isNull(), "lost")
               .when(same, "kept").otherwise("changed"))
    return joined.select(*KEY, outcome.alias("outcome"))


def cleaning_stress_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How silver cleaning treats the simulator's faults injected into curated readings."""
    return stress_outcomes(_curated(spark, tables_dir))


def export_landing(df: DataFrame, folder: str) -> DataFrame:
    """Land the six reading columns as headered CSV in ``folder`` and read them back as text."""
    write_raw_csv(df, folder, READING_COLUMNS)
    return read_raw_csv(df.sparkSession, folder, READING_COLUMNS)


def csv_landing_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw readings landed as CSV in a new folder and read back with every column as text."""
    use_utc(spark)
    raw = load(spark, tables_dir, "raw_readings")
    return export_landing(raw, fresh_location(spark, "landing-csv"))
