"""Column layouts of the landed text and the three layers."""

from __future__ import annotations

from pyspark.sql import types as T

# The six reading columns of a landed CSV, in file order.
READING_COLUMNS = [
    "machine_id",
    "timestamp",
    "temperature_celsius",
    "vibration_ms2",
    "pressure_bar",
    "status",
]
MEASURE_COLUMNS = ["temperature_celsius", "vibration_ms2", "pressure_bar"]

RAW_CSV = T.StructType([T.StructField(c, T.StringType()) for c in READING_COLUMNS])

# Landed rows: the CSV text plus the file it came from and when it landed.
RAW = T.StructType(
    RAW_CSV.fields
    + [
        T.StructField("source_file", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
)

BRONZE = T.StructType(RAW.fields + [T.StructField("ingested_at", T.TimestampType())])

SILVER = T.StructType(
    [
        T.StructField("machine_id", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("temperature_celsius", T.DoubleType()),
        T.StructField("vibration_ms2", T.DoubleType()),
        T.StructField("pressure_bar", T.DoubleType()),
        T.StructField("status", T.StringType()),
        T.StructField("ingested_at", T.TimestampType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("processed_at", T.TimestampType()),
    ]
)
SILVER_COLUMNS = [f.name for f in SILVER.fields]
# The curated snapshot layout: silver without the landing time.
SNAPSHOT_COLUMNS = [c for c in SILVER_COLUMNS if c != "landed_at"]

GOLD = T.StructType(
    [
        T.StructField("machine_id", T.StringType()),
        T.StructField("hour", T.TimestampType()),
        T.StructField("avg_temp", T.DoubleType()),
        T.StructField("max_temp", T.DoubleType()),
        T.StructField("avg_vibration", T.DoubleType()),
        T.StructField("avg_pressure", T.DoubleType()),
        T.StructField("reading_count", T.LongType()),
        T.StructField("error_count", T.LongType()),
        T.StructField("anomaly_flag", T.BooleanType()),
        T.StructField("aggregated_at", T.TimestampType()),
    ]
)
GOLD_COLUMNS = [f.name for f in GOLD.fields]

MACHINES = T.StructType(
    [
        T.StructField("machine_id", T.StringType()),
        T.StructField("site", T.StringType()),
        T.StructField("model", T.StringType()),
        T.StructField("interval_ms", T.LongType()),
        T.StructField("installed_at", T.TimestampType()),
        T.StructField("retired_at", T.TimestampType()),
    ]
)
