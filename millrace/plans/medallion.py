"""The three medallion stages and the pipeline that chains them.

* ``to_bronze``: keep every landed row unchanged and add lineage.
* ``to_silver``: parse, deduplicate per (machine_id, timestamp), then drop
  rows without a machine id or temperature.  The order matters: a key whose
  surviving copy has no temperature is lost even if an older copy had one.
* ``to_gold``: hourly metrics per machine with an overheating flag.

Each stage is a pure DataFrame function; ``run_pipeline`` adds the table
reads and writes and runs the stages in order, stopping at the first error.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators.cleaning import (
    SURVIVOR_ORDER,
    deduplicate,
    parse_readings,
    require_not_null,
    stamp,
    tag_source,
)
from millrace.operators.metrics import (
    ERROR_STATUS,
    OVERHEAT_THRESHOLD,
    rollup_by_time,
)
from millrace.plans.params import RUN_AT
from millrace.schemas import BRONZE, GOLD_COLUMNS, READING_COLUMNS, SILVER_COLUMNS
from millrace.session import fresh_location, use_utc
from millrace.sources.inputs import load
from millrace.sources.tables import append_table, check_same_columns, overwrite_table, read_table

Instant = dt.datetime | str | None


def to_bronze(raw: DataFrame, source: str | None = None, at: Instant = None) -> DataFrame:
    """Landed rows unchanged, plus ``source_file``, ``landed_at`` and ``ingested_at``.

    Nothing is parsed, trimmed or dropped.  Rows read straight from files get
    the file's path and modification time as lineage.  Added, missing or
    retyped columns are refused.
    """
    df = tag_source(raw, source)
    if "landed_at" not in df.columns:
        df = df.withColumn("landed_at", F.col("_metadata.file_modification_time"))
    df = stamp(df, "ingested_at", at)
    check_same_columns(df.schema, BRONZE)
    return df.select(*BRONZE.names)


def to_silver(bronze: DataFrame, keys: list[str] | None = None,
              required: list[str] | None = None, prefer: list[str] | None = None,
              at: Instant = None) -> DataFrame:
    """Type, deduplicate, then filter bronze rows into one row per key.

    Defaults: keys (machine_id, timestamp) with NULL times equal, survivor
    by :data:`SURVIVOR_ORDER`, required machine_id and temperature.
    """
    keys = keys or ["machine_id", "timestamp"]
    required = required or ["temperature_celsius", "machine_id"]
    prefer = prefer or SURVIVOR_ORDER
    typed = parse_readings(bronze)
    spread = None
    if {"machine_id", "timestamp"} <= set(keys):
        # The readings of a machine's hour resemble each other, so they take less room together.
        typed, spread = typed.withColumn("_hour", F.date_trunc("hour", "timestamp")), ["machine_id", "_hour"]
    kept = deduplicate(typed, keys, prefer, spread)
    filtered = require_not_null(kept, required)
    out = stamp(filtered, "processed_at", at)
    cols = [c for c in SILVER_COLUMNS if c in out.columns]
    return out.select(*cols)


def to_gold(silver: DataFrame, unit: str = "hour", threshold: float = OVERHEAT_THRESHOLD,
            error_status: str = ERROR_STATUS, at: Instant = None) -> DataFrame:
    """One row per (machine_id, hour) with gold's metrics; ``aggregated_at`` = run time."""
    gold = rollup_by_time(silver, ["machine_id"], "timestamp", unit, "hour",
                          threshold, error_status)
    return stamp(gold, "aggregated_at", at).select(*GOLD_COLUMNS)


def _require_locations(**locations: str | None) -> None:
    for name, value in locations.items():
        if value is None or not str(value).strip():
            raise ValueError(f"missing required location: {name}")
    cleaned = [str(v).rstrip("/") for v in locations.values()]
    if len(set(cleaned)) != len(cleaned):
        raise ValueError("each layer needs its own location")


def run_pipeline(spark: SparkSession, raw: DataFrame, bronze_path: str, silver_path: str,
                 gold_path: str, fmt: str = "parquet", at: Instant = None) -> DataFrame:
    """Bronze ingest, silver rebuild and gold rebuild, in order.

    Blank locations are refused before any read or write.  Silver reads the
    whole stored bronze table and gold the stored silver table; a failing
    stage raises and later stages do not run.  Returns one row per layer
    with the rows the stage wrote and the rows stored after the run.
    """
    _require_locations(bronze_path=bronze_path, silver_path=silver_path, gold_path=gold_path)
    use_utc(spark)
    written = {}
    written["bronze"] = append_table(to_bronze(raw, at=at), bronze_path, fmt)
    bronze = read_table(spark, bronze_path, fmt)
    written["silver"] = overwrite_table(to_silver(bronze, at=at), silver_path, fmt,
                                        replace_schema=True)
    silver = read_table(spark, silver_path, fmt)
    written["gold"] = overwrite_table(to_gold(silver, at=at), gold_path, fmt,
                                      replace_schema=False)
    stored = layer_row_counts({
        "bronze": read_table(spark, bronze_path, fmt),
        "silver": read_table(spark, silver_path, fmt),
        "gold": read_table(spark, gold_path, fmt),
    })
    report = spark.createDataFrame(
        [(k, v) for k, v in written.items()], "layer string, rows_written bigint"
    )
    return report.join(stored, "layer").select(
        "layer", "rows_written", F.col("row_count").alias("table_rows")
    )


def layer_row_counts(frames: dict[str, DataFrame]) -> DataFrame:
    """One row per named frame with its row count, as one lazy union of global counts."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("layer"), "row_count"
        )
        for name, df in frames.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


# ---------------------------------------------------------------------------
# Jobs over a folder of input tables.
# ---------------------------------------------------------------------------


def bronze_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append every landed row of ``raw_readings`` to a new bronze table; return bronze."""
    use_utc(spark)
    raw = load(spark, tables_dir, "raw_readings")
    path = fresh_location(spark, "bronze")
    append_table(to_bronze(raw, at=RUN_AT), path)
    return read_table(spark, path)


def silver_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land raw rows in bronze, rebuild silver from the whole bronze table; return silver."""
    use_utc(spark)
    raw = load(spark, tables_dir, "raw_readings")
    bronze_path = fresh_location(spark, "bronze")
    silver_path = fresh_location(spark, "silver")
    append_table(to_bronze(raw, at=RUN_AT), bronze_path)
    bronze = read_table(spark, bronze_path)
    overwrite_table(to_silver(bronze, at=RUN_AT), silver_path, replace_schema=True)
    return read_table(spark, silver_path)


def gold_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roll the curated silver snapshot up to hourly gold rows, write and return them."""
    use_utc(spark)
    silver = load(spark, tables_dir, "curated_readings")
    path = fresh_location(spark, "gold")
    overwrite_table(to_gold(silver, at=RUN_AT), path, replace_schema=False)
    return read_table(spark, path)


def medallion_end_to_end(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the whole pipeline from ``raw_readings`` into three new tables; rows per layer."""
    raw = load(spark, tables_dir, "raw_readings")
    root = fresh_location(spark, "medallion")
    return run_pipeline(spark, raw, f"{root}/bronze", f"{root}/silver", f"{root}/gold",
                        at=RUN_AT)


def layer_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts of raw, bronze, silver and gold after one pipeline run from empty tables."""
    raw = load(spark, tables_dir, "raw_readings")
    root = fresh_location(spark, "layers")
    run_pipeline(spark, raw, f"{root}/bronze", f"{root}/silver", f"{root}/gold", at=RUN_AT)
    return layer_row_counts({
        "raw": raw.select(*READING_COLUMNS),
        "bronze": read_table(spark, f"{root}/bronze"),
        "silver": read_table(spark, f"{root}/silver"),
        "gold": read_table(spark, f"{root}/gold"),
    })
