"""Typing, lineage stamps, deduplication and required-column filters."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions.parsing import parse_measure, parse_timestamp
from millrace.schemas import MEASURE_COLUMNS

# Survivor preference when one (machine_id, timestamp) key arrives more than
# once: the newest landing, then the newest ingest, then the highest
# temperature, vibration and pressure (NaN highest, NULL lowest), then the
# greatest status text; the source file breaks any remaining tie.
SURVIVOR_ORDER = [
    "landed_at",
    "ingested_at",
    "temperature_celsius",
    "vibration_ms2",
    "pressure_bar",
    "status",
    "source_file",
]


def run_time(at: dt.datetime | str | None) -> Column:
    """A fixed run time, or the query's current time when ``at`` is None."""
    if at is None:
        return F.current_timestamp()
    if isinstance(at, str):
        return F.lit(at).try_cast("timestamp")
    return F.lit(at).cast("timestamp")


def stamp(df: DataFrame, name: str, at: dt.datetime | str | None = None) -> DataFrame:
    """Add (or replace) an audit column holding the run time."""
    return df.withColumn(name, run_time(at))


def tag_source(df: DataFrame, name: str | None = None) -> DataFrame:
    """Record where rows came from in ``source_file``.

    Keeps an existing ``source_file`` column; otherwise uses ``name`` or,
    for a file scan, the path of the file each row was read from.
    """
    if "source_file" in df.columns and name is None:
        return df
    value = F.lit(name) if name is not None else F.col("_metadata.file_path")
    return df.withColumn("source_file", value)


def parse_readings(df: DataFrame) -> DataFrame:
    """Type the landed text: measures to DOUBLE and the reading time to TIMESTAMP."""
    typed = {c: parse_measure(F.col(c)) for c in MEASURE_COLUMNS if c in df.columns}
    typed["timestamp"] = parse_timestamp(F.col("timestamp"))
    return df.withColumns(typed)


def deduplicate(df: DataFrame, keys: list[str], prefer: list[str] | None = None,
                spread: list[str] | None = None) -> DataFrame:
    """Keep one whole row per key; NULL key values count as equal.

    ``prefer`` lists columns that pick the survivor, each descending with
    NULLs last.  Rows are spread by key before anything is sorted: copies are
    few, and sorting each input split first would take memory and spill with
    the size of the split.  ``spread`` names columns that follow from the keys;
    rows alike in them then stay in one task.
    """
    if not prefer:
        return df.dropDuplicates(keys)
    order = [F.col(c).desc_nulls_last() for c in prefer if c in df.columns]
    window = Window.partitionBy(*(spread or []), *keys).orderBy(*order)
    return (
        df.repartition(*(spread or keys))
        .withColumn("_survivor", F.row_number().over(window))
        .where(F.col("_survivor") == 1)
        .drop("_survivor")
    )


def require_not_null(df: DataFrame, columns: list[str]) -> DataFrame:
    """Drop rows where any of ``columns`` is NULL (NaN is kept, unlike ``dropna``)."""
    cond = None
    for c in columns:
        part = F.col(c).isNotNull()
        cond = part if cond is None else cond & part
    return df.where(cond) if cond is not None else df
