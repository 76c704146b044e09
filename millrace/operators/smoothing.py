"""Exponentially weighted moving average over each machine's time-ordered readings.

The recurrence e_k = a x_k + (1 - a) e_(k-1) is sequential, so it cannot be
a window aggregate.  Instead of running it over a machine's whole history
in one task, the history is cut into (machine, week) chunks:

1. each chunk runs the recurrence from its own first value (pandas, one
   task per group of chunks), giving local values e'_j at positions j;
2. a per-machine pass over the chunk summaries (one row per chunk) carries
   the true value E from chunk to chunk:
   E_c = e'_last + (1 - a)^m_c * (E_(c-1) - first_c);
3. each row is corrected exactly: e_j = e'_j + (1 - a)^j * (E_(c-1) - first_c).

A busy machine's rows are spread over as many tasks as it has weeks; the
chunk unit trades per-group overhead against the largest chunk's size.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.time import time_bucket

_LOCAL_SCHEMA = ("machine_id string, timestamp timestamp, temperature_celsius double, "
                 "_chunk timestamp, _local double, _pos long")
_CARRY_SCHEMA = "machine_id string, _chunk timestamp, _carry double"


def _infinite_part(x: np.ndarray) -> np.ndarray:
    """What infinite values add to every average from their place on; 0 before the first one."""
    up, down = (np.maximum.accumulate(x == limit) for limit in (np.inf, -np.inf))
    return np.select([up & down, up, down], [np.nan, np.inf, -np.inf], 0.0)


def _is_infinite(c: Column) -> Column:
    return F.abs(c) == F.lit(float("inf"))


def ewma(readings: DataFrame, value: str = "temperature_celsius", alpha: float = 0.2,
         unit: str = "week") -> DataFrame:
    """Per machine in time order: the EWMA of ``value`` (first value starts the average)."""
    decay = 1.0 - alpha
    rows = readings.select("machine_id", "timestamp", F.col(value).alias("temperature_celsius"))
    rows = rows.withColumn("_chunk", time_bucket("timestamp", unit))

    def local(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("timestamp", kind="stable")
        x = pdf["temperature_celsius"].to_numpy(dtype=float)
        finite = np.where(np.isinf(x), 0.0, x)
        pdf["_local"] = pd.Series(finite).ewm(alpha=alpha, adjust=False).mean().to_numpy() + _infinite_part(x)
        pdf["_pos"] = np.arange(1, len(x) + 1, dtype=np.int64)
        return pdf[["machine_id", "timestamp", "temperature_celsius", "_chunk", "_local", "_pos"]]

    partial = rows.groupBy("machine_id", "_chunk").applyInPandas(local, _LOCAL_SCHEMA)
    summary = partial.groupBy("machine_id", "_chunk").agg(
        F.max_by("_local", "_pos").alias("_last"),
        F.min_by(F.when(_is_infinite(F.col("temperature_celsius")), 0.0).otherwise(F.col("temperature_celsius")),
                 "_pos").alias("_first"),
        F.max("_pos").alias("_m"))

    def carry(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("_chunk", kind="stable")
        carried = []
        prev = None
        for last, first, m in zip(pdf["_last"], pdf["_first"], pdf["_m"]):
            start = first if prev is None else prev
            carried.append(start)
            prev = last + (start if np.isinf(start) else decay ** m * (start - first))
        pdf["_carry"] = carried
        return pdf[["machine_id", "_chunk", "_carry"]]

    carries = summary.groupBy("machine_id").applyInPandas(carry, _CARRY_SCHEMA)
    joined = partial.join(carries, ["machine_id", "_chunk"])
    correction = F.when(_is_infinite(F.col("_carry")), F.col("_carry")).otherwise(
        F.pow(F.lit(decay), F.col("_pos")) * (F.col("_carry") - F.col("_first")))
    firsts = summary.select("machine_id", "_chunk", "_first")
    return joined.join(firsts, ["machine_id", "_chunk"]).select(
        "machine_id", "timestamp", "temperature_celsius",
        (F.col("_local") + correction).alias("ewma"))
