"""Expected reporting schedules: ticks at each machine's nominal interval."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Ticks generated by one task at most: a machine's schedule is cut into
# chunks of this many ticks and the chunks are spread over the cluster, so a
# machine reporting every second does not build its whole schedule alone.
TICKS_PER_CHUNK = 50_000


def _micros(instant: str | Column) -> Column:
    c = F.lit(instant).try_cast("timestamp") if isinstance(instant, str) else instant
    return F.unix_micros(c)


def time_grid(keys: DataFrame, start: str, end: str, step_ms: str = "interval_ms",
              key_cols: list[str] | None = None,
              ticks_per_chunk: int = TICKS_PER_CHUNK) -> DataFrame:
    """One row per key and tick ``start + k * step`` before ``end``: key columns, tick_no, tick_at.

    ``step_ms`` names a column of ``keys`` holding each key's step in
    milliseconds (must be positive).  A key has ``ceil((end - start) / step)``
    ticks.
    """
    key_cols = key_cols or ["machine_id"]
    s_us, e_us = _micros(start), _micros(end)
    step_us = F.col(step_ms).cast("bigint") * F.lit(1000)
    span = e_us - s_us
    n = F.when(span > 0, (span + step_us - F.lit(1)) / step_us).otherwise(F.lit(0)).cast("bigint")
    base = keys.select(*key_cols, step_us.alias("_step_us"), n.alias("_n")).where("_n > 0")
    chunks = base.withColumn(
        "_chunk",
        F.explode(F.sequence(F.lit(0).cast("bigint"),
                             F.floor((F.col("_n") - 1) / F.lit(ticks_per_chunk)).cast("bigint"))),
    ).repartition(*[F.col(c) for c in key_cols], F.col("_chunk"))
    lo = F.col("_chunk") * F.lit(ticks_per_chunk)
    hi = F.least(F.col("_n"), lo + F.lit(ticks_per_chunk)) - F.lit(1)
    ticks = chunks.withColumn("tick_no", F.explode(F.sequence(lo, hi)))
    return ticks.select(
        *key_cols,
        "tick_no",
        F.timestamp_micros(s_us + F.col("tick_no") * F.col("_step_us")).alias("tick_at"),
    )


def ticks_between(lo_us: Column, hi_us: Column, start_us: Column, step_us: Column) -> Column:
    """How many ticks ``start + k * step`` (k >= 0) fall in ``[lo, hi)``; needs lo >= start."""
    def ceil_div(a: Column) -> Column:
        return F.floor((a + step_us - F.lit(1)) / step_us).cast("bigint")

    count = ceil_div(hi_us - start_us) - ceil_div(lo_us - start_us)
    return F.when(hi_us > lo_us, F.greatest(count, F.lit(0).cast("bigint"))).otherwise(
        F.lit(0).cast("bigint"))
