"""Time buckets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TIME_UNITS = ("minute", "hour", "day", "week")


def time_bucket(c: Column | str, unit: str = "hour") -> Column:
    """Floor an instant to the start of its unit (weeks start Monday 00:00).

    Uses ``date_trunc`` in the session zone (UTC for the jobs), a batch
    tumbling window ``[start, start + unit)``.  NULL stays NULL.
    """
    if unit not in TIME_UNITS:
        raise ValueError(f"unit must be one of {TIME_UNITS}, got {unit!r}")
    col = F.col(c) if isinstance(c, str) else c
    return F.date_trunc(unit, col)
