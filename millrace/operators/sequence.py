"""Scans over each machine's readings in time order, split by time bucket.

Consecutive-reading logic (previous reading, running counts, carrying the
last reading forward) normally needs ``Window.partitionBy(machine)``, which
sends a machine's whole history to one task.  One busy machine can hold a
large share of all rows, so these operators partition by (key, time bucket)
instead and stitch the buckets together:

1. a window inside each (key, bucket) partition gives the local answer and,
   on the bucket's boundary row, the bucket's summary (its last row, total
   or last value);
2. a window over the summaries of one key (a few rows per day) carries the
   state of earlier buckets forward;
3. rows whose local answer is incomplete take the carried state, joined on
   (key, bucket), a join the first window's partitioning already satisfies.

The summaries grow with keys x days, not with rows.  The join lets Spark
decide between broadcast (only under its size threshold) and a shuffle of
the summaries alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions.time import time_bucket

_BUCKET = "_seq_bucket"


def _with_bucket(df: DataFrame, time_col: str, unit: str) -> DataFrame:
    return df.withColumn(_BUCKET, time_bucket(F.col(time_col), unit))


def _local(keys: list[str], order: list[str]) -> Window:
    return Window.partitionBy(*keys, _BUCKET).orderBy(*order)


def _across(keys: list[str]) -> Window:
    return Window.partitionBy(*keys).orderBy(_BUCKET)


def _is_last(keys: list[str], order: list[str]) -> Column:
    return F.lead(F.lit(1)).over(_local(keys, order)).isNull()


def _is_first(keys: list[str], order: list[str]) -> Column:
    return F.lag(F.lit(1)).over(_local(keys, order)).isNull()


def previous_row(df: DataFrame, keys: list[str], order: list[str], cols: list[str],
                 prefix: str = "prev_", unit: str = "day") -> DataFrame:
    """Add ``prefix + c`` for each of ``cols``: the value in the key's previous row.

    ``order[0]`` is a non-NULL timestamp; later ``order`` columns break ties.
    The first row of a key gets NULLs.
    """
    fields = order + [c for c in cols if c not in order]
    row = F.struct(*[F.col(c).alias(c) for c in fields])
    data = _with_bucket(df, order[0], unit).withColumn("_seq_row", row)
    data = data.withColumn("_seq_prev", F.lag("_seq_row").over(_local(keys, order))).withColumn(
        "_seq_last", _is_last(keys, order))
    carried = data.where("_seq_last").select(
        *keys, _BUCKET, F.lag("_seq_row").over(_across(keys)).alias("_seq_carry"))
    joined = data.join(carried, keys + [_BUCKET], "left")
    prev = F.coalesce(F.col("_seq_prev"), F.col("_seq_carry"))
    out = joined.withColumns({f"{prefix}{c}": prev.getField(c) for c in fields
                              if f"{prefix}{c}" not in df.columns})
    return out.drop("_seq_row", "_seq_prev", "_seq_last", "_seq_carry", _BUCKET)


def running_sum(df: DataFrame, keys: list[str], order: list[str], value: str,
                name: str, unit: str = "day", bucket: Column | None = None) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the key's rows up to and including this one.

    NULL values are skipped; the sum is NULL until the key has a non-NULL value.
    Rows are split by ``unit`` buckets of ``order[0]`` (a timestamp), or by
    ``bucket``, any column that never decreases along ``order``.
    """
    if bucket is not None:
        data = df.withColumn(_BUCKET, bucket)
    else:
        data = _with_bucket(df, order[0], unit)
    upto = _local(keys, order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    data = data.withColumn("_seq_local", F.coalesce(F.sum(value).over(upto), F.lit(0))).withColumn(
        "_seq_nlocal", F.count(value).over(upto)).withColumn("_seq_last", _is_last(keys, order))
    before = _across(keys).rowsBetween(Window.unboundedPreceding, -1)
    offsets = data.where("_seq_last").select(
        *keys, _BUCKET,
        F.coalesce(F.sum("_seq_local").over(before), F.lit(0)).alias("_seq_offset"),
        F.coalesce(F.sum("_seq_nlocal").over(before), F.lit(0)).alias("_seq_noffset"))
    joined = data.join(offsets, keys + [_BUCKET], "left")
    seen = F.col("_seq_nlocal") + F.col("_seq_noffset") > 0
    return joined.withColumn(name, F.when(seen, F.col("_seq_local") + F.col("_seq_offset"))).drop(
        "_seq_local", "_seq_nlocal", "_seq_offset", "_seq_noffset", "_seq_last", _BUCKET)


def recent_values(df: DataFrame, keys: list[str], order: list[str], value: str, count: int,
                  name: str, unit: str = "day") -> DataFrame:
    """Add ``name``: the key's last ``count`` non-NULL values of ``value`` up to and including this row, oldest first."""
    def last(values: Column) -> Column:
        return F.slice(values, F.greatest(F.size(values) - count + 1, F.lit(1)), F.lit(count))

    upto = _local(keys, order).rowsBetween(1 - count, Window.currentRow)
    data = _with_bucket(df, order[0], unit).withColumn("_seq_recent", F.collect_list(value).over(upto)).withColumn(
        "_seq_last", _is_last(keys, order))
    # Each bucket has a row, so the buckets before it hold enough of them.
    before = _across(keys).rowsBetween(-count, -1)
    carried = data.where("_seq_last").select(
        *keys, _BUCKET, last(F.flatten(F.collect_list("_seq_recent").over(before))).alias("_seq_carry"))
    both = F.concat(F.col("_seq_carry"), F.col("_seq_recent"))
    return data.join(carried, keys + [_BUCKET], "left").withColumn(name, last(both)).drop(
        "_seq_recent", "_seq_last", "_seq_carry", _BUCKET)


def sessions(df: DataFrame, keys: list[str], time_col: str, max_gap_seconds: float,
             name: str = "session_no", unit: str = "day") -> DataFrame:
    """Number each key's rows into sessions: a gap above ``max_gap_seconds`` starts a new one."""
    with_prev = previous_row(df, keys, [time_col], [], prefix="_sess_prev_", unit=unit)
    gap = (F.unix_micros(F.col(time_col)) - F.unix_micros(F.col(f"_sess_prev_{time_col}")))
    starts = with_prev.withColumn(
        "_sess_start",
        F.when(F.col(f"_sess_prev_{time_col}").isNull()
               | (gap > F.lit(int(max_gap_seconds * 1_000_000))), 1).otherwise(0),
    ).drop(f"_sess_prev_{time_col}")
    return running_sum(starts, keys, [time_col], "_sess_start", name, unit).drop("_sess_start")
