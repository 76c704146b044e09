"""Repeatable exact-size sampling and fault injection over any DataFrame.

A row's place in a sample is decided by a 64-bit hash of the seed and the
row's identity columns (plus a second hash to break the vanishingly rare
ties), so the same input, seed and size select the same rows whatever the
partitioning, row order or cluster size, and a smaller sample is a prefix
of a larger one.  ``id_cols`` must identify a row.

The cut-off is found without sorting the table: rows are counted per hash
prefix (4096 buckets per level, a few thousand numbers to the driver), the
prefix holding the n-th row is refined level by level, and only once it
holds few rows is it ranked exactly.  The sample itself is then a plain
filter evaluated in every task.
"""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BITS_PER_LEVEL = 12
_EXACT_RANK_LIMIT = 200_000
_H, _H2, _PICK = "_sample_h", "_sample_h2", "_sample_pick"


def sample_size(total: int, fraction: float | None = None, n: int | None = None) -> int:
    """``n``, or ``round(fraction * total)`` with halves rounded up, in exact decimal arithmetic."""
    if (fraction is None) == (n is None):
        raise ValueError("give exactly one of fraction or n")
    if n is not None:
        size = int(n)
    else:
        size = int((Decimal(str(fraction)) * total).quantize(Decimal(1), rounding=ROUND_HALF_UP))
    return max(0, min(size, total))


def with_sample_flag(df: DataFrame, id_cols: list[str], seed: int, size: int,
                     name: str = _PICK) -> DataFrame:
    """Add a boolean column ``name``, true on exactly ``size`` rows ranked first by the seed."""
    ids = [F.col(c) for c in id_cols]
    hashed = df.withColumns({
        _H: F.xxhash64(F.lit(seed), *ids),
        _H2: F.xxhash64(F.lit(seed), F.lit("tie-break"), *ids),
    })
    cond = _cutoff_predicate(hashed.select(_H, _H2), size)
    return hashed.withColumn(name, cond).drop(_H, _H2)


def _cutoff_predicate(keyed: DataFrame, size: int) -> Column:
    if size <= 0:
        return F.lit(False)
    need = size
    inside = F.lit(True)
    chosen = F.lit(False)
    for level in range(1, 64 // _BITS_PER_LEVEL + 1):
        bucket = F.shiftright(F.col(_H), 64 - _BITS_PER_LEVEL * level)
        counts = (keyed.where(inside).groupBy(bucket.alias("b"))
                  .agg(F.count(F.lit(1)).alias("n")).collect())
        running, boundary = 0, None
        for row in sorted(counts, key=lambda r: r["b"]):
            if running + row["n"] >= need:
                boundary = row
                break
            running += row["n"]
        if boundary is None:
            return chosen | inside
        chosen = chosen | (inside & (bucket < F.lit(boundary["b"])))
        need -= running
        inside = inside & (bucket == F.lit(boundary["b"]))
        if boundary["n"] <= _EXACT_RANK_LIMIT:
            break
    last = (keyed.where(inside).orderBy(_H, _H2).limit(need)
            .agg(F.max(F.struct(_H, _H2)).alias("m")).collect()[0]["m"])
    h_cut, h2_cut = F.lit(last[_H]).cast("bigint"), F.lit(last[_H2]).cast("bigint")
    at_or_below = (F.col(_H) < h_cut) | ((F.col(_H) == h_cut) & (F.col(_H2) <= h2_cut))
    return chosen | (inside & at_or_below)


def sample_rows(df: DataFrame, id_cols: list[str], seed: int, fraction: float | None = None,
                n: int | None = None) -> DataFrame:
    """The exact-size repeatable sample of ``df``: ``n`` rows or ``round(fraction * N)``."""
    size = sample_size(df.count(), fraction, n)
    return with_sample_flag(df, id_cols, seed, size).where(F.col(_PICK)).drop(_PICK)


def inject_nulls(df: DataFrame, column: str, id_cols: list[str], fraction: float,
                 seed: int) -> DataFrame:
    """Blank ``column`` on exactly ``round(fraction * N)`` seeded rows (NULLs may be chosen)."""
    size = sample_size(df.count(), fraction=fraction)
    flagged = with_sample_flag(df, id_cols, seed, size)
    blank = F.when(F.col(_PICK), F.lit(None)).otherwise(F.col(column)).cast(df.schema[column].dataType)
    return flagged.withColumn(column, blank).drop(_PICK)


def inject_duplicates(df: DataFrame, id_cols: list[str], fraction: float | None = None,
                      n: int | None = None, seed: int = 0, copy_col: str = "copy_no") -> DataFrame:
    """Every row once with ``copy_col`` 0, plus exact copies of a seeded sample with 1."""
    size = sample_size(df.count(), fraction, n)
    flagged = with_sample_flag(df, id_cols, seed, size)
    originals = flagged.drop(_PICK).withColumn(copy_col, F.lit(0))
    copies = flagged.where(F.col(_PICK)).drop(_PICK).withColumn(copy_col, F.lit(1))
    return originals.unionByName(copies)


def inject_outliers(df: DataFrame, column: str, value: float, id_cols: list[str],
                    fraction: float | None = None, n: int | None = None,
                    seed: int = 0) -> DataFrame:
    """Overwrite ``column`` with ``value`` on exactly the seeded sample, whatever it held."""
    size = sample_size(df.count(), fraction, n)
    flagged = with_sample_flag(df, id_cols, seed, size)
    hit = F.when(F.col(_PICK), F.lit(value)).otherwise(F.col(column)).cast(df.schema[column].dataType)
    return flagged.withColumn(column, hit).drop(_PICK)
