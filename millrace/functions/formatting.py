"""Render typed readings back into the landed text layout."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def format_timestamp(c: Column | str) -> Column:
    """UTC text ``yyyy-MM-ddTHH:mm:ss``, plus ``.SSS`` when the instant has a fraction.

    Renders in the session zone; the jobs pin it to UTC.
    """
    ts = F.col(c) if isinstance(c, str) else c
    whole = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss")
    has_fraction = (F.unix_micros(ts) % F.lit(1_000_000)) != F.lit(0)
    return F.when(
        has_fraction, F.concat(whole, F.lit("."), F.date_format(ts, "SSS"))
    ).otherwise(whole)


def format_decimal(c: Column | str, decimals: int) -> Column:
    """Round half away from zero and write the shortest text with >= 1 decimal.

    75 -> '75.0', 74.2 -> '74.2', NaN -> 'NaN', +-infinity -> 'inf' / '-inf';
    NULL stays NULL.  Fixed-point text via DECIMAL avoids scientific notation;
    larger numbers than DECIMAL holds have no fraction left to round.
    """
    v = F.col(c) if isinstance(c, str) else c
    fixed = F.round(v, decimals).try_cast(f"decimal(38,{decimals})").cast("string")
    trimmed = F.regexp_replace(F.regexp_replace(fixed, "0+$", ""), r"\.$", ".0")
    if decimals == 0:
        trimmed = F.concat(fixed, F.lit(".0"))
    text = F.regexp_replace(trimmed, r"^-(0\.0)$", "$1")
    return (
        F.when(v.isNull(), F.lit(None).cast("string"))
        .when(F.isnan(v), F.lit("NaN"))
        .when(v == F.lit(float("inf")), F.lit("inf"))
        .when(v == F.lit(float("-inf")), F.lit("-inf"))
        .otherwise(F.coalesce(text, F.format_string("%.1f", v.cast("double"))))
    )
