"""Column functions: parsing raw text, bucketing time, rendering readings."""

from millrace.functions.parsing import (
    is_blank,
    measure_parse_kind,
    parse_measure,
    parse_timestamp,
    strip_whitespace,
)
from millrace.functions.time import time_bucket
from millrace.functions.formatting import format_decimal, format_timestamp

__all__ = [
    "format_decimal",
    "format_timestamp",
    "is_blank",
    "measure_parse_kind",
    "parse_measure",
    "parse_timestamp",
    "strip_whitespace",
    "time_bucket",
]
