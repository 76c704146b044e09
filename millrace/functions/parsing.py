"""Lenient parsing of landed text into typed values.

Landed readings are text.  Cleaning turns a measure into a DOUBLE and a
reading time into a UTC instant; anything else becomes NULL instead of
failing the job.  Spark's own ``try_cast`` accepts more than a reading can
mean (Java suffixes such as ``1.5d``, hex floats, bare dates), so each parse
first checks the text's shape with a regular expression and only then casts.
All of it stays in JVM expressions, inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space trimmed from both ends of a text: space, tab, LF, VT, FF, CR.
_WHITESPACE_CHARS = " \t\n\u000b\f\r"
# A plain decimal number with optional sign and exponent: 12, -3.5, .5, 1e3.
_DECIMAL_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Not-a-number and infinities, any case, optional sign.
_NAN_TEXT = r"(?i)^[+-]?nan$"
_POS_INF_TEXT = r"(?i)^\+?inf(inity)?$"
_NEG_INF_TEXT = r"(?i)^-inf(inity)?$"
# yyyy-MM-dd, T or space, HH:mm:ss, optional fraction, optional Z.
_READING_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_whitespace(c: Column | str) -> Column:
    """Remove white space (space, tab, line breaks, vertical tab, form feed) at both ends."""
    return F.btrim(_col(c), F.lit(_WHITESPACE_CHARS))


def is_blank(c: Column | str) -> Column:
    """True for empty or white-space-only text, false otherwise (NULL stays NULL)."""
    return strip_whitespace(c) == F.lit("")


def parse_measure(c: Column | str) -> Column:
    """Text -> DOUBLE: the number the trimmed text denotes, NaN/inf spelled out, else NULL.

    The common case (a plain decimal) costs one regular-expression match;
    the spelled-out specials are only tried when it fails.
    """
    text = strip_whitespace(c)
    return (
        F.when(text.rlike(_DECIMAL_NUMBER), text.try_cast("double"))
        .when(text.rlike(_NAN_TEXT), F.lit(float("nan")))
        .when(text.rlike(_POS_INF_TEXT), F.lit(float("inf")))
        .when(text.rlike(_NEG_INF_TEXT), F.lit(float("-inf")))
        .otherwise(F.lit(None).cast("double"))
    )


def parse_timestamp(c: Column | str) -> Column:
    """Text -> TIMESTAMP: a UTC wall-clock reading time, else NULL.

    Accepts ``yyyy-MM-dd`` then ``T`` or a space, ``HH:mm:ss``, an optional
    fraction and an optional ``Z``.  Impossible dates or times give NULL.
    The text is read as UTC whatever the session time zone.
    """
    text = strip_whitespace(c)
    as_utc = F.when(text.endswith("Z"), text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(_READING_TIME), as_utc.try_cast("timestamp")).otherwise(
        F.lit(None).cast("timestamp")
    )


def measure_parse_kind(parsed: Column | str) -> Column:
    """Classify a parsed measure: 'null', 'nan', 'inf', '-inf' or NULL when finite."""
    p = _col(parsed)
    return (
        F.when(p.isNull(), F.lit("null"))
        .when(F.isnan(p), F.lit("nan"))
        .when(p == F.lit(float("inf")), F.lit("inf"))
        .when(p == F.lit(float("-inf")), F.lit("-inf"))
    )


def is_finite(c: Column | str) -> Column:
    """True when a DOUBLE is neither NULL, NaN nor infinite.

    Names its argument once, since Spark would repeat a whole parse for every
    mention.  NaN compares as greater than infinity.
    """
    return F.coalesce(F.abs(_col(c)) < F.lit(float("inf")), F.lit(False))


def is_finite_measure(c: Column | str) -> Column:
    """True when a text parses to a finite number; other text and NULL give false."""
    text = strip_whitespace(c)
    return F.coalesce(text.rlike(_DECIMAL_NUMBER), F.lit(False)) & is_finite(text.try_cast("double"))
