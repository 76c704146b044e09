"""Text parsing and rendering rules on small odd inputs."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from millrace.functions.formatting import format_decimal, format_timestamp
from millrace.functions.parsing import (
    is_blank,
    is_finite,
    is_finite_measure,
    measure_parse_kind,
    parse_measure,
    parse_timestamp,
)

MEASURES = [
    ("74.5", 74.5), (" 74.5 ", 74.5), ("\t3\n", 3.0), ("-0.5", -0.5), (".5", 0.5), ("+1.", 1.0),
    ("1e3", 1000.0), ("NaN", "nan"), ("nan", "nan"), ("-NaN", "nan"), ("inf", math.inf),
    ("+Infinity", math.inf), ("-inf", -math.inf), ("74,5", None), ("1.2.3", None), ("", None),
    ("  ", None), ("n/a", None), ("1.5d", None), ("0x1p3", None), ("1_000", None), ("--", None),
    (None, None),
]


def test_parse_measure(spark):
    df = spark.createDataFrame([(t,) for t, _ in MEASURES], "t string")
    got = [r["v"] for r in df.select(parse_measure("t").alias("v")).collect()]
    for (text, want), value in zip(MEASURES, got):
        if want == "nan":
            assert value is not None and math.isnan(value), text
        else:
            assert value == want, (text, value)


TIMES = [
    ("2026-01-01T00:00:00", dt.datetime(2026, 1, 1)),
    ("2026-01-01 00:00:00", dt.datetime(2026, 1, 1)),
    ("2026-01-01T00:00:00Z", dt.datetime(2026, 1, 1)),
    (" 2026-01-01T10:05:00 ", dt.datetime(2026, 1, 1, 10, 5)),
    ("2026-01-01T00:00:00.123", dt.datetime(2026, 1, 1, 0, 0, 0, 123000)),
    ("1970-01-01T00:00:00", dt.datetime(1970, 1, 1)),
    ("2026-13-01T00:00:00", None), ("2026-01-05T25:10:00", None), ("2026-02-30T00:00:00", None),
    ("31/01/2026 10:05", None), ("2026-01-01", None), ("bad", None), ("", None), (None, None),
]


def test_parse_timestamp_is_utc_whatever_the_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(t,) for t, _ in TIMES], "t string")
        got = [r["u"] for r in df.select(F.unix_micros(parse_timestamp("t")).alias("u")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    epoch = dt.datetime(1970, 1, 1)
    for (text, want), micros in zip(TIMES, got):
        expected = None if want is None else (want - epoch) // dt.timedelta(microseconds=1)
        assert micros == expected, text


def test_blank_and_kind(spark):
    df = spark.createDataFrame([("",), ("  \t",), ("x",), (None,)], "t string")
    assert [r[0] for r in df.select(is_blank("t")).collect()] == [True, True, False, None]
    kinds = spark.createDataFrame([(None,), (float("nan"),), (math.inf,), (-math.inf,), (1.0,)],
                                  "v double").select(measure_parse_kind("v")).collect()
    assert [r[0] for r in kinds] == ["null", "nan", "inf", "-inf", None]


@pytest.mark.parametrize("value,decimals,text", [
    (75.0, 2, "75.0"), (74.2, 2, "74.2"), (74.256, 2, "74.26"), (-0.001, 2, "0.0"),
    (2.0005, 3, "2.001"), (1.005, 2, "1.01"), (9999.99, 2, "9999.99"), (12345678.9, 2, "12345678.9"),
    (float("nan"), 2, "NaN"), (None, 2, None),
])
def test_format_decimal(spark, value, decimals, text):
    df = spark.createDataFrame([(value,)], "v double")
    assert df.select(format_decimal("v", decimals)).first()[0] == text


def test_format_timestamp(spark):
    rows = [(dt.datetime(2026, 1, 1, 10, 5),), (dt.datetime(2026, 1, 1, 10, 5, 7, 250000),), (None,)]
    df = spark.createDataFrame(rows, "t timestamp")
    got = [r[0] for r in df.select(format_timestamp("t")).collect()]
    assert got == ["2026-01-01T10:05:00", "2026-01-01T10:05:07.250", None]


def test_finite_measures(spark):
    texts = [t for t, _ in MEASURES] + ["1e999", "-1e999"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select("t", is_finite_measure("t").alias("text"), is_finite(parse_measure("t")).alias("parsed")).collect()
    want = {t for t, v in MEASURES if v not in (None, "nan", math.inf, -math.inf)}
    assert all(r["text"] == r["parsed"] == (r["t"] in want) for r in rows)


def test_finite_check_computes_its_argument_once(spark):
    assert str(is_finite(F.col("measured"))).count("measured") == 1
