"""Segmented time-order scans equal plain per-key windows on built rows."""

import datetime as dt
import math

import pandas as pd
from pyspark.sql import Window
from pyspark.sql import functions as F

from millrace.operators.sequence import previous_row, running_sum, sessions
from millrace.operators.smoothing import ewma
from tests.support import rows_of, spark_rows


def _readings(spark):
    # Made-up readings: a busy key, a key with multi-day gaps, a key with one row,
    # rows straddling midnight and a missing value.
    base = dt.datetime(2026, 1, 1, 23, 50)
    rows = []
    for i in range(300):
        rows.append(("hot", base + dt.timedelta(minutes=i), float(i % 7), "OK" if i % 5 else "ERROR"))
    for d in (0, 3, 3.01, 9):
        rows.append(("gappy", base + dt.timedelta(days=d), d * 10.0, "WARN"))
    rows.append(("single", base, 1.0, None))
    rows.append(("gappy", base + dt.timedelta(days=5), None, "OK"))
    return spark.createDataFrame(rows, "k string, t timestamp, v double, s string")


def test_previous_row_and_running_sum(spark):
    df = _readings(spark)
    w = Window.partitionBy("k").orderBy("t")
    want = df.select("k", "t", F.lag("t").over(w).alias("prev_t"), F.lag("s").over(w).alias("prev_s"),
                     F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("cum"))
    got = running_sum(previous_row(df, ["k"], ["t"], ["s"]), ["k"], ["t"], "v", "cum")
    assert rows_of(spark_rows(got.select(*want.columns))) == rows_of(spark_rows(want))


def test_sessions(spark):
    df = _readings(spark).where("k = 'gappy'")
    got = sessions(df, ["k"], "t", 86400.0, "n").orderBy("t").select("n").collect()
    assert [r[0] for r in got] == [1, 2, 2, 3, 4]


def test_ewma_matches_pandas(spark):
    df = _readings(spark).where(F.col("v").isNotNull())
    got = spark_rows(ewma(df.withColumnRenamed("k", "machine_id").withColumnRenamed("t", "timestamp"),
                          "v", 0.2, unit="hour"))
    pdf = spark_rows(df).sort_values(["k", "t"])
    for key, part in pdf.groupby("k"):
        want = part["v"].ewm(alpha=0.2, adjust=False).mean().to_numpy()
        have = got[got.machine_id == key].sort_values("timestamp")["ewma"].to_numpy()
        assert len(want) == len(have)
        assert all(abs(a - b) <= 1e-9 * max(1.0, abs(a)) for a, b in zip(want, have))
        assert isinstance(pd.Series(have).iloc[0], float)


def test_average_stays_infinite_after_an_infinite_value(spark):
    # Invented: three weeks of readings, an infinite one in the first.
    values = [1.0] * 5 + [math.inf] + [2.0] * 14
    rows = [("M", dt.datetime(2026, 1, 5) + dt.timedelta(days=k), v) for k, v in enumerate(values)]
    table = spark.createDataFrame(rows, "machine_id string, timestamp timestamp, temperature_celsius double")
    found = [r["ewma"] for r in ewma(table).orderBy("timestamp").collect()]
    assert found[:5] == [1.0] * 5 and found[5:] == [math.inf] * 15
