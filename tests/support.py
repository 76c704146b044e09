"""Helpers for comparing a Spark result with an independent DuckDB query."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb
import pandas as pd

INPUT_TABLES = ("raw_readings", "curated_readings", "machines", "service_orders")


def data_dir(name: str) -> str:
    """Folder of one test data set (``sf0.001``, ``sf0.01``, ``odd``...)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        return v
    if isinstance(v, pd.Timestamp):
        if pd.isna(v):
            return None
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat(sep=" ")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return pd.Timestamp(v).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if v is pd.NaT:
        return None
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of(frame: pd.DataFrame) -> Counter:
    out = Counter()
    for rec in frame.itertuples(index=False, name=None):
        out[tuple(_norm(x) for x in rec)] += 1
    return out


def duckdb_rows(sql: str, tables_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in INPUT_TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    table = con.sql(sql).to_arrow_table()
    return table.to_pandas(date_as_object=True, timestamp_as_object=False)


def spark_rows(df) -> pd.DataFrame:
    spark = df.sparkSession
    spark.conf.set("spark.sql.execution.arrow.pyspark.enabled", "true")
    return df.toPandas()


def _split(row):
    key = tuple(v for v in row if not isinstance(v, float))
    nums = tuple(v for v in row if isinstance(v, float))
    return key, nums


def _close(a: tuple, b: tuple) -> bool:
    return all(math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9) for x, y in zip(a, b))


def same_rows(g: Counter, w: Counter) -> tuple[list, list]:
    """Multiset comparison: exact on non-float values, relative 1e-9 on floats."""
    if g == w:
        return [], []
    groups: dict = {}
    for side, rows in ((0, g), (1, w)):
        for row, n in rows.items():
            key, nums = _split(row)
            groups.setdefault(key, ([], []))[side].extend([nums] * n)
    extra, missing = [], []
    for key, (left, right) in groups.items():
        left, right = sorted(left), sorted(right)
        if len(left) != len(right) or not all(_close(a, b) for a, b in zip(left, right)):
            extra.append((key, left[:3]))
            missing.append((key, right[:3]))
    return extra, missing


def assert_same_rows(spark_df, sql: str, tables_dir: str) -> None:
    got = spark_rows(spark_df)
    want = duckdb_rows(sql, tables_dir)
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    extra, missing = same_rows(rows_of(got), rows_of(want))
    if extra or missing:
        raise AssertionError(
            f"rows differ: got {len(got)} want {len(want)}\n"
            f"only in Spark: {extra[:5]}\nonly in DuckDB: {missing[:5]}"
        )
