"""DuckDB SQL fragments shared by the independent reference queries.

The reference queries restate each job's result in plain SQL so tests can
compare the Spark plan with a second engine.  These fragments mirror the
parsing rules of :mod:`millrace.functions.parsing`.
"""

from __future__ import annotations


def trimmed(x: str) -> str:
    return f"regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"


def measure(x: str) -> str:
    """Text -> DOUBLE as silver cleaning parses a measure."""
    t = trimmed(x)
    return (
        f"(CASE WHEN regexp_matches(lower({t}), '^[+-]?nan$') THEN 'NaN'::DOUBLE "
        f"WHEN regexp_matches(lower({t}), '^\\+?inf(inity)?$') THEN 'inf'::DOUBLE "
        f"WHEN regexp_matches(lower({t}), '^-inf(inity)?$') THEN '-inf'::DOUBLE "
        f"WHEN regexp_matches({t}, '^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?$') "
        f"THEN TRY_CAST({t} AS DOUBLE) END)"
    )


def reading_time(x: str) -> str:
    """Text -> naive UTC TIMESTAMP as silver cleaning parses a reading time."""
    t = trimmed(x)
    return (
        f"(CASE WHEN regexp_matches({t}, "
        f"'^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[T ][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]+)?Z?$') "
        f"THEN TRY_CAST(replace(regexp_replace({t}, 'Z$', ''), 'T', ' ') AS TIMESTAMP) END)"
    )


def utc(x: str) -> str:
    """A TIMESTAMPTZ as naive UTC wall clock."""
    return f"timezone('UTC', {x})"


def ts(text: str) -> str:
    """A fixed instant literal as naive UTC TIMESTAMP."""
    return f"TIMESTAMP '{text.replace('T', ' ').rstrip('Z')}'"


def curated_cte(name: str = "c") -> str:
    """The curated snapshot with naive UTC times."""
    return (
        f"{name} AS (SELECT machine_id, {utc('timestamp')} AS timestamp, temperature_celsius, "
        f"vibration_ms2, pressure_bar, status, {utc('ingested_at')} AS ingested_at, source_file, "
        f"{utc('processed_at')} AS processed_at FROM curated_readings)"
    )


def machines_cte(name: str = "m") -> str:
    return (
        f"{name} AS (SELECT machine_id, site, model, interval_ms, {utc('installed_at')} AS installed_at, "
        f"{utc('retired_at')} AS retired_at FROM machines)"
    )


def silver_ctes(run_at: str, raw: str = "raw_readings") -> str:
    """CTEs ``parsed`` and ``silver``: raw rows cleaned as silver cleaning does."""
    return f"""
parsed AS (
  SELECT machine_id, {reading_time('timestamp')} AS timestamp,
         {measure('temperature_celsius')} AS temperature_celsius,
         {measure('vibration_ms2')} AS vibration_ms2,
         {measure('pressure_bar')} AS pressure_bar,
         status, {ts(run_at)} AS ingested_at, source_file, {utc('landed_at')} AS landed_at
  FROM {raw}
),
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY machine_id, timestamp
    ORDER BY landed_at DESC NULLS LAST, ingested_at DESC NULLS LAST,
             temperature_celsius DESC NULLS LAST, vibration_ms2 DESC NULLS LAST,
             pressure_bar DESC NULLS LAST, status DESC NULLS LAST, source_file DESC NULLS LAST) AS rn
  FROM parsed
),
silver AS (
  SELECT machine_id, timestamp, temperature_celsius, vibration_ms2, pressure_bar, status,
         ingested_at, source_file, landed_at, {ts(run_at)} AS processed_at
  FROM ranked WHERE rn = 1 AND temperature_celsius IS NOT NULL AND machine_id IS NOT NULL
)"""


def gold_select(source: str, run_at: str | None, unit: str = "hour", bucket: str = "hour") -> str:
    stamp = f",\n       {ts(run_at)} AS aggregated_at" if run_at else ""
    return f"""
SELECT machine_id, date_trunc('{unit}', timestamp) AS {bucket},
       avg(temperature_celsius) AS avg_temp, max(temperature_celsius) AS max_temp,
       avg(vibration_ms2) AS avg_vibration, avg(pressure_bar) AS avg_pressure,
       count(*)::BIGINT AS reading_count,
       count(*) FILTER (WHERE status = 'ERROR')::BIGINT AS error_count,
       max(temperature_celsius) > 150.0 AS anomaly_flag{stamp}
FROM {source} GROUP BY 1, 2"""
