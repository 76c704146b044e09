"""Independent DuckDB statements of the landing audit jobs' results."""

from millrace.plans.params import RUN_AT
from millrace.plans.sql_parts import (
    curated_cte,
    machines_cte,
    measure,
    reading_time,
    silver_ctes,
    trimmed,
    utc,
)

_M = machines_cte()
_P = f"""p AS (SELECT *, {reading_time('timestamp')} AS ts,
       {measure('temperature_celsius')} AS t, {measure('vibration_ms2')} AS v,
       {measure('pressure_bar')} AS pr, {utc('landed_at')} AS landed
FROM raw_readings)"""


def _blank(c: str) -> str:
    return f"({trimmed(c)} = '')"


def _finite(x: str) -> str:
    return f"isfinite({x})"


CONFLICTING_COPIES_REPORT_SQL = f"""
WITH {_P}
SELECT machine_id, ts AS timestamp, count(*)::BIGINT AS copies,
       count(DISTINCT (t, v, pr, status))::BIGINT AS variants,
       count(DISTINCT (source_file, landed))::BIGINT AS files,
       min(landed) AS first_landed, max(landed) AS last_landed
FROM p WHERE machine_id IS NOT NULL AND ts IS NOT NULL
GROUP BY machine_id, ts HAVING count(DISTINCT (t, v, pr, status)) > 1"""

LATE_ARRIVAL_REPORT_SQL = f"""
WITH {_P}, {_M},
d AS (SELECT m.site, p.landed, (epoch_us(p.landed) - epoch_us(p.ts)) / 1000000.0 AS delay
      FROM p JOIN m ON p.machine_id = m.machine_id WHERE p.ts IS NOT NULL)
SELECT site, CAST(landed AS DATE) AS landing_day, count(*)::BIGINT AS readings,
       count(*) FILTER (WHERE delay > 3600)::BIGINT AS late, max(delay) AS max_delay,
       avg(delay) AS avg_delay
FROM d GROUP BY ALL"""

FILE_INGEST_AUDIT_SQL = f"""
WITH {_P}
SELECT source_file, landed AS landed_at, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE machine_id IS NULL OR {_blank('machine_id')})::BIGINT AS bad_id,
       count(*) FILTER (WHERE ts IS NULL)::BIGINT AS bad_time,
       count(*) FILTER (WHERE t IS NULL)::BIGINT AS bad_temperature,
       count(DISTINCT machine_id)::BIGINT AS machines,
       min(ts) AS first_reading, max(ts) AS last_reading
FROM p GROUP BY source_file, landed"""

REDELIVERED_FILES_SQL = f"""
WITH r AS (SELECT *, {utc('landed_at')} AS landed FROM raw_readings),
f AS (SELECT source_file, count(DISTINCT landed) AS landings, min(landed) AS first_landed,
             max(landed) AS last_landed FROM r GROUP BY 1 HAVING count(DISTINCT landed) >= 2),
x AS (SELECT r.source_file, machine_id, timestamp, temperature_celsius, vibration_ms2, pressure_bar, status,
             count(*) FILTER (WHERE r.landed = f.first_landed) AS n_first,
             count(*) FILTER (WHERE r.landed = f.last_landed) AS n_last
      FROM r JOIN f ON r.source_file = f.source_file GROUP BY ALL)
SELECT f.source_file, f.landings::BIGINT AS landings, f.first_landed, f.last_landed,
       sum(n_first)::BIGINT AS rows_first, sum(n_last)::BIGINT AS rows_last,
       sum(greatest(n_last - n_first, 0))::BIGINT AS changed
FROM f JOIN x ON f.source_file = x.source_file
GROUP BY f.source_file, f.landings, f.first_landed, f.last_landed"""


def _profile(col: str, parse: str | None) -> str:
    unparseable = f"count(*) FILTER (WHERE {col} IS NOT NULL AND {parse} IS NULL)" if parse else "0"
    return f"""SELECT '{col}' AS column_name, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE {col} IS NULL)::BIGINT AS nulls,
       count(*) FILTER (WHERE {_blank(col)})::BIGINT AS blanks,
       ({unparseable})::BIGINT AS unparseable,
       count(DISTINCT {col})::BIGINT AS "distinct",
       max(length({col}))::BIGINT AS max_length
FROM raw_readings"""


RAW_QUALITY_PROFILE_SQL = "\nUNION ALL ".join([
    _profile("machine_id", None),
    _profile("timestamp", reading_time("timestamp")),
    _profile("temperature_celsius", measure("temperature_celsius")),
    _profile("vibration_ms2", measure("vibration_ms2")),
    _profile("pressure_bar", measure("pressure_bar")),
    _profile("status", None),
])


def _cast_audit(col: str) -> str:
    return f"""SELECT '{col}' AS column_name, {col} AS text, count(*)::BIGINT AS rows,
       CASE WHEN {measure(col)} IS NULL THEN 'null' WHEN NOT isfinite({measure(col)}) AND NOT isinf({measure(col)}) THEN 'nan'
            WHEN {measure(col)} = 'inf'::DOUBLE THEN 'inf' ELSE '-inf' END AS parsed
FROM raw_readings WHERE {col} IS NOT NULL
  AND ({measure(col)} IS NULL OR NOT {_finite(measure(col))})
GROUP BY {col}"""


MEASURE_CAST_AUDIT_SQL = "\nUNION ALL ".join(_cast_audit(c) for c in
                                             ("temperature_celsius", "vibration_ms2", "pressure_bar"))

UNKNOWN_MACHINE_READINGS_SQL = f"""
WITH u AS (SELECT machine_id, count(*)::BIGINT AS rows FROM raw_readings
           WHERE machine_id IS NOT NULL AND machine_id NOT IN (SELECT machine_id FROM machines)
           GROUP BY 1)
SELECT u.machine_id, u.rows, m.machine_id AS suggested
FROM u LEFT JOIN machines m ON upper({trimmed('u.machine_id')}) = m.machine_id"""

REGISTRY_COVERAGE_SQL = f"""
WITH {silver_ctes(RUN_AT)}, {_M},
s AS (SELECT machine_id, timestamp FROM silver WHERE timestamp IS NOT NULL)
SELECT m.machine_id, count(s.timestamp)::BIGINT AS readings, min(s.timestamp) AS first_reading,
       max(s.timestamp) AS last_reading,
       count(*) FILTER (WHERE s.timestamp < m.installed_at)::BIGINT AS before_install,
       count(*) FILTER (WHERE s.timestamp >= m.retired_at)::BIGINT AS after_retire,
       count(s.timestamp) = 0 AS silent
FROM m LEFT JOIN s ON m.machine_id = s.machine_id GROUP BY m.machine_id"""

SILVER_KEY_LOSS_REPORT_SQL = f"""
WITH {silver_ctes(RUN_AT)},
k AS (SELECT machine_id, count(*) AS keys,
             count(*) FILTER (WHERE temperature_celsius IS NULL) AS dropped,
             count(*) FILTER (WHERE temperature_celsius IS NOT NULL AND machine_id IS NOT NULL) AS kept
      FROM ranked WHERE rn = 1 GROUP BY 1),
r AS (SELECT machine_id, count(*) AS raw_rows FROM raw_readings GROUP BY 1)
SELECT r.machine_id, r.raw_rows::BIGINT AS raw_rows, k.keys::BIGINT AS keys,
       (r.raw_rows - k.keys)::BIGINT AS copies_removed, k.dropped::BIGINT AS dropped_no_temperature,
       k.kept::BIGINT AS silver_rows
FROM r JOIN k ON r.machine_id IS NOT DISTINCT FROM k.machine_id"""


def _bad_optional(col: str) -> str:
    return f"({col} IS NOT NULL AND NOT coalesce({_finite(measure(col))}, false))"


RAW_VALIDATION_QUARANTINE_SQL = f"""
WITH q AS (SELECT machine_id, timestamp, temperature_celsius, vibration_ms2, pressure_bar, status,
       source_file, {utc('landed_at')} AS landed_at,
       CASE WHEN machine_id IS NULL OR {_blank('machine_id')} THEN 'missing_machine_id'
            WHEN {reading_time('timestamp')} IS NULL THEN 'bad_timestamp'
            WHEN temperature_celsius IS NULL THEN 'missing_temperature'
            WHEN {_bad_optional('temperature_celsius')} THEN 'bad_temperature'
            WHEN {_bad_optional('vibration_ms2')} THEN 'bad_vibration'
            WHEN {_bad_optional('pressure_bar')} THEN 'bad_pressure'
            WHEN status IS NULL OR status NOT IN ('OK', 'WARN', 'ERROR') THEN 'bad_status'
       END AS reason
FROM raw_readings)
SELECT *, reason IS NOT NULL AS quarantined FROM q"""

HOUR_OF_DAY_BASELINE_SQL = f"""
WITH {silver_ctes(RUN_AT)}, {curated_cte()},
b AS (SELECT machine_id, hour(timestamp) AS hod, avg(temperature_celsius) AS baseline_mean,
             count(*)::BIGINT AS baseline_n
      FROM c WHERE timestamp IS NOT NULL AND {_finite('temperature_celsius')} GROUP BY 1, 2)
SELECT s.machine_id, s.timestamp, s.temperature_celsius, b.baseline_mean,
       s.temperature_celsius - b.baseline_mean AS deviation, b.baseline_n
FROM silver s JOIN b ON s.machine_id = b.machine_id AND hour(s.timestamp) = b.hod
WHERE s.timestamp IS NOT NULL AND {_finite('s.temperature_celsius')}"""
