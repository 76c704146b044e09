"""Independent DuckDB statements of the correction history and of settling times."""

from millrace.plans.params import RUN_AT
from millrace.plans.sql_parts import silver_ctes

_VALUES = "(temperature_celsius, vibration_ms2, pressure_bar, status)::VARCHAR"

SILVER_HISTORY_SQL = f"""
WITH {silver_ctes(RUN_AT)},
landing AS (
  SELECT *, {_VALUES} AS v FROM parsed WHERE machine_id IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY machine_id, timestamp, landed_at
    ORDER BY temperature_celsius DESC NULLS LAST, vibration_ms2 DESC NULLS LAST, pressure_bar DESC NULLS LAST,
             status DESC NULLS LAST, source_file DESC) = 1),
stretch AS (
  SELECT *, sum(starts) OVER (PARTITION BY machine_id, timestamp ORDER BY landed_at) AS stretch
  FROM (SELECT *, (lag(v) OVER (PARTITION BY machine_id, timestamp ORDER BY landed_at) IS DISTINCT FROM v)::INT AS starts
        FROM landing)),
joined AS (
  SELECT machine_id, timestamp, stretch, any_value(temperature_celsius) AS temperature_celsius,
         any_value(vibration_ms2) AS vibration_ms2, any_value(pressure_bar) AS pressure_bar,
         any_value(status) AS status, min(landed_at) AS valid_from
  FROM stretch GROUP BY machine_id, timestamp, stretch)
SELECT machine_id, timestamp, temperature_celsius, vibration_ms2, pressure_bar, status, valid_from, valid_to
FROM (SELECT *, lead(valid_from) OVER (PARTITION BY machine_id, timestamp ORDER BY valid_from) AS valid_to FROM joined)
WHERE temperature_celsius IS NOT NULL"""

GOLD_SETTLING_TIMES_SQL = f"""
WITH history AS ({SILVER_HISTORY_SQL}),
changes AS (
  SELECT machine_id, date_trunc('hour', timestamp) AS hour, valid_from AS changed_at, valid_to IS NULL AS holds FROM history
  UNION ALL
  SELECT machine_id, date_trunc('hour', timestamp), valid_to, false FROM history WHERE valid_to IS NOT NULL)
SELECT machine_id, hour, min(changed_at) AS first_at, max(changed_at) AS settled_at,
       count(DISTINCT changed_at) - 1 AS revisions,
       epoch(max(changed_at) - hour - INTERVAL 1 HOUR) / 3600 AS wait_hours, bool_or(holds) AS in_gold
FROM changes GROUP BY machine_id, hour"""
