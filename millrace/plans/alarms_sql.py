"""Independent DuckDB statement of lasting temperature alarms."""

from millrace.plans.sql_parts import curated_cte

TEMPERATURE_ALARMS_SQL = f"""
WITH {curated_cte()},
t AS (SELECT machine_id, timestamp, temperature_celsius AS v FROM c WHERE timestamp IS NOT NULL AND isfinite(temperature_celsius)),
state AS (
  SELECT *, last_value(CASE WHEN v > 150 THEN true WHEN v < 120 THEN false END IGNORE NULLS) OVER (
              PARTITION BY machine_id ORDER BY timestamp) AS is_on FROM t),
raised AS (
  SELECT machine_id, timestamp AS raised_at FROM state
  QUALIFY is_on AND NOT coalesce(lag(is_on) OVER (PARTITION BY machine_id ORDER BY timestamp), false)),
span AS (
  SELECT r.machine_id, r.raised_at, min(s.timestamp) AS cleared_at
  FROM raised r LEFT JOIN t s ON s.machine_id = r.machine_id AND s.timestamp > r.raised_at AND s.v < 120
  GROUP BY ALL)
SELECT p.machine_id, raised_at, cleared_at, max(v) AS peak_temp, count(*) AS readings_above
FROM span p JOIN t ON t.machine_id = p.machine_id AND t.v > 150 AND t.timestamp >= raised_at
                  AND (cleared_at IS NULL OR t.timestamp < cleared_at)
GROUP BY ALL"""
