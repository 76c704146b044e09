"""Independent DuckDB statement of gold after a recall of landed files."""

from millrace.plans.params import RECALLED_FOLDER, RUN_AT, SECOND_RUN_AT
from millrace.plans.sql_parts import gold_select, silver_ctes, ts

_REMAINING = f"(SELECT * FROM raw_readings WHERE NOT starts_with(source_file, '{RECALLED_FOLDER}')) AS remaining"
_CONTENT = "({0}.temperature_celsius, {0}.vibration_ms2, {0}.pressure_bar, {0}.status, {0}.source_file)::VARCHAR"

RECALL_LANDED_FILES_SQL = f"""
WITH o AS (WITH {silver_ctes(RUN_AT)} SELECT * FROM silver),
n AS (WITH {silver_ctes(RUN_AT, _REMAINING)} SELECT * FROM silver),
touched AS (
  SELECT DISTINCT coalesce(o.machine_id, n.machine_id) AS machine_id,
         date_trunc('hour', coalesce(o.timestamp, n.timestamp)) AS hour
  FROM o FULL JOIN n ON o.machine_id = n.machine_id AND o.timestamp IS NOT DISTINCT FROM n.timestamp
  WHERE {_CONTENT.format('o')} IS DISTINCT FROM {_CONTENT.format('n')}),
g AS ({gold_select('n', None)})
SELECT g.*, CASE WHEN EXISTS (SELECT 1 FROM touched t WHERE t.machine_id = g.machine_id
                              AND t.hour IS NOT DISTINCT FROM g.hour)
                 THEN {ts(SECOND_RUN_AT)} ELSE {ts(RUN_AT)} END AS aggregated_at
FROM g"""
