"""Independent DuckDB statements of the incremental jobs' final tables."""

from millrace.plans.params import BACKFILL_END, BACKFILL_START, RUN_AT, SECOND_RUN_AT
from millrace.plans.sql_parts import curated_cte, gold_select, machines_cte, silver_ctes, trimmed, ts

_NEW = """n AS (SELECT machine_id, timestamp, temperature_celsius, vibration_ms2, pressure_bar, status,
              ingested_at, source_file, processed_at FROM silver)"""
_MERGED = """merged AS (
  SELECT * FROM n
  UNION ALL
  SELECT c.* FROM c WHERE NOT EXISTS (
    SELECT 1 FROM n WHERE n.machine_id = c.machine_id AND n.timestamp IS NOT DISTINCT FROM c.timestamp))"""

SILVER_UPSERT_SQL = f"WITH {silver_ctes(RUN_AT)}, {curated_cte()}, {_NEW}, {_MERGED} SELECT * FROM merged"

GOLD_INCREMENTAL_REFRESH_SQL = f"""
WITH {silver_ctes(SECOND_RUN_AT)}, {curated_cte()}, {_NEW}, {_MERGED},
g AS ({gold_select('merged', None)}),
touched AS (SELECT DISTINCT machine_id, date_trunc('hour', timestamp) AS hour FROM n)
SELECT g.*, CASE WHEN EXISTS (SELECT 1 FROM touched t WHERE t.machine_id = g.machine_id
                              AND t.hour IS NOT DISTINCT FROM g.hour)
                 THEN {ts(SECOND_RUN_AT)} ELSE {ts(RUN_AT)} END AS aggregated_at
FROM g"""

GOLD_BACKFILL_RANGE_SQL = f"""
WITH {curated_cte()}, g AS ({gold_select('c', None)})
SELECT g.*, CASE WHEN hour >= {ts(BACKFILL_START)} AND hour < {ts(BACKFILL_END)}
                 THEN {ts(SECOND_RUN_AT)} ELSE {ts(RUN_AT)} END AS aggregated_at
FROM g"""

SILVER_ID_REPAIR_SQL = f"""
WITH {curated_cte()}, {machines_cte()},
r AS (SELECT c.*, n.machine_id AS moved_to
      FROM c LEFT JOIN m n ON n.machine_id = upper({trimmed('c.machine_id')})
                          AND c.machine_id NOT IN (SELECT machine_id FROM m))
SELECT coalesce(moved_to, machine_id) AS machine_id, timestamp, temperature_celsius, vibration_ms2, pressure_bar,
       status, ingested_at, source_file,
       CASE WHEN moved_to IS NULL THEN processed_at ELSE {ts(RUN_AT)} END AS processed_at
FROM r
QUALIFY row_number() OVER (
  PARTITION BY coalesce(r.moved_to, r.machine_id), r.timestamp
  ORDER BY r.ingested_at DESC, r.temperature_celsius DESC NULLS LAST, r.vibration_ms2 DESC NULLS LAST,
           r.pressure_bar DESC NULLS LAST, r.status DESC NULLS LAST, r.source_file DESC, r.moved_to IS NOT NULL) = 1"""

SILVER_REBUILD_DIFF_SQL = f"""
WITH {silver_ctes(RUN_AT)}, {curated_cte()},
o AS (SELECT machine_id, timestamp, (temperature_celsius, vibration_ms2, pressure_bar, status)::VARCHAR AS v FROM c),
n AS (SELECT machine_id, timestamp, (temperature_celsius, vibration_ms2, pressure_bar, status)::VARCHAR AS v FROM silver)
SELECT coalesce(o.machine_id, n.machine_id) AS machine_id, count(o.v) AS old_rows, count(n.v) AS new_rows,
       count(*) FILTER (WHERE o.v IS NULL) AS added, count(*) FILTER (WHERE n.v IS NULL) AS removed,
       count(*) FILTER (WHERE o.v <> n.v) AS changed, count(*) FILTER (WHERE o.v = n.v) AS unchanged
FROM o FULL JOIN n ON o.machine_id = n.machine_id AND o.timestamp IS NOT DISTINCT FROM n.timestamp
GROUP BY ALL"""
