"""Independent DuckDB statements of the repair reports."""

from millrace.plans.incremental_sql import SILVER_UPSERT_SQL
from millrace.plans.params import LANDING_END, SNAPSHOT_START
from millrace.plans.sql_parts import gold_select, machines_cte, trimmed, ts, utc

LOGGED_REPAIRS = f"""{machines_cte()},
r AS (SELECT DISTINCT upper({trimmed('machine_id')}) AS machine_id, {utc('opened_at')} AS opened
      FROM service_orders
      WHERE upper({trimmed('kind')}) = 'REPAIR' AND upper({trimmed('machine_id')}) IN (SELECT machine_id FROM m))"""

REPAIR_WARNING_SCORECARD_SQL = f"""
WITH upserted AS ({SILVER_UPSERT_SQL}), g AS ({gold_select('upserted', None)}), {LOGGED_REPAIRS},
h AS (SELECT machine_id, hour + INTERVAL 1 HOUR AS ended, anomaly_flag
      FROM g WHERE hour IS NOT NULL AND machine_id IN (SELECT machine_id FROM m)),
p AS (SELECT r.machine_id, r.opened, count(h.ended) AS hours, min(h.ended) FILTER (h.anomaly_flag) AS warned_at
      FROM r LEFT JOIN h ON h.machine_id = r.machine_id AND r.opened >= h.ended AND r.opened < h.ended + INTERVAL 24 HOUR
      GROUP BY ALL),
w AS (SELECT h.machine_id, NOT EXISTS (
        SELECT 1 FROM r WHERE r.machine_id = h.machine_id AND r.opened >= h.ended
                          AND r.opened < h.ended + INTERVAL 24 HOUR) AS wrong
      FROM h WHERE anomaly_flag),
pm AS (SELECT model, count(*) AS repairs, count(warned_at) AS warned, count(*) FILTER (hours = 0) AS unseen,
              avg(epoch(opened - warned_at) / 3600) AS lead FROM p JOIN m USING (machine_id) GROUP BY model),
wm AS (SELECT model, count(*) AS warnings, count(*) FILTER (wrong) AS false_warnings
       FROM w JOIN m USING (machine_id) GROUP BY model)
SELECT k.model, coalesce(repairs, 0) AS repairs, coalesce(warned, 0) AS warned, coalesce(unseen, 0) AS unseen,
       lead AS mean_lead_hours, coalesce(warnings, 0) AS warnings, coalesce(false_warnings, 0) AS false_warnings
FROM (SELECT DISTINCT model FROM m) k
LEFT JOIN pm ON pm.model IS NOT DISTINCT FROM k.model LEFT JOIN wm ON wm.model IS NOT DISTINCT FROM k.model"""

REPAIR_FREE_SURVIVAL_SQL = f"""
WITH {LOGGED_REPAIRS},
w AS (SELECT machine_id, model, greatest({ts(SNAPSHOT_START)}, installed_at) AS begun,
             least({ts(LANDING_END)}, retired_at) AS ended FROM m),
b AS (SELECT machine_id, model, begun, ended FROM w WHERE begun < ended
      UNION ALL SELECT machine_id, model, opened, ended FROM w JOIN r USING (machine_id) WHERE opened > begun AND opened < ended),
s AS (SELECT b.model, b.machine_id, b.begun, min(n.begun) AS repair,
             floor(epoch(coalesce(min(n.begun), b.ended) - b.begun) / 86400)::BIGINT AS days
      FROM b LEFT JOIN b n ON n.machine_id = b.machine_id AND n.begun > b.begun
      GROUP BY b.model, b.machine_id, b.begun, b.ended),
d AS (SELECT model, days, count(*) AS repairs FROM s WHERE repair IS NOT NULL GROUP BY ALL),
k AS (SELECT d.model, d.days, count(*) AS at_risk, any_value(d.repairs) AS repairs
      FROM d JOIN s ON s.model IS NOT DISTINCT FROM d.model AND s.days >= d.days GROUP BY d.model, d.days)
SELECT k.model, k.days, any_value(k.at_risk) AS at_risk, any_value(k.repairs) AS repairs,
       product(1 - e.repairs / e.at_risk) AS survival
FROM k JOIN k e ON e.model IS NOT DISTINCT FROM k.model AND e.days <= k.days GROUP BY k.model, k.days"""
