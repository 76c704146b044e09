"""Independent DuckDB statement of the effect of service work."""

from millrace.plans.incremental_sql import SILVER_UPSERT_SQL
from millrace.plans.sql_parts import machines_cte, trimmed, utc


def _side(name: str, start: str, end: str) -> str:
    return f"""{name} AS (
  SELECT o.order_id, count(u.machine_id) AS readings, count(*) FILTER (u.status = 'ERROR') AS errors,
         quantile_disc(u.temperature_celsius, 0.5) FILTER (isfinite(u.temperature_celsius)) AS median_temp,
         avg(u.vibration_ms2) FILTER (isfinite(u.vibration_ms2)) AS avg_vibration
  FROM o LEFT JOIN upserted u ON u.machine_id = o.machine_id AND u.timestamp >= {start} AND u.timestamp < {end}
  GROUP BY o.order_id)"""


SERVICE_EFFECT_REPORT_SQL = f"""
WITH upserted AS ({SILVER_UPSERT_SQL}), {machines_cte()},
o AS (SELECT order_id, upper({trimmed('machine_id')}) AS machine_id, upper({trimmed('kind')}) AS kind,
             {utc('opened_at')} AS opened, {utc('closed_at')} AS closed
      FROM service_orders WHERE closed_at >= opened_at AND upper({trimmed('machine_id')}) IN (SELECT machine_id FROM m)),
{_side('b', 'o.opened - INTERVAL 24 HOUR', 'o.opened')},
{_side('a', 'o.closed', 'o.closed + INTERVAL 24 HOUR')}
SELECT o.order_id, o.machine_id, o.kind, b.readings AS readings_before, a.readings AS readings_after,
       b.errors / nullif(b.readings, 0) AS error_rate_before, a.errors / nullif(a.readings, 0) AS error_rate_after,
       b.median_temp AS median_temp_before, a.median_temp AS median_temp_after,
       b.avg_vibration AS avg_vibration_before, a.avg_vibration AS avg_vibration_after
FROM o JOIN b USING (order_id) JOIN a USING (order_id)"""
