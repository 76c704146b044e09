"""DuckDB statement of the same-site correlation job (the only exact one among the models)."""

from millrace.plans.sql_parts import curated_cte, machines_cte

SITE_TEMPERATURE_CORRELATION_SQL = f"""
WITH {curated_cte()}, {machines_cte()},
h AS (SELECT c.machine_id, m.site, date_trunc('hour', c.timestamp) AS hour, avg(c.temperature_celsius) AS x
      FROM c JOIN m ON c.machine_id = m.machine_id
      WHERE c.timestamp IS NOT NULL AND isfinite(c.temperature_celsius) GROUP BY ALL),
p AS (SELECT a.site, a.machine_id AS machine_a, b.machine_id AS machine_b, a.x AS xa, b.x AS xb
      FROM h a JOIN h b ON a.site = b.site AND a.hour = b.hour AND a.machine_id < b.machine_id)
SELECT site, machine_a, machine_b, count(*)::BIGINT AS shared_hours,
       CASE WHEN var_pop(xa) > 0 AND var_pop(xb) > 0 THEN corr(xa, xb) END AS correlation
FROM p GROUP BY ALL HAVING count(*) >= 24"""
