"""DuckDB statements for the estimates that are exact at small scale."""

from millrace.plans.sql_parts import machines_cte, reading_time

# Exact distinct counts: the sketch is exact while a site-hour has fewer than
# a few hundred machines.
APPROX_DISTINCT_MACHINES_SQL = f"""
WITH {machines_cte()},
r AS (SELECT machine_id, {reading_time('timestamp')} AS ts FROM raw_readings)
SELECT m.site, date_trunc('hour', r.ts) AS hour, count(DISTINCT r.machine_id)::BIGINT AS machines_est
FROM r JOIN m ON r.machine_id = m.machine_id WHERE r.ts IS NOT NULL GROUP BY ALL"""

APPROX_TOP_ERROR_MACHINES_SQL = """
WITH e AS (SELECT machine_id, count(*) AS n FROM raw_readings
           WHERE machine_id IS NOT NULL AND status = 'ERROR' GROUP BY 1),
t AS (SELECT sum(n) AS total FROM e)
SELECT machine_id, n::BIGINT AS errors_est FROM e, t WHERE n > total * 0.001
ORDER BY n DESC, machine_id LIMIT 20"""
