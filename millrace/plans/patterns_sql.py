"""Independent DuckDB statement of status patterns before repairs."""

from millrace.plans.incremental_sql import SILVER_UPSERT_SQL
from millrace.plans.repairs_sql import LOGGED_REPAIRS
from millrace.plans.sql_parts import trimmed

STATUS_PATTERNS_BEFORE_REPAIRS_SQL = f"""
WITH upserted AS ({SILVER_UPSERT_SQL}), {LOGGED_REPAIRS},
s AS (SELECT machine_id, timestamp, CASE WHEN upper({trimmed('status')}) IN ('OK', 'WARN', 'ERROR')
                                         THEN upper({trimmed('status')}) ELSE 'OTHER' END AS a
      FROM upserted WHERE timestamp IS NOT NULL AND machine_id IN (SELECT machine_id FROM m)),
l AS (SELECT *, lag(a, 1) OVER w AS b, lag(a, 2) OVER w AS c, lag(a, 3) OVER w AS d,
             EXISTS (SELECT 1 FROM r WHERE r.machine_id = s.machine_id AND r.opened >= s.timestamp
                                       AND r.opened < s.timestamp + INTERVAL 24 HOUR) AS followed
      FROM s WINDOW w AS (PARTITION BY machine_id ORDER BY timestamp)),
p AS (SELECT b || '>' || a AS pattern, 2::BIGINT AS length, followed FROM l
      UNION ALL SELECT c || '>' || b || '>' || a, 3, followed FROM l
      UNION ALL SELECT d || '>' || c || '>' || b || '>' || a, 4, followed FROM l),
n AS (SELECT pattern, length, count(*) AS occurrences, count(*) FILTER (followed) AS followed
      FROM p WHERE pattern IS NOT NULL GROUP BY ALL)
SELECT *, followed / occurrences / nullif(sum(followed) OVER w / sum(occurrences) OVER w, 0) AS lift
FROM n WINDOW w AS (PARTITION BY length)"""
