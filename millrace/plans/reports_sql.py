"""Independent DuckDB statements of the report jobs' results."""

from millrace.plans.params import (
    AS_OF_INSTANT,
    LANDING_END,
    LANDING_START,
    RUN_AT,
    SNAPSHOT_END,
    SNAPSHOT_START,
)
from millrace.plans.sql_parts import curated_cte, gold_select, machines_cte, ts

_C = curated_cte()
_M = machines_cte()
_TIMED = "t AS (SELECT * FROM c WHERE timestamp IS NOT NULL)"
_FINITE = "isfinite(temperature_celsius)"

MACHINE_DAILY_SUMMARY_SQL = f"""
WITH {_C}, {_TIMED},
r AS (SELECT *, CAST(timestamp AS DATE) AS day, date_trunc('hour', timestamp) AS hour FROM t),
hot AS (SELECT machine_id, day, count(*) AS hours FROM (
          SELECT machine_id, day, hour FROM r GROUP BY ALL HAVING max(temperature_celsius) > 150.0)
        GROUP BY ALL)
SELECT r.machine_id, r.day, count(*)::BIGINT AS readings, avg(temperature_celsius) AS avg_temp,
       min(temperature_celsius) AS min_temp, max(temperature_celsius) AS max_temp,
       avg(vibration_ms2) AS avg_vibration,
       count(*) FILTER (WHERE status = 'ERROR')::BIGINT AS error_count,
       coalesce(any_value(hot.hours), 0)::BIGINT AS overheated_hours
FROM r LEFT JOIN hot ON r.machine_id = hot.machine_id AND r.day = hot.day
GROUP BY r.machine_id, r.day"""

_SITE_AGG = ("count(*)::BIGINT AS readings, count(*) FILTER (WHERE status = 'ERROR')::BIGINT AS error_count, "
             "avg(temperature_celsius) AS avg_temp, max(temperature_celsius) AS max_temp")
SITE_HOURLY_ROLLUP_SQL = f"""
WITH {_C}, {_M},
r AS (SELECT c.*, m.site, date_trunc('hour', c.timestamp) AS hour
      FROM c LEFT JOIN m ON c.machine_id = m.machine_id WHERE c.timestamp IS NOT NULL)
SELECT hour, 'machine' AS level, site, machine_id, {_SITE_AGG} FROM r GROUP BY hour, site, machine_id
UNION ALL SELECT hour, 'site', site, NULL, {_SITE_AGG} FROM r GROUP BY hour, site
UNION ALL SELECT hour, 'all', NULL, NULL, {_SITE_AGG} FROM r GROUP BY hour"""

STATUS_PIVOT_DAILY_SQL = f"""
WITH {_C}, {_TIMED}
SELECT machine_id, CAST(timestamp AS DATE) AS day,
       count(*) FILTER (WHERE status = 'OK')::BIGINT AS ok,
       count(*) FILTER (WHERE status = 'WARN')::BIGINT AS warn,
       count(*) FILTER (WHERE status = 'ERROR')::BIGINT AS error,
       count(*) FILTER (WHERE status IS NOT NULL AND status NOT IN ('OK', 'WARN', 'ERROR'))::BIGINT AS other,
       count(*) FILTER (WHERE status IS NULL)::BIGINT AS missing
FROM t GROUP BY ALL"""

ROLLUP_BY_TIME_UNIT_SQL = "WITH " + _C + " " + " UNION ALL ".join(
    f"SELECT '{u}' AS unit, * FROM ({gold_select('c', None, u, 'bucket')})"
    for u in ("minute", "hour", "day", "week")
)

LATEST_READING_PER_MACHINE_SQL = f"""
WITH {_C}, x AS (SELECT machine_id, max(timestamp) AS mt FROM c GROUP BY 1)
SELECT c.* FROM c JOIN x ON c.machine_id = x.machine_id AND c.timestamp = x.mt"""

AS_OF_MACHINE_STATE_SQL = f"""
WITH {_C}, x AS (SELECT machine_id, max(timestamp) AS mt FROM c
                 WHERE timestamp <= {ts(AS_OF_INSTANT)} GROUP BY 1)
SELECT c.*, ((epoch_us({ts(AS_OF_INSTANT)}) - epoch_us(c.timestamp)) // 1000000)::BIGINT AS age
FROM c JOIN x ON c.machine_id = x.machine_id AND c.timestamp = x.mt"""

TOP_ERROR_MACHINES_DAILY_SQL = f"""
WITH {_C}, {_TIMED},
d AS (SELECT CAST(timestamp AS DATE) AS day, machine_id,
             count(*) FILTER (WHERE status = 'ERROR') AS errors, count(*) AS readings
      FROM t GROUP BY ALL),
k AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY errors DESC, machine_id) AS rank
      FROM d WHERE errors > 0)
SELECT day, rank::INTEGER AS rank, machine_id, errors::BIGINT AS errors, readings::BIGINT AS readings,
       errors / readings AS error_rate
FROM k WHERE rank <= 10"""

EXACT_TEMPERATURE_PERCENTILES_SQL = f"""
WITH {_C},
v AS (SELECT machine_id, temperature_celsius AS x,
             row_number() OVER (PARTITION BY machine_id ORDER BY temperature_celsius) AS rn,
             count(*) OVER (PARTITION BY machine_id) AS n
      FROM c WHERE isfinite(temperature_celsius) OR isinf(temperature_celsius))
SELECT machine_id, max(n)::BIGINT AS n,
       max(x) FILTER (WHERE rn = (50 * n + 99) // 100) AS p50,
       max(x) FILTER (WHERE rn = (95 * n + 99) // 100) AS p95,
       max(x) FILTER (WHERE rn = (99 * n + 99) // 100) AS p99
FROM v GROUP BY machine_id"""

TEMPERATURE_HISTOGRAM_SQL = f"""
WITH {_C}, {_TIMED}
SELECT machine_id, CAST(timestamp AS DATE) AS day,
       (floor(temperature_celsius / 10) * 10)::DOUBLE AS bin_low, count(*)::BIGINT AS readings
FROM t WHERE {_FINITE} GROUP BY ALL"""

TEMPERATURE_ZSCORE_OUTLIERS_SQL = f"""
WITH {_C}, f AS (SELECT * FROM c WHERE {_FINITE}),
s AS (SELECT machine_id, avg(temperature_celsius) AS mu, stddev_samp(temperature_celsius) AS sd
      FROM f GROUP BY 1)
SELECT f.machine_id, f.timestamp, f.temperature_celsius, (f.temperature_celsius - s.mu) / s.sd AS z
FROM f JOIN s USING (machine_id)
WHERE s.sd > 0 AND abs(f.temperature_celsius - s.mu) > 3 * s.sd"""

THRESHOLD_CROSSINGS_SQL = f"""
WITH {_C}, {_TIMED}
SELECT machine_id, date_trunc('hour', timestamp) AS hour, count(*)::BIGINT AS above,
       min(timestamp) AS first_above, max(temperature_celsius) AS peak
FROM t WHERE temperature_celsius > 150.0 AND (isfinite(temperature_celsius) OR isinf(temperature_celsius)) GROUP BY ALL"""

_LAGGED = f"""
p AS (SELECT machine_id, timestamp, status,
             lag(status) OVER w AS ps, lag(timestamp) OVER w AS pt
      FROM c WHERE timestamp IS NOT NULL
      WINDOW w AS (PARTITION BY machine_id ORDER BY timestamp))"""

STATUS_TRANSITIONS_SQL = f"""
WITH {_C}, {_LAGGED}
SELECT machine_id, ps AS from_status, status AS to_status, count(*)::BIGINT AS transitions,
       min(timestamp) AS first_at
FROM p WHERE pt IS NOT NULL AND ps IS DISTINCT FROM status GROUP BY ALL"""

STATUS_DURATIONS_SQL = f"""
WITH {_C}, {_LAGGED}
SELECT machine_id, ps AS status, sum((epoch_us(timestamp) - epoch_us(pt)) / 1000000.0) AS seconds,
       count(*)::BIGINT AS spells
FROM p WHERE pt IS NOT NULL GROUP BY machine_id, ps"""

READING_GAPS_SQL = f"""
WITH {_C}, {_M},
p AS (SELECT c.machine_id, c.timestamp, m.interval_ms,
             lag(c.timestamp) OVER (PARTITION BY c.machine_id ORDER BY c.timestamp) AS pt
      FROM c JOIN m ON c.machine_id = m.machine_id WHERE c.timestamp IS NOT NULL)
SELECT machine_id, pt AS gap_start, timestamp AS gap_end,
       (floor((epoch_us(timestamp) - epoch_us(pt)) / (interval_ms * 1000)) - 1)::BIGINT AS missed
FROM p WHERE pt IS NOT NULL AND epoch_us(timestamp) - epoch_us(pt) > 2 * interval_ms * 1000"""

ERROR_BURST_SESSIONS_SQL = f"""
WITH {_C},
e AS (SELECT machine_id, timestamp,
             lag(timestamp) OVER (PARTITION BY machine_id ORDER BY timestamp) AS pt
      FROM c WHERE timestamp IS NOT NULL AND status = 'ERROR'),
s AS (SELECT *, sum(CASE WHEN pt IS NULL OR epoch_us(timestamp) - epoch_us(pt) > 600000000
                         THEN 1 ELSE 0 END)
                OVER (PARTITION BY machine_id ORDER BY timestamp ROWS UNBOUNDED PRECEDING) AS b
      FROM e)
SELECT machine_id, min(timestamp) AS burst_start, max(timestamp) AS burst_end,
       count(*)::BIGINT AS errors
FROM s GROUP BY machine_id, b"""

OVERHEAT_EPISODES_SQL = f"""
WITH {_C}, g AS ({gold_select('c', RUN_AT)}),
f AS (SELECT *, epoch_us(hour) // 3600000000
              - row_number() OVER (PARTITION BY machine_id ORDER BY hour) AS island
      FROM g WHERE anomaly_flag AND hour IS NOT NULL)
SELECT machine_id, min(hour) AS first_hour, max(hour) AS last_hour, count(*)::BIGINT AS hours,
       max(max_temp) AS peak_temp, sum(reading_count)::BIGINT AS readings
FROM f GROUP BY machine_id, island"""

ROLLING_TEMPERATURE_MEAN_SQL = f"""
WITH {_C}, {_TIMED}
SELECT r.machine_id, r.timestamp, r.temperature_celsius,
       avg(s.temperature_celsius) AS mean_1h, max(s.temperature_celsius) AS max_1h,
       count(*)::BIGINT AS n_1h
FROM t r JOIN t s ON r.machine_id = s.machine_id
  AND s.timestamp > r.timestamp - INTERVAL 1 HOUR AND s.timestamp <= r.timestamp
GROUP BY r.machine_id, r.timestamp, r.temperature_celsius"""


def _grid(start: str, end: str, machines: str = "m") -> str:
    span_ms = f"(epoch_ms({ts(end)}) - epoch_ms({ts(start)}))"
    return f"""
SELECT {machines}.machine_id, k AS tick_no,
       {ts(start)} + to_microseconds(k * {machines}.interval_ms * 1000) AS tick_at
FROM {machines}, LATERAL range(0, ({span_ms} + {machines}.interval_ms - 1) // {machines}.interval_ms) r(k)"""


MACHINE_TIME_GRID_SQL = f"WITH {_M} {_grid(LANDING_START, LANDING_END)}"

_REPORTING = "rm AS (SELECT * FROM m WHERE machine_id IN (SELECT machine_id FROM c WHERE timestamp IS NOT NULL))"

RESAMPLE_FORWARD_FILL_SQL = f"""
WITH {_C}, {_M}, {_REPORTING},
g AS ({_grid(SNAPSHOT_START, SNAPSHOT_END, 'rm')}),
r AS (SELECT * FROM c WHERE timestamp IS NOT NULL)
SELECT g.machine_id, g.tick_at, r.temperature_celsius, r.vibration_ms2, r.pressure_bar, r.status,
       r.timestamp AS source_at
FROM g ASOF LEFT JOIN r ON g.machine_id = r.machine_id AND g.tick_at >= r.timestamp"""

GAP_FILL_INTERPOLATION_SQL = f"""
WITH {_C}, {_M}, {_REPORTING},
g AS ({_grid(SNAPSHOT_START, SNAPSHOT_END, 'rm')}),
r AS (SELECT machine_id, timestamp, temperature_celsius FROM c WHERE timestamp IS NOT NULL),
b AS (SELECT g.machine_id, g.tick_at, r.timestamp AS t0, r.temperature_celsius AS v0
      FROM g ASOF LEFT JOIN r ON g.machine_id = r.machine_id AND g.tick_at >= r.timestamp),
a AS (SELECT b.*, r.timestamp AS t1, r.temperature_celsius AS v1
      FROM b ASOF LEFT JOIN r ON b.machine_id = r.machine_id AND b.tick_at <= r.timestamp)
SELECT machine_id, tick_at,
       CASE WHEN t0 = tick_at THEN v0
            WHEN t0 IS NOT NULL AND t1 IS NOT NULL
            THEN v0 + (v1 - v0) * ((epoch_us(tick_at) - epoch_us(t0)) / (epoch_us(t1) - epoch_us(t0)))
       END AS temperature,
       NOT coalesce(t0 = tick_at, false) AS filled
FROM a"""

HOURLY_COMPLETENESS_SQL = f"""
WITH {_C}, {_M}, {_REPORTING},
g AS ({_grid(SNAPSHOT_START, SNAPSHOT_END, 'rm')}),
e AS (SELECT g.machine_id, date_trunc('hour', g.tick_at) AS hour, count(*) AS expected
      FROM g JOIN rm ON g.machine_id = rm.machine_id
      WHERE (rm.installed_at IS NULL OR g.tick_at >= rm.installed_at)
        AND (rm.retired_at IS NULL OR g.tick_at < rm.retired_at)
      GROUP BY ALL),
a AS (SELECT machine_id, date_trunc('hour', timestamp) AS hour, count(DISTINCT timestamp) AS actual
      FROM c WHERE timestamp IS NOT NULL AND machine_id IN (SELECT machine_id FROM rm) GROUP BY ALL)
SELECT coalesce(e.machine_id, a.machine_id) AS machine_id, coalesce(e.hour, a.hour) AS hour,
       coalesce(e.expected, 0)::BIGINT AS expected, coalesce(a.actual, 0)::BIGINT AS actual,
       CASE WHEN coalesce(e.expected, 0) > 0 THEN coalesce(a.actual, 0) / e.expected END AS completeness
FROM e FULL OUTER JOIN a ON e.machine_id = a.machine_id AND e.hour = a.hour"""

EWMA_TEMPERATURE_SQL = f"""
WITH RECURSIVE {_C},
t AS (SELECT machine_id, timestamp, temperature_celsius AS x,
             row_number() OVER (PARTITION BY machine_id ORDER BY timestamp) AS rn
      FROM c WHERE timestamp IS NOT NULL AND (isfinite(temperature_celsius) OR isinf(temperature_celsius))),
r AS (SELECT machine_id, rn, timestamp, x, x AS e FROM t WHERE rn = 1
      UNION ALL
      SELECT t.machine_id, t.rn, t.timestamp, t.x, 0.2 * t.x + 0.8 * r.e
      FROM r JOIN t ON t.machine_id = r.machine_id AND t.rn = r.rn + 1)
SELECT machine_id, timestamp, x AS temperature_celsius, e AS ewma FROM r"""

GOLD_DAILY_ROLLUP_SQL = f"""
WITH {_C}, {_TIMED},
d AS (SELECT *, CAST(timestamp AS DATE) AS day, date_trunc('hour', timestamp) AS hour FROM t),
hot AS (SELECT machine_id, day, count(*) AS n FROM (
          SELECT machine_id, day, hour FROM d GROUP BY ALL HAVING max(temperature_celsius) > 150.0)
        GROUP BY ALL)
SELECT d.machine_id, d.day, count(DISTINCT d.hour)::BIGINT AS hours, count(*)::BIGINT AS readings,
       avg(d.temperature_celsius) AS avg_temp, max(d.temperature_celsius) AS max_temp,
       count(*) FILTER (WHERE d.status = 'ERROR')::BIGINT AS error_count,
       coalesce(any_value(hot.n), 0)::BIGINT AS flagged_hours
FROM d LEFT JOIN hot ON d.machine_id = hot.machine_id AND d.day = hot.day
GROUP BY d.machine_id, d.day"""

MACHINE_UPTIME_DAILY_SQL = f"""
WITH {_C}, {_M},
p AS (SELECT c.machine_id, c.timestamp AS t1, m.interval_ms,
             lag(c.timestamp) OVER (PARTITION BY c.machine_id ORDER BY c.timestamp) AS t0
      FROM c JOIN m ON c.machine_id = m.machine_id WHERE c.timestamp IS NOT NULL),
s AS (SELECT machine_id, t0, t1, epoch_us(t1) - epoch_us(t0) > 2 * interval_ms * 1000 AS outage
      FROM p WHERE t0 IS NOT NULL),
d AS (SELECT s.*, CAST(g.day AS DATE) AS day
      FROM s, LATERAL generate_series(CAST(CAST(t0 AS DATE) AS TIMESTAMP), CAST(CAST(t1 AS DATE) AS TIMESTAMP),
                                      INTERVAL 1 DAY) g(day)),
x AS (SELECT machine_id, day, outage,
             greatest(least(epoch_us(t1), epoch_us(CAST(day AS TIMESTAMP)) + 86400000000)
                      - greatest(epoch_us(t0), epoch_us(CAST(day AS TIMESTAMP))), 0) / 1000000.0 AS secs
      FROM d)
SELECT machine_id, day,
       sum(CASE WHEN NOT outage THEN secs ELSE 0.0 END) AS reporting_seconds,
       sum(CASE WHEN outage THEN secs ELSE 0.0 END) AS outage_seconds,
       CASE WHEN sum(secs) > 0 THEN sum(CASE WHEN NOT outage THEN secs ELSE 0.0 END) / sum(secs) END AS uptime
FROM x GROUP BY machine_id, day"""

SITE_OUTAGE_OVERLAP_SQL = f"""
WITH {_C}, {_M}, g AS ({READING_GAPS_SQL}),
h AS (SELECT m.site, g.machine_id, x.hour, greatest(gap_start, x.hour) AS s,
             least(gap_end, x.hour + INTERVAL 1 HOUR) AS e
      FROM g JOIN m ON g.machine_id = m.machine_id,
           LATERAL generate_series(date_trunc('hour', gap_start),
                                   date_trunc('hour', gap_end - INTERVAL 1 MICROSECOND), INTERVAL 1 HOUR) x(hour)),
a AS (SELECT i.site, i.hour, i.s, count(*) AS n
      FROM (SELECT DISTINCT site, hour, s FROM h) i
      JOIN h ON h.site = i.site AND h.hour = i.hour AND h.s <= i.s AND i.s < h.e
      GROUP BY i.site, i.hour, i.s),
top AS (SELECT site, hour, n, s FROM a
        QUALIFY row_number() OVER (PARTITION BY site, hour ORDER BY n DESC, s) = 1),
span AS (SELECT m.site, m.machine_id, min(c.timestamp) AS f, max(c.timestamp) AS l
         FROM c JOIN m ON c.machine_id = m.machine_id WHERE c.timestamp IS NOT NULL GROUP BY ALL),
o AS (SELECT site, hour, count(DISTINCT machine_id) AS machines_out FROM h GROUP BY ALL),
k AS (SELECT o.site, o.hour, count(*) AS machines
      FROM o JOIN span ON span.site = o.site AND f < o.hour + INTERVAL 1 HOUR AND l >= o.hour GROUP BY ALL)
SELECT o.site, o.hour, k.machines, o.machines_out, top.n AS most_at_once, top.s AS most_since
FROM o JOIN k ON k.site = o.site AND k.hour = o.hour JOIN top ON top.site = o.site AND top.hour = o.hour"""
