"""Independent DuckDB statements of the medallion jobs' results."""

from millrace.plans.params import RUN_AT
from millrace.plans.sql_parts import curated_cte, gold_select, silver_ctes, ts, utc

BRONZE_ROWS_SQL = f"""
SELECT machine_id, timestamp, temperature_celsius, vibration_ms2, pressure_bar, status,
       source_file, {utc('landed_at')} AS landed_at, {ts(RUN_AT)} AS ingested_at
FROM raw_readings"""

SILVER_ROWS_SQL = f"WITH {silver_ctes(RUN_AT)} SELECT * FROM silver"

GOLD_HOURLY_SQL = f"WITH {curated_cte()} {gold_select('c', RUN_AT)}"

LAYER_COUNTS_SQL = f"""
WITH {silver_ctes(RUN_AT)},
gold AS ({gold_select('silver', RUN_AT)})
SELECT 'raw' AS layer, count(*)::BIGINT AS row_count FROM raw_readings
UNION ALL SELECT 'bronze', count(*)::BIGINT FROM raw_readings
UNION ALL SELECT 'silver', count(*)::BIGINT FROM silver
UNION ALL SELECT 'gold', count(*)::BIGINT FROM gold"""

MEDALLION_COUNTS_SQL = f"""
WITH {silver_ctes(RUN_AT)},
gold AS ({gold_select('silver', RUN_AT)})
SELECT 'bronze' AS layer, count(*)::BIGINT AS rows_written, count(*)::BIGINT AS table_rows FROM raw_readings
UNION ALL SELECT 'silver', count(*)::BIGINT, count(*)::BIGINT FROM silver
UNION ALL SELECT 'gold', count(*)::BIGINT, count(*)::BIGINT FROM gold"""
