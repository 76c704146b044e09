"""Independent DuckDB statements of the deterministic landing-format jobs."""

from millrace.plans.sql_parts import utc

_COLS = ("machine_id", "timestamp", "temperature_celsius", "vibration_ms2", "pressure_bar", "status")

CSV_LANDING_EXPORT_SQL = "SELECT " + ", ".join(
    f"NULLIF({c}, '') AS {c}" for c in _COLS) + " FROM raw_readings"


def _decimal_text(x: str, d: int) -> str:
    fixed = f"round({x}::DECIMAL(38,10), {d})::DECIMAL(38,{d})::VARCHAR"
    text = f"regexp_replace(regexp_replace({fixed}, '0+$', ''), '\\.$', '.0')"
    return (f"CASE WHEN {x} IS NULL THEN NULL WHEN NOT isfinite({x}) AND NOT isinf({x}) THEN 'NaN' "
            f"WHEN {x} = 'inf'::DOUBLE THEN 'inf' WHEN {x} = '-inf'::DOUBLE THEN '-inf' "
            f"ELSE {text} END")


_TS = utc("timestamp")
FORMAT_READINGS_SQL = f"""
SELECT machine_id,
       strftime({_TS}, '%Y-%m-%dT%H:%M:%S')
         || CASE WHEN epoch_us({_TS}) % 1000000 <> 0
                 THEN '.' || lpad(((epoch_us({_TS}) % 1000000) // 1000)::VARCHAR, 3, '0') ELSE '' END
         AS timestamp,
       {_decimal_text('temperature_celsius', 2)} AS temperature_celsius,
       {_decimal_text('vibration_ms2', 3)} AS vibration_ms2,
       {_decimal_text('pressure_bar', 2)} AS pressure_bar,
       status
FROM curated_readings"""
