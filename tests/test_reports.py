"""Report jobs compared with independent DuckDB statements."""

import pytest

from millrace.plans import landing_audit, landing_audit_sql, reports, reports_sql
from tests.support import assert_same_rows, data_dir

REPORTS = [
    "machine_daily_summary", "site_hourly_rollup", "status_pivot_daily", "rollup_by_time_unit",
    "latest_reading_per_machine", "as_of_machine_state", "top_error_machines_daily",
    "exact_temperature_percentiles", "temperature_histogram", "temperature_zscore_outliers",
    "threshold_crossings", "status_transitions", "status_durations", "reading_gaps",
    "error_burst_sessions", "overheat_episodes", "rolling_temperature_mean", "hourly_completeness",
    "ewma_temperature", "gold_daily_rollup", "machine_uptime_daily", "site_outage_overlap",
]
# Jobs whose output is the full tick grid (millions of rows): checked on the smallest set.
GRID_REPORTS = ["machine_time_grid", "resample_forward_fill", "gap_fill_interpolation"]
AUDITS = [
    "conflicting_copies_report", "late_arrival_report", "file_ingest_audit", "redelivered_files",
    "raw_quality_profile", "measure_cast_audit", "unknown_machine_readings", "registry_coverage",
    "silver_key_loss_report", "raw_validation_quarantine", "hour_of_day_baseline",
]


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", REPORTS)
def test_report_matches_duckdb(spark, data, name):
    d = data_dir(data)
    assert_same_rows(getattr(reports, name)(spark, d), getattr(reports_sql, name.upper() + "_SQL"), d)


@pytest.mark.parametrize("name", GRID_REPORTS)
def test_grid_report_matches_duckdb(spark, name):
    d = data_dir("sf0.001")
    assert_same_rows(getattr(reports, name)(spark, d), getattr(reports_sql, name.upper() + "_SQL"), d)


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", AUDITS)
def test_landing_audit_matches_duckdb(spark, data, name):
    d = data_dir(data)
    assert_same_rows(getattr(landing_audit, name)(spark, d),
                     getattr(landing_audit_sql, name.upper() + "_SQL"), d)


def test_registry_joins_after_the_machine_day_window(spark):
    """A busy machine's rows must not meet in one partition before the window."""
    readings = spark.createDataFrame([], "machine_id string, timestamp timestamp, temperature_celsius double")
    machines = spark.createDataFrame([], "machine_id string, interval_ms long")
    for job in (reports.gaps, reports.uptime_by_day):
        plan = job(readings.repartition(2), machines)._jdf.queryExecution().analyzed().toString()
        joins = [k for k, line in enumerate(plan.splitlines()) if "Join" in line]
        assert joins and any("Window" in line for line in plan.splitlines()[joins[0]:])
        assert not any("interval_ms" in line for line in plan.splitlines() if "Window" in line)
