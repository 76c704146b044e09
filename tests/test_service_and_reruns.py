"""Effects of service work equal an independent statement; repeated bronze runs are cleaned up."""

import pytest

from millrace.plans.medallion import to_bronze
from millrace.plans.recall import BRONZE_PARTITION, write_bronze
from millrace.plans.reruns import drop_older_runs
from millrace.plans.service import service_effect_report
from millrace.plans.service_sql import SERVICE_EFFECT_REPORT_SQL
from millrace.sources.inputs import load
from millrace.sources.tables import read_table
from tests.support import assert_same_rows, data_dir


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_service_effects_match_duckdb(spark, data):
    assert_same_rows(service_effect_report(spark, data_dir(data)), SERVICE_EFFECT_REPORT_SQL, data_dir(data))


def test_cleanup_keeps_the_newest_run(spark, scratch_dir):
    path = f"{scratch_dir}/repeated"
    raw = load(spark, data_dir("odd"), "raw_readings")
    some = raw.where("source_file like '%/2026-01-1%'")
    first, second = (to_bronze(rows, at=at) for rows, at in ((raw, "2026-03-01T00:00:00Z"), (some, "2026-03-02T00:00:00Z")))
    for run in (first, second):
        write_bronze(run, path)
    assert drop_older_runs(spark, path) == some.count() > 0
    kept = read_table(spark, path).drop(BRONZE_PARTITION)
    untouched = first.join(some.select("source_file", "landed_at").distinct(), ["source_file", "landed_at"], "left_anti")
    want = untouched.select(*kept.columns).unionByName(second)
    assert kept.exceptAll(want).count() == want.exceptAll(kept).count() == 0
    assert drop_older_runs(spark, path) == 0
