"""Recalls of landed files and the repair scorecard equal independent statements."""

import pytest
from pyspark.sql import functions as F

from millrace.plans.incremental import read_gold, read_silver_snapshot, write_gold, write_silver_snapshot
from millrace.plans.medallion import to_bronze, to_gold, to_silver
from millrace.plans.recall import recall_files, recall_landed_files, write_bronze
from millrace.plans.recall_sql import RECALL_LANDED_FILES_SQL
from millrace.plans.repairs import repair_warning_scorecard
from millrace.plans.repairs_sql import REPAIR_WARNING_SCORECARD_SQL
from millrace.schemas import RAW
from millrace.sources.tables import read_table
from tests.support import assert_same_rows, data_dir

FIRST, SECOND = "2026-02-06T00:00:00Z", "2026-02-07T00:00:00Z"


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
@pytest.mark.parametrize("job, sql", [(recall_landed_files, RECALL_LANDED_FILES_SQL),
                                      (repair_warning_scorecard, REPAIR_WARNING_SCORECARD_SQL)])
def test_job_matches_duckdb(spark, data, job, sql):
    assert_same_rows(job(spark, data_dir(data)), sql, data_dir(data))


def test_recall_restores_older_copies(spark, scratch_dir):
    def row(machine, hour, temperature, file, landed):
        return (machine, f"2026-01-05T{hour}:10:00", temperature, None, None, "OK", file, landed)

    # Invented landings: "bad/" corrects one reading, blanks one and brings a third that nothing else has.
    rows = [row("A", "01", "20", "good/1", "2026-01-05"), row("A", "01", "99", "bad/1", "2026-01-06"),
            row("A", "02", "30", "good/1", "2026-01-05"), row("A", "02", None, "bad/1", "2026-01-06"),
            row("A", "03", "40", "bad/1", "2026-01-06"), row("A", "04", "50", "good/1", "2026-01-05")]
    raw = spark.createDataFrame(rows, ", ".join(f"{f.name} string" for f in RAW.fields)).withColumn(
        "landed_at", F.col("landed_at").cast("timestamp"))
    paths = [f"{scratch_dir}/recalled/{layer}" for layer in ("bronze", "silver", "gold")]
    write_bronze(to_bronze(raw, at=FIRST), paths[0])
    silver = to_silver(to_bronze(raw, at=FIRST), at=FIRST)
    write_silver_snapshot(silver, paths[1])
    write_gold(to_gold(silver, at=FIRST), paths[2])
    for _ in range(2):  # a second recall finds nothing to do
        recall_files(spark, *paths, "bad/", SECOND)
        assert read_table(spark, paths[0]).count() == 3
        assert {r["temperature_celsius"] for r in read_silver_snapshot(spark, paths[1]).collect()} == {20, 30, 50}
        got = {r["max_temp"]: r["aggregated_at"].day for r in read_gold(spark, paths[2]).collect()}
        assert got == {20: 7, 30: 7, 50: 6}
