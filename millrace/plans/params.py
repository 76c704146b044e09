"""Fixed parameters of the packaged jobs.

Run times are fixed instants (rather than the wall clock) so that a job's
output is repeatable and can be checked against an independent query.
All instants are UTC.
"""

# Run time stamped on rows written by a job (ingested_at / processed_at / aggregated_at).
RUN_AT = "2026-02-06T00:00:00Z"
# A later run, for jobs that run twice (restarts, backfills, refreshes).
SECOND_RUN_AT = "2026-02-07T00:00:00Z"

# Window of the curated December snapshot.
SNAPSHOT_START = "2025-12-02T00:00:00Z"
SNAPSHOT_END = "2026-01-01T00:00:00Z"
# Window of the landed January readings.
LANDING_START = "2026-01-01T00:00:00Z"
LANDING_END = "2026-01-31T00:00:00Z"

# Instant for the as-of state report.
AS_OF_INSTANT = "2025-12-20T12:00:00Z"
# Hour range rebuilt by the gold backfill job: [start, end).
BACKFILL_START = "2025-12-10T00:00:00Z"
BACKFILL_END = "2025-12-17T00:00:00Z"
# Landing cut-offs of the two incremental bronze runs.
INGEST_CUTOFF_FIRST = "2026-01-16T00:00:00Z"
INGEST_CUTOFF_SECOND = "2026-01-31T12:00:00Z"
# Folder of landed files that the recall job withdraws.
RECALLED_FOLDER = "raw-data/NORTHGATE/2026-01-30/"
