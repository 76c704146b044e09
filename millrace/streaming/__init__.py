"""Structured Streaming versions of the layers.

Landed files are read as a file stream; every job checkpoints its progress,
so a stopped query resumes where it left off.  Bronze uses the file sink
(exactly-once through its commit log).  Silver and gold need "newest
landing wins" without a time limit, which Spark's streaming deduplication
cannot express (it keeps the first row and never retracts), so those jobs
merge each micro-batch into day-partitioned tables with ``foreachBatch``;
the stored tables are the durable state, and every merge is idempotent so a
replayed batch changes nothing but audit times.
"""
