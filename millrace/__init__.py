"""millrace: a Spark-native machine-telemetry pipeline.

Landed CSV readings flow through three layers:

* bronze -- every landed row, unchanged, with lineage (source file, ingest time);
* silver -- typed, deduplicated readings, one row per machine and reading time;
* gold   -- one row per machine and hour with means, peaks, counts and an
  overheating flag.

Around that pipeline sit reusable DataFrame operators (parsing, sequence scans
over time-ordered readings, sampling and fault injection, sketches), batch
reports over the layers, incremental and streaming variants of each stage.
Everything is expressed with the DataFrame API so Catalyst plans it and the
work is partitioned and shuffled by Spark.
"""

__version__ = "0.1.0"
