"""Reading and writing tables and landed CSV files."""

from millrace.sources.tables import (
    SchemaDriftError,
    append_table,
    overwrite_table,
    read_table,
    table_exists,
)
from millrace.sources.csv import read_raw_csv, write_raw_csv
from millrace.sources.inputs import load

__all__ = [
    "SchemaDriftError",
    "append_table",
    "load",
    "overwrite_table",
    "read_raw_csv",
    "read_table",
    "table_exists",
    "write_raw_csv",
]
