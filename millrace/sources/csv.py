"""Landed CSV files: every column read as text, written with one header per file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from millrace.schemas import READING_COLUMNS

# Options shared by the writer and the reader so that any text survives a
# round trip: quote every non-empty value, escape quotes by doubling them,
# keep leading/trailing spaces, and let quoted values span lines.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def write_raw_csv(df: DataFrame, path: str, columns: list[str] | None = None) -> int:
    """Land rows as headered CSV part files in ``path``, replacing its content.

    NULL and empty text are both written as an empty field.  Returns the rows
    written.  Each part file carries its own header line.
    """
    from millrace.sources.tables import _counted

    cols = columns or READING_COLUMNS
    out = df.select(*[df[c].cast("string").alias(c) for c in cols])
    counted, obs = _counted(out, "csv")
    (
        counted.write.mode("overwrite")
        .options(**CSV_OPTIONS)
        .option("quoteAll", "true")
        .option("emptyValue", "")
        .option("nullValue", "")
        .csv(path)
    )
    return int(obs.get["rows"])


def read_raw_csv(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """Read headered CSV with every column as text.

    Ragged lines are tolerated: a short line's missing trailing fields are
    NULL and extra fields are dropped.  With ``columns`` the header names are
    matched against that list; otherwise the header decides.
    """
    reader = spark.read.options(**CSV_OPTIONS).option("mode", "PERMISSIVE")
    if columns is None:
        header_df = reader.option("inferSchema", "false").csv(path)
        cols = header_df.columns
    else:
        cols = columns
    schema = T.StructType([T.StructField(c, T.StringType()) for c in cols])
    df = reader.schema(schema).option("enforceSchema", "false").csv(path)
    # An empty field and an empty quoted value both mean "no value".
    return df.select(*[F.nullif(F.col(c), F.lit("")).alias(c) for c in cols])
