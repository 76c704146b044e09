"""Path-addressed tables with schema enforcement.

A layer is a folder of Parquet (or any file format Spark writes) addressed
by URI, with no catalog.  Plain Parquet neither checks schemas on append nor
refuses a drifting batch, so appends and schema-keeping overwrites compare
names and types first and refuse a batch with added, missing or retyped
columns before anything is written.  Each write reports the rows it wrote,
counted with ``DataFrame.observe`` during the write itself so the plan runs
once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from millrace.session import Scratch, open_partitions


class SchemaDriftError(ValueError):
    """A batch's columns differ from the stored table's."""


def read_table(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The whole current content of a table."""
    return spark.read.format(fmt).load(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (any Hadoop-supported URI)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def table_exists(spark: SparkSession, path: str, fmt: str = "parquet") -> bool:
    """True when ``path`` holds a readable table."""
    if not path_exists(spark, path):
        return False
    try:
        spark.read.format(fmt).load(path).schema
    except AnalysisException:
        return False
    return True


class OverwriteError(RuntimeError):
    """A table could not be replaced once its old rows were gone; names where all new rows are."""


def _shape(schema: T.StructType) -> dict[str, str]:
    return {f.name: f.dataType.simpleString() for f in schema.fields}


def check_same_columns(batch: T.StructType, stored: T.StructType) -> None:
    """Refuse a batch whose column names or types differ from the table's."""
    got, want = _shape(batch), _shape(stored)
    if got == want:
        return
    added = sorted(set(got) - set(want))
    missing = sorted(set(want) - set(got))
    retyped = sorted(c for c in set(got) & set(want) if got[c] != want[c])
    raise SchemaDriftError(
        f"batch schema differs from table: added={added} missing={missing} retyped={retyped}"
    )


def _counted(df: DataFrame, name: str) -> tuple[DataFrame, Observation]:
    obs = Observation(name)
    return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs


def append_table(df: DataFrame, path: str, fmt: str = "parquet",
                 partition_by: list[str] | None = None) -> int:
    """Append a batch, creating the table on first use; returns rows written.

    An existing table's schema is enforced: a batch with an added, missing or
    retyped column is refused before anything is written.
    """
    spark = df.sparkSession
    if table_exists(spark, path, fmt):
        check_same_columns(df.schema, read_table(spark, path, fmt).schema)
    counted, obs = _counted(df, "append")
    writer = counted.write.format(fmt).mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    with open_partitions(spark):
        writer.save(path)
    return int(obs.get["rows"])


def overwrite_table(df: DataFrame, path: str, fmt: str = "parquet",
                    replace_schema: bool = True,
                    partition_by: list[str] | None = None,
                    dynamic_partitions: bool = False, staged: Scratch | None = None) -> int:
    """Replace a table's rows; returns rows written.

    With ``replace_schema=False`` an existing table's schema is enforced.  An
    existing table is only touched once the new rows are complete, in the same
    partition folders, in the shared checkpoint folder: a plan or a layout that
    fails leaves the old rows, and a plan may read the table it replaces.
    Should the last copy fail, the new rows stay there and ``OverwriteError``
    names the folder.  With ``dynamic_partitions`` only the partitions present
    in the batch are replaced; Spark stages those itself.  ``staged`` is the
    scratch that wrote ``df`` last, if one did: no second copy is then made.
    """
    spark = df.sparkSession
    exists = table_exists(spark, path, fmt)
    if exists and not replace_schema:
        check_same_columns(df.schema, read_table(spark, path, fmt).schema)
    with Scratch(spark) as own:
        scratch = staged or own
        if exists and not dynamic_partitions and staged is None:
            df = scratch.write(df, "overwrite-input", partition_by)
        counted, obs = _counted(df, "overwrite")
        writer = counted.write.format(fmt).mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        if dynamic_partitions:
            writer = writer.option("partitionOverwriteMode", "dynamic")
        elif replace_schema:
            writer = writer.option("overwriteSchema", "true")
        try:
            with open_partitions(spark):
                writer.save(path)
        except Exception as error:
            if exists and not dynamic_partitions:
                raise OverwriteError(f"{path} is incomplete; its new rows are in {scratch.keep_last()}") from error
            raise
        return int(obs.get["rows"])


def values_of(df: DataFrame, column: str) -> set:
    """The distinct values of a partition column, which are few."""
    return {r[0] for r in df.select(column).distinct().collect()}


def is_among(column: Column | str, values: set) -> Column:
    """True where ``column`` has one of ``values``, of which NULL may be one; never NULL.

    As a plain filter it selects partitions without a shuffle, unlike a join.
    """
    column = F.col(column) if isinstance(column, str) else column
    return F.when(column.isNull(), F.lit(None in values)).otherwise(column.isin(values - {None}))


def replace_partitions(merged: DataFrame, touched: DataFrame, path: str, column: str) -> int:
    """Make ``merged`` the whole content of the ``touched`` partitions; returns rows written.

    ``touched`` has the values of the partition ``column``, and ``merged`` may
    read the table.  Where ``merged`` leaves one of them without rows the table
    is then written anew without it, since overwriting single partitions cannot
    empty one.
    """
    spark = merged.sparkSession
    if not table_exists(spark, path):
        return overwrite_table(merged, path, partition_by=[column])
    emptied = values_of(touched, column)
    filled = Observation("partitions")
    merged = merged.observe(filled, F.collect_set(F.struct(column)).alias("filled"))
    rows = overwrite_table(merged, path, replace_schema=False, partition_by=[column], dynamic_partitions=True)
    emptied -= {r[0] for r in filled.get["filled"]}
    if emptied:
        stale, stored = is_among(column, emptied), read_table(spark, path)
        if not stored.where(stale).isEmpty():
            overwrite_table(stored.where(~stale), path, replace_schema=False, partition_by=[column])
    return rows
