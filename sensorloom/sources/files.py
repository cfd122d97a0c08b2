"""File sources: landed pushes, CSV message dumps, series files, per-sensor exports.

Every reader passes a declared schema.  CSV readers use the same settings as
the CSV sinks, so '' and null stay apart and spaces are kept.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorloom import schemas as S
from sensorloom.functions import columns as C
from sensorloom.sinks.files import CSV_OPTIONS, unmark_text

#: Name given to the unnamed leading index column of exported sheets.
INDEX_COLUMN = "sheet_index"


def read_csv(spark: SparkSession, path: str | list[str], schema: T.StructType, **options) -> DataFrame:
    """Headed CSV parts read with a declared schema, positionally."""
    return unmark_text(spark.read.schema(schema).options(**CSV_OPTIONS).options(**options).csv(path))


def read_message_csv(spark: SparkSession, path: str | list[str], schema: T.StructType = S.MESSAGE_LOG) -> DataFrame:
    """Headed CSV message dumps, read back with the message schema."""
    return read_csv(spark, path, schema)


def read_envelope_files(spark: SparkSession, path: str) -> DataFrame:
    """Landed JSON push documents, one per line, as ``(file, body)`` text rows."""
    return (spark.read.text(path).select(F.input_file_name().alias("file"), F.col("value").alias("body")))


def export_schema(rename_state: bool = False, index: bool = True) -> T.StructType:
    """Columns of a per-sensor export file: the index, then the message columns.

    The sensor id lives in the folder name (``sensorID=<n>``) and comes last.
    """
    fields = [T.StructField(INDEX_COLUMN, T.LongType(), True)] if index else []
    for f in S.MESSAGE_LOG.fields:
        if f.name == "sensorID":
            continue
        name = "sensorState" if (rename_state and f.name == "state") else f.name
        fields.append(T.StructField(name, f.dataType, True))
    fields.append(T.StructField("sensorID", T.LongType(), True))
    return T.StructType(fields)


@contextmanager
def listing_tasks(spark: SparkSession) -> Iterator[None]:
    """Share the folders of a read among a few tasks for each core; by default each folder is a task of its own."""
    setting = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(setting)
    spark.conf.set(setting, 4 * spark.sparkContext.defaultParallelism)
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def read_sensor_exports(spark: SparkSession, root: str, rename_state: bool = False,
                        drop_index: bool = True) -> DataFrame:
    """Every per-sensor export folder below ``root``, stacked into one table.

    Partition discovery recovers ``sensorID`` from the folder names; the
    index column is dropped.
    """
    with listing_tasks(spark):
        df = read_csv(spark, root, export_schema(rename_state), basePath=root)
    if drop_index:
        df = df.drop(INDEX_COLUMN)
    return df


def read_series_csv(spark: SparkSession, files: Mapping[str, str], time_column: str = "Datetime") -> DataFrame:
    """One CSV per series, tagged with its series name; time text parsed.

    ``files`` maps series names to paths.  The scans are unioned into one
    plan, so all files are read by one job.
    """
    schema = T.StructType([T.StructField(time_column, T.StringType(), True),
                           T.StructField("value", T.DoubleType(), True)])
    out = None
    for name, path in files.items():
        part = read_csv(spark, path, schema).select(
            F.lit(name).alias("series"), C.parse_poll_time(time_column).alias(time_column), "value")
        out = part if out is None else out.unionByName(part)
    return out


def read_batches(spark: SparkSession, pattern: str, schema: T.StructType) -> DataFrame:
    """Every batch folder matching a glob pattern, read as one multi-path scan."""
    return spark.read.schema(schema).parquet(pattern)


def read_written(spark: SparkSession, path: str, schema: T.StructType, **options: str) -> DataFrame:
    """A Parquet folder that a job writes to; empty as long as the folder does not exist.

    Any other trouble with the folder is an error, so that an unreadable table never counts as empty.
    """
    try:
        return spark.read.schema(schema).options(**options).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
