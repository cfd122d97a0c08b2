"""Wide exports that grow: every export may bring columns that the ones before it lack."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorloom.sinks.files import CSV_OPTIONS, export_partitions, unmark_text
from sensorloom.sources.files import read_written

COLUMN_LIST = T.StructType([T.StructField("place", T.IntegerType()), T.StructField("name", T.StringType())])


def exported_columns(spark: SparkSession, path: str) -> list[str]:
    """The columns of a wide export in the order in which they came up; kept beside it in ``<path>_columns``."""
    return [r["name"] for r in read_written(spark, f"{path}_columns", COLUMN_LIST).orderBy("place").collect()]


def export_wide(df: DataFrame, path: str, partition: str) -> None:
    """As ``export_partitions``, for exports whose columns differ from one to the next.

    New columns go behind all earlier ones, so a file holds the first columns of the
    list and every value can be found by name.
    """
    spark = df.sparkSession
    known = exported_columns(spark, path)
    new = [c for c in df.columns if c not in known and c != partition]
    if new:
        places = [(len(known) + k, name) for k, name in enumerate(new)]
        spark.createDataFrame(places, COLUMN_LIST).write.mode("append").parquet(f"{path}_columns")
    export_partitions(df.select(*[F.col(f"`{c}`") if c in df.columns else F.lit(None).cast("string").alias(c)
                                  for c in known + new], partition), path, partition)


def read_wide(spark: SparkSession, path: str, partition: T.StructField) -> DataFrame:
    """A wide export read back by name, as text; columns that a file does not have yet are null."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in exported_columns(spark, path)] + [partition])
    return unmark_text(spark.read.schema(schema).options(**CSV_OPTIONS).csv(path))
