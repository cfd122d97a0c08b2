"""Reading the corpus tables and staging what several steps of an operator need."""

from __future__ import annotations

import functools
import os
import shutil
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

import sensorloom
from sensorloom.plans.tables import read_table
from sensorloom.session import run_folder


#: Texts reach a Python worker in batches of about so many bytes, however long they are.
BATCH_BYTES = 8 << 20


@functools.cache
def _package_archive() -> str:
    """The package as a zip file that Spark can send to its workers."""
    folder = os.path.dirname(os.path.abspath(sensorloom.__file__))
    target = os.path.join(tempfile.mkdtemp(prefix="sensorloom-package-"), "sensorloom")
    return shutil.make_archive(target, "zip", os.path.dirname(folder), os.path.basename(folder))


@functools.cache
def _ship(context: object) -> None:
    context.addPyFile(_package_archive())


def prepare(spark: SparkSession) -> None:
    """Make this package importable in Spark's Python workers and bound the bytes they get at once."""
    _ship(spark.sparkContext)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of the corpus, in a session that is prepared for the operators."""
    prepare(spark)
    return read_table(spark, data_dir, name)


def stage(df: DataFrame, purpose: str) -> DataFrame:
    """Write a result to the shared work folder and read it back.

    Later steps start from the files, so a lost executor costs no recomputing,
    and Spark knows the real size when it plans the joins that follow.
    """
    spark = df.sparkSession
    path = f"{run_folder(spark, purpose)}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def stage_in_place(df: DataFrame, key: str, purpose: str) -> DataFrame:
    """As ``stage``, but stored so that joins and groups on ``key`` leave the rows where they are.

    Choose a key that few rows share where rows are large: a Parquet writer or reader holds
    many rows of a file at once, and there is one file for each bucket of a task.

    Spark shuffles a stored table anew if it has fewer buckets than a shuffle has
    partitions.  Buckets need a catalog entry, which goes once the files are known.
    """
    spark = df.sparkSession
    name = f"staged_{uuid.uuid4().hex}"
    buckets = max(df.rdd.getNumPartitions(), int(spark.conf.get("spark.sql.shuffle.partitions")))
    (df.write.option("path", f"{run_folder(spark, purpose)}/rows").option("compression", "zstd")
     .bucketBy(buckets, key).saveAsTable(name))
    stored = spark.table(name)
    spark.sql(f"DROP TABLE {name}")
    return stored
