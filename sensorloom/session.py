"""Session settings and the shared work folder.

Jobs that cut lineage or keep state (staged long readings, store tables,
streaming checkpoints) write below the folder that the cluster names in
``spark.checkpoint.dir``.  That folder is shared by all executors, so a job
survives the loss of any of them.  A local session without the setting gets
a fresh temporary folder; a cluster session without it is an error.
"""

from __future__ import annotations

import functools
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

#: Settings every job relies on: UTC wall clock, adaptive execution with skew
#: handling, and a broadcast threshold that the optimizer checks from stats.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # A body that repeats a key is still valid JSON.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Streaming state (message GUIDs seen, running hourly groups) can outgrow
    # memory; RocksDB keeps it on local disk with changelog checkpoints.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "sensorloom",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in SESSION_SETTINGS.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.ui.enabled", "false")
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_settings(spark)
    return spark


def apply_settings(spark: SparkSession) -> None:
    """Pin the runtime settings on an existing session."""
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)


@functools.cache
def _local_root(application: str) -> str:
    return tempfile.mkdtemp(prefix="sensorloom-")


def work_root(spark: SparkSession) -> str:
    """The shared folder for staged tables and checkpoints.

    Read from ``spark.checkpoint.dir``.  Only a local-mode session may fall
    back to a temporary folder, one for each application.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
        root = _local_root(spark.sparkContext.applicationId)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder below the work root for one run of one job."""
    path = f"{work_root(spark)}/sensorloom/{purpose}/{uuid.uuid4().hex}"
    if "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path
