"""The normalised store as a folder of Parquet tables.

Ten tables: five dimensions (networks, applications, sensors, data types,
plot labels), the readings fact and four per-reading status tables.  The
fact and the status tables are partitioned by the reading's message day, so a
load only reads back the days it touches when it checks for rows already
stored.  Appends are whole-job commits, and every key is deterministic, so a
load that failed half-way is repaired by running it again.

Beside the ten tables, ``messages`` records every message that was loaded: which
copy of it came first, and what it said about its sensor.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorloom import schemas as S
from sensorloom.sources.files import read_written

DIMENSIONS = ["networks", "applications", "sensors", "data_types", "plot_labels"]
STATUS_TABLES = ["signal_status", "battery_status", "pending_changes", "sensor_voltage"]
#: Parents before children: the order in which a load writes.
LOAD_ORDER = DIMENSIONS + ["readings"] + STATUS_TABLES

DAY = T.StructField("message_day", T.DateType(), True)

#: When a copy of a message arrived: its push and its place there.  Nulls come first.
ARRIVAL = S.struct(("received_at", S.TS), ("source_id", S.L), ("element", S.I))

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "networks": S.NETWORKS,
    "applications": S.APPLICATIONS,
    "sensors": S.SENSORS,
    "data_types": S.DATA_TYPES,
    "plot_labels": S.PLOT_LABELS,
    "readings": T.StructType(S.READINGS.fields + [T.StructField("position", T.IntegerType(), True),
                                                   T.StructField("message_key", T.StringType(), True), DAY]),
    "signal_status": T.StructType(S.SIGNAL_STATUS.fields + [DAY]),
    "battery_status": T.StructType(S.BATTERY_STATUS.fields + [DAY]),
    "pending_changes": T.StructType(S.PENDING_CHANGES.fields + [DAY]),
    "sensor_voltage": T.StructType(S.SENSOR_VOLTAGE.fields + [DAY]),
    "messages": S.struct(("message_key", S.S), ("arrival", ARRIVAL), ("sensorName", S.S), ("applicationID", S.I),
                         ("networkID", S.I), ("message_day", S.DT)),
}

#: Tables partitioned by message day.
PARTITIONED = {"readings", *STATUS_TABLES}

#: Primary keys.
PRIMARY_KEYS = {"networks": "networkID", "applications": "applicationID", "sensors": "sensorID",
                "data_types": "dataTypeID", "plot_labels": "plotLabelID", "readings": "readingID"}


def run_concurrently(actions: list[Callable[[], None]]) -> None:
    """Run independent Spark actions as concurrent jobs and wait for all of them.

    The scheduler interleaves their tasks, so small writes share the cluster
    instead of queueing one behind another.  The first failure is raised.
    """
    if len(actions) <= 1:
        for action in actions:
            action()
        return
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        for future in [pool.submit(a) for a in actions]:
            future.result()


class Store:
    """Paths, reads and appends of the ten store tables below one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def create(self) -> Store:
        """Create any missing table as an empty, typed table."""
        missing = [t for t in LOAD_ORDER if not self._exists(t)]
        run_concurrently([
            (lambda t=t: self._write(t, self.spark.createDataFrame([], TABLE_SCHEMAS[t]), "overwrite", False))
            for t in missing])
        return self

    def read(self, table: str) -> DataFrame:
        """The table with its declared schema; a table not written yet reads as empty."""
        schema = TABLE_SCHEMAS[table]
        options = {"basePath": self.path(table)} if table in PARTITIONED else {}
        return read_written(self.spark, self.path(table), schema, **options).select(*schema.fieldNames())

    def append(self, table: str, df: DataFrame, gathered: bool = False) -> None:
        """Append rows; ``gathered`` says that few tasks hold rows of the same day already."""
        self._write(table, df.select(*TABLE_SCHEMAS[table].fieldNames()), "append", not gathered)

    def append_all(self, tables: dict[str, DataFrame], gathered: bool = False) -> None:
        """Append to several tables at once; use only for tables that do not depend on each other."""
        run_concurrently([(lambda t=t, df=df: self.append(t, df, gathered)) for t, df in tables.items()])

    def replace(self, table: str, df: DataFrame, stage: str) -> None:
        """Replace a whole dimension table; ``df`` may read the table itself, so it is staged first."""
        df.select(*TABLE_SCHEMAS[table].fieldNames()).write.parquet(f"{stage}/{table}")
        self._write(table, self.spark.read.parquet(f"{stage}/{table}"), "overwrite")

    def replace_days(self, table: str, df: DataFrame, days: list, stage: str) -> None:
        """Replace some days of a partitioned table by the rows of ``df``; other days stay untouched.

        ``df`` holds nothing but rows of these days and may read the table itself.
        """
        schema = TABLE_SCHEMAS[table]
        df.select(*schema.fieldNames()).write.parquet(f"{stage}/{table}")
        rows = self.spark.read.schema(schema).parquet(f"{stage}/{table}")
        (rows.hint("rebalance", "message_day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("message_day").parquet(self.path(table)))
        left = {r[0] for r in rows.select("message_day").distinct().collect()}
        empty = self.spark.createDataFrame([], T.StructType([f for f in schema if f.name != "message_day"]))
        for day in set(days) - left:
            empty.write.mode("overwrite").parquet(
                f"{self.path(table)}/message_day={day or '__HIVE_DEFAULT_PARTITION__'}")

    def _write(self, table: str, df: DataFrame, mode: str, spread: bool = True) -> None:
        if table in PARTITIONED and spread:
            # Rebalance by day: adaptive execution gathers each day's rows into
            # few tasks (few files per day folder), splits a day holding much of
            # the data across many tasks, and needs no sampling pass.
            df = df.hint("rebalance", "message_day")
        # Ids are hexadecimal text, of which this codec saves half.
        writer = df.write.mode(mode).option("compression", "zstd")
        if table in PARTITIONED:
            writer = writer.partitionBy("message_day")
        writer.parquet(self.path(table))

    def _exists(self, table: str) -> bool:
        try:
            self.spark.read.schema(TABLE_SCHEMAS[table]).parquet(self.path(table))
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return False
        return True
