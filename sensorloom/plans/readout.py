"""Jobs over an existing normalised store: readouts, checks, cascades, deduplication, DDL."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorloom.operators import reports as R
from sensorloom.operators import store as ST
from sensorloom.plans.tables import read_table
from sensorloom.session import run_folder
from sensorloom.sinks.files import saved, write_ordered_csv
from sensorloom.sinks.store import LOAD_ORDER, TABLE_SCHEMAS, Store


def _store_tables(spark: SparkSession, data_dir: str):
    return (read_table(spark, data_dir, "store_readings"), read_table(spark, data_dir, "store_sensors"),
            read_table(spark, data_dir, "store_data_types"), read_table(spark, data_dir, "store_plot_labels"))


def readings_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored reading with its sensor name, data type and plot label."""
    return R.readings_star(*_store_tables(spark, data_dir))


def readings_newest_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """The readout, newest first, ties by reading id."""
    return R.newest_first(readings_star(spark, data_dir))


def preview_readings(spark: SparkSession, data_dir: str, n: int = 1000) -> DataFrame:
    """The first ``n`` rows of the newest-first readout."""
    return R.preview(readings_newest_first(spark, data_dir), n) \
        .select("readingID", "sensorName", "messageDate", "dataValue", "plotLabel")


def export_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The readout written as one headed CSV, newest first."""
    root = run_folder(spark, "export_readings")
    out = saved(readings_star(spark, data_dir).select("sensorName", "messageDate", "rawData", "dataValue", "dataType",
                                                      "plotValue", "plotLabel"), f"{root}/rows")
    write_ordered_csv(out, f"{root}/readings_csv", [F.col("messageDate").desc_nulls_last()])
    return out.orderBy(F.col("messageDate").desc_nulls_last())


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key and not-null violations of the stored tables."""
    return ST.check_constraints(*_store_tables(spark, data_dir))


def find_duplicate_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surplus stored readings and the reading each repeats."""
    return ST.find_duplicate_readings(read_table(spark, data_dir, "store_readings"))


def _with_day(readings: DataFrame) -> DataFrame:
    """Stored readings as rows of the readings table."""
    return readings.select("*", F.lit(None).cast("int").alias("position"), F.col("dataMessageGUID").alias("message_key"),
                           F.to_date("messageDate").alias("message_day"))


def store_from_tables(spark: SparkSession, data_dir: str, purpose: str) -> tuple[Store, str]:
    """A store holding the data folder's stored tables; status tables start empty."""
    root = run_folder(spark, purpose)
    store = Store(spark, f"{root}/store")
    readings, sensors, types, labels = _store_tables(spark, data_dir)
    store.append_all({"sensors": sensors, "data_types": types, "plot_labels": labels, "readings": _with_day(readings)})
    return store.create(), root


def dedup_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete surplus duplicates, keeping the lowest id; their status rows go too."""
    store, root = store_from_tables(spark, data_dir, "dedup_readings")
    ST.remove_duplicates(store, f"{root}/stage")
    return store.read("readings").select(*ST.READING_COLUMNS)


def cascade_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the sensors without a name and every reading that refers to them."""
    store, root = store_from_tables(spark, data_dir, "cascade_delete")
    ST.remove_sensors(store, store.read("sensors").where(F.col("sensorName").isNull()), f"{root}/stage")
    return store.read("readings").select(*ST.READING_COLUMNS)


def cascade_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge sensors whose names differ only in case or trailing space, rewriting readings."""
    store, root = store_from_tables(spark, data_dir, "cascade_update")
    ST.merge_names(store, ["sensors"], f"{root}/stage")
    return store.read("readings").select(*ST.READING_COLUMNS)


def repair_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge doubled names, set orphaned readings aside and remove repeated ones; returns the readings left."""
    store, root = store_from_tables(spark, data_dir, "repair_store")
    ST.repair(store, f"{root}/stage", f"{root}/quarantine")
    return store.read("readings").select(*ST.READING_COLUMNS)


def _ddl_type(dtype) -> str:
    return dtype.simpleString()


def manage_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the ten tables with SQL DDL, load the stored rows, then truncate and drop them.

    Children are truncated and dropped before parents.  Returns one row per
    table with its rows after the load and after the truncate.
    """
    root = run_folder(spark, "manage_tables")
    db = f"sensorloom_{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE DATABASE {db} LOCATION '{root}/db'")
    for table in LOAD_ORDER:
        schema = TABLE_SCHEMAS[table]
        cols = ", ".join(f"`{f.name}` {_ddl_type(f.dataType)}" for f in schema.fields)
        part = " PARTITIONED BY (message_day)" if "message_day" in schema.fieldNames() else ""
        spark.sql(f"CREATE TABLE {db}.{table} ({cols}) USING parquet{part}")
    readings, sensors, types, labels = _store_tables(spark, data_dir)
    sources = {
        "sensors": sensors, "data_types": types, "plot_labels": labels,
        "networks": sensors.select("networkID").distinct().withColumn("networkName", F.lit(None).cast("string")),
        "applications": sensors.select("applicationID").distinct()
        .withColumn("applicationName", F.lit(None).cast("string")),
        "readings": _with_day(readings),
    }
    for table in LOAD_ORDER:
        if table in sources:
            sources[table].select(*TABLE_SCHEMAS[table].fieldNames()).write.insertInto(f"{db}.{table}")
    loaded = None
    for table in LOAD_ORDER:
        row = spark.table(f"{db}.{table}").groupBy().count().select(
            F.lit(table).alias("table_name"), F.col("count").alias("rows_loaded"))
        loaded = row if loaded is None else loaded.unionByName(row)
    loaded.write.parquet(f"{root}/loaded")
    for table in reversed(LOAD_ORDER):
        spark.sql(f"TRUNCATE TABLE {db}.{table}")
    after = None
    for table in LOAD_ORDER:
        row = spark.table(f"{db}.{table}").groupBy().count().select(
            F.lit(table).alias("table_name"), F.col("count").alias("rows_after_truncate"))
        after = row if after is None else after.unionByName(row)
    after.write.parquet(f"{root}/after")
    for table in reversed(LOAD_ORDER):
        spark.sql(f"DROP TABLE {db}.{table}")
    spark.sql(f"DROP DATABASE {db}")
    return spark.read.parquet(f"{root}/loaded").join(spark.read.parquet(f"{root}/after"), "table_name")
