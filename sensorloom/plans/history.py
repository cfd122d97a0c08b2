"""Jobs over vendor history dumps: conform, consolidate, enrich and save."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorloom.operators import history as H
from sensorloom.operators import messages as M
from sensorloom.plans.tables import read_table
from sensorloom.session import run_folder
from sensorloom.sinks.files import append_csv, saved, write_ordered_csv

CONFORMED = ["dump_file", "messageDate", "sensorID", "dataMessageGUID", "state", "signalStrength", "voltage",
             "battery", "rawData", "dataValue", "dataType", "plotValues", "plotLabels", "gatewayID"]


def _dumps(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "history_dumps")


def pull_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed history replies conformed to message names and appended to the history CSV."""
    root = run_folder(spark, "pull_history")
    conformed = saved(H.conform_history(_dumps(spark, data_dir)), f"{root}/rows")
    append_csv(conformed, f"{root}/history_csv")
    return conformed


def conform_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """History rows renamed to the message schema, epoch dates parsed."""
    return H.conform_history(_dumps(spark, data_dir)).select(*CONFORMED)


def dedup_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """One history row per message GUID, the older dump winning."""
    ranked = H.rank_dumps(_dumps(spark, data_dir))
    one = H.dedup_messages(ranked, guid="DataMessageGUID")
    return one.select(F.col("DataMessageGUID").alias("dataMessageGUID"), "dump_file",
                      F.col("State").alias("state"), F.col("SensorID").alias("sensorID"),
                      F.col("MessageDate").alias("messageDate"))


def consolidate_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged history, one row per message, enriched and oldest first; saved as one CSV."""
    root = run_folder(spark, "consolidate_history")
    merged = H.consolidate_history(_dumps(spark, data_dir), read_table(spark, data_dir, "sensor_catalog"),
                                   read_table(spark, data_dir, "gateway_catalog"))
    cols = ["dataMessageGUID", "messageDate", "sensorID", "state", "signalStrength", "voltage", "battery",
            "rawData", "dataValue", "dataType", "plotValues", "plotLabels", "gatewayID", "sensorName",
            "applicationID", "accountID", "gatewayName", "networkID"]
    out = saved(merged.select(*cols), f"{root}/rows")
    write_ordered_csv(out, f"{root}/history_csv", [F.col("messageDate").asc_nulls_last()])
    return out.orderBy(F.col("messageDate").asc_nulls_last())


def enrich_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """History rows with sensor name, application and account from the sensor catalog."""
    sensors, _ = H.conform_catalogs(read_table(spark, data_dir, "sensor_catalog"),
                                    read_table(spark, data_dir, "gateway_catalog"))
    hist = H.conform_history(_dumps(spark, data_dir))
    return H.enrich_sensors(hist, sensors).select("dump_file", "dataMessageGUID", "sensorID", "sensorName",
                                                  "applicationID", "accountID")


def enrich_gateways(spark: SparkSession, data_dir: str) -> DataFrame:
    """History rows with gateway name and network from the gateway catalog."""
    _, gateways = H.conform_catalogs(read_table(spark, data_dir, "sensor_catalog"),
                                     read_table(spark, data_dir, "gateway_catalog"))
    hist = H.conform_history(_dumps(spark, data_dir))
    return H.enrich_gateways(hist, gateways).select("dump_file", "dataMessageGUID", "gatewayID", "gatewayName",
                                                    "networkID")


def conform_catalogs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sensor list under message names; the gateway list is the second output.

    The conformed gateway list is written beside the run (``gateways``) and is
    also returned by ``conform_gateways``.
    """
    root = run_folder(spark, "conform_catalogs")
    sensors, gateways = H.conform_catalogs(read_table(spark, data_dir, "sensor_catalog"),
                                           read_table(spark, data_dir, "gateway_catalog"))
    gateways.write.mode("overwrite").parquet(f"{root}/gateways")
    return sensors


def conform_gateways(spark: SparkSession, data_dir: str) -> DataFrame:
    """The gateway list under message names."""
    _, gateways = H.conform_catalogs(read_table(spark, data_dir, "sensor_catalog"),
                                     read_table(spark, data_dir, "gateway_catalog"))
    return gateways


def sort_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """History rows oldest first, nulls last."""
    hist = H.conform_history(_dumps(spark, data_dir)).select("dataMessageGUID", "dump_file", "messageDate")
    return M.sort_by(hist, "messageDate")


def default_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conformed history with the main network and a zero pending flag added."""
    hist = H.conform_history(_dumps(spark, data_dir))
    return M.add_default_columns(hist).select("dump_file", "dataMessageGUID", "networkID", "pendingChange")
