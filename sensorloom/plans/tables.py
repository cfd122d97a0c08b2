"""Reading the landed tables of a data folder with their declared schemas.

A data folder holds one Parquet table per name (``<folder>/<name>.parquet``).
Reads pass the declared schema, so a job never depends on inference, and
Spark prunes columns and pushes filters into each scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorloom import schemas as S

DECLARED = {
    "envelopes": S.ENVELOPES,
    "message_log": S.MESSAGE_LOG,
    "history_dumps": S.HISTORY_DUMPS,
    "sensor_catalog": S.SENSOR_CATALOG,
    "gateway_catalog": S.GATEWAY_CATALOG,
    "weather_polls": S.WEATHER_POLLS,
    "ip_allowlist": S.IP_ALLOWLIST,
    "logon_events": S.LOGON_EVENTS,
    "store_sensors": S.SENSORS,
    "store_data_types": S.DATA_TYPES,
    "store_plot_labels": S.PLOT_LABELS,
    "store_readings": S.READINGS,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One landed table, read with its declared schema."""
    reader = spark.read
    if name in DECLARED:
        reader = reader.schema(DECLARED[name])
    return reader.parquet(table_path(data_dir, name))
