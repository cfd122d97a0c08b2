"""Jobs over the legacy message table: unpacking, repairs, fleet statistics, reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorloom import schemas as S
from sensorloom.functions import columns as C
from sensorloom.operators import analytics as A
from sensorloom.operators import messages as M
from sensorloom.operators import reports as R
from sensorloom.operators import rooms
from sensorloom.operators import sensor_health as SH
from sensorloom.plans.tables import read_table
from sensorloom.session import run_folder
from sensorloom.sinks.files import export_partitions, export_per_sensor as write_per_sensor
from sensorloom.sinks.wide import export_wide, read_wide
from sensorloom.sources.files import read_csv


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "message_log")


def explode_measurands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message, unpacked to one row per list position; no filter, no repairs."""
    return M.explode_measurands(_log(spark, data_dir).select("log_id", *S.PACKED_COLUMNS)) \
        .select("log_id", "position", *S.PACKED_COLUMNS)


def filter_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages of the main network."""
    return M.filter_network(_log(spark, data_dir), [M.MAIN_NETWORK]).select("log_id")


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages with both a sensor name and raw data."""
    return M.drop_incomplete(_log(spark, data_dir)).select("log_id")


def trim_trailer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw data with the trailer cut for sensors named with a trailer prefix."""
    return M.trim_trailer(_log(spark, data_dir)).select("log_id", "rawData")


def repair_air_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Air-quality messages padded to four values with raw tokens reordered."""
    return M.repair_air_quality(_log(spark, data_dir)).select("log_id", "rawData", "dataValue", "dataType")


def pending_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """The text pending flag as 1, 0 or null."""
    return _log(spark, data_dir).select("log_id", C.pending_flag("pendingChange").alias("pending"))


def normalise_guid(spark: SparkSession, data_dir: str) -> DataFrame:
    """The GUID inside each message GUID field, lower-cased."""
    return _log(spark, data_dir).select("log_id", C.normalise_guid("dataMessageGUID").alias("guid"))


def sort_by_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages ordered by sensor id, nulls last."""
    return M.sort_by(_log(spark, data_dir).select("log_id", "sensorID"), "sensorID")


def redelivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages logged more than once."""
    return A.redelivery_report(_log(spark, data_dir))


def hourly_sensor_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly mean of each sensor's measurands per plot label, main-network backfill readings."""
    return A.hourly_means(M.legacy_readings(_log(spark, data_dir))) \
        .select("sensorName", "plotLabel", "hour", "mean_value", "n")


def sensor_last_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest status and message count of each sensor."""
    return A.sensor_last_seen(_log(spark, data_dir))


def sensor_silent_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours without a message between each sensor's first and last."""
    return A.sensor_silent_hours(_log(spark, data_dir))


def gateway_daily_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily messages, sensors and mean signal per gateway."""
    return A.gateway_daily_traffic(_log(spark, data_dir), read_table(spark, data_dir, "gateway_catalog"))


def approx_distinct_sensors_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct active sensors per network and day."""
    return A.approx_distinct_sensors_daily(_log(spark, data_dir))


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of values per label, main-network backfill readings."""
    return A.approx_value_quantiles(M.legacy_readings(_log(spark, data_dir)))


def low_battery_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensors whose latest battery level is below 20."""
    return A.low_battery_sensors(_log(spark, data_dir), read_table(spark, data_dir, "sensor_catalog"))


def pivot_measurands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Humidity messages pivoted to one column per plot label, summing numeric values."""
    humid = _log(spark, data_dir).where(F.col("plotLabels") == R.HUMIDITY_PLOT_LABELS)
    long = M.explode_measurands(humid.select("sensorID", "messageDate", *S.PACKED_COLUMNS))
    return R.pivot_measurands(long, ["sensorID", "messageDate"], "plotLabels", R.HUMIDITY_LABELS, ["dataValue"])


def report_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long rows of the per-sensor report: complete, main-network, repaired, every copy."""
    m = M.drop_incomplete(_log(spark, data_dir))
    m = M.repair_messages(M.filter_network(m, [M.MAIN_NETWORK]))
    long = M.explode_measurands(m)
    return long.withColumnRenamed("plotLabels", "plotLabel")


def report_keys(cells: DataFrame) -> list[tuple[str | None, str | None]]:
    """The (data type, plot label) pairs present: the vocabulary of the sensors, not their readings."""
    pairs = cells.select("dataType", "plotLabel").distinct().collect()
    return sorted(((r["dataType"], r["plotLabel"]) for r in pairs), key=lambda pair: [(x is not None, x or "") for x in pair])


def sensor_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-sensor report: long rows and the pivot of numeric sums by type and label.

    Writes the long rows per sensor (ordered by sensor, then time) and one
    wide pivot per sensor with alphanumeric column names; returns the pivot
    cells in long form.
    """
    root = run_folder(spark, "sensor_report")
    long = report_long(spark, data_dir)
    long.write.mode("overwrite").parquet(f"{root}/long")
    staged = spark.read.parquet(f"{root}/long")
    write_per_sensor(staged.select("sensorID", "sensorName", "messageDate", "position", "dataType", "plotLabel",
                                   "rawData", "dataValue", "plotValues"), f"{root}/long_per_sensor")
    cells = R.report_cells(staged)
    cells.write.mode("overwrite").parquet(f"{root}/cells")
    cells = spark.read.parquet(f"{root}/cells")
    wide = R.wide_report(cells, report_keys(cells))
    export_partitions(wide, f"{root}/pivot_per_sensor", "sensorID")
    return cells.select("sensorID", "sensorName", "messageDate", "dataType", "plotLabel",
                        "rawData_sum", "dataValue_sum", "plotValues_sum")


def export_per_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk-backfill readings written to one folder per sensor, read back from the folders."""
    root = run_folder(spark, "export_per_sensor")
    long = M.legacy_readings(_log(spark, data_dir), networks=None, repair=False, extra=["sensorID"])
    cols = ["sensorID", "dataMessageGUID", "position", "sensorName", "messageDate", "dataType", "plotLabel",
            "rawData", "dataValue", "plotValue"]
    write_per_sensor(long.select(*cols), f"{root}/per_sensor")
    schema = T.StructType([T.StructField(c, S.LONG_READINGS[c].dataType if c in S.LONG_READINGS.fieldNames()
                                         else T.LongType(), True) for c in cols[1:]]
                          + [T.StructField("sensorID", T.LongType(), True)])
    back = read_csv(spark, f"{root}/per_sensor", schema, basePath=f"{root}/per_sensor")
    return back.select(*cols)


def export_pivot_per_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sensor's pivot written to its own partition, adding to what is there.

    Sensors seen on the main network are exported first and all others
    second; the second export replaces only its own sensors'
    partitions, and may bring columns of its own.  Returns the pivot read back from all partitions.
    """
    root = run_folder(spark, "export_pivot_per_sensor")
    m = M.drop_incomplete(_log(spark, data_dir))
    long = M.explode_measurands(M.repair_messages(m)).withColumnRenamed("plotLabels", "plotLabel")
    cells = R.report_cells(long.withColumn("main", F.col("networkID") == M.MAIN_NETWORK),
                           index=("sensorID", "sensorName", "messageDate", "main"))
    cells.write.mode("overwrite").parquet(f"{root}/cells")
    cells = spark.read.parquet(f"{root}/cells")
    # A sensor that changed network belongs whole to one export, or the second would replace the first.
    on_main = cells.where("main").select("sensorID").distinct()
    cells = cells.drop("main")
    for side in ("left_semi", "left_anti"):
        part = cells.join(on_main, "sensorID", side).select(cells.columns)
        export_wide(R.wide_report(part, report_keys(part)), f"{root}/pivot", "sensorID")
    return read_wide(spark, f"{root}/pivot", T.StructField("sensorID", T.LongType()))


def sensor_renames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every name each vendor sensor has used: first and last use and message count.

    The store keys sensors by name, so a renamed device becomes a new store
    sensor; this lists the sensors affected (those with more than one name).
    """
    names = (_log(spark, data_dir).where(F.col("sensorName").isNotNull())
             .groupBy("sensorID", "sensorName")
             .agg(F.min("messageDate").alias("first_seen"), F.max("messageDate").alias("last_seen"),
                  F.count_distinct("dataMessageGUID").alias("messages")))
    renamed = names.groupBy("sensorID").count().where(F.col("count") > 1).select("sensorID")
    return names.join(renamed, "sensorID", "left_semi")


def sensor_network_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each network a moving sensor has reported on, with first and last message there.

    The store keeps a sensor's first network, so sensors listed here carry a
    stale network in the store.  Aggregates only: a busy sensor adds no skew.
    """
    spans = (_log(spark, data_dir).groupBy("sensorID", "networkID")
             .agg(F.min("messageDate").alias("first_seen"), F.max("messageDate").alias("last_seen"),
                  F.count_distinct("dataMessageGUID").alias("messages")))
    moved = spans.groupBy("sensorID").count().where(F.col("count") > 1).select("sensorID")
    return spans.join(moved, "sensorID", "left_semi")


def safe_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Output names of catalog sensors: letters and digits only."""
    return read_table(spark, data_dir, "sensor_catalog").select("SensorID", C.safe_name("SensorName").alias("safe"))


def signal_by_gateway_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean signal strength per gateway and hour of day, to find gateways with poor reception."""
    return SH.signal_by_gateway_hour(_log(spark, data_dir))


def battery_drain_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily change of each sensor's battery level, to forecast replacements."""
    return SH.battery_drain_rate(_log(spark, data_dir))


def stuck_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longest unchanged run of each sensor's measurands, to find frozen sensors."""
    return SH.stuck_sensors(_log(spark, data_dir))


def poor_air_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """When fine dust stayed above the health guideline, as spans of each air-quality sensor."""
    readings = M.legacy_readings(_log(spark, data_dir), extra=["sensorID"])
    return rooms.poor_air_episodes(readings.where("plotLabel = 'PM2.5'"))
