"""Jobs over weather-station polls: conform, resample, fill gaps and align series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorloom.functions import columns as C
from sensorloom.operators import analytics as A
from sensorloom.operators import messages as M
from sensorloom.operators import prediction as P
from sensorloom.operators import rooms as R
from sensorloom.operators import timeseries as TS
from sensorloom.plans.tables import read_table
from sensorloom.session import run_folder
from sensorloom.sinks.files import saved, write_ordered_csv


def _polls(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "weather_polls")


def conform_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Poll records as a long (series, device, ts, value) table, every record kept."""
    return TS.conform_series(_polls(spark, data_dir))


def resample_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly mean per device and metric of distinct records with a parsed time."""
    return TS.resample_mean(TS.parsed_polls(_polls(spark, data_dir)), ["DeviceGUID", "metric"],
                            ts="ts", value="VarValue", minutes=60, bucket="bucket")


def fill_time_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every hour between each series' first and last, null where nothing was polled."""
    means = TS.hourly_polls(_polls(spark, data_dir)).select("DeviceGUID", "metric", "Datetime",
                                                            F.col("mean_value").alias("value"))
    return TS.fill_time_grid(means, ["DeviceGUID", "metric"])


def align_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly means of the seven series, all devices together, one wide row per hour."""
    return TS.align_hourly_means(_polls(spark, data_dir))


def weather_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly wide weather table per device with gaps kept as nulls; saved as one CSV."""
    root = run_folder(spark, "weather_hourly")
    wide = saved(TS.weather_hourly(_polls(spark, data_dir)), f"{root}/rows")
    write_ordered_csv(wide, f"{root}/weather_hourly_csv", ["DeviceGUID", "Datetime"])
    return wide


def indoor_outdoor_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indoor hourly temperature from sensors beside outdoor hourly temperature from the station."""
    readings = M.legacy_readings(read_table(spark, data_dir, "message_log")).where(F.col("plotLabel") == "Celsius")
    indoor = A.hourly_means(readings, keys=()).select("hour", F.col("mean_value").alias("indoor_celsius"))
    temps = TS.parsed_polls(_polls(spark, data_dir)).where(F.col("metric") == "temperature")
    outdoor = (TS.resample_mean(temps, [], ts="ts", value="VarValue", bucket="hour")
               .select("hour", F.col("mean_value").alias("outdoor_celsius")))
    return indoor.join(outdoor, "hour", "full").select("hour", "indoor_celsius", "outdoor_celsius")


def _indoor_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean temperature per sensor and hour as (sensorID, hour, actual)."""
    log = read_table(spark, data_dir, "message_log")
    readings = M.legacy_readings(log, extra=["sensorID"]).where("plotLabel = 'Celsius'")
    return readings.groupBy("sensorID", C.hour_floor("messageDate").alias("hour")).agg(
        C.exact_mean(C.number_value("dataValue")).alias("actual")).where("actual is not null")


def thermal_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """How strongly and how many hours later each room follows the outdoor temperature, to find poor insulation."""
    return R.thermal_lag(_indoor_hours(spark, data_dir), indoor_outdoor_hourly(spark, data_dir))


def calibration_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Temperature sensors that drift away from all others, to recalibrate or replace them."""
    root = run_folder(spark, "calibration_drift")
    return R.calibration_drift(saved(_indoor_hours(spark, data_dir), f"{root}/indoor"))


def predict_indoor_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected and measured temperature of every sensor in the last week, to show rooms that depart from it.

    The error of the model is saved beside that of the sensors' plain means.
    """
    root = run_folder(spark, "predict_indoor_temperature")
    weather = TS.parsed_polls(_polls(spark, data_dir)).groupBy(C.hour_floor("ts").alias("hour")).pivot(
        "metric", P.WEATHER).agg(F.avg("VarValue"))
    found = saved(P.predict_last_hours(saved(_indoor_hours(spark, data_dir), f"{root}/indoor"), weather), f"{root}/rows")
    P.errors(found).write.parquet(f"{root}/errors")
    return found.select("sensorID", "hour", "actual", "predicted")
