"""Fleet analytics over messages and readings.

Per-sensor statistics are aggregates, never windows partitioned by sensor:
aggregates combine map-side, so a sensor that sends a large share of all
messages still leaves every task a bounded amount of work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorloom.functions import columns as C
from sensorloom.operators.envelopes import parse_envelopes, sensor_messages
from sensorloom.operators.joins import left_enrich
from sensorloom.operators.messages import first_per_key


def hourly_means(readings: DataFrame, keys=("sensorName", "plotLabel"), ts: str = "messageDate",
                 value: str = "dataValue") -> DataFrame:
    """Mean and count per key and hour of values whose text reads as a number."""
    v = C.decimal_value(value, "double")
    return (readings.where(v.isNotNull())
            .groupBy(*keys, C.hour_floor(ts).alias("hour"))
            .agg(C.exact_mean(v).alias("mean_value"), F.count(F.lit(1)).alias("n")))


def sensor_last_seen(messages: DataFrame) -> DataFrame:
    """Per sensor: distinct messages, last message time and the status it reported.

    The status comes from the latest message, ties broken by the greatest log id.
    """
    latest = F.max_by(F.struct("batteryLevel", "signalStrength", "voltage"), F.struct("messageDate", "log_id"))
    return (messages.groupBy("sensorID")
            .agg(F.count_distinct("dataMessageGUID").alias("messages"), F.max("messageDate").alias("last_seen"),
                 latest.alias("_s"))
            .select("sensorID", "messages", "last_seen", "_s.batteryLevel", "_s.signalStrength", "_s.voltage"))


def sensor_silent_hours(messages: DataFrame) -> DataFrame:
    """Per sensor: first and last hour, hours with a message and hours without."""
    hours = messages.where(F.col("messageDate").isNotNull()).select(
        "sensorID", C.hour_floor("messageDate").alias("hour")).distinct()
    span = (hours.groupBy("sensorID")
            .agg(F.min("hour").alias("first_hour"), F.max("hour").alias("last_hour"),
                 F.count(F.lit(1)).alias("active_hours")))
    total = F.timestamp_diff("HOUR", F.col("first_hour"), F.col("last_hour")) + 1
    return span.withColumn("silent_hours", (total - F.col("active_hours")).cast("bigint"))


def redelivery_report(messages: DataFrame) -> DataFrame:
    """Messages logged more than once, with their copy count and whether copies agree."""
    content = F.struct("sensorID", "messageDate", "rawData", "dataType", "dataValue", "plotValues", "plotLabels")
    return (messages.groupBy("dataMessageGUID")
            .agg(F.count(F.lit(1)).alias("copies"), F.min("log_id").alias("first_log_id"),
                 F.max("log_id").alias("last_log_id"), F.count_distinct(content).alias("_variants"))
            .where(F.col("copies") > 1)
            .select("dataMessageGUID", "copies", "first_log_id", "last_log_id",
                    (F.col("_variants") == 1).alias("same_content")))


def late_pushes(envelopes: DataFrame, min_lag_seconds: int = 3600) -> DataFrame:
    """Pushes that arrived more than ``min_lag_seconds`` after their newest message."""
    msgs = sensor_messages(parse_envelopes(envelopes), carry=("push_id", "received_at"))
    newest = (msgs.select("push_id", "received_at", C.parse_message_time("messageDate").alias("ts"))
              .where(F.col("ts").isNotNull())
              .groupBy("push_id", "received_at").agg(F.max("ts").alias("newest_message")))
    lag = F.timestamp_diff("SECOND", F.col("newest_message"), F.col("received_at"))
    return (newest.withColumn("lag_seconds", lag.cast("bigint"))
            .where(F.col("lag_seconds") > min_lag_seconds))


def gateway_daily_traffic(messages: DataFrame, gateways: DataFrame) -> DataFrame:
    """Messages, distinct sensors and mean signal per gateway and day, with the gateway name."""
    needed = messages.select("dataMessageGUID", "log_id", "gatewayID", "messageDate", "sensorID", "signalStrength")
    once = first_per_key(needed, "dataMessageGUID", ["log_id"])
    signal = F.col("signalStrength").cast("double")
    daily = (once.groupBy("gatewayID", F.to_date("messageDate").alias("day"))
             .agg(F.count(F.lit(1)).alias("messages"), F.count_distinct("sensorID").alias("sensors"),
                  C.exact_mean(signal).alias("mean_signal")))
    names = gateways.select(F.col("GatewayID").alias("gatewayID"), F.col("Name").alias("gatewayName"))
    return left_enrich(daily, names, "gatewayID").select(
        "gatewayID", "day", "gatewayName", "messages", "sensors", "mean_signal")


def approx_distinct_sensors_daily(messages: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct sensors per network and day (HyperLogLog++ sketch)."""
    return (messages.groupBy("networkID", F.to_date("messageDate").alias("day"))
            .agg(F.approx_count_distinct("sensorID", rsd).alias("active_sensors")))


def approx_value_quantiles(readings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact count and approximate median and 95th percentile of numeric values per label."""
    v = C.number_value("dataValue")
    q = F.percentile_approx(v, [0.5, 0.95], accuracy)
    return (readings.where(v.isNotNull()).groupBy("plotLabel")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("plotLabel", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95")))


def low_battery_sensors(messages: DataFrame, sensor_catalog: DataFrame, threshold: int = 20) -> DataFrame:
    """Sensors whose latest reported battery level is below ``threshold``."""
    latest = F.max_by(F.struct("batteryLevel", "messageDate"), F.struct("messageDate", "log_id"))
    last = (messages.groupBy("sensorID").agg(latest.alias("_l"))
            .select("sensorID", F.col("_l.batteryLevel").alias("batteryLevel"),
                    F.col("_l.messageDate").alias("last_seen"))
            .where(F.col("batteryLevel") < threshold))
    names = sensor_catalog.select(F.col("SensorID").alias("sensorID"), F.col("SensorName").alias("sensorName"))
    return left_enrich(last, names, "sensorID").select("sensorID", "sensorName", "batteryLevel", "last_seen")
