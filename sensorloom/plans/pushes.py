"""Jobs over landed webhook pushes: decoding, casting, lateness and the raw archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorloom.operators import analytics as A
from sensorloom.operators import envelopes as E
from sensorloom.plans.tables import read_table
from sensorloom.session import run_folder
from sensorloom.sinks.files import archive_raw_json as write_archive


def _parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.parse_envelopes(read_table(spark, data_dir, "envelopes"))


def sensor_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per sensor message of each valid push, every field as text."""
    return E.sensor_messages(_parsed(spark, data_dir))


def gateway_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per valid push from its gateway object, every field as text."""
    return E.gateway_messages(_parsed(spark, data_dir))


def flatten_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """One wide row per valid push: gateway fields and the first message's fields."""
    return E.flatten_envelope(_parsed(spark, data_dir), width=1)


def cast_to_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Message fields cast to store types; text that does not parse gives null."""
    msgs = E.cast_message_fields(E.sensor_messages(_parsed(spark, data_dir)))
    return msgs.select(
        "push_id", "idx", F.col("sensorID").alias("sensor_id"), F.col("applicationID").alias("application_id"),
        F.col("networkID").alias("network_id"), "state", F.col("batteryLevel").alias("battery_level"),
        F.col("signalStrength").alias("signal_strength"), "voltage", F.col("messageDate").alias("message_date"))


def late_pushes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pushes that arrived more than an hour after their newest message."""
    return A.late_pushes(read_table(spark, data_dir, "envelopes")) \
        .select("push_id", "received_at", "newest_message", "lag_seconds")


def archive_raw_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw push archived by received day, read back from the archive."""
    root = run_folder(spark, "archive_raw_json")
    write_archive(read_table(spark, data_dir, "envelopes"), f"{root}/archive")
    schema = "push_id bigint, received_at timestamp_ntz, body string, received_date date"
    back = spark.read.schema(schema).json(f"{root}/archive")
    return back.select("push_id", "received_date", "body")


def quarantined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pushes whose body is not valid JSON."""
    return E.quarantine(_parsed(spark, data_dir))


def quarantine_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pushes per received day: all, malformed bodies, and bodies without messages."""
    parsed = _parsed(spark, data_dir)
    empty = F.col("valid") & (F.coalesce(F.size("envelope.sensorMessages"), F.lit(-1)) <= 0)
    return (parsed.groupBy(F.to_date("received_at").alias("received_date"))
            .agg(F.count(F.lit(1)).alias("pushes"), F.sum(F.when(~F.col("valid"), 1).otherwise(0)).alias("malformed"),
                 F.sum(F.when(empty, 1).otherwise(0)).alias("without_messages")))
