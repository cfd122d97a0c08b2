"""Jobs that load the normalised store: live ingest and the legacy backfills.

Each job takes a data folder holding the landed tables and loads a store
below the shared work folder.  The store starts from the existing normalised
dimensions (``store_sensors``, ``store_data_types``, ``store_plot_labels``),
so names already stored keep their ids.  Every job returns the long readings
it loaded, keyed by their deterministic reading ids.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorloom.functions import columns as C
from sensorloom.operators import envelopes as E
from sensorloom.operators import history as H
from sensorloom.operators import messages as M
from sensorloom.operators import store as ST
from sensorloom.plans.tables import read_table
from sensorloom.session import run_folder
from sensorloom.sinks.files import append_csv
from sensorloom.sinks.store import STATUS_TABLES, Store

#: Columns every loader returns.
LOADED_COLUMNS = ["readingID", "dataMessageGUID", "position", "sensorName", "applicationID", "networkID",
                  "messageDate", "dataType", "plotLabel", "rawData", "dataValue", "plotValue",
                  "signalStrength", "batteryLevel", "pendingChange", "voltage"]


def seed_store(store: Store, spark: SparkSession, data_dir: str) -> Store:
    """Start a store from the existing normalised dimension tables of a data folder."""
    sensors = read_table(spark, data_dir, "store_sensors")
    store.append_all({
        "sensors": sensors,
        "data_types": read_table(spark, data_dir, "store_data_types"),
        "plot_labels": read_table(spark, data_dir, "store_plot_labels"),
        "networks": sensors.select("networkID").distinct().withColumn("networkName", F.lit(None).cast("string")),
        "applications": sensors.select("applicationID").distinct()
        .withColumn("applicationName", F.lit(None).cast("string")),
    })
    return store


def new_store(spark: SparkSession, data_dir: str, purpose: str, seed: bool = True) -> tuple[Store, str]:
    """A store in a fresh run folder, seeded from the data folder's dimensions."""
    root = run_folder(spark, purpose)
    store = Store(spark, f"{root}/store")
    if seed:
        seed_store(store, spark, data_dir)
    return store, root


def load(spark: SparkSession, data_dir: str, messages: DataFrame, purpose: str, extra: Sequence[str] = (),
         children: Sequence[str] = ("readings", *STATUS_TABLES), csv_log: bool = False) -> DataFrame:
    """Load packed messages into a new store; optionally append their readings to a CSV log."""
    store, root = new_store(spark, data_dir, purpose)
    keyed = ST.load_messages(store, messages, f"{root}/stage", extra, children)
    if csv_log:
        append_csv(keyed.select(*LOADED_COLUMNS), f"{root}/csv_log")
    return keyed.select(*LOADED_COLUMNS, *extra)


def backfill_from_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise the legacy message table: main network, device repairs, first copy per GUID."""
    return load(spark, data_dir, M.legacy_messages(read_table(spark, data_dir, "message_log")), "backfill_from_table")


def backfill_unrepaired(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk backfill: every network, no repairs, lists exploded as stored, plus a CSV log."""
    messages = M.legacy_messages(read_table(spark, data_dir, "message_log"), networks=None, repair=False)
    return load(spark, data_dir, messages, "backfill_unrepaired", csv_log=True)


def load_pushes(store: Store, envelopes: DataFrame, root: str) -> DataFrame:
    """Load landed pushes into a store: set malformed bodies aside, add the new readings, log them to CSV."""
    E.quarantine(E.parse_envelopes(envelopes)).write.mode("append").parquet(f"{root}/quarantine")
    keyed = ST.load_messages(store, E.envelope_messages(envelopes), f"{root}/stage")
    append_csv(keyed.select(*LOADED_COLUMNS), f"{root}/csv_log")
    return keyed.select(*LOADED_COLUMNS)


def ingest_frame(spark: SparkSession, data_dir: str, envelopes: DataFrame, purpose: str) -> DataFrame:
    """Live ingest of landed pushes into a new store."""
    store, root = new_store(spark, data_dir, purpose)
    return load_pushes(store, envelopes, root)


def ingest_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse landed pushes, repair, explode and load the store."""
    return ingest_frame(spark, data_dir, read_table(spark, data_dir, "envelopes"), "ingest_envelopes")


def existing_store(spark: SparkSession, data_dir: str, purpose: str) -> tuple[Store, str]:
    """A store that goes on from the stored tables of a data folder, readings included."""
    store, root = new_store(spark, data_dir, purpose)
    ST.adopt_readings(store, read_table(spark, data_dir, "store_readings"))
    return store, root


def readings_by_name(store: Store) -> DataFrame:
    """Every stored reading with the normalised names behind its ids; null where an id has no row or name."""
    out = store.read("readings")
    for table, name, key, column in [("sensors", "sensorName", "sensorID", "sensor_key"),
                                     ("data_types", "dataType", "dataTypeID", "type_key"),
                                     ("plot_labels", "plotLabel", "plotLabelID", "label_key")]:
        out = out.join(store.read(table).select(key, C.name_key(name).alias(column)), key, "left")
    return out.select("readingID", "dataMessageGUID", "sensor_key", "type_key", "label_key", "messageDate", "rawData",
                      "dataValue", "plotValue")


def load_into_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add landed pushes to a store that already holds data; returns all readings stored afterwards."""
    store, root = existing_store(spark, data_dir, "load_into_store")
    load_pushes(store, read_table(spark, data_dir, "envelopes"), root)
    return readings_by_name(store)


def backfill_from_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the messages of the vendor's history that the store lacks; returns the readings added."""
    store, root = existing_store(spark, data_dir, "backfill_from_history")
    messages = H.history_messages(read_table(spark, data_dir, "history_dumps"), read_table(spark, data_dir, "sensor_catalog"),
                                  read_table(spark, data_dir, "gateway_catalog"))
    return ST.load_messages(store, messages, f"{root}/stage").select(*LOADED_COLUMNS)


def main_network_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long readings of the legacy table as the main backfill produces them."""
    return M.legacy_readings(read_table(spark, data_dir, "message_log"))


def main_network_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Packed messages of the legacy table as the main backfill loads them."""
    return M.legacy_messages(read_table(spark, data_dir, "message_log"))


def insert_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the readings fact (partitioned by message day) with resolved ids."""
    out = load(spark, data_dir, main_network_messages(spark, data_dir), "insert_readings", children=["readings"])
    return out.select("readingID", "dataMessageGUID", "position", "sensorName", "dataType", "plotLabel",
                      "messageDate", "rawData", "dataValue", "plotValue")


def _status(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    column, _ = ST.STATUS_VALUES[table]
    out = load(spark, data_dir, main_network_messages(spark, data_dir), table, children=["readings", table])
    return out.select("dataMessageGUID", "position", column)


def insert_signal_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signal strength once per reading."""
    return _status(spark, data_dir, "signal_status")


def insert_battery_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Battery level once per reading."""
    return _status(spark, data_dir, "battery_status")


def insert_pending_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pending-change flag once per reading."""
    return _status(spark, data_dir, "pending_changes")


def insert_sensor_voltage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Voltage once per reading."""
    return _status(spark, data_dir, "sensor_voltage")


def upsert_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The network table after inserting unseen message networks; names stay null."""
    existing = read_table(spark, data_dir, "store_sensors").select("networkID").distinct() \
        .withColumn("networkName", F.lit(None).cast("string"))
    return ST.upsert_ids(existing, read_table(spark, data_dir, "message_log"), "networkID", "networkName")


def upsert_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """The application table after inserting unseen message applications."""
    existing = read_table(spark, data_dir, "store_sensors").select("applicationID").distinct() \
        .withColumn("applicationName", F.lit(None).cast("string"))
    return ST.upsert_ids(existing, read_table(spark, data_dir, "message_log"), "applicationID", "applicationName")


def upsert_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """New store sensors for message names not yet stored; the earliest message wins."""
    return ST.new_sensors(read_table(spark, data_dir, "message_log"), read_table(spark, data_dir, "store_sensors"),
                          order=("messageDate", "dataMessageGUID", "log_id")) \
        .select("name_key", "sensorName", "applicationID", "networkID", "sensorID")


def upsert_data_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """New data types for type tokens not yet stored, the padding '' included."""
    return ST.new_names(main_network_readings(spark, data_dir), read_table(spark, data_dir, "store_data_types"),
                        "dataType", "dataType", "dataTypeID", "dataType") \
        .select("name_key", "dataType", "dataTypeID")


def upsert_plot_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """New plot labels for label tokens not yet stored, the padding '' included."""
    return ST.new_names(main_network_readings(spark, data_dir), read_table(spark, data_dir, "store_plot_labels"),
                        "plotLabel", "plotLabel", "plotLabelID", "plotLabel") \
        .select("name_key", "plotLabel", "plotLabelID")


def resolve_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store ids for every exploded message_log reading, matched by normalised name."""
    exploded = M.explode_measurands(read_table(spark, data_dir, "message_log")
                                    .select("log_id", "sensorName", *M.PACKED_COLUMNS))
    keyed = ST.resolve_keys(exploded, read_table(spark, data_dir, "store_sensors"),
                            read_table(spark, data_dir, "store_data_types"),
                            read_table(spark, data_dir, "store_plot_labels"), plot_label="plotLabels")
    return keyed.select("log_id", "position", "sensorID", "dataTypeID", "plotLabelID")


def surrogate_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministic reading ids of the bulk backfill's readings."""
    long = M.legacy_readings(read_table(spark, data_dir, "message_log"), networks=None, repair=False)
    return long.select("dataMessageGUID", "position", ST.reading_id().alias("readingID"))


def backfill_from_exports(spark: SparkSession, data_dir: str, exports_root: str) -> DataFrame:
    """Normalise per-sensor export folders into the store: every network, repairs, first copy per GUID.

    ``exports_root`` holds one headed CSV folder per sensor (``sensorID=<n>``)
    whose rows start with an unnamed index column and name the state
    ``sensorState``.  The store is seeded from ``data_dir``'s dimensions.
    """
    from sensorloom.sources.files import read_sensor_exports

    sheets = M.conform_legacy(read_sensor_exports(spark, exports_root, rename_state=True))
    messages = M.identified(M.repair_messages(sheets), None, "log_id", None)
    return load(spark, data_dir, messages, "backfill_from_exports", extra=["sensorState"])
