"""Set-based loading and maintenance of the normalised store.

Each get-or-create lookup of the row-by-row loader becomes one set operation:
the distinct natural keys of a batch, an anti-join against what is stored and
one append.  Ids are md5 hashes of natural keys, so loading the same input
twice adds nothing and a failed load is repaired by running it again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorloom.functions import columns as C
from sensorloom.operators import messages as M
from sensorloom.operators.joins import bounded_broadcast
from sensorloom.sinks.store import STATUS_TABLES, Store

#: Columns of the readings fact as the store defines it.
READING_COLUMNS = ["readingID", "dataMessageGUID", "sensorID", "dataTypeID", "plotLabelID", "messageDate",
                   "rawData", "dataValue", "plotValue"]

#: The eight columns that make two stored readings the same reading.
DUPLICATE_KEYS = ["dataMessageGUID", "sensorID", "dataTypeID", "plotLabelID", "messageDate", "rawData",
                  "dataValue", "plotValue"]

#: Status table, value column and its store type.
STATUS_VALUES = {
    "signal_status": ("signalStrength", "double"),
    "battery_status": ("batteryLevel", "int"),
    "pending_changes": ("pendingChange", "boolean"),
    "sensor_voltage": ("voltage", "double"),
}


def reading_id(guid: str | Column = "dataMessageGUID", position: str | Column = "position") -> Column:
    """The reading key: a hash of the message GUID and the list position."""
    return C.surrogate_id("reading", guid, position)


def upsert_ids(existing: DataFrame, incoming: DataFrame, key: str, name_column: str) -> DataFrame:
    """The table after inserting incoming ids not yet present; new names are null.

    ``existing`` and ``incoming`` each hold the id column; the result is one
    row per distinct non-null id of either, with existing rows unchanged.
    """
    new = (incoming.select(key).where(F.col(key).isNotNull()).distinct()
           .join(existing.select(key), key, "left_anti")
           .withColumn(name_column, F.lit(None).cast("string")))
    return existing.select(key, name_column).unionByName(new)


def new_ids(existing: DataFrame, incoming: DataFrame, key: str, name_column: str) -> DataFrame:
    """Only the rows to insert for ``upsert_ids``."""
    return (incoming.select(key).where(F.col(key).isNotNull()).distinct()
            .join(existing.select(key), key, "left_anti")
            .withColumn(name_column, F.lit(None).cast("string")))


def earliest_by_name(rows: DataFrame, name: str, order: Sequence[str], carry: Sequence[str],
                     stored: DataFrame) -> DataFrame:
    """One row per normalised name that ``stored`` lacks: the columns ``carry`` of its earliest row.

    ``order`` gives the total order.  Rows of stored names go first, as most rows have
    one and the aggregate sorts what is left.  It combines map-side, so a name that
    holds most of the rows does not overload one task.
    """
    ordering = F.struct(*[F.col(o) for o in order])
    value = F.struct(*[F.col(c) for c in carry])
    keyed = (rows.where(F.col(name).isNotNull()).withColumn("name_key", C.name_key(name))
             .join(bounded_broadcast(stored.distinct()), "name_key", "left_anti"))
    return (keyed.groupBy("name_key").agg(F.min_by(value, ordering).alias("_first"))
            .select("name_key", *[F.col(f"_first.{c}").alias(c) for c in carry]))


def new_sensors(messages: DataFrame, existing: DataFrame,
                order: Sequence[str] = ("messageDate", "dataMessageGUID", "position")) -> DataFrame:
    """Sensors for names not yet stored, keyed by name only.

    The first application and network seen win; a renamed sensor is a new
    sensor.  Names compare in lower case with trailing spaces removed.
    """
    stored = existing.where(F.col("sensorName").isNotNull()).select(C.name_key("sensorName").alias("name_key"))
    first = earliest_by_name(messages, "sensorName", order, ["sensorName", "applicationID", "networkID"], stored)
    return first.withColumn("sensorID", C.surrogate_id("sensor", "name_key"))


def new_names(tokens: DataFrame, existing: DataFrame, column: str, stored_column: str, id_column: str,
              namespace: str, order: Sequence[str] = ("messageDate", "dataMessageGUID", "position")) -> DataFrame:
    """Dimension rows for names not yet stored, including the padding name ''."""
    stored = existing.where(F.col(stored_column).isNotNull()).select(C.name_key(stored_column).alias("name_key"))
    first = earliest_by_name(tokens, column, order, [column], stored)
    return first.withColumn(id_column, C.surrogate_id(namespace, "name_key"))


def name_lookup(table: DataFrame, name_column: str, id_column: str) -> DataFrame:
    """Normalised name to id; several stored rows of one name resolve to the smallest id."""
    return (table.where(F.col(name_column).isNotNull())
            .groupBy(C.name_key(name_column).alias("name_key"))
            .agg(F.min(id_column).alias(id_column)))


def resolve_keys(readings: DataFrame, sensors: DataFrame, data_types: DataFrame, plot_labels: DataFrame,
                 sensor_name: str = "sensorName", data_type: str = "dataType",
                 plot_label: str = "plotLabel") -> DataFrame:
    """Attach sensor, data type and plot label ids by normalised name.

    No match or a null name gives a null id.  The lookups are dimension
    tables; each is broadcast only after its size is checked.
    """
    out = readings
    for column, table, name_col, id_col in [(sensor_name, sensors, "sensorName", "sensorID"),
                                            (data_type, data_types, "dataType", "dataTypeID"),
                                            (plot_label, plot_labels, "plotLabel", "plotLabelID")]:
        lookup = name_lookup(table, name_col, id_col).withColumnRenamed("name_key", f"_{id_col}_key")
        out = (out.withColumn(f"_{id_col}_probe", C.name_key(column))
               .join(bounded_broadcast(lookup), F.col(f"_{id_col}_probe") == F.col(f"_{id_col}_key"), "left")
               .drop(f"_{id_col}_probe", f"_{id_col}_key"))
    return out


def fact_rows(keyed: DataFrame) -> DataFrame:
    """Readings fact rows of keyed long readings, with their day partition."""
    message = "message_key" if "message_key" in keyed.columns else "dataMessageGUID"
    return keyed.select(*READING_COLUMNS, "position", F.col(message).alias("message_key"),
                        F.to_date("messageDate").alias("message_day"))


def status_rows(keyed: DataFrame, table: str) -> DataFrame:
    """One status row per reading: the message's value repeated for each position."""
    column, dtype = STATUS_VALUES[table]
    return keyed.select("readingID", "dataMessageGUID", F.col(column).cast(dtype).alias(column),
                        F.to_date("messageDate").alias("message_day"))


#: Most day partitions a load names explicitly when it reads back stored rows.
MAX_PRUNED_DAYS = 5000


def touched_days(rows: DataFrame, max_days: int = MAX_PRUNED_DAYS) -> list | None:
    """The distinct message days of a batch, or None when there are more than ``max_days``.

    The list is bounded by the calendar span of the batch, not by its size.
    """
    days = [r[0] for r in rows.select("message_day").distinct().limit(max_days + 1).collect()]
    return None if len(days) > max_days else days


def of_days(stored: DataFrame, days: list | None) -> DataFrame:
    """The rows of some day partitions (static partition pruning), or all without ``days``."""
    if days is None:
        return stored
    cond = F.col("message_day").isin([d for d in days if d is not None])
    return stored.where(cond | F.col("message_day").isNull() if None in days else cond)


def not_yet_stored(rows: DataFrame, stored: DataFrame, key: str = "readingID",
                   days: list | None = None) -> DataFrame:
    """Rows whose key is not stored yet.

    With ``days`` given, only those day partitions of the stored table are
    read back; otherwise the whole table is.
    """
    touched = of_days(stored, days).select(F.col(key).alias("_key"), F.col("message_day").alias("_day"))
    match = (rows[key] == touched["_key"]) & rows["message_day"].eqNullSafe(touched["_day"])
    return rows.join(touched, match, "left_anti")


def keyed_readings(store: Store, staged: DataFrame, stage: str, messages: DataFrame | None = None) -> DataFrame:
    """Long readings with the ids of their reading, sensor, type and label.

    Networks, applications, sensors, data types and plot labels that the store
    lacks are added, the first three from the packed ``messages`` where they are given.
    ``staged`` is read several times; the result is written once.
    """
    sent = staged if messages is None else messages
    store.append_all({
        "networks": new_ids(store.read("networks"), sent, "networkID", "networkName"),
        "applications": new_ids(store.read("applications"), sent, "applicationID", "applicationName"),
    })
    store.append_all({
        "sensors": new_sensors(sent, store.read("sensors"), order=("messageDate", "dataMessageGUID")),
        "data_types": new_names(staged, store.read("data_types"), "dataType", "dataType", "dataTypeID", "dataType"),
        "plot_labels": new_names(staged, store.read("plot_labels"), "plotLabel", "plotLabel", "plotLabelID",
                                 "plotLabel"),
    })
    keyed = resolve_keys(staged, store.read("sensors"), store.read("data_types"), store.read("plot_labels"))
    keyed.write.mode("overwrite").option("compression", "zstd").parquet(f"{stage}/keyed")
    message = "message_key" if "message_key" in staged.columns else "dataMessageGUID"
    # Hashes hardly compress, so they are computed from the stored rows rather than stored with them.
    return store.spark.read.parquet(f"{stage}/keyed").withColumn("readingID", reading_id(message))


def load_readings(store: Store, long: DataFrame, stage: str,
                  children: Sequence[str] = ("readings", *STATUS_TABLES)) -> DataFrame:
    """Load long readings into the store, parents first; returns the keyed rows.

    ``long`` is written once to ``stage``, which cuts its lineage.  Every table is
    checked for rows already stored, so a replay adds no rows.
    """
    long.write.mode("overwrite").parquet(f"{stage}/long")
    keyed = keyed_readings(store, store.spark.read.parquet(f"{stage}/long"), stage)
    days = touched_days(fact_rows(keyed))
    if "readings" in children:
        store.append("readings", not_yet_stored(fact_rows(keyed), store.read("readings"), days=days))
    store.append_all({t: not_yet_stored(status_rows(keyed, t), store.read(t), days=days)
                      for t in STATUS_TABLES if t in children})
    return keyed


def remove_readings(store: Store, gone: DataFrame, stage: str) -> None:
    """Delete readings and their status rows, rewriting only the days that hold any of them.

    ``gone`` has ``readingID`` and ``message_day``.  The readings go last, so a
    removal that failed half-way finds them again when it is repeated.
    """
    gone.select("readingID", "message_day").write.mode("overwrite").parquet(f"{stage}/gone")
    gone = store.spark.read.parquet(f"{stage}/gone")
    days = touched_days(gone)
    for table in [*STATUS_TABLES, "readings"] if days != [] else []:
        stored = of_days(store.read(table), days)
        own = touched_days(stored.join(gone.select("readingID"), "readingID", "left_semi"))
        if own:
            store.replace_days(table, of_days(stored, own).join(gone.select("readingID"), "readingID", "left_anti"), own,
                               f"{stage}/removal")


#: 64-bit words of the bit table that tells which messages may have copies.
COPY_WORDS = 1 << 17


def first_copies(messages: DataFrame, stage: str) -> DataFrame:
    """The earliest copy of every message; ``messages`` are staged, as they are read several times.

    Only keys are shuffled to find those that come more than once.  They fill a bit
    table of fixed size, which lets all messages pass that have no copies.  What it
    holds back, a few messages without copies included, is compared in full.
    """
    spark = messages.sparkSession
    slot, bit = F.expr(f"pmod(xxhash64(message_key), {COPY_WORDS})"), F.expr("shiftleft(1L, pmod(hash(message_key), 64))")
    (messages.groupBy("message_key").count().where("count > 1").groupBy(slot.alias("slot")).agg(F.bit_or(bit).alias("bits"))
     .write.mode("overwrite").parquet(f"{stage}/copied"))
    marked = messages.withColumn("slot", slot).join(F.broadcast(spark.read.parquet(f"{stage}/copied")), "slot", "left")
    copied = F.coalesce(F.col("bits").bitwiseAND(bit) != 0, F.lit(False))
    (M.first_per_key(marked.where(copied).select(*messages.columns), "message_key", ["arrival"])
     .hint("rebalance", "message_day").write.mode("overwrite").parquet(f"{stage}/first"))
    return marked.where(~copied).select(*messages.columns).unionByName(spark.read.parquet(f"{stage}/first"))


def load_messages(store: Store, messages: DataFrame, stage: str, extra: Sequence[str] = (),
                  children: Sequence[str] = ("readings", *STATUS_TABLES)) -> DataFrame:
    """Load packed messages into the store; returns the keyed readings that were added.

    ``messages`` are repaired and identified (``messages.identified``), copies
    included.  The earliest copy of each message counts, whatever the order of the
    loads: one that the store holds already is left out, and one that is earlier
    than the stored copy takes its place.  This is decided for each message, before
    it is split into readings.  The record of loaded messages is written last, so a
    load that failed half-way is made good by running it again.
    """
    spark = store.spark
    needed = ["message_key", "arrival", "dataMessageGUID", "sensorName", "applicationID", "networkID", "messageDate",
              *M.PACKED_COLUMNS, "signalStrength", "batteryLevel", "pendingChange", "voltage", *extra]

    def by_day(rows: DataFrame, name: str) -> DataFrame:
        """Staged and gathered by day while still packed, so that no table needs a shuffle of its own."""
        rows.hint("rebalance", "message_day").write.mode("overwrite").option("compression", "zstd").parquet(f"{stage}/{name}")
        return spark.read.parquet(f"{stage}/{name}")

    arrived = by_day(messages.select(*needed, F.to_date("messageDate").alias("message_day")), "messages")
    new = first_copies(arrived, stage)
    if not store.read("readings").isEmpty():
        known = store.read("messages").join(new.select("message_key"), "message_key", "left_semi")
        held = known.groupBy("message_key").agg(F.min("arrival").alias("held"))
        new = by_day(new.join(held, "message_key", "left")
                     .where(F.col("held").isNull() | (F.col("arrival") < F.col("held"))).drop("held"), "new")
        keys = new.select("message_key")
        days = touched_days(new.select("message_day")
                            .unionByName(known.join(keys, "message_key", "left_semi").select("message_day")))
        later_copies = of_days(store.read("readings"), days).join(keys, "message_key", "left_semi")
        remove_readings(store, later_copies, stage)
    keyed = keyed_readings(store, M.to_long_readings(M.explode_measurands(new), ["message_key", *extra]), stage, new)
    if "readings" in children:
        store.append("readings", fact_rows(keyed), gathered=True)
    store.append_all({t: status_rows(keyed, t) for t in STATUS_TABLES if t in children}, gathered=True)
    store.append("messages", new)
    return keyed


def adopt_readings(store: Store, readings: DataFrame) -> None:
    """Take over the readings of another store under their own ids; no later load replaces them."""
    day = F.to_date("messageDate").alias("message_day")
    store.append("readings", readings.select("*", F.lit(None).cast("int").alias("position"),
                                             F.col("dataMessageGUID").alias("message_key"), day))
    adopted = M.identified(readings.select("dataMessageGUID", day).where("dataMessageGUID is not null").distinct(),
                           None, None, None)
    store.append("messages", adopted.select("message_key", "arrival", F.lit(None).cast("string").alias("sensorName"),
                                            F.lit(None).cast("int").alias("applicationID"),
                                            F.lit(None).cast("int").alias("networkID"), "message_day"))


def stored_long_readings(store: Store) -> DataFrame:
    """Readings joined with their type, label and four status values, and with what their message said of its sensor.

    Readings adopted from elsewhere have no message; they take this from the sensor table.
    """
    about = ["sensorName", "applicationID", "networkID"]
    first = (store.read("messages").where(F.col("arrival.source_id").isNotNull()).groupBy("message_key")
             .agg(F.min_by(F.struct(*about), "arrival").alias("said")))
    sensors = store.read("sensors").select("sensorID", F.struct(*about).alias("sensor"))
    out = (store.read("readings").join(first, "message_key", "left").join(sensors, "sensorID", "left")
           .join(store.read("data_types"), "dataTypeID", "left").join(store.read("plot_labels"), "plotLabelID", "left")
           .withColumn("said", F.coalesce("said", "sensor")))
    for table in STATUS_TABLES:
        column, _ = STATUS_VALUES[table]
        out = out.join(store.read(table).select("readingID", column), "readingID", "left")
    return out.select("readingID", "dataMessageGUID", "position", *[F.col(f"said.{c}").alias(c) for c in about],
                      "messageDate", "dataType", "plotLabel", "rawData", "dataValue", "plotValue",
                      "signalStrength", "batteryLevel", "pendingChange", "voltage")


def find_duplicate_readings(readings: DataFrame) -> DataFrame:
    """Surplus readings that repeat another in every column but the id.

    Nulls count as equal.  The smallest id of each group survives; each other
    row is listed with the survivor as ``kept_readingID``.  Groups are found
    by an aggregate that combines map-side, and only groups with copies are
    joined back, so a reading copied many times does not overload one task.
    """
    groups = (readings.groupBy(*DUPLICATE_KEYS)
              .agg(F.min("readingID").alias("kept_readingID"), F.count(F.lit(1)).alias("_copies"))
              .where(F.col("_copies") > 1))
    r, g = readings.alias("r"), groups.alias("g")
    same = None
    for k in DUPLICATE_KEYS:
        term = F.col(f"r.{k}").eqNullSafe(F.col(f"g.{k}"))
        same = term if same is None else same & term
    return (r.join(g, same, "inner").where(F.col("r.readingID") != F.col("g.kept_readingID"))
            .select(F.col("r.readingID").alias("readingID"), F.col("g.kept_readingID").alias("kept_readingID")))


def dedup_readings(readings: DataFrame) -> DataFrame:
    """The surviving readings: the smallest id of each duplicate group."""
    return readings.join(find_duplicate_readings(readings).select("readingID"), "readingID", "left_anti")


def remove_duplicates(store: Store, stage: str) -> None:
    """Delete surplus readings and their status rows from the store."""
    readings = store.read("readings")
    surplus = find_duplicate_readings(readings).select("readingID")
    remove_readings(store, readings.join(surplus, "readingID", "left_semi"), f"{stage}/duplicates")


def remove_sensors(store: Store, deleted: DataFrame, stage: str) -> None:
    """Delete sensors, their readings and the readings' status rows from the store."""
    kept, _ = cascade_delete_sensors(store.read("sensors"), store.read("readings"), deleted)
    remove_readings(store, store.read("readings").join(deleted.select("sensorID"), "sensorID", "left_semi"), f"{stage}/readings_of_sensors")
    store.replace("sensors", kept, f"{stage}/kept")


#: Dimension tables whose rows are told apart by name: table, id and name column.
NAMED = {"sensors": ("sensorID", "sensorName"), "data_types": ("dataTypeID", "dataType"),
         "plot_labels": ("plotLabelID", "plotLabel")}


def merge_names(store: Store, tables: Sequence[str], stage: str) -> None:
    """Keep one row, that with the smallest id, of every normalised name, and move the readings to it.

    Rows without a name stay.  Only days with readings that move are rewritten; the
    readings come first, so a merge that failed half-way goes on when it is repeated.
    """
    readings, moved = store.read("readings"), F.lit(False)
    for table in tables:
        key, name = NAMED[table]
        ids = id_changes(store.read(table), key, name).select(F.col("old_id").alias(key), F.col("new_id").alias(f"new_{key}"))
        readings = readings.join(bounded_broadcast(ids), key, "left")
        moved = moved | F.col(f"new_{key}").isNotNull()
    days = touched_days(readings.where(moved))
    if days != []:
        changed = of_days(readings, days).withColumns({
            NAMED[t][0]: F.coalesce(f"new_{NAMED[t][0]}", NAMED[t][0]) for t in tables})
        store.replace_days("readings", changed, days if days is not None else [], f"{stage}/merge")
    for table in tables:
        key, name = NAMED[table]
        gone = id_changes(store.read(table), key, name).select(F.col("old_id").alias(key))
        store.replace(table, store.read(table).join(gone, key, "left_anti"), f"{stage}/merge")


def repair(store: Store, stage: str, quarantine: str) -> None:
    """Merge doubled names, move readings without a parent to ``quarantine`` and remove repeated readings.

    A second run changes nothing.
    """
    merge_names(store, list(NAMED), stage)
    readings = orphans = store.read("readings")
    for key, table in [(NAMED[t][0], t) for t in NAMED]:
        found = store.read(table).select(key, F.lit(True).alias(f"has_{key}"))
        orphans = orphans.join(bounded_broadcast(found), key, "left")
    orphans = orphans.where(" or ".join(f"has_{NAMED[t][0]} is null" for t in NAMED)).select(*readings.columns)
    orphans.write.mode("append").parquet(quarantine)
    remove_readings(store, orphans, f"{stage}/orphans")
    remove_duplicates(store, stage)


def cascade_delete_sensors(sensors: DataFrame, readings: DataFrame, deleted: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Remove sensors and their readings; readings already without a sensor stay.

    ``deleted`` holds the sensor ids to remove.  Returns the remaining sensors
    and readings.
    """
    gone = deleted.select("sensorID").distinct()
    return (sensors.join(gone, "sensorID", "left_anti"),
            readings.join(gone, "sensorID", "left_anti"))


def cascade_update_sensors(sensors: DataFrame, readings: DataFrame, key_map: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Change sensor keys by an old-to-new map and rewrite every reference.

    Sensors that map to the same new key become one row, the new key's own row
    if it exists.  Returns the rewritten sensors and readings.
    """
    m = key_map.select(F.col("old_id").alias("sensorID"), "new_id")
    remapped = readings.join(bounded_broadcast(m), "sensorID", "left")
    new_readings = remapped.withColumn("sensorID", F.coalesce("new_id", "sensorID")).drop("new_id")
    keyed = sensors.join(m, "sensorID", "left").withColumn("new_id", F.coalesce("new_id", "sensorID"))
    # Prefer the row whose own id is the new id, then the smallest old id.
    ordering = F.struct((F.col("sensorID") != F.col("new_id")).alias("moved"), F.col("sensorID"))
    value = F.struct("applicationID", "networkID", "sensorName")
    new_sensors = (keyed.groupBy("new_id").agg(F.min_by(value, ordering).alias("v"))
                   .select(F.col("new_id").alias("sensorID"), "v.applicationID", "v.networkID", "v.sensorName"))
    return new_sensors, new_readings.select(*readings.columns)


def id_changes(table: DataFrame, key: str, name: str) -> DataFrame:
    """(old_id, new_id) of the rows whose normalised name has a smaller id."""
    keyed = table.where(F.col(name).isNotNull()).withColumn("name_key", C.name_key(name))
    smallest = keyed.groupBy("name_key").agg(F.min(key).alias("new_id"))
    return (keyed.join(smallest, "name_key").where(F.col(key) != F.col("new_id"))
            .select(F.col(key).alias("old_id"), "new_id"))


def merge_name_variants(sensors: DataFrame) -> DataFrame:
    """Map every sensor id of a normalised name to the name's smallest id."""
    return id_changes(sensors, "sensorID", "sensorName")


def check_constraints(readings: DataFrame, sensors: DataFrame, data_types: DataFrame,
                      plot_labels: DataFrame) -> DataFrame:
    """Primary-key, foreign-key and not-null violations, one row per row, rule and column.

    Columns: table_name, rule, row_key (the row's id), column_name.  A
    repeated id gives one row per copy.  Foreign keys are anti-joins on the
    parent's ids; key counts are aggregates, so nothing is collected.
    """
    parts: list[DataFrame] = []

    def pk(df: DataFrame, table: str, key: str) -> DataFrame:
        counts = df.groupBy(key).count()
        dup = df.select(key).join(counts.where(F.col("count") > 1).select(key), key, "left_semi")
        null = df.select(key).where(F.col(key).isNull())
        return (dup.unionByName(null)
                .select(F.lit(table).alias("table_name"), F.lit("pk").alias("rule"),
                        F.col(key).alias("row_key"), F.lit(key).alias("column_name")))

    parts += [pk(readings, "store_readings", "readingID"), pk(sensors, "store_sensors", "sensorID"),
              pk(data_types, "store_data_types", "dataTypeID"), pk(plot_labels, "store_plot_labels", "plotLabelID")]

    for column, parent in [("sensorID", sensors), ("dataTypeID", data_types), ("plotLabelID", plot_labels)]:
        ids = parent.select(column).where(F.col(column).isNotNull()).distinct()
        missing = readings.where(F.col(column).isNotNull()).join(ids, column, "left_anti")
        parts.append(missing.select(F.lit("store_readings").alias("table_name"), F.lit("fk").alias("rule"),
                                    F.col("readingID").alias("row_key"), F.lit(column).alias("column_name")))

    def not_null(df: DataFrame, table: str, key: str, cols: Sequence[str]) -> DataFrame:
        stacked = df.select(key, F.explode(F.array(*[
            F.when(F.col(c).isNull(), F.lit(c)) for c in cols])).alias("column_name"))
        return (stacked.where(F.col("column_name").isNotNull())
                .select(F.lit(table).alias("table_name"), F.lit("not_null").alias("rule"),
                        F.col(key).alias("row_key"), "column_name"))

    parts.append(not_null(readings, "store_readings", "readingID", READING_COLUMNS))
    parts.append(not_null(sensors, "store_sensors", "sensorID", ["applicationID", "networkID"]))
    parts.append(not_null(data_types, "store_data_types", "dataTypeID", ["dataType"]))
    parts.append(not_null(plot_labels, "store_plot_labels", "plotLabelID", ["plotLabel"]))

    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
