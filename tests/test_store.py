"""Store loads: replays add nothing, names key sensors, duplicates and cascades."""

from __future__ import annotations

import datetime as dt
import glob
import json
import os

from pyspark.sql import functions as F

import oracle
from sensorloom import schemas as S
from sensorloom.operators import messages as M
from sensorloom.operators import store as ST
from sensorloom.plans.tables import read_table
from sensorloom.sinks.store import LOAD_ORDER, STATUS_TABLES, Store


def counts(store):
    return {t: store.read(t).count() for t in LOAD_ORDER}


def test_replay_adds_nothing_and_constraints_hold(spark, data_root, scratch):
    log = read_table(spark, f"{data_root}/sf0.001", "message_log")
    long = M.legacy_readings(log)
    store = Store(spark, f"{scratch}/store").create()
    ST.load_readings(store, long, f"{scratch}/stage1")
    first = counts(store)
    assert first["readings"] == long.count() == first["battery_status"]
    ST.load_readings(store, long, f"{scratch}/stage2")
    assert counts(store) == first
    violations = ST.check_constraints(store.read("readings").where(F.col("sensorID").isNotNull()),
                                      store.read("sensors"), store.read("data_types"), store.read("plot_labels"))
    assert violations.where("rule <> 'not_null'").count() == 0


def test_partial_load_is_repaired_by_replay(spark, data_root, scratch):
    long = M.legacy_readings(read_table(spark, f"{data_root}/sf0.001", "message_log"))
    store = Store(spark, f"{scratch}/store").create()
    ST.load_readings(store, long, f"{scratch}/stage1", children=["readings"])
    assert store.read("sensor_voltage").count() == 0
    ST.load_readings(store, long, f"{scratch}/stage2")
    assert store.read("sensor_voltage").count() == store.read("readings").count() == long.count()


def test_sensor_keyed_by_name_first_network_wins(spark):
    rows = [("Lobby - 1", 1, 71042, dt.datetime(2024, 1, 2), "g2", 0),
            ("lobby - 1 ", 1, 71043, dt.datetime(2024, 1, 1), "g1", 0),
            ("Hall - 2", 2, 71042, dt.datetime(2024, 1, 1), "g3", 0)]
    df = spark.createDataFrame(rows, "sensorName string, applicationID int, networkID int, messageDate timestamp_ntz, "
                                     "dataMessageGUID string, position int")
    existing = spark.createDataFrame([("id-hall", 2, 71042, "HALL - 2")], S.SENSORS)
    out = ST.new_sensors(df, existing).collect()
    assert len(out) == 1
    assert out[0]["sensorName"] == "lobby - 1 " and out[0]["networkID"] == 71043


def test_duplicate_readings_keep_lowest_id(spark):
    base = ("g", "s", "t", "l", dt.datetime(2024, 1, 1), None, "1", "1")
    rows = [("b",) + base, ("a",) + base, ("c", "g", "s", "t", "l", dt.datetime(2024, 1, 1), "x", "1", "1")]
    readings = spark.createDataFrame(rows, S.READINGS)
    dups = ST.find_duplicate_readings(readings).collect()
    assert [(r["readingID"], r["kept_readingID"]) for r in dups] == [("b", "a")]
    kept = ST.dedup_readings(readings)
    assert sorted(r[0] for r in kept.select("readingID").collect()) == ["a", "c"]
    assert ST.dedup_readings(kept).count() == kept.count()


def test_cascade_update_merges_name_variants(spark):
    sensors = spark.createDataFrame([("s2", 1, 1, "Lobby"), ("s1", 1, 1, "lobby "), ("s3", 1, 1, "Hall")], S.SENSORS)
    readings = spark.createDataFrame([("r1", "g", "s2", "t", "l", None, None, "1", "1")], S.READINGS)
    new_sensors, new_readings = ST.cascade_update_sensors(sensors, readings, ST.merge_name_variants(sensors))
    assert sorted(r[0] for r in new_sensors.select("sensorID").collect()) == ["s1", "s3"]
    assert new_readings.first()["sensorID"] == "s1"


def test_cascade_delete_keeps_orphans(spark):
    sensors = spark.createDataFrame([("s1", 1, 1, None), ("s2", 1, 1, "Hall")], S.SENSORS)
    readings = spark.createDataFrame([("r1", "g", "s1", "t", "l", None, None, "1", "1"),
                                      ("r2", "g", "s2", "t", "l", None, None, "1", "1"),
                                      ("r3", "g", "zz", "t", "l", None, None, "1", "1")], S.READINGS)
    gone = sensors.where("sensorName IS NULL")
    kept_sensors, kept = ST.cascade_delete_sensors(sensors, readings, gone)
    assert sorted(r[0] for r in kept.select("readingID").collect()) == ["r2", "r3"]
    assert kept_sensors.count() == 1


def _pushes(spark, rows):
    """Landed pushes made up for the test: (push_id, hour received, [(guid, sensor, date, values, labels, battery), ...])."""
    pushes = []
    for push_id, hour, messages in rows:
        body = {"gatewayMessage": {}, "sensorMessages": [
            {"dataMessageGUID": guid, "sensorName": sensor, "applicationID": "7", "networkID": "71042", "messageDate": date,
             "rawData": values, "dataValue": values, "dataType": "T", "plotValues": values, "plotLabels": labels,
             "batteryLevel": battery, "signalStrength": "5", "pendingChange": "False", "voltage": "3"}
            for guid, sensor, date, values, labels, battery in messages]}
        pushes.append((push_id, dt.datetime(2024, 2, 1, hour), json.dumps(body)))
    return spark.createDataFrame(pushes, S.ENVELOPES)


def _content(store):
    return oracle.bag(tuple(r) for r in ST.stored_long_readings(store).collect())


def _messages(spark, rows):
    """Packed messages made up for the test, from a frame with ``source``, ``guid`` and ``date``."""
    return M.identified(rows.selectExpr(
        "source", "guid as dataMessageGUID", "'Hall' as sensorName", "7 as applicationID", "71042 as networkID",
        "date as messageDate", "'1' as rawData", "'T' as dataType", "cast(source as string) as dataValue", "'1' as plotValues",
        "'Celsius' as plotLabels", "90 as batteryLevel", "5d as signalStrength", "'False' as pendingChange", "3d as voltage"),
        None, "source", None)


def test_first_copies_of_any_day_and_number(spark, scratch):
    rows = spark.range(3000).selectExpr(
        "id as source", "if(id % 10 = 0, null, concat('g', if(id % 3 = 0, id % 100, id))) as guid",
        "timestamp_ntz'2024-02-01 00:00:00' + make_dt_interval(cast(id % 7 as int)) as date")
    staged = _messages(spark, rows).withColumn("message_day", F.to_date("messageDate"))
    first = {}
    for r in staged.orderBy("source").collect():
        first.setdefault(r["message_key"], r)
    found = ST.first_copies(staged, scratch).collect()
    assert len(found) == len(first) < 3000 and {r["message_key"]: r for r in found} == first


def test_a_load_moves_few_bytes_for_each_reading(spark, scratch):
    day = "timestamp_ntz'2024-02-01 00:00:00' as date"
    rows = spark.range(20_000).selectExpr("id as source", "md5(cast(id as string)) as guid", day)
    store = Store(spark, f"{scratch}/store").create()
    keyed = ST.load_messages(store, _messages(spark, rows), f"{scratch}/stage")
    assert keyed.select("readingID").distinct().count() == store.read("readings").count() == 20_000
    for table in STATUS_TABLES:
        files = glob.glob(f"{store.path(table)}/*/*.parquet")
        # A reading and a message id of 16 random bytes each; as plain text they take 68.
        assert sum(map(os.path.getsize, files)) < 50 * 20_000


def test_repair_leaves_nothing_to_repair(spark, data_root, scratch):
    from sensorloom.plans.readout import store_from_tables

    store, _ = store_from_tables(spark, f"{data_root}/sf0.001", "test_repair")
    ST.repair(store, f"{scratch}/first", f"{scratch}/orphans")
    once = oracle.bag(tuple(r) for r in store.read("readings").collect())
    left = ST.check_constraints(*[store.read(t) for t in ("readings", "sensors", "data_types", "plot_labels")])
    assert left.where("rule <> 'not_null'").count() == 0
    ST.repair(store, f"{scratch}/second", f"{scratch}/orphans")
    assert oracle.bag(tuple(r) for r in store.read("readings").collect()) == once
