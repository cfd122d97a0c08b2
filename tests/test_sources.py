"""Sources and sinks: REST replies by day, CSV round trips, per-sensor exports, raw archive."""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F

from sensorloom import schemas as S
from sensorloom.sinks import files as K
from sensorloom.sources import files as SRC
from sensorloom.sources import rest


def test_history_api_one_request_per_day(spark, scratch):
    # Made-up vendor replies for the test: two days with records, one empty day.
    folder = os.path.join(scratch, "replies", "71042")
    os.makedirs(folder)
    replies = {"2024-02-01": [{"DataMessageGUID": "g1", "SensorID": 7, "MessageDate": "/Date(1706746589590)/"}],
               "2024-02-02": [],
               "2024-02-03": [{"DataMessageGUID": "g2", "SensorID": 8}, {"DataMessageGUID": "g3", "Voltage": 2.5}]}
    for day, records in replies.items():
        with open(os.path.join(folder, f"{day}.json"), "w") as out:
            json.dump({"Result": records}, out)
    df = rest.read_history_api(spark, f"file://{scratch}/replies/{{network}}/{{day}}.json", "71042",
                               "2024-02-01", "2024-02-04", partitions=2)
    rows = sorted((r["request_day"], r["DataMessageGUID"], r["SensorID"], r["Voltage"]) for r in df.collect())
    assert rows == [("2024-02-01", "g1", 7, None), ("2024-02-03", "g2", 8, None), ("2024-02-03", "g3", None, 2.5)]


def test_missing_reply_fails_the_job(spark, scratch):
    df = rest.read_history_api(spark, f"file://{scratch}/none/{{day}}.json", "1", "2024-02-01", "2024-02-02",
                               retries=0)
    try:
        df.collect()
    except Exception as err:
        assert "request failed" in str(err)
    else:
        raise AssertionError("a missing reply must fail the job")


def test_csv_keeps_empty_null_spaces_and_unicode(spark, scratch):
    rows = [(1, "", None, " lead", "Büro"), (2, "x", "y", "trail ", 'q"uote')]
    df = spark.createDataFrame(rows, "id int, a string, b string, c string, d string")
    K.append_csv(df.where("id = 1"), f"{scratch}/log")
    K.append_csv(df.where("id = 2"), f"{scratch}/log")
    back = SRC.read_csv(spark, f"{scratch}/log", df.schema)
    assert sorted(tuple(r) for r in back.collect()) == rows


def test_export_per_sensor_round_trip(spark, scratch):
    rows = [(600000, "g1", 0, "2024-02-02"), (600000, "g2", 0, "2024-02-01"), (600001, "g3", 1, "2024-02-01")]
    df = spark.createDataFrame(rows, "sensorID bigint, guid string, position int, messageDate string") \
        .withColumn("messageDate", F.col("messageDate").cast("timestamp_ntz"))
    K.export_per_sensor(df, f"{scratch}/per_sensor")
    folders = sorted(f for f in os.listdir(f"{scratch}/per_sensor") if f.startswith("sensorID="))
    assert folders == ["sensorID=600000", "sensorID=600001"]
    for folder in folders:
        for name in os.listdir(f"{scratch}/per_sensor/{folder}"):
            if name.endswith(".csv"):
                with open(f"{scratch}/per_sensor/{folder}/{name}", encoding="utf-8") as part:
                    times = [line.rstrip("\n").split(",")[2] for line in part.readlines()[1:]]
                assert times == sorted(times)
    schema = S.struct(("guid", S.S), ("position", S.I), ("messageDate", S.TS), ("sensorID", S.L))
    back = SRC.read_csv(spark, f"{scratch}/per_sensor", schema, basePath=f"{scratch}/per_sensor")
    assert back.count() == 3 and back.where("sensorID = 600000").count() == 2


def test_archive_keeps_bodies_byte_for_byte(spark, scratch):
    # Made-up push bodies for the test, one truncated on purpose.
    bodies = [(1, "2024-02-01 10:00:00", '{"gatewayMessage": {"gatewayID": "1"}, "sensorMessages": []}'),
              (2, "2024-02-02 11:00:00", '{"gatewayMessage": {"gatew'),
              (3, "2024-02-02 12:00:00", '{"x": "Été \\u00e9"}')]
    env = spark.createDataFrame(bodies, "push_id bigint, received_at string, body string") \
        .withColumn("received_at", F.col("received_at").cast("timestamp_ntz"))
    K.archive_raw_json(env, f"{scratch}/archive")
    back = spark.read.schema("push_id bigint, body string, received_date date").json(f"{scratch}/archive")
    assert sorted((r["push_id"], r["body"]) for r in back.collect()) == [(b[0], b[2]) for b in bodies]
    assert {str(r[0]) for r in back.select("received_date").distinct().collect()} == {"2024-02-01", "2024-02-02"}


def test_csv_keeps_line_breaks_and_text_like_the_null_marker(spark, scratch):
    rows = [(i, t) for i, t in enumerate(["a\nb", "a\r\nb", "c\rd", "\\N", "\\\\N", "\\x", None, "", "\n", "\\N\n"])]
    df = spark.createDataFrame(rows, "id int, a string")
    K.append_csv(df.coalesce(1), f"{scratch}/breaks")
    assert sorted(tuple(r) for r in SRC.read_csv(spark, f"{scratch}/breaks", df.schema).collect()) == rows


def test_export_folders_share_listing_tasks(spark, scratch):
    most = 4 * spark.sparkContext.defaultParallelism
    sensors = spark.range(most + 40).selectExpr("id as sensorID", "id as log_id")
    K.write_csv(sensors, f"{scratch}/exports", partition_by=["sensorID"])
    setting = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(setting)
    spark.sparkContext.setJobGroup("list-exports", "")
    try:
        SRC.read_sensor_exports(spark, f"{scratch}/exports")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    tracker = spark.sparkContext.statusTracker()
    stages = [s for j in tracker.getJobIdsForGroup("list-exports") for s in tracker.getJobInfo(j).stageIds]
    assert stages and max(tracker.getStageInfo(s).numTasks for s in stages) <= most
    assert spark.conf.get(setting) == before
