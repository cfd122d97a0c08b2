"""Hand-traced cases for the column functions and message operators."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import functions as F

from sensorloom.functions import columns as C
from sensorloom.operators import messages as M

PACKED = "rawData string, dataType string, dataValue string, plotValues string, plotLabels string"


def packed(spark, rows):
    return spark.createDataFrame(rows, f"id int, sensorName string, {PACKED}")


def test_explode_pads_short_lists(spark):
    df = packed(spark, [(1, "s", "1%2c2%7c3", None, "a|b", None, None)])
    rows = M.explode_measurands(df).orderBy("position").select("position", "rawData", "dataValue").collect()
    assert [tuple(r) for r in rows] == [(0, "1", "a"), (1, "2", "b"), (2, "3", "")]


def test_explode_edges(spark):
    df = packed(spark, [(1, "s", "1|", "", "", "", ""), (2, "s", "", "", "", "", ""),
                        (3, "s", "1%2C2", "", "", "", ""), (4, "s", "1,2", "", "", "", ""),
                        (5, "s", None, None, None, None, None)])
    counts = {r["id"]: r["count"] for r in M.explode_measurands(df).groupBy("id").count().collect()}
    assert counts == {1: 2, 2: 1, 3: 1, 4: 1, 5: 1}
    second = M.explode_measurands(df).where("id = 1 AND position = 1").select("rawData").first()[0]
    assert second == ""


def test_plain_split_equals_the_pattern(spark):
    texts = ["", "|", "a%2cb%7cc|d", "%7%2cc|%2%7cc", "%2C%7C", "%%2c%7c%7c", "1|2|", "\\|x.y"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", C.split_any("t").alias("parts")).collect()
    assert [r.parts for r in rows] == [re.split(r"%2c|\||%7c", r.t) for r in rows]


def test_trim_trailer_prefix_rules(spark):
    df = packed(spark, [(1, "AIR Velocity - 1", "1.5%7c20%7c0", "", "", "", ""),
                        (2, "air velocity x", "abc", "", "", "", ""),
                        (3, "Stair - 2", "1.5%7c20%7c0", "", "", "", ""),
                        (4, " air velocity lead", "1.5%7c20%7c0", "", "", "", ""),
                        (5, None, "1.5%7c20%7c0", "", "", "", ""),
                        (6, "air velocity y", None, "", "", "", "")])
    out = {r["id"]: r["rawData"] for r in M.trim_trailer(df, ["air"]).collect()}
    assert out == {1: "1.5%7c20", 2: "", 3: "1.5%7c20%7c0", 4: "1.5%7c20%7c0", 5: "1.5%7c20%7c0", 6: None}
    untouched = {r["id"]: r["rawData"] for r in M.trim_trailer(df, []).collect()}
    assert untouched[1] == "1.5%7c20%7c0"


def test_air_quality_padding_and_order(spark):
    df = packed(spark, [(1, "aq", "25%7c100%7c10", "Micrograms|Micrograms|Micrograms", "10|25|100", "10|25|100",
                         C.AIR_QUALITY_LABELS)])
    r = M.repair_air_quality(df).first()
    assert r["rawData"] == "0%7c10%7c25%7c100"
    assert r["dataValue"] == "0|10|25|100"
    assert r["plotValues"] == "10|25|100"
    assert r["dataType"] == "Micrograms|Micrograms|Micrograms|Micrograms"


def test_repair_order_trims_first(spark):
    df = packed(spark, [(1, "air velocity aq", "25%7c100%7c10%7c0", "", "1|2|3", "", C.AIR_QUALITY_LABELS)])
    assert M.repair_messages(df).first()["rawData"] == "0%7c10%7c25%7c100"
    trimmed_last = M.trim_trailer(M.repair_air_quality(df)).first()["rawData"]
    assert trimmed_last == "0%7c10%7c25%7"


def test_epoch_date(spark):
    df = spark.createDataFrame([("/Date(1588114947123)/",), ("junk",), (None,)], "d string")
    out = [r[0] for r in df.select(C.parse_epoch_date("d")).collect()]
    assert out == [dt.datetime(2020, 4, 28, 23, 2, 27), None, None]


def test_poll_time_forms(spark):
    df = spark.createDataFrame([("2024-02-01T00:26:41",), ("2024-02-01 00:26:41",), ("2024-02-01T00:26:41.250",),
                                ("",), ("n/a",), ("0001-01-01T00:00:00",)], "t string")
    out = [r[0] for r in df.select(C.parse_poll_time("t")).collect()]
    assert out[:3] == [dt.datetime(2024, 2, 1, 0, 26, 41), dt.datetime(2024, 2, 1, 0, 26, 41),
                       dt.datetime(2024, 2, 1, 0, 26, 41, 250000)]
    assert out[3:] == [None, None, None]


def test_day_slices(spark):
    df = spark.createDataFrame([("2019-09-03 17:00:00", "2019-09-06 01:00:00"), ("2020-01-02", "2020-01-02")],
                               "a string, b string")
    out = [[tuple(s) for s in r[0]] for r in df.select(C.day_slices("a", "b")).collect()]
    assert out[0] == [("2019-09-03", "2019-09-04"), ("2019-09-04", "2019-09-05"), ("2019-09-05", "2019-09-06")]
    assert out[1] == []


def test_guid_and_names(spark):
    df = spark.createDataFrame([("{ABCDEF01-2345-6789-abcd-ef0123456789}", "Büro 4 - 6/x.y"), ("none", None)],
                               "g string, n string")
    r = df.select(C.normalise_guid("g").alias("g"), C.safe_name("n").alias("n")).collect()
    assert r[0]["g"] == "abcdef01-2345-6789-abcd-ef0123456789" and r[0]["n"] == "Büro46xy"
    assert r[1]["g"] is None and r[1]["n"] is None


def test_surrogate_id_is_stable_and_shaped(spark):
    df = spark.createDataFrame([("g1", 0), ("g1", 1), ("g1", 0)], "g string, p int")
    ids = [r[0] for r in df.select(C.surrogate_id("reading", "g", "p")).collect()]
    assert ids[0] == ids[2] and ids[0] != ids[1]
    assert all(len(i) == 36 and i.count("-") == 4 and i == i.lower() for i in ids)


def test_pending_flags(spark):
    df = spark.createDataFrame([("True",), ("False",), ("true",), ("1",), ("",), (None,)], "p string")
    assert [r[0] for r in df.select(C.pending_flag("p")).collect()] == [1, 0, None, None, None, None]
    assert [r[0] for r in df.select(C.pending_bool("p")).collect()] == [True, False, None, None, None, None]


def test_client_host_tolerates_unescaped_text(spark):
    # Made-up logon events for the test.
    rows = [("<EVENT_INSTANCE><ClientHost> 10.0.0.1 </ClientHost></EVENT_INSTANCE>",),
            ("<EVENT_INSTANCE><ClientHost><local machine></ClientHost></EVENT_INSTANCE>",),
            ("<EVENT_INSTANCE><LoginName>x</LoginName></EVENT_INSTANCE>",)]
    df = spark.createDataFrame(rows, "x string")
    assert [r[0] for r in df.select(C.event_client_host("x")).collect()] == ["10.0.0.1", "<local machine>", None]


def test_subnet_wildcard(spark):
    df = spark.createDataFrame([("10.0.1.9",), ("<local machine>",), (None,)], "ip string")
    assert [r[0] for r in df.select(C.subnet_wildcard("ip")).collect()] == ["10.0.1.*", "<local machine>.*", None]


def test_cast_to_store_rejects_bad_text(spark):
    df = spark.createDataFrame([("65", "1.0", "2.5", "2024-02-01 10:00:00"), ("x", "", None, "2024-02-01")],
                               "a string, b string, c string, d string")
    r = df.select(C.cast_to_store("a", "int"), C.cast_to_store("b", "int"), C.cast_to_store("c", "double"),
                  C.cast_to_store("d", "timestamp_ntz")).collect()
    assert tuple(r[0]) == (65, None, 2.5, dt.datetime(2024, 2, 1, 10, 0))
    assert tuple(r[1]) == (None, None, None, None)


def test_hour_floor_keeps_wall_clock(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 3, 31, 2, 30, 5),)], "ts timestamp_ntz")
    assert df.select(C.hour_floor("ts")).first()[0] == dt.datetime(2024, 3, 31, 2, 0)
    assert dict(df.select(C.hour_floor("ts").alias("h")).dtypes)["h"] == "timestamp_ntz"


def test_first_per_key_keeps_null_keys(spark):
    df = spark.createDataFrame([("a", 2), ("a", 1), (None, 3), (None, 4)], "k string, o int")
    out = sorted(((r["k"], r["o"]) for r in M.first_per_key(df, "k", ["o"]).collect()), key=lambda t: t[1])
    assert out == [("a", 1), (None, 3), (None, 4)]


def test_decimal_text(spark):
    df = spark.createDataFrame([("12.5",), ("-3",), ("1e5",), ("",), ("12.5 units",), (".5",)], "v string")
    out = [r[0] for r in df.select(C.decimal_value("v").cast("double")).collect()]
    assert out == [12.5, -3.0, None, None, None, 0.5]


def test_explode_law_row_count(spark):
    rows = [(i, "s", "|".join("x" * (i % 4 + 1)), "a%2cb", None, "", "p%7cq%7cr") for i in range(20)]
    df = packed(spark, rows)
    expected = sum(max(i % 4 + 1, 2, 1, 1, 3) for i in range(20))
    assert M.explode_measurands(df).count() == expected


def test_mean_of_values_with_many_decimals_and_digits(spark):
    groups = {1: [0.1, 0.2, None], 2: [1e-9, 3e-9], 3: [1e36, 3e36], 4: [None], 5: [0.25, 1 / 3]}
    rows = [(k, v) for k, values in groups.items() for v in values]
    frame = spark.createDataFrame(rows, "k int, v double")
    found = {r.k: r.m for r in frame.groupBy("k").agg(C.exact_mean(F.col("v")).alias("m")).collect()}
    assert found[4] is None and found[1] == 0.15
    for k, mean in {2: 2e-9, 3: 2e36, 5: (0.25 + 1 / 3) / 2}.items():
        assert abs(found[k] / mean - 1) < 1e-12
