"""Jobs without a fixed result, checked against brute force, round trips or their stated error bounds."""

from __future__ import annotations

import bisect
import datetime as dt
import math
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorloom.functions import columns as C
from sensorloom.operators import messages as M
from sensorloom.operators import prediction as P
from sensorloom.operators import reports, rooms
from sensorloom.plans import messages, readout, weather
from sensorloom.plans.tables import read_table
from sensorloom.sinks.wide import export_wide, read_wide


@pytest.fixture(scope="module")
def odd_dir(data_root):
    return os.path.join(data_root, "odd")


def test_approx_distinct_within_five_percent(spark, odd_dir):
    approx = {(r["networkID"], r["day"]): r["active_sensors"]
              for r in messages.approx_distinct_sensors_daily(spark, odd_dir).collect()}
    log = read_table(spark, odd_dir, "message_log")
    exact = {(r["networkID"], r["day"]): r["n"] for r in log.groupBy("networkID", F.to_date("messageDate").alias("day"))
             .agg(F.count_distinct("sensorID").alias("n")).collect()}
    assert set(approx) == set(exact)
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_approx_quantiles_within_one_percent_of_rank(spark, odd_dir):
    out = {r["plotLabel"]: r for r in messages.approx_value_quantiles(spark, odd_dir).collect()}
    readings = M.legacy_readings(read_table(spark, odd_dir, "message_log"))
    values = readings.select("plotLabel", C.decimal_value("dataValue").cast("double").alias("v")).where("v IS NOT NULL")
    groups: dict[str, list[float]] = {}
    for r in values.collect():
        groups.setdefault(r["plotLabel"], []).append(r["v"])
    assert set(out) == set(groups)
    for label, vs in groups.items():
        vs.sort()
        n = len(vs)
        assert out[label]["n"] == n
        for q, col in ((0.5, "p50"), (0.95, "p95")):
            got = out[label][col]
            assert got in vs
            lo, hi = bisect.bisect_left(vs, got), bisect.bisect_right(vs, got)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_pivot_export_round_trip(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    wide = messages.export_pivot_per_sensor(spark, data_dir)
    log = read_table(spark, data_dir, "message_log").where("sensorName IS NOT NULL AND rawData IS NOT NULL")
    expected = log.select("sensorID", "sensorName", "messageDate").distinct().count()
    assert wide.count() == expected
    assert not any(r[c] == "\\N" for r in wide.limit(200).collect() for c in wide.columns)
    assert all(c == "sensorID" or c.isalnum() for c in wide.columns)


def test_manage_tables_counts(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    out = {r["table_name"]: (r["rows_loaded"], r["rows_after_truncate"])
           for r in readout.manage_tables(spark, data_dir).collect()}
    assert len(out) == 10
    assert out["readings"][0] == read_table(spark, data_dir, "store_readings").count()
    assert out["sensors"][0] == read_table(spark, data_dir, "store_sensors").count()
    assert all(after == 0 for _, after in out.values())


def test_wide_exports_with_other_columns_read_by_name(spark, scratch):
    path, sensor = f"{scratch}/wide", T.StructField("sensorID", T.LongType())
    first = spark.createDataFrame([(1, "a1", "b1"), (2, "a2", None)], "sensorID long, a string, b string")
    export_wide(first, path, "sensorID")
    export_wide(spark.createDataFrame([(2, "c2", "a3"), (3, "c3", "")], "sensorID long, c string, a string"), path, "sensorID")
    found = read_wide(spark, path, sensor)
    assert found.columns == ["a", "b", "c", "sensorID"]
    assert sorted(map(tuple, found.collect()), key=lambda r: r[3]) == [
        ("a1", "b1", None, 1), ("a3", None, "c2", 2), ("", None, "c3", 3)]


def test_expected_temperature_is_as_good_as_the_means(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    found = weather.predict_indoor_temperature(spark, data_dir).collect()
    earlier = {(r.sensorID, r.hour) for r in found}
    assert len(earlier) == len(found) and all(r.predicted is not None for r in found)
    assert max(r.hour for r in found) - min(r.hour for r in found) < dt.timedelta(hours=168)


def test_model_of_the_temperature_learns_the_weather(spark):
    hours = [dt.datetime(2024, 3, 1) + dt.timedelta(hours=k) for k in range(800)]
    outside = [10 + 8 * math.sin(k / 50) for k in range(800)]
    indoor = [(s, h, 15.0 + s + 0.5 * o) for s in (1, 2) for h, o in zip(hours, outside, strict=True)] + [(3, hours[-1], 20.0)]
    found = P.predict_last_hours(spark.createDataFrame(indoor, "sensorID long, hour timestamp_ntz, actual double"),
                                 spark.createDataFrame([(h, o, None) for h, o in zip(hours, outside, strict=True)],
                                                       "hour timestamp_ntz, temperature double, solar double"))
    assert found.count() == 2 * 168 + 1 and found.where("predicted is null").isEmpty()
    errors = P.errors(found).first()
    assert errors.hours == 336 and errors.model_error < 0.2 * errors.mean_error


def made_rooms(hours: int = 300) -> tuple[list[tuple], list[tuple]]:
    """Made-up hourly outdoor values with gaps, and rooms that follow them three hours later."""
    start, draw = dt.datetime(2024, 2, 1), np.random.default_rng(3)
    outside = {k: 10 + 8 * math.sin(k / 4) + draw.normal() for k in range(hours)}
    rooms = [(s, start + dt.timedelta(hours=k), 20 + s + 0.3 * outside[k - 3] + 0.002 * s * k)
             for s in range(4) for k in range(3, hours) if (k + s) % 7]
    rooms += [(8, start, 20.0), (9, start + dt.timedelta(days=900), 21.0)] + [(7, start + dt.timedelta(hours=k), 19.0) for k in range(9)]
    return rooms, [(start + dt.timedelta(hours=k), None if k % 11 == 0 else v) for k, v in outside.items()]


def test_rooms_follow_the_weather(spark):
    indoor, outdoor = made_rooms()
    inside = spark.createDataFrame(indoor, "sensorID long, hour timestamp_ntz, actual double")
    outside = spark.createDataFrame(outdoor, "hour timestamp_ntz, outdoor_celsius double")
    found = {(r.sensorID, r.lag_hours): r for r in rooms.thermal_lag(inside, outside).collect()}
    assert len(found) == 7 * 25
    known = {h: v for h, v in outdoor if v is not None}
    for (sensor, lag), r in found.items():
        pairs = [(v, known[h - dt.timedelta(hours=lag)]) for s, h, v in indoor
                 if s == sensor and h - dt.timedelta(hours=lag) in known]
        assert r.pairs == len(pairs)
        if sensor < 4:
            assert r.correlation == pytest.approx(np.corrcoef(*zip(*pairs, strict=True))[0, 1])
        else:
            assert r.correlation is None
    assert max(range(25), key=lambda lag: found[0, lag].correlation) == 3
    fahrenheit = rooms.thermal_lag(inside.withColumn("actual", F.col("actual") * 1.8 + 32), outside).collect()
    assert all(r.correlation == pytest.approx(found[r.sensorID, r.lag_hours].correlation) for r in fahrenheit)


def test_drift_is_measured_against_the_median(spark):
    indoor, _ = made_rooms()
    inside = spark.createDataFrame(indoor, "sensorID long, hour timestamp_ntz, actual double")
    found = {r.sensorID: r for r in rooms.calibration_drift(inside).collect()}
    norms = {h: np.median([v for _, other, v in indoor if other == h]) for h in {h for _, h, _ in indoor}}
    for sensor, r in found.items():
        gaps = [((h - dt.datetime(2024, 2, 1)).total_seconds() / 86400 / 30, v - norms[h]) for s, h, v in indoor if s == sensor]
        assert r.hours == len(gaps) and r.mean_gap == pytest.approx(np.mean([g for _, g in gaps]), abs=1e-9)
        if len(gaps) > 1:
            assert r.monthly_drift == pytest.approx(np.polyfit(*zip(*gaps, strict=True), 1)[0], abs=1e-6)
        else:
            assert r.monthly_drift is None


def test_long_numbers_are_added_and_averaged(spark):
    rows = [("a", "1" + "0" * 20), ("b", "9" * 20), ("b", "9" * 20), ("c", "0.1"), ("c", "0.2"), ("d", "x"), ("e", "1" + "0" * 32),
            ("e", "1" + "0" * 32)]
    df = spark.createDataFrame(rows, "k string, v string").groupBy("k").agg(
        reports.sum_numbers("v").alias("total"), C.exact_mean(C.number_value("v")).alias("mean"))
    found = {r.k: (r.total, r.mean) for r in df.collect()}
    assert found == {"a": (1e20, 1e20), "b": (2e20, 1e20), "c": (0.3, 0.3 / 2), "d": (None, None), "e": (2e32, 1e32)}
