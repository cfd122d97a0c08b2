"""Hand-traced cases for resampling, grids, alignment, history and access checks."""

from __future__ import annotations

import datetime as dt

from sensorloom import schemas as S
from sensorloom.operators import timeseries as TS


def t(h, m=0):
    return dt.datetime(2024, 1, 1, h, m)


def test_resample_and_grid(spark):
    df = spark.createDataFrame([("a", t(0, 10), 1.0), ("a", t(0, 50), 3.0), ("a", t(2, 0), 5.0)],
                               "k string, ts timestamp_ntz, value double")
    means = TS.resample_mean(df, ["k"], bucket="Datetime").withColumnRenamed("mean_value", "value")
    grid = sorted((r["Datetime"], r["value"]) for r in TS.fill_time_grid(means, ["k"]).collect())
    assert grid == [(t(0), 2.0), (t(1), None), (t(2), 5.0)]


def test_grid_spanning_days(spark):
    means = spark.createDataFrame([("a", dt.datetime(2024, 1, 1, 22), 1.0), ("a", dt.datetime(2024, 1, 3, 1), 2.0)],
                                  "k string, Datetime timestamp_ntz, value double")
    assert TS.fill_time_grid(means, ["k"]).count() == 28


def test_weather_rows_are_union_of_grids(spark):
    rows = [(1, "temperature", "d", "x", 1, "r", 1, "2024-01-01T00:10:00", 1.0),
            (2, "temperature", "d", "x", 1, "r", 1, "2024-01-01T01:10:00", 2.0),
            (3, "humidity", "d", "x", 1, "r", 1, "2024-01-01T04:10:00", 3.0),
            (4, "humidity", "d", "x", 1, "r", 1, "2024-01-01T05:10:00", None)]
    polls = spark.createDataFrame(rows, S.WEATHER_POLLS)
    out = {r["Datetime"].hour: (r["temperature_c"], r["humidity_pct"]) for r in TS.weather_hourly(polls).collect()}
    assert out == {0: (1.0, None), 1: (2.0, None), 4: (None, 3.0), 5: (None, None)}


def _events(spark, hosts):
    # Made-up logon events for the test.
    rows = [(i, dt.datetime(2024, 1, 1), f"<EVENT_INSTANCE><ClientHost>{h}</ClientHost></EVENT_INSTANCE>")
            for i, h in enumerate(hosts)]
    return spark.createDataFrame(rows, S.LOGON_EVENTS)
