"""Weather series: conform polls, resample, fill the time grid, align series.

Series are one long table ``(keys..., ts, value)`` rather than one frame per
metric, so every step is one aggregate or join over all series at once.
Means add exact decimals and divide once, so results do not depend on the
order in which partitions are combined.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorloom.functions import columns as C

#: The seven polled series, in report order.
WEATHER_METRICS = ["temperature", "humidity", "pressure", "rainfall", "wind_speed", "wind_direction", "solar"]

#: Report column of each series in the hourly weather table.
WEATHER_COLUMNS = {
    "temperature": "temperature_c", "humidity": "humidity_pct", "pressure": "pressure_mbar",
    "rainfall": "rainfall_mm", "wind_speed": "windspeed_ms", "wind_direction": "wind_direction_deg",
    "solar": "solar_kw_m2",
}


def conform_series(polls: DataFrame) -> DataFrame:
    """Poll records as ``(series, device, ts, value)``; bookkeeping fields dropped.

    Time stamps that do not parse, or fall before 1970, give a null ``ts``.
    """
    return polls.select(F.col("metric").alias("series"), F.col("DeviceGUID").alias("device"),
                        C.parse_poll_time("PollTimeStamp").alias("ts"), F.col("VarValue").alias("value"))


def distinct_records(polls: DataFrame) -> DataFrame:
    """One row per record: records repeated under one id are exact copies, so a plain
    ``distinct`` removes them, as a hash aggregate rather than a sort."""
    return polls.distinct()


def parsed_polls(polls: DataFrame) -> DataFrame:
    """Distinct records with a parsed time stamp, as ``RECID, metric, DeviceGUID, ts, VarValue``."""
    return (distinct_records(polls)
            .select("RECID", "metric", "DeviceGUID", C.parse_poll_time("PollTimeStamp").alias("ts"), "VarValue")
            .where(F.col("ts").isNotNull()))


def measured(c: str) -> F.Column:
    return F.col(c).cast("double")


def resample_mean(series: DataFrame, keys: Sequence[str], ts: str = "ts", value: str = "value",
                  minutes: int = 60, bucket: str = "bucket") -> DataFrame:
    """Mean of non-null values per key and fixed time bucket; ``n`` counts records.

    Buckets are aligned to midnight, closed and labelled on the left.  An
    all-null bucket has a null mean.
    """
    return (series.where(F.col(ts).isNotNull())
            .groupBy(*keys, C.bucket_floor(ts, minutes).alias(bucket))
            .agg(C.exact_mean(measured(value)).alias("mean_value"), F.count(F.lit(1)).alias("n")))


def fill_time_grid(means: DataFrame, keys: Sequence[str], time: str = "Datetime",
                   value: str = "value") -> DataFrame:
    """Give every key every hour between its first and last, null where nothing was measured.

    ``means`` holds one row per key and hour.  Nothing is interpolated.  Each
    measured hour emits itself and the empty hours up to the next measured
    hour of its key, so the means are computed once and never joined back.
    The window runs over hourly rows (at most 24 a day per key), not raw
    records, so a key holding much of the data stays small here.
    """
    with_next = means.withColumn("_next", F.lead(time).over(Window.partitionBy(*keys).orderBy(time)))
    last_empty = F.coalesce(F.timestamp_add("HOUR", F.lit(-1), F.col("_next")), F.col(time))
    hours = F.sequence(F.col(time), F.greatest(F.col(time), last_empty), F.expr("INTERVAL 1 HOUR"))
    spread = with_next.select(*keys, F.col(time).alias("_measured"), value, F.explode(hours).alias(time))
    return spread.select(*keys, time, F.when(F.col(time) == F.col("_measured"), F.col(value)).alias(value))


def hourly_polls(polls: DataFrame, keys: Sequence[str] = ("DeviceGUID", "metric")) -> DataFrame:
    """Hourly mean and record count per key from raw poll records."""
    return resample_mean(parsed_polls(polls), list(keys), ts="ts", value="VarValue", bucket="Datetime")


def align_series(long: DataFrame, index: Sequence[str], series: str, names: Sequence[str],
                 value: str, columns: Mapping[str, str] | None = None) -> DataFrame:
    """One wide row per index value, one column per series; absent series are null.

    Series names are passed explicitly, so no pass over the data collects them.
    """
    wide = long.groupBy(*index).pivot(series, list(names)).agg(F.first(value))
    if columns:
        wide = wide.withColumnsRenamed({k: v for k, v in columns.items() if k in wide.columns})
    return wide


def align_hourly_means(polls: DataFrame, names: Sequence[str] = WEATHER_METRICS) -> DataFrame:
    """Hourly means of all devices together, one column per metric, one row per hour held.

    The mean and the pivot are one aggregate: each hour's row computes every
    metric's mean from that hour's records.  No empty hours are added.
    """
    recs = parsed_polls(polls).where(F.col("metric").isin(list(names)))
    hour = C.hour_floor("ts").alias("Datetime")
    v = measured("VarValue")
    return recs.groupBy(hour).pivot("metric", list(names)).agg(C.exact_mean(v))


def weather_hourly(polls: DataFrame, names: Sequence[str] = WEATHER_METRICS,
                   columns: Mapping[str, str] = WEATHER_COLUMNS) -> DataFrame:
    """Hourly wide weather table per device.

    Each (device, metric) gets every hour from its first to its last hour
    holding a record; rows are the union of a device's metric grids, and a
    metric without a grid at that hour is null.
    """
    means = (hourly_polls(polls).where(F.col("metric").isin(list(names)))
             .select("DeviceGUID", "metric", "Datetime", F.col("mean_value").alias("value")))
    filled = fill_time_grid(means, ["DeviceGUID", "metric"])
    wide = align_series(filled, ["DeviceGUID", "Datetime"], "metric", names, "value")
    return wide.select("DeviceGUID", "Datetime", *[F.col(m).alias(columns[m]) for m in names])


def union_batches(batches: Sequence[DataFrame]) -> DataFrame:
    """Stack batches by column name, keeping every row."""
    out = batches[0]
    for b in batches[1:]:
        out = out.unionByName(b, allowMissingColumns=True)
    return out


def join_series(series: DataFrame, names: Sequence[str], time: str = "Datetime", value: str = "value",
                name: str = "series") -> DataFrame:
    """Align series on exact time stamps with full outer joins, without resampling.

    ``series`` is long: (name, time, value).  A time stamp present in any
    series gives rows; a series holding several values at one time stamp
    gives one row per combination, and an absent series is null.
    """
    out = None
    for n in names:
        part = series.where(F.col(name) == n).select(F.col(time), F.col(value).alias(n))
        out = part if out is None else out.join(part, time, "full")
    return out.select(time, *names)
