"""Vendor REST sources: history by day, weather polls by day and metric, device lists.

One Python data source fetches reply bodies on the executors, one request per
input partition item (a day, or a day and metric), so a long date range is
fetched in parallel across the cluster.  The source only moves bytes: each
request becomes one row ``(day, metric, url_key, body)``, and the replies are
parsed by ``from_json`` and unpacked by ``inline`` in Spark itself.

Options of the ``sensorloom_rest`` format:

- ``url``: a template with ``{day}``, ``{next_day}``, ``{network}``, ``{metric}``,
  ``{action}``, ``{device}``; ``file://`` URLs read landed replies.
- ``from`` and ``to``: the day range ``[from, to)`` (``yyyy-MM-dd``); omit both
  for a single request, as for the device lists.
- ``network``, ``device``: values for the template.
- ``metrics`` and ``actions``: comma-separated, one action per metric; each day
  is requested once per metric.
- ``header.<Name>``: a request header; ``header_env.<Name>``: the name of an
  environment variable on the executors that holds the header value, which
  keeps secrets out of plans and logs.
- ``partitions``: the most input partitions, which caps concurrent requests.
- ``retries`` and ``timeout``: a failed request is retried, then the job fails.
"""

from __future__ import annotations

import datetime as dt
import os
import sys
import time
import urllib.request
from collections.abc import Iterator

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from sensorloom import schemas as S

REPLY = T.StructType([
    T.StructField("day", T.StringType()), T.StructField("metric", T.StringType()),
    T.StructField("url_key", T.StringType()), T.StructField("body", T.StringType()),
])


class _Requests(InputPartition):
    def __init__(self, items: list[tuple[str, str]]):
        self.items = items


def _days(start: str, end: str) -> list[str]:
    d0, d1 = dt.date.fromisoformat(start), dt.date.fromisoformat(end)
    return [(d0 + dt.timedelta(days=i)).isoformat() for i in range((d1 - d0).days)]


class _Reader(DataSourceReader):
    def __init__(self, options: dict):
        self.options = options

    def partitions(self):
        o = self.options
        days = _days(o["from"], o["to"]) if o.get("from") and o.get("to") else [""]
        metrics = [m for m in o.get("metrics", "").split(",") if m] or [""]
        items = [(d, m) for d in days for m in metrics]
        n = max(1, min(int(o.get("partitions", "64")), len(items)))
        return [_Requests(items[i::n]) for i in range(n)]

    def _headers(self) -> dict:
        headers = {}
        for key, value in self.options.items():
            if key.startswith("header."):
                headers[key[len("header."):]] = value
            elif key.startswith("header_env."):
                headers[key[len("header_env."):]] = os.environ.get(value, "")
        return headers

    def read(self, partition: _Requests) -> Iterator[tuple]:
        o = self.options
        metrics = [m for m in o.get("metrics", "").split(",") if m]
        actions = dict(zip(metrics, [a for a in o.get("actions", "").split(",")]))
        headers = self._headers()
        retries, timeout = int(o.get("retries", "3")), float(o.get("timeout", "60"))
        for day, metric in partition.items:
            next_day = (dt.date.fromisoformat(day) + dt.timedelta(days=1)).isoformat() if day else ""
            url = o["url"].format(day=day, next_day=next_day, network=o.get("network", ""), metric=metric,
                                  action=actions.get(metric, ""), device=o.get("device", ""))
            yield day, metric, f"{day}/{metric}", _fetch(url, headers, retries, timeout)


def _fetch(url: str, headers: dict, retries: int, timeout: float) -> str:
    last = None
    for attempt in range(retries + 1):
        try:
            with urllib.request.urlopen(urllib.request.Request(url, headers=headers), timeout=timeout) as reply:
                return reply.read().decode("utf-8")
        except OSError as err:
            last = err
            time.sleep(min(2 ** attempt, 30) * 0.1)
    raise RuntimeError(f"request failed after {retries + 1} attempts: {type(last).__name__}")


class VendorRestSource(DataSource):
    """Raw reply bodies of vendor REST requests, one row per request."""

    @classmethod
    def name(cls) -> str:
        return "sensorloom_rest"

    def schema(self):
        return REPLY

    def reader(self, schema):
        return _Reader(dict(self.options))


def register(spark: SparkSession) -> None:
    """Register the source; its code travels with the plan, so workers need no install."""
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark.dataSource.register(VendorRestSource)


def fetch(spark: SparkSession, **options) -> DataFrame:
    """Reply bodies for the requests that ``options`` describe."""
    register(spark)
    return spark.read.format("sensorloom_rest").options(**{k: str(v) for k, v in options.items()}).load()


def _records(replies: DataFrame, record: T.StructType) -> DataFrame:
    """Unpack replies that are ``{"Result": [...]}`` or a bare list of records."""
    wrapped = F.from_json("body", T.StructType([T.StructField("Result", T.ArrayType(record))]))
    bare = F.from_json("body", T.ArrayType(record))
    rows = F.coalesce(wrapped.getField("Result"), bare, F.array().cast(T.ArrayType(record)))
    return replies.select("day", "metric", F.inline(rows))


HISTORY_RECORD = T.StructType([f for f in S.HISTORY_DUMPS.fields if f.name != "dump_file"])
POLL_RECORD = T.StructType([f for f in S.WEATHER_POLLS.fields if f.name != "metric"])


def read_history_api(spark: SparkSession, url: str, network: str, start: str, end: str, **options) -> DataFrame:
    """Vendor history for a network, one request per day in ``[start, end)``; empty days add nothing."""
    replies = fetch(spark, url=url, network=network, **{"from": start, "to": end}, **options)
    return _records(replies, HISTORY_RECORD).drop("metric").withColumnRenamed("day", "request_day")


def read_poll_archive(spark: SparkSession, url: str, device: str, metrics: dict[str, str], start: str, end: str,
                      **options) -> DataFrame:
    """Weather poll records, one request per day and metric; ``metrics`` maps each metric to its action."""
    replies = fetch(spark, url=url, device=device, metrics=",".join(metrics), actions=",".join(metrics.values()),
                    **{"from": start, "to": end}, **options)
    recs = _records(replies, POLL_RECORD).withColumnRenamed("day", "request_day")
    return recs.select("RECID", "metric", *[f.name for f in POLL_RECORD.fields if f.name != "RECID"], "request_day")


def read_device_catalog(spark: SparkSession, sensors_url: str, gateways_url: str,
                        **options) -> tuple[DataFrame, DataFrame]:
    """The vendor sensor list and gateway list, each one authenticated request."""
    sensors = _records(fetch(spark, url=sensors_url, **options), S.SENSOR_CATALOG).drop("day", "metric")
    gateways = _records(fetch(spark, url=gateways_url, **options), S.GATEWAY_CATALOG).drop("day", "metric")
    return sensors, gateways
