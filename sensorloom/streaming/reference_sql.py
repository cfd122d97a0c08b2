"""Reference SQL for the streaming jobs, written for DuckDB over the landed tables.

A stream that has consumed a whole table must equal these batch statements.
"""

from __future__ import annotations

from sensorloom.plans import reference_sql as R

_ENV_MAIN = f"SELECT * FROM ({R._ENV_MSGS}) WHERE networkID = '71042'"
STREAM_READINGS = (f"SELECT push_id, {R.LONG_SELECT} FROM ("
                   + R.exploded("(" + R._ENV_TYPED + "(" + R.repaired("(" + _ENV_MAIN + ")") + "))") + ")")

STREAM_LOAD = R.INGEST_ENVELOPES

_ENV_ONCE = (f"SELECT * FROM ({R._ENV_MSGS}) QUALIFY dataMessageGUID IS NULL OR "
             f"row_number() OVER (PARTITION BY dataMessageGUID ORDER BY received_at, push_id, idx) = 1")
STREAM_DEDUP = f"SELECT push_id, received_at, dataMessageGUID, sensorName, messageDate FROM ({_ENV_ONCE})"

_ALL_LONG = (f"SELECT {R.LONG_SELECT} FROM ("
             + R.exploded("(" + R._ENV_TYPED + "(" + R.repaired("(" + _ENV_ONCE + ")") + "))") + ")")
STREAM_HOURLY_MEANS = f"""
SELECT sensorName, plotLabel, date_trunc('hour', messageDate) AS hour,
       CAST(sum(v) AS DOUBLE) / count(v) AS mean_value, count(*) AS n
FROM (SELECT *, {R._num('dataValue')} AS v FROM ({_ALL_LONG})) WHERE v IS NOT NULL
GROUP BY ALL
"""

STREAM_WEATHER_HOURLY = f"""
SELECT DeviceGUID, metric, date_trunc('hour', ts) AS hour, {R._mean('VarValue')} AS mean_value, count(*) AS n
FROM ({R.PARSED_POLLS}) GROUP BY ALL
"""

STREAM_DENIED_ATTEMPTS = R.COUNT_DENIED_ATTEMPTS

STREAMING_SQL = {
}
