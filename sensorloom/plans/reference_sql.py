"""Reference SQL for the jobs in this folder, written for DuckDB.

Each constant states, in plain SQL over the landed tables (registered as views
under their names), what one job returns.  The tests run both and compare
the results as bags of rows.  Ids are md5 hashes of natural keys, so the SQL
computes them the same way as the jobs do.
"""

from __future__ import annotations

# Literal list delimiters %2c, | and %7c as one RE2 alternation.
SPLIT = r"'%2c|\||%7c'"
AQ_LABELS = "'?g/m^3|PM1|PM2.5|PM10'"
DECIMAL_TEXT = r"'^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$'"
POLL_TIME_TEXT = r"'^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?$'"
MESSAGE_TIME_TEXT = r"'^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$'"
INTEGER_TEXT = r"'^[+-]?[0-9]+$'"
NUMBER_TEXT = r"'^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$'"


def _guid(namespace: str, *parts: str) -> str:
    """The id formula: md5 of the namespace and parts joined by U+001F, as 8-4-4-4-12."""
    inner = ", ".join([f"'{namespace}'"] + [f"coalesce(CAST({p} AS VARCHAR), chr(0))" for p in parts])
    h = f"md5(concat_ws(chr(31), {inner}))"
    return (f"concat_ws('-', substr({h}, 1, 8), substr({h}, 9, 4), substr({h}, 13, 4), "
            f"substr({h}, 17, 4), substr({h}, 21, 12))")


def _trim(raw: str = "rawData", name: str = "sensorName") -> str:
    return (f"CASE WHEN starts_with(lower({name}), 'air velocity') THEN "
            f"(CASE WHEN {raw} IS NULL THEN NULL WHEN length({raw}) > 4 THEN substr({raw}, 1, length({raw}) - 4) "
            f"ELSE '' END) ELSE {raw} END")


def _aq_raw(raw: str) -> str:
    padded = f"('0%7c' || {raw})"
    t = f"string_split({padded}, '%7c')"
    return (f"CASE WHEN plotLabels = {AQ_LABELS} AND {raw} IS NOT NULL THEN "
            f"(CASE WHEN len({t}) >= 4 THEN {t}[1] || '%7c' || {t}[4] || '%7c' || {t}[2] || '%7c' || {t}[3] "
            f"ELSE {padded} END) ELSE {raw} END")


AQ_VALUE = f"CASE WHEN plotLabels = {AQ_LABELS} THEN '0|' || dataValue ELSE dataValue END"
AQ_TYPE = ("CASE WHEN dataType = 'Micrograms|Micrograms|Micrograms' THEN dataType || '|Micrograms' "
           "ELSE dataType END")


def repaired(src: str) -> str:
    """Trailer cut first, then the air-quality padding and reordering."""
    return (f"SELECT * REPLACE ({_aq_raw('rawData')} AS rawData, {AQ_VALUE} AS dataValue, {AQ_TYPE} AS dataType) "
            f"FROM (SELECT * REPLACE ({_trim()} AS rawData) FROM {src})")


def exploded(src: str) -> str:
    """One row per list position of the five packed columns."""
    return f"""
SELECT s.* EXCLUDE (rawData, dataType, dataValue, plotValues, plotLabels, a_rd, a_dt, a_dv, a_pv, a_pl),
       CAST(p.position AS INTEGER) AS position,
       coalesce(a_rd[p.position + 1], '') AS rawData, coalesce(a_dt[p.position + 1], '') AS dataType,
       coalesce(a_dv[p.position + 1], '') AS dataValue, coalesce(a_pv[p.position + 1], '') AS plotValues,
       coalesce(a_pl[p.position + 1], '') AS plotLabels
FROM (SELECT *, regexp_split_to_array(coalesce(rawData, ''), {SPLIT}) AS a_rd,
             regexp_split_to_array(coalesce(dataType, ''), {SPLIT}) AS a_dt,
             regexp_split_to_array(coalesce(dataValue, ''), {SPLIT}) AS a_dv,
             regexp_split_to_array(coalesce(plotValues, ''), {SPLIT}) AS a_pv,
             regexp_split_to_array(coalesce(plotLabels, ''), {SPLIT}) AS a_pl FROM {src}) s,
     LATERAL (SELECT unnest(range(greatest(len(a_rd), len(a_dt), len(a_dv), len(a_pv), len(a_pl)))) AS position) p
"""


def first_copy(src: str) -> str:
    return f"SELECT * FROM {src} QUALIFY row_number() OVER (PARTITION BY dataMessageGUID ORDER BY log_id) = 1"


PENDING_BOOL = "CASE WHEN pendingChange = 'True' THEN true WHEN pendingChange = 'False' THEN false END"

LONG_SELECT = ("dataMessageGUID, position, sensorName, applicationID, networkID, messageDate, dataType, "
               "plotLabels AS plotLabel, rawData, dataValue, plotValues AS plotValue, signalStrength, batteryLevel, "
               f"{PENDING_BOOL} AS pendingChange, voltage")

LOADED = ("readingID, dataMessageGUID, position, sensorName, applicationID, networkID, messageDate, dataType, "
          "plotLabel, rawData, dataValue, plotValue, signalStrength, batteryLevel, pendingChange, voltage")


def legacy_long(network: bool = True, repair: bool = True) -> str:
    src = "(SELECT * FROM message_log" + (" WHERE networkID = 71042)" if network else ")")
    src = f"({first_copy(src)})"
    if repair:
        src = f"({repaired(src)})"
    return f"SELECT {LONG_SELECT} FROM ({exploded(src)})"


def _with_id(long: str) -> str:
    return f"SELECT {_guid('reading', 'dataMessageGUID', 'position')} AS readingID, * FROM ({long})"


BACKFILL_LONG = legacy_long()
BACKFILL_FROM_TABLE = f"SELECT {LOADED} FROM ({_with_id(BACKFILL_LONG)})"
BACKFILL_UNREPAIRED = f"SELECT {LOADED} FROM ({_with_id(legacy_long(network=False, repair=False))})"

INSERT_READINGS = (f"SELECT readingID, dataMessageGUID, position, sensorName, dataType, plotLabel, messageDate, "
                   f"rawData, dataValue, plotValue FROM ({BACKFILL_FROM_TABLE})")
INSERT_SIGNAL_STATUS = f"SELECT dataMessageGUID, position, signalStrength FROM ({BACKFILL_LONG})"
INSERT_BATTERY_STATUS = f"SELECT dataMessageGUID, position, batteryLevel FROM ({BACKFILL_LONG})"
INSERT_PENDING_CHANGES = f"SELECT dataMessageGUID, position, pendingChange FROM ({BACKFILL_LONG})"
INSERT_SENSOR_VOLTAGE = f"SELECT dataMessageGUID, position, voltage FROM ({BACKFILL_LONG})"
SURROGATE_ID = (f"SELECT dataMessageGUID, position, readingID "
                f"FROM ({_with_id(legacy_long(network=False, repair=False))})")

EXPLODE_MEASURANDS = (f"SELECT log_id, position, rawData, dataType, dataValue, plotValues, plotLabels "
                      f"FROM ({exploded('message_log')})")
FILTER_NETWORK = "SELECT log_id FROM message_log WHERE networkID IN (71042)"
DROP_INCOMPLETE = "SELECT log_id FROM message_log WHERE sensorName IS NOT NULL AND rawData IS NOT NULL"
TRIM_TRAILER = f"SELECT log_id, {_trim()} AS rawData FROM message_log"
REPAIR_AIR_QUALITY = (f"SELECT log_id, {_aq_raw('rawData')} AS rawData, {AQ_VALUE} AS dataValue, "
                      f"{AQ_TYPE} AS dataType FROM message_log")
PENDING_FLAG = ("SELECT log_id, CASE WHEN pendingChange = 'True' THEN 1 WHEN pendingChange = 'False' THEN 0 END "
                "AS pending FROM message_log")
NORMALISE_GUID = ("SELECT log_id, lower(nullif(regexp_extract(dataMessageGUID, "
                  "'([0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12})', 1), '')) AS guid "
                  "FROM message_log")
SORT_BY_SENSOR = "SELECT log_id, sensorID FROM message_log ORDER BY sensorID NULLS LAST"
SAFE_NAME = r"SELECT SensorID, regexp_replace(SensorName, '[^\p{L}\p{Nd}]', '', 'g') AS safe FROM sensor_catalog"

REDELIVERY_REPORT = """
SELECT dataMessageGUID, count(*) AS copies, min(log_id) AS first_log_id, max(log_id) AS last_log_id,
       count(DISTINCT (sensorID, messageDate, rawData, dataType, dataValue, plotValues, plotLabels)) = 1
         AS same_content
FROM message_log GROUP BY dataMessageGUID HAVING count(*) > 1
"""


def _mean(v: str) -> str:
    return f"CAST(sum(CAST({v} AS DECIMAL(38,6))) AS DOUBLE) / count(CAST({v} AS DECIMAL(38,6)))"


def _num(v: str, scale: int = 6) -> str:
    return f"CASE WHEN regexp_matches({v}, {DECIMAL_TEXT}) THEN TRY_CAST({v} AS DECIMAL(38,{scale})) END"


HOURLY_SENSOR_MEANS = f"""
SELECT sensorName, plotLabel, date_trunc('hour', messageDate) AS hour,
       CAST(sum(v) AS DOUBLE) / count(v) AS mean_value, count(*) AS n
FROM (SELECT *, {_num('dataValue')} AS v FROM ({BACKFILL_LONG})) WHERE v IS NOT NULL
GROUP BY ALL
"""

SENSOR_LAST_SEEN = """
SELECT sensorID, count(DISTINCT dataMessageGUID) AS messages, max(messageDate) AS last_seen,
       arg_max_null(batteryLevel, (messageDate, log_id)) AS batteryLevel,
       arg_max_null(signalStrength, (messageDate, log_id)) AS signalStrength,
       arg_max_null(voltage, (messageDate, log_id)) AS voltage
FROM message_log GROUP BY sensorID
"""

SENSOR_SILENT_HOURS = """
SELECT sensorID, min(h) AS first_hour, max(h) AS last_hour, count(DISTINCT h) AS active_hours,
       CAST(date_diff('hour', min(h), max(h)) + 1 - count(DISTINCT h) AS BIGINT) AS silent_hours
FROM (SELECT sensorID, date_trunc('hour', messageDate) AS h FROM message_log WHERE messageDate IS NOT NULL)
GROUP BY sensorID
"""

GATEWAY_DAILY_TRAFFIC = f"""
SELECT d.gatewayID, d.day, g.Name AS gatewayName, d.messages, d.sensors, d.mean_signal
FROM (SELECT gatewayID, CAST(messageDate AS DATE) AS day, count(*) AS messages, count(DISTINCT sensorID) AS sensors,
             {_mean('signalStrength')} AS mean_signal
      FROM ({first_copy('message_log')}) GROUP BY ALL) d
LEFT JOIN gateway_catalog g ON g.GatewayID = d.gatewayID
"""

LOW_BATTERY_SENSORS = """
SELECT l.sensorID, c.SensorName AS sensorName, l.batteryLevel, l.last_seen
FROM (SELECT sensorID, arg_max_null(batteryLevel, (messageDate, log_id)) AS batteryLevel,
             arg_max_null(messageDate, (messageDate, log_id)) AS last_seen FROM message_log GROUP BY sensorID) l
LEFT JOIN sensor_catalog c ON c.SensorID = l.sensorID
WHERE l.batteryLevel < 20
"""

PIVOT_MEASURANDS = f"""
SELECT sensorID, messageDate,
  CAST(sum(CASE WHEN plotLabels = 'Humidity' THEN {_num('dataValue', 18)} END) AS DOUBLE) AS Humidity,
  CAST(sum(CASE WHEN plotLabels = 'Celsius' THEN {_num('dataValue', 18)} END) AS DOUBLE) AS Celsius,
  CAST(sum(CASE WHEN plotLabels = 'DewPoint' THEN {_num('dataValue', 18)} END) AS DOUBLE) AS DewPoint,
  CAST(sum(CASE WHEN plotLabels = 'GramsPerKilogram' THEN {_num('dataValue', 18)} END) AS DOUBLE) AS GramsPerKilogram
FROM ({exploded("(SELECT * FROM message_log WHERE plotLabels = 'Humidity|Celsius|DewPoint|GramsPerKilogram')")})
GROUP BY sensorID, messageDate
"""

SENSOR_REPORT = f"""
SELECT sensorID, sensorName, messageDate, dataType, plotLabels AS plotLabel,
       CAST(sum({_num('rawData', 18)}) AS DOUBLE) AS rawData_sum,
       CAST(sum({_num('dataValue', 18)}) AS DOUBLE) AS dataValue_sum,
       CAST(sum({_num('plotValues', 18)}) AS DOUBLE) AS plotValues_sum
FROM ({exploded(f"({repaired('(SELECT * FROM message_log WHERE sensorName IS NOT NULL AND rawData IS NOT NULL AND networkID = 71042)')})")})
GROUP BY ALL
"""

EXPORT_PER_SENSOR = (f"SELECT sensorID, dataMessageGUID, position, sensorName, messageDate, dataType, "
                     f"plotLabels AS plotLabel, rawData, dataValue, plotValues AS plotValue "
                     f"FROM ({exploded('(' + first_copy('message_log') + ')')})")


def _name_key(c: str) -> str:
    return f"lower(rtrim({c}, ' '))"


UPSERT_NETWORKS = """
SELECT networkID, CAST(NULL AS VARCHAR) AS networkName FROM (
  SELECT networkID FROM store_sensors UNION SELECT networkID FROM message_log) WHERE networkID IS NOT NULL
"""
UPSERT_APPLICATIONS = """
SELECT applicationID, CAST(NULL AS VARCHAR) AS applicationName FROM (
  SELECT applicationID FROM store_sensors UNION SELECT applicationID FROM message_log) WHERE applicationID IS NOT NULL
"""
UPSERT_SENSORS = f"""
SELECT name_key, sensorName, applicationID, networkID, {_guid('sensor', 'name_key')} AS sensorID
FROM (SELECT {_name_key('sensorName')} AS name_key,
             arg_min(sensorName, (messageDate, dataMessageGUID, log_id)) AS sensorName,
             arg_min(applicationID, (messageDate, dataMessageGUID, log_id)) AS applicationID,
             arg_min(networkID, (messageDate, dataMessageGUID, log_id)) AS networkID
      FROM message_log WHERE sensorName IS NOT NULL GROUP BY 1)
WHERE name_key NOT IN (SELECT {_name_key('sensorName')} FROM store_sensors WHERE sensorName IS NOT NULL)
"""


def _upsert_names(column: str, stored: str, table: str, id_column: str) -> str:
    return f"""
SELECT name_key, {column}, {_guid(column, 'name_key')} AS {id_column}
FROM (SELECT {_name_key(column)} AS name_key, arg_min({column}, (messageDate, dataMessageGUID, position)) AS {column}
      FROM ({BACKFILL_LONG}) WHERE {column} IS NOT NULL GROUP BY 1)
WHERE name_key NOT IN (SELECT {_name_key(stored)} FROM {table} WHERE {stored} IS NOT NULL)
"""


UPSERT_DATA_TYPES = _upsert_names("dataType", "dataType", "store_data_types", "dataTypeID")
UPSERT_PLOT_LABELS = _upsert_names("plotLabel", "plotLabel", "store_plot_labels", "plotLabelID")

RESOLVE_KEYS = f"""
SELECT e.log_id, e.position, s.sensorID, t.dataTypeID, l.plotLabelID
FROM ({exploded('message_log')}) e
LEFT JOIN (SELECT {_name_key('sensorName')} k, min(sensorID) sensorID FROM store_sensors
           WHERE sensorName IS NOT NULL GROUP BY 1) s ON s.k = {_name_key('e.sensorName')}
LEFT JOIN (SELECT {_name_key('dataType')} k, min(dataTypeID) dataTypeID FROM store_data_types
           WHERE dataType IS NOT NULL GROUP BY 1) t ON t.k = {_name_key('e.dataType')}
LEFT JOIN (SELECT {_name_key('plotLabel')} k, min(plotLabelID) plotLabelID FROM store_plot_labels
           WHERE plotLabel IS NOT NULL GROUP BY 1) l ON l.k = {_name_key('e.plotLabels')}
"""

# Vendor history.
EPOCH = ("(TIMESTAMP '1970-01-01 00:00:00' + to_seconds(TRY_CAST(left(regexp_extract(MessageDate, "
         r"'\((\d+)', 1), 10) AS BIGINT)))")
PULL_HISTORY = f"""
SELECT dump_file, {EPOCH} AS messageDate, SensorID AS sensorID, DataMessageGUID AS dataMessageGUID, State AS state,
       SignalStrength AS signalStrength, Voltage AS voltage, Battery AS battery, Data AS rawData,
       DisplayData AS displayData, PlotValue AS plotValue, MetNotificationRequirements AS metNotificationRequirements,
       GatewayID AS gatewayID, DataValues AS dataValue, DataTypes AS dataType, PlotValues AS plotValues,
       PlotLabels AS plotLabels
FROM history_dumps
"""
CONFORM_HISTORY = (f"SELECT dump_file, messageDate, sensorID, dataMessageGUID, state, signalStrength, voltage, battery, "
                   f"rawData, dataValue, dataType, plotValues, plotLabels, gatewayID FROM ({PULL_HISTORY})")
OLDER_DUMP = "'dataRange_2024-02-01_2024-05-19'"
_HISTORY_ONE = (f"SELECT * FROM ({PULL_HISTORY}) QUALIFY row_number() OVER (PARTITION BY dataMessageGUID "
                f"ORDER BY CASE WHEN dump_file = {OLDER_DUMP} THEN 1 ELSE 2 END, dump_file) = 1")
CONSOLIDATE_HISTORY = f"""
SELECT h.dataMessageGUID, h.messageDate, h.sensorID, h.state, h.signalStrength, h.voltage, h.battery, h.rawData,
       h.dataValue, h.dataType, h.plotValues, h.plotLabels, h.gatewayID, s.SensorName AS sensorName,
       s.ApplicationID AS applicationID, s.AccountID AS accountID, g.Name AS gatewayName, g.NetworkID AS networkID
FROM ({_HISTORY_ONE}) h
LEFT JOIN sensor_catalog s ON s.SensorID = h.sensorID
LEFT JOIN gateway_catalog g ON g.GatewayID = h.gatewayID
ORDER BY h.messageDate NULLS LAST
"""
DEDUP_MESSAGES = f"""
SELECT DataMessageGUID AS dataMessageGUID, dump_file, State AS state, SensorID AS sensorID, MessageDate AS messageDate
FROM history_dumps QUALIFY row_number() OVER (PARTITION BY DataMessageGUID
  ORDER BY CASE WHEN dump_file = {OLDER_DUMP} THEN 1 ELSE 2 END, dump_file) = 1
"""
ENRICH_SENSORS = """
SELECT h.dump_file, h.DataMessageGUID AS dataMessageGUID, h.SensorID AS sensorID, s.SensorName AS sensorName,
       s.ApplicationID AS applicationID, s.AccountID AS accountID
FROM history_dumps h LEFT JOIN sensor_catalog s ON s.SensorID = h.SensorID
"""
ENRICH_GATEWAYS = """
SELECT h.dump_file, h.DataMessageGUID AS dataMessageGUID, h.GatewayID AS gatewayID, g.Name AS gatewayName,
       g.NetworkID AS networkID
FROM history_dumps h LEFT JOIN gateway_catalog g ON g.GatewayID = h.GatewayID
"""
CONFORM_CATALOGS = ("SELECT SensorID AS sensorID, ApplicationID AS applicationID, SensorName AS sensorName, "
                    "AccountID AS accountID FROM sensor_catalog")
SORT_BY_TIME = (f"SELECT dataMessageGUID, dump_file, messageDate FROM ({PULL_HISTORY}) "
                f"ORDER BY messageDate NULLS LAST")
DEFAULT_COLUMNS = ("SELECT dump_file, DataMessageGUID AS dataMessageGUID, 71042 AS networkID, 0 AS pendingChange "
                   "FROM history_dumps")
UNION_HISTORY = (f"SELECT DataMessageGUID AS dataMessageGUID, State AS state, "
                 f"CASE WHEN dump_file = {OLDER_DUMP} THEN 1 ELSE 2 END AS source_rank FROM history_dumps")

# Weather polls.
POLL_TS = (f"CASE WHEN regexp_matches(PollTimeStamp, {POLL_TIME_TEXT}) "
           f"AND year(TRY_CAST(PollTimeStamp AS TIMESTAMP)) >= 1970 THEN TRY_CAST(PollTimeStamp AS TIMESTAMP) END")
PARSED_POLLS = (f"SELECT RECID, metric, DeviceGUID, ts, VarValue FROM (SELECT *, {POLL_TS} AS ts FROM "
                f"(SELECT * FROM weather_polls QUALIFY row_number() OVER (PARTITION BY RECID) = 1)) "
                f"WHERE ts IS NOT NULL")
CONFORM_SERIES = (f"SELECT metric AS series, DeviceGUID AS device, {POLL_TS} AS ts, VarValue AS value "
                  f"FROM weather_polls")
RESAMPLE_MEAN = f"""
SELECT DeviceGUID, metric, date_trunc('hour', ts) AS bucket, {_mean('VarValue')} AS mean_value, count(*) AS n
FROM ({PARSED_POLLS}) GROUP BY ALL
"""
_HOURLY = (f"SELECT DeviceGUID, metric, date_trunc('hour', ts) AS Datetime, {_mean('VarValue')} AS value "
           f"FROM ({PARSED_POLLS}) GROUP BY ALL")
_GRID = f"""
SELECT g.DeviceGUID, g.metric, g.Datetime, m.value FROM (
  SELECT DeviceGUID, metric, unnest(generate_series(min(Datetime), max(Datetime), INTERVAL 1 HOUR)) AS Datetime
  FROM ({_HOURLY}) GROUP BY DeviceGUID, metric) g
LEFT JOIN ({_HOURLY}) m USING (DeviceGUID, metric, Datetime)
"""
FILL_TIME_GRID = f"SELECT DeviceGUID, metric, Datetime, value FROM ({_GRID})"
_METRICS = ["temperature", "humidity", "pressure", "rainfall", "wind_speed", "wind_direction", "solar"]
ALIGN_SERIES = ("SELECT date_trunc('hour', ts) AS Datetime, "
                + ", ".join(f"CAST(sum(CASE WHEN metric = '{m}' THEN CAST(VarValue AS DECIMAL(38,6)) END) AS DOUBLE)"
                            f" / count(CASE WHEN metric = '{m}' THEN CAST(VarValue AS DECIMAL(38,6)) END) AS {m}"
                            for m in _METRICS)
                + f" FROM ({PARSED_POLLS}) WHERE metric IN ({', '.join(repr(m) for m in _METRICS)}) GROUP BY 1")
_WEATHER_COLUMNS = ["temperature_c", "humidity_pct", "pressure_mbar", "rainfall_mm", "windspeed_ms",
                    "wind_direction_deg", "solar_kw_m2"]
WEATHER_HOURLY = ("SELECT DeviceGUID, Datetime, "
                  + ", ".join(f"max(CASE WHEN metric = '{m}' THEN value END) AS {c}"
                              for m, c in zip(_METRICS, _WEATHER_COLUMNS))
                  + f" FROM ({_GRID}) WHERE metric IN ({', '.join(repr(m) for m in _METRICS)}) "
                    "GROUP BY DeviceGUID, Datetime")
INDOOR_OUTDOOR_HOURLY = f"""
SELECT coalesce(i.hour, o.hour) AS hour, i.indoor_celsius, o.outdoor_celsius
FROM (SELECT date_trunc('hour', messageDate) AS hour, CAST(sum(v) AS DOUBLE) / count(v) AS indoor_celsius
      FROM (SELECT *, {_num('dataValue')} AS v FROM ({BACKFILL_LONG}) WHERE plotLabel = 'Celsius')
      WHERE v IS NOT NULL GROUP BY 1) i
FULL JOIN (SELECT date_trunc('hour', ts) AS hour, {_mean('VarValue')} AS outdoor_celsius
           FROM ({PARSED_POLLS}) WHERE metric = 'temperature' GROUP BY 1) o ON i.hour = o.hour
"""

# The stored readout and store maintenance.
READINGS_STAR = """
SELECT r.readingID, s.sensorName, r.messageDate, r.rawData, r.dataValue, t.dataType, r.plotValue, l.plotLabel
FROM store_readings r JOIN store_sensors s ON s.sensorID = r.sensorID
JOIN store_data_types t ON t.dataTypeID = r.dataTypeID JOIN store_plot_labels l ON l.plotLabelID = r.plotLabelID
"""
READINGS_NEWEST_FIRST = f"SELECT * FROM ({READINGS_STAR}) ORDER BY messageDate DESC NULLS LAST, readingID"
PREVIEW_READINGS = (f"SELECT readingID, sensorName, messageDate, dataValue, plotLabel FROM ({READINGS_NEWEST_FIRST}) "
                    f"LIMIT 1000")
EXPORT_READINGS = (f"SELECT sensorName, messageDate, rawData, dataValue, dataType, plotValue, plotLabel "
                   f"FROM ({READINGS_STAR}) ORDER BY messageDate DESC NULLS LAST")
_DUP_KEYS = "dataMessageGUID, sensorID, dataTypeID, plotLabelID, messageDate, rawData, dataValue, plotValue"
FIND_DUPLICATE_READINGS = f"""
SELECT readingID, kept_readingID FROM (
  SELECT readingID, min(readingID) OVER (PARTITION BY {_DUP_KEYS}) AS kept_readingID FROM store_readings)
WHERE readingID <> kept_readingID
"""
_READING_COLS = ("readingID, dataMessageGUID, sensorID, dataTypeID, plotLabelID, messageDate, rawData, dataValue, "
                 "plotValue")
DEDUP_READINGS = (f"SELECT {_READING_COLS} FROM store_readings "
                  f"WHERE readingID NOT IN (SELECT readingID FROM ({FIND_DUPLICATE_READINGS}))")
CASCADE_DELETE = (f"SELECT {_READING_COLS} FROM store_readings WHERE sensorID IS NULL OR sensorID NOT IN "
                  f"(SELECT sensorID FROM store_sensors WHERE sensorName IS NULL AND sensorID IS NOT NULL)")
CASCADE_UPDATE = f"""
SELECT r.readingID, r.dataMessageGUID, coalesce(m.new_id, r.sensorID) AS sensorID, r.dataTypeID, r.plotLabelID,
       r.messageDate, r.rawData, r.dataValue, r.plotValue
FROM store_readings r LEFT JOIN (
  SELECT s.sensorID AS old_id, g.new_id FROM store_sensors s
  JOIN (SELECT {_name_key('sensorName')} k, min(sensorID) new_id FROM store_sensors
        WHERE sensorName IS NOT NULL GROUP BY 1) g ON g.k = {_name_key('s.sensorName')}
  WHERE s.sensorID <> g.new_id) m ON m.old_id = r.sensorID
"""
CHECK_CONSTRAINTS = f"""
SELECT 'store_readings' AS table_name, 'pk' AS rule, readingID AS row_key, 'readingID' AS column_name
FROM store_readings WHERE readingID IS NULL OR readingID IN
  (SELECT readingID FROM store_readings GROUP BY 1 HAVING count(*) > 1)
UNION ALL SELECT 'store_sensors', 'pk', sensorID, 'sensorID' FROM store_sensors WHERE sensorID IS NULL OR sensorID IN
  (SELECT sensorID FROM store_sensors GROUP BY 1 HAVING count(*) > 1)
UNION ALL SELECT 'store_data_types', 'pk', dataTypeID, 'dataTypeID' FROM store_data_types
  WHERE dataTypeID IS NULL OR dataTypeID IN (SELECT dataTypeID FROM store_data_types GROUP BY 1 HAVING count(*) > 1)
UNION ALL SELECT 'store_plot_labels', 'pk', plotLabelID, 'plotLabelID' FROM store_plot_labels
  WHERE plotLabelID IS NULL OR plotLabelID IN (SELECT plotLabelID FROM store_plot_labels GROUP BY 1 HAVING count(*) > 1)
UNION ALL SELECT 'store_readings', 'fk', readingID, 'sensorID' FROM store_readings
  WHERE sensorID IS NOT NULL AND sensorID NOT IN (SELECT sensorID FROM store_sensors WHERE sensorID IS NOT NULL)
UNION ALL SELECT 'store_readings', 'fk', readingID, 'dataTypeID' FROM store_readings
  WHERE dataTypeID IS NOT NULL AND dataTypeID NOT IN (SELECT dataTypeID FROM store_data_types WHERE dataTypeID IS NOT NULL)
UNION ALL SELECT 'store_readings', 'fk', readingID, 'plotLabelID' FROM store_readings
  WHERE plotLabelID IS NOT NULL
    AND plotLabelID NOT IN (SELECT plotLabelID FROM store_plot_labels WHERE plotLabelID IS NOT NULL)
UNION ALL SELECT 'store_readings', 'not_null', readingID, c FROM (
  SELECT readingID, unnest([{', '.join(f"CASE WHEN {c} IS NULL THEN '{c}' END" for c in _READING_COLS.split(', '))}]) c
  FROM store_readings) WHERE c IS NOT NULL
UNION ALL SELECT 'store_sensors', 'not_null', sensorID, c FROM (
  SELECT sensorID, unnest([CASE WHEN applicationID IS NULL THEN 'applicationID' END,
                           CASE WHEN networkID IS NULL THEN 'networkID' END]) c FROM store_sensors) WHERE c IS NOT NULL
UNION ALL SELECT 'store_data_types', 'not_null', dataTypeID, 'dataType' FROM store_data_types WHERE dataType IS NULL
UNION ALL SELECT 'store_plot_labels', 'not_null', plotLabelID, 'plotLabel' FROM store_plot_labels WHERE plotLabel IS NULL
"""

# Logon events.
CLIENT_HOST = ("CASE WHEN regexp_matches(event_xml, '<ClientHost>(.*?)</ClientHost>') THEN "
               "trim(replace(replace(replace(replace(replace(regexp_extract(event_xml, '<ClientHost>(.*?)</ClientHost>', 1), "
               "'&lt;', '<'), '&gt;', '>'), '&quot;', '\"'), '&apos;', ''''), '&amp;', '&')) "
               r"WHEN regexp_matches(event_xml, '<ClientHost\s*/>') THEN '' END")
_ALLOWED = "(SELECT DISTINCT trim(ipAddress) AS a FROM ip_allowlist WHERE ipAddress IS NOT NULL)"
_WILD = r"regexp_replace(client_host, '\.[^.]*\z', '') || '.*'"
ALLOWLIST_MATCH = f"""
SELECT event_id, client_host,
       (client_host IN (SELECT a FROM {_ALLOWED}) OR coalesce({_WILD} IN (SELECT a FROM {_ALLOWED}), false))
         IS TRUE AS allowed
FROM (SELECT event_id, {CLIENT_HOST} AS client_host FROM logon_events)
"""
COUNT_DENIED_ATTEMPTS = (f"SELECT client_host AS ipAddress, count(*) AS attempts FROM ({ALLOWLIST_MATCH}) "
                         f"WHERE client_host IS NOT NULL AND NOT allowed GROUP BY 1")

# Landed pushes.
_FIELDS = ["sensorID", "sensorName", "applicationID", "networkID", "dataMessageGUID", "state", "messageDate",
           "rawData", "dataType", "dataValue", "plotValues", "plotLabels", "batteryLevel", "signalStrength",
           "pendingChange", "voltage"]
_GATEWAY_FIELDS = ["gatewayID", "gatewayName", "accountID", "networkID", "messageType", "power", "batteryLevel",
                   "date", "count", "signalStrength", "pendingChange"]
_VALID = "(SELECT push_id, received_at, CAST(body AS JSON) AS j FROM envelopes WHERE json_valid(body) " \
         "AND json_type(CAST(body AS JSON)) = 'OBJECT')"
_MSGS = (f"SELECT push_id, received_at, CAST(i AS INTEGER) AS idx, json_extract(j, '$.sensorMessages[' || i || ']') AS m "
         f"FROM {_VALID} v, LATERAL (SELECT unnest(range(coalesce(CASE WHEN json_type(j, '$.sensorMessages') = 'ARRAY' "
         f"THEN CAST(json_array_length(j, '$.sensorMessages') AS BIGINT) END, 0))) AS i) r")
SENSOR_MESSAGES = ("SELECT push_id, idx, " + ", ".join(f"json_extract_string(m, '$.{f}') AS {f}" for f in _FIELDS)
                   + f" FROM ({_MSGS})")
GATEWAY_MESSAGES = ("SELECT push_id, " + ", ".join(f"json_extract_string(j, '$.gatewayMessage.{f}') AS {f}"
                                                   for f in _GATEWAY_FIELDS)
                    + f" FROM {_VALID} WHERE json_type(j, '$.gatewayMessage') = 'OBJECT'")
FLATTEN_ENVELOPE = ("SELECT push_id, "
                    + ", ".join([f"json_extract_string(j, '$.gatewayMessage.{f}') AS gatewayMessage_{f}"
                                 for f in _GATEWAY_FIELDS]
                                + [f"json_extract_string(j, '$.sensorMessages[0].{f}') AS sensorMessages_{f}"
                                   for f in _FIELDS])
                    + f" FROM {_VALID}")


def _int(c: str) -> str:
    return f"CASE WHEN regexp_matches(trim({c}), {INTEGER_TEXT}) THEN TRY_CAST(trim({c}) AS INTEGER) END"


def _dbl(c: str) -> str:
    return f"CASE WHEN regexp_matches(trim({c}), {NUMBER_TEXT}) THEN TRY_CAST(trim({c}) AS DOUBLE) END"


def _msg_ts(c: str) -> str:
    return f"CASE WHEN regexp_matches({c}, {MESSAGE_TIME_TEXT}) THEN TRY_CAST({c} AS TIMESTAMP) END"


CAST_TO_STORE = (f"SELECT push_id, idx, {_int('sensorID')} AS sensor_id, {_int('applicationID')} AS application_id, "
                 f"{_int('networkID')} AS network_id, {_int('state')} AS state, {_int('batteryLevel')} AS battery_level, "
                 f"{_dbl('signalStrength')} AS signal_strength, {_dbl('voltage')} AS voltage, "
                 f"{_msg_ts('messageDate')} AS message_date FROM ({SENSOR_MESSAGES})")
LATE_PUSHES = f"""
SELECT push_id, received_at, newest_message,
       CAST(floor((epoch_us(received_at) - epoch_us(newest_message)) / 1000000) AS BIGINT) AS lag_seconds
FROM (SELECT push_id, received_at, max({_msg_ts("json_extract_string(m, '$.messageDate')")}) AS newest_message
      FROM ({_MSGS}) GROUP BY push_id, received_at)
WHERE newest_message IS NOT NULL
  AND CAST(floor((epoch_us(received_at) - epoch_us(newest_message)) / 1000000) AS BIGINT) > 3600
"""
ARCHIVE_RAW_JSON = "SELECT push_id, CAST(received_at AS DATE) AS received_date, body FROM envelopes"

_ENV_MSGS = (f"SELECT push_id, received_at, idx, " + ", ".join(f"json_extract_string(m, '$.{f}') AS {f}" for f in _FIELDS)
             + f" FROM ({_MSGS})")
_ENV_TYPED = (f"SELECT * REPLACE ({_int('sensorID')} AS sensorID, {_int('applicationID')} AS applicationID, "
              f"{_int('networkID')} AS networkID, {_int('state')} AS state, {_msg_ts('messageDate')} AS messageDate, "
              f"{_int('batteryLevel')} AS batteryLevel, {_dbl('signalStrength')} AS signalStrength, "
              f"{_dbl('voltage')} AS voltage) FROM ")
_ENV_FIRST = (f"SELECT * FROM ({_ENV_MSGS}) WHERE networkID = '71042' QUALIFY dataMessageGUID IS NULL OR "
              f"row_number() OVER (PARTITION BY dataMessageGUID ORDER BY received_at, push_id, idx) = 1")
INGEST_LONG = f"SELECT {LONG_SELECT} FROM ({exploded('(' + _ENV_TYPED + '(' + repaired('(' + _ENV_FIRST + ')') + '))')})"
INGEST_ENVELOPES = f"SELECT {LOADED} FROM ({_with_id(INGEST_LONG)})"

SENSOR_RENAMES = """
SELECT sensorID, sensorName, min(messageDate) AS first_seen, max(messageDate) AS last_seen,
       count(DISTINCT dataMessageGUID) AS messages
FROM message_log WHERE sensorName IS NOT NULL
  AND sensorID IN (SELECT sensorID FROM message_log WHERE sensorName IS NOT NULL
                   GROUP BY sensorID HAVING count(DISTINCT sensorName) > 1)
GROUP BY sensorID, sensorName
"""
QUARANTINE_REPORT = """
SELECT CAST(received_at AS DATE) AS received_date, count(*) AS pushes,
       CAST(sum(CASE WHEN NOT v THEN 1 ELSE 0 END) AS BIGINT) AS malformed,
       CAST(sum(CASE WHEN v AND coalesce(CASE WHEN json_type(CAST(body AS JSON), '$.sensorMessages') = 'ARRAY'
                THEN json_array_length(CAST(body AS JSON), '$.sensorMessages') END, -1) <= 0 THEN 1 ELSE 0 END)
            AS BIGINT) AS without_messages
FROM (SELECT *, coalesce(json_valid(body) AND json_type(body) = 'OBJECT', false) AS v FROM envelopes)
GROUP BY 1
"""

SENSOR_NETWORK_MOVES = """
SELECT sensorID, networkID, min(messageDate) AS first_seen, max(messageDate) AS last_seen,
       count(DISTINCT dataMessageGUID) AS messages
FROM message_log
WHERE sensorID IN (SELECT sensorID FROM message_log GROUP BY sensorID HAVING count(DISTINCT networkID) > 1)
GROUP BY sensorID, networkID
"""

# Stores that already hold data.  Ids of new readings are those of the load.
def _by_name(readings: str) -> str:
    """Readings with the normalised names behind their ids."""
    return f"""
SELECT r.readingID, r.dataMessageGUID, {_name_key('s.sensorName')} AS sensor_key, {_name_key('t.dataType')} AS type_key,
       {_name_key('l.plotLabel')} AS label_key, r.messageDate, r.rawData, r.dataValue, r.plotValue
FROM {readings} r LEFT JOIN store_sensors s USING (sensorID) LEFT JOIN store_data_types t USING (dataTypeID)
LEFT JOIN store_plot_labels l USING (plotLabelID)"""


LOAD_INTO_STORE = f"""{_by_name('store_readings')}
UNION ALL SELECT readingID, dataMessageGUID, {_name_key('sensorName')}, {_name_key('dataType')}, {_name_key('plotLabel')},
       messageDate, rawData, dataValue, plotValue
FROM ({INGEST_ENVELOPES}) WHERE dataMessageGUID IS NULL
   OR dataMessageGUID NOT IN (SELECT dataMessageGUID FROM store_readings WHERE dataMessageGUID IS NOT NULL)
"""
_HISTORY_MESSAGES = f"""
SELECT h.* REPLACE (CAST(h.signalStrength AS DOUBLE) AS signalStrength), h.battery AS batteryLevel, 'False' AS pendingChange,
       s.SensorName AS sensorName, s.ApplicationID AS applicationID, g.NetworkID AS networkID
FROM ({PULL_HISTORY}) h LEFT JOIN sensor_catalog s ON s.SensorID = h.sensorID LEFT JOIN gateway_catalog g ON g.GatewayID = h.gatewayID
WHERE dataMessageGUID NOT IN (SELECT dataMessageGUID FROM store_readings WHERE dataMessageGUID IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY dataMessageGUID ORDER BY dump_file) = 1
"""
BACKFILL_FROM_HISTORY = (f"SELECT {LOADED} FROM ("
                         + _with_id(f"SELECT {LONG_SELECT} FROM ({exploded('(' + repaired('(' + _HISTORY_MESSAGES + ')') + ')')})") + ")")


def _smallest(table: str, key: str, name: str) -> str:
    """Every id of a table with the smallest id of its normalised name; rows without a name keep theirs."""
    return (f"(SELECT {key}, CASE WHEN {name} IS NULL THEN {key} ELSE min({key}) OVER (PARTITION BY {_name_key(name)}) END "
            f"AS kept FROM {table})")


REPAIR_STORE = f"""
SELECT min(r.readingID) AS readingID, r.dataMessageGUID, s.kept AS sensorID, t.kept AS dataTypeID, l.kept AS plotLabelID,
       r.messageDate, r.rawData, r.dataValue, r.plotValue
FROM store_readings r JOIN {_smallest('store_sensors', 'sensorID', 'sensorName')} s USING (sensorID)
JOIN {_smallest('store_data_types', 'dataTypeID', 'dataType')} t USING (dataTypeID)
JOIN {_smallest('store_plot_labels', 'plotLabelID', 'plotLabel')} l USING (plotLabelID)
GROUP BY ALL
"""

SIGNAL_BY_GATEWAY_HOUR = f"""
SELECT gatewayID, CAST(hour(messageDate) AS INTEGER) AS hour_of_day, count(*) AS messages, {_mean('signalStrength')} AS mean_signal
FROM ({first_copy('message_log')}) GROUP BY ALL
"""
_NUMBERS = f"""
SELECT sensorID, plotLabels AS plotLabel, messageDate, log_id, position, CAST(dataValue AS DOUBLE) AS value
FROM ({exploded('(' + repaired('(' + first_copy('message_log') + ')') + ')')})
WHERE regexp_matches(dataValue, {DECIMAL_TEXT}) AND plotLabels <> '?g/m^3'
"""
STUCK_SENSORS = f"""
SELECT sensorID, plotLabel, any_value(value) AS value, count(*) AS run_length, min(messageDate) AS run_start,
       max(messageDate) AS run_end
FROM (SELECT *, sum(starts) OVER (PARTITION BY sensorID, plotLabel ORDER BY messageDate, log_id, position) AS run
      FROM (SELECT *, CASE WHEN value = lag(value) OVER (PARTITION BY sensorID, plotLabel ORDER BY messageDate, log_id, position)
                           THEN 0 ELSE 1 END AS starts FROM ({_NUMBERS})))
GROUP BY sensorID, plotLabel, run
QUALIFY row_number() OVER (PARTITION BY sensorID, plotLabel ORDER BY count(*) DESC, run) = 1
"""
_DUST_MEANS = f"""
SELECT *, sum(value) OVER last_day AS total, sum(n) OVER last_day AS m
FROM (SELECT sensorID, messageDate AS t, sum(CAST(dataValue AS DECIMAL(28,18))) AS value, count(*) AS n
      FROM ({exploded('(' + repaired('(' + first_copy('(SELECT * FROM message_log WHERE networkID = 71042)') + ')') + ')')})
      WHERE regexp_matches(dataValue, {DECIMAL_TEXT}) AND plotLabels = 'PM2.5' AND messageDate IS NOT NULL GROUP BY ALL)
WINDOW last_day AS (PARTITION BY sensorID ORDER BY t RANGE BETWEEN INTERVAL 86399999999 MICROSECONDS PRECEDING AND CURRENT ROW)
"""
POOR_AIR_EPISODES = f"""
SELECT sensorID, min(t) AS episode_start, max(t) AS episode_end, CAST(sum(n) AS BIGINT) AS readings,
       max(CAST(total AS DOUBLE) / m) AS peak_mean
FROM (SELECT *, sum(new) OVER (PARTITION BY sensorID ORDER BY t) AS episode
      FROM (SELECT *, total > 15 * m AS poor,
                   CASE WHEN lag(total > 15 * m) OVER (PARTITION BY sensorID ORDER BY t)
                             AND t - lag(t) OVER (PARTITION BY sensorID ORDER BY t) <= INTERVAL 24 HOURS THEN 0 ELSE 1 END AS new
            FROM ({_DUST_MEANS})))
WHERE poor GROUP BY sensorID, episode
"""

REFERENCE_SQL = {
    "poor_air_episodes": POOR_AIR_EPISODES,
    "sensor_renames": SENSOR_RENAMES,
    "sensor_network_moves": SENSOR_NETWORK_MOVES,
    "quarantine_report": QUARANTINE_REPORT,
    "backfill_from_table": BACKFILL_FROM_TABLE,
    "backfill_unrepaired": BACKFILL_UNREPAIRED,
    "ingest_envelopes": INGEST_ENVELOPES,
    "load_into_store": LOAD_INTO_STORE,
    "backfill_from_history": BACKFILL_FROM_HISTORY,
    "repair_store": REPAIR_STORE,
    "signal_by_gateway_hour": SIGNAL_BY_GATEWAY_HOUR,
    "stuck_sensors": STUCK_SENSORS,
    "insert_readings": INSERT_READINGS,
    "insert_signal_status": INSERT_SIGNAL_STATUS,
    "insert_battery_status": INSERT_BATTERY_STATUS,
    "insert_pending_changes": INSERT_PENDING_CHANGES,
    "insert_sensor_voltage": INSERT_SENSOR_VOLTAGE,
    "surrogate_id": SURROGATE_ID,
    "explode_measurands": EXPLODE_MEASURANDS,
    "filter_network": FILTER_NETWORK,
    "drop_incomplete": DROP_INCOMPLETE,
    "trim_trailer": TRIM_TRAILER,
    "repair_air_quality": REPAIR_AIR_QUALITY,
    "pending_flag": PENDING_FLAG,
    "normalise_guid": NORMALISE_GUID,
    "sort_by_sensor": SORT_BY_SENSOR,
    "safe_name": SAFE_NAME,
    "redelivery_report": REDELIVERY_REPORT,
    "hourly_sensor_means": HOURLY_SENSOR_MEANS,
    "sensor_last_seen": SENSOR_LAST_SEEN,
    "sensor_silent_hours": SENSOR_SILENT_HOURS,
    "gateway_daily_traffic": GATEWAY_DAILY_TRAFFIC,
    "low_battery_sensors": LOW_BATTERY_SENSORS,
    "pivot_measurands": PIVOT_MEASURANDS,
    "sensor_report": SENSOR_REPORT,
    "export_per_sensor": EXPORT_PER_SENSOR,
    "upsert_networks": UPSERT_NETWORKS,
    "upsert_applications": UPSERT_APPLICATIONS,
    "upsert_sensors": UPSERT_SENSORS,
    "upsert_data_types": UPSERT_DATA_TYPES,
    "upsert_plot_labels": UPSERT_PLOT_LABELS,
    "resolve_keys": RESOLVE_KEYS,
    "pull_history": PULL_HISTORY,
    "conform_history": CONFORM_HISTORY,
    "consolidate_history": CONSOLIDATE_HISTORY,
    "dedup_messages": DEDUP_MESSAGES,
    "enrich_sensors": ENRICH_SENSORS,
    "enrich_gateways": ENRICH_GATEWAYS,
    "conform_catalogs": CONFORM_CATALOGS,
    "sort_by_time": SORT_BY_TIME,
    "default_columns": DEFAULT_COLUMNS,
    "conform_series": CONFORM_SERIES,
    "resample_mean": RESAMPLE_MEAN,
    "fill_time_grid": FILL_TIME_GRID,
    "align_series": ALIGN_SERIES,
    "weather_hourly": WEATHER_HOURLY,
    "indoor_outdoor_hourly": INDOOR_OUTDOOR_HOURLY,
    "readings_star": READINGS_STAR,
    "readings_newest_first": READINGS_NEWEST_FIRST,
    "preview_readings": PREVIEW_READINGS,
    "export_readings": EXPORT_READINGS,
    "find_duplicate_readings": FIND_DUPLICATE_READINGS,
    "dedup_readings": DEDUP_READINGS,
    "cascade_delete": CASCADE_DELETE,
    "cascade_update": CASCADE_UPDATE,
    "check_constraints": CHECK_CONSTRAINTS,
    "sensor_messages": SENSOR_MESSAGES,
    "gateway_messages": GATEWAY_MESSAGES,
    "flatten_envelope": FLATTEN_ENVELOPE,
    "cast_to_store": CAST_TO_STORE,
    "late_pushes": LATE_PUSHES,
    "archive_raw_json": ARCHIVE_RAW_JSON,
}
