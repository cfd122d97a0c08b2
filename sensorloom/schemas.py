"""Declared schemas for every input and store table.

Inputs are read with these schemas instead of inferring them, so a column has
one type on every path.  Wire documents keep every leaf as text; casts happen
once, in ``functions.columns.cast_message_fields``.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, I, L, D = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType()
TS, B, DT = T.TimestampNTZType(), T.BooleanType(), T.DateType()


def struct(*fields: tuple) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


#: Fields of the gateway object of a push, in wire order.
GATEWAY_FIELDS = ["gatewayID", "gatewayName", "accountID", "networkID", "messageType", "power",
                  "batteryLevel", "date", "count", "signalStrength", "pendingChange"]

#: Fields of one sensor message of a push, in wire order.
MESSAGE_FIELDS = ["sensorID", "sensorName", "applicationID", "networkID", "dataMessageGUID", "state",
                  "messageDate", "rawData", "dataType", "dataValue", "plotValues", "plotLabels",
                  "batteryLevel", "signalStrength", "pendingChange", "voltage"]

#: The five columns that hold parallel delimited lists.
PACKED_COLUMNS = ["rawData", "dataType", "dataValue", "plotValues", "plotLabels"]

GATEWAY_WIRE = struct(*[(f, S) for f in GATEWAY_FIELDS])
MESSAGE_WIRE = struct(*[(f, S) for f in MESSAGE_FIELDS])
ENVELOPE_WIRE = T.StructType([
    T.StructField("gatewayMessage", GATEWAY_WIRE, True),
    T.StructField("sensorMessages", T.ArrayType(MESSAGE_WIRE, True), True),
])

#: Landed pushes.
ENVELOPES = struct(("push_id", L), ("received_at", TS), ("body", S))

#: The legacy flat table of packed messages.
MESSAGE_LOG = struct(
    ("log_id", L), ("gatewayID", L), ("sensorID", L), ("sensorName", S), ("applicationID", I),
    ("networkID", I), ("dataMessageGUID", S), ("state", I), ("messageDate", TS), ("rawData", S),
    ("dataType", S), ("dataValue", S), ("plotValues", S), ("plotLabels", S), ("batteryLevel", I),
    ("signalStrength", D), ("pendingChange", S), ("voltage", D),
)

#: Vendor history replies as landed.
HISTORY_DUMPS = struct(
    ("dump_file", S), ("MessageDate", S), ("SensorID", L), ("DataMessageGUID", S), ("State", I),
    ("SignalStrength", I), ("Voltage", D), ("Battery", I), ("Data", S), ("DisplayData", S),
    ("PlotValue", S), ("MetNotificationRequirements", B), ("GatewayID", L), ("DataValues", S),
    ("DataTypes", S), ("PlotValues", S), ("PlotLabels", S),
)

SENSOR_CATALOG = struct(
    ("SensorID", L), ("ApplicationID", I), ("SensorName", S), ("AccountID", I), ("CSNetID", I),
    ("LastCommunicationDate", S), ("NextCommunicationDate", S), ("LastDataMessageMessageGUID", S),
    ("PowerSourceID", I), ("Status", I), ("CanUpdate", B), ("CurrentReading", S), ("BatteryLevel", I),
    ("SignalStrength", I), ("AlertsActive", B), ("CheckDigit", S),
)

GATEWAY_CATALOG = struct(
    ("GatewayID", L), ("NetworkID", I), ("Name", S), ("GatewayType", I), ("Heartbeat", I),
    ("IsDirty", B), ("LastCommunicationDate", S), ("LastInboundIPAddress", S), ("MacAddress", S),
    ("IsUnlocked", B), ("CheckDigit", S), ("AccountID", I), ("SignalStrength", I), ("BatteryLevel", I),
)

WEATHER_POLLS = struct(
    ("RECID", L), ("metric", S), ("DeviceGUID", S), ("ActionGUID", S), ("PollType", I), ("RV", S),
    ("Limit", I), ("PollTimeStamp", S), ("VarValue", D),
)

#: One saved series file: a time column and a value column.
SERIES_CSV = struct(("Datetime", S), ("value", D))

IP_ALLOWLIST = struct(("ipAddress", S), ("ipID", S), ("ipName", S), ("ipDescription", S))
LOGON_EVENTS = struct(("event_id", L), ("event_time", TS), ("event_xml", S))
DENIED_COUNTS = struct(("ipAddress", S), ("attempts", L))

# The normalised store.  Column order follows the store's table definitions;
# readings also keep the list position, which makes their key deterministic.
NETWORKS = struct(("networkID", I), ("networkName", S))
APPLICATIONS = struct(("applicationID", I), ("applicationName", S))
SENSORS = struct(("sensorID", S), ("applicationID", I), ("networkID", I), ("sensorName", S))
DATA_TYPES = struct(("dataTypeID", S), ("dataType", S))
PLOT_LABELS = struct(("plotLabelID", S), ("plotLabel", S))
READINGS = struct(
    ("readingID", S), ("dataMessageGUID", S), ("sensorID", S), ("dataTypeID", S), ("plotLabelID", S),
    ("messageDate", TS), ("rawData", S), ("dataValue", S), ("plotValue", S),
)
STORE_READINGS = struct(*[(f.name, f.dataType) for f in READINGS.fields], ("position", I), ("message_day", DT))
SIGNAL_STATUS = struct(("readingID", S), ("dataMessageGUID", S), ("signalStrength", D))
BATTERY_STATUS = struct(("readingID", S), ("dataMessageGUID", S), ("batteryLevel", I))
PENDING_CHANGES = struct(("readingID", S), ("dataMessageGUID", S), ("pendingChange", B))
SENSOR_VOLTAGE = struct(("readingID", S), ("dataMessageGUID", S), ("voltage", D))

#: Long readings: one row per message and list position, as loaded.
LONG_READINGS = struct(
    ("dataMessageGUID", S), ("position", I), ("sensorName", S), ("applicationID", I), ("networkID", I),
    ("messageDate", TS), ("dataType", S), ("plotLabel", S), ("rawData", S), ("dataValue", S),
    ("plotValue", S), ("signalStrength", D), ("batteryLevel", I), ("pendingChange", B), ("voltage", D),
)
