"""Operators on packed sensor messages.

A packed message carries several measurands in five parallel delimited lists.
These operators repair device quirks and unpack the lists into one row per
message and list position.  All of them are narrow (no shuffle) except
``first_per_key``, which shuffles once on the message key.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorloom.functions import columns as C
from sensorloom.schemas import PACKED_COLUMNS

#: The network the live and legacy loaders keep.
MAIN_NETWORK = 71042


def filter_network(df: DataFrame, networks: Iterable, column: str = "networkID") -> DataFrame:
    """Keep rows whose network is one of ``networks``; the filter reaches the scan."""
    return df.where(F.col(column).isin(list(networks)))


def drop_incomplete(df: DataFrame, subset: Sequence[str] = ("sensorName", "rawData")) -> DataFrame:
    """Drop rows where any of ``subset`` is null; '' and blank text are kept."""
    return df.na.drop(how="any", subset=list(subset))


def trim_trailer(df: DataFrame, prefixes: Sequence[str] = C.TRAILER_PREFIXES,
                 name: str = "sensorName", raw: str = "rawData") -> DataFrame:
    """Cut the four-character trailer from raw data of sensors with listed name prefixes.

    The name is matched as stored, ignoring case.  An empty prefix list trims
    nothing.  The cut is not idempotent: apply it once, before other repairs.
    """
    return df.withColumn(raw, F.when(C.has_prefix(name, prefixes), C.drop_suffix(raw)).otherwise(F.col(raw)))


def repair_air_quality(df: DataFrame) -> DataFrame:
    """Line air-quality values up with their four labels and reorder raw tokens.

    Messages labelled ``?g/m^3|PM1|PM2.5|PM10`` carry three values for four
    labels.  A dummy ``0`` is put in front of the value list and the raw list,
    and raw tokens are re-emitted in the order dummy, PM1, PM2.5, PM10 when
    there are at least four; extra tokens are dropped.  Independently, a data
    type list of exactly three ``Micrograms`` gains a fourth.  Plot values are
    never changed.
    """
    is_aq = F.col("plotLabels") == C.AIR_QUALITY_LABELS
    padded_raw = F.concat(F.lit("0" + C.RAW_TOKEN_DELIMITER), F.col("rawData"))
    tokens = C.split_any(padded_raw, [C.RAW_TOKEN_DELIMITER])
    reordered = F.when(F.size(tokens) >= 4,
                       C.permute_tokens(tokens, C.AIR_QUALITY_ORDER, C.RAW_TOKEN_DELIMITER)
                       ).otherwise(padded_raw)
    return df.withColumns({
        "dataValue": F.when(is_aq, F.concat(F.lit("0|"), F.col("dataValue"))).otherwise(F.col("dataValue")),
        "rawData": F.when(is_aq & F.col("rawData").isNotNull(), reordered).otherwise(F.col("rawData")),
        "dataType": F.when(F.col("dataType") == C.AIR_QUALITY_TYPES, F.lit(C.AIR_QUALITY_TYPES_PADDED))
                     .otherwise(F.col("dataType")),
    })


def repair_messages(df: DataFrame, prefixes: Sequence[str] = C.TRAILER_PREFIXES) -> DataFrame:
    """All device repairs, trailer first, so that the cut never hits real data."""
    return repair_air_quality(trim_trailer(df, prefixes))


def explode_measurands(df: DataFrame, columns: Sequence[str] = PACKED_COLUMNS,
                       delimiters: Iterable[str] = C.DELIMITERS, position: str = "position") -> DataFrame:
    """Unpack parallel delimited lists into one row per list position.

    Every column in ``columns`` is split on every literal delimiter, keeping
    empty tokens.  A message yields as many rows as its longest list; shorter
    lists are padded with ''.  A null list counts as ''.  Other columns are
    copied to every row.  Each list is split once; ``arrays_zip`` pads the
    shorter lists with nulls and ``posexplode`` numbers the positions, all in
    generated code and in the same stage as the scan, so filters and
    projections still reach the Parquet reader.
    """
    columns = list(columns)
    arrays = {f"_list_{c}": C.split_any(F.coalesce(F.col(c), F.lit("")), delimiters) for c in columns}
    keep = [c for c in df.columns if c not in columns and c != position]
    lists = df.select(*keep, *[a.alias(name) for name, a in arrays.items()])
    zipped = lists.select(*keep, F.posexplode(F.arrays_zip(*[F.col(n) for n in arrays])).alias("_pos", "_row"))
    return zipped.select(*keep, F.col("_pos").cast("int").alias(position),
                         *[F.coalesce(F.col(f"_row._list_{c}"), F.lit("")).alias(c) for c in columns])


def first_per_key(df: DataFrame, key: str, order: Sequence[str], keep_null_keys: bool = True,
                  tie_break: Sequence[str] = ()) -> DataFrame:
    """Keep the first row of each key under an order (ascending, nulls last).

    An aggregate (``min_by`` over the row) rather than a window: copies are
    combined map-side before the shuffle, so a key repeated in a large share of
    all rows never lands whole in one task.  Rows with a null key are all kept,
    since a missing key identifies nothing: each forms a group of its own.  Select
    the columns you need first, as all columns of ``df`` are shuffled.
    """
    ordering = F.struct(*[c for o in [*order, *tie_break] for c in (F.col(o).isNull(), F.col(o))])
    rows = df.where(F.col(key).isNotNull()) if not keep_null_keys else df
    own = F.when(F.col(key).isNull(), F.monotonically_increasing_id())
    return (rows.withColumn("_own", own).groupBy(key, "_own")
            .agg(F.min_by(F.struct(*[c for c in df.columns if c != key]), ordering).alias("_first"))
            .select(*[F.col(key) if c == key else F.col(f"_first.{c}").alias(c) for c in df.columns]))


def to_long_readings(exploded: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Name exploded message columns as store readings and type the pending flag."""
    return exploded.select(*extra,
        "dataMessageGUID", "position", "sensorName", F.col("applicationID").cast("int").alias("applicationID"),
        F.col("networkID").cast("int").alias("networkID"), "messageDate", "dataType",
        F.col("plotLabels").alias("plotLabel"), "rawData", "dataValue", F.col("plotValues").alias("plotValue"),
        F.col("signalStrength").cast("double").alias("signalStrength"),
        F.col("batteryLevel").cast("int").alias("batteryLevel"),
        C.pending_bool("pendingChange").alias("pendingChange"), F.col("voltage").cast("double").alias("voltage"),
    )


def identified(messages: DataFrame, *arrival: str | None) -> DataFrame:
    """Add what tells messages and their copies apart.

    ``arrival`` names the columns for the time received, the source row and the
    element in it; the earliest copy of a message counts.  ``message_key`` is the
    message's GUID.  Without one it is the place of arrival, as such messages are
    never copies of each other.
    """
    names = ["received_at", "source_id", "element"]
    types = ["timestamp_ntz", "bigint", "int"]
    parts = [(F.lit(None) if c is None else F.col(c)).cast(t).alias(n) for c, n, t in zip(arrival, names, types, strict=True)]
    own = F.concat_ws(":", F.lit("message"), *[F.coalesce(p.cast("string"), F.lit("")) for p in parts])
    return messages.withColumns({"arrival": F.struct(*parts), "message_key": F.coalesce("dataMessageGUID", own)})


def legacy_messages(message_log: DataFrame, networks: Iterable | None = (MAIN_NETWORK,), repair: bool = True,
                    prefixes: Sequence[str] = C.TRAILER_PREFIXES) -> DataFrame:
    """Packed messages of the legacy flat table, ready to load; the lowest ``log_id`` counts as the first copy."""
    m = message_log if networks is None else filter_network(message_log, networks)
    return identified(repair_messages(m, prefixes) if repair else m, None, "log_id", None)


def legacy_readings(message_log: DataFrame, networks: Iterable | None = (MAIN_NETWORK,), repair: bool = True,
                    prefixes: Sequence[str] = C.TRAILER_PREFIXES, extra: Sequence[str] = ()) -> DataFrame:
    """Long readings of the legacy flat table.

    Optionally filtered to ``networks`` and repaired; a message logged more
    than once counts once, the lowest ``log_id`` winning.  Deduplication runs
    on packed messages, before the explode multiplies rows.
    """
    m = message_log
    if networks is not None:
        m = filter_network(m, networks)
    m = first_per_key(m, "dataMessageGUID", ["log_id"])
    if repair:
        m = repair_messages(m, prefixes)
    return to_long_readings(explode_measurands(m), extra)


def add_default_columns(df: DataFrame, network_id: int = MAIN_NETWORK, pending: int = 0) -> DataFrame:
    """Add a constant network and pending flag where the input lacks them."""
    present = set(df.columns)
    out = df
    if "networkID" not in present:
        out = out.withColumn("networkID", F.lit(network_id).cast("int"))
    if "pendingChange" not in present:
        out = out.withColumn("pendingChange", F.lit(pending).cast("int"))
    return out


def sort_by(df: DataFrame, column: str, ascending: bool = True) -> DataFrame:
    """A total sort on one column, nulls last; the column is kept."""
    c = F.col(column)
    return df.orderBy(c.asc_nulls_last() if ascending else c.desc_nulls_last())


def conform_legacy(sheets: DataFrame, index_column: str | None = "sheet_index") -> DataFrame:
    """Clean exported message sheets.

    Parses ``messageDate`` from text, keeps the packed columns as text exactly,
    renames ``state`` to ``sensorState`` and drops the sheet's index column.
    """
    out = sheets
    if index_column and index_column in out.columns:
        out = out.drop(index_column)
    if dict(out.dtypes).get("messageDate") == "string":
        out = out.withColumn("messageDate", C.parse_poll_time("messageDate"))
    out = out.withColumns({c: F.col(c).cast("string") for c in PACKED_COLUMNS if c in out.columns})
    if "state" in out.columns:
        out = out.withColumnRenamed("state", "sensorState")
    return out
