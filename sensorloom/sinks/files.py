"""File sinks: CSV logs and exports, per-sensor partitions, the raw push archive.

CSV output is a folder of part files, each with its own header, so readers
that honour the header never see a header line as data.  Null and '' are
written distinguishably and spaces are left as they are, so a round trip
returns the same values.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: CSV settings shared by writers and readers so that values survive a round trip.
CSV_OPTIONS = {
    "header": "true",
    # Null is written as \N and '' as a quoted empty field, so the two stay apart.
    "nullValue": "\\N",
    # Values may hold line breaks.  Such a file is read by one task, so writers bound its rows.
    "multiLine": "true",
    "lineSep": "\n",
    "maxRecordsPerFile": "500000",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
}


def _change_text(df: DataFrame, pattern: str, change: Callable[[Column], Column], keep: Sequence[str] = ()) -> DataFrame:
    """Change the text values that start with a backslash and match a pattern."""
    changed = {}
    for field in df.schema.fields:
        if isinstance(field.dataType, T.StringType) and field.name not in keep:
            c = F.col(f"`{field.name.replace('`', '``')}`")
            changed[field.name] = F.when(c.startswith("\\") & c.rlike(pattern), change(c)).otherwise(c)
    return df.withColumns(changed) if changed else df


def mark_text(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Put a backslash before text that would read as the null marker, or as text marked like this."""
    return _change_text(df, r"^\\+N\z", lambda c: F.concat(F.lit("\\"), c), keep)


def unmark_text(df: DataFrame) -> DataFrame:
    """Undo ``mark_text`` on rows read from CSV."""
    return _change_text(df, r"^\\{2,}N\z", lambda c: F.substr(c, F.lit(2)))


def write_csv(df: DataFrame, path: str, mode: str = "append", partition_by: Sequence[str] = (), **options: str) -> None:
    writer = mark_text(df, partition_by).write.mode(mode).options(**CSV_OPTIONS).options(**options)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def saved(df: DataFrame, path: str) -> DataFrame:
    """Write rows as Parquet and read them back, so that several outputs share one computation."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def append_csv(df: DataFrame, path: str) -> None:
    """Append rows to a CSV log of gzip files; the log is created on the first append."""
    write_csv(df, path, "append", compression="gzip")


def overwrite_csv(df: DataFrame, path: str, time_column: str | None = None) -> None:
    """Replace a CSV output; the time column, if named, is labelled ``Datetime``."""
    if time_column and time_column != "Datetime":
        df = df.withColumnRenamed(time_column, "Datetime")
    write_csv(df, path, "overwrite")


def write_ordered_csv(df: DataFrame, path: str, order: Sequence, mode: str = "overwrite") -> None:
    """One headed CSV in a stated order.

    A global sort range-partitions the rows, so part files are written in
    parallel and their names follow the order; reading the parts in name order
    gives the rows in order.
    """
    write_csv(df.orderBy(*order), path, mode)


def export_per_sensor(long: DataFrame, path: str, sensor: str = "sensorID", time: str = "messageDate",
                      mode: str = "append") -> None:
    """Write each sensor's rows to its own folder, rows ordered by time within each file.

    A rebalance on the sensor keeps a sensor's rows in few files, while
    adaptive execution splits a sensor holding much of the data over many
    tasks; the sort within each task orders every file by time.
    """
    ordered = long.hint("rebalance", sensor).sortWithinPartitions(F.col(sensor), F.col(time))
    write_csv(ordered, path, mode, partition_by=[sensor])


def export_partitions(df: DataFrame, path: str, partition: str) -> None:
    """Write partitions of ``df`` replacing only the partitions it holds.

    Other partitions already at ``path`` are kept, so repeated exports add to
    the output.
    """
    (mark_text(df.hint("rebalance", partition), [partition]).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").options(**CSV_OPTIONS)
     .partitionBy(partition).csv(path))


def archive_raw_json(envelopes: DataFrame, path: str) -> None:
    """Keep every raw push body unchanged, partitioned by the day it was received."""
    (envelopes.select("push_id", "received_at", "body", F.to_date("received_at").alias("received_date"))
     .write.mode("append").partitionBy("received_date").json(path))
