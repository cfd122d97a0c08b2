"""Readouts and reports over readings: the star join, ordered readouts, pivots.

Dimension tables are small and are broadcast only after a size check; the
readings fact is never shuffled for the star join.  Pivots take their keys
explicitly, so no pass over the data is needed to find them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorloom.functions import columns as C
from sensorloom.operators.joins import bounded_broadcast

#: Plot labels of a humidity message, in list order.
HUMIDITY_LABELS = ["Humidity", "Celsius", "DewPoint", "GramsPerKilogram"]
HUMIDITY_PLOT_LABELS = "|".join(HUMIDITY_LABELS)


def readings_star(readings: DataFrame, sensors: DataFrame, data_types: DataFrame,
                  plot_labels: DataFrame) -> DataFrame:
    """Each reading with its sensor name, data type and plot label.

    Readings whose sensor, type or label is missing are left out.
    """
    return (readings
            .join(bounded_broadcast(sensors.select("sensorID", "sensorName")), "sensorID")
            .join(bounded_broadcast(data_types.select("dataTypeID", "dataType")), "dataTypeID")
            .join(bounded_broadcast(plot_labels.select("plotLabelID", "plotLabel")), "plotLabelID")
            .select("readingID", "sensorName", "messageDate", "rawData", "dataValue", "dataType",
                    "plotValue", "plotLabel"))


def newest_first(df: DataFrame) -> DataFrame:
    """Newest message first; ties by reading id, which makes the order total."""
    return df.orderBy(F.col("messageDate").desc_nulls_last(), F.col("readingID").asc_nulls_last())


def preview(df: DataFrame, n: int = 1000) -> DataFrame:
    """The first ``n`` rows of a total order; planned as a top-n, not a full sort."""
    return df.limit(n)


def sum_numbers(c: str | Column) -> Column:
    """Sum of the values whose text reads as a decimal number; null when none does.

    Numbers of over ten digits before the point are added as doubles, all others exactly.
    """
    value = C.decimal_value(c)
    exact = F.sum(value).cast("double")
    longer = F.sum(F.when(value.isNull(), C.number_value(c)))
    return F.coalesce(exact + longer, exact, longer)


def pivot_measurands(long: DataFrame, index: Sequence[str], key: str, keys: Sequence[str],
                     values: Sequence[str], agg=sum_numbers) -> DataFrame:
    """Pivot value columns over key values with a caller's aggregate.

    With one value column, output columns are named by the key values;
    with several, by ``<key>_<value>``.  Keys are passed explicitly.
    """
    aggs = [agg(v).alias(v) for v in values]
    wide = long.groupBy(*index).pivot(key, list(keys)).agg(*aggs)
    return wide


def report_cells(long: DataFrame, index: Sequence[str] = ("sensorID", "sensorName", "messageDate"),
                 key: Sequence[str] = ("dataType", "plotLabel"),
                 values: Sequence[str] = ("rawData", "dataValue", "plotValues")) -> DataFrame:
    """One row per pivot cell: index, key and the sum of numeric values per value column.

    This is the long form of the per-sensor pivot.  Keeping the sensor in the
    row index, not the column key, keeps the column count independent of the
    number of sensors.
    """
    return (long.groupBy(*index, *key)
            .agg(*[sum_numbers(v).alias(f"{v}_sum") for v in values]))


def wide_report(cells: DataFrame, keys: Sequence[tuple[str, str]],
                index: Sequence[str] = ("sensorID", "sensorName", "messageDate"),
                values: Sequence[str] = ("rawData", "dataValue", "plotValues")) -> DataFrame:
    """The per-sensor pivot: one column per (type, label, value), names alphanumeric only.

    ``keys`` are the (data type, plot label) pairs to lay out.  Each column is
    one conditional aggregate over the index group, as a pivot is; a cell is
    unique per group and pair, so ``max`` just picks it.  A name that is taken
    after cleaning gets the next free number, as ``PM25rawData2``.
    """
    columns, seen = [], set()
    for dt, pl in keys:
        for v in values:
            plain = name = "".join(ch for ch in f"{dt or ''}{pl or ''}{v}" if ch.isalnum())
            number = 1
            while name.lower() in seen:
                number += 1
                name = f"{plain}{number}"
            seen.add(name.lower())
            hit = F.col("dataType").eqNullSafe(dt) & F.col("plotLabel").eqNullSafe(pl)
            columns.append(F.max(F.when(hit, F.col(f"{v}_sum"))).alias(name))
    return cells.groupBy(*index).agg(*columns)
