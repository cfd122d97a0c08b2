"""Relational database source and sink for the legacy message table and the store.

Reads split a numeric key range into parallel partitions, one query per
partition.  Writes append each store table in bulk, parents before children,
with batched inserts.  Credentials are passed as connection properties, never
embedded in the URL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorloom.sinks.store import LOAD_ORDER, TABLE_SCHEMAS, Store


def key_bounds(spark: SparkSession, url: str, table: str, column: str, properties: dict) -> tuple[int, int]:
    """The smallest and largest key, computed by the database."""
    query = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, query, properties=properties).first()
    return int(row["lo"] or 0), int(row["hi"] or 0)


def read_sql_table(spark: SparkSession, url: str, table: str, properties: dict, partition_column: str = "log_id",
                   num_partitions: int = 64, bounds: tuple[int, int] | None = None,
                   fetch_size: int = 10_000) -> DataFrame:
    """The legacy flat table, scanned in ``num_partitions`` parallel key ranges."""
    lo, hi = bounds or key_bounds(spark, url, table, partition_column, properties)
    props = {**properties, "fetchsize": str(fetch_size)}
    return spark.read.jdbc(url, table, column=partition_column, lowerBound=lo, upperBound=hi + 1,
                           numPartitions=num_partitions, properties=props)


def write_sql_tables(store: Store, url: str, properties: dict, table_names: dict[str, str] | None = None,
                     batch_size: int = 10_000, partitions: int = 16) -> None:
    """Append every store table to the database, parents before children.

    ``table_names`` maps store tables to database tables (upper-case names by
    default).  The partition column of the fact and status tables is not
    written.  ``partitions`` caps concurrent connections per table.
    """
    names = table_names or {t: t.upper() for t in LOAD_ORDER}
    props = {**properties, "batchsize": str(batch_size)}
    for table in LOAD_ORDER:
        columns = [c for c in TABLE_SCHEMAS[table].fieldNames() if c != "message_day"]
        df = store.read(table).select(*[F.col(c) for c in columns]).coalesce(partitions)
        df.write.jdbc(url, names[table], mode="append", properties=props)
