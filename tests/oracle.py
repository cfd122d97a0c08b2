"""Compare a Spark result with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import collections
import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["envelopes", "message_log", "history_dumps", "sensor_catalog", "gateway_catalog", "weather_polls",
          "ip_allowlist", "logon_events", "store_sensors", "store_data_types", "store_plot_labels", "store_readings"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.12g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.12g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def bag(rows) -> collections.Counter:
    return collections.Counter(tuple(_norm(v) for v in r) for r in rows)


def compare(spark_df, con: duckdb.DuckDBPyConnection, sql: str) -> tuple[bool, str]:
    """Equal as bags of rows, with the same column names."""
    spark_rows = [tuple(r) for r in spark_df.collect()]
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    duck_rows = rel.fetchall()
    if names != spark_df.columns:
        return False, f"columns differ: spark {spark_df.columns} sql {names}"
    a, b = bag(spark_rows), bag(duck_rows)
    if a == b:
        return True, f"{len(spark_rows)} rows equal"
    only_spark = list((a - b).elements())[:3]
    only_sql = list((b - a).elements())[:3]
    return False, (f"spark {len(spark_rows)} rows, sql {len(duck_rows)} rows; "
                   f"only in spark {only_spark}; only in sql {only_sql}")
