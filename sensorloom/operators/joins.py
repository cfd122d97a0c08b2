"""Join helpers: broadcast a side only behind a checked size bound."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Largest dimension, in rows, that is broadcast to every task.
BROADCAST_ROWS = 200_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when it holds at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows.  A larger side is left to a
    shuffled join, which adaptive execution may still turn into a broadcast
    from the measured size.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def left_enrich(df: DataFrame, lookup: DataFrame, key: str, lookup_key: str | None = None,
                max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Left equi-join adding the lookup's other columns; null keys never match.

    The lookup must be unique on its key so that no row is repeated.
    """
    lookup_key = lookup_key or key
    side = lookup.withColumnRenamed(lookup_key, "_lookup_key")
    joined = df.join(bounded_broadcast(side, max_rows), F.col(key) == F.col("_lookup_key"), "left")
    return joined.drop("_lookup_key")


def overlay_rows(base: DataFrame, patch: DataFrame, key: str) -> DataFrame:
    """Lay patch rows over base rows by key: a non-null patch cell wins.

    One row per key in either input; columns are those of ``base``.  Both
    sides are shuffled once on the key by the full outer join.
    """
    b, p = base.alias("b"), patch.alias("p")
    cols = [F.coalesce(F.col(f"p.{c}"), F.col(f"b.{c}")).alias(c) if c in patch.columns else F.col(f"b.{c}")
            for c in base.columns]
    return b.join(p, F.col(f"b.{key}") == F.col(f"p.{key}"), "full").select(*cols)
