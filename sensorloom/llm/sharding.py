"""Shards that all have the corpus's mixture of sources.

Rows are shuffled by a seeded hash within each source and ranked.  A row's
fractional rank says how far through its source it stands; sorting all rows by
it interleaves the sources in proportion, and equal cuts of that order give
shards whose sizes differ by one row at most.

Each source starts at an offset of its own, so that small sources too spread over all
shards instead of meeting in the middle.

Ranks are counted in slices of the hash range and of the fractional rank, so no
source, however large, is sorted in one task.

- Rows without a source form a stratum of their own; a null text counts as empty.
- Rows that are equal in id and source are interchangeable and keep separate places.
- An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorloom.llm.corpus import read, stage

SHARDS = 40
SEED = 17
#: Rows that one slice, and so one sort, holds on average.
SLICE_ROWS = 5_000
#: Bytes that a stored row takes besides its text.
ROW_BYTES = 16


def _ranked(rows: DataFrame, group: list[str], order: list[str], name: str) -> DataFrame:
    """Add the 0-based place of each row in its group, where ``slice`` already follows the order."""
    sizes = rows.groupBy(*group, "slice").agg(F.count("*").alias("n"))
    before = Window.partitionBy(*group or [F.lit(0)]).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    everyone = Window.partitionBy(*group or [F.lit(0)])
    sizes = sizes.select(*(F.col(c).alias(f"of_{c}") for c in [*group, "slice"]),
                         F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"),
                         F.sum("n").over(everyone).alias("total"))
    inside = rows.withColumn("place", F.row_number().over(Window.partitionBy(*group, "slice").orderBy(*order)) - 1)
    same = [F.col(c).eqNullSafe(F.col(f"of_{c}")) for c in [*group, "slice"]]
    return (inside.join(sizes, same).withColumn(name, F.col("before") + F.col("place"))
            .drop("before", "place", "slice", *(f"of_{c}" for c in [*group, "slice"])))


def assign_shards(rows: DataFrame, shards: int = SHARDS, stratum: str = "source", seed: int = SEED) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (the row's place in it) to every row.

    Needs a ``doc_id``; input columns named like the results are replaced.
    """
    rows = rows.drop("shard", "slot")
    mixed = stage(rows.select(F.struct(*rows.columns).alias("row"), "doc_id", F.col(stratum).alias("stratum"),
                              F.xxhash64(F.lit(seed), "doc_id").alias("dice")), "shards")
    count = mixed.count()
    slices = count // SLICE_ROWS + 1

    def sliced(share: Column) -> Column:
        return F.least(F.floor(share * slices), F.lit(slices - 1))

    ranked = _ranked(mixed.withColumn("slice", sliced(F.col("dice") / F.lit(2.0 ** 64) + 0.5)),
                     ["stratum"], ["dice", "doc_id"], "rank")
    offset = F.pmod(F.xxhash64(F.lit(seed), "stratum"), F.lit(1 << 20)) / F.lit(1 << 20)
    through = ranked.withColumn("through", (F.col("rank") + offset) / F.col("total")).drop("rank", "total")
    placed = _ranked(through.withColumn("slice", sliced(F.col("through"))), [],
                     ["through", "stratum", "dice", "doc_id"], "at")
    shard = F.expr(f"(at * {shards}) div {max(count, 1)}")
    first = F.expr(f"(shard * {max(count, 1)} + {shards - 1}) div {shards}")
    return (placed.withColumn("shard", shard).withColumn("slot", F.col("at") - first)
            .select("row.*", F.col("shard").cast("int").alias("shard"), F.col("slot").cast("long").alias("slot")))


def shard_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard and place of every document, with its size and checksum."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    rows = read(spark, data_dir, "documents").select(
        "doc_id", "source", (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return assign_shards(rows).select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                                      F.lit(None).cast("int").alias("grown_shard"), "source")


def write_shards(docs: DataFrame, path: str, shards: int = SHARDS) -> None:
    """Write the documents to one folder a shard (``shard=<n>``), rows in slot order within each file."""
    placed = assign_shards(docs, shards)
    placed.repartition(shards, "shard").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
