"""Near-duplicate documents by MinHash with tensored banding.

A document is the set of its distinct five-word shingles.  Documents with
equal sets form one class at once.  Each class gets two small collections of
minhash groups, A and B.  The key of hash table (i, j) pairs group i of A with
group j of B, so ``GROUPS`` squared tables need only twice ``GROUPS`` groups.
A class enters only tables for which both of its groups occur elsewhere too.

Within a table, classes are first compared with a few leaders, which joins most of a
group of copies into one component.  Those that still share a table with other components
are compared with leaders of these, and at last every remaining pair of a table whose
classes are in different components is compared.  So no pair of a table is left out but
those that are joined already.  The last two steps go by sketches first: a few bits for
each class, from which follows how many shingles two sets differ in at least.  Pairs that
differ in too many are no links; all others are confirmed on the full shingle sets.

- A text of one to four words is one shingle; without words, or null, it has an
  empty set and is linked with nothing.
- Equal texts always share a component.  Rows without an id join no component.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorloom.llm import text as T
from sensorloom.llm.components import components
from sensorloom.llm.corpus import read, stage

SHINGLE_WORDS = 5
#: Two documents are linked from this similarity (shared share of all their shingles), in percent.
MIN_PERCENT = 75
#: Minhash groups in each of the two collections, and minhashes in a group.
GROUPS, GROUP_HASHES = 10, 2
#: Classes of each table with which all others of the table are compared first.
LEADERS = 4
#: 64-bit words of a class's sketch.
SKETCH_WORDS = 16
#: 64-bit words of the bit table that spares unwanted texts a shuffle.
FILTER_WORDS = 1 << 17

_MULTIPLIERS = np.random.default_rng(11).integers(0, 1 << 63, 2 * GROUPS * GROUP_HASHES, dtype=np.uint64) * np.uint64(
    2) + np.uint64(1)

SKETCH = [f"bits_{k}" for k in range(SKETCH_WORDS)]
SETS = "node long, shingles array<long>, size long, " + ", ".join(f"{b} long" for b in SKETCH)
SIGNATURE = "doc_id long, n_shingles long, set_id binary, groups array<long>"


def shingles(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, first): the distinct shingles of each row."""
    data = T.LOWER[data]
    starts, ends, first = T.spans(data, bounds, T.NOT_SPACE)
    words = T.span_hashes(T.prefix_hashes(data), starts, ends)
    grams, _, rows = T.ngrams(words, first, SHINGLE_WORDS)
    found, owner = [grams], [T.row_ids(rows)]
    length = np.diff(first)
    for n in range(1, SHINGLE_WORDS):
        if (length == n).any():
            grams, _, rows = T.ngrams(words, first, n)
            ids = T.row_ids(rows)
            found.append(grams[length[ids] == n])
            owner.append(ids[length[ids] == n])
    hashes, rows = np.concatenate(found), np.concatenate(owner)
    keys = T.mix(hashes + T.mix(rows.astype(np.uint64) + np.uint64(1)))
    once = np.unique(keys, return_index=True)[1]
    once = once[np.argsort(rows[once], kind="stable")]
    return hashes[once], np.searchsorted(rows[once], np.arange(len(bounds)))


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, ids, groups = [], [], []
        for _, _, data, bounds in T.blocks(batch.column("text")):
            hashes, first = shingles(data, bounds)
            size = np.diff(first)
            some = size > 0
            lows = np.zeros((len(size), len(_MULTIPLIERS)), np.uint64)
            if some.any():
                for k, factor in enumerate(_MULTIPLIERS):
                    lows[some, k] = np.minimum.reduceat(hashes * factor, first[:-1][some])
            group = np.zeros((len(size), 2 * GROUPS), np.uint64)
            for k in range(GROUP_HASHES):
                group = T.mix(group + lows[:, k::GROUP_HASHES] + np.arange(1, 2 * GROUPS + 1, dtype=np.uint64))
            total = np.zeros((2, len(hashes) + 1), np.uint64)
            np.cumsum(T.mix(hashes), out=total[0, 1:])
            np.cumsum(T.mix(hashes ^ np.uint64(0x5555555555555555)), out=total[1, 1:])
            sums = np.ascontiguousarray((total[:, first[1:]] - total[:, first[:-1]]).T)
            sizes.append(size)
            ids.extend(row.tobytes() if n else None for row, n in zip(sums, size, strict=True))
            groups.append(group)
        if sizes:
            flat = pa.array(np.concatenate(groups).view(np.int64).ravel())
            ends = pa.array(np.arange(len(batch) + 1, dtype=np.int32) * 2 * GROUPS)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.concatenate(sizes)), pa.array(ids, pa.binary()),
                 pa.ListArray.from_arrays(ends, flat)], ["doc_id", "n_shingles", "set_id", "groups"])


def sketches(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A row of bits for each set: whether an odd number of its hashes falls on the bit.

    Each element that only one of two sets has changes one bit, so sets differ in at
    least as many elements as their sketches differ in bits.
    """
    place = T.mix(hashes) % np.uint64(64 * SKETCH_WORDS)
    bit, word = np.uint64(1) << (place % np.uint64(64)), place // np.uint64(64)
    found, some = np.zeros((len(first) - 1, SKETCH_WORDS), np.uint64), np.diff(first) > 0
    if some.any():
        for k in range(SKETCH_WORDS):
            found[some, k] = np.bitwise_xor.reduceat(np.where(word == k, bit, np.uint64(0)), first[:-1][some])
    return found


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lo, hi, data, bounds in T.blocks(batch.column("text")):
            hashes, first = shingles(data, bounds)
            sets = pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(hashes.view(np.int64)))
            bits = sketches(hashes, first).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("node").slice(lo, hi - lo), sets, pa.array(np.diff(first)), *(pa.array(b) for b in bits.T.copy())],
                ["node", "shingles", "size", *SKETCH])


def table_keys(classes: DataFrame) -> DataFrame:
    """(key, node, weight) of every hash table entry that may have company.

    ``weight`` counts how often the class's groups occur elsewhere; the class
    nearest to the middle of a group of near copies has the largest.
    """
    groups = classes.select("node", F.posexplode("groups").alias("slot", "value"))
    shared = groups.groupBy("value").agg(F.count("*").alias("n")).where("n > 1")
    own = groups.join(shared, "value").groupBy("node").agg(
        F.sum("n").alias("weight"),
        F.collect_list(F.expr(f"if(slot < {GROUPS}, value, null)")).alias("a"),
        F.collect_list(F.expr(f"if(slot >= {GROUPS}, value, null)")).alias("b"))
    return (own.select("node", "weight", F.explode("a").alias("x"), "b").select("node", "weight", "x", F.explode("b").alias("y"))
            .select(F.xxhash64("x", "y").alias("key"), "node", "weight"))


def candidate_pairs(entries: DataFrame) -> DataFrame:
    """Distinct pairs of a class and a leader of one of its tables.

    The first leader is the class with most company, the others are picked by hash.
    """
    ranks = [F.struct(F.xxhash64("node", F.lit(k)) if k else -F.col("weight"), "node") for k in range(LEADERS)]
    heads = (entries.groupBy("key").agg(F.count("*").alias("n"), F.array([F.min(r)["node"] for r in ranks]).alias("heads"))
             .where("n > 1").select("key", F.array_distinct("heads").alias("heads")))
    return (entries.join(heads, "key").select("node", F.explode("heads").alias("head")).where("node <> head")
            .select(F.least("node", "head").alias("a"), F.greatest("node", "head").alias("b")).distinct())


def confirm(pairs: DataFrame, sets: DataFrame, min_percent: int = MIN_PERCENT) -> DataFrame:
    """The ``a``-``b`` pairs whose full shingle sets are similar enough."""
    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("right"))
    both = pairs.join(left, "a").join(right, "b").withColumn("n", F.size(F.array_intersect("left", "right")))
    return both.where(f"100 * n >= {min_percent} * (size(left) + size(right) - n)").select("a", "b")


def unjoined_entries(entries: DataFrame, linked: DataFrame, sets: DataFrame) -> DataFrame:
    """The entries of tables that hold several components, with component, size and sketch of each class."""
    named = entries.join(linked, "node", "left").select("key", "node", F.coalesce("component", "node").alias("component"))
    mixed = (named.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"))
             .where("low < high").select("key"))
    return named.join(mixed, "key").join(sets.drop("shingles"), "node")


def sketched_pairs(entries: DataFrame, others: DataFrame, order: str, min_percent: int = MIN_PERCENT) -> DataFrame:
    """Distinct pairs from different components that share a table and, by their sketches, may be similar enough.

    ``order`` compares the components: ``<`` takes each pair of equal sides once, ``<>`` all of unequal sides.
    """
    differ = " + ".join(f"bit_count(l.{b} ^ r.{b})" for b in SKETCH)
    # Sets of s elements together that differ in d share (s - d) / 2 of (s + d) / 2.
    near = f"{100 + min_percent} * ({differ}) <= {100 - min_percent} * (l.size + r.size)"
    sizes = f"100 * least(l.size, r.size) >= {min_percent} * greatest(l.size, r.size)"
    apart = f"l.component {order} r.component"
    both = entries.alias("l").join(others.alias("r"), F.expr(f"l.key = r.key and {apart} and {sizes} and {near}"))
    return both.select(F.least("l.node", "r.node").alias("a"), F.greatest("l.node", "r.node").alias("b")).distinct()


def table_leaders(entries: DataFrame) -> DataFrame:
    """A few entries of each table, every component standing as good a chance as another."""
    whole = F.struct(*entries.columns)
    ranks = [F.struct(F.xxhash64("component", "key", F.lit(k)), F.xxhash64("node", "key", F.lit(k)), whole.alias("entry"))
             for k in range(LEADERS)]
    heads = entries.groupBy("key").agg(F.array_distinct(F.array([F.min(r)["entry"] for r in ranks])).alias("heads"))
    return heads.select(F.explode("heads").alias("head")).select("head.*")


def _probably_wanted(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """Drop most texts whose node is not wanted, before anything is shuffled.

    A bit table of fixed size, filled with the wanted nodes' hashes, is
    broadcast.  It never drops a wanted node; what slips through is for an
    exact join to remove.
    """
    slot, bit = F.expr(f"pmod(xxhash64(node), {FILTER_WORDS})"), F.expr("shiftleft(1L, cast(pmod(hash(node), 64) as int))")
    table = wanted.groupBy(slot.alias("slot")).agg(F.bit_or(bit).alias("bits"))
    return (texts.withColumn("slot", slot).join(F.broadcast(table), "slot").where(F.col("bits").bitwiseAND(bit) != 0)
            .drop("slot", "bits"))


def link_classes(classes: DataFrame, docs: DataFrame) -> DataFrame:
    """(node, component) of the classes that are linked with another one."""
    entries = stage(table_keys(classes), "near-duplicates")
    pairs = stage(candidate_pairs(entries), "near-duplicates")
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    texts = _probably_wanted(docs.select(F.col("doc_id").alias("node"), "text"), wanted)
    texts = texts.join(wanted, "node").dropDuplicates(["node"])
    # An inner join, as a semi join would be planned ahead of the bit table.
    sets = stage(texts.mapInArrow(_sets, SETS), "near-duplicates")
    links = stage(confirm(pairs, sets), "near-duplicates")
    linked = components(links)
    for leaders_only in (True, False):
        rest = stage(unjoined_entries(entries, linked, sets), "near-duplicates")
        pairs = sketched_pairs(rest, table_leaders(rest), "<>") if leaders_only else sketched_pairs(rest, rest, "<")
        more = stage(confirm(stage(pairs, "near-duplicates"), sets), "near-duplicates")
        if not more.isEmpty():
            links = links.unionByName(more)
            linked = components(links)
    return linked


def duplicate_groups(docs: DataFrame) -> DataFrame:
    """Every document with the component of near duplicates it belongs to."""
    signed = stage(docs.select("doc_id", "text").mapInArrow(_signatures, SIGNATURE), "near-duplicates")
    classes = stage(signed.where("set_id is not null and doc_id is not null").groupBy("set_id")
                    .agg(F.min("doc_id").alias("node"), F.first("groups").alias("groups")), "near-duplicates")
    named = classes.select("set_id", "node").join(link_classes(classes, docs), "node", "left")
    named = named.select("set_id", F.coalesce("component", "node").alias("component"))
    return (signed.join(named, "set_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
            .withColumn("kept", F.expr("doc_id <=> component_id")))


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are near copies of each other, and which one of each group stays."""
    return duplicate_groups(read(spark, data_dir, "documents"))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """One document of every group of near duplicates; documents without an id stay."""
    surplus = duplicate_groups(docs).where("not kept").select("doc_id")
    return docs.join(surplus, "doc_id", "left_anti").select(*docs.columns)
