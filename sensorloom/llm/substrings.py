"""Exact removal of long repeated strings, by a difference cover of the text.

Two places of a corpus start the same 400 bytes only if they also agree at a
pair of sampled places: a difference cover modulo ``PERIOD`` holds, for any two
positions, a common offset at which both are sampled.  So the search goes
through a sample first and through the remaining positions only where needed:

1. Sort the prefixes that start at sampled places and find those that occur twice.
2. Merge in the remaining places that lie just before such a sample, sort their
   400-byte prefixes, and compare neighbours.
3. Remove every byte that a repeated prefix covers.

Prefixes are compared by 64-bit hashes, as only their equality matters here and
not their order.  The corpus is laid out in blocks of a few megabytes; a block
sends its distinct hashes, packed, to the task that owns their range and gets one
bit for each back.  So a string that is common everywhere costs one entry a block.

- Matches never reach over the end of a document; all documents count, equal ones too.
- A null text counts as empty; texts of under 400 bytes are never changed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorloom.llm import text as T
from sensorloom.llm.corpus import read, stage, stage_in_place

#: Bytes that must repeat.
LENGTH = 400
#: A perfect difference set: every difference modulo ``PERIOD`` occurs between two of its elements.
PERIOD = 133
COVER = [1, 11, 16, 40, 41, 43, 52, 60, 74, 78, 121, 128]
BLOCK_BYTES = 2 << 20
#: Hashes that one range of the hash space holds at most, on average, even if the whole text repeats.
RANGE_HASHES = 4_000_000

BLOCKS = "block long, doc_ids array<long>, ends array<long>, text binary"
PACKED = "range long, block long, hashes binary"
SHARED = "block long, range long, bits binary"


def _lay_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    block = TaskContext.get().partitionId() << 32
    for batch in batches:
        ids = batch.column("doc_id").to_pylist()
        for lo, hi, data, bounds in T.blocks(batch.column("text"), BLOCK_BYTES):
            yield pa.RecordBatch.from_arrays(
                [pa.array([block], pa.int64()), pa.array([ids[lo:hi]], pa.list_(pa.int64())),
                 pa.array([bounds[1:]], pa.list_(pa.int64())), pa.array([data.tobytes()], pa.binary())],
                ["block", "doc_ids", "ends", "text"])
            block += 1


def lay_out(docs: DataFrame) -> DataFrame:
    """The corpus in blocks, stored so that joins on ``block`` leave the text in place."""
    return stage_in_place(docs.select("doc_id", "text").mapInArrow(_lay_out, BLOCKS), "block", "substrings")


class Block:
    """One block's bytes with the hashes of its prefixes."""

    def __init__(self, text: bytes, ends: list[int]):
        self.data = np.frombuffer(text, np.uint8)
        self.bounds = np.array([0, *ends], np.int64)
        self.sums = T.prefix_hashes(self.data)
        #: Bytes from each position to the end of its document.
        self.left = np.repeat(self.bounds[1:], np.diff(self.bounds)) - np.arange(len(self.data))

    def samples(self) -> tuple[np.ndarray, np.ndarray]:
        """Sampled places and the hashes of the prefixes there that every repeat must share."""
        inside = np.arange(len(self.data)) - np.repeat(self.bounds[:-1], np.diff(self.bounds))
        chosen = np.zeros(PERIOD, bool)
        chosen[COVER] = True
        size = LENGTH - PERIOD + 1
        at = np.flatnonzero(chosen[inside % PERIOD] & (self.left >= size))
        return at, T.span_hashes(self.sums, at, at + size)

    def starts(self, sampled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places with a repeated sample ahead, within one period, and the hashes of their prefixes."""
        count = np.zeros(len(self.data) + PERIOD + 1, np.int64)
        count[sampled + 1] = 1
        np.cumsum(count, out=count)
        at = np.flatnonzero((count[PERIOD:-1] > count[:-PERIOD - 1]) & (self.left >= LENGTH))
        return at, T.span_hashes(self.sums, at, at + LENGTH)


def _ranges(ordered: np.ndarray, ranges: int) -> np.ndarray:
    """The hash range of each hash; ranges follow the order of the hashes."""
    return ((ordered >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)).astype(np.int64)


def _squeeze(hashes: np.ndarray) -> bytes:
    """The steps from one hash to the next, byte by byte: the high bytes of ordered hashes are
    nearly all zero then, so that Spark's compression of the shuffle removes them."""
    steps = np.diff(hashes, prepend=hashes.dtype.type(0))
    return np.ascontiguousarray(steps.view(np.uint8).reshape(len(steps), -1).T).tobytes()


def _unsqueeze(packed: bytes, kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    planes = np.frombuffer(packed, np.uint8).reshape(width, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view(kind).ravel(), dtype=kind)


def _pack(hashes: np.ndarray, ranges: int, kind: type) -> Iterator[tuple[int, bytes]]:
    """The distinct hashes by range, each shortened to ``kind``."""
    ordered = np.unique(hashes)
    owner = _ranges(ordered, ranges)
    cuts = np.flatnonzero(np.diff(owner, prepend=-1))
    for a, b in zip(cuts, np.append(cuts, len(ordered))[1:], strict=True):
        yield int(owner[a]), _squeeze(ordered[a:b].astype(kind))


def _repeated(hashes: np.ndarray, ranges: int, shared: list[dict] | None) -> np.ndarray:
    """Which hashes occur twice in the block, or in another block as the ``shared`` bits say."""
    ordered, places, count = np.unique(hashes, return_inverse=True, return_counts=True)
    twice = count > 1
    if shared:
        owner = _ranges(ordered, ranges)
        for row in shared:
            a, b = np.searchsorted(owner, [row["range"], row["range"] + 1])
            twice[a:b] |= np.unpackbits(np.frombuffer(row["bits"], np.uint8), count=b - a).astype(bool)
    return twice[places]


def _find_shared(kind: type):
    """For all packed hashes of one range: the bits of those that several blocks have."""

    def compare(table: pa.Table) -> pa.Table:
        own = [_unsqueeze(x.as_py(), kind) for x in table.column("hashes")]
        twice = T.repeated(np.concatenate(own))
        rows = []
        for k, hashes in enumerate(own):
            at = np.minimum(np.searchsorted(twice, hashes), max(len(twice) - 1, 0))
            found = twice[at] == hashes if len(twice) else np.zeros(len(hashes), bool)
            if found.any():
                rows.append((k, np.packbits(found).tobytes()))
        some = table.take(pa.array([k for k, _ in rows], pa.int64()))
        return pa.table([some["block"], some["range"], pa.array([b for _, b in rows], pa.binary())], ["block", "range", "bits"])

    return compare


def _with_bits(blocks: DataFrame, **shared: DataFrame) -> DataFrame:
    """Give every block its own bits; only they are shuffled."""
    for name, rows in shared.items():
        together = rows.groupBy("block").agg(F.collect_list(F.struct("range", "bits")).alias(name))
        blocks = blocks.join(together.hint("shuffle_hash"), "block", "left")
    return blocks


def repeated_bytes(docs: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) of every document; ``kept`` holds the remaining bytes."""
    blocks = lay_out(docs)
    size = blocks.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    few = size * len(COVER) // PERIOD // RANGE_HASHES + 1
    many = size // RANGE_HASHES + 1

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, Block]]:
        for batch in batches:
            for k in range(len(batch)):
                row = batch.slice(k, 1).to_pylist()[0]
                yield row, Block(row["text"], row["ends"])

    def packed(row: dict, hashes: np.ndarray, ranges: int, kind: type) -> pa.RecordBatch:
        found = list(_pack(hashes, ranges, kind))
        return pa.RecordBatch.from_arrays(
            [pa.array([r for r, _ in found], pa.int64()), pa.array([row["block"]] * len(found), pa.int64()),
             pa.array([h for _, h in found], pa.binary())], ["range", "block", "hashes"])

    def send_samples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, block in rows(batches):
            yield packed(row, block.samples()[1], few, np.uint32)

    def candidates(row: dict, block: Block) -> tuple[np.ndarray, np.ndarray]:
        at, hashes = block.samples()
        return block.starts(at[_repeated(hashes, few, row["samples"])])

    def send_starts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, block in rows(batches):
            yield packed(row, candidates(row, block)[1], many, np.uint64)

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, block in rows(batches):
            at, hashes = candidates(row, block)
            change = np.zeros(len(block.data) + 1, np.int64)
            at = at[_repeated(hashes, many, row["starts"])]
            change[at] += 1
            change[at + LENGTH] -= 1
            covered = np.cumsum(change)[:-1] > 0
            first = T.spans(covered.view(np.uint8), block.bounds, np.arange(256) == 1)[2]
            kept = [block.data[a:b][~covered[a:b]].tobytes() for a, b in zip(block.bounds, block.bounds[1:])]
            yield pa.RecordBatch.from_arrays(
                [pa.array(row["doc_ids"], pa.int64()), pa.array(np.diff(block.bounds)),
                 pa.array(T.row_sums(covered, block.bounds)), pa.array(np.diff(first)), pa.array(kept, pa.binary())],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    samples = stage(blocks.mapInArrow(send_samples, PACKED).groupBy("range")
                    .applyInArrow(_find_shared(np.uint32), SHARED), "substrings")
    starts = stage(_with_bits(blocks, samples=samples).mapInArrow(send_starts, PACKED).groupBy("range")
                   .applyInArrow(_find_shared(np.uint64), SHARED), "substrings")
    return _with_bits(blocks, samples=samples, starts=starts).mapInArrow(
        remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def repeated_string_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats elsewhere, and what remains: its checksum and its text.

    A character that a removal cuts in half shows as U+FFFD in the text; the checksum is that of the bytes.
    """
    found = repeated_bytes(read(spark, data_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"),
                        F.make_valid_utf8(F.col("kept").cast("string")).alias("text"))
