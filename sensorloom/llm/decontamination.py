"""Benchmark decontamination: find benchmark passages inside training documents.

The benchmark's word windows are hashed into sorted sets that every task
holds.  A task slides the same windows over each document, looks the hashes up
and compares the words of every hit, so that a hash collision never counts.

The benchmark is broadcast in parts of at most ``PART_BYTES`` of text.  Each
part is one pass over the documents, and the passes' hit ranges are merged per
document, so a benchmark of any size gives the same result.

- Words are lower-cased runs of letters and digits; punctuation does not matter.
- A null or empty document has no words, no hits and is never contaminated.
- Benchmark rows without words match nothing.  Rows without an id still mark
  words, but are not listed among the items.
- Repeated benchmark rows count as one item; repeated documents are judged alike.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorloom.llm import text as T
from sensorloom.llm.corpus import read, stage

WINDOW_WORDS = 13
#: A document is contaminated when hits cover at least one word in so many.
CONTAMINATED_ONE_IN = 20
#: Most benchmark text that one broadcast carries.
PART_BYTES = 32 << 20

HITS = "doc_id long, n_words long, hit_starts array<int>, hit_ends array<int>, items array<string>"


class Windows:
    """All word windows of a part of the benchmark, by window length.

    ``tables`` maps a length in words to the ordered window hashes with, for
    each, the item and the window's first word.
    """

    def __init__(self, ids: list[str | None], texts: list[str], words: int = WINDOW_WORDS):
        self.ids = ids
        data, bounds, hashes, (self.starts, self.ends, first) = _hashed(pa.array(texts, pa.string()))
        self.data = data
        length = np.minimum(np.diff(first), words)
        self.tables = {}
        for n in np.unique(length[length > 0]).tolist():
            grams, at, rows = T.ngrams(hashes, first, n)
            items = T.row_ids(rows)
            own = length[items] == n
            order = np.argsort(grams[own], kind="stable")
            self.tables[n] = (grams[own][order], items[own][order], at[own][order])

    def words(self, at: int, n: int) -> list[bytes]:
        return [self.data[a:b].tobytes() for a, b in zip(self.starts[at:at + n], self.ends[at:at + n], strict=True)]


def _hashed(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, tuple]:
    """Lower-cased bytes, bounds, word hashes and word spans of all rows together."""
    (_, _, data, bounds), = T.blocks(texts, size=1 << 62)
    data = T.LOWER[data]
    words = T.spans(data, bounds, T.ALPHANUMERIC)
    return data, bounds, T.span_hashes(T.prefix_hashes(data), words[0], words[1]), words


def find_hits(data: np.ndarray, bounds: np.ndarray, windows: Windows) -> tuple[np.ndarray, dict[int, tuple]]:
    """Words per row, and for rows with hits (starts, ends, items) of the windows found there."""
    data = T.LOWER[data]
    starts, ends, first = T.spans(data, bounds, T.ALPHANUMERIC)
    hashes = T.span_hashes(T.prefix_hashes(data), starts, ends)
    hits: dict[int, tuple[list, list, set]] = {}
    for n, (known, items, places) in windows.tables.items():
        grams, at, _ = T.ngrams(hashes, first, n)
        for k in np.flatnonzero(T.is_in(grams, known)):
            word = int(at[k])
            found = [data[a:b].tobytes() for a, b in zip(starts[word:word + n], ends[word:word + n], strict=True)]
            lo, hi = np.searchsorted(known, grams[k], "left"), np.searchsorted(known, grams[k], "right")
            equal = {int(items[j]) for j in range(lo, hi) if windows.words(int(places[j]), n) == found}
            if equal:
                row = int(np.searchsorted(first, word, "right")) - 1
                own = hits.setdefault(row, ([], [], set()))
                own[0].append(word - int(first[row]))
                own[1].append(word - int(first[row]) + n)
                own[2].update(equal)
    return np.diff(first), hits


def merged(starts: list[int], ends: list[int]) -> tuple[list[int], list[int]]:
    """The union of word ranges as disjoint ranges in order."""
    out: list[list[int]] = []
    for a, b in sorted(zip(starts, ends, strict=True)):
        if out and a <= out[-1][1]:
            out[-1][1] = max(out[-1][1], b)
        else:
            out.append([a, b])
    return [a for a, _ in out], [b for _, b in out]


def _scan(docs: DataFrame, windows: Windows) -> DataFrame:
    """One pass over the documents with one part of the benchmark."""
    shared = docs.sparkSession.sparkContext.broadcast(windows)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            words, starts, ends, items = [], [], [], []
            for lo, hi, data, bounds in T.blocks(batch.column("text")):
                n, hits = find_hits(data, bounds, known)
                words.append(n)
                for row in range(hi - lo):
                    a, b, found = hits.get(row, ([], [], ()))
                    a, b = merged(a, b)
                    starts.append(a)
                    ends.append(b)
                    items.append(sorted({known.ids[i] for i in found if known.ids[i] is not None}))
            if words:
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), pa.array(np.concatenate(words)), pa.array(starts, pa.list_(pa.int32())),
                     pa.array(ends, pa.list_(pa.int32())), pa.array(items, pa.list_(pa.string()))],
                    ["doc_id", "n_words", "hit_starts", "hit_ends", "items"])

    return docs.select("doc_id", "text").mapInArrow(scan, HITS)


def _merge_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pairs = [merged(a, b) for a, b in zip(batch.column("hit_starts").to_pylist(),
                                              batch.column("hit_ends").to_pylist(), strict=True)]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("n_words"), pa.array([a for a, _ in pairs], pa.list_(pa.int32())),
             pa.array([b for _, b in pairs], pa.list_(pa.int32())), batch.column("items")], batch.schema.names)


def benchmark_parts(benchmark: DataFrame, part_bytes: int = PART_BYTES) -> Iterator[Windows]:
    """The benchmark's windows in parts of bounded size, one at a time."""
    ids, texts, size = [], [], 0
    rows = benchmark.select(F.col("item_id").cast("string"), "text").where("text is not null").distinct()
    for item, text in rows.toLocalIterator():
        if texts and size + len(text.encode()) > part_bytes:
            yield Windows(ids, texts)
            ids, texts, size = [], [], 0
        ids.append(item)
        texts.append(text)
        size += len(text.encode())
    yield Windows(ids, texts or [""])


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, part_bytes: int = PART_BYTES) -> DataFrame:
    """Word ranges of every document that repeat a benchmark window, and the items they come from.

    One row for each row of ``docs``, whether or not its ``doc_id`` is null or repeated.
    A benchmark of several parts takes a pass over the documents for each, and only one part is in memory at a time.
    """
    parts = benchmark_parts(benchmark, part_bytes)
    part, following = next(parts), next(parts, None)
    if following is None:
        return _scan(docs, part)
    numbered = stage(docs.select("doc_id", "text").withColumn("row", F.monotonically_increasing_id()), "decontamination")
    rows = numbered.select(F.col("row").alias("doc_id"), "text")
    every = stage(_scan(rows, part), "decontamination")
    for part in itertools.chain([following], parts):
        every = every.unionByName(stage(_scan(rows, part).where("size(items) > 0 or size(hit_starts) > 0"), "decontamination"))
    together = every.groupBy(F.col("doc_id").alias("row")).agg(
        F.max("n_words").alias("n_words"), F.flatten(F.collect_list("hit_starts")).alias("hit_starts"),
        F.flatten(F.collect_list("hit_ends")).alias("hit_ends"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"))
    named = numbered.select("row", "doc_id").join(together, "row")
    return named.select("doc_id", "n_words", "hit_starts", "hit_ends", "items").mapInArrow(_merge_ranges, HITS)


def judge(hits: DataFrame) -> DataFrame:
    """Covered words, items and verdict of every document."""
    covered = F.aggregate(F.zip_with("hit_ends", "hit_starts", lambda b, a: (b - a).cast("long")),
                          F.lit(0).cast("long"), lambda total, n: total + n)
    return (hits.withColumn("n_hit", covered)
            .select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                    F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                    F.expr(f"n_hit > 0 and {CONTAMINATED_ONE_IN} * n_hit >= n_words").alias("contaminated"),
                    "hit_starts", "hit_ends", "items"))


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats the benchmark, and which items."""
    return judge(benchmark_hits(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark")))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that are not contaminated, unchanged; documents without an id stay."""
    bad = judge(benchmark_hits(docs, benchmark)).where("contaminated").select("doc_id").distinct()
    return docs.join(bad, "doc_id", "left_anti").select(*docs.columns)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = []
        for text, starts, ends in zip(*(batch.column(c).to_pylist() for c in ("text", "hit_starts", "hit_ends")),
                                      strict=True):
            if text is not None and starts:
                raw = text.encode()
                data = np.frombuffer(raw, np.uint8)
                word_starts, word_ends, _ = T.spans(data, np.array([0, len(data)]), T.ALPHANUMERIC)
                keep, at = [], 0
                for a, b in zip(starts, ends, strict=True):
                    keep.append(raw[at:word_starts[a]])
                    at = word_ends[b - 1]
                text = b"".join([*keep, raw[at:]]).decode()
            texts.append(text)
        at = batch.schema.get_field_index("text")
        yield batch.set_column(at, batch.schema.field("text"), pa.array(texts, batch.schema.field("text").type)).select(
            [c for c in batch.schema.names if c not in ("hit_starts", "hit_ends")])


def cut_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents with every repeated benchmark passage cut out of the text."""
    hits = benchmark_hits(docs, benchmark).where("size(hit_starts) > 0").select("doc_id", "hit_starts", "hit_ends")
    plain = docs.drop("hit_starts", "hit_ends")
    return plain.join(hits, "doc_id", "left").select(*plain.columns, "hit_starts", "hit_ends").mapInArrow(
        _cut, plain.schema)
