"""Passages that repeat the same words over and over: detection and collapse.

A run is a stretch of words in which every word equals the one ``period`` words
before it, and which no neighbouring word extends.  Runs of at least
``MIN_LENGTH`` words and ``MIN_POWER`` periods count.  Such a run has at least
``SEED`` words in common with itself one period later, so only places whose next
``SEED`` words occur again in the same text can start one.

Those places are sorted by the text that follows them, and the number of words
that neighbours have in common is measured.  Then classes of places are united by
falling numbers of common words, as Kruskal's algorithm takes edges, each class
keeping its places in order.  Two places that become next to each other in a class
just then have exactly that many words in common; if these reach over two periods,
they are the first two periods of a run.  Every run is found once, with its
smallest period.

- Words are runs of characters other than ASCII white space; runs never cross texts.
- A null text stays null and has no runs; an empty or blank one has no runs either.
- Repeated rows are handled one by one.  An input column ``runs`` is replaced.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from sensorloom.llm import text as T

MIN_LENGTH, MIN_POWER = 24, 3
#: Words that the shortest run has in common with itself one period later.
SEED = MIN_LENGTH - MIN_LENGTH // MIN_POWER

RUNS = ArrayType(StructType([StructField(name, LongType()) for name in ("start", "length", "period")]))


def _sorted_places(words: np.ndarray, places: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The places ordered by the words that follow them; ``end`` is where each place's text ends.

    Prefix doubling: the order by twice as many words follows from a place's own
    rank and that of the place where the second half starts.  A text that ends comes first.
    """
    rank = np.zeros(len(words), np.int64)
    rank[places] = np.unique(words[places], return_inverse=True)[1]
    ends = np.zeros(len(words), np.int64)
    ends[places] = end
    # Equal ranks are told apart by number of places, so that a rank leaves room for its whole group.
    rank[places] = np.searchsorted(np.sort(rank[places]), rank[places])
    size, active = 1, places
    while len(active):
        ahead = active + size
        ahead = np.where(ahead < ends[active], rank[np.minimum(ahead, len(words) - 1)], -1)
        order = np.lexsort((ahead, rank[active]))
        ahead, active = ahead[order], active[order]
        own, at = rank[active], np.arange(len(active))
        group = np.diff(own, prepend=-1) != 0
        split = group | (np.diff(ahead, prepend=-2) != 0)
        rank[active] = own + np.maximum.accumulate(at * split) - np.maximum.accumulate(at * group)
        active = active[~(split & np.append(split[1:], True))]
        size *= 2
    return places[np.argsort(rank[places])]


def _common_words(left: np.ndarray, right: np.ndarray, room: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """How many words, up to ``room``, follow both places alike: a binary search over hashes of spans."""
    low, high = np.zeros(len(left), np.int64), room.copy()
    while (low < high).any():
        middle = (low + high + 1) // 2
        same = T.span_hashes(sums, left, left + middle) == T.span_hashes(sums, right, right + middle)
        low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
    return low


def _unite(places: list[int], common: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """(start, period, common words) of the pairs that become adjacent and reach over two periods.

    ``common[k]`` is the number of words that places k and k + 1 have in common.
    """
    owner = list(range(len(places)))
    members: dict[int, list[int]] = {}

    def find(k: int) -> int:
        while owner[k] != k:
            owner[k] = owner[owner[k]]
            k = owner[k]
        return k

    edges = np.flatnonzero(common >= SEED)
    edges = edges[np.argsort(-common[edges], kind="stable")]
    for k, words in zip(edges.tolist(), common[edges].tolist(), strict=True):
        a, b = find(k), find(k + 1)
        large, small = members.pop(a, None) or [places[a]], members.pop(b, None) or [places[b]]
        if len(large) < len(small):
            a, b, large, small = b, a, small, large
        owner[b], members[a] = a, large
        for place in small:
            insort(large, place)
        moved = set(small)
        for place in small:
            at = bisect_left(large, place)
            if at and large[at - 1] not in moved and words >= (MIN_POWER - 1) * (place - large[at - 1]):
                yield large[at - 1], place - large[at - 1], words
            if at + 1 < len(large) and large[at + 1] not in moved and words >= (MIN_POWER - 1) * (large[at + 1] - place):
                yield place, large[at + 1] - place, words


def find_runs(words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One row (start, length, period) a run, ordered by start and period; ``words`` are hashes.

    Text i holds the words ``first[i]`` up to ``first[i + 1]``; starts count from the first word of all.
    """
    grams, places, first_gram = T.ngrams(words, first, SEED)
    grams = T.per_row(grams, first_gram)
    rows = np.unique(T.row_ids(first_gram)[T.is_in(grams, T.repeated(grams))])
    if not len(rows):
        return np.zeros((0, 3), np.int64)
    owner = T.row_ids(first)
    places = np.flatnonzero(np.isin(owner, rows))
    places = _sorted_places(T.per_row(words, first), places, first[owner[places] + 1])
    end = first[owner[places] + 1]
    left, right = places[:-1], places[1:]
    room = np.where(end[:-1] == end[1:], end[1:] - np.maximum(left, right), 0)
    common = np.append(_common_words(left, right, room, T.prefix_hashes_of_words(words)), 0)
    close = common >= SEED
    close[1:] |= close[:-1]
    found = np.array(list(_unite(places[close].tolist(), common[close])), np.int64).reshape(-1, 3)
    start, period, length = found[:, 0], found[:, 1], found[:, 2] + found[:, 1]
    opens = np.isin(start, first) | (words[start - 1] != words[start + period - 1])
    found = np.column_stack([start, length, period])[opens & (length >= MIN_LENGTH)]
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def _collapse(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, bytes, np.ndarray]:
    """(runs, first run, text, bounds) of the rows of a block, each run cut down to its first period."""
    starts, ends, first = T.spans(data, bounds, T.NOT_SPACE)
    runs = find_runs(T.span_hashes(T.prefix_hashes(data), starts, ends), first)
    change = np.zeros(len(starts) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    kept = np.flatnonzero(np.cumsum(change)[:-1] == 0)
    # One space follows each kept word but the last of its text.
    gaps = ends[kept[:-1]][np.diff(np.searchsorted(first, kept, "right")) == 0]
    edge = np.zeros(len(data) + 1, np.int64)
    edge[starts[kept]] = 1
    edge[ends[kept]] -= 1
    inside = np.cumsum(edge)[:-1] > 0
    inside[gaps] = True
    data = data.copy()
    data[gaps] = 32
    first_run = np.searchsorted(runs[:, 0], first)
    runs[:, 0] -= np.repeat(first[:-1], np.diff(first_run))
    return runs, first_run, data[inside].tobytes(), np.concatenate([[0], np.cumsum(inside)])[bounds]


def collapse_runs(docs: DataFrame) -> DataFrame:
    """``docs`` with ``text`` as single-spaced words, every run cut down to its first period, and ``runs`` added."""
    docs = docs.drop("runs")
    names = [*docs.columns, "runs"]

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, data, bounds in T.blocks(batch.column("text")):
                runs, first, text, ends = _collapse(data, bounds)
                part = batch.slice(lo, hi - lo)
                texts = pa.StringArray.from_buffers(
                    hi - lo, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(text))
                texts = pc.if_else(part.column("text").is_valid(), texts, pa.scalar(None, pa.string()))
                fields = pa.StructArray.from_arrays([pa.array(c) for c in runs.T.copy()], ["start", "length", "period"])
                columns = [texts if n == "text" else c for n, c in zip(part.schema.names, part.columns, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [*columns, pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), fields)], names)

    return docs.mapInArrow(collapse, StructType(docs.schema.fields[:]).add("runs", RUNS))


def run_report(docs: DataFrame) -> DataFrame:
    """The runs of every document: their number, the one with most periods, and checksums of runs and remaining text."""
    listed = F.expr("array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\\n')), '')")
    top = F.expr("reduce(runs, runs[0], (best, r) -> if(r.length * best.period > best.length * r.period, r, best))")
    found = collapse_runs(docs.select("doc_id", "text")).withColumn("top", F.when(F.size("runs") > 0, top))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "top.start", "top.length", "top.period",
        F.expr("1000 * top.length div top.period").alias("exponent_milli"), F.sha2(listed, 256).alias("runs_sha256"),
        F.sha2(F.coalesce("text", F.lit("")), 256).alias("collapsed_sha256"))
