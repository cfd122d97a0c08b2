"""Words, lines, n-grams and their hashes for many texts at once.

Arrow hands a task its texts as one run of UTF-8 bytes with offsets.  The
helpers here work on that run with numpy, a block of about a megabyte at a
time, so the cost is a few array passes per block instead of Python code per
word.  A hash of a span never depends on where the span stands.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled together.  A longer text forms a block of its own.
BLOCK_BYTES = 1 << 20

#: ASCII white space separates words; every other byte belongs to one.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[9, 10, 11, 12, 13, 32]] = False

#: ASCII digits and letters and all bytes of non-ASCII characters belong to words.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True

#: Maps A-Z to a-z and leaves the rest.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_VALUES = np.random.default_rng(7).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n - 1) modulo 2**64; tables up to a few blocks long are kept."""
    if base in _powers and len(_powers[base]) >= n:
        return _powers[base][:n]
    table = np.full(max(n, BLOCK_BYTES + 1), base, np.uint64)
    table[0] = 1
    np.multiply.accumulate(table, out=table)
    if n <= 4 * BLOCK_BYTES:
        _powers[base] = table
    return table[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(29)
    x *= np.uint64(0xA0761D6478BD642F)
    x ^= x >> np.uint64(32)
    return x


def blocks(texts: pa.Array, size: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, bytes, offsets) of runs of rows; a null is an empty text.

    ``offsets`` has one entry more than the run has rows and starts at 0.
    """
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    if len(texts) == 0:
        return
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    offsets = np.frombuffer(texts.buffers()[1], np.int64 if wide else np.int32)
    offsets = offsets[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
    lo = 0
    while lo < len(texts):
        hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + size, "right")) - 1)
        yield lo, hi, data[offsets[lo]:offsets[hi]], offsets[lo:hi + 1] - offsets[lo]
        lo = hi


def row_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``values[bounds[i]:bounds[i + 1]]`` for every i; empty runs give 0."""
    total = np.zeros(len(values) + 1, np.float64 if values.dtype.kind == "f" else np.int64)
    np.cumsum(values, out=total[1:])
    return total[bounds[1:]] - total[bounds[:-1]]


def spans(data: np.ndarray, bounds: np.ndarray, member: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(starts, ends, first) of the maximal runs of member bytes in each row.

    Row i holds the runs ``first[i]`` up to ``first[i + 1]``; no run crosses rows.
    """
    inside = member[data]
    before = np.zeros(len(data) + 1, bool)
    before[1:] = inside
    before[bounds] = False
    after = np.zeros(len(data) + 1, bool)
    after[:-1] = inside
    after[bounds] = False
    starts = np.flatnonzero(inside & ~before[:-1])
    ends = np.flatnonzero(inside & ~after[1:]) + 1
    return starts, ends, np.searchsorted(starts, bounds)


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Running polynomial sums; ``span_hashes`` reads any span from them."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_VALUES[data] * _power_table(_BASE, len(data)), out=sums[1:])
    return sums


def prefix_hashes_of_words(words: np.ndarray) -> np.ndarray:
    """As ``prefix_hashes``, over hashed words instead of bytes."""
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * _power_table(_BASE, len(words)), out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every span, the same wherever its bytes stand."""
    return mix((sums[ends] - sums[starts]) * _power_table(_INVERSE, len(sums))[starts])


def ngrams(hashes: np.ndarray, first: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hashes, start words, first) of the n-grams of each row's words; none crosses rows."""
    count = max(0, len(hashes) - n + 1)
    whole = np.ones(len(hashes), bool)
    for k in range(1, n):
        last = first[1:] - k
        whole[last[last >= first[:-1]]] = False
    starts = np.flatnonzero(whole[:count])
    total = np.zeros(count, np.uint64)
    for k, factor in enumerate(_power_table(_BASE, n + 1)[1:]):
        total += hashes[k:k + count] * factor
    return mix(total[starts]), starts, np.searchsorted(starts, first)


def row_ids(first: np.ndarray) -> np.ndarray:
    """The row of every entry, from the rows' bounds."""
    return np.repeat(np.arange(len(first) - 1), np.diff(first))


def per_row(keys: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Keys that are equal only when both the value and the row are."""
    return mix(keys + mix(row_ids(first).astype(np.uint64) + np.uint64(1)))


def repeated(keys: np.ndarray) -> np.ndarray:
    """The distinct values that occur twice or more, in order."""
    ordered = np.sort(keys)
    return np.unique(ordered[1:][ordered[1:] == ordered[:-1]])


def is_in(keys: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """Whether each key is among the ordered values; a bit table settles most of them."""
    found = np.zeros(len(keys), bool)
    if len(ordered) and len(keys):
        bits = max(10, min(22, int(len(ordered)).bit_length() + 4))
        shift = np.uint64(64 - bits)
        table = np.zeros(1 << bits, bool)
        table[ordered >> shift] = True
        maybe = np.flatnonzero(table[keys >> shift])
        at = np.minimum(np.searchsorted(ordered, keys[maybe]), len(ordered) - 1)
        found[maybe[ordered[at] == keys[maybe]]] = True
    return found
