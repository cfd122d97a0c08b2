"""Groups words of the corpus that differ by one letter around their usual spelling.

Words are runs of Latin letters, counted over all texts.  Two words are near if one
inserted, deleted or replaced letter turns one into the other; one half of the word
is then the same in both.  So every word is sent to the tasks that own its halves,
and each task searches among the words that share a half only:

1. Its words, each closed by a delimiter, are indexed by the sorted rotations of
   their letters (an FM-index).  A piece of text is then an interval of ranks, and
   one step narrows it by a further letter to the left.
2. A word's right half is matched exactly, then the search goes on across the left
   half and allows one other or additional letter.
3. For the other direction, the same is done with mirrored words.

A word's form is its most frequent near word, if that is much more frequent than the
word itself; following forms to the end gives the root.

- Null and empty texts have no words.  Repeated rows count as often as they occur.
- Columns of the input other than ``text`` play no part.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorloom.llm import text as T
from sensorloom.llm.components import follow_links
from sensorloom.llm.corpus import stage

#: UTF-8 bytes of the letters A-Z, a-z and U+00C0 to U+00FF; the latter are C3 and one more byte.
LETTERS = np.zeros(256, bool)
LETTERS[[*range(65, 91), *range(97, 123), 0xC3]] = True
MIN_LETTERS, MIN_COUNT = 7, 2
#: How many times more frequent a form must be than the word.
FORM_RATIO = 10
#: Words that one task indexes on average.
INDEXED_WORDS = 50_000
#: Words that are searched together.
SEARCHED_WORDS = 20_000

DELIMITER = 10
FOUND = "word string, n_near long, form_n long, form string"


def word_spans(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(starts, ends, first) of the runs of letters of each row."""
    letter = LETTERS[data]
    letter[1:] |= data[:-1] == 0xC3
    return T.spans(letter.view(np.uint8), bounds, np.arange(256) == 1)


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The long words of each block and how often they occur there."""
    for batch in batches:
        for _, _, data, bounds in T.blocks(batch.column("text")):
            data = T.LOWER[data]
            starts, ends, _ = word_spans(data, bounds)
            letters = np.concatenate([[0], np.cumsum(data != 0xC3)])
            long = letters[ends] - letters[starts] >= MIN_LETTERS
            starts, ends = starts[long], ends[long]
            hashes = T.span_hashes(T.prefix_hashes(data), starts, ends)
            _, at, n = np.unique(hashes, return_index=True, return_counts=True)
            text = data.tobytes()
            words = [text[a:b] for a, b in zip(starts[at].tolist(), ends[at].tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array(words, pa.binary()).cast(pa.string()), pa.array(n)], ["word", "n"])


def count_words(docs: DataFrame) -> DataFrame:
    """(word, n) of the words with enough letters and occurrences."""
    counted = docs.select("text").mapInArrow(_count_batches, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= MIN_COUNT)


class Index:
    """An FM-index of distinct words; a word's number is its place in their order."""

    def __init__(self, words: list[bytes]):
        text = np.frombuffer(b"\n".join([*words, b""]), np.uint8)
        size = len(text)
        last = np.flatnonzero(text == DELIMITER)
        following = np.arange(1, size + 1)
        following[last] = np.concatenate([[0], last[:-1] + 1])
        key, at = np.zeros(size, np.uint64), np.arange(size)
        for _ in range(8):
            key = key << np.uint64(8) | text[at]
            at = following[at]
        order = np.argsort(key, kind="stable")
        starts = np.flatnonzero(np.diff(key[order], prepend=~key[order[:1]]))
        count = np.diff(starts, append=size)
        rank = np.empty(size, np.int64)
        rank[order] = np.repeat(starts, count)
        active = order[np.repeat(count, count) > 1]
        # ``at`` is eight letters ahead; doubling settles the rotations that are still equal.
        while len(active):
            ahead = rank[at[active]]
            order = np.lexsort((ahead, rank[active]))
            ahead, active = ahead[order], active[order]
            own, place = rank[active], np.arange(len(active))
            group = np.diff(own, prepend=-1) != 0
            split = group | (np.diff(ahead, prepend=-1) != 0)
            rank[active] = own + np.maximum.accumulate(place * split) - np.maximum.accumulate(place * group)
            active = active[~(split & np.append(split[1:], True))]
            at = at[at]
        #: The letter before each rotation.
        self.before = np.empty(size, np.uint8)
        self.before[rank[following]] = text
        self.letters = np.unique(text)
        #: For each letter and rank: where the rotations with the letter in front come in.
        self.moved = np.zeros((len(self.letters), size + 1), np.int32)
        for k, letter in enumerate(self.letters):
            np.cumsum(self.before == letter, out=self.moved[k, 1:])
            self.moved[k] += self.moved[k - 1, -1] if k else 0
        self.row = np.searchsorted(self.letters, np.arange(256)).clip(max=len(self.letters) - 1)
        self.n_words = len(words)

    def extend(self, letters: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The intervals of the texts with one more letter in front; an unknown letter gives an empty one."""
        row = self.row[letters]
        known = self.letters[row] == letters
        return self.moved[row, low], self.moved[row, np.where(known, high, low)]

    def letters_before(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(interval, letter) for the letters that may stand in front of each interval."""
        wide = np.flatnonzero(high - low > len(self.letters))
        count = high - low
        count[wide] = 0
        owner = np.repeat(np.arange(len(low)), count)
        rows = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count) + low[owner]
        pairs = np.append(np.unique(owner * 256 + self.before[rows]), np.add.outer(wide * 256, self.letters).ravel())
        pairs = pairs[pairs % 256 != DELIMITER]
        return pairs // 256, pairs % 256


def search(index: Index, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """(place in ``words``, number of the indexed word) of the pairs that differ by one letter left of the exact half.

    The indexed word has another letter there or one more.
    """
    text = np.frombuffer(b"".join(words), np.uint8).astype(np.int64)
    length = np.array([len(w) for w in words], np.int64)
    first = np.cumsum(length) - length
    word, left = np.arange(len(words)), length.copy()
    low, high = np.zeros(len(words), np.int64), np.full(len(words), index.n_words)
    for k in range(int((length // 2).max(initial=0))):
        more = np.flatnonzero(k < length // 2)
        left[more] -= 1
        low[more], high[more] = index.extend(text[first[more] + left[more]], low[more], high[more])

    found = []
    # Rows: word, letters left to match, interval.  ``exact`` has no error yet, ``changed`` has one.
    exact, changed = np.stack([word, left, low, high]), np.zeros((4, 0), np.int64)
    while exact.size or changed.size:
        exact = exact[:, exact[3] > exact[2]]
        word, left, low, high = exact
        some = left > 0
        following = np.where(some, text[np.minimum(first[word] + left - 1, len(text) - 1)], DELIMITER)
        owner, letters = index.letters_before(low, high)
        new_low, new_high = index.extend(letters, low[owner], high[owner])
        inserted = np.stack([word[owner], left[owner], new_low, new_high])
        replaced = inserted[:, some[owner] & (letters != following[owner])] - np.array([[0], [1], [0], [0]])
        changed = np.concatenate([changed, inserted, replaced], axis=1)

        word, left, low, high = changed
        letter = np.where(left > 0, text[np.maximum(first[word] + left - 1, 0)], DELIMITER)
        low, high = index.extend(letter, low, high)
        whole = (left == 0) & (high > low)
        found.append(np.stack([word[whole], low[whole]]))
        changed = np.stack([word, left - 1, low, high])[:, (left > 0) & (high > low)]

        word, left, low, high = exact[:, some]
        exact = np.stack([word, left - 1, *index.extend(following[some], low, high)])
    pairs = np.unique(np.concatenate([f[0] * index.n_words + f[1] for f in found])) if found else np.zeros(0, np.int64)
    return pairs // index.n_words, pairs % index.n_words


def _near_words(table: pa.Table) -> pa.Table:
    """For every word of one group: how many near words it has there, and the most frequent one."""
    mirrored = table["mirrored"][0].as_py()
    given = [w.encode("latin-1") for w in table["piece"].to_pylist()]
    counts = dict(zip(given, table["n"].to_pylist(), strict=True))
    words = sorted(counts)
    number = {w: k for k, w in enumerate(words)}
    plain = [w[::-1] for w in words] if mirrored else words
    # From best to worst: the most frequent first, then in the order of the letters.
    best = np.array(sorted(range(len(words)), key=lambda k: (-counts[words[k]], plain[k])), np.int64)
    place = np.argsort(best)

    def chosen(column: str) -> list[int]:
        return sorted({number[w] for w, yes in zip(given, table[column].to_pylist(), strict=True) if yes})

    indexed, asking = np.array(chosen("indexed"), np.int64), chosen("asks")
    index = Index([words[k] for k in indexed])
    pairs = [np.zeros((2, 0), np.int64)]
    for k in range(0, len(asking) if len(indexed) else 0, SEARCHED_WORDS):
        part = np.array(asking[k:k + SEARCHED_WORDS], np.int64)
        word, near = search(index, [words[w] for w in part])
        word, near = part[word], indexed[near]
        if mirrored:
            # Pairs that agree in the right half too were found there.
            new = [words[w][:len(words[w]) // 2] != words[v][:len(words[w]) // 2] for w, v in zip(word, near, strict=True)]
            word, near = word[new], near[new]
        longer = [len(words[v]) > len(words[w]) for w, v in zip(word, near, strict=True)]
        pairs += [np.stack([word, near]), np.stack([near, word])[:, longer]]
    word, near = np.concatenate(pairs, axis=1)
    order = np.argsort(word, kind="stable")
    word, near = word[order], near[order]
    starts = np.flatnonzero(np.diff(word, prepend=-1))
    top = best[np.minimum.reduceat(place[near], starts)] if len(starts) else starts
    return pa.table({
        "word": pa.array([plain[k].decode("latin-1") for k in word[starts]], pa.string()),
        "n_near": np.diff(starts, append=len(word)),
        "form_n": pa.array([counts[words[k]] for k in top], pa.int64()),
        "form": pa.array([plain[k].decode("latin-1") for k in top], pa.string())})


def near_words(vocabulary: DataFrame, indexed_words: int = INDEXED_WORDS) -> DataFrame:
    """(word, n_near, form_n, form) of the words that have near words; ``form`` is the most frequent of them.

    Words meet in the group of a half that they share.  A half with more words than
    a task should index is split: each of its words is indexed once, and asked everywhere.
    """
    sides = vocabulary.select("n", F.explode(F.expr(
        "array(struct(word as piece, false as mirrored), struct(reverse(word) as piece, true as mirrored))")).alias("s"))
    # A word finds near words of its own length and longer ones, and counts for those in turn.
    sizes = F.expr("explode(array_distinct(array(cast(length(piece) div 2 as int), cast((length(piece) - 1) div 2 as int))))")
    halves = (sides.select("n", "s.*").withColumn("size", sizes)
              .select("n", "piece", "mirrored", F.expr("right(piece, size)").alias("half"),
                      F.expr("size = length(piece) div 2").alias("asks")))
    halves = stage(halves, "spelling-variants")
    groups = halves.count() // indexed_words + 1
    # At most one row for every ``indexed_words`` rows of the table.
    hot = (halves.groupBy("half", "mirrored").agg(F.count("*").alias("words")).where(F.col("words") > indexed_words)
           .select("half", "mirrored", F.expr(f"cast(words div {indexed_words} + 1 as int)").alias("parts")))
    placed = halves.join(F.broadcast(hot), ["half", "mirrored"], "left")
    own = F.expr("cast(pmod(xxhash64(piece), parts) as int)")
    spread = F.expr("if(parts is null, array(0), if(asks, sequence(0, parts - 1), array(own)))")
    group = F.expr(f"if(parts is null, 2 * pmod(xxhash64(half), {groups}) + int(mirrored), "
                   "-1 - shiftrightunsigned(xxhash64(half, mirrored, part), 1))")
    sent = (placed.withColumn("own", own).withColumn("part", F.explode(spread)).withColumn("group", group)
            .withColumn("indexed", F.expr("parts is null or part = own")))
    return (sent.select("group", "piece", "mirrored", "n", "asks", "indexed").groupBy("group").applyInArrow(_near_words, FOUND)
            .groupBy("word").agg(F.sum("n_near").alias("n_near"),
                                 F.min(F.struct((-F.col("form_n")).alias("n"), "form")).alias("best"))
            .select("word", "n_near", (-F.col("best.n")).alias("form_n"), "best.form"))


def group_variants(docs: DataFrame, form_ratio: int = FORM_RATIO) -> DataFrame:
    """Every counted word with its form, the root of its forms and its number of near words."""
    vocabulary = stage(count_words(docs), "spelling-variants")
    frequent = F.col("form_n") >= form_ratio * F.col("n")
    near = stage(vocabulary.join(near_words(vocabulary), "word", "left").select(
        "word", F.when(frequent, F.col("form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(frequent, F.col("form_n")).alias("form_n")), "spelling-variants")
    tops = follow_links(near.where("form is not null").select(F.col("word").alias("node"), F.col("form").alias("parent")))
    return (near.join(tops.select(F.col("node").alias("word"), F.col("parent").alias("root")), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
