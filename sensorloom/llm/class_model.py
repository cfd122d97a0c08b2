"""Scores texts by a language model over word classes.

The model predicts each token from the class of the one before: the probability of
the next class, times that of the word within its class.  Frequent words are dealt to
classes by exchange clustering: a word moves to the class in which it makes the
sequence of classes most probable.  Less frequent words then join the class that suits
them best by the same measure.  Only words seen too rarely to tell share one class, unknown
ones included.  A unigram model smooths the result.

How the work is spread:

1. Texts are stored in blocks as numbers of their distinct words.  Each block sends its
   words and their counts in the training texts, packed, to the tasks that own their
   ranges of hashes, and gets the counts over all blocks back.
2. Pairs of frequent words that follow each other are counted over all training texts.
3. In each sweep, Spark adds up in which classes each word's neighbours are.  Tasks move
   the words they hold, each with its own copy of the table of classes, whose size is
   fixed; the moves meet in the next sweep.
4. The classes of the frequent words are sent to every task.  As each makes up a fixed share
   of the corpus, their number is bounded.
5. The other words can be any number, so they stay with the tasks that own their ranges of
   hashes.  Each block sends in which classes their neighbours are and gets their classes back.
6. Every block is scored with the classes of its own words.

- Tokens are runs of characters other than ASCII white space with A-Z in lower case,
  and one end of text.  A null text counts as empty: its only token is the end.
- Without training texts every token has probability 1.
- Repeated rows are scored one by one; input columns other than those named are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorloom.llm import text as T
from sensorloom.llm.corpus import read, stage, stage_in_place

#: The end of a text, as a word's hash.
END = 0x5EED
#: Classes: 0 for the end, 1 for words with too few occurrences to choose a class, the others for all other words.
CLASSES = 64
OTHERS = 1
#: Where a neighbour of a word is: in a class before it, in a class after it, or the word itself.
PLACES = 2 * CLASSES + 1
#: From so many occurrences the neighbours of a word tell enough to choose its class.
OCCURRENCES = 20
#: Words that make up this share of all tokens, 100,000 at most, shape the classes; the others join them.
FREQUENT_SHARE = 1 / 100_000
SWEEPS = 3
BLOCK_BYTES = 4 << 20
#: Entries of the blocks' word lists that one task adds up on average.
RANGE_WORDS = 2_000_000
#: Share of the class model in the mixture with the unigram model.
CLASS_SHARE = 0.95

BLOCKS = "block long, doc_ids array<long>, trained array<boolean>, ends array<int>, words array<long>, tokens binary"
SCORES = "doc_id long, n_tokens long, n_known long, base_score double, score double"


def _encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of texts, each as places in a list of the block's distinct words."""
    block = TaskContext.get().partitionId() << 32
    for batch in batches:
        for lo, hi, *_ in T.blocks(batch.column("text"), BLOCK_BYTES):
            rows, hashes, sizes = batch.slice(lo, hi - lo), [], []
            for _, _, data, bounds in T.blocks(rows.column("text")):
                data = T.LOWER[data]
                starts, ends, first = T.spans(data, bounds, T.NOT_SPACE)
                hashes.append(np.insert(T.span_hashes(T.prefix_hashes(data), starts, ends), first[1:], np.uint64(END)))
                sizes.append(np.diff(first) + 1)
            words, tokens = np.unique(np.concatenate(hashes), return_inverse=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array([block], pa.int64()),
                 *(pa.array([rows.column(c).to_pylist()], pa.list_(kind))
                   for c, kind in (("doc_id", pa.int64()), ("trained", pa.bool_()))),
                 pa.array([np.cumsum(np.concatenate(sizes))], pa.list_(pa.int32())),
                 pa.array([words.view(np.int64)], pa.list_(pa.int64())), pa.array([tokens.astype(np.int32).tobytes()])],
                ["block", "doc_ids", "trained", "ends", "words", "tokens"])
            block += 1


def short(words: np.ndarray) -> np.ndarray:
    """32 bits of each hash name a frequent word among its like; few share a name, and those share a class."""
    return (words.view(np.uint64) >> np.uint64(32)).astype(np.int64)


class Block:
    """The tokens of one block; ``counts`` holds how often each distinct word occurs in training."""

    def __init__(self, row: dict[str, pa.Scalar]):
        self.doc_ids = row["doc_ids"].values
        self.ends = row["ends"].values.to_numpy()
        self.words = row["words"].values.to_numpy()
        self.tokens = np.frombuffer(row["tokens"].as_buffer(), np.int32)
        self.sizes = np.diff(self.ends, prepend=0)
        self.trained = np.repeat(row["trained"].values.to_numpy(zero_copy_only=False).astype(bool), self.sizes)
        self.number = row["block"].as_py()
        if "counts" in row:
            totals = self._lent(row["counts"], "total", np.int64)
            self.counts = np.concatenate(totals)
            #: Where each range of hashes begins and the last one ends.
            self.cuts = np.cumsum([0, *map(len, totals)])
        if "joined" in row:
            self.joined = np.concatenate(self._lent(row["joined"], "classes", np.uint8))
        #: The token before each one; a text starts after the end of another.
        self.before = np.concatenate([np.flatnonzero(self.words == END), self.tokens[:-1]])

    @staticmethod
    def _lent(rows: pa.Scalar, name: str, kind: type) -> list[np.ndarray]:
        return [np.frombuffer(r[name], kind) for r in sorted(rows.values.to_pylist(), key=lambda r: r["range"])]

    def joining(self, frequent: int) -> np.ndarray:
        """Which words join the classes of the frequent ones."""
        return (self.counts >= OCCURRENCES) & (self.counts < frequent) & (self.words != END)

    def classes(self, chosen: np.ndarray, frequent: int) -> np.ndarray:
        """The class of every word; ``chosen`` has the names of frequent words, in order, and their classes."""
        keys, values = np.append(chosen, [[1 << 32, OTHERS]], axis=0).T
        at = np.searchsorted(keys, short(self.words))
        classes = np.where((keys[at] == short(self.words)) & (self.counts >= frequent), values[at], OTHERS)
        classes[self.words == END] = 0
        if hasattr(self, "joined"):
            classes[self.joining(frequent)] = self.joined
        return classes


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
    for batch in batches:
        for k in range(len(batch)):
            yield Block({name: column[k] for name, column in zip(batch.schema.names, batch.columns, strict=True)})


def _lend(blocks: DataFrame, name: str, values: DataFrame) -> DataFrame:
    """Give every block its rows of ``values``; only they are shuffled."""
    columns = [c for c in values.columns if c != "block"]
    together = values.groupBy("block").agg(F.collect_list(F.struct(*columns)).alias(name))
    return blocks.join(together.hint("shuffle_hash"), "block", "left")


def _add_up(table: pa.Table) -> pa.Table:
    """For the blocks' words in one range of hashes: their counts over all blocks."""
    words = table["words"].combine_chunks()
    ends = np.cumsum(np.diff(words.offsets.to_numpy()))
    places = np.unique(words.flatten().to_numpy(), return_inverse=True)[1]
    total = np.bincount(places, table["n"].combine_chunks().flatten().to_numpy()).astype(np.int64)
    # The range's own totals stand in its first row.
    first = np.arange(len(table)) == 0
    return pa.table({
        "block": table["block"], "range": table["range"],
        "total": pa.array([t.tobytes() for t in np.split(total[places], ends[:-1])], pa.binary()),
        "n_words": first * np.count_nonzero(total), "n_tokens": first * total.sum()})


def count_words(blocks: DataFrame) -> tuple[DataFrame, int, int]:
    """The training counts of every block's words, the number of trained words and that of trained tokens."""
    listed = blocks.agg(F.sum(F.size("words"))).first()[0] or 0
    ranges = listed // RANGE_WORDS + 1
    bounds = np.array([(k << 64) // ranges for k in range(1, ranges)], np.uint64)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            n = np.bincount(block.tokens[block.trained], minlength=len(block.words)).astype(np.int32)
            cuts = np.concatenate([[0], np.searchsorted(block.words.view(np.uint64), bounds), [len(n)]]).astype(np.int32)
            yield pa.RecordBatch.from_pydict({
                "range": pa.array(range(ranges), pa.int32()), "block": pa.array([block.number] * ranges, pa.int64()),
                "words": pa.ListArray.from_arrays(cuts, pa.array(block.words)), "n": pa.ListArray.from_arrays(cuts, pa.array(n))})

    totals = stage(blocks.mapInArrow(send, "range int, block long, words array<long>, n array<int>").groupBy("range")
                   .applyInArrow(_add_up, "block long, range int, total binary, n_words long, n_tokens long"), "class-model")
    n_words, n_tokens = totals.agg(F.coalesce(F.sum("n_words"), F.lit(0)), F.coalesce(F.sum("n_tokens"), F.lit(0))).first()
    return totals.select("block", "range", "total"), n_words, n_tokens


def count_pairs(counted: DataFrame, frequent: int) -> DataFrame:
    """(a, b, n): how often one word follows another; 0 stands for all words with fewer occurrences than ``frequent``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            name = np.where(block.counts >= frequent, short(block.words), 0)
            name[block.words == END] = END
            pairs, n = np.unique((name[block.before] << 32 | name[block.tokens])[block.trained], return_counts=True)
            yield pa.RecordBatch.from_pydict({"pair": pairs, "n": n})

    pairs = counted.mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    return pairs.select(F.expr("shiftrightunsigned(pair, 32)").alias("a"), F.expr("pair & 4294967295").alias("b"), "n")


def _entropy(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1))


def _exchange(table: np.ndarray, own: int, before: np.ndarray, after: np.ndarray, itself: int, empty: bool = True) -> int:
    """Move one word to its best class; ``table`` counts which class follows which and is kept up to date.

    ``before`` and ``after`` count the classes around the word, ``itself`` its pairs with itself.
    Without ``empty`` the word only moves to a class that holds others, and stays if there is none.
    """
    table[:, own] -= before
    table[own] -= after
    table[own, own] -= itself
    rows, columns = table.sum(axis=1), table.sum(axis=0)
    gain = (_entropy(table + before[:, None]) - _entropy(table)).sum(axis=0)
    gain += (_entropy(table + after) - _entropy(table)).sum(axis=1)
    # Pairs within the new class get both additions at once.
    same, entering, leaving = np.diag(table), before, after
    gain += (_entropy(same + entering + leaving + itself) - _entropy(same + entering) - _entropy(same + leaving)
             + _entropy(same))
    gain -= _entropy(rows + after.sum() + itself) - _entropy(rows)
    gain -= _entropy(columns + before.sum() + itself) - _entropy(columns)
    gain[:OTHERS + 1] = -np.inf
    if not empty:
        gain[rows + columns == 0] = -np.inf
    best = int(np.argmax(gain)) if gain.max() > -np.inf else own
    table[:, best] += before
    table[best] += after
    table[best, best] += itself
    return best


def class_table(pairs: DataFrame, classes: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """The pairs with the classes of both words, and how often each class follows each."""
    tagged = pairs
    for side in ("a", "b"):
        own = classes.select(F.col("word").alias(side), F.col("value").alias(f"class_{side}"))
        tagged = tagged.join(own, side, "left").withColumn(
            f"class_{side}", F.coalesce(f"class_{side}", F.when(F.col(side) == END, 0).otherwise(OTHERS)))
    table = np.zeros((CLASSES, CLASSES))
    for a, b, n in tagged.groupBy("class_a", "class_b").agg(F.sum("n")).collect():
        table[a, b] = n
    return tagged, table


def cluster(pairs: DataFrame, sweeps: int = SWEEPS) -> tuple[DataFrame, np.ndarray]:
    """(word, value) with the class of every frequent word, and the table of classes."""
    words = pairs.select(F.explode(F.array("a", "b")).alias("word")).where(f"word not in (0, {END})").distinct()
    first = F.expr(f"cast({OTHERS + 1} + pmod(xxhash64(word), {CLASSES - OTHERS - 1}) as int)")
    classes = stage(words.select("word", first.alias("value")), "class-model")
    for _ in range(sweeps):
        tagged, table = class_table(pairs, classes)

        def move(batches: Iterator[pa.RecordBatch], table: np.ndarray = table) -> Iterator[pa.RecordBatch]:
            table = table.copy()
            for batch in batches:
                moved = []
                for own, near in zip(batch.column("own").to_pylist(), batch.column("near"), strict=True):
                    around = np.zeros(PLACES)
                    around[near.values.field("place").to_numpy()] = near.values.field("n").to_numpy()
                    moved.append(_exchange(table, own, around[:CLASSES], around[CLASSES:-1], around[-1]))
                yield pa.RecordBatch.from_arrays([batch.column("word"), pa.array(moved, pa.int32())], ["word", "value"])

        sides = F.explode(F.expr(
            f"if(a = b, array(struct(a as word, class_a as own, {2 * CLASSES} as place)), array("
            f"struct(b as word, class_b as own, class_a as place), struct(a as word, class_a as own, class_b + {CLASSES} as place)))"))
        around = (tagged.select(sides.alias("s"), "n").select("s.*", "n").where(f"own > {OTHERS}")
                  .groupBy("word", "place").agg(F.sum("n").alias("n"), F.first("own").alias("own"))
                  .groupBy("word").agg(F.collect_list(F.struct("place", "n")).alias("near"), F.first("own").alias("own")))
        classes = stage(around.mapInArrow(move, "word long, value int"), "class-model")
    return classes, class_table(pairs, classes)[1]


def join_classes(counted: DataFrame, frequent: int, chosen: Broadcast, table: np.ndarray) -> tuple[DataFrame, int]:
    """The class of every word that is neither frequent nor too rare, for each block, and the number of these words.

    A word's class depends on its own neighbours and on ``table`` only, not on other words that join.
    """
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            classes, joining = block.classes(chosen.value, frequent), block.joining(frequent)
            number = np.cumsum(joining) - 1
            a, b = block.before[block.trained], block.tokens[block.trained]
            itself = a == b
            around = [number[w[own]] * PLACES + place[own] for w, place, own in (
                (b, classes[a], joining[b] & ~itself), (a, CLASSES + classes[b], joining[a] & ~itself),
                (a, np.full(len(a), 2 * CLASSES), joining[a] & itself))]
            near, n = np.unique(np.concatenate(around), return_counts=True)
            # Words are numbered anew in each range.
            first = np.concatenate([[0], np.cumsum(joining)])[block.cuts]
            cuts = np.searchsorted(near, first * PLACES)
            near -= np.repeat(first[:-1] * PLACES, np.diff(cuts))
            ranges = len(first) - 1
            yield pa.RecordBatch.from_pydict({
                "range": pa.array(range(ranges), pa.int32()), "block": pa.array([block.number] * ranges, pa.int64()),
                "words": pa.ListArray.from_arrays(first.astype(np.int32), pa.array(block.words[joining])),
                "near": pa.ListArray.from_arrays(cuts.astype(np.int32), pa.array(near.astype(np.int32))),
                "n": pa.ListArray.from_arrays(cuts.astype(np.int32), pa.array(n.astype(np.int32)))})

    def choose(rows: pa.Table) -> pa.Table:
        words, near, n = (rows[c].combine_chunks() for c in ("words", "near", "n"))
        ends = np.cumsum(np.diff(words.offsets.to_numpy()))
        distinct, places = np.unique(words.flatten().to_numpy(), return_inverse=True)
        start = np.repeat(np.concatenate([[0], ends[:-1]]), np.diff(near.offsets.to_numpy()))
        word, place = np.divmod(near.flatten().to_numpy(), PLACES)
        near, at = np.unique(places[start + word] * PLACES + place, return_inverse=True)
        n = np.bincount(at, n.flatten().to_numpy())
        cuts = np.searchsorted(near, np.arange(len(distinct) + 1) * PLACES)
        best = np.empty(len(distinct), np.uint8)
        for k, (lo, hi) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
            around = np.zeros(PLACES)
            around[near[lo:hi] % PLACES] = n[lo:hi]
            best[k] = _exchange(table.copy(), OTHERS, around[:CLASSES], around[CLASSES:-1], around[-1], empty=False)
        return pa.table({"block": rows["block"], "range": rows["range"],
                         "classes": pa.array([c.tobytes() for c in np.split(best[places], ends[:-1])], pa.binary()),
                         "n_words": (np.arange(len(rows)) == 0) * np.count_nonzero(best != OTHERS)})

    joined = stage(counted.mapInArrow(send, "range int, block long, words array<long>, near array<int>, n array<int>")
                   .groupBy("range").applyInArrow(choose, "block long, range int, classes binary, n_words long"), "class-model")
    return joined.select("block", "range", "classes"), joined.agg(F.coalesce(F.sum("n_words"), F.lit(0))).first()[0]


def follow_table(classed: DataFrame, frequent: int, chosen: Broadcast) -> np.ndarray:
    """How often each class follows each, with the classes of all words."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CLASSES * CLASSES, np.int64)
        for block in _blocks(batches):
            classes = block.classes(chosen.value, frequent)
            pairs = classes[block.before] * CLASSES + classes[block.tokens]
            total += np.bincount(pairs[block.trained], minlength=len(total))
        pair = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"pair": pair, "n": total[pair]})

    table = np.zeros(CLASSES * CLASSES)
    for pair, n in classed.mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n")).collect():
        table[pair] = n
    return table.reshape(CLASSES, CLASSES)


def score_texts(docs: DataFrame, trained: Column) -> DataFrame:
    """(doc_id, n_tokens, n_known, train_tokens, base_score, score) of every text, as base-10 logarithms.

    The model learns from the rows for which ``trained`` holds.  ``base_score`` is that
    of a unigram model with one added occurrence for every word.
    """
    marked = docs.select("doc_id", "text", F.coalesce(trained, F.lit(False)).alias("trained"))
    blocks = stage_in_place(marked.mapInArrow(_encode, BLOCKS), "block", "class-model")
    counts, n_words, n_all = count_words(blocks)
    counted = _lend(blocks, "counts", counts)
    frequent = max(OCCURRENCES, int(n_all * FREQUENT_SHARE))
    classes, table = cluster(stage(count_pairs(counted, frequent), "class-model"))
    chosen = np.array([tuple(r) for r in classes.select("word", "value").orderBy("word").collect()], np.int64).reshape(-1, 2)
    shared = docs.sparkSession.sparkContext.broadcast(chosen)
    joined, n_joined = join_classes(counted, frequent, shared, table)
    classed = _lend(counted, "joined", joined)
    table = follow_table(classed, frequent, shared)
    # How often the words of each class occur, and how many the class of all others has.
    total = table.sum(axis=0)
    n_others = n_words - len(chosen) - n_joined - 1
    follows = table + total / max(n_all, 1)
    follows /= np.maximum(follows.sum(axis=1, keepdims=True), 1e-300)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            classes = block.classes(shared.value, frequent)
            other = classes == OTHERS
            unigram = (block.counts + 1) / (n_all + n_words + 1)
            within = (block.counts + other) / np.maximum(total[classes] + other * (n_others + 1), 1)
            chance = follows[classes[block.before], classes[block.tokens]] * within[block.tokens]
            mixed = np.log10(CLASS_SHARE * chance + (1 - CLASS_SHARE) * unigram[block.tokens])
            bounds = np.concatenate([[0], block.ends])
            yield pa.RecordBatch.from_arrays(
                [block.doc_ids, pa.array(block.sizes.astype(np.int64)), pa.array(T.row_sums(block.counts[block.tokens] > 0, bounds)),
                 pa.array(T.row_sums(np.log10(unigram)[block.tokens], bounds)), pa.array(T.row_sums(mixed, bounds))],
                ["doc_id", "n_tokens", "n_known", "base_score", "score"])

    scored = classed.mapInArrow(score, SCORES)
    return scored.select("doc_id", "n_tokens", "n_known", F.lit(n_all).cast("long").alias("train_tokens"), "base_score", "score")


def score_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How probable every document is, by a model that six sevenths of the documents train."""
    fold = F.crc32(F.col("doc_id").cast("string")) % 7
    docs = read(spark, data_dir, "documents")
    scored = score_texts(docs, fold != 2)
    return scored.select("doc_id", (fold == 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
