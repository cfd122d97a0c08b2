"""Quality rules: does a document read like the trusted part of the corpus?

Every text is turned into hashed word unigrams and bigrams.  Two multinomials
over the hash buckets are estimated: one from documents trusted to be good,
one from the whole corpus.  A document's score is the log-likelihood ratio of
the two, divided by its number of n-grams, so that long and short texts share
one threshold.  A few plain rules (length, repetition) apply before the score.

- A null or empty text, or one of white space, has no words and is rejected.
- Without trusted documents every score is 0 and only the plain rules decide.
- Repeated rows are judged one by one and all get the same verdict.
- Columns of the input other than the id and the text play no part.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sensorloom.llm import text as T
from sensorloom.llm.corpus import read

#: Hash buckets of the n-gram multinomials.
BUCKETS = 1 << 14
#: At most so many trusted documents fit the target multinomial; all documents count for the corpus.
TRUSTED_DOCUMENTS = 20_000
#: Mean log-likelihood ratio (nats an n-gram) below which a document is rejected.
MIN_SCORE = -0.06
#: Weight, in n-grams, of the corpus distribution in the target's estimate.
PRIOR_NGRAMS = 100_000.0

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True
_STARTS_CHARACTER = (np.arange(256) & 0xC0) != 0x80
_ANY = np.ones(256, bool)
_ANY[10] = False

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _buckets(data: np.ndarray, bounds: np.ndarray) -> tuple[tuple, np.ndarray, np.ndarray]:
    """The words' spans and hashes, and for unigrams and bigrams (buckets, first)."""
    starts, ends, first = T.spans(data, bounds, T.NOT_SPACE)
    sums = T.prefix_hashes(data)
    words = T.span_hashes(sums, starts, ends)
    pairs, _, first_pair = T.ngrams(words, first, 2)
    shift = np.uint64(64 - BUCKETS.bit_length() + 1)
    grams = [((words >> shift).astype(np.int64), first), ((pairs >> shift).astype(np.int64), first_pair)]
    return (starts, first, sums, words), grams


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The task's n-gram counts by bucket: one row a bucket, whatever the task reads."""
    corpus, target = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, np.int64)
    for batch in batches:
        trusted = np.asarray(batch.column("trusted").to_numpy(zero_copy_only=False), bool)
        for lo, hi, data, bounds in T.blocks(batch.column("text")):
            for buckets, first in _buckets(data, bounds)[1]:
                corpus += np.bincount(buckets, minlength=BUCKETS)
                own = buckets[np.repeat(trusted[lo:hi], np.diff(first))]
                target += np.bincount(own, minlength=BUCKETS)
    some = np.flatnonzero(corpus)
    yield pa.RecordBatch.from_pydict({"bucket": some, "corpus": corpus[some], "target": target[some]})


def fit_ratios(docs: DataFrame, trusted: DataFrame, max_trusted: int = TRUSTED_DOCUMENTS) -> np.ndarray:
    """Log-likelihood ratio of each hash bucket: trusted target against whole corpus.

    ``trusted`` names good documents by ``doc_id``; at most ``max_trusted`` of
    them are used, picked by a hash of the id.  The result has a fixed size.
    """
    chosen = (trusted.select("doc_id").where("doc_id is not null").distinct()
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_trusted).withColumn("trusted", F.lit(True)))
    marked = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id", "left")
              .select("text", F.coalesce("trusted", F.lit(False)).alias("trusted")))
    counted = (marked.mapInArrow(_count_batches, "bucket long, corpus long, target long")
               .groupBy("bucket").agg(F.sum("corpus").alias("corpus"), F.sum("target").alias("target")).toPandas())
    corpus, target = np.full(BUCKETS, 0.5), np.zeros(BUCKETS)
    corpus[counted["bucket"]] += counted["corpus"]
    target[counted["bucket"]] = counted["target"]
    if not target.sum():
        return np.zeros(BUCKETS, np.float32)
    share = corpus / corpus.sum()
    return np.log((target + PRIOR_NGRAMS * share) / (target.sum() + PRIOR_NGRAMS) / share).astype(np.float32)


def measure(data: np.ndarray, bounds: np.ndarray, ratios: np.ndarray) -> dict[str, np.ndarray]:
    """The rule counts and the score of every row of a block."""
    (starts, first, sums, words), grams = _buckets(data, bounds)
    line_starts, line_ends, first_line = T.spans(data, bounds, _ANY)
    worded = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    first_line = np.concatenate([[0], np.cumsum(worded)])[first_line]
    lines = T.per_row(T.span_hashes(sums, line_starts[worded], line_ends[worded]), first_line)
    again = np.ones(len(lines), bool)
    again[np.unique(lines, return_index=True)[1]] = False

    triples, at, first_triple = T.ngrams(words, first, 3)
    triples = T.per_row(triples, first_triple)
    found = at[T.is_in(triples, T.repeated(triples))]
    covered = np.zeros(len(words), bool)
    for k in range(3):
        covered[found + k] = True

    total = sum(T.row_sums(ratios[buckets].astype(np.float64), at) for buckets, at in grams)
    count = sum(np.diff(at) for _, at in grams)
    return {
        "n_words": np.diff(first),
        "word_chars": T.row_sums((_STARTS_CHARACTER & T.NOT_SPACE)[data], bounds),
        "n_symbols": T.row_sums(SYMBOLS[data], bounds),
        "n_dup_lines": T.row_sums(again, first_line),
        "n_repeat_words": T.row_sums(covered, first),
        "score": total / np.maximum(count, 1),
    }


def score_documents(docs: DataFrame, ratios: np.ndarray, min_score: float = MIN_SCORE) -> DataFrame:
    """Every row of ``docs`` with its counts, score and verdict; other columns are kept.

    Input columns named like a result column are replaced.
    """
    results = [*COUNTS, "score", "base_failed", "kept"]
    docs = docs.drop(*results)
    shared = docs.sparkSession.sparkContext.broadcast(ratios)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [measure(data, bounds, shared.value) for _, _, data, bounds in T.blocks(batch.column("text"))]
            if parts:
                found = {k: np.concatenate([p[k] for p in parts]) for k in parts[0]}
                n = found["n_words"]
                found["base_failed"] = (n < MIN_WORDS) | (100 * found["n_repeat_words"] > MAX_REPEATED_PERCENT * n)
                found["kept"] = ~found["base_failed"] & (found["score"] >= min_score)
                columns = [*batch.columns, *(pa.array(found[k]) for k in results)]
                yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, *results])

    schema = StructType(docs.schema.fields[:])
    for name in results:
        schema.add(name, "double" if name == "score" else "long" if name in COUNTS else "boolean")
    return docs.mapInArrow(judge, schema)


def trusted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids of the documents that people labelled as good."""
    return read(spark, data_dir, "labels").where("quality = 1").select("doc_id")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule counts, score and verdict of every document."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    ratios = fit_ratios(docs, trusted_documents(spark, data_dir))
    return score_documents(docs, ratios).drop("text")


def keep_good(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """The documents that pass the rules, with their own columns only."""
    judged = score_documents(docs, fit_ratios(docs, trusted))
    return judged.where("kept").select(*docs.columns)
