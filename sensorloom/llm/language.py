"""Language identification by prediction by partial matching.

Every language gets a context tree over bytes: how often each byte followed
each context of up to ``ORDER`` bytes.  The probability of a byte comes from the
longest context seen with it; each step down to a shorter context costs the
escape probability of the longer one (distinct followers against all
followers).  The frozen trees give every text an exact code length in bits
under every language, and the language with the shortest code wins.

The trees of all languages share one set of contexts, so scoring is two array
look-ups a byte: from the preceding bytes to the longest known context, and
from there to the cost of the next byte in every language.

- A null text, or one without a letter, is ``und`` with score 0.
- Languages with equal code lengths: the first in alphabetical order wins.
- Without any training text every answer is ``und``.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorloom.llm import text as T
from sensorloom.llm.corpus import read

ORDER = 3
#: Size of the frozen model: so many of the most frequent contexts of full length are kept.
MAX_CONTEXTS = 20_000
#: One document in so many is held out from training.
FOLDS = 5
UNKNOWN = "und"


def _grams(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each byte with the ``ORDER`` bytes before it, packed in one number; zeros stand before a text."""
    packed = T.LOWER[data].astype(np.uint32)
    low = packed.copy()
    starts = bounds[:-1][np.diff(bounds) > 0]
    for k in range(1, ORDER + 1):
        before = np.zeros(len(low), np.uint32)
        before[k:] = low[:-k]
        for j in range(k):
            at = starts + j
            before[at[at < len(low)]] = 0
        packed |= before << np.uint32(8 * k)
    return packed, bounds


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of every byte and context by language, for one task."""
    counts: dict[str, pd.Series] = {}
    for batch in batches:
        langs = np.asarray(batch.column("lang").to_pylist(), object)
        for lo, hi, data, bounds in T.blocks(batch.column("text"), 8 * T.BLOCK_BYTES):
            grams, _ = _grams(data, bounds)
            owner = np.repeat(langs[lo:hi], np.diff(bounds))
            for lang in set(langs[lo:hi]):
                found, n = np.unique(grams[owner == lang], return_counts=True)
                new = pd.Series(n, found)
                counts[lang] = new.add(counts[lang], fill_value=0) if lang in counts else new
    for lang, n in counts.items():
        yield pa.RecordBatch.from_pydict({"lang": [lang] * len(n), "gram": n.index.to_numpy(np.int64),
                                          "n": n.to_numpy(np.int64)})


class Model(NamedTuple):
    """``symbol`` numbers the known bytes, ``context`` finds the longest known context of three symbols,
    ``bits[context, symbol]`` holds the cost of a byte in every language."""

    langs: list[str]
    symbol: np.ndarray
    context: np.ndarray
    bits: np.ndarray


def freeze(counts: pd.DataFrame) -> Model:
    """Turn (lang, gram, n) counts into the tables that scoring reads."""
    langs = sorted(counts["lang"].unique())
    gram = counts["gram"].to_numpy(np.int64)
    parts = np.stack([gram >> (8 * k) & 255 for k in range(ORDER + 1)], 1)
    known = np.unique(parts)
    symbol = np.full(256, len(known), np.int64)
    symbol[known] = np.arange(len(known))
    width = len(known) + 1
    parts = symbol[parts]
    lang = np.searchsorted(langs, counts["lang"].to_numpy(str))
    n = counts["n"].to_numpy(np.float64)
    # Order -1: every byte value is equally likely.
    bits = np.full((1, width, len(langs)), 1 / 256)
    context = np.zeros(1, np.int64)
    for order in range(ORDER + 1):
        code = np.zeros(len(parts), np.int64)
        for k in range(order, 0, -1):
            code = code * width + parts[:, k]
        # Each language has the same say in which contexts are kept, however much text it has.
        weight = np.bincount(code, n / np.bincount(lang, n)[lang])
        nodes = np.flatnonzero(weight)
        if len(nodes) > MAX_CONTEXTS:
            nodes = np.sort(nodes[np.argsort(-weight[nodes], kind="stable")[:MAX_CONTEXTS]])
        at = np.full(width ** order, -1, np.int64)
        at[nodes] = np.arange(len(nodes))
        own = at[code] >= 0
        seen = np.zeros((len(nodes), width, len(langs)))
        np.add.at(seen, (at[code[own]], parts[own, 0], lang[own]), n[own])
        shorter = context[nodes % width ** max(order - 1, 0)]
        total, distinct = seen.sum(1, keepdims=True), (seen > 0).sum(1, keepdims=True)
        escape = np.where(total > 0, distinct / np.maximum(total + distinct, 1), 1.0)
        chance = np.where(seen > 0, seen / np.maximum(total + distinct, 1), escape * bits[shorter])
        # Contexts that are not kept fall back to the next shorter one.
        every = np.arange(width ** order)
        context = np.where(at >= 0, at + len(bits), context[every % width ** max(order - 1, 0)])
        bits = np.concatenate([bits, chance])
    return Model(langs, symbol, context.astype(np.int32), -np.log2(bits).astype(np.float32))


def train(docs: DataFrame) -> Model | None:
    """Count all texts of known language on the cluster and freeze the trees; None without any."""
    known = docs.where("lang is not null and length(text) > 0").select("lang", "text")
    counts = (known.mapInArrow(_count, "lang string, gram long, n long").groupBy("lang", "gram")
              .agg(F.sum("n").alias("n")))
    # The model's size bounds what comes to the driver: whole contexts, those with the largest shares of their languages first.
    context = F.shiftright("gram", 8)
    total = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    kept = (counts.join(total, "lang").groupBy(context.alias("context")).agg(F.sum(F.col("n") / F.col("total")).alias("weight"))
            .orderBy(F.desc("weight"), "context").limit(4 * MAX_CONTEXTS))
    frame = counts.withColumn("context", context).join(F.broadcast(kept), "context").select("lang", "gram", "n").toPandas()
    return freeze(frame) if len(frame) else None


def code_lengths(data: np.ndarray, bounds: np.ndarray, model: Model) -> np.ndarray:
    """Bits that each row takes under each language."""
    grams, _ = _grams(data, bounds)
    width = model.bits.shape[1]
    at = np.zeros(len(grams), np.int64)
    for k in range(ORDER, 0, -1):
        at = at * width + model.symbol[grams >> np.uint32(8 * k) & np.uint32(255)]
    cost = model.bits[model.context[at], model.symbol[grams & np.uint32(255)]]
    return np.stack([T.row_sums(cost[:, k].astype(np.float64), bounds) for k in range(len(model.langs))], 1)


def has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


def identify(docs: DataFrame, model: Model | None) -> DataFrame:
    """(doc_id, lang_pred, score) of every document; the score is the winner's share of the languages' odds."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            langs, scores = [], []
            for lo, hi, data, bounds in T.blocks(batch.column("text")) if known else ():
                bits = code_lengths(data, bounds, known)
                best = bits.argmin(1)
                odds = np.exp2(np.maximum(bits.min(1, keepdims=True) - bits, -1000))
                langs += [known.langs[k] for k in best]
                scores += (1 / odds.sum(1)).tolist()
            found = [known is not None and has_letter(t.as_py()) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"),
                 pa.array([langs[i] if ok else UNKNOWN for i, ok in enumerate(found)], pa.string()),
                 pa.array([scores[i] if ok else 0.0 for i, ok in enumerate(found)], pa.float64())],
                ["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(predict, "doc_id long, lang_pred string, score double")


def held_out() -> Column:
    """Whether a document is kept from training, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS == 0


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, from trees trained on the documents that are not held out."""
    docs = read(spark, data_dir, "documents")
    model = train(docs.where(~held_out()))
    return identify(docs, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
