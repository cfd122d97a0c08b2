"""The class language model against plain counts, on texts made up for the test."""

from __future__ import annotations

import collections
import math
import random

import pytest
from pyspark.sql import functions as F

from sensorloom.llm import class_model, corpus

SCHEMA = "doc_id long, text string, score string"
NOUNS, VERBS = [f"noun{i}" for i in range(12)], [f"verb{i}" for i in range(12)]


def made_texts() -> list[str | None]:
    """Nouns and verbs take turns, so that classes tell more than single words."""
    draw = random.Random(4)
    texts: list[str | None] = [None, "", " \t", "Noun1", "unheard words"]
    for _ in range(600):
        texts.append(" ".join(draw.choice((NOUNS, VERBS)[k % 2]).upper() for k in range(draw.randint(2, 60))))
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    corpus.prepare(spark)
    return spark.createDataFrame([(i, t, "own") for i, t in enumerate(made_texts())], SCHEMA)


def test_base_score_equals_plain_counts(docs):
    tokens = [[*(t or "").lower().split(), None] for t in made_texts()]
    count = collections.Counter(t for i, own in enumerate(tokens) if i % 3 for t in own)
    n, v = sum(count.values()), len(count)
    for row in class_model.score_texts(docs, F.col("doc_id") % 3 != 0).collect():
        own = tokens[row.doc_id]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(own), sum(t in count for t in own), n)
        assert row.base_score == pytest.approx(sum(math.log10((count[t] + 1) / (n + v + 1)) for t in own))


def test_classes_predict_held_out_texts_better(docs):
    held_out = class_model.score_texts(docs, F.col("doc_id") % 3 != 0).where("doc_id % 3 = 0 and n_tokens > 5").collect()
    gain = sum(r.score - r.base_score for r in held_out) / sum(r.n_tokens for r in held_out)
    # Knowing whether a noun or a verb comes next saves up to log10(2) a token.
    assert 0.8 * math.log10(2) < gain <= 1.1 * math.log10(2)


def test_less_frequent_words_join_the_classes(spark, monkeypatch):
    corpus.prepare(spark)
    monkeypatch.setattr(class_model, "FREQUENT_SHARE", 1 / 50)
    # Made-up texts in which one word in ten is a rarer noun or verb; the last texts hold no others.
    draw = random.Random(5)
    things, acts = [f"thing{i}" for i in range(12)], [f"act{i}" for i in range(12)]
    texts = [" ".join(draw.choice(((NOUNS, VERBS), (things, acts))[k >= 600 or draw.random() < 0.1][i % 2]) for i in range(30))
             for k in range(620)]
    docs = spark.createDataFrame([(k, t, None) for k, t in enumerate(texts)], SCHEMA)
    asked = class_model.score_texts(docs, F.col("doc_id") < 600).where("doc_id >= 600").collect()
    gain = sum(r.score - r.base_score for r in asked) / sum(r.n_tokens for r in asked)
    assert 0.8 * math.log10(2) < gain <= 1.1 * math.log10(2)


def test_chances_of_short_texts_stay_below_one(spark, docs):
    texts = ["", "never seen", *NOUNS, *VERBS]
    asked = spark.createDataFrame([(1000 + i, t, None) for i, t in enumerate(texts)], SCHEMA)
    scored = class_model.score_texts(docs.unionByName(asked), F.col("doc_id") < 1000)
    assert sum(10 ** r.score for r in scored.where("doc_id >= 1000").collect()) < 1


def test_without_training_or_rows(docs):
    assert class_model.score_texts(docs.limit(0), F.lit(True)).count() == 0
    assert all(r.base_score == 0 and r.n_known == 0 for r in class_model.score_texts(docs, F.lit(None)).collect())


def test_blocks_get_only_their_own_counts(spark):
    corpus.prepare(spark)
    # Made-up texts, each longer than a block.
    docs = spark.range(6, numPartitions=1).selectExpr("id as doc_id", "repeat(concat('w', id, ' '), 1500000) as text", "true as trained")
    blocks = corpus.stage_in_place(docs.mapInArrow(class_model._encode, class_model.BLOCKS), "block", "class-model")
    lent = class_model._lend(blocks, "counts", class_model.count_words(blocks)[0])
    assert [r.n for r in lent.select(F.size("counts").alias("n")).collect()] == [1] * 6
    assert lent.select("block").distinct().count() == 6
    assert "Exchange" not in blocks.groupBy("block").count()._jdf.queryExecution().executedPlan().toString()
