"""Small sources and rare languages keep their place beside large ones; all rows are made up for the test."""

from __future__ import annotations

import random

from sensorloom.llm import corpus, language, sharding


def test_small_sources_spread_over_all_shards(spark):
    corpus.prepare(spark)
    rows = spark.range(6000).selectExpr("id as doc_id", "if(id < 2000, concat('s', id), 'large') as source", "'own' as stratum",
                                        "1 as rank", "2 as total", "3 as place")
    found = sharding.assign_shards(rows, 20)
    assert found.columns == [*rows.columns, "shard", "slot"] and found.where("stratum = 'own' and rank = 1").count() == 6000
    small = {r.shard: r["count"] for r in found.where("doc_id < 2000").groupBy("shard").count().collect()}
    assert len(small) == 20 and min(small.values()) > 60 and max(small.values()) < 140


def test_a_rare_language_stays_in_the_model(spark, monkeypatch):
    corpus.prepare(spark)
    monkeypatch.setattr(language, "MAX_CONTEXTS", 300)
    draw = random.Random(2)
    large = "".join(map(chr, range(97, 123)))
    rows = [(i, "".join(draw.choice(large) for _ in range(2000)), "large") for i in range(300)]
    rows += [(1000 + i, "".join(draw.choice("ABCD ") for _ in range(100)), "rare") for i in range(4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = language.identify(docs, language.train(docs)).where("doc_id >= 1000").collect()
    assert [r.lang_pred for r in found] == ["rare"] * 4
