"""Spelling variants against a comparison of all pairs; the words are made up for the test."""

from __future__ import annotations

import collections
import random
import re

import pytest

from sensorloom.llm import corpus, spelling_variants


def near(a: str, b: str) -> bool:
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:k] + long[k + 1:] == short for k in range(len(long)))


def made_texts() -> list[str | None]:
    draw = random.Random(8)
    letters = "abcé"
    words = ["".join(draw.choice(letters) for _ in range(draw.randint(5, 10))) for _ in range(60)]
    words += ["aaaaaaa", "aaaaaaaa", "aaaaaaaaa", "a" * 300, "a" * 301, "Ünlängst", "ünlängst", "ÜNLÄNGST"]
    texts: list[str | None] = [None, "", "12 , ."]
    for k, word in enumerate(words):
        at = draw.randrange(len(word))
        other = draw.choice([word[:at] + word[at + 1:], word[:at] + "b" + word[at:], word[:at] + "c" + word[at + 1:]])
        texts.append(" ".join([word] * draw.choice([1, 2, 30, 400])) + ", " + "-".join([other.upper() if k % 2 else other] * 3))
    return texts


def expected(texts: list[str | None]) -> dict[str, tuple]:
    count: collections.Counter = collections.Counter()
    for text in texts:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            count[re.sub("[A-Z]", lambda m: m[0].lower(), run)] += 1
    words = {w: n for w, n in count.items() if len(w) >= 7 and n >= 2}
    found = {}
    for w, n in words.items():
        others = sorted((-words[v], v) for v in words if near(w, v))
        form = others[0][1] if others and -others[0][0] >= 10 * n else None
        found[w] = (form, n, len(others), words[form] if form else None)
    return found


@pytest.mark.parametrize("indexed_words", [100_000, 12])
def test_near_words_equal_all_pairs(spark, indexed_words):
    corpus.prepare(spark)
    docs = spark.createDataFrame([(t, "x") for t in made_texts()], "text string, form string")
    words = expected(made_texts())
    vocabulary = spelling_variants.count_words(docs)
    found = {r.word: r for r in spelling_variants.near_words(vocabulary, indexed_words).collect()}
    assert {w: r.n_near for w, r in found.items()} == {w: v[2] for w, v in words.items() if v[2]}
    assert all(found[w].form == v[0] for w, v in words.items() if v[0])


def test_roots_follow_the_forms(spark):
    corpus.prepare(spark)
    docs = spark.createDataFrame([(t, "x") for t in made_texts()], "text string, form string")
    words = expected(made_texts())
    found = {r.word: r for r in spelling_variants.group_variants(docs).collect()}
    assert {w: (r.form, r.n, r.n_near, r.form_n) for w, r in found.items()} == words
    for w, r in found.items():
        while words[w][0]:
            w = words[w][0]
        assert r.root == w
    assert spelling_variants.group_variants(docs.limit(0)).count() == 0
