"""Periodic runs against a search that tries every period at every word; all texts are made up for the test."""

from __future__ import annotations

import random

import pytest

from sensorloom.llm import corpus, periodic_runs

SCHEMA = "doc_id long, text string, runs string, start string"


def brute_runs(words: list[str]) -> list[tuple[int, int, int]]:
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        for at in range(period, len(words) + 1):
            if at == len(words) or words[at] != words[at - period]:
                if at - start >= max(24, 3 * period):
                    # A smaller period of the same stretch came first.
                    found.setdefault((start, at - start), period)
                start = at - period + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def collapsed(words: list[str]) -> str:
    dropped = {k for start, length, period in brute_runs(words) for k in range(start + period, start + length)}
    return " ".join(w for k, w in enumerate(words) if k not in dropped)


def made_texts() -> list[str | None]:
    draw = random.Random(3)
    texts = [None, "", " \t\n ", "a", "a " * 23, "a " * 24, " x y  z\n" * 9, "a " * 3000, ("ab " * 7 + "cd ") * 40]
    for _ in range(150):
        words = []
        while len(words) < draw.choice([30, 100, 300]):
            part = [draw.choice("abc"[:draw.randint(1, 3)]) for _ in range(draw.randint(1, 12))]
            words += (part * draw.choice([1, 1, 3, 4, 9]))[:draw.randint(5, 80)]
        texts.append(draw.choice([" ", "\n", "  "]).join(words))
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    corpus.prepare(spark)
    return spark.createDataFrame([(i, t, "own", "own") for i, t in enumerate(made_texts())] + [(3, "a", None, None)], SCHEMA)


def test_runs_equal_brute_force(docs):
    found = periodic_runs.collapse_runs(docs)
    assert found.columns == ["doc_id", "text", "start", "runs"]
    for row, text in zip(sorted(found.collect(), key=lambda r: r.doc_id), [*made_texts()[:4], "a", *made_texts()[4:]],
                         strict=True):
        words = (text or "").replace("\n", " ").replace("\t", " ").split(" ")
        words = [w for w in words if w]
        assert [tuple(r) for r in row.runs] == brute_runs(words)
        assert row.text == (None if text is None else collapsed(words))


def test_report_names_the_run_with_most_periods(spark, docs):
    report = {r.doc_id: r for r in periodic_runs.run_report(docs).collect()}
    assert report[0].n_runs == 0 and report[0].start is None and report[4].n_runs == 0
    assert (report[5].start, report[5].length, report[5].period, report[5].exponent_milli) == (0, 24, 1, 24000)
    assert periodic_runs.run_report(docs.limit(0)).count() == 0
