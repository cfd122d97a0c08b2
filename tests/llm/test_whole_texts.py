"""Results that must not depend on the length of a text, the size of the benchmark or the columns at hand."""

from __future__ import annotations

import re
import time

import pytest

from sensorloom.llm import corpus, decontamination, licenses, surrogates


def test_one_person_keeps_one_surrogate():
    # The names are made up for this test.
    text = "Mr John Smith called. Mr John left. Mr Smith and John stayed."
    new, n = surrogates.replace(text, "key", {})
    first, last = re.match(r"Mr (\w+) (\w+) called", new).groups()
    assert new == f"Mr {first} {last} called. Mr {first} left. Mr {last} and {first} stayed." and n == 5
    assert not {"John", "Smith"} & {first, last}


@pytest.mark.parametrize("text", ["a." * 500_000, "a.b@" * 250_000, "1 " * 500_000, "-" * 1_000_000 + "@1"])
def test_long_texts_take_time_in_proportion(text):
    start = time.perf_counter()
    surrogates.entities(text + "@")
    assert time.perf_counter() - start < 5


def test_many_license_places_in_one_text():
    start = time.perf_counter()
    row = licenses.scan_text("the MIT license, " * 100_000)
    assert (row["n_base"], row["first_word"], row["last_word"]) == (100_000, 1, 299_998)
    assert time.perf_counter() - start < 20


def test_entities_leave_other_columns_alone(spark):
    corpus.prepare(spark)
    docs = spark.createDataFrame([(1, "call +49 170 1234567", "mine"), (None, None, "other")], "doc_id long, text string, retries string")
    found = surrogates.with_surrogates(docs, "key").collect()
    assert {(r.doc_id, r.retries, r.n_entities) for r in found} == {(1, "mine", 1), (None, "other", 0)}


def test_benchmark_in_parts_gives_one_result_for_each_row(spark):
    corpus.prepare(spark)
    passages = [" ".join(f"w{k}x{i}" for i in range(20)) for k in range(3)]
    benchmark = spark.createDataFrame([(f"item{k}", p) for k, p in enumerate(passages)], "item_id string, text string")
    texts = [passages[0] + " and " + passages[2], passages[1], "nothing of it", None]
    rows = [(1, texts[0]), (1, texts[1]), (None, texts[0]), (None, texts[2]), (2, texts[3]), (2, texts[3])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")

    def result(part_bytes: int) -> list[str]:
        return sorted(map(str, decontamination.benchmark_hits(docs, benchmark, part_bytes).collect()))

    assert len(result(1 << 20)) == 6 and result(1 << 20) == result(10)
