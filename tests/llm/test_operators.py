"""The corpus operators on small rows made up for the tests, against plain Python versions."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from sensorloom.llm import (
    corpus, decontamination, language, licenses, line_frequency, near_duplicates, pieces, quality, sharding, substrings,
    surrogates)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def words(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("abcdefgh") for _ in range(draw.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Null, empty, blank, equal, nearly equal and very long texts."""
    corpus.prepare(spark)
    base = words(1, 120)
    texts = [None, "", " \n ", "one", base, base, base.replace(" ", "  ", 1) + " more", words(2, 200), words(3, 60_000),
             words(4, 30) + " " + base[:500] + " " + words(5, 30), "é" * 450, "ab" * 300]
    rows = [(i, t, None if i == 7 else "xx", None if i == 3 else "site", None if t is None else len(t))
            for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_quality_keeps_other_columns_and_rejects_short_texts(spark, docs, empty):
    trusted = docs.where("doc_id in (4, 7)").select("doc_id")
    judged = {r.doc_id: r for r in quality.score_documents(docs.selectExpr("*", "1 as score"),
                                                           quality.fit_ratios(docs, trusted)).collect()}
    assert judged[0].n_words == 0 and judged[0].base_failed and not judged[0].kept
    assert judged[4].n_words == 120 and judged[4].kept and judged[4].source == "site"
    assert quality.keep_good(empty, trusted).columns == docs.columns


def test_decontamination_in_parts_equals_one_pass(spark, docs, empty):
    text = docs.where("doc_id = 4").first().text
    benchmark = spark.createDataFrame([(1, " ".join(text.upper().split()[5:25])), (2, "one"), (3, None), (4, "..")],
                                      "item_id long, text string")
    whole = {r.doc_id: r for r in decontamination.judge(decontamination.benchmark_hits(docs, benchmark)).collect()}
    parts = decontamination.judge(decontamination.benchmark_hits(docs, benchmark, part_bytes=1)).collect()
    assert {r.doc_id: r[:6] for r in parts} == {k: r[:6] for k, r in whole.items()}
    assert whole[4].n_hit == 20 and whole[4].contaminated and whole[3].contaminated and not whole[8].contaminated
    assert whole[0].items_sha256 == hashlib.sha256(b"").hexdigest()
    cut = {r.doc_id: r.text for r in decontamination.cut_passages(docs, benchmark).collect()}
    assert len(cut[4].split()) == 100 and cut[0] is None
    assert decontamination.drop_contaminated(empty, benchmark).count() == 0


def test_license_rules_rank_and_suppress(spark, docs):
    found = licenses.scan_text("Under the GNU Lesser General Public License, version 3. See the MIT License!")
    assert found["labels"] == "gpl,lgpl,mit" and found["base_labels"] == "gpl,mit" and found["n_base"] == 2
    assert (found["first_word"], found["last_word"]) == (4, 11)
    assert [m[0] for m in licenses.detect(b" gnu lesser general public license ")] == ["lgpl"]
    assert licenses.scan_licenses(docs).where("score = 0").count() == docs.count()


@pytest.mark.parametrize(("line", "label"), [
    ("Licensed under CC BY-NC 4.0.", "cc-by-nc"), ("Licensed under CC BY 4.0.", "cc-by-4.0"), ("CC BY-SA 3.0", "cc-by-sa"),
    ("available under CC-BY-NC-SA-4.0", "cc-by-nc-sa"), ("CC BY-ND 4.0", "cc-by-nd"), ("CC BY-NC-ND 4.0", "cc-by-nc-nd"),
    *((f"SPDX-License-Identifier: {name}", label) for name, label in {
        "MIT": "mit", "MIT-0": "mit-0", "ISC": "isc", "Zlib": "zlib", "MPL-2.0": "mpl-2.0", "MPL-1.1": "mpl-1.1",
        "EPL-2.0": "epl-2.0", "EPL-1.0": "epl-1.0", "Apache-2.0": "apache-2.0", "AGPL-3.0-only": "agpl-3.0", "0BSD": "bsd-0-clause",
        "BSD-2-Clause": "bsd-2-clause", "BSD-3-Clause": "bsd-3-clause", "BSL-1.0": "bsl-1.0", "CC0-1.0": "cc0-1.0",
        "CDDL-1.0": "cddl-1.0", "EUPL-1.2": "eupl-1.2", "GPL-2.0-only": "gpl-2.0", "GPL-3.0-or-later": "gpl-3.0",
        "LGPL-2.1-or-later": "lgpl", "MS-PL": "ms-pl", "NCSA": "ncsa", "ODbL-1.0": "odbl-1.0", "OFL-1.1": "ofl-1.1",
        "OSL-3.0": "osl-3.0", "PostgreSQL": "postgresql", "Unlicense": "unlicense", "UPL-1.0": "upl-1.0", "WTFPL": "wtfpl",
        "Artistic-2.0": "artistic-2.0", "AFL-3.0": "afl-3.0", "ECL-2.0": "ecl-2.0", "SSPL-1.0": "sspl-1.0"}.items()),
    ("This program is free software: you can redistribute it and/or modify it", "gpl"),
    ("Unless required by applicable law or agreed to in writing, software distributed under the License", "apache-2.0"),
])
def test_license_of_a_line(line, label):
    assert licenses.scan_text(line)["labels"] == label


def test_license_identifiers_need_an_announcement():
    assert licenses.scan_text("She left MIT for a BSD course on zlib")["labels"] == ""


def brute_removed(texts: dict[int, bytes], size: int) -> dict[int, bytes]:
    seen: dict[bytes, int] = {}
    for b in texts.values():
        for k in range(len(b) - size + 1):
            seen[b[k:k + size]] = seen.get(b[k:k + size], 0) + 1
    kept = {}
    for i, b in texts.items():
        gone = bytearray(len(b))
        for k in range(len(b) - size + 1):
            if seen[b[k:k + size]] > 1:
                gone[k:k + size] = b"\1" * size
        kept[i] = bytes(x for x, g in zip(b, gone, strict=True) if not g)
    return kept


def test_repeated_strings_equal_brute_force(docs, empty):
    small = docs.where("doc_id <> 8")
    expected = brute_removed({r.doc_id: (r.text or "").encode() for r in small.collect()}, substrings.LENGTH)
    found = {r.doc_id: bytes(r.kept) for r in substrings.repeated_bytes(small).collect()}
    assert found == expected and found[4] == b"" and len(found[9]) < len(small.where("doc_id = 9").first().text)
    assert substrings.repeated_bytes(empty).count() == 0


def test_blocks_of_one_task_are_stored_apart(spark):
    corpus.prepare(spark)
    # Each text made up here is longer than a block.
    docs = spark.range(12, numPartitions=1).selectExpr("id as doc_id", "repeat(cast(id as string), 2200000) as text")
    files = substrings.lay_out(docs).groupBy(F.input_file_name()).count().collect()
    assert sum(r["count"] for r in files) == 12 and max(r["count"] for r in files) < 6


def test_cover_has_every_difference():
    assert {(a - b) % substrings.PERIOD for a in substrings.COVER for b in substrings.COVER} == set(range(substrings.PERIOD))


def test_near_duplicates_link_copies_only(docs, empty):
    found = {r.doc_id: r for r in near_duplicates.duplicate_groups(docs).collect()}
    assert [found[i].component_id for i in range(10)] == [0, 1, 2, 3, 4, 4, 4, 7, 8, 9]
    assert found[0].n_shingles == 0 and found[3].n_shingles == 1 and not found[6].kept
    assert near_duplicates.keep_one_of_each(empty).count() == 0


def test_near_duplicates_in_a_large_group_with_a_common_passage(spark):
    corpus.prepare(spark)
    passage = words(7, 64)
    rows = [(2 * i + k, f"{passage} {words(100 + i, 12)}{' more' * k}", None, None, None) for i in range(20) for k in range(2)]
    docs = spark.createDataFrame(rows, SCHEMA)
    # Equal minhash groups put all twenty clusters into the same tables.
    found = near_duplicates.link_classes(docs.selectExpr("doc_id as node", "sequence(1L, 20L) as groups"), docs).collect()
    assert {r.node: r.component for r in found} == {i: i // 2 * 2 for i in range(40)}


def test_near_duplicates_that_share_a_single_large_table(spark):
    corpus.prepare(spark)
    passage = words(7, 64)
    # Made-up texts: many more clusters than a table has leaders.
    rows = [(2 * i + k, f"{passage} {words(100 + i, 12)}{' more' * k}", None, None, None) for i in range(150) for k in range(2)]
    docs = spark.createDataFrame(rows, SCHEMA)
    groups = "transform(sequence(0L, 19L), k -> if(k in (0, 10), k, 1000 + 20 * doc_id + k)) as groups"
    found = near_duplicates.link_classes(docs.selectExpr("doc_id as node", groups), docs).collect()
    assert {r.node: r.component for r in found} == {i: i // 2 * 2 for i in range(300)}


def test_boilerplate_goes_by_share_of_the_host(spark):
    corpus.prepare(spark)
    rows = [(i, f"menu\n\nown {i}\nmenu", None, "a" if i < 20 else None, None) for i in range(25)] + [
        (30 + i, "menu" if i == 0 else f"page {i}", None, "b", None) for i in range(30)]
    found = {r.doc_id: r for r in line_frequency.drop_boilerplate(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found[3].text == "\nown 3" and found[3].n_dropped == 2
    assert found[22].text.startswith("menu") and found[30].text == "menu"


def test_boilerplate_goes_from_small_hosts(spark):
    corpus.prepare(spark)
    rows = [(i, f"own {i}\nfooter", None, "nine pages", None) for i in range(9)] + [
        (20 + i, f"page {i}\nfooter", None, "two pages", None) for i in range(2)] + [(30, "own\nfooter", None, "three pages", None)] + [
        (40 + i, f"page {i}\nfooter", None, "three pages", None) for i in range(2)]
    found = {r.doc_id: r.text for r in line_frequency.drop_boilerplate(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {i: f"own {i}" for i in range(9)} | {
        20: "page 0\nfooter", 21: "page 1\nfooter", 30: "own", 40: "page 0", 41: "page 1"}


def test_pieces_decode_whatever_is_skipped(docs):
    plain, varied = (pieces.load(pieces.default_model(), dropout=p) for p in (0.0, 0.3))
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_file=pieces.default_model())
    for text in ["", "  The thinking\n\n engine ", "漢字 🙂 \t <s> ▁", "x" * 500]:
        assert varied.decode(varied.encode(text, 1)) == text
        assert "▁" in text or plain.encode(text) == library.encode(text)
    assert varied.merge_long("segmentation", 2) == varied.merge_short("segmentation", 2)
    assert all(r.restored for r in pieces.encode_documents(docs, varied).collect())


def test_pieces_of_a_block_equal_those_of_each_text(monkeypatch):
    own = pieces.load(pieces.default_model(), dropout=0.3)
    texts = ["a  b\n\n c ", "", "\n", " ", "the engine, the engine", "漢字 🙂 \r\n▁the", words(6, 300), "x" * 200]
    spaced = [(" " + t if t else "").encode() for t in texts]
    bounds, variants = np.cumsum([0, *map(len, spaced)]), np.arange(len(texts)) % 4
    data = np.frombuffer(b"".join(spaced), np.uint8)
    expected = [own.encode(t, v) for t, v in zip(texts, variants.tolist(), strict=True)]
    for collide in (False, True):
        if collide:
            monkeypatch.setattr(pieces.T, "span_hashes", lambda sums, starts, ends: np.zeros(len(starts), np.uint64))
        ids, first, restored = pieces.encode_block(own, data, bounds, variants)
        assert [ids[a:b].tolist() for a, b in zip(first, first[1:])] == expected and restored.all()


def test_shards_match_the_mixture(spark, empty):
    corpus.prepare(spark)
    rows = spark.range(1003).selectExpr("id as doc_id", "if(id % 3 = 0, 'hot', if(id % 50 = 1, null, 'rest')) as source")
    found = sharding.assign_shards(rows, 10).collect()
    for shard in range(10):
        own = [r for r in found if r.shard == shard]
        assert sorted(r.slot for r in own) == list(range(len(own))) and len(own) in (100, 101)
        assert abs(sum(r.source == "hot" for r in own) - 33.5) < 2
    assert len(found) == 1003 and sharding.assign_shards(empty).count() == 0


def test_language_of_held_out_texts(spark, docs, empty):
    corpus.prepare(spark)
    draw = random.Random(5)
    alphabets = {"aa": "abcde ", "bb": "defgh "}
    rows = [(i, "".join(draw.choice(a) for _ in range(300)), k, None, None) for i in range(40)
            for k, a in [list(alphabets.items())[i % 2]]]
    made = spark.createDataFrame(rows, SCHEMA)
    found = language.identify(made, language.train(made.where("doc_id < 30"))).collect()
    assert all(r.lang_pred == ("aa", "bb")[r.doc_id % 2] and 0 < r.score <= 1 for r in found)
    assert language.identify(docs, language.train(empty)).where("lang_pred <> 'und'").count() == 0


def test_surrogates_are_consistent_and_distinct(spark, docs):
    """The people, numbers and addresses here are made up for the test."""
    corpus.prepare(spark)
    text = "Mrs Anna Smith (anna@mail.example.com, +1 (522) 555-0199) saw Mr Smith. Card 4111 1111 1111 1111, 10.0.0.1"
    rows = [(1, text, None, None, None), (2, "Write to ANNA@MAIL.EXAMPLE.COM", None, None, None), (3, None, None, None, None)]
    found = {r.doc_id: r for r in surrogates.with_surrogates(spark.createDataFrame(rows, SCHEMA), "key").collect()}
    assert not any(x in found[1].text for x in ("Anna", "Smith", "anna@", "555-0199", "4111", "10.0.0.1"))
    assert found[2].text.split()[-1].lower() in found[1].text and found[3].text is None
    card = found[1].text.split("Card ")[1].split(",")[0]
    assert surrogates._valid(card.replace(" ", "")) and [len(x) for x in card.split()] == [4] * 4
    names = found[1].text.split()
    assert names[2] == names[names.index("Mr") + 1].strip(".")
    assert surrogates.with_surrogates(docs, "key").where("n_entities > 0").count() == 0


def test_surrogates_cover_bare_mentions_of_a_name(spark):
    """The people here are made up for the test."""
    corpus.prepare(spark)
    text = "Smith was late. Mr John Smith called. Smith's wife and John said SMITH-like things to a smith; Smithson left."
    new = surrogates.with_surrogates(spark.createDataFrame([(1, text, None, None, None)], SCHEMA), "key").first().text
    first, last = new.split("Mr ")[1].split(" called")[0].split()
    assert new == text.replace("Smithson", "*").replace("Smith", last).replace("SMITH", last.upper()).replace(
        "John", first).replace("*", "Smithson")
