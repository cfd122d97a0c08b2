"""License scan: ordered signature rules over normalised words.

Every license has a few names.  Crossed with the ways in which texts refer to a
license (tag, address, grant, mention) they give several hundred regular
expressions; sentences typical of license texts add a few more.  A rule runs
only where its keyword occurs.  Rules have priorities, and a match that lies
inside the place of a better one is suppressed, so "GNU Lesser General Public
License" is not also reported as the GPL by its last words.

Besides the rules, three plain phrases are always counted and labelled.

- Words are lower-cased runs of letters and digits.
- A null text counts as empty: no words, no places, empty labels, score 0.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from sensorloom.llm.corpus import read

#: Phrases that are counted wherever their words stand next to each other.
PHRASES = {b"mit license": "mit", b"apache license": "apache", b"general public license": "gpl"}

#: Label, keyword (part of every text that the expression matches), and the names it goes by, as expressions over lower-case words.
NAMES = [
    ("agpl-3.0", "affero", "(?:gnu )?affero general public license"),
    ("agpl-3.0", "agpl", "(?:gnu )?agpl(?: ?v?3)?(?: 0)?(?: only| or later)?"),
    ("apache-1.1", "apache", "apache(?: software)? license (?:version )?1 1|apache 1 1"),
    ("apache-2.0", "apache", "apache(?: software)? license (?:version |v)?2(?: 0)?|apache 2(?: 0)?"),
    ("artistic-2.0", "artistic", "artistic license(?: 2 0)?|artistic 2 0"),
    ("bsd-2-clause", "bsd", "(?:simplified|2 clause|two clause|freebsd) bsd(?: license)?|bsd 2 clause(?: license)?"),
    ("bsd-3-clause", "bsd", "(?:new|modified|revised|3 clause|three clause) bsd(?: license)?|bsd 3 clause(?: license)?"),
    ("bsd", "bsd", "bsd(?: style)? license"),
    ("bsl-1.0", "boost", "boost software license(?: 1 0| version 1 0)?"),
    ("cc-by-4.0", "commons", "creative commons attribution(?: 4 0)?(?: international)?(?: license)?"),
    ("cc-by-nc", "commons", "creative commons attribution non ?commercial(?: license)?"),
    ("cc-by-nd", "commons", "creative commons attribution no ?deriv(?:ative|ate|ative work)?s(?: license)?"),
    ("cc-by-sa", "commons", "creative commons attribution share ?alike(?: [34] 0)?(?: license)?"),
    ("cc0-1.0", "cc0", "cc0(?: 1 0)?(?: universal)?"),
    ("cddl-1.0", "distribution", "common development and distribution license(?: 1 0)?"),
    ("cecill", "cecill", "cecill(?: [bc])?(?: license)?"),
    ("cpl-1.0", "common", "common public license(?: version)?(?: 1 0)?"),
    ("ecl-2.0", "educational", "educational community license(?: version)?(?: 2 0)?"),
    ("epl-1.0", "eclipse", "eclipse public license (?:version |v )?1 0"),
    ("epl-2.0", "eclipse", "eclipse public license(?: version| v)?(?: 2 0)?"),
    ("eupl-1.2", "european", "european union public licen[cs]e(?: 1 2)?"),
    ("gfdl", "documentation", "(?:gnu )?free documentation license"),
    ("gpl-2.0", "general", "(?:gnu )?general public license(?: as published by the free software foundation)?"
                           "(?: either)? (?:version |v)2"),
    ("gpl-3.0", "general", "(?:gnu )?general public license(?: as published by the free software foundation)?"
                           "(?: either)? (?:version |v)3"),
    ("gpl", "general", "(?:gnu )?general public license"),
    ("gpl", "gpl", "(?:gnu )?gpl(?: ?v?[123])?"),
    ("isc", "isc", "isc license"),
    ("lgpl", "lesser", "(?:gnu )?lesser general public license(?: version)?(?: 2 1| 3)?"),
    ("lgpl", "library", "(?:gnu )?library general public license"),
    ("lgpl", "lgpl", "(?:gnu )?lgpl(?: ?v?[23])?(?: 1)?"),
    ("lppl", "latex", "latex project public license"),
    ("mit", "mit", "(?:the )?mit(?: x11| expat)? license"),
    ("mpl-1.1", "mozilla", "mozilla public license (?:version |v )?1 1"),
    ("mpl-2.0", "mozilla", "mozilla public license(?: version| v)?(?: 2 0)?"),
    ("ms-pl", "microsoft", "microsoft public license"),
    ("ms-rl", "microsoft", "microsoft reciprocal license"),
    ("ncsa", "ncsa", "(?:university of illinois )?ncsa(?: open source)? license"),
    ("odbl-1.0", "database", "open database license"),
    ("ofl-1.1", "font", "(?:sil )?open font license(?: version)?(?: 1 1)?"),
    ("osl-3.0", "open", "open software license(?: version| v)?(?: 3 0)?"),
    ("php-3.01", "php", "php license(?: version)?(?: 3 01)?"),
    ("postgresql", "postgresql", "postgresql license"),
    ("psf-2.0", "python", "python software foundation license(?: version 2)?"),
    ("unlicense", "unlicense", "unlicense"),
    ("upl-1.0", "universal", "universal permissive license(?: 1 0)?"),
    ("w3c", "w3c", "w3c software(?: notice)?(?: and)? license"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("zlib", "zlib", "zlib(?: libpng)? license"),
    ("zpl-2.1", "zope", "zope public license(?: version)?(?: 2 1)?"),
    # Further licenses, and abbreviations that mean nothing but a license.
    ("afl-3.0", "academic", "academic free license(?: version| v)?(?: 3 0)?"),
    ("afl-3.0", " afl ", "afl 3 0"),
    ("apsl-2.0", "apple", "apple public source license(?: version)?(?: 2 0)?"),
    ("apsl-2.0", " apsl ", "apsl 2 0"),
    ("blueoak-1.0.0", "blue", "blue ?oak model license(?: 1 0 0)?|blueoak 1 0 0"),
    ("bsd-0-clause", "bsd", "0bsd|zero clause bsd(?: license)?|bsd zero clause(?: license)?"),
    ("bsd-4-clause", "bsd", "(?:original|4 clause|four clause) bsd(?: license)?|bsd 4 clause(?: license)?"),
    ("bsl-1.0", " bsl ", "bsl 1 0"),
    ("busl-1.1", "business", "business source license(?: version)?(?: 1 1)?"),
    ("busl-1.1", " busl ", "busl 1 1"),
    ("cc-by", " cc by ", "cc by [123] [05]"),
    ("cc-by-4.0", " cc by ", "cc by 4 0"),
    ("cc-by-nc", " cc by nc ", "cc by nc(?: [1-4] [05])?"),
    ("cc-by-nc-nd", " cc by nc nd ", "cc by nc nd(?: [1-4] [05])?"),
    ("cc-by-nc-nd", "commons", "creative commons attribution non ?commercial no ?deriv(?:ative|ate|ative work)?s(?: license)?"),
    ("cc-by-nc-sa", " cc by nc sa ", "cc by nc sa(?: [1-4] [05])?"),
    ("cc-by-nc-sa", "commons", "creative commons attribution non ?commercial share ?alike(?: license)?"),
    ("cc-by-nd", " cc by nd ", "cc by nd(?: [1-4] [05])?"),
    ("cc-by-sa", " cc by sa ", "cc by sa(?: [1-4] [05])?"),
    ("cddl-1.0", " cddl ", "cddl(?: 1 [01])?"),
    ("cpl-1.0", " cpl ", "cpl 1 0"),
    ("ecl-2.0", " ecl ", "ecl 2 0"),
    ("epl-1.0", " epl ", "epl v?1 0"),
    ("epl-2.0", " epl ", "epl 2 0"),
    ("eupl-1.2", " eupl ", "eupl(?: v?1 [12])?"),
    ("gfdl", "gfdl", "(?:gnu )?gfdl(?: 1 [123])?(?: only| or later)?"),
    ("gpl-2.0", " gpl ", "(?:gnu )?gpl 2 0(?: only| or later)?"),
    ("gpl-3.0", " gpl ", "(?:gnu )?gpl 3 0(?: only| or later)?"),
    ("lgpl", " lgpl ", "(?:gnu )?lgpl [23] [01](?: only| or later)?"),
    ("lppl", " lppl ", "lppl(?: 1 [0-3]c?)?"),
    ("mit-0", "mit", "mit 0|mit no attribution(?: license)?"),
    ("mpl-1.1", " mpl ", "mpl 1 1"),
    ("mpl-2.0", " mpl ", "mpl 2 0"),
    ("ms-pl", " ms pl ", "ms pl"),
    ("ms-rl", " ms rl ", "ms rl"),
    ("mulan-2.0", "mulan", "mulan ?psl(?: v?2)?(?: 0)?|mulan permissive software license(?: v2)?"),
    ("odbl-1.0", "odbl", "odbl(?: v?1 0)?"),
    ("odc-by-1.0", "odc", "odc by(?: v?1 0)?"),
    ("ofl-1.1", " ofl ", "(?:sil )?ofl(?: 1 1)?"),
    ("osl-3.0", " osl ", "osl 3 0"),
    ("psf-2.0", " psf ", "psf(?: license| 2 0)"),
    ("sspl-1.0", "server", "server side public license(?: version| v)?(?: 1)?"),
    ("sspl-1.0", "sspl", "sspl(?: 1 0)?"),
    ("upl-1.0", " upl ", "upl 1 0"),
    ("zpl-2.1", " zpl ", "zpl 2 1"),
]

#: Identifiers that are ordinary words or names too; they count only after words that announce a license.
IDENTIFIERS = [
    ("artistic-2.0", "artistic", "artistic 2 0"), ("bsd", " bsd ", "bsd"), ("cc-by-4.0", " cc by ", "cc by"),
    ("epl-2.0", " epl ", "epl"),
    ("isc", " isc ", "isc"), ("mit", " mit ", "mit"), ("mpl-2.0", " mpl ", "mpl"), ("ncsa", " ncsa ", "ncsa"),
    ("php-3.01", " php ", "php 3 01"), ("postgresql", " postgresql ", "postgresql"), ("psf-2.0", " python ", "python 2 0"),
    ("w3c", " w3c ", "w3c"), ("zlib", " zlib ", "zlib"),
]

#: How texts refer to a license, best evidence first: the words before the name, and the score.
REFERENCES = [
    ("(?:spdx license identifier|license identifier) ", 1.0),
    ("(?:under|subject to|by) the terms (?:and conditions )?of (?:the |an? )?", 0.95),
    ("(?:licen[cs]ed|released|distributed|available|published|provided) under (?:the |an? )?", 0.9),
    ("licen[cs]e (?:is |type )?(?:the |an? )?", 0.8),
    ("", 0.6),
]

#: Sentences that license texts contain: label, keyword, words.
SENTENCES = [
    ("apache-2.0", "applicable", "unless required by applicable law or agreed to in writing software distributed under the license"),
    ("apache-2.0", "apache", "apache org licenses license 2 0"),
    ("bsd", "redistribution", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("bsl-1.0", "boost", "boost org license 1 0"),
    ("cc-by-4.0", "creativecommons", "creativecommons org licenses by 4 0"),
    ("cc-by-nc", "creativecommons", "creativecommons org licenses by nc"),
    ("cc-by-nc-nd", "creativecommons", "creativecommons org licenses by nc nd"),
    ("cc-by-nc-sa", "creativecommons", "creativecommons org licenses by nc sa"),
    ("cc-by-nd", "creativecommons", "creativecommons org licenses by nd"),
    ("cc-by-sa", "creativecommons", "creativecommons org licenses by sa"),
    ("cc0-1.0", "creativecommons", "creativecommons org publicdomain zero"),
    ("gpl", "redistribute", "this program is free software you can redistribute it and or modify it"),
    ("gpl", "gnu", "gnu org licenses gpl"),
    ("isc", "permission", "permission to use copy modify and or distribute this software for any purpose with or without fee"),
    ("lgpl", "gnu", "gnu org licenses lgpl"),
    ("agpl-3.0", "gnu", "gnu org licenses agpl"),
    ("lgpl", "redistribute", "this library is free software you can redistribute it and or modify it"),
    ("mpl-2.0", "mozilla", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("epl-2.0", "eclipse", "eclipse org legal epl (?:2 0|v20)"),
    ("zlib", "misrepresented", "the origin of this software must not be misrepresented"),
    ("wtfpl", "fuck", "do what the fuck you want to"),
    ("mit", "permission", "permission is hereby granted free of charge to any person obtaining a copy"),
    ("mit", "opensource", "opensource org licenses mit"),
    ("mpl-2.0", "mozilla", "mozilla org mpl 2 0"),
    ("public-domain", "domain", "(?:released|placed|dedicated) (?:in|into|to) the public domain"),
    ("proprietary", "reserved", "all rights reserved"),
    ("unlicense", "unencumbered", "this is free and unencumbered software released into the public domain"),
]

#: Without one of these no rule can match.
KEYWORDS = re.compile(b"|".join(sorted({k.encode() for _, k, _ in [*NAMES, *IDENTIFIERS, *SENTENCES]})))
_NORMAL = bytes(c + 32 if 65 <= c <= 90 else c if chr(c).isalnum() or c >= 128 else 32 for c in range(256))


class Rule(NamedTuple):
    """``score`` is the rule's priority too; rules of one score rank in the order of the table."""

    label: str
    keyword: bytes
    pattern: re.Pattern
    score: float


@functools.cache
def rules() -> list[Rule]:
    """All signature rules, best first."""
    made = [Rule(label, keyword.encode(), re.compile(f" (?:{words})(?= )".encode()), 0.97)
            for label, keyword, words in SENTENCES]
    made += [Rule(label, keyword.encode(), re.compile(f" {before}(?:{name})(?= )".encode()), score)
             for before, score in REFERENCES for label, keyword, name in [*NAMES, *(IDENTIFIERS if before else [])]]
    return sorted(made, key=lambda r: -r.score)


@functools.cache
def keywords() -> set[bytes]:
    return {rule.keyword for rule in rules()}


def detect(words: bytes) -> list[tuple[str, int, int, float]]:
    """(label, start, end, score) of the matches that no better match contains.

    ``words`` are lower-case words with one space around each.
    """
    if not KEYWORDS.search(words):
        return []
    present = {keyword for keyword in keywords() if keyword in words}
    found = [(m.start(), -m.end(), -rule.score, rank, rule.label) for rank, rule in enumerate(rules())
             if rule.keyword in present for m in rule.pattern.finditer(words)]
    kept, reach = [], {}
    for start, end, score, _, label in sorted(found):
        # Matches before this one start no later, so one that reaches as far contains it.
        if not any(far >= -end and better <= score for better, far in reach.items()):
            kept.append((label, start, -end, -score))
        reach[score] = max(reach.get(score, 0), -end)
    return kept


def places(words: bytes, phrase: bytes) -> list[int]:
    """The word numbers at which the phrase starts."""
    found, wanted = [], b" " + phrase + b" "
    number, counted, at = 0, 0, words.find(wanted)
    while at >= 0:
        number += words.count(b" ", counted, at)
        found.append(number)
        counted, at = at, words.find(wanted, at + 1)
    return found


def scan_text(text: str | None) -> dict:
    """The result row of one text."""
    split = (text or "").encode().translate(_NORMAL).split()
    row = {"n_words": len(split), "n_base": 0, "first_word": None, "last_word": None, "base_labels": "", "labels": "",
           "score": 0.0}
    words = b" " + b" ".join(split) + b" "
    if KEYWORDS.search(words):
        found = {label: places(words, phrase) for phrase, label in PHRASES.items()}
        starts = [at for own in found.values() for at in own]
        base = {label for label, own in found.items() if own}
        matches = detect(words)
        row |= {"n_base": len(starts), "first_word": min(starts, default=None), "last_word": max(starts, default=None),
                "base_labels": ",".join(sorted(base)), "labels": ",".join(sorted(base | {m[0] for m in matches})),
                "score": max([0.6 if base else 0.0, *(m[3] for m in matches)])}
    return row


SCHEMA = ("doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, "
          "score double")
_ARROW = pa.schema([("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()), ("last_word", pa.int64()),
                    ("base_labels", pa.string()), ("labels", pa.string()), ("score", pa.float64())])


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = pa.RecordBatch.from_pylist([scan_text(t.as_py()) for t in batch.column("text")], _ARROW)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *rows.columns], ["doc_id", *_ARROW.names])


def scan_licenses(docs: DataFrame) -> DataFrame:
    """The license labels of every document; needs ``doc_id`` and ``text``."""
    return docs.select("doc_id", "text").mapInArrow(_scan, SCHEMA)


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which licenses every document names, where, and how sure the signs are."""
    return scan_licenses(read(spark, data_dir, "documents"))
