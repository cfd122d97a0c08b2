"""Personal data: replace it with keyed surrogates of the same kind and look.

Detected entities (mail addresses, phone, card and other long numbers, network
addresses, secrets, names after a form of address) are replaced by values that
a key derives from them.  A surrogate keeps what readers and parsers rely on:
length, punctuation and case of the occurrence, valid checksums and address
parts, script and gender of a name.

A name found after a form of address is replaced wherever else the document
mentions it as a whole word, with or without the form of address.

The same entity gets the same surrogate everywhere, so references stay
connected.  The distinct entities of the corpus are checked together: where two
would get one surrogate, or a surrogate is itself a real entity, further
attempts are drawn until all are distinct.

- A null text stays null, a text without entities is unchanged.
- Case and punctuation do not tell entities apart; repeated rows are treated alike.
"""

from __future__ import annotations

import functools
import hashlib
import re
import secrets
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorloom.llm.corpus import read, stage

#: Session setting that holds the secret key.  Without it, each application draws its own.
KEY_SETTING = "sensorloom.surrogate.key"

#: Forms of address before a name, by gender.
TITLES = {"m": "Mr|Sir|Herr|Monsieur|Señor|Sr|Господин", "f": "Mrs|Ms|Miss|Madam|Frau|Madame|Mme|Señora|Sra|Госпожа"}
_NAME = r"\.? +(?P<{}>[A-ZÀ-ÞА-Я][\w'-]+(?: [A-ZÀ-ÞА-Я][\w'-]+){{0,2}})"
_GAP = r"[^\w\n]{1,6}"
ENTITIES = re.compile("|".join([
    r"(?P<mail>(?<![\w.+-])[\w.+-]++@[\w-]+(?:\.[\w-]+)+)",
    r"(?P<secret>(?<!\w)(?=[A-Fa-f]*\d)[0-9A-Fa-f]{32,}(?!\w)|(?<!\w)(?:AKIA|ghp_|sk-)\w{16,})",
    r"(?P<ip>(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\d))",
    rf"(?P<phone>\+\d{{1,3}}{_GAP}\d{{2,4}}{_GAP}\d{{2,4}}(?:{_GAP}\d{{2,4}}){{1,2}}(?!\d)|\+\d{{8,15}}(?!\d))",
    r"(?P<number>(?<![\d.])\d(?:[ -]?\d){8,18}(?!\d))",
    *(rf"\b(?:{titles}){_NAME.format(gender)}" for gender, titles in TITLES.items()),
]))
#: Every pattern needs a digit, an at sign or a form of address.
_HINT = re.compile(r"[0-9@]|\b(?:" + "|".join(TITLES.values()) + r")\b")

#: Column that carries the later attempts of a document's entities.
RETRIES = "_surrogate_retries"

#: A word with its hyphens and apostrophes, and the ending that is no part of a name.
_WORD = re.compile(r"\w[\w'-]*")
_POSSESSIVE = re.compile(r"(?:'s|['-]+)$", re.IGNORECASE)

#: Syllables and gendered endings of made-up names, by script.
SYLLABLES = {"latin": "ba be da do fa ga ka la le ma mi na no pa ra ri sa so ta vi".split(),
             "cyrillic": "ба ве га да жи за ка ла ми на но по ра ри са со та фе хо ше".split()}
ENDINGS = {"latin": {"m": ["rt", "n", "x"], "f": ["lia", "na", "ssa"], "s": ["ren", "ster", "mont"]},
           "cyrillic": {"m": ["н", "р", "с"], "f": ["ния", "ра", "ля"], "s": ["нко", "вич", "дзе"]}}
_ALPHABETS = ["abcdefghijklmnopqrstuvwxyz", "абвгдежзиклмнопрстуфхцчшэюя", "αβγδεζηθικλμνξοπρστυφχψω"]


def entities(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of the entities of a text in order, with every mention of the names found in it."""
    found = list(_marked(text))
    names: dict[str, str] = {}
    for a, b, kind in found:
        if kind in ("m", "f", "s") and names.get(text[a:b].lower(), "s") == "s":
            names[text[a:b].lower()] = kind
    if not names:
        return found
    # A first name alone after a form of address looks like a surname.
    found = [(a, b, names[text[a:b].lower()] if kind == "s" else kind) for a, b, kind in found]
    more, k = [], 0
    for m in _WORD.finditer(text):
        whole = _POSSESSIVE.sub("", m[0])
        parts = [(0, whole)] if whole.lower() in names else [(p.start(), p[0]) for p in re.finditer(r"\w+", m[0])]
        for at, part in parts:
            a, b = m.start() + at, m.start() + at + len(part)
            while k < len(found) and found[k][1] <= a:
                k += 1
            if part[0].isupper() and part.lower() in names and (k == len(found) or b <= found[k][0]):
                more.append((a, b, names[part.lower()]))
    return sorted(found + more)


def _marked(text: str) -> Iterator[tuple[int, int, str]]:
    """The entities that their own look or a form of address gives away, names word by word."""
    if not _HINT.search(text):
        return
    for m in ENTITIES.finditer(text):
        kind = m.lastgroup
        if kind not in TITLES:
            yield m.start(kind), m.end(kind), kind
            continue
        words = [(w.start(), w.start() + len(_POSSESSIVE.sub("", w[0]))) for w in re.finditer(r"\S+", m[kind])]
        for k, (a, b) in enumerate(words):
            yield m.start(kind) + a, m.start(kind) + b, "s" if k == len(words) - 1 else kind


def canonical(value: str, kind: str) -> str:
    """What makes two occurrences the same entity."""
    return re.sub(r"\D", "", value) if kind in ("phone", "number") else value.lower()


def _numbers(key: str, kind: str, value: str, attempt: int) -> Iterator[int]:
    """Endless keyed numbers below 65,536."""
    block = 0
    while True:
        seed = hashlib.blake2b(f"{kind}|{value}|{attempt}|{block}".encode(), key=key.encode()[:64]).digest()
        yield from (seed[k] << 8 | seed[k + 1] for k in range(0, 64, 2))
        block += 1


def _valid(digits: str) -> bool:
    """Whether the last digit is the checksum of a card number."""
    doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def surrogate(key: str, kind: str, value: str, attempt: int = 0) -> str:
    """The replacement of a canonical value, canonical itself."""
    draw = _numbers(key, kind, value, attempt)
    if kind == "ip":
        return ".".join(str(next(draw) % 254 + 1) for _ in range(4))
    if kind in ("m", "f", "s"):
        script = "cyrillic" if re.search("[а-яё]", value) else "latin"
        parts = [SYLLABLES[script][next(draw) % 20] for _ in range(3 + attempt)]
        return "".join(parts) + ENDINGS[script][kind][next(draw) % 3]
    fixed = len(value) - len(value.rpartition(".")[2]) if kind == "mail" else len(value)
    out = []
    for k, c in enumerate(value):
        letters = next((a for a in _ALPHABETS if c in a), "abcdefghijklmnopqrstuvwxyz" if c.isalpha() else "")
        if kind == "secret":
            letters = letters and "abcdef"
        keeps = k >= fixed or kind == "phone" and k < len(value) - 9
        out.append(c if keeps else str(next(draw) % 10) if c.isdigit() else letters[next(draw) % len(letters)] if letters else c)
    made = "".join(out)
    if kind == "number" and _valid(value):
        made = next(made[:-1] + d for d in "0123456789" if _valid(made[:-1] + d))
    return made


def dress(made: str, occurrence: str, kind: str) -> str:
    """Give a surrogate the punctuation and case of the occurrence."""
    if kind in ("phone", "number"):
        digits = iter(made)
        return "".join(next(digits) if c.isdigit() else c for c in occurrence)
    if occurrence.isupper():
        return made.upper()
    if kind in ("m", "f", "s"):
        return made.capitalize()
    return "".join(c.upper() if o.isupper() else c for c, o in zip(made, occurrence)) if len(made) == len(occurrence) else made


def replace(text: str, key: str, attempts: dict[tuple[str, str], int]) -> tuple[str, int]:
    """The text with surrogates, and their number."""
    out, at, n = [], 0, 0
    for a, b, kind in entities(text):
        value = canonical(text[a:b], kind)
        made = surrogate(key, kind, value, attempts.get((kind, value), 0))
        out += [text[at:a], dress(made, text[a:b], kind)]
        at, n = b, n + 1
    return "".join([*out, text[at:]]), n


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [(i, kind, canonical(t[a:b], kind)) for i, t in
                zip(batch.column("doc_id").to_pylist(), (x.as_py() for x in batch.column("text")), strict=True) if t
                for a, b, kind in entities(t)]
        rows = sorted(set(rows), key=str)
        yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.string()),
                                          pa.array([r[2] for r in rows], pa.string())], ["doc_id", "kind", "value"])


def _draw(key: str):
    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [surrogate(key, *row) for row in zip(*(c.to_pylist() for c in batch.columns), strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(made, pa.string())], [*batch.schema.names, "made"])

    return draw


def settle(found: DataFrame, key: str) -> DataFrame:
    """(kind, value, attempt) of the entities whose first surrogate was taken."""
    drawn = found.select("kind", "value").distinct().withColumn("attempt", F.lit(0))
    while True:
        drawn = stage(drawn.mapInArrow(_draw(key), "kind string, value string, attempt int, made string"), "surrogates")
        owners = drawn.groupBy("kind", "made").agg(F.min(F.struct("attempt", "value"))["value"].alias("owner"))
        real = drawn.select("kind", F.col("value").alias("made"), F.lit(True).alias("real"))
        judged = drawn.join(owners, ["kind", "made"]).join(real, ["kind", "made"], "left")
        again = F.col("real").isNotNull() | (F.col("owner") != F.col("value"))
        judged = stage(judged.select("kind", "value", "attempt", again.alias("again")), "surrogates")
        if judged.where("again").isEmpty():
            return judged.where("attempt > 0").select("kind", "value", "attempt")
        drawn = judged.select("kind", "value", (F.col("attempt") + F.col("again").cast("int")).alias("attempt"))


def with_surrogates(docs: DataFrame, key: str) -> DataFrame:
    """The documents with every entity in ``text`` replaced; adds ``n_entities``."""
    docs = docs.drop("n_entities")
    found = stage(docs.select("doc_id", "text").mapInArrow(_find, "doc_id long, kind string, value string"), "surrogates")
    retries = found.join(settle(found, key), ["kind", "value"]).groupBy("doc_id").agg(
        F.collect_set(F.struct("kind", "value", "attempt")).alias(RETRIES))
    names = docs.columns
    schema = docs.withColumn("n_entities", F.lit(0).cast("long")).schema

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, counts = [], []
            for text, again in zip(batch.column("text"), batch.column(RETRIES).to_pylist(), strict=True):
                text = text.as_py()
                attempts = {(r["kind"], r["value"]): r["attempt"] for r in again or ()}
                new, n = (None, 0) if text is None else replace(text, key, attempts)
                texts.append(new)
                counts.append(n)
            columns = {c: batch.column(c) for c in names} | {
                "text": pa.array(texts, batch.schema.field("text").type), "n_entities": pa.array(counts, pa.int64())}
            yield pa.RecordBatch.from_pydict(columns)

    return docs.join(stage(retries, "surrogates"), "doc_id", "left").select(*docs.columns, RETRIES).mapInArrow(rewrite, schema)


@functools.cache
def _drawn_key(application: str) -> str:
    return secrets.token_hex(32)


def private_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with surrogates in place of personal data.

    Set ``KEY_SETTING`` to get the same surrogates in every application.
    """
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    key = spark.conf.get(KEY_SETTING, None) or _drawn_key(spark.sparkContext.applicationId)
    return with_surrogates(docs, key)
