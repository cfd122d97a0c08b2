"""Column expressions that the operators apply to whole tables.

Every function here returns a ``Column`` built from Spark's own functions, so
it runs inside whole-stage code generation and never calls back into Python.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Literal, case-sensitive list delimiters used by the vendor's packed fields.
DELIMITERS = ("%2c", "|", "%7c")

#: The raw-data delimiter of air-quality messages.
RAW_TOKEN_DELIMITER = "%7c"

#: Plot labels that mark an air-quality message (the "?" is literal).
AIR_QUALITY_LABELS = "?g/m^3|PM1|PM2.5|PM10"

#: Data types of an air-quality message before and after padding.
AIR_QUALITY_TYPES = "Micrograms|Micrograms|Micrograms"
AIR_QUALITY_TYPES_PADDED = "Micrograms|Micrograms|Micrograms|Micrograms"

#: Sensor-name prefixes whose raw data carries a four-character trailer.
TRAILER_PREFIXES = ("air velocity",)

#: Raw-token order that puts air-quality values as dummy, PM1, PM2.5, PM10.
AIR_QUALITY_ORDER = (0, 3, 1, 2)

#: Text of a plain decimal number: optional sign, digits, optional fraction.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"

#: A GUID anywhere in a text, as 8-4-4-4-12 hexadecimal groups.
GUID_PATTERN = r"([0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12})"

#: Poll time stamps: date, "T" or space, time, optional fraction.
POLL_TIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?$"

#: Message dates on the wire.
MESSAGE_TIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"

#: Text of an integer, and of a decimal number with an optional exponent.
INTEGER_TEXT = r"^[+-]?[0-9]+$"
NUMBER_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

#: Exact decimal type used to add text numbers without rounding drift.  Its ten
#: digits short of the widest type leave room for the sum.
EXACT = "decimal(28,18)"

#: Exact type for means of measurements of at most six decimals.  Its unscaled
#: sums stay below 2**53, so the final conversion to double is exact and the
#: mean is the correctly rounded quotient, whatever the partitioning.
MEAN_EXACT = "decimal(28,6)"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def delimiter_pattern(delimiters: Iterable[str] = DELIMITERS) -> str:
    """A Java regular expression matching any of the literal delimiters."""
    return "|".join(f"\\Q{d}\\E" for d in delimiters)


def split_any(c: str | Column, delimiters: Iterable[str] = DELIMITERS) -> Column:
    """Split on any literal delimiter, keeping empty and trailing tokens.

    The usual delimiters never overlap, so the longer ones can first become the
    single character: text is split on that without a regular expression.
    """
    if tuple(delimiters) != DELIMITERS:
        return F.split(col(c), delimiter_pattern(delimiters), -1)
    text = F.replace(F.replace(col(c), F.lit("%2c"), F.lit("|")), F.lit("%7c"), F.lit("|"))
    return F.split(text, r"\|", -1)


def has_prefix(name: str | Column, prefixes: Sequence[str] = TRAILER_PREFIXES) -> Column:
    """True when the text starts with any prefix, ignoring case.

    An empty prefix list matches nothing; a null name never matches.
    """
    if not prefixes:
        return F.lit(False)
    lowered = F.lower(col(name))
    cond = None
    for p in prefixes:
        term = lowered.startswith(p.lower())
        cond = term if cond is None else (cond | term)
    return F.coalesce(cond, F.lit(False))


def drop_suffix(c: str | Column, n: int = 4) -> Column:
    """Remove the last ``n`` characters; shorter text becomes ''."""
    c = col(c)
    return F.left(c, F.length(c) - F.lit(n))


def permute_tokens(tokens: Column, order: Sequence[int], sep: str) -> Column:
    """Join the tokens at the given 0-based positions with ``sep``."""
    return F.concat_ws(sep, *[F.get(tokens, i) for i in order])


def parse_epoch_date(c: str | Column) -> Column:
    """``/Date(<epoch ms>)/`` to a UTC wall-clock timestamp.

    The first ten digits inside the parentheses are epoch seconds; the
    milliseconds are dropped.  Text without digits gives null.
    """
    digits = F.regexp_extract(col(c), r"\((\d+)", 1)
    seconds = F.left(digits, F.lit(10)).try_cast("bigint")
    return F.timestamp_add("SECOND", seconds, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def parse_poll_time(c: str | Column) -> Column:
    """Poll time stamps with "T" or a space and an optional fraction.

    Anything else, and years before 1970, give null.
    """
    c = col(c)
    ts = F.when(c.rlike(POLL_TIME_TEXT), c.try_cast("timestamp_ntz"))
    return F.when(F.year(ts) >= 1970, ts)


def parse_message_time(c: str | Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text to a timestamp; null when it does not parse."""
    c = col(c)
    return F.when(c.rlike(MESSAGE_TIME_TEXT), c.try_cast("timestamp_ntz"))


def hour_floor(ts: str | Column) -> Column:
    """The start of the hour holding a wall-clock timestamp."""
    ts = col(ts)
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts),
                                F.lit(0), F.lit(0))


def bucket_floor(ts: str | Column, minutes: int) -> Column:
    """The start of the fixed bucket of ``minutes`` holding a timestamp.

    Buckets are aligned to midnight, closed and labelled on the left.  When the
    period divides a day, this matches an alignment to the epoch.
    """
    if minutes == 60:
        return hour_floor(ts)
    ts = col(ts)
    day = F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.lit(0), F.lit(0), F.lit(0))
    minute_of_day = F.hour(ts) * 60 + F.minute(ts)
    start = F.floor(minute_of_day / minutes) * minutes
    return F.timestamp_add("MINUTE", start.cast("int"), day)


def day_slices(start: str | Column, end: str | Column, fmt: str = "yyyy-MM-dd") -> Column:
    """One-day request bounds over ``[start, end)``, time of day discarded.

    An array of ``(day_from, day_to)`` structs formatted with ``fmt``;
    explode it to get one row per day.  An empty range gives an empty array.
    """
    first, stop = F.to_date(col(start)), F.to_date(col(end))
    days = F.when(stop > first, F.sequence(first, F.date_sub(stop, 1))).otherwise(F.array().cast("array<date>"))
    return F.transform(days, lambda d: F.struct(F.date_format(d, fmt).alias("day_from"),
                                                F.date_format(F.date_add(d, 1), fmt).alias("day_to")))


def normalise_guid(c: str | Column) -> Column:
    """The first GUID in a text, lower-cased; null when there is none."""
    found = F.regexp_extract(col(c), GUID_PATTERN, 1)
    return F.when(found != "", F.lower(found))


def surrogate_id(namespace: str, *parts: str | Column) -> Column:
    """A deterministic GUID-shaped key from a natural key.

    The key is the md5 of the namespace and the parts, so equal natural keys
    get equal ids on every run and a reload does not duplicate rows.
    """
    pieces = [F.lit(namespace)] + [F.coalesce(col(p).cast("string"), F.lit("\u0000")) for p in parts]
    h = F.md5(F.concat_ws("\u001f", *pieces))
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))


def name_key(c: str | Column) -> Column:
    """Store names compare in lower case with trailing spaces removed."""
    return F.lower(F.rtrim(col(c)))


def safe_name(c: str | Column) -> Column:
    """Keep only Unicode letters and digits of a name."""
    return F.regexp_replace(col(c), r"[^\p{L}\p{Nd}]", "")


def subnet_wildcard(ip: str | Column) -> Column:
    """``a.b.c.d`` to ``a.b.c.*``: the text up to the last dot, all of it if it has none, then ``.*``."""
    return F.concat(F.regexp_replace(col(ip), r"\.[^.]*\z", ""), F.lit(".*"))


def event_client_host(xml: str | Column) -> Column:
    """The trimmed ``/EVENT_INSTANCE/ClientHost`` text of a logon event.

    Logon events may hold unescaped text such as ``<local machine>``, which an
    XML parser rejects, so the element is located by pattern: the text between
    the first ``<ClientHost>`` and its closing tag, with the five standard
    entities decoded.  A missing element gives null; an empty one gives ''.
    """
    x = col(xml)
    body = F.regexp_extract(x, r"<ClientHost>(.*?)</ClientHost>", 1)
    present = x.rlike(r"<ClientHost>(.*?)</ClientHost>")
    empty = x.rlike(r"<ClientHost\s*/>")
    text = body
    for entity, char in (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&apos;", "'"), ("&amp;", "&")):
        text = F.replace(text, F.lit(entity), F.lit(char))
    return F.when(present, F.trim(text)).when(empty, F.lit(""))


def pending_flag(c: str | Column, other: int | None = None) -> Column:
    """``'True'`` to 1 and ``'False'`` to 0; anything else gives ``other``."""
    c = col(c)
    return F.when(c == "True", F.lit(1)).when(c == "False", F.lit(0)).otherwise(F.lit(other).cast("int"))


def pending_bool(c: str | Column) -> Column:
    """``'True'`` to true and ``'False'`` to false; anything else is null."""
    c = col(c)
    return F.when(c == "True", F.lit(True)).when(c == "False", F.lit(False))


def decimal_value(c: str | Column, dtype: str = EXACT) -> Column:
    """The exact value of a text that reads as a plain decimal number, else null."""
    c = col(c)
    return F.when(c.rlike(DECIMAL_TEXT), c.try_cast(dtype))


def number_value(c: str | Column) -> Column:
    """The text as a double if it reads as a plain decimal number, however long, else null."""
    c = col(c)
    return F.when(c.rlike(DECIMAL_TEXT), c.try_cast("double"))


def exact_mean(values: Column) -> Column:
    """Mean of doubles that does not depend on how the rows are partitioned.

    Values of at most six decimals are summed exactly and divided once.  A group
    with longer, huge or non-finite values gets the usual mean of its doubles.
    """
    exact = values.try_cast(MEAN_EXACT)
    longer = F.count_if(values.isNotNull() & ~F.coalesce(exact.cast("double") == values, F.lit(False)))
    return F.when(longer == 0, F.sum(exact).cast("double") / F.count(values)).otherwise(F.avg(values))


def cast_to_store(c: str | Column, dtype: str, max_length: int | None = None) -> Column:
    """Cast wire text to a store type; bad text gives null.

    Text stays whole unless ``max_length`` asks for the store's truncation.
    """
    c = col(c)
    if dtype == "string":
        return F.left(c, F.lit(max_length)) if max_length else c
    if dtype == "timestamp_ntz":
        return parse_message_time(c)
    if dtype == "boolean":
        return pending_bool(c)
    text = F.trim(c)
    pattern = INTEGER_TEXT if dtype in ("int", "bigint") else NUMBER_TEXT
    return F.when(text.rlike(pattern), text.try_cast(dtype))
