"""Site boilerplate: drop lines that a large share of a site's pages carry.

For every host, the number of pages containing a line is divided by the host's
number of pages.  Lines above a ratio are menus, footers and notices, and are
dropped from that host's pages.  All of it is DataFrame operations.

- Blank lines are never dropped, so paragraphs stay apart.
- A line repeated within one page counts once for that page.
- A host needs ``min_pages`` pages with the line before anything is dropped.
- Null texts stay null; pages without a host are left as they are.
- A page that consists of boilerplate only keeps its row, with an empty text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorloom.llm.corpus import read, stage

#: Share of a host's pages from which a line is boilerplate.
MAX_RATIO = 0.1
#: Pages of the host that must contain the line; on two pages it may just be a page and its copy.
MIN_PAGES = 3


def _lines() -> Column:
    return F.split("text", "\n")


def boilerplate(docs: DataFrame, host: str = "source", max_ratio: float = MAX_RATIO,
                min_pages: int = MIN_PAGES) -> DataFrame:
    """(host, boilerplate): hashes of the lines to drop, for hosts that have any.

    A host's list holds at most its mean number of lines a page divided by the
    ratio, however many pages it has.
    """
    pages = docs.where(F.col(host).isNotNull() & F.col("text").isNotNull()).select(F.col(host).alias("host"), "text")
    totals = docs.where(F.col(host).isNotNull()).groupBy(F.col(host).alias("host")).agg(F.count("*").alias("pages"))
    hashes = F.array_distinct(F.transform(F.filter(_lines(), lambda x: F.trim(x) != ""), lambda x: F.xxhash64(x)))
    counts = (pages.select("host", F.explode(hashes).alias("line")).groupBy("host", "line")
              .agg(F.count("*").alias("n")).where(F.col("n") >= min_pages))
    return (counts.join(totals, "host").where(F.col("n") > max_ratio * F.col("pages"))
            .groupBy("host").agg(F.collect_list("line").alias("boilerplate")))


def drop_boilerplate(docs: DataFrame, host: str = "source", max_ratio: float = MAX_RATIO,
                     min_pages: int = MIN_PAGES) -> DataFrame:
    """Every page with its host's boilerplate lines taken out of ``text``.

    Adds ``n_lines`` and ``n_dropped``; input columns of those names are replaced.
    """
    docs = docs.drop("n_lines", "n_dropped", "boilerplate", "kept_lines")
    known = stage(boilerplate(docs, host, max_ratio, min_pages), "line-frequency").withColumnRenamed("host", "page_host")
    joined = docs.join(known, F.col(host) == F.col("page_host"), "left")
    kept = F.filter(_lines(), lambda x: (F.trim(x) == "") | ~F.array_contains("boilerplate", F.xxhash64(x)))
    joined = joined.withColumn("kept_lines", F.when(F.col("boilerplate").isNull(), _lines()).otherwise(kept))
    n_lines, n_kept = (F.coalesce(F.size(c), F.lit(0)).cast("long") for c in (_lines(), F.col("kept_lines")))
    own = [F.array_join("kept_lines", "\n").alias("text") if c == "text" else F.col(f"`{c}`") for c in docs.columns]
    return joined.select(*own, F.when(F.col("text").isNull(), 0).otherwise(n_lines).alias("n_lines"),
                         F.when(F.col("text").isNull(), 0).otherwise(n_lines - n_kept).alias("n_dropped"))


def site_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that its source repeats from page to page."""
    docs = read(spark, data_dir, "documents").select("doc_id", "source", "text")
    return drop_boilerplate(docs)


def without_boilerplate(docs: DataFrame) -> DataFrame:
    """The documents with cleaned texts and fresh ``n_chars``; no document goes."""
    cleaned = drop_boilerplate(docs)
    length = F.when(F.col("n_dropped") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    return cleaned.withColumn("n_chars", length).select(*docs.columns)
