"""The corpus pipeline: from raw documents to training text, one stage after another.

Every stage takes ``(spark, docs, data_dir)`` and works on all rows that the
stage before it kept.  All but the last return the columns of ``documents``; the
last one returns the piece ids of every text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorloom.llm import decontamination, line_frequency, near_duplicates, pieces, quality
from sensorloom.llm.corpus import read, stage


def reject_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that are too short, repeat themselves or read unlike trusted ones go."""
    return quality.keep_good(docs, quality.trusted_documents(spark, data_dir))


def clean_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Lines that a source repeats on many of its pages go; every document stays."""
    return line_frequency.without_boilerplate(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of every group of near copies stays."""
    return near_duplicates.keep_one_of_each(docs)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that repeat a good part of themselves from the benchmark go."""
    return decontamination.drop_contaminated(docs, read(spark, data_dir, "benchmark"))


def encode_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every text as piece ids, ready for training; decoding restores it."""
    return pieces.encode_documents(docs, pieces.load(pieces.default_model()))


STAGES = [
    ("quality rules", reject_low_quality),
    ("line dedup", clean_lines),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_copies),
    ("piece ids", encode_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``; each result is written before the next stage reads it."""
    docs = read(spark, data_dir, "documents")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, data_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
