"""Turns raw documents into packed training sequences.

Each stage takes the session, the rows that the stage before it kept and the
folder of input tables.  Its result is written as Parquet and read again, so a
stage can be rerun on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millrace.llm.mixing import mix_documents
from millrace.llm.near_copies import drop_near_copies
from millrace.llm.packing import pack
from millrace.llm.quality import drop_low_quality, train
from millrace.llm.repetition import drop_repetitive
from millrace.session import materialise
from millrace.sources.inputs import load


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops texts that are too short or repeat themselves too much."""
    return drop_repetitive(docs)


def quality_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops texts that a classifier trained on the labelled ones finds bad."""
    return drop_low_quality(docs, train(docs, load(spark, sf_dir, "labels")))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one text of each group of near copies."""
    return drop_near_copies(docs)


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats and drops parts of sources until they meet their target weights."""
    return mix_documents(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts the texts' token ids into sequences whose lengths are powers of two."""
    return pack(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("quality_classifier", quality_classifier),
    ("near_duplicates", near_duplicates),
    ("source_mix", source_mix),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; returns the packed sequences."""
    rows = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        rows = materialise(stage(spark, rows, sf_dir), name)
    return rows
