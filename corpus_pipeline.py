"""Turns raw documents into a training mix.

Documents pass quality rules, lose near-duplicates, repeated passages and
leaked benchmark items, and are then mixed by source. Each stage is written
to the cluster's shared folder before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from careworks.llm.decontaminate import without_leaks
from careworks.llm.near_duplicates import one_per_group
from careworks.llm.quality_rules import passing
from careworks.llm.repeated_passages import without_repeats
from careworks.llm.scratch import stored
from careworks.llm.source_mix import mixed_documents


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that break the quality rules."""
    return passing(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, the one with the smallest ID, of each group of near-duplicates."""
    return one_per_group(docs, as_read=True)


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that a document with a smaller ID has; ``n_chars`` stays that of the source text."""
    return without_repeats(docs)


def benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold items of the ``benchmark`` table in ``sf_dir``."""
    return without_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mix the sources to their target weights; repeated documents are numbered by ``copy``."""
    return mixed_documents(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("near-duplicates", near_duplicates),
    ("repeated passages", repeated_passages),
    ("benchmark leaks", benchmark_leaks),
    ("source mix", source_mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    # Each stage gets a table as it was read from files.
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
