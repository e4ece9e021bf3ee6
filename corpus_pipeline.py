"""Prepares a training corpus in five stages, from raw documents to a mix by source.

Each stage is written as Parquet to the shared checkpoint folder and read back, so a
stopped run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textrating.llm.common import stored, table
from textrating.llm.decontamination import drop_leaks
from textrating.llm.line_dedup import without_repeated_lines
from textrating.llm.mixing import mixed_corpus
from textrating.llm.quality_rules import drop_failing
from textrating.llm.simhash import drop_near_copies


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return drop_failing(docs)


def drop_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without later copies of repeated line runs; ``n_chars`` follows the text."""
    return without_repeated_lines(docs).withColumn("n_chars", F.length("text").cast("long"))


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_copies(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item, nor a telling part of one."""
    return drop_leaks(docs, table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of the mix, each with its own text and its place in the order; ``n_chars`` follows the text."""
    mixed = mixed_corpus(docs)
    return mixed.withColumn("n_chars", F.length("text").cast("long")).select(*mixed.columns)


STAGES = [
    ("quality rules", keep_good),
    ("line dedup", drop_lines),
    ("near copies", keep_one_copy),
    ("decontamination", drop_contaminated),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies every stage to the documents table and returns the last one's result."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
