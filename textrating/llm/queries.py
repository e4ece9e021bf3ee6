"""One job for each corpus operator: ``(spark, folder of tables) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from textrating.llm import (
    decontamination, lexical_search, line_dedup, main_text, mixing, passage_dedup, personal_data, quality_model, quality_rules, simhash, suffix_dedup,
)
from textrating.llm.common import table


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in a document, and where."""
    return decontamination.find_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learnt from the labelled ones that aren't held out."""
    return quality_model.quality_scores(table(spark, folder, "documents"), table(spark, folder, "labels"))


def line_deduplication(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the later copies of repeated line runs."""
    return line_dedup.drop_repeated_lines(table(spark, folder, "documents").select("doc_id", "text"))


def page_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return main_text.extract_main_text(table(spark, folder, "pages"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document, as counts and spans."""
    return personal_data.personal_data_report(table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix by source weights takes."""
    return mixing.mixing_report(table(spark, folder, "documents"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and group of near copies of every document."""
    return simhash.near_copies_report(table(spark, folder, "documents"))


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return quality_rules.quality_rules_report(table(spark, folder, "documents"))


def string_deduplication(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document once long repeated strings are removed."""
    return suffix_dedup.repeated_strings_report(table(spark, folder, "documents"))


def search_results(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that score highest for each benchmark item."""
    return lexical_search.rank_documents(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def passage_deduplication(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document once word passages that also occur elsewhere are removed."""
    return passage_dedup.repeated_passages_report(table(spark, folder, "documents"))
