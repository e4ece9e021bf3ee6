"""Parquet tables of the review-rating workload, read by name from one folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet``; filters and projections reach the scan."""
    return spark.read.parquet(os.path.join(base_dir, f"{name}.parquet"))


def review_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw dump: ``line_no, src_file, loaded_at, line``."""
    return read_table(spark, base_dir, "review_lines")


def prediction_exports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-review predictions of scoring runs: ``run_id, model, review_id, actual, prediction``."""
    return read_table(spark, base_dir, "prediction_exports")


def run_configs(spark: SparkSession, base_dir: str) -> DataFrame:
    """The catalogue of experiment configurations."""
    return read_table(spark, base_dir, "run_configs")
