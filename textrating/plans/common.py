"""Shared steps of the jobs: loading, splitting and spreading small inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textrating.functions.split import split_side
from textrating.sources import reviews as rv
from textrating.sources.tables import review_lines

DEFAULT_FRACTION = 0.8
DEFAULT_SEED = 42
DEFAULT_NUM_FEATURES = 2048
DEFAULT_MAX_DEPTH = 8
DEFAULT_NUM_TREES = 20


def spread(df: DataFrame, key: str) -> DataFrame:
    """Hash-partition by ``key`` when the input has fewer partitions than the cluster has cores.

    A dump stored as one large row group would otherwise be parsed and featurized by
    a single task. Inputs that already arrive in many splits are left alone, so at
    scale this adds no shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores, key)
    return df


def loaded_reviews(spark: SparkSession, base_dir: str, lines: DataFrame | None = None) -> DataFrame:
    """``line_no, review_id, text, label`` of every kept line of the dump."""
    raw = lines if lines is not None else review_lines(spark, base_dir)
    return rv.load_reviews(spread(raw.select("line_no", "line"), "line_no"))


def with_side(reviews: DataFrame, fraction: float = DEFAULT_FRACTION, seed: int = DEFAULT_SEED) -> DataFrame:
    """Add ``side`` ('train' or 'test') by the seeded key split."""
    return reviews.withColumn("side", split_side(fraction, seed))


def split_reviews(spark: SparkSession, base_dir: str, fraction: float = DEFAULT_FRACTION,
                  seed: int = DEFAULT_SEED, lines: DataFrame | None = None) -> DataFrame:
    """Loaded reviews with their split side."""
    return with_side(loaded_reviews(spark, base_dir, lines), fraction, seed)


def side(df: DataFrame, name: str) -> DataFrame:
    """Rows of one split side."""
    return df.where(F.col("side") == name)
