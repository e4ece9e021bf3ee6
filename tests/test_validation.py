"""Model checks: backtests, cross-validation, importances, learning curves and what fitted models must obey."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from textrating.functions.split import TRAIN, random_side
from textrating.plans import loading, text_features
from textrating.plans.experiment import ExperimentParams

QUICK = ExperimentParams(num_features=256, max_depth=4, num_trees=5)


@pytest.fixture(scope="module")
def small(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_random_side_draws_like_random_split(spark):
    rows = spark.range(5000).repartition(7, "id").sortWithinPartitions("id").cache()
    drawn = {r.id for r in rows.withColumn("side", random_side(0.8, 42)).where(F.col("side") == TRAIN).collect()}
    assert drawn == {r.id for r in rows.randomSplit([0.8, 0.2], seed=42)[0].collect()}


def test_only_the_random_split_depends_on_the_layout(spark, small, scratch):
    rows = {r.partitions: r for r in loading.split_stability(spark, small, target=scratch).collect()}
    counts = loading.split_counts(spark, small).first()
    assert sorted(rows) == [50, 100, 200]
    for r in rows.values():
        assert (r.reviews, r.key_train, r.key_moved) == (counts.reviews, counts.train, 0)
        assert r.random_moved >= abs(r.random_train - rows[50].random_train)
    assert rows[50].random_moved == 0 < rows[100].random_moved
    moved = spark.read.parquet(os.path.join(scratch, "moved"))
    assert moved.count() == sum(r.random_moved for r in rows.values())
    assert moved.where("side = first_side or method = 'key'").isEmpty()


def test_term_ratings_match_a_count_in_python(spark, small):
    want = defaultdict(list)
    for r in text_features.review_tokens(spark, small).select("label", "tokens").collect():
        for term in set(r.tokens):
            want[term].append(r.label)
    got = text_features.term_ratings(spark, small).collect()
    assert len(got) == len(want)
    for r in got:
        labels = want[r.term]
        assert (r.reviews, r.low, r.high) == (len(labels), sum(x <= 2 for x in labels), sum(x > 3 for x in labels))
        assert r.middle == r.reviews - r.low - r.high and r.mean_label == pytest.approx(sum(labels) / len(labels))
