"""Trees grown from histograms: the same as Spark's own, at a cost that follows the non-zero entries."""

from __future__ import annotations

import random

import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from textrating.operators.models import forest_classifier, forest_regressor, tree_classifier, tree_regressor


@pytest.fixture(scope="module")
def rows(spark):
    draw = random.Random(7)
    made = []
    for k in range(600):
        x = [draw.choice([0, 0, 1, 2]), draw.choice([-1.0, 0, 3.5]), draw.random(), 0.0, draw.choice([0, 5.0])]
        label = 1.0 + (x[0] > 0) + 2 * (x[1] < 0) + (x[2] > 0.6) * x[0] / 3 + draw.random() / 5
        vector = Vectors.dense(x) if k % 3 else Vectors.sparse(5, [(i, v) for i, v in enumerate(x) if v])
        made.append((label, float(int(label) - 1), 1.0 + k % 2, vector))
    return spark.createDataFrame(made, ["label", "class_index", "weight", "features"]).cache()


@pytest.mark.parametrize("make", [tree_regressor, tree_classifier])
@pytest.mark.parametrize("depth", [0, 1, 4])
def test_a_tree_predicts_as_the_stock_tree_does(rows, make, depth):
    trees = make(depth, 42)
    ours, stock = trees.fit(rows), trees.estimator.fit(rows)
    assert type(ours) is type(stock) and (ours.depth, ours.numNodes) == (stock.depth, stock.numNodes)
    assert ours.featureImportances.toArray() == pytest.approx(stock.featureImportances.toArray())
    both = stock.setPredictionCol("stock").transform(ours.transform(rows).select("features", "prediction"))
    assert both.where(F.abs(F.col("stock") - F.col("prediction")) > 1e-9).count() == 0


@pytest.mark.parametrize("make", [forest_regressor, forest_classifier])
def test_a_forest_is_as_good_as_the_stock_forest_and_repeats(rows, make):
    trees, label = make(15, 5, 42), "label" if make is forest_regressor else "class_index"
    first, again, stock = trees.fit(rows), trees.fit(rows), trees.estimator.fit(rows)
    assert first.getNumTrees == 15 and first.toDebugString.split("\n")[1:] == again.toDebugString.split("\n")[1:]
    ours, theirs = (m.transform(rows).agg(F.avg((F.col("prediction") - F.col(label)) ** 2)).first()[0] for m in (first, stock))
    assert ours < 1.3 * theirs + 0.01


def test_models_share_rows_packed_once(rows):
    tree, forest = tree_regressor(4, 42), forest_regressor(5, 4, 42)
    packed = tree.binned(rows)
    try:
        assert (packed.count, packed.mean) == (600, pytest.approx(rows.agg(F.avg("label")).first()[0]))
        for trees in (tree, forest):
            assert trees.fit(packed).toDebugString.split("\n")[1:] == trees.fit(rows).toDebugString.split("\n")[1:]
    finally:
        packed.release()


def test_cost_follows_the_entries_and_not_the_width(spark):
    width = 200_000
    made = [(float(k % 2), Vectors.sparse(width, {k % 2 * (width - 1): 1.0})) for k in range(100)]
    model = tree_regressor(3, 42).fit(spark.createDataFrame(made, ["label", "features"]))
    assert model.depth == 1 and model.numFeatures == width


def test_a_wide_forest_takes_one_pass_for_each_level(spark):
    """Nodes only add up the features that they consider, so many of them fit in one pass."""
    width, draw = 50_000, random.Random(3)
    made = [(float(k % 2), 1.0, Vectors.sparse(width, {i: draw.choice([1.0, 2.0]) for i in range(k % 100, width, 100)})) for k in range(200)]
    forest, passes = forest_classifier(50, 1, 42), []
    packed = forest.binned(spark.createDataFrame(made, ["class_index", "weight", "features"]))

    class Counted:
        def mapInArrow(self, *args):
            passes.append(args)
            return blocks.mapInArrow(*args)

    blocks, packed.blocks = packed.blocks, Counted()
    try:
        nodes, count = forest._grow(packed)
    finally:
        blocks.unpersist()
    assert (count, len(passes)) == (50, 2) and all(node.totals[0] > 0 for node in nodes)


def test_more_rows_are_dealt_over_more_tasks(rows, monkeypatch):
    monkeypatch.setattr("textrating.operators.trees.MOST_ROWS_PER_TASK", 50)
    packed = tree_regressor(1, 42).binned(rows)
    try:
        assert packed.blocks.rdd.getNumPartitions() == 12
    finally:
        packed.release()
