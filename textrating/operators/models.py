"""Tree and forest models on TF-IDF features, grown from histograms of their non-zero entries.

Training settings: variance impurity, at most 32 bins per
feature, at least one row per node, no minimum gain; the forest draws a bootstrap
sample of full size per tree and considers a third of the features per node (all of
them when it has one tree). The fitted models are Spark's own.
"""

from __future__ import annotations

from pyspark.ml.classification import DecisionTreeClassifier, RandomForestClassifier
from pyspark.ml.regression import DecisionTreeRegressor, RandomForestRegressor
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from textrating.operators.trees import BinnedRows, HistogramTrees


def tree_regressor(max_depth: int, seed: int, features_col: str = "features", label_col: str = "label",
                   prediction_col: str = "prediction") -> HistogramTrees:
    """An unfitted regression tree with the job's settings."""
    return HistogramTrees(DecisionTreeRegressor(
        featuresCol=features_col, labelCol=label_col, predictionCol=prediction_col,
        maxDepth=int(max_depth), seed=int(seed), maxBins=32, minInstancesPerNode=1,
        minInfoGain=0.0, impurity="variance",
    ))


def forest_regressor(num_trees: int, max_depth: int, seed: int, features_col: str = "features",
                     label_col: str = "label", prediction_col: str = "prediction") -> HistogramTrees:
    """An unfitted bagged forest regressor with the job's settings."""
    return HistogramTrees(RandomForestRegressor(
        featuresCol=features_col, labelCol=label_col, predictionCol=prediction_col,
        numTrees=int(num_trees), maxDepth=int(max_depth), seed=int(seed), maxBins=32,
        minInstancesPerNode=1, minInfoGain=0.0, impurity="variance", subsamplingRate=1.0,
        bootstrap=True, featureSubsetStrategy="auto",
    ))


def binned_for_regressors(features: DataFrame, seed: int) -> BinnedRows:
    """``label, features`` rows packed once for every regressor above that has this seed."""
    return tree_regressor(0, seed).binned(features)


def tree_classifier(max_depth: int, seed: int, features_col: str = "features", label_col: str = "class_index",
                    weight_col: str = "weight", prediction_col: str = "prediction") -> HistogramTrees:
    """An unfitted class-weighted Gini tree over star classes 0-4."""
    return HistogramTrees(DecisionTreeClassifier(
        featuresCol=features_col, labelCol=label_col, weightCol=weight_col, predictionCol=prediction_col,
        rawPredictionCol=f"{prediction_col}_raw", probabilityCol=f"{prediction_col}_probability",
        maxDepth=int(max_depth), seed=int(seed), maxBins=32, impurity="gini",
    ))


def forest_classifier(num_trees: int, max_depth: int, seed: int, features_col: str = "features",
                      label_col: str = "class_index", weight_col: str = "weight",
                      prediction_col: str = "prediction") -> HistogramTrees:
    """An unfitted class-weighted forest classifier; a square root of the features per node."""
    return HistogramTrees(RandomForestClassifier(
        featuresCol=features_col, labelCol=label_col, weightCol=weight_col, predictionCol=prediction_col,
        rawPredictionCol=f"{prediction_col}_raw", probabilityCol=f"{prediction_col}_probability",
        numTrees=int(num_trees), maxDepth=int(max_depth), seed=int(seed), maxBins=32, impurity="gini",
        bootstrap=True, subsamplingRate=1.0, featureSubsetStrategy="sqrt",
    ))


def class_weights(train: DataFrame, label_col: str = "label") -> DataFrame:
    """Inverse-frequency weight per star class of the train side.

    Only labels 1-5 form classes. ``weight = n / (K * rows)`` for n such rows and K
    classes present, so every class carries the same total weight. The result has at
    most five rows, so the totals window over it is tiny.
    """
    labelled = train.where(F.col(label_col).isin(1.0, 2.0, 3.0, 4.0, 5.0))
    per_class = labelled.groupBy(F.col(label_col).alias("label")).agg(F.count(F.lit(1)).alias("rows"))
    every_class = Window.partitionBy()
    return (
        per_class.withColumn("n", F.sum("rows").over(every_class))
        .withColumn("k", F.count(F.lit(1)).over(every_class))
        .select(
            "label",
            (F.col("label") - 1).cast("int").alias("class_index"),
            "rows",
            (F.col("n") / (F.col("k") * F.col("rows"))).alias("weight"),
        )
    )


def weighted_classes(train: DataFrame, weights: DataFrame, label_col: str = "label", how: str = "inner") -> DataFrame:
    """Train rows with labels 1-5, their ``class_index`` and ``weight`` (five-row broadcast join).

    With ``how="left"`` other rows stay and have neither.
    """
    w = F.broadcast(weights.select(F.col("label").alias("_wl"), "class_index", "weight"))
    return train.join(w, train[label_col] == w["_wl"], how).drop("_wl").withColumn(
        "class_index", F.col("class_index").cast("double")
    )
