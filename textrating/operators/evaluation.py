"""Error and accuracy measures of rating predictions, and model comparisons.

Every measure is an ordinary aggregate, so all of them for any number of groups
come out of one pass with partial aggregation before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textrating.functions.stars import bucket_hit, exact_hit, star_bucket, star_round, within_one_hit

MEASURES = ("rmse", "mae", "rounded_accuracy", "within1_accuracy", "bucket3_accuracy")


def rating_measures(actual: str, prediction: str, prefix: str = "") -> list[Column]:
    """Aggregate expressions for the five measures of one prediction column.

    rmse and mae use the raw prediction (a NaN prediction makes both NaN); the three
    accuracies compare the rounded star with the unrounded actual rating.
    """
    err = F.col(prediction) - F.col(actual)
    star = star_round(prediction)
    return [
        F.sqrt(F.avg(err * err)).alias(f"{prefix}rmse"),
        F.avg(F.abs(err)).alias(f"{prefix}mae"),
        F.avg(exact_hit(star, actual)).alias(f"{prefix}rounded_accuracy"),
        F.avg(within_one_hit(star, actual)).alias(f"{prefix}within1_accuracy"),
        F.avg(bucket_hit(star, actual)).alias(f"{prefix}bucket3_accuracy"),
    ]


def regressor_rows(exports: DataFrame) -> DataFrame:
    """Prediction export rows of the tree and forest regressors."""
    return exports.where(F.col("model").isin("dt", "rf"))


def rating_metrics(scored: DataFrame, group_cols: list[str], actual: str = "actual",
                   prediction: str = "prediction") -> DataFrame:
    """Per group: ``rows`` and the five measures."""
    return scored.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("rows"), *rating_measures(actual, prediction)
    )


def with_hit_flags(scored: DataFrame, actual: str = "actual", prediction: str = "prediction") -> DataFrame:
    """Add ``prediction_rounded, correct, within1, bucket_ok`` per row."""
    return (
        scored.withColumn("prediction_rounded", star_round(prediction))
        .withColumn("correct", exact_hit("prediction_rounded", actual))
        .withColumn("within1", within_one_hit("prediction_rounded", actual))
        .withColumn("bucket_ok", bucket_hit("prediction_rounded", actual))
    )


def metrics_by_star(exports: DataFrame) -> DataFrame:
    """Measures per run, regressor and distinct actual rating."""
    reg = regressor_rows(exports)
    err = F.col("prediction") - F.col("actual")
    return reg.groupBy("run_id", "model", "actual").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(F.abs(err)).alias("mae"),
        F.avg(exact_hit(star_round("prediction"), "actual")).alias("rounded_accuracy"),
        F.avg("prediction").alias("mean_prediction"),
    )


def errors_by_business(exports: DataFrame, reviews: DataFrame) -> DataFrame:
    """Regressor errors per run, model and reviewed business; null where the business is unknown.

    ``reviews`` has ``line_no, review_id, business_id``. A repeated id belongs to the business
    of its last line, so predictions never multiply.
    """
    owners = reviews.where(F.col("review_id").isNotNull()).groupBy("review_id").agg(
        F.max(F.struct("line_no", "business_id"))["business_id"].alias("business_id"))
    err = F.col("prediction") - F.col("actual")
    return regressor_rows(exports).join(owners, "review_id", "left").groupBy("run_id", "model", "business_id").agg(
        F.count(F.lit(1)).alias("rows"), F.avg("actual").alias("mean_actual"), F.avg("prediction").alias("mean_prediction"),
        F.sqrt(F.avg(err * err)).alias("rmse"), F.avg(F.abs(err)).alias("mae"),
    )


def confusion_matrix(exports: DataFrame) -> DataFrame:
    """Counts of (actual, rounded star) per run and regressor, with their share of the group."""
    reg = regressor_rows(exports).withColumn("predicted_star", star_round("prediction"))
    counts = reg.groupBy("run_id", "model", "actual", "predicted_star").agg(F.count(F.lit(1)).alias("rows"))
    group = Window.partitionBy("run_id", "model")
    return counts.withColumn("share", F.col("rows") / F.sum("rows").over(group))


def compare_models(exports: DataFrame) -> DataFrame:
    """Per run, the tree rows inner-joined with the forest rows on review_id.

    Null ids never match; an id repeated a times among tree rows and b times among
    forest rows yields a*b rows, as an equi-join does. The join key includes run_id,
    so one large run spreads over all reducers.
    """
    dt = exports.where((F.col("model") == "dt") & F.col("review_id").isNotNull()).select(
        "run_id", "review_id", "actual", F.col("prediction").alias("pred_dt")
    )
    rf = exports.where((F.col("model") == "rf") & F.col("review_id").isNotNull()).select(
        "run_id", "review_id", F.col("prediction").alias("pred_rf")
    )
    return dt.join(rf, ["run_id", "review_id"], "inner").select(
        "run_id", "review_id", "actual", "pred_dt", "pred_rf",
        star_round("pred_dt").alias("pred_dt_rounded"),
        star_round("pred_rf").alias("pred_rf_rounded"),
    )


def worst_errors(comparison: DataFrame, k: int = 20, group_cols: tuple[str, ...] = ("run_id",)) -> DataFrame:
    """The k rows per group with the largest ``|actual - pred_rf|``, ranked from 1.

    A NaN error counts as the largest; ties go by review_id, pred_dt and actual. The
    ``rank <= k`` filter over ``row_number`` lets Spark keep only the top k of each
    group inside every map task before the shuffle, so a huge group never reaches one
    task whole.
    """
    err = F.abs(F.col("actual") - F.col("pred_rf"))
    order = Window.partitionBy(*group_cols).orderBy(
        F.when(F.isnan(err), 1).otherwise(0).desc(), err.desc(), F.col("review_id").asc(),
        F.col("pred_dt").asc(), F.col("actual").asc(),
    )
    return comparison.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _share(cond: Column) -> Column:
    return F.avg(cond.cast("double"))


def model_agreement(comparison: DataFrame) -> DataFrame:
    """Per run: pairs, same-star share, and where only one model (or neither) is right."""
    dt_ok = F.col("pred_dt_rounded") == F.col("actual")
    rf_ok = F.col("pred_rf_rounded") == F.col("actual")
    return comparison.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("pairs"),
        _share(F.col("pred_dt_rounded") == F.col("pred_rf_rounded")).alias("same_star"),
        _share(dt_ok & ~rf_ok).alias("dt_only_correct"),
        _share(rf_ok & ~dt_ok).alias("rf_only_correct"),
        _share(~dt_ok & ~rf_ok).alias("both_wrong"),
    )


def classifier_accuracy(exports: DataFrame) -> DataFrame:
    """Accuracy of the classifiers per run: predicted class + 1 against the actual star."""
    cls = exports.where(F.col("model").isin("dtc", "rfc")).withColumn("star", F.col("prediction") + 1.0)
    return cls.groupBy("run_id", "model").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("actual").isin(1.0, 2.0, 3.0, 4.0, 5.0), 1)).alias("labelled"),
        F.avg((F.col("star") == F.col("actual")).cast("double")).alias("accuracy"),
        F.avg((F.abs(F.col("star") - F.col("actual")) <= 1.0).cast("double")).alias("within1_accuracy"),
    )


def error_quantiles(exports: DataFrame, probabilities=(0.5, 0.9, 0.99), accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of ``|prediction - actual|`` per run and regressor.

    ``percentile_approx`` keeps a bounded sketch per group and merges sketches across
    tasks, so no group is ever gathered in one place. NaN errors are left out.
    """
    err = F.abs(F.col("prediction") - F.col("actual"))
    reg = regressor_rows(exports).withColumn("err", err).where(~F.isnan("err"))
    probs = [float(p) for p in probabilities]
    q = reg.groupBy("run_id", "model").agg(F.percentile_approx("err", probs, accuracy).alias("q"))
    return q.select(
        "run_id", "model",
        F.posexplode("q").alias("i", "err_q"),
    ).select("run_id", "model", F.element_at(F.array(*[F.lit(p) for p in probs]), F.col("i") + 1).alias("p"), "err_q")


__all__ = [
    "MEASURES", "rating_measures", "rating_metrics", "with_hit_flags", "metrics_by_star", "confusion_matrix", "errors_by_business",
    "compare_models", "worst_errors", "model_agreement", "classifier_accuracy", "error_quantiles",
    "regressor_rows", "star_bucket", "star_round",
]
