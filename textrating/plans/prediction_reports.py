"""Evaluation and report jobs over the prediction exports of earlier scoring runs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textrating.functions.stars import bucket_hit, exact_hit, star_bucket, star_round, within_one_hit
from textrating.operators import evaluation as ev
from textrating.operators.reports import SAMPLE_HEADER, format_error_sample
from textrating.plans.common import spread
from textrating.plans.loading import LOADED_REVIEWS_CTE
from textrating.session import work_dir
from textrating.sources import sinks
from textrating.sources.reviews import load_reviews
from textrating.sources.tables import prediction_exports, review_lines, run_configs


def _regressors(spark: SparkSession, base_dir: str) -> DataFrame:
    return ev.regressor_rows(prediction_exports(spark, base_dir))


def star_rounding(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each regressor prediction with its whole star in [1, 5]."""
    return _regressors(spark, base_dir).select(
        "run_id", "model", "review_id", "prediction", star_round("prediction").alias("prediction_rounded")
    )


def star_bucket_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Band of the actual rating and of the rounded prediction (stars 1-2, 3, 4-5)."""
    return _regressors(spark, base_dir).select(
        "run_id", "model", "review_id",
        star_bucket("actual").alias("actual_bucket"),
        star_bucket(star_round("prediction")).alias("predicted_bucket"),
    )


def hit_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact, within-one and same-band hit flags per prediction."""
    star = star_round("prediction")
    return _regressors(spark, base_dir).select(
        "run_id", "model", "review_id", "actual", star.alias("prediction_rounded"),
        exact_hit(star, "actual").alias("correct"),
        within_one_hit(star, "actual").alias("within1"),
        bucket_hit(star, "actual").alias("bucket_ok"),
    )


def rating_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """RMSE, MAE and the three accuracies per run and regressor."""
    return ev.rating_metrics(_regressors(spark, base_dir), ["run_id", "model"])


def metrics_by_star(spark: SparkSession, base_dir: str) -> DataFrame:
    """The measures per run, regressor and actual rating."""
    return ev.metrics_by_star(prediction_exports(spark, base_dir))


def errors_by_business(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which businesses the regressors misjudge: errors per run, model and reviewed business."""
    lines = spread(review_lines(spark, base_dir).select("line_no", "line"), "line_no")
    return ev.errors_by_business(prediction_exports(spark, base_dir), load_reviews(lines, extra=("business_id",)))


def confusion_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Actual rating against rounded star, counts and shares per run and regressor."""
    return ev.confusion_matrix(prediction_exports(spark, base_dir))


def compare_models(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tree and forest predictions of each run joined by review id."""
    return ev.compare_models(prediction_exports(spark, base_dir))


def worst_errors(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    """The k largest forest misses per run."""
    worst = ev.worst_errors(ev.compare_models(prediction_exports(spark, base_dir)), k)
    return worst.select("run_id", F.col("rank").cast("int").alias("rank"), "review_id", "actual", "pred_dt",
                        "pred_rf", "pred_dt_rounded", "pred_rf_rounded")


def model_agreement(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often tree and forest agree, and which is right where they differ."""
    return ev.model_agreement(ev.compare_models(prediction_exports(spark, base_dir)))


def classifier_accuracy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accuracy and within-one accuracy of each run's classifiers."""
    return ev.classifier_accuracy(prediction_exports(spark, base_dir))


def approx_error_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate quantiles of absolute error per run and regressor."""
    return ev.error_quantiles(prediction_exports(spark, base_dir))


def run_leaderboard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs ranked by forest RMSE (NaN last, ties share a position) beside their configuration."""
    metrics = ev.rating_metrics(_regressors(spark, base_dir), ["run_id", "model"])
    per_run = metrics.groupBy("run_id").agg(
        F.first(F.when(F.col("model") == "rf", F.col("rmse")), ignorenulls=True).alias("rf_rmse"),
        F.first(F.when(F.col("model") == "dt", F.col("rmse")), ignorenulls=True).alias("dt_rmse"),
        F.max((F.col("model") == "rf").cast("int")).alias("has_rf"),
    ).where(F.col("has_rf") == 1)
    configs = run_configs(spark, base_dir).select(
        "run_id", "name", "num_features", "max_depth", "num_trees", "train_fraction"
    )
    joined = per_run.join(configs, "run_id", "inner")
    order = Window.orderBy(F.isnan("rf_rmse").asc(), F.col("rf_rmse").asc())
    return joined.withColumn("position", F.dense_rank().over(order).cast("int")).select(
        "run_id", "position", "name", "num_features", "max_depth", "num_trees", "train_fraction", "rf_rmse",
        "dt_rmse",
    )


def report_formatting(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    """The worst-error rows as the text fields and tab-separated lines of the error sample."""
    formatted = format_error_sample(worst_errors(spark, base_dir, k))
    return formatted.select(
        "run_id", "rank", "actual_text", "pred_dt_text", "pred_rf_text", "pred_dt_rounded_text",
        "pred_rf_rounded_text", "line",
    )


def export_error_sample(spark: SparkSession, base_dir: str, target: str | None = None, k: int = 20) -> DataFrame:
    """Write one tab-separated error sample per run (header first, worst first); return the lines."""
    out = target or work_dir(spark, "error_samples")
    formatted = format_error_sample(worst_errors(spark, base_dir, k)).select("run_id", "rank", "line")
    header = formatted.select("run_id").distinct().select(
        "run_id", F.lit(0).alias("rank"), F.lit("\t".join(SAMPLE_HEADER)).alias("line")
    )
    lines = header.unionByName(formatted).select("run_id", F.col("rank").cast("int").alias("position"), "line")
    sinks.write_ordered_lines(lines, os.path.join(out, "sample_predictions"), ["run_id"], "position")
    return sinks.read_ordered_lines(spark, os.path.join(out, "sample_predictions"), ["run_id"])


def export_predictions(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Write per-review prediction CSVs, one folder per run and regressor; return the records read back."""
    out = target or work_dir(spark, "prediction_exports")
    records = _regressors(spark, base_dir).select(
        "run_id", "model", "review_id", "actual", "prediction",
        star_round("prediction").alias("prediction_rounded"),
    )
    path = os.path.join(out, "predictions")
    sinks.write_prediction_csv(records, path, partition_cols=["run_id", "model"])
    return sinks.read_prediction_csv(spark, path, partition_cols=["run_id", "model"])


# DuckDB statements over the prediction exports that state what the report jobs return.

STAR_SQL = "greatest(1.0, least(5.0, round(prediction)))"
BUCKET_SQL = "CASE WHEN {c} <= 2 THEN 0 WHEN {c} <= 3 THEN 1 ELSE 2 END"

STAR_ROUNDING_SQL = f"""
SELECT run_id, model, review_id, prediction, {STAR_SQL} AS prediction_rounded
FROM prediction_exports WHERE model IN ('dt', 'rf')"""

STAR_BUCKET_SQL = f"""
SELECT run_id, model, review_id, {BUCKET_SQL.format(c='actual')} AS actual_bucket,
       {BUCKET_SQL.format(c=STAR_SQL)} AS predicted_bucket
FROM prediction_exports WHERE model IN ('dt', 'rf')"""

HIT_FLAGS_SQL = f"""
WITH s AS (SELECT *, {STAR_SQL} AS star FROM prediction_exports WHERE model IN ('dt', 'rf'))
SELECT run_id, model, review_id, actual, star AS prediction_rounded,
       CASE WHEN star = actual THEN 1.0 ELSE 0.0 END::DOUBLE AS correct,
       CASE WHEN abs(star - actual) <= 1 THEN 1.0 ELSE 0.0 END::DOUBLE AS within1,
       CASE WHEN {BUCKET_SQL.format(c='star')} = {BUCKET_SQL.format(c='actual')} THEN 1.0 ELSE 0.0 END::DOUBLE
           AS bucket_ok
FROM s"""

RATING_METRICS_SQL = f"""
WITH s AS (SELECT *, {STAR_SQL} AS star FROM prediction_exports WHERE model IN ('dt', 'rf'))
SELECT run_id, model, count(*) AS rows,
       sqrt(avg((prediction - actual) * (prediction - actual))) AS rmse,
       avg(abs(prediction - actual)) AS mae,
       avg(CASE WHEN star = actual THEN 1.0 ELSE 0.0 END) AS rounded_accuracy,
       avg(CASE WHEN abs(star - actual) <= 1 THEN 1.0 ELSE 0.0 END) AS within1_accuracy,
       avg(CASE WHEN {BUCKET_SQL.format(c='star')} = {BUCKET_SQL.format(c='actual')} THEN 1.0 ELSE 0.0 END)
           AS bucket3_accuracy
FROM s GROUP BY run_id, model"""

METRICS_BY_STAR_SQL = f"""
WITH s AS (SELECT *, {STAR_SQL} AS star FROM prediction_exports WHERE model IN ('dt', 'rf'))
SELECT run_id, model, actual, count(*) AS rows,
       sqrt(avg((prediction - actual) * (prediction - actual))) AS rmse,
       avg(abs(prediction - actual)) AS mae,
       avg(CASE WHEN star = actual THEN 1.0 ELSE 0.0 END) AS rounded_accuracy,
       avg(prediction) AS mean_prediction
FROM s GROUP BY run_id, model, actual"""

CONFUSION_MATRIX_SQL = f"""
WITH s AS (SELECT *, {STAR_SQL} AS star FROM prediction_exports WHERE model IN ('dt', 'rf')),
c AS (SELECT run_id, model, actual, star AS predicted_star, count(*) AS rows FROM s
      GROUP BY run_id, model, actual, star)
SELECT *, rows::DOUBLE / sum(rows) OVER (PARTITION BY run_id, model) AS share FROM c"""

COMPARE_MODELS_SQL = """
SELECT d.run_id, d.review_id, d.actual, d.prediction AS pred_dt, r.prediction AS pred_rf,
       greatest(1.0, least(5.0, round(d.prediction))) AS pred_dt_rounded,
       greatest(1.0, least(5.0, round(r.prediction))) AS pred_rf_rounded
FROM prediction_exports d JOIN prediction_exports r
  ON d.run_id = r.run_id AND d.review_id = r.review_id
WHERE d.model = 'dt' AND r.model = 'rf'"""

WORST_ERRORS_SQL = f"""
WITH c AS ({COMPARE_MODELS_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY
        CASE WHEN isnan(abs(actual - pred_rf)) THEN 1 ELSE 0 END DESC, abs(actual - pred_rf) DESC,
        review_id, pred_dt, actual)::INTEGER AS rank FROM c)
SELECT run_id, rank, review_id, actual, pred_dt, pred_rf, pred_dt_rounded, pred_rf_rounded
FROM r WHERE rank <= 20"""

MODEL_AGREEMENT_SQL = f"""
WITH c AS ({COMPARE_MODELS_SQL})
SELECT run_id, count(*) AS pairs,
       avg(CASE WHEN pred_dt_rounded = pred_rf_rounded THEN 1.0 ELSE 0.0 END) AS same_star,
       avg(CASE WHEN pred_dt_rounded = actual AND pred_rf_rounded <> actual THEN 1.0 ELSE 0.0 END)
           AS dt_only_correct,
       avg(CASE WHEN pred_rf_rounded = actual AND pred_dt_rounded <> actual THEN 1.0 ELSE 0.0 END)
           AS rf_only_correct,
       avg(CASE WHEN pred_dt_rounded <> actual AND pred_rf_rounded <> actual THEN 1.0 ELSE 0.0 END)
           AS both_wrong
FROM c GROUP BY run_id"""

CLASSIFIER_ACCURACY_SQL = """
SELECT run_id, model, count(*) AS rows,
       count(*) FILTER (WHERE actual IN (1.0, 2.0, 3.0, 4.0, 5.0)) AS labelled,
       avg(CASE WHEN prediction + 1 = actual THEN 1.0 ELSE 0.0 END) AS accuracy,
       avg(CASE WHEN abs(prediction + 1 - actual) <= 1 THEN 1.0 ELSE 0.0 END) AS within1_accuracy
FROM prediction_exports WHERE model IN ('dtc', 'rfc') GROUP BY run_id, model"""

RUN_LEADERBOARD_SQL = f"""
WITH m AS ({RATING_METRICS_SQL}),
p AS (SELECT run_id, max(rmse) FILTER (WHERE model = 'rf') AS rf_rmse,
             max(rmse) FILTER (WHERE model = 'dt') AS dt_rmse,
             bool_or(model = 'rf') AS has_rf
      FROM m GROUP BY run_id),
j AS (SELECT p.*, c.name, c.num_features, c.max_depth, c.num_trees, c.train_fraction
      FROM p JOIN run_configs c USING (run_id) WHERE has_rf)
SELECT run_id,
       dense_rank() OVER (ORDER BY CASE WHEN isnan(rf_rmse) THEN 1 ELSE 0 END, rf_rmse)::INTEGER AS position,
       name, num_features, max_depth, num_trees, train_fraction, rf_rmse, dt_rmse
FROM j"""

ERRORS_BY_BUSINESS_SQL = f"""WITH {LOADED_REVIEWS_CTE},
owners AS (
    SELECT review_id, json_extract_string(line, '$.business_id') AS business_id
    FROM reviews JOIN parsed USING (line_no) WHERE review_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY line_no DESC) = 1)
SELECT run_id, model, business_id, count(*) AS rows, avg(actual) AS mean_actual, avg(prediction) AS mean_prediction,
       sqrt(avg((prediction - actual) * (prediction - actual))) AS rmse, avg(abs(prediction - actual)) AS mae
FROM prediction_exports LEFT JOIN owners USING (review_id)
WHERE model IN ('dt', 'rf') GROUP BY run_id, model, business_id"""
