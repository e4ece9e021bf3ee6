"""The end-to-end rating experiment: load, split, featurize, fit, evaluate, report.

The job reads its input twice: to count the terms of the train side, from which come the IDF
weights and the packed rows that both models train on, and to score the test side with both
models at once. Two one-row probes before that check that neither side is empty. Rows are
packed before the first model, so its time covers fitting alone. All ten measures
come out of one aggregation over the cached scores, and the error sample needs no join
because both predictions sit on the same row.
"""

from __future__ import annotations

import logging
import os
import time
from dataclasses import dataclass

import numpy as np
from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.ml.regression import DecisionTreeRegressionModel, RandomForestRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textrating.functions.split import TEST, TRAIN, check_fraction, random_side
from textrating.functions.stars import star_round
from textrating.operators import evaluation as ev
from textrating.operators.models import binned_for_regressors, forest_regressor, tree_regressor
from textrating.operators.reports import SAMPLE_HEADER, SUMMARY_KEYS, format_error_sample
from textrating.operators.text import featurize, fit_and_featurize, idf_stage
from textrating.operators.trees import BinnedRows
from textrating.plans.common import (
    DEFAULT_FRACTION, DEFAULT_MAX_DEPTH, DEFAULT_NUM_FEATURES, DEFAULT_NUM_TREES, DEFAULT_SEED, side, spread,
    with_side,
)
from textrating.session import work_dir
from textrating.sources import sinks
from textrating.sources.reviews import load_reviews, read_review_files
from textrating.sources.tables import review_lines

LOG = logging.getLogger("textrating.experiment")


@dataclass(frozen=True)
class ExperimentParams:
    """Parameters of one experiment; the defaults are the standard settings."""

    num_features: int = DEFAULT_NUM_FEATURES
    train_fraction: float = DEFAULT_FRACTION
    max_depth: int = DEFAULT_MAX_DEPTH
    num_trees: int = DEFAULT_NUM_TREES
    seed: int = DEFAULT_SEED

    def problems(self) -> list[str]:
        """Names of invalid fields, sorted; empty when the experiment can run."""
        bad = []
        if self.max_depth is None or not (0 <= self.max_depth <= 30):
            bad.append("max_depth")
        if self.num_features is None or self.num_features < 1:
            bad.append("num_features")
        if self.num_trees is None or self.num_trees < 1:
            bad.append("num_trees")
        if self.train_fraction is None or not (0.0 < self.train_fraction < 1.0):
            bad.append("train_fraction")
        return sorted(bad)


@dataclass
class FittedRegressors:
    """A featurizer and the models fitted on one train side, with fit times.

    ``tree`` or ``forest`` is None where it was not asked for.
    """

    featurizer: PipelineModel
    tree: DecisionTreeRegressionModel | None = None
    forest: RandomForestRegressionModel | None = None
    dt_seconds: float = 0.0
    rf_seconds: float = 0.0

    def score(self, df: DataFrame, keep: tuple[str, ...]) -> DataFrame:
        """``(*keep, pred_dt, pred_rf)``: featurize rows and score them with every fitted model in one pass."""
        return self.score_features(featurize(self.featurizer, df, keep).drop("tf"), keep)

    def score_features(self, features: DataFrame, keep: tuple[str, ...]) -> DataFrame:
        """As ``score``, for rows that have their ``features``."""
        models = {"pred_dt": self.tree, "pred_rf": self.forest}
        for model in filter(None, models.values()):
            features = model.transform(features)
        return features.select(*keep, *[name for name, model in models.items() if model])


@dataclass
class PreparedSides:
    """Cached features of both sides, for any number of models with the same input, hash width and seed."""

    featurizer: PipelineModel
    train: BinnedRows
    test: DataFrame

    def release(self) -> None:
        self.train.release()
        self.test.unpersist()


def empty_sides(reviews: DataFrame) -> list[str]:
    """The sides without rows."""
    return [name for name in (TRAIN, TEST) if side(reviews, name).isEmpty()]


def fit_train_side(reviews: DataFrame, params: ExperimentParams) -> tuple[PipelineModel, BinnedRows]:
    """The featurizer fitted on the train side of split reviews, and that side packed for the models.

    Neither side may be empty. The caller releases the rows.
    """
    check_fraction(params.train_fraction)
    if missing := empty_sides(reviews):
        raise ValueError(f"both split sides need rows; none on: {', '.join(missing)}")
    train = fit_and_featurize(side(reviews, TRAIN), params.num_features, ("label",))
    try:
        return train.featurizer, binned_for_regressors(train.rows, params.seed)
    finally:
        train.release()


def prepare_sides(reviews: DataFrame, params: ExperimentParams) -> PreparedSides:
    """Featurize both sides of split reviews once; the caller releases the result."""
    model, train = fit_train_side(reviews, params)
    test = featurize(model, side(reviews, TEST), ("review_id", "label")).drop("tf")
    return PreparedSides(model, train, test.persist(StorageLevel.MEMORY_AND_DISK))


def fit_models(model: PipelineModel, train: BinnedRows, params: ExperimentParams,
               models: tuple[str, ...] = ("dt", "rf")) -> FittedRegressors:
    """Fit and time the named models (``dt`` tree, ``rf`` forest) on packed training rows."""
    fitted = FittedRegressors(model)
    if "dt" in models:
        t = time.perf_counter()
        fitted.tree = tree_regressor(params.max_depth, params.seed, prediction_col="pred_dt").fit(train)
        fitted.dt_seconds = time.perf_counter() - t
    if "rf" in models:
        t = time.perf_counter()
        fitted.forest = forest_regressor(params.num_trees, params.max_depth, params.seed, prediction_col="pred_rf").fit(train)
        fitted.rf_seconds = time.perf_counter() - t
    return fitted


def save_forest(fitted: FittedRegressors, path: str) -> None:
    """Save the featurizer and the forest; the forest comes last and marks the pair as complete."""
    fitted.featurizer.write().overwrite().save(os.path.join(path, "featurizer"))
    fitted.forest.write().overwrite().save(os.path.join(path, "forest"))


def load_forest(spark: SparkSession, path: str) -> FittedRegressors | None:
    """The saved featurizer and forest, or None if they were never saved in full."""
    try:
        spark.read.text(os.path.join(path, "forest", "data", "_SUCCESS")).count()
    except AnalysisException:
        return None
    return FittedRegressors(PipelineModel.load(os.path.join(path, "featurizer")),
                            forest=RandomForestRegressionModel.load(os.path.join(path, "forest")))


def fit_regressors(reviews: DataFrame, params: ExperimentParams, models: tuple[str, ...] = ("dt", "rf")) -> FittedRegressors:
    """Fit the featurizer on the train side of split reviews, then the named models.

    Training rows are cached (memory, spilling to disk) only while the models fit;
    a lost executor recomputes its share from the input.
    """
    model, train = fit_train_side(reviews, params)
    try:
        return fit_models(model, train, params, models)
    finally:
        train.release()


def summary_text(value) -> str:
    """Integers in decimal; doubles in their shortest round-trip digits with at least one decimal."""
    if isinstance(value, bool):
        return str(value).lower()
    if isinstance(value, (int, np.integer)):
        return str(int(value))
    if isinstance(value, (float, np.floating)):
        v = float(value)
        if v != v:
            return "NaN"
        if v in (float("inf"), float("-inf")):
            return "Infinity" if v > 0 else "-Infinity"
        return np.format_float_positional(v, unique=True, trim="0")
    return str(value)


@dataclass
class ExperimentResult:
    """The summary of one experiment and its cached, scored test side."""

    summary: dict
    scored: DataFrame

    def row(self, spark: SparkSession) -> DataFrame:
        """The summary as a one-row DataFrame, without the input location."""
        s = {k: v for k, v in self.summary.items() if k != "input"}
        cols = [
            ("reviews", "bigint"), ("train", "bigint"), ("test", "bigint"), ("numFeatures", "int"),
            ("trainFraction", "double"), ("maxDepth", "int"), ("numTrees", "int"), ("seed", "bigint"),
            ("dt_depth", "int"), ("rf_trees", "int"),
        ] + [(f"dt_{m}", "double") for m in ev.MEASURES] + [("dt_train_seconds", "double")] + [
            (f"rf_{m}", "double") for m in ev.MEASURES] + [("rf_train_seconds", "double"), ("total_seconds", "double")]
        names = {"numFeatures": "num_features", "trainFraction": "train_fraction", "maxDepth": "max_depth",
                 "numTrees": "num_trees"}
        schema = ", ".join(f"{names.get(c, c)} {t}" for c, t in cols)
        values = tuple(
            None if s[c] is None else (float(s[c]) if t == "double" else int(s[c])) for c, t in cols
        )
        return spark.createDataFrame([values], schema)

    def summary_lines(self) -> list[tuple[int, str, str, str]]:
        """``(position, key, value, key=value)`` for the 24 summary lines, in order."""
        out = []
        for i, key in enumerate(SUMMARY_KEYS):
            value = summary_text(self.summary[key])
            out.append((i, key, value, f"{key}={value}"))
        return out


def _check(params: ExperimentParams) -> None:
    problems = params.problems()
    if problems:
        raise ValueError(f"invalid experiment parameters: {', '.join(problems)}")


def dump_sides(lines: DataFrame, params: ExperimentParams) -> DataFrame:
    """Reviews of raw dump lines (``line_no, line``) with their side of the key split."""
    return with_side(load_reviews(spread(lines.select("line_no", "line"), "line_no")), params.train_fraction, params.seed)


def run_experiment(spark: SparkSession, lines: DataFrame, params: ExperimentParams = ExperimentParams(),
                   output_dir: str | None = None, input_label: str = "") -> ExperimentResult:
    """Run the experiment over raw dump lines (``line_no, line``), split by key, and write its reports.

    With ``output_dir`` it writes ``metrics/`` (24 key=value lines), ``sample_predictions/``
    (header and the 20 worst forest errors, tab-separated), and ``predictions_dt/`` and
    ``predictions_rf/`` (CSV with header), replacing earlier output. The caller unpersists
    ``result.scored`` when done with it.
    """
    _check(params)
    return run_on_sides(spark, dump_sides(lines, params), params, output_dir, input_label)


def run_file_experiment(spark: SparkSession, path: str, params: ExperimentParams = ExperimentParams(),
                        output_dir: str | None = None) -> ExperimentResult:
    """Run the experiment on JSON Lines files (a file, folder or glob) with a seeded random split.

    Sides are drawn once and stored with the reviews, so every count, model and report
    refers to the same ones. Everything else is as in ``run_experiment``.
    """
    _check(params)
    stored = os.path.join(output_dir or work_dir(spark, "file_experiment"), "reviews")
    read_review_files(spark, path).withColumn("side", random_side(params.train_fraction, params.seed)).write.mode("overwrite").parquet(stored)
    return run_on_sides(spark, spark.read.parquet(stored), params, output_dir, path)


def run_on_sides(spark: SparkSession, reviews: DataFrame, params: ExperimentParams, output_dir: str | None = None,
                 input_label: str = "", prepared: PreparedSides | None = None) -> ExperimentResult:
    """Run the experiment over split reviews (``review_id, text, label, side``).

    ``prepared`` holds their features if several experiments share them.
    """
    t0 = time.perf_counter()
    keep = ("review_id", "label")
    if prepared:
        fitted = fit_models(prepared.featurizer, prepared.train, params)
        scored = fitted.score_features(prepared.test, keep)
    else:
        fitted = fit_regressors(reviews, params)
        scored = fitted.score(side(reviews, TEST), keep)
    scored = scored.persist(StorageLevel.MEMORY_AND_DISK)
    m = scored.agg(F.count(F.lit(1)).alias("test"), *ev.rating_measures("label", "pred_dt", "dt_"),
                   *ev.rating_measures("label", "pred_rf", "rf_")).first()
    total = time.perf_counter() - t0
    train = int(idf_stage(fitted.featurizer).numDocs)
    summary = {
        "input": input_label, "reviews": train + m["test"], "train": train, "test": m["test"],
        "numFeatures": int(params.num_features), "trainFraction": float(params.train_fraction),
        "maxDepth": int(params.max_depth), "numTrees": int(params.num_trees), "seed": int(params.seed),
        "dt_depth": int(fitted.tree.depth), "rf_trees": int(fitted.forest.getNumTrees),
    }
    for prefix, seconds in (("dt_", fitted.dt_seconds), ("rf_", fitted.rf_seconds)):
        for name in ev.MEASURES:
            summary[prefix + name] = m[prefix + name]
        summary[prefix + "train_seconds"] = float(seconds)
    summary["total_seconds"] = float(total)
    result = ExperimentResult(summary, scored)
    if output_dir:
        write_reports(spark, result, output_dir)
    return result


def write_reports(spark: SparkSession, result: ExperimentResult, output_dir: str) -> None:
    """Write the summary, the error sample and both prediction files of one experiment."""
    lines = spark.createDataFrame(result.summary_lines(), "position int, key string, value string, line string")
    sinks.write_text_report(lines, os.path.join(output_dir, "metrics"))
    for line in result.summary_lines():
        LOG.info(line[3])
    worst = ev.worst_errors(
        result.scored.select(
            "review_id", F.col("label").alias("actual"), "pred_dt", "pred_rf",
            star_round("pred_dt").alias("pred_dt_rounded"), star_round("pred_rf").alias("pred_rf_rounded"),
        ),
        20, group_cols=(),
    )
    sample = format_error_sample(worst).select(F.col("rank").cast("int").alias("position"), "line")
    header = spark.createDataFrame([(0, "\t".join(SAMPLE_HEADER))], "position int, line string")
    sinks.write_text_report(header.unionByName(sample), os.path.join(output_dir, "sample_predictions"))
    for model, col in (("dt", "pred_dt"), ("rf", "pred_rf")):
        records = result.scored.select(
            "review_id", F.col("label").alias("actual"), F.col(col).alias("prediction"),
            star_round(col).alias("prediction_rounded"),
        )
        sinks.write_prediction_csv(records, os.path.join(output_dir, f"predictions_{model}"))


def star_rating_experiment(spark: SparkSession, base_dir: str, output_dir: str | None = None,
                           params: ExperimentParams = ExperimentParams()) -> DataFrame:
    """Run the experiment over the whole dump and return its one summary row."""
    out = output_dir or work_dir(spark, "star_rating_experiment")
    result = run_experiment(spark, review_lines(spark, base_dir), params, out,
                            os.path.join(base_dir, "review_lines.parquet"))
    row = result.row(spark)
    result.scored.unpersist()
    return row


def experiment_from_files(spark: SparkSession, path: str, output_dir: str | None = None,
                          params: ExperimentParams = ExperimentParams()) -> DataFrame:
    """Run the experiment on JSON Lines files and return its one summary row."""
    result = run_file_experiment(spark, path, params, output_dir or work_dir(spark, "experiment_from_files"))
    row = result.row(spark)
    result.scored.unpersist()
    return row


def export_summary(spark: SparkSession, base_dir: str, output_dir: str | None = None,
                   params: ExperimentParams = ExperimentParams()) -> DataFrame:
    """Run the experiment, write its summary file and return the 24 lines read back from it."""
    out = output_dir or work_dir(spark, "export_summary")
    result = run_experiment(spark, review_lines(spark, base_dir), params, out,
                            os.path.join(base_dir, "review_lines.parquet"))
    result.scored.unpersist()
    back = sinks.read_ordered_lines(spark, os.path.join(out, "metrics"), [])
    return back.select(
        "position",
        F.expr("substr(line, 1, instr(line, '=') - 1)").alias("key"),
        F.expr("substr(line, instr(line, '=') + 1)").alias("value"),
        "line",
    )
