"""Jobs over time, learned ratings and prediction checks, against plain Python over small tables."""

from __future__ import annotations

import datetime as dt
import math
import os
import statistics
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from textrating.plans import prediction_checks, vocabulary_growth
from textrating.plans.experiment import ExperimentParams
from textrating.sources.tables import prediction_exports

QUICK = ExperimentParams(num_features=64, max_depth=3, num_trees=3)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def small(data_dir):
    return os.path.join(data_dir, "sf0.001")


def _new_lines(rows):
    """Numbers of the lines (line_no, file, loaded_at, line) not seen in the 90 days before."""
    last, new = {}, set()
    for k, _, at, line in sorted(rows, key=lambda r: (r[2], r[0])):
        if line not in last or at - last[line] > dt.timedelta(days=90):
            new.add(k)
        last[line] = at
    return new


def test_calibration_is_the_best_rising_curve(spark, small, scratch):
    from pyspark.ml.regression import IsotonicRegression

    rows = {(r.run_id, r.model): r for r in prediction_checks.calibrated_ratings(spark, small, scratch).collect()}
    exports = prediction_checks.finite_predictions(prediction_exports(spark, small))
    assert sum(r.fit_rows + r.test_rows for r in rows.values()) == exports.count()
    key = min(k for k in rows if k[1] == "rf")
    ratings = spark.read.parquet(os.path.join(scratch, "ratings")).where((F.col("run_id") == key[0]) & (F.col("model") == key[1]))
    u = prediction_checks.split_unit(43, F.col("review_id"))
    fit = exports.where((F.col("run_id") == key[0]) & (F.col("model") == key[1]) & (u < 0.5)).selectExpr("actual as label", "prediction as features")
    model = IsotonicRegression().fit(fit)
    xs, ys = model.boundaries.toArray(), model.predictions.toArray()
    found = ratings.collect()
    assert len(found) == rows[key].test_rows > 20
    assert [r.calibrated for r in found] == pytest.approx(np.interp([r.prediction for r in found], xs, ys).tolist())
    assert rows[key].rmse_calibrated == pytest.approx(math.sqrt(statistics.fmean((r.calibrated - r.actual) ** 2 for r in found)))


def test_gap_intervals_match_resampling(spark, small):
    run = prediction_exports(spark, small).agg(F.min("run_id")).first()[0]
    rows = prediction_checks.finite_predictions(prediction_exports(spark, small)).where(F.col("run_id") == run)
    got = prediction_checks.model_gaps(rows).first()
    sums = defaultdict(lambda: [0.0] * 4)
    for k, r in enumerate(rows.collect()):
        own = sums[r.review_id if r.review_id is not None else k]
        own[2 * (r.model == "rf")] += (r.prediction - r.actual) ** 2
        own[2 * (r.model == "rf") + 1] += 1
    values = np.array(list(sums.values()))

    def gap(total):
        return np.sqrt(total[..., 0] / total[..., 1]) - np.sqrt(total[..., 2] / total[..., 3])

    drawn = gap(np.random.default_rng(1).multinomial(len(values), [1 / len(values)] * len(values), 20000) @ values)
    low, high = np.quantile(drawn, [0.025, 0.975])
    assert got.reviews == len(values) and got.gap == pytest.approx(gap(values.sum(axis=0)))
    assert abs(got.low - low) < 0.1 * (high - low) and abs(got.high - high) < 0.1 * (high - low)
