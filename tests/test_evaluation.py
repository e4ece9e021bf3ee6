"""Stars, bands, measures, comparisons and report formatting on hand-made predictions."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from textrating.functions.stars import star_bucket, star_round
from textrating.operators import evaluation as ev

# label, prediction, rounded, exact, within one, same band
METRIC_ROWS = [
    (1.0, 0.25, 1.0, 1.0, 1.0, 1.0), (2.0, 2.5, 3.0, 0.0, 1.0, 0.0), (3.0, 3.25, 3.0, 1.0, 1.0, 1.0),
    (4.0, 4.5, 5.0, 0.0, 1.0, 1.0), (5.0, 5.75, 5.0, 1.0, 1.0, 1.0), (5.0, 2.0, 2.0, 0.0, 0.0, 0.0),
    (3.0, 3.5, 4.0, 0.0, 1.0, 0.0), (1.0, 1.5, 2.0, 0.0, 1.0, 1.0),
]


def scored(spark):
    return spark.createDataFrame([(r[0], r[1]) for r in METRIC_ROWS], "actual double, prediction double")


def test_hit_flags_per_row(spark):
    rows = ev.with_hit_flags(scored(spark)).collect()
    for r, want in zip(rows, METRIC_ROWS):
        assert (r.prediction_rounded, r.correct, r.within1, r.bucket_ok) == want[2:]


def test_measures(spark):
    m = scored(spark).agg(*ev.rating_measures("actual", "prediction")).first()
    assert m.rmse == pytest.approx(1.182555, abs=1e-6)
    assert m.mae == pytest.approx(0.84375)
    assert (m.rounded_accuracy, m.within1_accuracy, m.bucket3_accuracy) == (0.375, 0.875, 0.625)


def test_star_edges(spark):
    df = spark.createDataFrame([(v,) for v in [0.25, 4.5, 5.75, 3.49, -0.5, 2.5, float("nan")]], "p double")
    assert [r[0] for r in df.select(star_round("p")).collect()] == [1.0, 5.0, 5.0, 3.0, 1.0, 3.0, 5.0]
    b = spark.createDataFrame([(v,) for v in [3.5, 0.0, -1.0, 2.0, 3.0, 45.0]], "c double")
    assert [r[0] for r in b.select(star_bucket("c")).collect()] == [2, 0, 0, 0, 1, 2]


def test_nan_prediction_makes_errors_nan(spark):
    df = spark.createDataFrame([(3.0, float("nan")), (4.0, 4.0)], "actual double, prediction double")
    m = df.agg(*ev.rating_measures("actual", "prediction")).first()
    assert math.isnan(m.rmse) and math.isnan(m.mae) and m.rounded_accuracy == 0.5


def exports(spark):
    # Made-up export rows: a repeated id, a null id and a NaN forest prediction.
    rows = [
        (1, "dt", "a", 4.0, 3.0), (1, "dt", "a", 4.0, 3.5), (1, "rf", "a", 4.0, 4.2),
        (1, "dt", None, 2.0, 2.0), (1, "rf", None, 2.0, 2.0),
        (1, "dt", "b", 1.0, 1.0), (1, "rf", "b", 1.0, float("nan")),
        (1, "dt", "c", 5.0, 5.0), (1, "rf", "c", 5.0, 1.0),
        (2, "dt", "a", 3.0, 3.0), (2, "rf", "a", 3.0, 3.0),
    ]
    return spark.createDataFrame(rows, "run_id bigint, model string, review_id string, actual double, prediction double")


def test_compare_models_multiplies_repeats_and_drops_null_ids(spark):
    c = ev.compare_models(exports(spark))
    assert c.where("run_id = 1 AND review_id = 'a'").count() == 2
    assert c.where(F.col("review_id").isNull()).count() == 0
    assert c.count() == 5


def test_worst_errors_rank_nan_first_then_error_then_id(spark):
    w = ev.worst_errors(ev.compare_models(exports(spark)), 3).where("run_id = 1").orderBy("rank").collect()
    assert [r.review_id for r in w] == ["b", "c", "a"]
    assert [r.rank for r in w] == [1, 2, 3]


def test_worst_errors_plan_limits_before_the_shuffle(spark):
    w = ev.worst_errors(ev.compare_models(exports(spark)), 20)
    plan = w._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan or "TakeOrderedAndProject" in plan
