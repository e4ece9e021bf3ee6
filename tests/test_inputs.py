"""Odd lines, tables stored as folders, prediction files and experiments on plain files."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from textrating.plans import experiment
from textrating.sources.reviews import categorize_lines, load_reviews
from textrating.sources.tables import review_lines
from textrating.streaming import jobs as streaming

GOOD = '{"text":"a","stars":4}'


@pytest.mark.parametrize("line, category", [
    (GOOD, "kept"), (GOOD + GOOD, "not_object"), (GOOD + "," + GOOD, "not_object"), (GOOD + " x", "not_object"), (GOOD + "}", "not_object"),
    ("{'text':'a','stars':4}", "not_object"), ("[" + GOOD + "]", "not_object"), ("null", "not_object"), (" ", "not_object"), ("{}", "null_text"),
])
def test_a_line_is_one_json_object(spark, line, category):
    assert categorize_lines(spark.createDataFrame([(line,)], "line string")).first().category == category


def test_streams_read_tables_of_many_files(spark, data_dir, scratch):
    small = os.path.join(data_dir, "sf0.001")
    review_lines(spark, small).repartition(3).write.parquet(os.path.join(scratch, "review_lines.parquet"))
    want = load_reviews(review_lines(spark, small)).count()
    for folder in (small, scratch):
        assert streaming.stream_load_reviews(spark, folder).count() == want
        assert streaming.stream_daily_star_counts(spark, folder).agg(F.sum("reviews")).first()[0] == want


def test_saved_forest_scores_alike(spark, data_dir, scratch):
    small, params = os.path.join(data_dir, "sf0.001"), experiment.ExperimentParams(num_features=128, num_trees=2, max_depth=3)
    assert experiment.load_forest(spark, scratch) is None
    fitted = experiment.fit_regressors(experiment.dump_sides(review_lines(spark, small), params), params, ("rf",))
    experiment.save_forest(fitted, scratch)
    reviews = load_reviews(review_lines(spark, small))
    first, second = (m.score(reviews, ("line_no",)).orderBy("line_no").collect() for m in (fitted, experiment.load_forest(spark, scratch)))
    assert first == second
