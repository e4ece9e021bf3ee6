"""Whole jobs: the experiment and its files, subsets, sweeps, validation and streams."""

from __future__ import annotations

import datetime as dt
import os
import shutil

import pytest
from pyspark.sql import functions as F

from textrating.plans import experiment, loading
from textrating.sources.subsets import write_review_subsets
from textrating.sources.tables import review_lines
from textrating.streaming import jobs as streaming


@pytest.fixture(scope="module")
def small(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_invalid_parameters_are_rejected(spark, small):
    with pytest.raises(ValueError):
        experiment.run_experiment(spark, review_lines(spark, small), experiment.ExperimentParams(train_fraction=1.0))


def test_summary_values():
    assert experiment.summary_text(0.8) == "0.8" and experiment.summary_text(1.0) == "1.0"
    assert experiment.summary_text(1e-05) == "0.00001" and experiment.summary_text(7) == "7"


def test_review_subsets_skip_complete_sizes(spark, small, scratch):
    lines = review_lines(spark, small)
    first = write_review_subsets(spark, lines, scratch, (100, 300, 100000), loading.prefix_lines).collect()
    assert all(r.written for r in first)
    total = lines.count()
    assert [r.lines for r in first] == [100, 300, min(100000, total)]
    shutil.rmtree(os.path.join(scratch, "reviews_300.json"))
    again = {r.n: r.written for r in write_review_subsets(spark, lines, scratch, (100, 300, 100000),
                                                          loading.prefix_lines).collect()}
    assert again == {100: False, 300: True, 100000: False}
    folder = os.path.join(scratch, "reviews_100.json")
    written = []
    for name in sorted(f for f in os.listdir(folder) if f.startswith("part-")):
        with open(os.path.join(folder, name), encoding="utf-8") as fh:
            written += fh.read().split("\n")[:-1]
    want = [r.line for r in lines.orderBy("line_no").limit(100).collect()]
    assert written == want


def _land_in_two_parts(spark, small, scratch):
    src = os.path.join(scratch, "landing")
    lines = review_lines(spark, small)
    cut = lines.approxQuantile("line_no", [0.5], 0.0)[0]
    first, second = lines.where(F.col("line_no") <= cut), lines.where(F.col("line_no") > cut)
    return src, first, second, lines


def test_stream_ingest_resumes_without_loss_or_duplicates(spark, small, scratch):
    from textrating.sources.reviews import load_reviews

    src, first, second, lines = _land_in_two_parts(spark, small, scratch)
    table, ckpt = os.path.join(scratch, "reviews"), os.path.join(scratch, "ckpt")
    first.write.parquet(os.path.join(src, "part1"))
    streaming.ingest_reviews(spark, os.path.join(src, "*", "*.parquet"), table, ckpt)
    assert spark.read.parquet(table).count() == load_reviews(first.select("line_no", "line")).count()
    second.write.parquet(os.path.join(src, "part2"))
    streaming.ingest_reviews(spark, os.path.join(src, "*", "*.parquet"), table, ckpt)
    streaming.ingest_reviews(spark, os.path.join(src, "*", "*.parquet"), table, ckpt)
    got = spark.read.parquet(table)
    want = load_reviews(lines.select("line_no", "line"))
    assert got.count() == want.count() == got.select("line_no").distinct().count()
    assert got.select("line_no", "label").exceptAll(want.select("line_no", "label")).count() == 0


def test_streamed_scores_equal_batch_scores(spark, small, scratch):
    from textrating.plans.common import split_reviews
    from textrating.plans.experiment import fit_regressors

    params = experiment.ExperimentParams(num_features=256, num_trees=3, max_depth=4)
    reviews = split_reviews(spark, small)
    fitted = fit_regressors(reviews, params)
    src, first, second, _ = _land_in_two_parts(spark, small, scratch)
    first.write.parquet(os.path.join(src, "part1"))
    second.write.parquet(os.path.join(src, "part2"))
    table = os.path.join(scratch, "reviews")
    streaming.ingest_reviews(spark, os.path.join(src, "*", "*.parquet"), table, os.path.join(scratch, "c1"),
                             files_per_trigger=1)
    out = os.path.join(scratch, "scores")
    streaming.score_stream(spark, table, fitted, out, os.path.join(scratch, "c2"), files_per_trigger=1)
    streamed = {r.line_no: r.prediction for r in spark.read.parquet(out).collect()}
    batch = {r.line_no: r.pred_rf for r in fitted.score(reviews, ("line_no",)).collect()}
    assert streamed.keys() == batch.keys()
    assert all(streamed[k] == pytest.approx(batch[k]) for k in batch)


def test_streamed_daily_counts_equal_batch_counts(spark, small, scratch):
    from textrating.sources.reviews import load_reviews

    src, first, second, lines = _land_in_two_parts(spark, small, scratch)
    second.write.parquet(os.path.join(src, "part1"))
    first.write.parquet(os.path.join(src, "part2"))
    updates = os.path.join(scratch, "updates")
    streaming.daily_star_counts(spark, os.path.join(src, "*", "*.parquet"), updates, os.path.join(scratch, "c"),
                                files_per_trigger=1)
    got = {r.day: (r.reviews, r.mean_label) for r in streaming.latest_rows(spark, updates, ["day"]).collect()}
    batch = load_reviews(lines.withColumn("day", streaming.review_day()), keep=("line_no", "day"))
    want = {r.day: (r.n, r.m) for r in batch.groupBy("day").agg(F.count(F.lit(1)).alias("n"),
                                                                F.avg("label").alias("m")).collect()}
    assert got.keys() == want.keys()
    for day in want:
        assert got[day][0] == want[day][0] and got[day][1] == pytest.approx(want[day][1])


def test_watermark_drops_lines_that_arrive_too_late(spark, scratch):
    # Made-up lines: two batches; the second holds one review dated a year before the first batch.
    # One line is dated 2099 by mistake, which must not close windows that are still open.
    def line(i, date, landed=3):
        return (i, "f", dt.datetime(2022, 6, landed, 13), '{"review_id":"r%d","text":"ok","stars":4,"date":"%s"}' % (i, date))

    src = os.path.join(scratch, "landing")
    first = [line(1, "2022-06-01 10:15:00", 1), line(2, "2022-06-01 10:45:00", 1), line(3, "2022-06-03 12:00:00"),
             line(6, "2099-01-01 00:00:00")]
    second = [line(4, "2021-06-01 10:30:00"), line(5, "2022-06-03 12:30:00")]
    schema = streaming.LINE_SCHEMA
    spark.createDataFrame(first, schema).coalesce(1).write.parquet(os.path.join(src, "part1"))
    spark.createDataFrame(second, schema).coalesce(1).write.parquet(os.path.join(src, "part2"))
    table = os.path.join(scratch, "hourly")
    streaming.hourly_counts(spark, os.path.join(src, "*", "*.parquet"), table, os.path.join(scratch, "c"),
                            delay="1 day", files_per_trigger=1)
    got = {r.window_start: r.reviews for r in spark.read.parquet(table).collect()}
    assert got == {dt.datetime(2022, 6, 1, 10, 0): 2}


def test_streamed_metrics_equal_batch_metrics(spark, sf001):
    from textrating.plans.prediction_reports import rating_metrics

    batch = {(r.run_id, r.model): r for r in rating_metrics(spark, sf001).collect()}
    streamed = {(r.run_id, r.model): r for r in streaming.stream_rating_metrics(spark, sf001).collect()}
    assert batch.keys() == streamed.keys()
    for k in batch:
        assert streamed[k].rows == batch[k].rows
        assert streamed[k].rmse == pytest.approx(batch[k].rmse)
