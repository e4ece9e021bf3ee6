"""Results of whole jobs against counts in Python, and what the experiment's timers cover."""

from __future__ import annotations

import bisect
import math
import os
from collections import Counter, defaultdict

import pytest

from textrating.operators.text import add_tokens
from textrating.plans import experiment, loading, prediction_reports, text_features
from textrating.plans.common import split_reviews
from textrating.sources.tables import prediction_exports

QUICK = experiment.ExperimentParams(num_features=128, max_depth=3, num_trees=3)


@pytest.fixture(scope="module")
def small(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="module")
def reviews(spark, small):
    return add_tokens(split_reviews(spark, small)).select("line_no", "text", "tokens", "label", "side").collect()


def _near_rank(value, ordered, p):
    """Whether the rank of a value lies within a hundredth of the rows of ``p``."""
    slack = 0.01 * len(ordered) + 1
    return bisect.bisect_left(ordered, value) - slack <= p * len(ordered) <= bisect.bisect_right(ordered, value) + slack


@pytest.mark.parametrize("job", [loading.load_reviews, loading.load_report])
def test_each_line_is_parsed_once(spark, small, job):
    plan = job(spark, small)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 1


def test_vocabulary_weights_follow_the_formula(spark, small, reviews):
    train = [r for r in reviews if r.side == "train"]
    counts, found_in = Counter(t for r in train for t in r.tokens), Counter(t for r in train for t in set(r.tokens))
    terms = sorted(counts, key=lambda t: (-counts[t], t.encode()))[:500]
    want = {}
    for r in reviews:
        for term, n in Counter(r.tokens).items():
            want[r.line_no, term] = (r.side, n, n * math.log((len(train) + 1) / (found_in[term] + 1)))
    got = text_features.vocabulary_tfidf(spark, small, vocab_size=500).collect()
    chosen = set(terms)
    assert len(got) == sum(term in chosen for _, term in want)
    for row in got:
        assert (row.side, row["count"], row.weight) == pytest.approx(want[row.line_no, terms[row["index"]]])


def test_unseen_buckets(spark, small):
    rows = defaultdict(set)
    for r in text_features.hashed_tf(spark, small).collect():
        rows[r.bucket].add(r.line_no)
    train = {r.line_no for r in loading.train_test_split(spark, small).where("side = 'train'").collect()}
    want = {bucket: len(lines) for bucket, lines in rows.items() if not lines & train}
    got = text_features.unseen_test_buckets(spark, small).collect()
    assert {r.bucket: r.test_rows for r in got} == want
    assert all(r.idf == pytest.approx(math.log(len(train) + 1)) for r in got)


def test_length_quantiles(spark, small, reviews):
    chars, tokens = sorted(len(r.text) for r in reviews), sorted(len(r.tokens) for r in reviews)
    rows = text_features.approx_text_length_quantiles(spark, small).collect()
    assert sorted(r.p for r in rows) == [0.5, 0.9, 0.99, 1.0]
    assert all(_near_rank(r.chars_q, chars, r.p) and _near_rank(r.tokens_q, tokens, r.p) for r in rows)
    assert max((r.p, r.chars_q, r.tokens_q) for r in rows) == (1.0, chars[-1], tokens[-1])


def test_error_quantiles(spark, small):
    errors = defaultdict(list)
    for r in prediction_exports(spark, small).where("model in ('dt', 'rf') and not isnan(actual)").collect():
        errors[r.run_id, r.model].append(abs(r.prediction - r.actual))
    rows = prediction_reports.approx_error_quantiles(spark, small).collect()
    assert Counter((r.run_id, r.model) for r in rows) == dict.fromkeys(errors, 3)
    assert all(_near_rank(r.err_q, sorted(errors[r.run_id, r.model]), r.p) for r in rows)


def test_summary_lines_read_back(spark, small, scratch):
    rows = sorted(experiment.export_summary(spark, small, scratch, QUICK).collect())
    assert [(r.position, r.key) for r in rows] == list(enumerate(experiment.SUMMARY_KEYS))
    assert all(r.line == f"{r.key}={r.value}" for r in rows) and dict((r.key, r.value) for r in rows)["numTrees"] == "3"


def test_error_sample_lines_read_back(spark, small, scratch):
    want = {(r.run_id, r.rank): r.line for r in prediction_reports.report_formatting(spark, small).collect()}
    rows = prediction_reports.export_error_sample(spark, small, scratch).collect()
    assert {(r.run_id, r.position): r.line for r in rows if r.position} == want
    heads = [r for r in rows if not r.position]
    assert len(heads) == len({run for run, _ in want}) and {r.line.split("\t")[0] for r in heads} == {"review_id"}
