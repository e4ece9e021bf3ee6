"""Text to terms, hashed counts, IDF and corpus statistics, against hand-made cases and brute force."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F
from textrating.operators.text import add_tokens, count_terms, english_stop_words, featurizer, fit_and_featurize
from textrating.plans import text_features

TOKEN_CASES = [
    ("The food was NOT good", ["the", "food", "was", "not", "good"], ["food", "good"], ["food good"]),
    ("Great!  Really great. ", ["great!", "", "really", "great."], ["great!", "", "really", "great."],
     ["great! ", " really", "really great."]),
    ("no, never again", ["no,", "never", "again"], ["no,", "never"], ["no, never"]),
    ("  lead", ["", "", "lead"], ["", "", "lead"], [" ", " lead"]),
    ("a\tb\nc", ["a", "b", "c"], ["b", "c"], ["b c"]),
    ("x\r\ny", ["x", "", "y"], ["x", "", "y"], ["x ", " y"]),
    ("the and", ["the", "and"], [], []),
    ("", [""], [""], []),
    (" ", [], [], []),
    ("İSTANBUL ΟΔΟΣ", ["i̇stanbul", "οδος"],
     ["i̇stanbul", "οδος"], ["i̇stanbul οδος"]),
]


def test_stop_list_is_sparks_english_list(spark):
    words = english_stop_words()
    assert len(words) == 181 and {"not", "no", "don't"} <= set(words)


def test_tokens_match_hand_made_cases(spark):
    df = spark.createDataFrame([(i, t[0]) for i, t in enumerate(TOKEN_CASES)], "line_no bigint, text string")
    rows = {r.line_no: r for r in add_tokens(df).collect()}
    for i, (_, words, unigrams, bigrams) in enumerate(TOKEN_CASES):
        r = rows[i]
        assert (r.words, r.unigrams, r.bigrams) == (words, unigrams, bigrams)
        assert r.tokens == unigrams + bigrams


def _corpus(spark, sf001):
    from textrating.plans.text_features import review_tokens

    return review_tokens(spark, sf001)


def test_fitting_and_featurizing_read_each_text_once(spark):
    texts = ["good soup", "bad soup and bread", "good good bread", "quiet place"]
    reads = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def read(text):
        reads.add(1)
        return text

    rows = spark.createDataFrame([(k, text) for k, text in enumerate(texts)], "line_no int, text string")
    once = fit_and_featurize(rows.withColumn("text", read.asNondeterministic()("text")), 64, ("line_no",), F.col("line_no") < 3)
    try:
        found = {r.line_no: r.features for r in once.rows.collect()}
    finally:
        once.release()
    assert reads.value == len(texts)
    stock = featurizer(64).fit(rows.where("line_no < 3"))
    assert found == {r.line_no: r.features for r in stock.transform(rows).collect()}


def test_counts_formed_in_batches_equal_those_of_the_stock_stages(spark):
    # Made-up texts: white space of all kinds, empty words, stop words in capitals, and letters with unusual lower cases.
    texts = ["", " ", "  a", "a  ", "a \t b", "The", "the and", " x y", "\u0130stanbul IS nice", "\u039a\u0391\u039b\u039f\u03a3 \u039f\u0394\u039f\u03a3.",
             "a\u03a3 b", "\U0001f600 Good   food", "x" * 40, "a\x0bb\x0cc\rd", "\x00 a", "\ua7c0 b", "   \u03a3  ", None, "good food good food"]
    rows = spark.createDataFrame(list(enumerate(texts)), "line_no bigint, text string")
    for width in (7, 2048):
        stages = featurizer(width).getStages()[:-1]
        stock = {r.line_no: r.tf for r in PipelineModel(stages).transform(rows).collect()}
        assert {r.line_no: r.tf for r in count_terms(stages, rows, ("line_no",)).collect()} == stock


def test_features_of_reviews_take_no_java_strings(spark, data_dir):
    """Stop words, pairs and hashing as stages of their own take most of the time on large dumps."""
    plan = text_features.featurize(spark, os.path.join(data_dir, "sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1
