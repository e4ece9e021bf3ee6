"""Loading raw lines, the key split and exact prefix positions."""

from __future__ import annotations

import math

from pyspark.sql import functions as F
from textrating.functions.split import split_side
from textrating.sources import reviews as rv

# Made-up dump lines covering every loading rule.
LINES = [
    '{"review_id":"a","text":"x","stars":5}',
    '{"review_id":"b","text":"y","stars":"4"}',
    '{"review_id":"c","text":"y","stars":"five"}',
    '{"review_id":"d","text":null,"stars":3}',
    '{"review_id":"e","text":"","stars":9,"extra":1}',
    '{"text":"z","stars":3.5}',
    '{broken',
    'null', '[]', '{}', '', '   ', '"abc"', 'review_id,user_id,text', '\u0000\u0000',
    '{"review_id":"f","text":"q","stars":" 2 "}',
    '{"review_id":"g","text":"q","stars":"NaN"}',
    '{"review_id":"h","text":"\\u00e9t\\u00e9","stars":4.0}',
]


def lines_df(spark):
    return spark.createDataFrame([(i, l) for i, l in enumerate(LINES)], "line_no bigint, line string")


def test_load_reviews_keeps_only_usable_lines(spark):
    got = {r.review_id: r.label for r in rv.load_reviews(lines_df(spark)).collect()}
    assert got == {"a": 5.0, "b": 4.0, "e": 9.0, None: 3.5, "f": 2.0, "h": 4.0}


def test_text_is_decoded_and_kept_as_is(spark):
    rows = {r.review_id: r.text for r in rv.load_reviews(lines_df(spark)).collect()}
    assert rows["h"] == "été" and rows["e"] == ""


def test_categories_add_up(spark):
    cats = [r.category for r in rv.categorize_lines(lines_df(spark)).orderBy("line_no").collect()]
    assert cats.count(rv.KEPT) == 6
    assert cats.count(rv.NOT_OBJECT) == 8
    assert cats.count(rv.NULL_TEXT) == 2
    assert cats.count(rv.BAD_LABEL) == 2
    assert cats[9] == rv.NULL_TEXT


def test_key_split_is_stable_and_shared_by_ids(spark, sf001):
    from textrating.plans.common import loaded_reviews

    reviews = loaded_reviews(spark, sf001)
    a = {r.line_no: r.side for r in reviews.withColumn("side", split_side(0.8, 42)).collect()}
    b = {r.line_no: r.side for r in reviews.repartition(3).withColumn("side", split_side(0.8, 42)).collect()}
    assert a == b
    per_id = reviews.withColumn("side", split_side(0.8, 42)).where(F.col("review_id").isNotNull()).groupBy(
        "review_id").agg(F.count_distinct("side").alias("sides"))
    assert per_id.where("sides > 1").count() == 0
    n = len(a)
    train = sum(1 for s in a.values() if s == "train")
    assert abs(train - 0.8 * n) < 4 * math.sqrt(n * 0.16)


def test_fraction_outside_open_interval_is_rejected():
    import pytest

    for bad in (0.0, 1.0, -0.1, 1.5, None):
        with pytest.raises(ValueError):
            split_side(bad, 42)
