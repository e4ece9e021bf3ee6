"""How the number of distinct terms grows with each dump file, from small stored summaries.

Every file gets one row with a sketch of its terms. Sketches merge, so any set of files can be
counted without its texts, and a new file costs one pass over that file alone.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textrating.operators.text import add_tokens
from textrating.plans.common import spread
from textrating.session import work_dir
from textrating.sources.reviews import load_reviews
from textrating.sources.tables import review_lines

#: Base-2 logarithm of a sketch's size: about 4 KB a file, and errors of about 1.6%.
SKETCH_BITS = 12


def summarize_files(lines: DataFrame) -> DataFrame:
    """One row for each dump file: first landing, reviews, tokens, and a sketch of its distinct tokens (null without any)."""
    files = lines.groupBy("src_file").agg(F.min("loaded_at").alias("first_loaded"))
    tokens = add_tokens(load_reviews(spread(lines.select("line_no", "src_file", "line"), "line_no"), keep=("src_file",)))
    counted = tokens.select("src_file", F.explode(F.array_append(F.transform("tokens", lambda t: F.struct(t.alias("t"))), F.lit(None))).alias("token"))
    # Each review ends with one null, which counts the review and no token.
    found = counted.groupBy("src_file").agg(
        F.count_if(F.col("token").isNull()).alias("reviews"), F.count("token.t").alias("tokens"), F.hll_sketch_agg("token.t", F.lit(SKETCH_BITS)).alias("sketch"))
    return files.join(found, "src_file", "left").fillna(0, ["reviews", "tokens"])


def update_summaries(spark: SparkSession, lines: DataFrame, table: str) -> DataFrame:
    """Add the files that ``table`` lacks to it and return it. Only their lines are read."""
    names = lines.select("src_file").distinct()
    try:
        names = names.join(spark.read.parquet(table), "src_file", "left_anti")
    except AnalysisException:
        pass  # the first update
    new = [r.src_file for r in names.collect()]  # one name a file
    if new:
        summarize_files(lines.where(F.col("src_file").isin(new))).write.mode("append").parquet(table)
    return spark.read.parquet(table)


def growth(summaries: DataFrame) -> DataFrame:
    """Files in order of landing, with the estimated distinct terms of each and of all up to it."""
    in_order = Window.orderBy("first_loaded", "src_file")  # one small row a file
    merged = F.hll_union_agg("sketch").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow))

    def terms(sketch: str) -> Column:
        return F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0)).cast("long")

    return summaries.withColumns({"position": F.row_number().over(in_order).cast("long"), "merged": merged}).select(
        "src_file", "position", "reviews", "tokens", terms("sketch").alias("terms"), terms("merged").alias("terms_so_far"))


def vocabulary_growth(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Distinct terms by dump file and over time. Summaries stay in ``target`` for the next run."""
    table = os.path.join(target or work_dir(spark, "vocabulary_growth"), "summaries")
    return growth(update_summaries(spark, review_lines(spark, base_dir), table))
