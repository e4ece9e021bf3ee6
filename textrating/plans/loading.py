"""Loading, splitting and subsetting the raw review dump."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textrating.functions.positions import nth_smallest, ordinal_positions
from textrating.functions.split import TEST, TRAIN, check_fraction, random_side, split_side
from textrating.plans.common import DEFAULT_FRACTION, DEFAULT_SEED, loaded_reviews, split_reviews, spread
from textrating.session import work_dir
from textrating.sources import reviews as rv
from textrating.sources.subsets import write_review_subsets
from textrating.sources.tables import review_lines


def load_reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labelled reviews of the dump: one row per kept line."""
    return loaded_reviews(spark, base_dir)


def _category_counts(df: DataFrame) -> list:
    counts = [F.count(F.when(F.col("category") == c, 1)).alias(c) for c in rv.CATEGORIES]
    return [F.count(F.lit(1)).alias("lines")] + counts


def load_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """What loading did to the dump: lines read, unparsable, dropped for text or label, kept.

    Also counts kept rows with blank text and with a null review id. One pass.
    """
    lines = spread(review_lines(spark, base_dir).select("line_no", "line"), "line_no")
    cat = rv.categorize_lines(lines)
    kept = F.col("category") == rv.KEPT
    return cat.agg(
        *_category_counts(cat),
        F.count(F.when(kept & F.col("text").rlike(r"^\s*$"), 1)).alias("blank_text"),
        F.count(F.when(kept & F.col("review_id").isNull(), 1)).alias("null_id"),
    ).select("lines", *rv.CATEGORIES, "blank_text", "null_id")


def load_report_by_file(spark: SparkSession, base_dir: str) -> DataFrame:
    """The load categories per dump file, with the first and last landing time."""
    lines = spread(review_lines(spark, base_dir).select("line_no", "src_file", "loaded_at", "line"), "line_no")
    cat = rv.categorize_lines(lines)
    return cat.groupBy("src_file").agg(
        *_category_counts(cat),
        F.min("loaded_at").alias("first_loaded"),
        F.max("loaded_at").alias("last_loaded"),
    ).select(
        "src_file", "lines", *rv.CATEGORIES, "first_loaded", "last_loaded",
        (F.col(rv.KEPT) / F.col("lines")).alias("kept_share"),
    )


def off_grid_labels_by_file(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per dump file: loaded reviews, how many carry a label off the 1-5 star grid, and the label range.

    Loading keeps labels such as 0, 3.5 or 45, and a deep tree can isolate a handful of
    them in a leaf that then predicts far outside 1-5; this finds the files that write them.
    """
    lines = spread(review_lines(spark, base_dir).select("line_no", "src_file", "line"), "line_no")
    reviews = rv.load_reviews(lines, keep=("line_no", "src_file"))
    off = ~F.col("label").isin(1.0, 2.0, 3.0, 4.0, 5.0)
    return reviews.groupBy("src_file").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count(F.when(off, 1)).alias("off_grid"),
        F.min("label").alias("min_label"),
        F.max("label").alias("max_label"),
    ).withColumn("off_grid_share", F.col("off_grid") / F.col("reviews"))


def repeated_review_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Review ids on more than one loaded row, with how many versions (text, label) they carry."""
    reviews = loaded_reviews(spark, base_dir).where(F.col("review_id").isNotNull())
    versions = reviews.groupBy("review_id", "text", "label").agg(
        F.count(F.lit(1)).alias("rows"), F.min("line_no").alias("first_line"), F.max("line_no").alias("last_line")
    )
    return versions.groupBy("review_id").agg(
        F.sum("rows").alias("rows"),
        F.count(F.lit(1)).alias("versions"),
        F.min("first_line").alias("first_line"),
        F.max("last_line").alias("last_line"),
    ).where(F.col("rows") > 1)


def train_test_split(spark: SparkSession, base_dir: str, fraction: float = DEFAULT_FRACTION,
                     seed: int = DEFAULT_SEED) -> DataFrame:
    """Each loaded review with its side of the seeded key split."""
    return split_reviews(spark, base_dir, fraction, seed).select("line_no", "review_id", "side")


def random_split(spark: SparkSession, base_dir: str, fraction: float = DEFAULT_FRACTION,
                 seed: int = DEFAULT_SEED) -> DataFrame:
    """Each loaded review with its side of ``randomSplit([f, 1-f], seed)``, with Spark's seeded random draw.

    Which rows fall where depends on the partitioning, as with any random split.
    """
    fraction = check_fraction(fraction)
    reviews = loaded_reviews(spark, base_dir).select("line_no")
    train, test = reviews.randomSplit([fraction, 1.0 - fraction], seed=int(seed))
    return train.withColumn("side", F.lit(TRAIN)).unionByName(test.withColumn("side", F.lit(TEST)))


def split_stability(spark: SparkSession, base_dir: str, partitions: tuple[int, ...] = (50, 100, 200),
                    fraction: float = DEFAULT_FRACTION, seed: int = DEFAULT_SEED, target: str | None = None) -> DataFrame:
    """How many reviews change side when the same split runs over another number of partitions.

    The reviews are laid out anew for each count and split by key and at random. Sides that
    differ from those of the first count are written to ``target/moved``.
    """
    out = target or work_dir(spark, "split_stability")
    # The key split needs the text only where there is no id.
    rows = loaded_reviews(spark, base_dir).withColumn("text", F.when(F.col("review_id").isNull(), F.col("text"))).drop("label")
    for n in partitions:
        rows = rows.repartition(int(n), "line_no").sortWithinPartitions("line_no").withColumns({
            f"key_{n}": split_side(fraction, seed), f"random_{n}": random_side(fraction, seed)})
    rows.drop("review_id", "text").write.parquet(os.path.join(out, "sides"))
    sides = spark.read.parquet(os.path.join(out, "sides"))
    first = partitions[0]
    compared = sides.select("line_no", F.inline(F.array(*[
        F.struct(F.lit(int(n)).alias("partitions"), F.lit(method).alias("method"), F.col(f"{method}_{first}").alias("first_side"),
                 F.col(f"{method}_{n}").alias("side"))
        for n in partitions for method in ("key", "random")])))
    moved = F.col("side") != F.col("first_side")
    compared.where(moved).write.parquet(os.path.join(out, "moved"))
    key, drawn, train = F.col("method") == "key", F.col("method") == "random", F.col("side") == TRAIN
    return compared.groupBy("partitions").agg(
        F.count_if(key).alias("reviews"), F.count_if(key & train).alias("key_train"), F.count_if(key & moved).alias("key_moved"),
        F.count_if(drawn & train).alias("random_train"), F.count_if(drawn & moved).alias("random_moved"))


def split_counts(spark: SparkSession, base_dir: str, fraction: float = DEFAULT_FRACTION,
                 seed: int = DEFAULT_SEED) -> DataFrame:
    """Loaded rows, train rows and test rows, in one pass."""
    df = split_reviews(spark, base_dir, fraction, seed)
    return df.agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count(F.when(F.col("side") == TRAIN, 1)).alias("train"),
        F.count(F.when(F.col("side") == TEST, 1)).alias("test"),
    )


def label_distribution(spark: SparkSession, base_dir: str, fraction: float = DEFAULT_FRACTION,
                       seed: int = DEFAULT_SEED) -> DataFrame:
    """Rows per distinct label value, overall and per side, with the share of all rows."""
    df = split_reviews(spark, base_dir, fraction, seed)
    counts = df.groupBy("label").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count(F.when(F.col("side") == TRAIN, 1)).alias("train"),
        F.count(F.when(F.col("side") == TEST, 1)).alias("test"),
    )
    return counts.withColumn("share", F.col("reviews") / F.sum("reviews").over(Window.partitionBy()))


def split_leakage(spark: SparkSession, base_dir: str, fraction: float = DEFAULT_FRACTION,
                  seed: int = DEFAULT_SEED) -> DataFrame:
    """Texts present on both sides of the split, with their row counts per side."""
    df = split_reviews(spark, base_dir, fraction, seed)
    return (
        df.groupBy("text")
        .agg(
            F.count(F.when(F.col("side") == TRAIN, 1)).alias("train_rows"),
            F.count(F.when(F.col("side") == TEST, 1)).alias("test_rows"),
        )
        .where((F.col("train_rows") > 0) & (F.col("test_rows") > 0))
    )


def prefix_lines(lines: DataFrame, n: int) -> DataFrame:
    """The n lines with the smallest ``line_no`` (all when fewer), unchanged."""
    cutoff = nth_smallest(lines, "line_no", int(n))
    return lines if cutoff is None else lines.where(F.col("line_no") <= F.lit(cutoff))


def prefix_subset(spark: SparkSession, base_dir: str, n: int = 1000) -> DataFrame:
    """The first n raw lines in file order, with their 1-based position."""
    subset = prefix_lines(review_lines(spark, base_dir), n)
    return ordinal_positions(subset, "line_no").select("position", "line_no", "src_file", "loaded_at", "line")


def review_subsets(spark: SparkSession, base_dir: str, target: str | None = None,
                   sizes=(1000, 10000, 100000, 1000000)) -> DataFrame:
    """Write the nested ladder of dump prefixes as JSON Lines folders below ``target``."""
    out = target or work_dir(spark, "review_subsets")
    lines = review_lines(spark, base_dir)
    return write_review_subsets(spark, lines, out, sizes, prefix_lines)


__all__ = [
    "load_reviews", "load_report", "load_report_by_file", "off_grid_labels_by_file", "repeated_review_ids", "train_test_split",
    "random_split", "split_stability", "split_counts", "label_distribution", "split_leakage", "prefix_lines", "prefix_subset",
    "review_subsets",
]


# DuckDB statements over the raw tables that state what the loading and split jobs return.

LOADED_REVIEWS_CTE = """
parsed AS (
    SELECT line_no, src_file, loaded_at, line,
           coalesce(CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' END, false) AS is_object
    FROM review_lines
),
fields AS (
    SELECT line_no, src_file, loaded_at, is_object,
           CASE WHEN is_object THEN json_extract_string(line, '$.review_id') END AS review_id,
           CASE WHEN is_object THEN json_extract_string(line, '$.text') END AS text,
           CASE WHEN is_object THEN
               CASE WHEN json_type(line, '$.stars') = 'VARCHAR'
                        THEN TRY_CAST(trim(json_extract_string(line, '$.stars')) AS DOUBLE)
                    WHEN json_type(line, '$.stars') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
                        THEN TRY_CAST(json_extract(line, '$.stars') AS DOUBLE)
               END
           END AS label
    FROM parsed
),
categorized AS (
    SELECT *, CASE WHEN NOT is_object THEN 'not_object'
                   WHEN text IS NULL THEN 'null_text'
                   WHEN label IS NULL OR isnan(label) THEN 'bad_label'
                   ELSE 'kept' END AS category
    FROM fields
),
reviews AS (
    SELECT line_no, review_id, text, label FROM categorized WHERE category = 'kept'
),
split AS (
    SELECT *, CASE WHEN ('0x' || substr(md5('42:' || coalesce(review_id, text)), 1, 8))::BIGINT
                        / 4294967296.0 < 0.8 THEN 'train' ELSE 'test' END AS side
    FROM reviews
)"""

LOADED_REVIEWS_SQL = f"WITH {LOADED_REVIEWS_CTE} SELECT line_no, review_id, text, label FROM reviews"

LOAD_REPORT_SQL = f"""WITH {LOADED_REVIEWS_CTE}
SELECT count(*) AS lines,
       count(*) FILTER (WHERE category = 'not_object') AS not_object,
       count(*) FILTER (WHERE category = 'null_text') AS null_text,
       count(*) FILTER (WHERE category = 'bad_label') AS bad_label,
       count(*) FILTER (WHERE category = 'kept') AS kept,
       count(*) FILTER (WHERE category = 'kept' AND regexp_matches(text, '^[ \\t\\n\\x0B\\f\\r]*$')) AS blank_text,
       count(*) FILTER (WHERE category = 'kept' AND review_id IS NULL) AS null_id
FROM categorized"""

LOAD_REPORT_BY_FILE_SQL = f"""WITH {LOADED_REVIEWS_CTE}
SELECT src_file, count(*) AS lines,
       count(*) FILTER (WHERE category = 'not_object') AS not_object,
       count(*) FILTER (WHERE category = 'null_text') AS null_text,
       count(*) FILTER (WHERE category = 'bad_label') AS bad_label,
       count(*) FILTER (WHERE category = 'kept') AS kept,
       min(loaded_at) AS first_loaded, max(loaded_at) AS last_loaded,
       (count(*) FILTER (WHERE category = 'kept'))::DOUBLE / count(*) AS kept_share
FROM categorized GROUP BY src_file"""

TRAIN_TEST_SPLIT_SQL = f"WITH {LOADED_REVIEWS_CTE} SELECT line_no, review_id, side FROM split"

SPLIT_COUNTS_SQL = f"""WITH {LOADED_REVIEWS_CTE}
SELECT count(*) AS reviews, count(*) FILTER (WHERE side = 'train') AS train,
       count(*) FILTER (WHERE side = 'test') AS test
FROM split"""

LABEL_DISTRIBUTION_SQL = f"""WITH {LOADED_REVIEWS_CTE}
SELECT label, count(*) AS reviews, count(*) FILTER (WHERE side = 'train') AS train,
       count(*) FILTER (WHERE side = 'test') AS test,
       count(*)::DOUBLE / (SELECT count(*) FROM split) AS share
FROM split GROUP BY label"""

SPLIT_LEAKAGE_SQL = f"""WITH {LOADED_REVIEWS_CTE}
SELECT text, count(*) FILTER (WHERE side = 'train') AS train_rows,
       count(*) FILTER (WHERE side = 'test') AS test_rows
FROM split GROUP BY text
HAVING count(*) FILTER (WHERE side = 'train') > 0 AND count(*) FILTER (WHERE side = 'test') > 0"""

REPEATED_REVIEW_IDS_SQL = f"""WITH {LOADED_REVIEWS_CTE}
SELECT review_id, count(*) AS rows, count(DISTINCT (text, label)) AS versions,
       min(line_no) AS first_line, max(line_no) AS last_line
FROM reviews WHERE review_id IS NOT NULL GROUP BY review_id HAVING count(*) > 1"""

OFF_GRID_LABELS_BY_FILE_SQL = f"""WITH {LOADED_REVIEWS_CTE}
SELECT src_file, count(*) AS reviews,
       count(*) FILTER (WHERE label NOT IN (1.0, 2.0, 3.0, 4.0, 5.0)) AS off_grid,
       min(label) AS min_label, max(label) AS max_label,
       (count(*) FILTER (WHERE label NOT IN (1.0, 2.0, 3.0, 4.0, 5.0)))::DOUBLE / count(*) AS off_grid_share
FROM categorized WHERE category = 'kept' GROUP BY src_file"""

PREFIX_SUBSET_1000_SQL = """
SELECT row_number() OVER (ORDER BY line_no) AS position, line_no, src_file, loaded_at, line
FROM review_lines ORDER BY line_no LIMIT 1000"""
