"""Parse raw JSON Lines review dumps into labelled reviews.

Each line is parsed on its own with a declared schema, so a malformed line
never fails the job and no pass is spent on schema inference. ``stars`` is read
as the raw JSON token text and cast with ``try_cast``: a JSON number is taken as
is, a string such as ``"4"`` or ``" 4 "`` is cast after trimming, and anything
else (words, ``""``, ``true``) becomes null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

REVIEW_FIELDS = ("review_id", "text", "stars")
JSON_OPTIONS = {"mode": "PERMISSIVE", "allowSingleQuotes": "false"}

NOT_OBJECT = "not_object"
NULL_TEXT = "null_text"
BAD_LABEL = "bad_label"
KEPT = "kept"
CATEGORIES = (NOT_OBJECT, NULL_TEXT, BAD_LABEL, KEPT)


def parse_review_json(lines: DataFrame, line_col: str = "line", extra: tuple[str, ...] = ()) -> DataFrame:
    """Add ``is_object, review_id, text, label`` parsed from the JSON text in ``line_col``.

    The line is parsed as the content of an array, which must then hold exactly one
    object. So blank lines, ``null``, arrays, scalars, truncated objects, HTML, text after
    an object and two objects on a line all fail, while ``{}`` is an object without text.
    ``extra`` names further string fields to add as columns.
    """
    schema = "array<struct<" + ",".join(f"{name}:string" for name in REVIEW_FIELDS + extra) + ">>"
    parsed = F.from_json(F.concat(F.lit("["), F.col(line_col), F.lit("]")), schema, JSON_OPTIONS)
    # Unpacking the result keeps one parse: the optimizer would copy a plain column into every filter that uses it.
    once = F.inline(F.array(F.struct(parsed.alias("_reviews"))))
    review = F.when(F.size("_reviews") == 1, F.get("_reviews", F.lit(0)))
    return lines.select("*", once).withColumns({
        "is_object": review.isNotNull(), "review_id": review["review_id"], "text": review["text"],
        "label": review["stars"].try_cast("double"), **{name: review[name] for name in extra},
    }).drop("_reviews")


def load_category(is_object: str = "is_object", text: str = "text", label: str = "label") -> Column:
    """What loading does with a parsed line: one of ``CATEGORIES``, decided in this order."""
    return (
        F.when(~F.col(is_object), F.lit(NOT_OBJECT))
        .when(F.col(text).isNull(), F.lit(NULL_TEXT))
        .when(F.col(label).isNull() | F.isnan(F.col(label)), F.lit(BAD_LABEL))
        .otherwise(F.lit(KEPT))
    )


def categorize_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Every input line with its parsed fields and its load ``category``."""
    return parse_review_json(lines, line_col).withColumn("category", load_category())


def load_reviews(lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ("line_no",),
                 extra: tuple[str, ...] = ()) -> DataFrame:
    """Labelled reviews ``(*keep, review_id, text, label, *extra)`` from raw dump lines.

    Rows with null text or a null or NaN label are dropped; empty text, null ids,
    repeated ids and labels off the 1-5 grid all pass, as the training job expects.
    ``extra`` names further string fields of the review object to keep.
    """
    parsed = parse_review_json(lines, line_col, extra)
    return parsed.where(
        F.col("is_object") & F.col("text").isNotNull() & F.col("label").isNotNull() & ~F.isnan("label")
    ).select(*keep, "review_id", "text", "label", *extra)


def read_review_files(spark: SparkSession, path: str) -> DataFrame:
    """Load JSON Lines files (a file, folder or glob on any filesystem) as labelled reviews.

    Returns ``source_file, review_id, text, label``. Lines are read as text and parsed
    per line, so the same rules apply as for the ``review_lines`` table.
    """
    raw = spark.read.text(path).select(F.col("_metadata.file_path").alias("source_file"), F.col("value").alias("line"))
    return load_reviews(raw, keep=("source_file",))
