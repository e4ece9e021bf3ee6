"""Expressions and row keys that the corpus operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textrating.session import checkpoint_root

#: Runs of the six ASCII white-space characters; a word is what lies between them.
SPACES = r"[\x20\x09-\x0D]+"

#: Names of the key columns that operators add. Names that begin with ``_row_`` are reserved for such columns.
ROW_ID, ROW_HASH = "_row_id", "_row_hash"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """The words of a text in order."""
    return F.array_remove(F.split(text, SPACES), "")


def keyed(docs: DataFrame, text: str = "text") -> DataFrame:
    """Documents with a row key: the id (null first) and a hash of the text.

    Rows that repeat both id and text share a key, so they count as one document
    and every one of them gets its result.
    """
    return docs.withColumns({
        ROW_ID: F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63))),
        ROW_HASH: F.xxhash64(F.coalesce(F.col(text), F.lit(""))),
    })


def stored(frame: DataFrame, name: str) -> DataFrame:
    """The frame written once to the shared checkpoint folder and read back.

    Later readers neither repeat the work nor depend on the executors that did it.
    """
    import uuid

    path = f"{checkpoint_root(frame.sparkSession).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
