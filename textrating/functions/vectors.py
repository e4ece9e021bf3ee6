"""Flattening ML vectors into (index, value) entries without leaving the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def vector_entries(vector: Column | str) -> Column:
    """``array<struct<index:int, value:double>>`` of a vector's stored entries.

    Sparse vectors cost O(non-zeros) rather than O(size). Dense vectors list every position.
    """
    v = F.col(vector) if isinstance(vector, str) else vector
    parsed = F.unwrap_udt(v)
    # Dense vectors store no size.
    stored = F.size(parsed["values"])
    dense_positions = F.when(stored > 0, F.sequence(F.lit(0), stored - 1)).otherwise(F.array().cast("array<int>"))
    indices = F.when(parsed["type"] == 1, dense_positions).otherwise(parsed["indices"])
    return F.zip_with(indices, parsed["values"], lambda i, x: F.struct(i.alias("index"), x.alias("value")))
