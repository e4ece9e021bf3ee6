"""The nested size ladder of dump prefixes, written as line-preserving text folders."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import AnalysisException

LADDER = (1000, 10000, 100000, 1000000)


def size_label(n: int) -> str:
    """1000 -> '1k', 1000000 -> '1m'."""
    if n % 1000000 == 0:
        return f"{n // 1000000}m"
    if n % 1000 == 0:
        return f"{n // 1000}k"
    return str(n)


def subset_path(target: str, n: int) -> str:
    return os.path.join(target, f"reviews_{size_label(n)}.json")


def count_lines(spark: SparkSession, path: str) -> int | None:
    """Lines in a committed text folder, or None when nothing was committed there.

    Spark commits a folder's files together at the end of a write, so a write that was
    stopped leaves no readable lines behind.
    """
    try:
        return spark.read.text(path).count()
    except AnalysisException:
        return None


def write_lines(lines: DataFrame, path: str) -> None:
    """Write the ``line`` column in ``line_no`` order, one text line per row, replacing ``path``.

    Range partitioning keeps part files in file order without a single-task sort.
    """
    parts = max(1, lines.sparkSession.sparkContext.defaultParallelism)
    (
        lines.repartitionByRange(parts, "line_no")
        .sortWithinPartitions("line_no")
        .select("line")
        .write.mode("overwrite")
        .text(path)
    )


def write_review_subsets(spark: SparkSession, lines: DataFrame, target: str, sizes,
                         prefix: Callable[[DataFrame, int], DataFrame]) -> DataFrame:
    """Write ``prefix(lines, n)`` for every n, skipping sizes already written in full.

    A size counts as written in full when its folder holds at least
    ``min(n, total lines)`` lines, so a rerun after completion writes nothing and a
    rerun after a stop redoes only the sizes that were not committed.
    Returns ``n, lines, written``.
    """
    total = lines.count()
    out = []
    for n in sorted(int(s) for s in sizes):
        path = subset_path(target, n)
        have = count_lines(spark, path)
        want = min(n, total)
        if have is not None and have >= want:
            out.append((n, int(have), False))
            continue
        write_lines(prefix(lines, n), path)
        out.append((n, int(count_lines(spark, path) or 0), True))
    return spark.createDataFrame(out, "n bigint, lines bigint, written boolean")


__all__ = ["LADDER", "size_label", "subset_path", "count_lines", "write_lines", "write_review_subsets"]
