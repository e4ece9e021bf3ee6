"""Turning predicted ratings into stars, bands and hit flags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def star_round(prediction: Column | str) -> Column:
    """Round half away from zero (2.5 gives 3), then clamp to [1, 5].

    ``least`` treats NaN as the largest value, so a NaN prediction clamps to 5.
    """
    return F.greatest(F.lit(1.0), F.least(F.lit(5.0), F.round(_col(prediction), 0)))


def star_bucket(value: Column | str) -> Column:
    """Three bands: 0 for values up to 2, 1 up to 3, 2 above (stars 1-2, 3, 4-5)."""
    c = _col(value)
    return F.when(c <= 2.0, F.lit(0)).when(c <= 3.0, F.lit(1)).otherwise(F.lit(2))


def exact_hit(star: Column | str, actual: Column | str) -> Column:
    """1.0 when the rounded star equals the unrounded actual rating."""
    return (_col(star) == _col(actual)).cast("double")


def within_one_hit(star: Column | str, actual: Column | str) -> Column:
    """1.0 when the rounded star is at most one star from the actual rating."""
    return (F.abs(_col(star) - _col(actual)) <= 1.0).cast("double")


def bucket_hit(star: Column | str, actual: Column | str) -> Column:
    """1.0 when the rounded star and the actual rating fall in the same band."""
    return (star_bucket(star) == star_bucket(actual)).cast("double")
