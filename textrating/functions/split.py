"""The seeded key split: train or test decided by a hash of each review's key."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TRAIN = "train"
TEST = "test"


def check_fraction(fraction: float) -> float:
    """Reject a train fraction outside the open interval (0, 1)."""
    if fraction is None or not (0.0 < float(fraction) < 1.0):
        raise ValueError(f"train fraction must lie strictly between 0 and 1, got {fraction!r}")
    return float(fraction)


def split_unit(seed: int, key: Column) -> Column:
    """A number in [0, 1): the first 8 hex digits of md5(``seed:key``) over 2^32.

    It depends only on the key, so the split is the same under any partitioning or
    row order, and rows sharing a key always land on the same side.
    """
    digest = F.md5(F.concat(F.lit(f"{int(seed)}:"), key))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / F.lit(4294967296.0)


def random_side(fraction: float, seed: int) -> Column:
    """``'train'`` or ``'test'`` by a seeded random draw for each row, as ``randomSplit`` draws it.

    The draw depends on the partition and on the place within it, so it only repeats for
    rows in the same layout.
    """
    return F.when(F.rand(int(seed)) < F.lit(check_fraction(fraction)), F.lit(TRAIN)).otherwise(F.lit(TEST))


def split_side(fraction: float, seed: int, review_id: str = "review_id", text: str = "text") -> Column:
    """``'train'`` or ``'test'``; the key is the review id, or the text when the id is null."""
    fraction = check_fraction(fraction)
    key = F.coalesce(F.col(review_id), F.col(text))
    return F.when(split_unit(seed, key) < F.lit(fraction), F.lit(TRAIN)).otherwise(F.lit(TEST))
