"""What exported predictions are worth: calibration curves, and whether one model really beats another."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textrating.functions.split import split_unit
from textrating.operators.evaluation import regressor_rows
from textrating.session import work_dir
from textrating.sources.tables import prediction_exports

RUN = ["run_id", "model"]
#: Parts of a rating in which predictions are pooled on their own first.
CELLS = 64
DRAWS = 1000


def finite_predictions(exports: DataFrame) -> DataFrame:
    """Rows of the regressors whose actual and prediction are finite."""
    infinite = (float("inf"), float("-inf"), float("nan"))
    return regressor_rows(exports).where(~F.col("actual").isin(*infinite) & ~F.col("prediction").isin(*infinite))


def pool_violators(blocks: pd.DataFrame) -> pd.DataFrame:
    """Merges neighbouring blocks (low, high, n, total) until their means rise: the best never-falling steps."""
    kept: list[list[float]] = []
    for block in blocks.sort_values("low")[["low", "high", "n", "total"]].itertuples(index=False):
        kept.append(list(block))
        while len(kept) > 1 and kept[-2][3] * kept[-1][2] >= kept[-1][3] * kept[-2][2]:
            _, high, n, total = kept.pop()
            kept[-1][1] = high
            kept[-1][2] += n
            kept[-1][3] += total
    return pd.DataFrame(kept, columns=["low", "high", "n", "total"])


def calibration_curves(fit: DataFrame) -> DataFrame:
    """Corners of each run's and model's calibration curve: run_id, model, prediction, rating.

    The curve is the never-falling function of the prediction with the least squared error. Pooling may go in
    any order, so small ranges of predictions are pooled first, in parallel, and then their few blocks.
    """
    cell = F.floor(F.col("prediction") * CELLS)
    blocks = fit.groupBy(*RUN, "prediction", cell.alias("cell")).agg(F.count("*").cast("double").alias("n"), F.sum("actual").alias("total")).select(
        *RUN, "cell", F.col("prediction").alias("low"), F.col("prediction").alias("high"), "n", "total")

    def pool(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        return pool_violators(rows).assign(run_id=key[0], model=key[1])

    schema = "low double, high double, n double, total double, run_id long, model string"
    pooled = blocks.groupBy(*RUN, "cell").applyInPandas(pool, schema).groupBy(*RUN).applyInPandas(pool, schema)
    return pooled.select(*RUN, F.explode(F.array_distinct(F.array("low", "high"))).alias("prediction"), (F.col("total") / F.col("n")).alias("rating"))


def calibrate(rows: DataFrame, curves: DataFrame) -> DataFrame:
    """Rows with ``calibrated``: the curve at their prediction, level beyond its ends, null without a curve.

    Each straight piece is filed under the cells it crosses, so rows meet few pieces.
    """
    following = Window.partitionBy(*RUN).orderBy("prediction")
    pieces = curves.select(
        *RUN, F.col("prediction").alias("x0"), F.col("rating").alias("y0"), F.lead("prediction").over(following).alias("x1"),
        F.lead("rating").over(following).alias("y1")).where("x1 is not null").withColumn(
            "cell", F.explode(F.sequence(F.floor(F.col("x0") * CELLS), F.floor(F.col("x1") * CELLS))))
    ends = curves.groupBy(*RUN).agg(
        F.min(F.struct("prediction", "rating")).alias("lowest"), F.max(F.struct("prediction", "rating")).alias("highest"))
    x = F.col("prediction")
    inside = (F.col("r.run_id") == F.col("p.run_id")) & (F.col("r.model") == F.col("p.model")) & (F.floor(F.col("r.prediction") * CELLS) == F.col("cell")) & (
        x >= F.col("x0")) & (x < F.col("x1"))
    met = rows.alias("r").join(pieces.alias("p"), inside, "left").select("r.*", "x0", "x1", "y0", "y1").join(ends, RUN, "left")
    between = F.col("y0") + (F.col("y1") - F.col("y0")) * (x - F.col("x0")) / (F.col("x1") - F.col("x0"))
    return met.withColumn("calibrated", F.when(x <= F.col("lowest.prediction"), F.col("lowest.rating")).when(
        x >= F.col("highest.prediction"), F.col("highest.rating")).otherwise(between)).select(*rows.columns, "calibrated")


def calibrated_ratings(spark: SparkSession, base_dir: str, target: str | None = None, seed: int = 43) -> DataFrame:
    """Errors of raw and calibrated predictions on the half of the reviews that the curves weren't fitted on.

    Writes the curves to ``target/curves`` and every test row with its calibrated rating to ``target/ratings``.
    """
    out = target or work_dir(spark, "calibrated_ratings")
    rows = finite_predictions(prediction_exports(spark, base_dir)).withColumn(
        "fitted", F.coalesce(split_unit(seed, F.col("review_id")) < 0.5, F.lit(False)))
    curves, ratings = os.path.join(out, "curves"), os.path.join(out, "ratings")
    calibration_curves(rows.where("fitted")).write.parquet(curves)
    calibrate(rows.where("not fitted").drop("fitted"), spark.read.parquet(curves)).write.parquet(ratings)

    def errors(column: str, name: str) -> list:
        err = F.col(column) - F.col("actual")
        return [F.sqrt(F.avg(err * err)).alias(f"rmse_{name}"), F.avg(F.abs(err)).alias(f"mae_{name}")]

    tested = spark.read.parquet(ratings).groupBy(*RUN).agg(F.count("*").alias("test_rows"), *errors("prediction", "raw"), *errors("calibrated", "calibrated"))
    counts = rows.groupBy(*RUN).agg(F.count_if("fitted").alias("fit_rows"))
    return counts.join(tested, RUN, "left").select(
        *RUN, "fit_rows", F.coalesce("test_rows", F.lit(0)).alias("test_rows"), "rmse_raw", "mae_raw", "rmse_calibrated", "mae_calibrated")


def _times_drawn(keys: np.ndarray, draws: int) -> np.ndarray:
    """How often each draw takes each review: Poisson numbers of mean 1 that follow from the key alone."""
    odd = np.uint64(0x9E3779B97F4A7C15)
    x = keys.view(np.uint64)[:, None] + np.arange(1, draws + 1, dtype=np.uint64) * odd
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    share = (x >> np.uint64(32)).astype(np.uint32)
    chance, upto, times = np.exp(-1.0), 0.0, np.zeros(share.shape)
    for k in range(1, 12):
        upto += chance
        times += share >= np.uint32(upto * 2**32)
        chance /= k
    return times


def model_gaps(rows: DataFrame, draws: int = DRAWS) -> DataFrame:
    """Per run how much larger the tree's error is than the forest's, with the middle 95% of resampled gaps.

    Whole reviews are drawn with all their rows. Instead of drawing again and again, one pass gives every
    review a random weight for each draw and adds up weighted errors.
    """
    sums = ["dt_s", "dt_n", "rf_s", "rf_n"]
    err = (F.col("prediction") - F.col("actual")) ** 2
    key = F.coalesce(F.xxhash64(F.when(F.col("review_id").isNotNull(), F.struct("review_id"))), F.lit(0))
    alone = F.when(F.col("review_id").isNull(), F.monotonically_increasing_id())
    by_model = [x for model in ("dt", "rf") for x in (
        F.sum(F.when(F.col("model") == model, err).otherwise(0.0)).alias(f"{model}_s"), F.count_if(F.col("model") == model).cast("double").alias(f"{model}_n"))]
    reviews = rows.withColumns({"alone": alone, "key": F.when(alone.isNotNull(), F.xxhash64(alone)).otherwise(key)}).groupBy(
        "run_id", "review_id", "alone", "key").agg(*by_model)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, np.ndarray] = {}
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                runs, values = part.column(0).to_numpy(), np.stack([part.column(k).to_numpy() for k in range(2, 6)])
                times = _times_drawn(part.column(1).to_numpy(), draws)
                for run in np.unique(runs).tolist():
                    held[run] = held.get(run, 0) + values[:, runs == run] @ times[runs == run]
        for run, total in held.items():
            yield pa.RecordBatch.from_arrays([pa.array([run] * draws), pa.array(range(draws)), *map(pa.array, total)], ["run_id", "draw", *sums])

    def gap() -> Column:
        return F.sqrt(F.try_divide("dt_s", "dt_n")) - F.sqrt(F.try_divide("rf_s", "rf_n"))

    drawn = reviews.select("run_id", "key", *sums).mapInArrow(weigh, "run_id long, draw long, " + ", ".join(f"{x} double" for x in sums))
    drawn = drawn.groupBy("run_id", "draw").agg(*[F.sum(x).alias(x) for x in sums]).groupBy("run_id").agg(
        F.percentile(gap(), F.lit(0.025)).alias("low"), F.percentile(gap(), F.lit(0.975)).alias("high"))
    whole = reviews.groupBy("run_id").agg(F.count("*").alias("reviews"), *[F.sum(x).alias(x) for x in sums]).where("dt_n > 0 and rf_n > 0")
    return whole.select("run_id", "reviews", gap().alias("gap")).join(drawn, "run_id")


def model_gap_intervals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each run's forest beats its tree by more than chance: the gap between their errors and its 95% interval."""
    return model_gaps(finite_predictions(prediction_exports(spark, base_dir)))
