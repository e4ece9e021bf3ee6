"""Streaming versions of loading, scoring and the running measures.

Sources are Parquet folders that files land in; every query keeps its progress and
state in a checkpoint folder, so a stopped query resumes without losing or repeating
rows. Appends go to file sinks, which commit each micro-batch exactly once.
Aggregations run in update mode and record the rows each micro-batch changed under
its batch id; rewriting a batch after a restart replaces that batch's rows, and the
current result is the latest version of every key.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textrating.functions.stars import star_round
from textrating.operators import evaluation as ev
from textrating.plans.common import split_reviews
from textrating.plans.experiment import ExperimentParams, fit_regressors, load_forest, save_forest
from textrating.session import work_dir
from textrating.sources import reviews as rv

LINE_SCHEMA = "line_no bigint, src_file string, loaded_at timestamp, line string"
REVIEW_SCHEMA = "line_no bigint, loaded_at timestamp, review_id string, text string, label double"
CLOCK_ALLOWANCE = "1 day"  # time zones and clocks that run ahead
EXPORT_SCHEMA = "run_id bigint, model string, review_id string, actual double, prediction double"


def _source(spark: SparkSession, path: str, schema: str, files_per_trigger: int | None) -> DataFrame:
    """A Parquet file stream.

    ``path`` is a table (``name.parquet``, one file or a folder of part files), a folder
    that files land in, or ``folder/pattern`` to pick files by name.
    """
    reader = spark.readStream.schema(schema)
    folder, name = os.path.split(path)
    if any(ch in name for ch in "*?["):
        reader = reader.option("pathGlobFilter", name)
        path = folder
    elif name.endswith(".parquet"):
        path = path[:-1] + "[t]"  # a pattern, as a stream takes no plain file
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(files_per_trigger))
    return reader.parquet(path)


def _run_to_end(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def ingest_reviews(spark: SparkSession, source: str, table: str, checkpoint: str,
                   files_per_trigger: int | None = None) -> None:
    """Parse landed dump lines into the review table until the source has no new files.

    Lines are parsed and filtered exactly as batch loading does; a malformed line
    simply yields no review. Safe to call again: it resumes from the checkpoint.
    """
    lines = _source(spark, source, LINE_SCHEMA, files_per_trigger)
    reviews = rv.load_reviews(lines, keep=("line_no", "loaded_at"))
    query = (
        reviews.writeStream.format("parquet").outputMode("append")
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start(table)
    )
    _run_to_end(query)


def score_stream(spark: SparkSession, reviews_table: str, fitted, table: str, checkpoint: str,
                 files_per_trigger: int | None = None) -> None:
    """Score reviews arriving in ``reviews_table`` with fixed, already fitted models."""
    reviews = _source(spark, reviews_table, REVIEW_SCHEMA, files_per_trigger)
    scored = fitted.score(reviews, ("line_no", "review_id")).select(
        "line_no", "review_id", F.col("pred_rf").alias("prediction"),
        star_round("pred_rf").alias("prediction_rounded"),
    )
    query = (
        scored.writeStream.format("parquet").outputMode("append")
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start(table)
    )
    _run_to_end(query)


def _record_updates(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(int(batch_id))).write.mode("overwrite").parquet(
            os.path.join(path, f"batch={int(batch_id)}")
        )
    return write


def run_updates(aggregated: DataFrame, updates: str, checkpoint: str) -> None:
    """Run an aggregation in update mode, recording each batch's changed rows under its id."""
    query = (
        aggregated.writeStream.outputMode("update").foreachBatch(_record_updates(updates))
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )
    _run_to_end(query)


def latest_rows(spark: SparkSession, updates: str, keys: list[str]) -> DataFrame:
    """The latest recorded version of every key."""
    rows = spark.read.parquet(updates)
    newest = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
    return rows.withColumn("_r", F.row_number().over(newest)).where(F.col("_r") == 1).drop("_r", "batch_id", "batch")


def review_day(line: str = "line"):
    """The review date of a raw line: first 10 characters of ``date`` as a date, null if not one."""
    raw = F.get_json_object(F.col(line), "$.date")
    return F.try_to_timestamp(F.substring(raw, 1, 10), F.lit("yyyy-MM-dd")).cast("date")


def daily_star_counts(spark: SparkSession, source: str, updates: str, checkpoint: str,
                      files_per_trigger: int | None = None) -> None:
    """Per review day: loaded reviews and their mean label, late lines updating their day."""
    lines = _source(spark, source, LINE_SCHEMA, files_per_trigger).withColumn("day", review_day())
    reviews = rv.load_reviews(lines, keep=("line_no", "day"))
    counts = reviews.groupBy("day").agg(F.count(F.lit(1)).alias("reviews"), F.avg("label").alias("mean_label"))
    run_updates(counts, updates, checkpoint)


def hourly_counts(spark: SparkSession, source: str, table: str, checkpoint: str, delay: str = "1 day",
                  files_per_trigger: int | None = None) -> None:
    """Hourly review counts by review time; the watermark finalises windows, late lines are dropped.

    A line that landed more than ``delay`` after its review time is discarded outright,
    so what counts as too late never depends on how lines were batched. So is a review
    dated more than a day after it landed, as it would push the watermark past lines that
    are on time. Windows are
    appended once the watermark (latest review time seen minus ``delay``) passes their
    end, which bounds the state kept per open hour.
    """
    lines = _source(spark, source, LINE_SCHEMA, files_per_trigger)
    timed = lines.withColumn(
        "review_time", F.try_to_timestamp(F.get_json_object("line", "$.date"), F.lit("yyyy-MM-dd HH:mm:ss"))
    )
    reviews = rv.load_reviews(timed, keep=("line_no", "loaded_at", "review_time")).where(
        F.col("review_time").isNotNull() & (F.col("review_time") >= F.col("loaded_at") - F.expr(f"INTERVAL {delay}"))
        & (F.col("review_time") <= F.col("loaded_at") + F.expr(f"INTERVAL {CLOCK_ALLOWANCE}"))
    )
    counts = (
        reviews.withWatermark("review_time", delay)
        .groupBy(F.window("review_time", "1 hour"))
        .agg(F.count(F.lit(1)).alias("reviews"))
        .select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "reviews")
    )
    query = (
        counts.writeStream.format("parquet").outputMode("append")
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start(table)
    )
    _run_to_end(query)


def running_rating_metrics(spark: SparkSession, source: str, updates: str, checkpoint: str,
                           files_per_trigger: int | None = None) -> None:
    """Running measures per run and regressor over prediction rows read as a stream."""
    rows = ev.regressor_rows(_source(spark, source, EXPORT_SCHEMA, files_per_trigger))
    run_updates(ev.rating_metrics(rows, ["run_id", "model"]), updates, checkpoint)


def _seen_before(spark: SparkSession, path: str, batch_id: int) -> DataFrame | None:
    """The lines seen up to the batch before this one; None for the first."""
    return spark.read.parquet(os.path.join(path, f"batch={batch_id - 1}")) if batch_id else None


def ingest_new_reviews(spark: SparkSession, source: str, target: str, days: int = 90, files_per_trigger: int | None = None) -> None:
    """Parse landed lines into ``target/reviews``, leaving out lines already seen in the last ``days``.

    Files must arrive in the order of ``loaded_at``. What is remembered is a digest of each line and when it
    last landed, and only while it can still matter. Each batch writes its reviews and this memory under its
    own number, from the memory of the batch before, so a batch that runs again replaces its own output.
    """
    reviews, seen = os.path.join(target, "reviews"), os.path.join(target, "seen")
    limit = F.expr(f"INTERVAL {int(days) * 24} HOURS")

    def take(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        day = F.floor(F.unix_seconds("loaded_at") / 86400)
        # Within a day only a line's first landing can be new, so at most one row a day is put in order.
        daily = batch.groupBy("digest", day.alias("day")).agg(F.min(F.struct("loaded_at", "line_no")).alias("first"), F.max("loaded_at").alias("last"))
        before = _seen_before(batch.sparkSession, seen, batch_id)
        known = daily if before is None else daily.unionByName(before, allowMissingColumns=True)
        in_order = Window.partitionBy("digest").orderBy("last", F.col("first").isNotNull())
        previous = F.lag("last").over(in_order)
        new = known.withColumn("previous", previous).where(
            F.col("first").isNotNull() & (F.col("previous").isNull() | (F.col("first.loaded_at") > F.col("previous") + limit)))
        batch.join(new.select("first.line_no"), "line_no", "left_semi").drop("digest").write.mode("overwrite").parquet(
            os.path.join(reviews, f"batch={batch_id}"))
        latest = batch.agg(F.max("loaded_at")).first()[0]
        kept = known.groupBy("digest").agg(F.max("last").alias("last"))
        if latest is not None:
            kept = kept.where(F.col("last") >= F.lit(latest) - limit)
        kept.write.mode("overwrite").parquet(os.path.join(seen, f"batch={batch_id}"))
        batch.unpersist()

    lines = _source(spark, source, LINE_SCHEMA, files_per_trigger).withColumn("digest", F.unhex(F.sha2("line", 256)))
    query = (
        rv.load_reviews(lines, keep=("line_no", "loaded_at", "digest")).writeStream.foreachBatch(take)
        .option("checkpointLocation", os.path.join(target, "checkpoint")).trigger(availableNow=True).start()
    )
    _run_to_end(query)


def _table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def stream_load_reviews(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Ingest the dump as a stream into a review table; return the table."""
    out = target or work_dir(spark, "stream_load_reviews")
    table = os.path.join(out, "reviews")
    ingest_reviews(spark, _table_path(base_dir, "review_lines"), table, os.path.join(out, "checkpoint"))
    return spark.read.schema(REVIEW_SCHEMA).parquet(table)


def stream_new_reviews(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Ingest the dump as a stream without lines seen in the last 90 days; return the review table."""
    out = target or work_dir(spark, "stream_new_reviews")
    ingest_new_reviews(spark, _table_path(base_dir, "review_lines"), out)
    return spark.read.schema(REVIEW_SCHEMA).parquet(os.path.join(out, "reviews")).drop("batch")


def stream_scoring(spark: SparkSession, base_dir: str, target: str | None = None,
                   params: ExperimentParams = ExperimentParams()) -> DataFrame:
    """Score the streamed reviews with a forest fitted once on a batch read; return the predictions.

    The fitted models are saved under the target, so a restart scores with the same ones.
    """
    out = target or work_dir(spark, "stream_scoring")
    models = os.path.join(out, "models")
    fitted = load_forest(spark, models)
    if fitted is None:
        fitted = fit_regressors(split_reviews(spark, base_dir, params.train_fraction, params.seed), params, ("rf",))
        save_forest(fitted, models)
    reviews = os.path.join(out, "reviews")
    ingest_reviews(spark, _table_path(base_dir, "review_lines"), reviews, os.path.join(out, "ingest_checkpoint"))
    predictions = os.path.join(out, "predictions")
    score_stream(spark, reviews, fitted, predictions, os.path.join(out, "score_checkpoint"))
    return spark.read.parquet(predictions).select("line_no", "review_id", "prediction", "prediction_rounded")


def stream_daily_star_counts(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Per-day review counts and mean rating maintained by a stream; return the current rows."""
    out = target or work_dir(spark, "stream_daily_star_counts")
    updates = os.path.join(out, "updates")
    daily_star_counts(spark, _table_path(base_dir, "review_lines"), updates, os.path.join(out, "checkpoint"))
    return latest_rows(spark, updates, ["day"]).select("day", "reviews", "mean_label")


def stream_windowed_counts_watermark(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Finalised hourly review counts; return the appended windows."""
    out = target or work_dir(spark, "stream_windowed_counts")
    table = os.path.join(out, "hourly")
    hourly_counts(spark, _table_path(base_dir, "review_lines"), table, os.path.join(out, "checkpoint"))
    return spark.read.schema("window_start timestamp, window_end timestamp, reviews bigint").parquet(table)


def stream_rating_metrics(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Running measures per run and regressor over the streamed exports; return the current rows."""
    out = target or work_dir(spark, "stream_rating_metrics")
    updates = os.path.join(out, "updates")
    running_rating_metrics(spark, _table_path(base_dir, "prediction_exports"), updates,
                           os.path.join(out, "checkpoint"))
    return latest_rows(spark, updates, ["run_id", "model"]).select(
        "run_id", "model", "rows", "rmse", "mae", "rounded_accuracy", "within1_accuracy", "bucket3_accuracy"
    )


__all__ = [
    "ingest_reviews", "ingest_new_reviews", "stream_new_reviews", "score_stream", "daily_star_counts", "hourly_counts", "running_rating_metrics",
    "latest_rows", "stream_load_reviews", "stream_scoring", "stream_daily_star_counts",
    "stream_windowed_counts_watermark", "stream_rating_metrics",
]
