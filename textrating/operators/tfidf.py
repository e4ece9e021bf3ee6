"""Fitted IDF weights and TF-IDF features as flat rows."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textrating.functions.vectors import vector_entries
from textrating.operators.text import idf_stage


def idf_table(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """One row per bucket: ``bucket, doc_freq, num_docs, idf`` of a fitted featurizer.

    The fitted state holds one number per bucket, so its size is bounded by the hash
    width, never by the data. A bucket unseen in training gets ln(m+1), the largest
    weight; a bucket present in every training row gets 0.
    """
    idf = idf_stage(model)
    weights = idf.idf.toArray().tolist()
    doc_freq = list(idf.docFreq)
    m = int(idf.numDocs)
    rows = [(i, int(doc_freq[i]), m, float(weights[i])) for i in range(len(weights))]
    return spark.createDataFrame(rows, "bucket int, doc_freq bigint, num_docs bigint, idf double")


def tfidf_entries(featurized: DataFrame, keep: tuple[str, ...] = ("line_no",)) -> DataFrame:
    """``(*keep, bucket, count, weight)`` for every stored entry of ``tf`` and ``features``.

    The IDF model keeps the sparsity pattern of the counts, so both vectors list the
    same buckets in the same order and zip position by position; a weight can be 0.
    """
    zipped = F.arrays_zip(vector_entries("tf").alias("c"), vector_entries("features").alias("w"))
    return (
        featurized.select(*keep, F.explode(zipped).alias("e"))
        .select(
            *keep,
            F.col("e.c.index").alias("bucket"),
            F.col("e.c.value").alias("count"),
            F.col("e.w.value").alias("weight"),
        )
    )
