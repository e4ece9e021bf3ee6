"""Text feature jobs over the loaded reviews: terms, hashed counts, TF-IDF and corpus statistics."""

from __future__ import annotations

from pyspark.ml.feature import CountVectorizerModel, IDF
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textrating.functions.split import TEST, TRAIN
from textrating.functions.vectors import vector_entries
from textrating.operators import corpus, hashing, text, tfidf
from textrating.operators.text import add_tokens, fit_featurizer
from textrating.plans.common import (
    DEFAULT_FRACTION, DEFAULT_NUM_FEATURES, DEFAULT_SEED, loaded_reviews, side, split_reviews,
)

DEFAULT_VOCAB_SIZE = 65536


def review_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Loaded reviews with ``words, unigrams, bigrams, tokens``."""
    return add_tokens(loaded_reviews(spark, base_dir))


def tokenize(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lower-cased words of each review, split at single white-space characters."""
    return review_tokens(spark, base_dir).select("line_no", "words")


def remove_stopwords(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words of each review without English stop words, order and repeats kept."""
    return review_tokens(spark, base_dir).select("line_no", "unigrams")


def bigrams(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of consecutive stop-word-free words of each review."""
    return review_tokens(spark, base_dir).select("line_no", "bigrams")


def concat_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """The feature terms of each review: unigrams followed by bigrams."""
    return review_tokens(spark, base_dir).select("line_no", "tokens")


def hashed_tf(spark: SparkSession, base_dir: str, num_features: int = DEFAULT_NUM_FEATURES) -> DataFrame:
    """Hashed term counts: one row per review and bucket with a positive count."""
    return hashing.tf_entries(review_tokens(spark, base_dir), num_features)


def hash_collisions(spark: SparkSession, base_dir: str, num_features: int = DEFAULT_NUM_FEATURES) -> DataFrame:
    """Distinct terms and occurrences per hash bucket, to judge a hash width."""
    return hashing.hash_collisions(review_tokens(spark, base_dir), num_features)


def fitted_featurizer(spark: SparkSession, base_dir: str, num_features: int = DEFAULT_NUM_FEATURES,
                      fraction: float = DEFAULT_FRACTION, seed: int = DEFAULT_SEED):
    """(split reviews, featurizer fitted on their train side)."""
    reviews = split_reviews(spark, base_dir, fraction, seed)
    return reviews, fit_featurizer(side(reviews, TRAIN), num_features)


def idf_weights(spark: SparkSession, base_dir: str, num_features: int = DEFAULT_NUM_FEATURES,
                fraction: float = DEFAULT_FRACTION, seed: int = DEFAULT_SEED) -> DataFrame:
    """Inverse document frequency per bucket, fitted on the train side only."""
    _, model = fitted_featurizer(spark, base_dir, num_features, fraction, seed)
    return tfidf.idf_table(spark, model)


def featurize(spark: SparkSession, base_dir: str, num_features: int = DEFAULT_NUM_FEATURES,
              fraction: float = DEFAULT_FRACTION, seed: int = DEFAULT_SEED) -> DataFrame:
    """TF-IDF entries of both sides, with weights fitted on the train side only."""
    reviews, model = fitted_featurizer(spark, base_dir, num_features, fraction, seed)
    return tfidf.tfidf_entries(text.featurize(model, reviews, ("line_no", "side")), keep=("line_no", "side")).select(
        "line_no", "side", "bucket", "weight"
    )


def unseen_test_buckets(spark: SparkSession, base_dir: str, num_features: int = DEFAULT_NUM_FEATURES,
                        fraction: float = DEFAULT_FRACTION, seed: int = DEFAULT_SEED) -> DataFrame:
    """Buckets used by test reviews but by no train review, with their (largest) IDF weight."""
    reviews, model = fitted_featurizer(spark, base_dir, num_features, fraction, seed)
    counts = text.count_terms(model.stages[:-1], side(reviews, TEST), ())
    test_rows = counts.select(F.explode(vector_entries("tf")["index"]).alias("bucket")).groupBy("bucket").agg(F.count(F.lit(1)).alias("test_rows"))
    unseen = tfidf.idf_table(spark, model).where(F.col("doc_freq") == 0).select("bucket", "idf")
    return test_rows.join(F.broadcast(unseen), "bucket").select("bucket", "test_rows", "idf")


def corpus_token_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Corpus size in words, unigrams, bigrams, tokens and distinct terms."""
    return corpus.token_stats(review_tokens(spark, base_dir))


def top_terms(spark: SparkSession, base_dir: str, k: int = 100) -> DataFrame:
    """The most frequent feature terms with their occurrences and review counts."""
    return corpus.top_terms(review_tokens(spark, base_dir), k)


def term_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """How the reviews that use each feature term are rated."""
    return corpus.term_ratings(review_tokens(spark, base_dir))


def approx_distinct_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sketch estimates of distinct terms and distinct unigrams."""
    return corpus.approx_distinct_terms(review_tokens(spark, base_dir))


def approx_top_terms(spark: SparkSession, base_dir: str, support: float = 0.001) -> DataFrame:
    """Frequent terms above a support, found with bounded memory per task."""
    return corpus.frequent_terms(review_tokens(spark, base_dir), support)


def approx_text_length_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate quantiles of review length in characters and in terms."""
    return corpus.length_quantiles(review_tokens(spark, base_dir))


def train_vocabulary(reviews_with_tokens: DataFrame, vocab_size: int = DEFAULT_VOCAB_SIZE) -> DataFrame:
    """The vocabulary of the train side of split, tokenized reviews."""
    return corpus.vocabulary(side(reviews_with_tokens, TRAIN), vocab_size)


def vocabulary(spark: SparkSession, base_dir: str, vocab_size: int = DEFAULT_VOCAB_SIZE,
               fraction: float = DEFAULT_FRACTION, seed: int = DEFAULT_SEED) -> DataFrame:
    """The most frequent train terms, up to ``vocab_size``, with counts and document frequencies."""
    return train_vocabulary(add_tokens(split_reviews(spark, base_dir, fraction, seed)), vocab_size)


def vocabulary_featurizer(vocab: DataFrame, tokens_train: DataFrame):
    """(CountVectorizerModel over the fitted vocabulary, IDF fitted on the train counts).

    The vocabulary is at most ``vocab_size`` terms, a bound set by the caller, so it
    is safe to hand to the model through the driver.
    """
    terms = [r["term"] for r in vocab.orderBy("index").select("term").collect()]
    cv = CountVectorizerModel.from_vocabulary(terms, inputCol="tokens", outputCol="tf")
    idf = IDF(inputCol="tf", outputCol="features", minDocFreq=0).fit(cv.transform(tokens_train))
    return cv, idf


def vocabulary_tfidf(spark: SparkSession, base_dir: str, vocab_size: int = DEFAULT_VOCAB_SIZE,
                     fraction: float = DEFAULT_FRACTION, seed: int = DEFAULT_SEED) -> DataFrame:
    """TF-IDF entries over the fitted vocabulary for both sides, weights from the train side."""
    tokens = add_tokens(split_reviews(spark, base_dir, fraction, seed))
    cv, idf = vocabulary_featurizer(train_vocabulary(tokens, vocab_size), side(tokens, TRAIN))
    featurized = idf.transform(cv.transform(tokens))
    return tfidf.tfidf_entries(featurized, keep=("line_no", "side")).select(
        "line_no", "side", F.col("bucket").alias("index"), "count", "weight"
    )


