"""Review text to feature terms, with stock Spark ML stages.

Text is lower-cased and split at every single white-space character (punctuation
stays attached), English stop words are dropped, consecutive surviving words form
bigrams, and the feature terms are the unigrams followed by the bigrams. Stop
words go before bigrams are formed, so "not good" becomes the single term "good".
All stages run in the JVM and need no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import IDF, NGram, SQLTransformer, HashingTF, StopWordsRemover, Tokenizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textrating.operators.term_hashing import hashed_counts

TOKEN_COLUMNS = ("words", "unigrams", "bigrams", "tokens")

# Tokenizing reads the text through coalesce(text, ''): loading already drops null
# text, but the optimizer may evaluate the tokenizer ahead of that filter when it
# pushes inferred predicates down, and the tokenizer cannot take a null.
TOKENIZER_INPUT = "_tokenizer_text"


class DropColumns(SQLTransformer):
    """A pipeline stage that drops helper columns."""

    def __init__(self, *cols: str):
        super().__init__()
        self.setStatement("SELECT * EXCEPT (" + ", ".join(f"`{c}`" for c in cols) + ") FROM __THIS__")


def english_stop_words() -> list[str]:
    """Spark's default English stop list (181 words, among them not, no and don't)."""
    return StopWordsRemover.loadDefaultStopWords("english")


def token_stages(text_col: str = "text", stop_words: list[str] | None = None) -> list:
    """Tokenizer, stop-word remover, bigrams and their concatenation as pipeline stages."""
    remover = StopWordsRemover(inputCol="words", outputCol="unigrams", caseSensitive=False, locale="en_US")
    if stop_words is not None:
        remover.setStopWords(list(stop_words))
    return [
        SQLTransformer(statement=f"SELECT *, coalesce(`{text_col}`, '') AS {TOKENIZER_INPUT} FROM __THIS__"),
        Tokenizer(inputCol=TOKENIZER_INPUT, outputCol="words"),
        remover,
        NGram(n=2, inputCol="unigrams", outputCol="bigrams"),
        SQLTransformer(statement="SELECT *, concat(unigrams, bigrams) AS tokens FROM __THIS__"),
        DropColumns(TOKENIZER_INPUT),
    ]


def add_tokens(reviews: DataFrame, text_col: str = "text", stop_words: list[str] | None = None) -> DataFrame:
    """Add ``words, unigrams, bigrams, tokens`` array columns to reviews with non-null text."""
    out = reviews
    for stage in token_stages(text_col, stop_words):
        out = stage.transform(out)
    return out


def each_term(tokens_df: DataFrame) -> DataFrame:
    """One row with its ``term`` for every feature term of every review.

    A plain ``explode`` lets the optimizer drop reviews without terms first, for which it
    forms the terms of every review several times more.
    """
    return tokens_df.select(F.explode_outer("tokens").alias("term")).where("term is not null")


def hashing_stage(num_features: int, input_col: str = "tokens", output_col: str = "tf") -> HashingTF:
    """Term counts hashed into ``num_features`` buckets (MurmurHash3, seed 42, of UTF-8 bytes)."""
    if int(num_features) < 1:
        raise ValueError(f"num_features must be positive, got {num_features}")
    return HashingTF(numFeatures=int(num_features), inputCol=input_col, outputCol=output_col)


def featurizer(num_features: int, text_col: str = "text", features_col: str = "features") -> Pipeline:
    """The whole featurizer: tokens, hashed counts ``tf`` and TF-IDF ``features``.

    Fit it on the train side only; the fitted IDF weights are then applied unchanged
    to every other row. No length normalisation is applied.
    """
    return Pipeline(
        stages=token_stages(text_col)
        + [hashing_stage(num_features), IDF(inputCol="tf", outputCol=features_col, minDocFreq=0)]
    )


# SQL and ``Tokenizer`` disagree on the lower case of a few capitals that are new in Unicode, and of some final sigmas.
UNSURE_CAPITALS = r"[\u03A3\u1C89\u2C2F\uA7C0-\uA7DC\x{10000}-\x{1EFFF}]"


def count_terms(stages: list, rows: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    """``(*keep, tf)`` as the featurizer's ``stages`` before its weights give them, in a fraction of the time."""
    remover, hashing = (next(s for s in stages if isinstance(s, kind)) for kind in (StopWordsRemover, HashingTF))
    unsure = F.when(F.col("text").rlike(UNSURE_CAPITALS), F.col("text")).otherwise(F.lit(""))
    rare = Tokenizer(inputCol="_unsure", outputCol="_words").transform(rows.withColumn("_unsure", unsure))
    text = F.when(F.col("_unsure") != "", F.array_join("_words", " ")).otherwise(F.lower(F.coalesce("text", F.lit(""))))
    return rare.select(*keep, hashed_counts(text, remover.getStopWords(), hashing.getNumFeatures()).alias("tf"))


def fit_featurizer(rows: DataFrame, num_features: int) -> PipelineModel:
    """The featurizer fitted on rows with a ``text``, without keeping their features."""
    *text, idf = featurizer(num_features).getStages()
    return PipelineModel([*text, idf.fit(count_terms(text, rows, ()))])


def featurize(model: PipelineModel, rows: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    """``(*keep, tf, features)``: what a fitted featurizer makes of rows with a ``text``."""
    return idf_stage(model).transform(count_terms(model.stages[:-1], rows, keep))


@dataclass
class Featurized:
    """A fitted featurizer and rows with their features, which follow from cached term counts."""

    featurizer: PipelineModel
    rows: DataFrame
    counts: DataFrame

    def release(self) -> None:
        self.counts.unpersist()


def fit_and_featurize(rows: DataFrame, num_features: int, keep: tuple[str, ...], fit_on: Column | None = None) -> Featurized:
    """Fit the featurizer and apply it to the same rows, turning each text into terms only once.

    Weights are fitted on the rows where ``fit_on`` holds (all by default), which must be a
    condition on the columns in ``keep``. The caller releases the result.
    """
    *text, idf = featurizer(num_features).getStages()
    counts = count_terms(text, rows, keep).persist(StorageLevel.MEMORY_AND_DISK)
    weights = idf.fit(counts if fit_on is None else counts.where(fit_on))
    return Featurized(PipelineModel([*text, weights]), weights.transform(counts).drop("tf"), counts)


def idf_stage(model: PipelineModel):
    """The fitted IDF model inside a fitted featurizer."""
    return model.stages[-1]
