"""Predict 1-5 star ratings from review text with Spark.

The library loads raw JSON Lines review dumps, splits them reproducibly, builds
unigram and bigram TF-IDF features, trains tree and forest models, and reports
error measures, rating accuracy, the worst misses and per-review predictions.
Every function takes and returns DataFrames; the caller owns the session.
"""

__version__ = "0.1.0"
