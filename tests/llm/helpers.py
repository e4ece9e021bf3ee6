"""Small corpora for the tests of the corpus operators; all texts are made up."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

VOCABULARY = ["river", "stone", "the", "of", "and", "to", "house", "green", "walks", "under", "morning", "quiet", "paper", "table", "a", "in",
              "window", "garden", "letter", "winter", "bridge", "silver", "market", "was", "that", "summer", "forest", "copper", "is", "for"]


def prose(rng: random.Random, words: int) -> str:
    return " ".join(rng.choice(VOCABULARY) + (".\n" if k % 17 == 16 else "") for k in range(words)).replace("\n ", "\n")


def corpus(seed: int = 1, size: int = 60) -> list[tuple]:
    """Prose with exact copies, near copies, shared passages, and odd rows."""
    rng = random.Random(seed)
    texts = [prose(rng, rng.randrange(30, 200)) for _ in range(size)]
    shared = prose(rng, 60)
    texts += [texts[0], texts[1] + " end", texts[2].replace("river", "RIVER"), shared + "\n" + texts[3], texts[4] + "\n" + shared]
    texts += ["", None, " \n\t\n", "é" * 150, "é" * 150 + "x", "ab" * 200, "one", texts[5] * 30]
    rows = [(k, text, "en", f"src{k % 3}" if k % 7 else None, None) for k, text in enumerate(texts)]
    return [*rows, rows[0], rows[-1], (None, texts[6], None, None, 5)]


def frame(spark, rows: list[tuple] | None = None):
    """The corpus with extra columns whose names operators use too."""
    docs = spark.createDataFrame(corpus() if rows is None else rows, SCHEMA)
    return docs.selectExpr("*", "'x' as kept", "1 as size", "2 as place", "3 as copy", "4 as component", "5 as measures")
