"""Scores document quality with a linear-chain conditional random field over lines.

Each line is good or bad. What a line looks like, and what its neighbours look like, gives
evidence for either; a transition weight links the labels of neighbours. The field is
trained on a bounded sample of labelled documents, whose lines take the document's label.
Forward and backward passes give the probability that each line is good, and a document's
score is the mean of these, weighted by the length of the lines.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textrating.llm.quality_rules import STOP_WORDS

#: Labelled documents of each class that the model learns from, at most.
TRAIN_DOCUMENTS = 1000
#: Lines in one training sequence; longer documents give several.
TRAIN_LINES = 32
STEPS = 150
RATE = 0.1
PENALTY = 1e-3
THRESHOLD = 0.3

_STOP = frozenset(STOP_WORDS)
_SYMBOLS = "#*$%&|<>{}[]=_\\~^"
N_LOOKS = 11


def line_looks(line: str) -> tuple[float, ...]:
    """What a line looks like, in numbers between 0 and about 1."""
    tokens = line.split()
    n, length = len(tokens), len(line)
    if not n:
        return (0.0,) * N_LOOKS
    first = tokens[0]
    echoes = sum(map(str.__eq__, tokens, tokens[1:])) if len(set(tokens)) < n else 0
    return (
        1.0, min(1.0, n / 50), min(2.0, length / n / 10), len(set(tokens)) / n, echoes / n, min(3.0, sum(map(line.count, _SYMBOLS)) / n),
        min(2.0, line.count("!") / n), float(line.isupper()), sum(map(_STOP.__contains__, tokens)) / n,
        float(line[-1:] in ".!?…:;\""), float(first[:1].isupper()))


def document_looks(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Looks of each line that has a word, with those of its neighbours, and the lines' lengths."""
    lines = [x for x in (line.strip() for line in (text or "").split("\n")) if x]
    own = np.array([line_looks(x) for x in lines], np.float32).reshape(-1, N_LOOKS)
    around = np.zeros((len(own) + 2, N_LOOKS), np.float32)
    around[1:-1] = own
    return np.hstack([own, around[:-2], around[2:]]), np.array([len(x) for x in lines], np.float64)


def _marginals(odds: np.ndarray, mask: np.ndarray, links: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per sequence and line the chance of each label and of each pair of neighbouring labels.

    ``odds`` is (sequences, lines, 2), lines beyond a sequence's end are masked out.
    """
    steps = odds.shape[1]
    power, link = np.exp(odds - odds.max(2, keepdims=True)), np.exp(links)
    forward, backward = np.empty_like(power), np.ones_like(power)
    for t in range(steps):
        now = power[:, t] * (1.0 if t == 0 else forward[:, t - 1] @ link)
        now = np.where(mask[:, t, None], now, forward[:, t - 1] if t else 1.0)
        forward[:, t] = now / now.sum(1, keepdims=True)
    for t in range(steps - 2, -1, -1):
        before = (power[:, t + 1] * backward[:, t + 1]) @ link.T
        backward[:, t] = np.where(mask[:, t + 1, None], before / before.sum(1, keepdims=True), 1.0)
    chance = forward * backward
    chance /= chance.sum(2, keepdims=True)
    pairs = forward[:, :-1, :, None] * link * (power * backward)[:, 1:, None, :]
    pairs /= pairs.sum((2, 3), keepdims=True)
    return chance, pairs


def _padded(sequences: list[np.ndarray], width: int) -> tuple[np.ndarray, np.ndarray]:
    steps = max(map(len, sequences))
    out, mask = np.zeros((len(sequences), steps, width), np.float32), np.zeros((len(sequences), steps), bool)
    for k, x in enumerate(sequences):
        out[k, :len(x)], mask[k, :len(x)] = x, True
    return out, mask


def train(examples: list[tuple[str | None, int]]) -> tuple[np.ndarray, np.ndarray, float]:
    """Weights of the looks, transition weights, and the share of good documents.

    Maximises the chance of the labels by gradient steps; each class counts the same.
    """
    sequences, labels, weights = [], [], []
    for text, label in examples:
        looks, _ = document_looks(text)
        for start in range(0, len(looks), TRAIN_LINES):
            sequences.append(looks[start:start + TRAIN_LINES])
            labels.append(label)
            weights.append(1 / len(looks))
    width, share = 3 * N_LOOKS, float(np.mean([y for _, y in examples])) if examples else 0.5
    emission, links = np.zeros((width, 2)), np.zeros((2, 2))
    if len(set(labels)) < 2:
        return emission, links, share
    x, mask = _padded(sequences, width)
    y = np.array(labels)
    weight = np.array(weights) / np.bincount(y, weights)[y]
    target = np.eye(2)[y]
    moments = [np.zeros_like(emission), np.zeros_like(links)], [np.zeros_like(emission), np.zeros_like(links)]
    for step in range(1, STEPS + 1):
        chance, pairs = _marginals(x @ emission, mask, links)
        error = (target[:, None] - chance) * (mask * weight[:, None])[..., None]
        linked = (mask[:, 1:] * weight[:, None])[..., None, None]
        both = (target[:, None, :, None] * target[:, None, None, :] - pairs) * linked
        slopes = np.tensordot(x, error, ((0, 1), (0, 1))) - PENALTY * emission, both.sum((0, 1)) - PENALTY * links
        for k, (value, slope) in enumerate(zip((emission, links), slopes, strict=True)):
            moments[0][k] = 0.9 * moments[0][k] + 0.1 * slope
            moments[1][k] = 0.99 * moments[1][k] + 0.01 * slope**2
            value += RATE * (moments[0][k] / (1 - 0.9**step)) / (np.sqrt(moments[1][k] / (1 - 0.99**step)) + 1e-8)
    return emission, links, share


def score_texts(texts: list[str | None], model: tuple[np.ndarray, np.ndarray, float]) -> np.ndarray:
    """Length-weighted chance that a line is good; a text without words gets the share of good documents."""
    emission, links, share = model
    scores = np.full(len(texts), share)
    looked = [document_looks(text) for text in texts]
    by_length = sorted((k for k, (_, sizes) in enumerate(looked) if len(sizes)), key=lambda k: len(looked[k][1]))
    start = 0
    while start < len(by_length):
        # Documents with about as many lines go together, so little is padded.
        steps = len(looked[by_length[start]][1])
        end = start
        while end < len(by_length) and len(looked[by_length[end]][1]) <= steps * 1.25 + 1:
            end += 1
        group = by_length[start:end]
        odds, mask = _padded([looked[k][0] @ emission for k in group], 2)
        sizes, _ = _padded([looked[k][1][:, None] for k in group], 1)
        chance, _ = _marginals(odds.astype(np.float64), mask, links)
        scores[group] = (chance[..., 1] * sizes[..., 0]).sum(1) / sizes[..., 0].sum(1)
        start = end
    return np.clip(scores, 0.0, 1.0)


def fit_quality_model(docs: DataFrame, labels: DataFrame, documents: int = TRAIN_DOCUMENTS) -> tuple[np.ndarray, np.ndarray, float]:
    """Trains on at most ``documents`` labelled documents of each class, chosen by a hash of their id.

    ``labels`` has doc_id and quality (0 or 1); other values and nulls are left out.
    """
    picked = None
    for quality in (0, 1):
        part = labels.where(F.col("quality") == quality).select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "doc_id").limit(documents)
        picked = part if picked is None else picked.union(part)
    ids = {row.doc_id: row.quality for row in picked.collect() if row.doc_id is not None}
    if not ids:
        return train([])
    chosen = docs.sparkSession.createDataFrame([(k, v) for k, v in ids.items()], "doc_id long, quality int")
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").orderBy("doc_id").collect()  # both sides bounded by ``documents``
    good, bad = (sum(v == quality for v in ids.values()) for quality in (1, 0))
    emission, links, _ = train([(row.text, row.quality) for row in rows])
    return emission, links, good / (good + bad)


def score_quality(docs: DataFrame, model: tuple[np.ndarray, np.ndarray, float]) -> DataFrame:
    """doc_id and the score of every document, from its text alone."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "score": score_texts(list(batch["text"]), model)})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(run, "doc_id long, score double")


def held_out(doc_id: str = "doc_id") -> Column:
    """A fifth of all documents, by a checksum of the id; never used in training."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Trains without the held-out fifth and scores every document: doc_id, held_out, score, predicted."""
    model = fit_quality_model(docs, labels.where(~held_out()))
    return score_quality(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
