"""Ranks documents for search items by exact integer term scores, as dense matrix products.

Every document becomes a sparse row of term counts over the items' vocabulary. A tile of
items times their vocabulary holds term weights, a tile of that vocabulary times documents
holds impacts, and one BLAS product of the two scores every pair. All entries are whole
numbers, and a product spans so few terms that no sum reaches 2**53, so float64 is exact.
Each tile keeps its best documents, ties by id, and Spark merges those of all tiles.

Items are read in blocks of bounded vocabulary; each block is one pass over the documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from textrating.llm.common import stored

BEST = 10
#: No impact reaches this: 10**9 * tf is divided by more than 1000 * tf.
MOST_IMPACT = 10**6
#: Distinct terms of one block of items, counted once for each item that has them.
BLOCK_TERMS = 1 << 20
TILE_ITEMS, TILE_TERMS, TILE_DOCS = 256, 8192, 256
PIECE_BYTES = 1 << 20
LOWEST = -(2**63)

#: ASCII letters in lower case, digits and all bytes of other characters; the rest separates terms.
_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def term_pieces(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a UTF-8 text in order; long texts come in several pieces."""
    text = text.translate(_LETTERS)
    start = 0
    while start < len(text):
        end = text.find(b" ", start + PIECE_BYTES)
        end = len(text) if end < 0 else end
        yield text[start:end].split()
        start = end


@dataclass
class Block:
    """Some items as sparse rows over their own vocabulary: terms of item i lie between cuts i and i + 1."""

    items: list
    terms: list[bytes]
    cuts: np.ndarray
    columns: np.ndarray

    @staticmethod
    def build(items: list[tuple]) -> Block:
        terms = sorted({term for _, own in items for term in own})
        place = {term: k for k, term in enumerate(terms)}
        columns = np.fromiter((place[t] for _, own in items for t in own), np.int64)
        return Block([item for item, _ in items], terms, np.cumsum([0, *[len(own) for _, own in items]]), columns)


def item_blocks(items: DataFrame, most: int = BLOCK_TERMS) -> Iterator[Block]:
    """Blocks of items with their distinct terms. Rows that share an id are one item."""
    held, size, terms = [], 0, set()
    current: object = Ellipsis
    for row in items.select("item_id", F.coalesce("text", F.lit("")).cast("binary").alias("text")).orderBy("item_id").toLocalIterator():
        if row.item_id != current:
            if current is not Ellipsis:
                held.append((current, terms))
                size += len(terms)
            if size >= most:
                yield Block.build(held)
                held, size = [], 0
            current, terms = row.item_id, set()
        terms.update(chain.from_iterable(term_pieces(bytes(row.text))))
    if current is not Ellipsis:
        yield Block.build([*held, (current, terms)])


def term_counts(docs: DataFrame, terms: list[bytes]) -> DataFrame:
    """Per document its number of terms, and which of the given terms it has how often."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = {term: k for k, term in enumerate(terms)}
        for batch in batches:
            sizes, found, counts = [], [], []
            for text in batch.column(1):
                size, own = 0, []
                for piece in term_pieces(text.as_buffer().to_pybytes()) if text.is_valid else ():
                    size += len(piece)
                    own.append(np.fromiter(map(place.get, piece, repeat(-1)), np.int32, len(piece)))
                columns, n = np.unique(np.concatenate(own), return_counts=True) if own else (np.zeros(0, np.int32),) * 2
                sizes.append(size)
                found.append(columns[columns >= 0])
                counts.append(n[columns >= 0])
            cuts = pa.array(np.cumsum([0, *map(len, found)]), pa.int32())
            lists = [pa.ListArray.from_arrays(cuts, pa.array(np.concatenate(x).astype(np.int64))) for x in (found, counts)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), *lists], ["doc_id", "n", "terms", "counts"])

    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(LOWEST)).alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(run, "doc_id long, n long, terms array<long>, counts array<long>")


def _cut(best: np.ndarray, k: int) -> np.ndarray:
    """The k best of each item among rows of (item, score, document), best first, ties by document."""
    best = best[np.lexsort((best["doc"], -best["score"], best["item"]))]
    first = np.searchsorted(best["item"], best["item"])
    return best[np.arange(len(best)) - first < k]


_SCORED = np.dtype([("item", "<i8"), ("score", "<i8"), ("doc", "<i8")])


def tile_scores(weights: np.ndarray, terms: np.ndarray, impacts: np.ndarray, owner: np.ndarray, n_docs: int) -> np.ndarray:
    """Scores of items (rows) and documents (columns) as exact integers.

    ``weights`` is items times terms. The other arrays list each document's impacts: the term's column, the
    impact and the document. Terms are multiplied in tiles so narrow that every partial sum stays below 2**53.
    """
    width = int(min(TILE_TERMS, 2**53 // (MOST_IMPACT * max(1, int(weights.max(initial=0))))))
    out = np.zeros((len(weights), n_docs), np.int64)
    for start in range(0, weights.shape[1], width):
        inside = (terms >= start) & (terms < start + width)
        if inside.any():
            dense = np.zeros((min(width, weights.shape[1] - start), n_docs))
            dense[terms[inside] - start, owner[inside]] = impacts[inside]
            out += (weights[:, start:start + width] @ dense).astype(np.int64)
    return out


def _best_documents(counted: DataFrame, block: Block, weight: np.ndarray, n_docs: int, n_terms: int, k: int) -> DataFrame:
    """For each task the k best documents of every item in the block."""
    def score_batch(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        docs = batch.column(0).to_numpy()
        damping = np.array([10 + 90 * n * n_docs // n_terms for n in batch.column(1).to_pylist()], np.int64)
        lists = batch.column(2)
        ends = lists.offsets.to_numpy().astype(np.int64) - lists.offsets[0].as_py()
        terms, tf = lists.flatten().to_numpy(), batch.column(3).flatten().to_numpy()
        owner = np.repeat(np.arange(len(docs)), np.diff(ends))
        impacts = 10**9 * tf // (1000 * tf + 8 * damping[owner])
        for first in range(0, len(block.items), TILE_ITEMS):
            cuts = block.cuts[first:first + TILE_ITEMS + 1]
            columns, inner = np.unique(block.columns[cuts[0]:cuts[-1]], return_inverse=True)
            weights = np.zeros((len(cuts) - 1, len(columns)))
            weights[np.repeat(np.arange(len(cuts) - 1), np.diff(cuts)), inner] = weight[columns[inner]]
            local = np.full(len(weight), -1)
            local[columns] = np.arange(len(columns))
            for start in range(0, len(docs), TILE_DOCS):
                end = min(start + TILE_DOCS, len(docs))
                part = slice(ends[start], ends[end])
                mine = local[terms[part]]
                known = mine >= 0
                scores = tile_scores(weights, mine[known], impacts[part][known], owner[part][known] - start, end - start)
                # Every document that reaches the k-th best score of the tile goes on, so ties are settled by id later.
                least = np.partition(scores, -k, axis=1)[:, -k] if scores.shape[1] > k else np.zeros(len(scores), np.int64)
                item, doc = np.nonzero(scores >= np.maximum(least, 1)[:, None])
                out = np.zeros(len(item), _SCORED)
                out["item"], out["score"], out["doc"] = item + first, scores[item, doc], docs[start + doc]
                yield _cut(out, k)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = np.zeros(0, _SCORED)
        for batch in batches:
            if batch.num_rows:
                best = _cut(np.concatenate([best, *score_batch(batch)]), k)
        yield pa.RecordBatch.from_arrays([pa.array(best[x]) for x in ("item", "score", "doc")], ["item", "score", "doc_id"])

    return counted.mapInArrow(run, "item long, score long, doc_id long")


def _ranked(rows: DataFrame, by: list, k: int) -> DataFrame:
    order = Window.partitionBy(*by).orderBy(F.desc("score"), "doc_id")
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def rank_documents(docs: DataFrame, items: DataFrame, k: int = BEST) -> DataFrame:
    """The k documents with the highest scores above 0 for each item: item_id, rank, doc_id, score.

    Equal scores go by ascending ``doc_id``, null first. Every document row counts, so repeated rows
    rank one after another. Items that share an id are one item with the terms of all; a null id is
    an item too. A null or empty text has no terms: such a document never ranks, such an item has no rows.
    """
    spark, out = docs.sparkSession, []
    for block in item_blocks(items):
        counted = stored(term_counts(docs, block.terms), "term-counts")
        n_docs, n_terms = counted.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
        if not n_docs or not block.terms:
            continue
        # At most one row for each term of the block.
        terms, held = counted.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow().columns
        weight = np.zeros(len(block.terms), np.int64)
        weight[terms.to_numpy()] = [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in held.to_pylist()]
        best = _best_documents(counted, block, weight, n_docs, n_terms, k)
        # Documents are dealt over groups first, so that no task sorts what all tiles found for one item.
        best = _ranked(_ranked(best.withColumn("group", F.pmod(F.xxhash64("doc_id"), F.lit(64))), ["item", "group"], k), ["item"], k)
        names = spark.createDataFrame(list(enumerate(block.items)), f"item long, item_id {items.schema['item_id'].dataType.simpleString()}")
        out.append(best.join(F.broadcast(names), "item").select(
            "item_id", F.col("rank").cast("int").alias("rank"), F.nullif("doc_id", F.lit(LOWEST)).alias("doc_id"), "score"))
    empty = items.select("item_id", F.lit(0).alias("rank"), F.lit(0).cast("long").alias("doc_id"), F.lit(0).cast("long").alias("score")).limit(0)
    return reduce(DataFrame.union, out, empty)
