"""Removes every copy of word passages that occur more than once, with a compacted De Bruijn graph.

Each run of ``LENGTH`` words is an edge of the graph, and a text is a walk over edges. An edge
that occurs at two places is repeated, and its words go at both. Instead of all edges, the job
compares compacted paths:

1. Neighbouring edges mostly hold the same least k-mer (k words with the smallest hash). A
   stretch of edges that share it is a path, about one for every fifteen words. Equal edges have
   the same least k-mer at the same place, so k-mers that occur once are done.
2. A path that occurs as a whole at two places doesn't branch there: all its edges repeat.
3. Where different paths share a k-mer, the graph branches. Only there single edges are compared.
4. Repeated edges go back to their places in the texts, where overlapping ones form the spans.

Every step is a join or an aggregation on hashes; edges and paths compare by two 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textrating.llm.common import ROW_HASH, ROW_ID, keyed, stored

LENGTH = 35
KMER = 8
PIECE = 1 << 16
KEY = [ROW_ID, ROW_HASH]

#: Edges that can share one k-mer; a path's edges fit the bits of a long.
_SPAN = LENGTH - KMER + 1
_ODD, _BASE = np.uint64(0x9E3779B97F4A7C15), 0xD6E8FEB86659FD93
_PLACE = np.uint64((1 << 17) - 1)


def _powers(base: int) -> np.ndarray:
    out = np.full(PIECE + LENGTH, base % 2**64, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP, _DOWN = _powers(_BASE), _powers(pow(_BASE, -1, 2**64))


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * _ODD
    return x ^ (x >> np.uint64(29))


class Hashes:
    """Hashes of all word runs in one piece of a text, from sums over its words."""

    def __init__(self, words: list[bytes]):
        own = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(own * _UP[:len(own)])])

    def run(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return _mixed((self.sums[end] - self.sums[start]) * _DOWN[start])


def find_paths(hashes: Hashes) -> tuple[np.ndarray, ...]:
    """First edge, number of edges, least k-mer and hash of each path in a piece."""
    at = np.arange(len(hashes.sums) - KMER)
    kmers = hashes.run(at, at + KMER)
    least = (kmers & ~_PLACE) | at.astype(np.uint64)  # of equal ones the first
    width = 1
    while width < _SPAN:
        step = min(width, _SPAN - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    place = (least & _PLACE).astype(np.int64)
    start = np.flatnonzero(np.append(True, place[1:] != place[:-1]))
    n = np.diff(np.append(start, len(place)))
    shape = ((place[start] - start) * 64 + n).astype(np.uint64)
    return start, n, kmers[place[start]], _mixed(hashes.run(start, start + n + LENGTH - 1) + shape * _ODD)


def _split_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found, rows = [], []
        for k, text in enumerate(batch.column(2)):
            words = text.as_buffer().to_pybytes().split()
            for first in range(0, len(words) - LENGTH + 1, PIECE):
                start, *rest = find_paths(Hashes(words[first:first + PIECE + LENGTH - 1]))
                found.append((start + first, *rest))
                rows.append(np.full(len(start), k))
        if found:
            start, n, kmer, path = map(np.concatenate, zip(*found, strict=True))
            take = pa.array(np.concatenate(rows))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(take), batch.column(1).take(take), pa.array(start), pa.array(n.astype(np.int32)), pa.array(kmer.view(np.int64)),
                 pa.array(path.view(np.int64))], [*KEY, "start", "n", "kmer", "path"])


def _split_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each edge of the given paths: its number in the path and its hash."""
    for batch in batches:
        for text, paths in zip(batch.column(0), batch.column(1), strict=True):
            words = text.as_buffer().to_pybytes().split()
            start, n, kmer, path = (paths.values.field(k).to_numpy() for k in range(4))
            order = np.argsort(start, kind="stable")
            start, n, kmer, path = start[order], n[order], kmer[order], path[order]
            for first in range(0, len(words), PIECE):
                mine = slice(*np.searchsorted(start, [first, first + PIECE]))
                if mine.start == mine.stop:
                    continue
                hashes = Hashes(words[first:first + PIECE + LENGTH - 1])
                count = n[mine]
                number = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                at = np.repeat(start[mine], count) - first + number
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(kmer[mine], count)), pa.array(np.repeat(path[mine], count)), pa.array(number.astype(np.int32)),
                     pa.array(hashes.run(at, at + LENGTH).view(np.int64))], ["kmer", "path", "number", "edge"])


def repeated_edges(docs: DataFrame) -> DataFrame:
    """Paths of keyed texts with repeated edges: document, first edge, and a bit for each repeated edge."""
    texts = docs.select(*KEY, F.coalesce("text", F.lit("")).cast("binary").alias("_text"))
    place = F.struct(*KEY, "start")
    paths = stored(texts.mapInArrow(_split_paths, f"{ROW_ID} long, {ROW_HASH} long, start long, n int, kmer long, path long"), "paths")
    again = stored(paths.groupBy("kmer").count().where("count > 1").select("kmer"), "repeated-kmers")
    paths = stored(paths.join(again, "kmer"), "paths-to-compare")

    # Repeated rows are one document, so a path counts as repeated only at two places.
    distinct = stored(paths.groupBy("kmer", "path").agg(F.min(place).alias("first"), F.max(place).alias("last"), F.first("n").alias("n")), "distinct-paths")
    whole = distinct.where("first <> last").select("kmer", "path", F.expr("shiftleft(1L, n) - 1").alias("edges"))
    branches = stored(distinct.groupBy("kmer").count().where("count > 1").select("kmer"), "branches")
    open_paths = distinct.join(branches, "kmer").groupBy(*[F.col(f"first.{k}").alias(k) for k in KEY]).agg(
        F.collect_list(F.struct("first.start", "n", "kmer", "path")).alias("_paths"))
    edges = stored(texts.join(open_paths, KEY).select("_text", "_paths").mapInArrow(
        _split_edges, "kmer long, path long, number int, edge long"), "edges")
    # A path holds an edge once, so a repeated edge stands in two paths.
    twice = stored(edges.groupBy("kmer", "edge").agg(F.min("path").alias("a"), F.max("path").alias("b")).where("a < b").drop("a", "b"), "repeated-edges")
    single = edges.join(twice, ["kmer", "edge"]).groupBy("kmer", "path").agg(F.bit_or(F.expr("shiftleft(1L, number)")).alias("edges"))
    marked = stored(whole.union(single).groupBy("kmer", "path").agg(F.bit_or("edges").alias("edges")), "marked-paths")
    return paths.join(marked, ["kmer", "path"]).select(*KEY, "start", "edges")


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        total, removed, left = [], [], []
        for text, paths in zip(batch.column(1), batch.column(2), strict=True):
            words = text.as_buffer().to_pybytes().split()
            total.append(len(words))
            if paths.is_valid:
                start, bits = (paths.values.field(k).to_numpy() for k in range(2))
                path, number = np.nonzero((bits[:, None] >> np.arange(_SPAN)) & 1)
                edge = np.zeros(len(words) + 1, np.int64)
                np.add.at(edge, start[path] + number, 1)
                np.add.at(edge, start[path] + number + LENGTH, -1)
                words = [words[k] for k in np.flatnonzero(np.cumsum(edge[:-1]) == 0).tolist()]
            removed.append(total[-1] - len(words))
            left.append(b" ".join(words))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(left, pa.binary()).cast(pa.string())],
                                         ["doc_id", "n_words", "n_removed", "kept"])


def drop_repeated_passages(docs: DataFrame) -> DataFrame:
    """Per document its words without those of passages that occur elsewhere too.

    Returns doc_id, n_words, n_removed and kept (the words left, joined by one space). A passage
    has ``LENGTH`` words or more; all of its copies go, also those within one document. A null text
    has no words. Rows that repeat both id and text are one document, and each gets its result.
    """
    docs = keyed(docs.select("doc_id", "text"))
    spans = repeated_edges(docs).groupBy(*KEY).agg(F.collect_set(F.struct("start", "edges")).alias("_paths"))
    return docs.join(spans, KEY, "left").select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).cast("binary").alias("_text"), "_paths").mapInArrow(
        _remove, "doc_id long, n_words long, n_removed long, kept string")


def repeated_passages_report(docs: DataFrame) -> DataFrame:
    """Per document the words removed, and a digest of what is left."""
    return drop_repeated_passages(docs).select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
