"""Groups spelling variants: words one edit apart, each led to its most frequent neighbour.

Comparing all words with each other is out of the question, and so is shuffling every possible
edit. Instead, all edits of a word are generated as hashes and probed against Bloom filters of
the vocabulary, one for each word length, in which a key's bits share one 64-bit block. Only edits
that pass are spelled out and joined with the vocabulary, which removes the false positives.

Being near is mutual, so it suffices to delete characters and to replace them by larger ones.
A word's hash is a sum over its characters, so the hash of an edit takes one step.

The filters are broadcast. They hold a bounded number of words; a larger vocabulary is dealt over
several sets of filters by hash, and each set is probed with all edits.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textrating.llm.common import stored

LEAST_LETTERS, LEAST_COUNT, LEAST_RATIO = 7, 2, 10
#: Words in one set of filters, which take 16 MB at most.
FILTER_WORDS = 1 << 22

#: Latin-1 letters (and the two signs among them), A-Z in lower case; the rest separates words.
_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 192 else 32 for c in range(256))
_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def text_words(text: str) -> list[bytes]:
    """Runs of Latin letters, one byte a character, with A-Z in lower case."""
    return text.encode("latin-1", "replace").translate(_LETTERS).split()


def count_words(docs: DataFrame, letters: int = LEAST_LETTERS, least: int = LEAST_COUNT) -> DataFrame:
    """Words with enough letters and occurrences, and how often they occur: word, n."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total: Counter = Counter()
            for text in batch.column(0):
                total.update([w for w in text_words(text.as_py() or "") if len(w) >= letters])
            yield pa.RecordBatch.from_arrays([pa.array([w.decode("latin-1") for w in total], pa.string()), pa.array(total.values(), pa.int64())], ["word", "n"])

    return docs.select("text").mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def _factor(place: int) -> np.uint64:
    """An odd number for each place in a word."""
    return np.uint64(pow(0xD6E8FEB86659FD93, place + 1, 2**64))


def word_hashes(codes: np.ndarray) -> np.ndarray:
    """Sums over the characters of words of one length, given as rows of codes."""
    factors = np.array([_factor(k) for k in range(codes.shape[1])], np.uint64)
    return (_spread(codes) * factors).sum(axis=1, dtype=np.uint64)


def _spread(codes: np.ndarray) -> np.ndarray:
    x = (codes.astype(np.uint64) + np.uint64(1)) * _B
    return (x ^ (x >> np.uint64(32))) * _A


def _bits(hashes: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """The block of each hash and its five bits there."""
    mixed = (hashes ^ (hashes >> np.uint64(32))) * _A
    mixed ^= mixed >> np.uint64(29)
    bits = np.zeros(mixed.shape, np.uint64)
    for k in range(5):
        bits |= np.uint64(1) << ((mixed >> np.uint64(6 * k)) & np.uint64(63))
    return ((mixed >> np.uint64(32)) * np.uint64(blocks)) >> np.uint64(32), bits


class Filters:
    """Bloom filters of words by length. Each word has half a block of 64 bits, and all its bits lie in one block."""

    def __init__(self, sizes: dict[int, int]):
        self.blocks = {length: np.zeros(n // 2 + 1, np.uint64) for length, n in sizes.items()}

    def add(self, length: int, hashes: np.ndarray) -> None:
        block, bits = _bits(hashes, len(self.blocks[length]))
        np.bitwise_or.at(self.blocks[length], block, bits)

    def holds(self, length: int, hashes: np.ndarray) -> np.ndarray:
        block, bits = _bits(hashes, len(self.blocks[length]))
        return self.blocks[length][block] & bits == bits


def _by_length(words: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length the places of its words and their codes, one row a word."""
    lengths = np.array([len(w) for w in words])
    for length in np.unique(lengths).tolist():
        own = np.flatnonzero(lengths == length)
        yield own, np.frombuffer(b"".join(words[k] for k in own), np.uint8).reshape(-1, length)


def possible_neighbours(codes: np.ndarray, alphabet: np.ndarray, filters: Filters) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Edits of words that pass the filters, with the words' rows: first deletions, then larger characters."""
    n, length = codes.shape
    factors = np.array([_factor(k) for k in range(length)], np.uint64)
    parts, moved = _spread(codes) * factors, _spread(codes[:, 1:]) * factors[:-1]
    none = np.zeros((n, 1), np.uint64)
    if length - 1 in filters.blocks:
        shorter = np.concatenate([none, np.cumsum(parts, axis=1)[:, :-1]], axis=1) + np.concatenate([np.cumsum(moved[:, ::-1], axis=1)[:, ::-1], none], axis=1)
        # Deleting either of two equal neighbours gives the same word.
        fresh = np.concatenate([np.ones((n, 1), bool), codes[:, 1:] != codes[:, :-1]], axis=1)
        rows, places = np.nonzero(fresh & filters.holds(length - 1, shorter))
        kept = np.arange(length) != places[:, None]
        yield rows, codes[rows][kept].reshape(-1, length - 1)
    if length in filters.blocks:
        whole, letters = parts.sum(axis=1, dtype=np.uint64), _spread(alphabet)
        found = [(np.zeros(0, np.int64), codes[:0])]
        for place in range(length):
            changed = (whole - parts[:, place])[:, None] + letters * factors[place]
            rows, letter = np.nonzero((codes[:, place, None] < alphabet) & filters.holds(length, changed))
            edits = codes[rows]
            edits[:, place] = alphabet[letter]
            found.append((rows, edits))
        yield tuple(map(np.concatenate, zip(*found, strict=True)))


def _texts(codes: np.ndarray) -> pa.Array:
    """Rows of Latin-1 codes as strings."""
    length = codes.shape[1]
    data = codes.tobytes().decode("latin-1")
    return pa.array([data[k:k + length] for k in range(0, len(data), length)], pa.string())


def near_words(vocabulary: DataFrame) -> DataFrame:
    """Pairs of words with exactly one character inserted, deleted or replaced, each in both orders: word, near, n, near_n.

    ``vocabulary`` has columns word and n, each word once.
    """
    letters = vocabulary.select(F.explode(F.array_distinct(F.split("word", ""))).alias("x")).distinct()
    alphabet = np.array(sorted(r.x.encode("latin-1")[0] for r in letters.where("x <> ''").collect()), np.uint8)  # 90 at most
    total = vocabulary.count()
    sets = -(-total // FILTER_WORDS)
    found = []
    for number in range(sets):
        part = vocabulary.where(F.pmod(F.xxhash64("word"), F.lit(sets)) == number)
        sizes = {r.length: r["count"] for r in part.groupBy(F.length("word").alias("length")).count().collect()}

        def fill(batches: Iterator[pa.RecordBatch], sizes: dict[int, int] = sizes) -> Iterator[pa.RecordBatch]:
            filters = Filters(sizes)
            for batch in batches:
                for _, codes in _by_length([w.encode("latin-1") for w in batch.column(0).to_pylist()]):
                    filters.add(codes.shape[1], word_hashes(codes))
            for length in filters.blocks:
                block = np.flatnonzero(filters.blocks[length])
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(block), length)), pa.array(block), pa.array(filters.blocks[length][block].view(np.int64))],
                                                 ["length", "block", "bits"])

        filled = part.select("word").mapInArrow(fill, "length long, block long, bits long").groupBy("length", "block").agg(F.bit_or("bits").alias("bits"))
        filters = Filters(sizes)
        lengths, block, bits = (column.to_numpy() for column in filled.toArrow().columns)
        for length in sizes:
            own = lengths == length
            filters.blocks[length][block[own]] = bits[own].view(np.uint64)
        shared = vocabulary.sparkSession.sparkContext.broadcast(filters)

        def probe(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for own, codes in _by_length([w.encode("latin-1") for w in batch.column(0).to_pylist()]):
                    for rows, edits in possible_neighbours(codes, alphabet, shared.value):
                        if len(rows):
                            take = pa.array(own[rows])
                            yield pa.RecordBatch.from_arrays([batch.column(0).take(take), batch.column(1).take(take), _texts(edits)], ["word", "n", "near"])

        found.append(stored(vocabulary.select("word", "n").mapInArrow(probe, "word string, n long, near string"), "possible-neighbours"))
        shared.destroy()
    if not found:
        return vocabulary.select("word", F.col("word").alias("near"), "n", F.col("n").alias("near_n")).limit(0)
    pairs = reduce(DataFrame.union, found)
    known = pairs.join(vocabulary.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    both = F.inline(F.array(F.struct("word", "near", "n", "near_n"), F.struct(
        F.col("near").alias("word"), F.col("word").alias("near"), F.col("near_n").alias("n"), F.col("n").alias("near_n"))))
    return known.select(both)


def group_spellings(vocabulary: DataFrame, ratio: int = LEAST_RATIO) -> DataFrame:
    """Each word with its form and root: word, form, root, n, n_near, form_n.

    The form is the most frequent near word (ties: the first in code-point order) if it occurs at
    least ``ratio`` times as often, else null. The root is where following forms ends.
    """
    vocabulary = stored(vocabulary, "vocabulary")
    most = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    near = near_words(vocabulary).groupBy("word", "n").agg(F.count("*").alias("n_near"), most.alias("most"))
    enough = -F.col("most.less") >= ratio * F.col("n")
    forms = stored(near.select("word", "n_near", F.when(enough, F.col("most.near")).alias("form"), F.when(enough, -F.col("most.less")).alias("form_n")), "forms")
    # Each form is ten times as frequent as its word, so chains are short; their steps double every time.
    steps, changed = forms.where("form is not null").select("word", F.col("form").alias("root")), True
    while changed:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        steps = stored(steps.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        changed, steps = not steps.where("moved").isEmpty(), steps.drop("moved")
    return vocabulary.join(forms, "word", "left").join(steps, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), "form_n")


def spelling_variants(docs: DataFrame) -> DataFrame:
    """Spelling variants among the words of all texts. A null text has no words; every row counts, repeated ones too."""
    return group_spellings(count_words(docs))
