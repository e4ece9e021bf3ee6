"""Texts to hashed counts of feature terms, a batch of reviews at a time.

The counts are those of Spark's ``Tokenizer``, ``StopWordsRemover``, ``NGram`` and ``HashingTF`` in a
row. Those make a Java string of every word and word pair at each step, which takes most of a model's time on
large dumps. Here terms are slices of one buffer of bytes, hashed all at once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql import functions as F


def murmur3(data: np.ndarray, start: np.ndarray, length: np.ndarray, seed: int = 42) -> np.ndarray:
    """The 32-bit MurmurHash3 of many slices of ``data`` (bytes), as signed integers."""
    def turned(x: np.ndarray, by: int) -> np.ndarray:
        return (x << np.uint32(by)) | (x >> np.uint32(32 - by))

    def mixed(k: np.ndarray) -> np.ndarray:
        return turned(k * np.uint32(0xCC9E2D51), 15) * np.uint32(0x1B873593)

    wide = np.concatenate([data, np.zeros(4, dtype=np.uint8)]).astype(np.uint32)
    four = wide[:-3] | wide[1:-2] << np.uint32(8) | wide[2:-1] << np.uint32(16) | wide[3:] << np.uint32(24)
    # Long slices come first, so that those with a further block of four bytes are always the first ones.
    blocks = length // 4
    order = np.argsort(-blocks, kind="stable")
    start, length, blocks = start[order], length[order], blocks[order]
    h = np.full(len(start), seed, dtype=np.uint32)
    more = np.searchsorted(-blocks, -np.arange(1, blocks.max(initial=0) + 1), side="right")
    for k, n in enumerate(more):
        h[:n] = turned(h[:n] ^ mixed(four[start[:n] + 4 * k]), 13) * np.uint32(5) + np.uint32(0xE6546B64)
    left = (length % 4).astype(np.uint32)
    h ^= mixed(four[start + 4 * blocks] & ((np.uint32(1) << np.uint32(8) * left) - np.uint32(1)))
    h ^= length.astype(np.uint32)
    h = (h ^ (h >> np.uint32(16))) * np.uint32(0x85EBCA6B)
    h = (h ^ (h >> np.uint32(13))) * np.uint32(0xC2B2AE35)
    found = np.empty(len(h), dtype=np.int32)
    found[order] = (h ^ (h >> np.uint32(16))).view(np.int32)
    return found


def split_words(text: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Words with one space after each, and their rows. As in Java, a row's last words are dropped while they are empty."""
    spaced = pc.binary_join_element_wise(text.cast(pa.large_binary()), pa.scalar(b"", pa.large_binary()), pa.scalar(b" ", pa.large_binary()))
    offsets, data = slices(spaced)
    space = (data == 32) | ((data >= 9) & (data <= 13))
    ends = np.concatenate([[0], np.flatnonzero(space) + 1])
    owner = np.repeat(np.arange(len(text)), np.diff(np.searchsorted(ends, offsets)))
    words = pa.Array.from_buffers(pa.large_binary(), len(owner), [None, pa.py_buffer(ends), pa.py_buffer(np.where(space, np.uint8(32), data))])
    filled = np.diff(ends) > 1
    empty, others = np.flatnonzero(~filled), np.flatnonzero(filled)
    following = np.append(owner[others], -1)[np.searchsorted(others, empty)]
    kept = filled
    kept[empty] = (following == owner[empty]) | (np.diff(offsets)[owner[empty]] == 1)
    return words.filter(pa.array(kept)), owner[kept]


def slices(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Where each value starts and the last one ends, and the bytes."""
    if not len(values):
        return np.zeros(1, dtype=np.int64), np.zeros(0, dtype=np.uint8)
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[values.offset:values.offset + len(values) + 1]
    return offsets - offsets[0], np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]]


def count_terms(text: pa.Array, stop_words: pa.Array, num_features: int) -> pa.Array:
    """A sparse vector for each lower-case text: how many of its terms fall into each bucket."""
    words, owner = split_words(text)
    kept = pc.invert(pc.is_in(words, value_set=stop_words))
    owner = owner[kept.to_numpy(zero_copy_only=False)]
    # A space follows each word, so a pair of neighbours is one slice as well.
    ends, data = slices(words.filter(kept))
    pairs = np.flatnonzero(owner[1:] == owner[:-1])
    start = np.concatenate([ends[:-1], ends[pairs]])
    length = np.concatenate([ends[1:], ends[pairs + 2]]) - 1 - start
    buckets = murmur3(data, start, length) % np.int64(num_features)
    places, counts = np.unique(np.concatenate([owner, owner[pairs]]) * num_features + buckets, return_counts=True)
    offsets = pa.array(np.searchsorted(places, np.arange(len(text) + 1) * num_features).astype(np.int32))
    return pa.StructArray.from_arrays([
        pa.array(np.zeros(len(text), dtype=np.int8)), pa.array(np.full(len(text), num_features, dtype=np.int32)),
        pa.ListArray.from_arrays(offsets, pa.array((places % num_features).astype(np.int32))),
        pa.ListArray.from_arrays(offsets, pa.array(counts.astype(float)))], ["type", "size", "indices", "values"])


def hashed_counts(text: Column, stop_words: list[str], num_features: int) -> Column:
    """The column of hashed term counts for a column of lower-case texts without nulls."""
    stop = [f"{word.lower()} ".encode() for word in stop_words]

    @F.arrow_udf(VectorUDT())
    def counted(batch: pa.Array) -> pa.Array:
        return count_terms(batch, pa.array(stop, pa.large_binary()), num_features)

    return counted(text)
