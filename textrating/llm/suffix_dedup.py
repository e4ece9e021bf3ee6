"""Removes text that repeats, byte for byte, for at least a given length.

A byte goes if a string of ``LENGTH`` bytes that covers it also starts earlier in the
corpus. Sorting every suffix of the corpus would answer that; this job sorts only those
that can matter:

1. Each window of ``LENGTH`` bytes is filed under its anchor, the 32-byte piece with the
   smallest hash in it. Equal windows have equal anchors, and neighbouring windows mostly
   share one, so a document has few runs of windows with one anchor.
2. Runs are grouped by anchor. Whole runs that repeat are settled by their checksums;
   anchors with one run are done. What is left differs near the anchor, as by an edit.
3. The suffixes that start in those runs are sorted, shallow first: by their leading
   eight-byte words, and only while they tie. Groups that still tie are ordered as in a
   blind trie, which skips the bytes that all members share and branches at the first word
   in which some differ. Of each set of equal strings all but the first are repeats.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textrating.llm.common import ROW_HASH, ROW_ID, keyed, stored

LENGTH = 100
GRAM = 32
SHALLOW_WORDS = 3
#: Anchors go to this many parts, or more where a part would stand for more text. A task holds one part at a time.
PARTS, PART_BYTES = 1024, 1 << 27
PIECE_BYTES = 1 << 18
KEY = [ROW_ID, ROW_HASH]

_SPAN = LENGTH - GRAM + 1
_A, _B, _C, _P = (np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93))
_PLACE = np.uint64((1 << 20) - 1)
#: One run of windows: anchor, checksum of its bytes, document, first start, anchor's offset, windows.
RUN = np.dtype([("anchor", "<u8"), ("sum", "<u8"), ("id", "<i8"), ("tag", "<i8"), ("at", "<u8"), ("offset", "u1"), ("n", "u1")])
_POWERS = np.full(PIECE_BYTES + LENGTH + 1, _P)
_POWERS[0] = 1
_POWERS = np.multiply.accumulate(_POWERS)


def _words(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on as one number."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,))


def find_runs(data: np.ndarray) -> np.ndarray:
    """Runs of windows with one anchor in up to ``PIECE_BYTES`` window starts."""
    if len(data) < LENGTH:
        return np.zeros(0, RUN)
    words = _words(data)
    mixed = (words ^ (words >> np.uint64(32))) * _A
    pairs = mixed[:-8] + mixed[8:] * _B
    grams = pairs[:-16] + pairs[16:] * _C
    grams ^= grams >> np.uint64(29)
    least = (grams * _A & ~_PLACE) | np.arange(len(grams), dtype=np.uint64)
    width = 1
    while width < _SPAN:
        step = min(width, _SPAN - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    anchor = (least & _PLACE).astype(np.int64)
    first = np.concatenate([[0], np.flatnonzero(anchor[1:] != anchor[:-1]) + 1])
    runs = np.zeros(len(first), RUN)
    runs["n"] = np.diff(np.append(first, len(anchor)))
    runs["at"], runs["offset"], runs["anchor"] = first, anchor[first] - first, grams[anchor[first]]
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _POWERS[:len(data)])])
    end = first + runs["n"] + LENGTH - 1
    runs["sum"] = (sums[end] - sums[first]) * _POWERS[len(_POWERS) - 1 - first]
    return runs


def _packed(runs: np.ndarray) -> bytes:
    """Bytes of equal weight stand together, so that shuffle files compress."""
    return runs.view(np.uint8).reshape(-1, RUN.itemsize).T.tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(RUN.itemsize, -1).T).view(RUN)[:, 0]


def _in_order(runs: np.ndarray) -> np.ndarray:
    """Runs by anchor and content, earliest first, and where each content begins."""
    runs = runs[np.lexsort((runs["at"], runs["tag"], runs["id"], runs["n"], runs["offset"], runs["sum"], runs["anchor"]))]
    same = np.ones(len(runs), bool)
    same[:1] = False
    for name in ("anchor", "sum", "offset", "n"):
        same[1:] &= runs[name][1:] == runs[name][:-1]
    return runs, same


def _elsewhere(runs: np.ndarray, same: np.ndarray) -> np.ndarray:
    """Runs equal to an earlier one, leaving out repeated rows, which are one document."""
    lead = np.maximum.accumulate(np.where(same, 0, np.arange(len(runs))))
    own = (runs["id"] == runs["id"][lead]) & (runs["tag"] == runs["tag"][lead]) & (runs["at"] == runs["at"][lead])
    return same & ~own


_FOUND = f"{ROW_ID} long, {ROW_HASH} long, at long, n int, anchor long"


def _rows(runs: np.ndarray, settled: bool) -> pa.RecordBatch:
    anchor = pa.nulls(len(runs), pa.int64()) if settled else pa.array(runs["anchor"].astype(np.uint64).view(np.int64))
    return pa.RecordBatch.from_arrays(
        [pa.array(runs["id"].astype(np.int64)), pa.array(runs["tag"].astype(np.int64)), pa.array(runs["at"].astype(np.int64)),
         pa.array(runs["n"].astype(np.int32)), anchor], [*KEY, "at", "n", "anchor"])


def _file_runs(parts: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Packs the runs of many documents by part of the anchors; copies within a batch are settled here."""
    return lambda batches: (packed for batch in batches for packed in _packed_parts(batch, parts))


def _packed_parts(batch: pa.RecordBatch, parts: int) -> Iterator[pa.RecordBatch]:
    found = []
    for key, tag, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2), strict=True):
        data = np.frombuffer(text.as_buffer(), np.uint8)
        for start in range(0, max(0, len(data) - LENGTH + 1), PIECE_BYTES):
            runs = find_runs(data[start:start + PIECE_BYTES + LENGTH - 1])
            runs["at"] += np.uint64(start)
            runs["id"], runs["tag"] = key, tag
            found.append(runs)
    if not found:
        return
    runs, same = _in_order(np.concatenate(found))
    later, runs = runs[_elsewhere(runs, same)], runs[~same]
    part = (runs["anchor"] % np.uint64(parts)).astype(np.int64)
    order = np.argsort(part, kind="stable")
    runs, cuts = runs[order], np.searchsorted(part[order], np.arange(parts + 1))
    full = np.flatnonzero(np.diff(cuts)).tolist()
    blobs = [_packed(runs[cuts[p]:cuts[p + 1]]) for p in full]
    settled = [False] * len(full)
    for start in range(0, len(later), 4096):
        full.append(start // 4096 % parts)
        blobs.append(_packed(later[start:start + 4096]))
        settled.append(True)
    yield pa.RecordBatch.from_arrays([pa.array(full, pa.int32()), pa.array(settled), pa.array(blobs, pa.binary())], ["part", "settled", "runs"])


def _match_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per part, repeats of whole runs (no anchor given) and runs to be sorted (with their anchor)."""
    held, current = [], None

    def close() -> Iterator[pa.RecordBatch]:
        runs, same = _in_order(np.concatenate(held))
        yield _rows(runs[_elsewhere(runs, same)], True)
        runs = runs[~same]
        near = np.append(runs["anchor"][1:] == runs["anchor"][:-1], False)
        yield _rows(runs[near | np.insert(near[:-1], 0, False)], False)

    for batch in batches:
        for part, settled, blob in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
            if settled:
                yield _rows(_unpacked(blob), True)
                continue
            if part != current and held:
                yield from close()
                held = []
            current = part
            held.append(_unpacked(blob))
    if held:
        yield from close()


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of each run that is to be sorted."""
    for batch in batches:
        for key, tag, text, runs in zip(*[batch.column(i) for i in range(4)], strict=True):
            data, runs = text.as_buffer().to_pybytes(), runs.values
            anchors, at, n = (runs.field(i).to_pylist() for i in range(3))
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchors, pa.int64()), pa.array([key.as_py()] * len(at), pa.int64()), pa.array([tag.as_py()] * len(at), pa.int64()),
                 pa.array(at, pa.int64()), pa.array([data[a:a + k + LENGTH - 1] for a, k in zip(at, n, strict=True)], pa.binary())],
                ["anchor", *KEY, "at", "piece"])


def repeated_strings(data: np.ndarray, starts: np.ndarray, group: np.ndarray) -> np.ndarray:
    """For each start the first start of its group with the same ``LENGTH`` bytes, by position in ``starts``."""
    words, first = _words(data), np.arange(len(starts))
    last = LENGTH - 8

    def split(rows: np.ndarray, key: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Orders rows by key, then word; numbers the classes; drops rows that are alone."""
        order = np.lexsort((rows, word, key))
        rows, key, word = rows[order], key[order], word[order]
        begins = np.append(True, (key[1:] != key[:-1]) | (word[1:] != word[:-1]))
        alone = begins & np.append(begins[1:], True)
        return rows[~alone], np.cumsum(begins)[~alone]

    rows, key = np.arange(len(starts)), group
    for depth in range(SHALLOW_WORDS):
        if len(rows):
            rows, key = split(rows, key, words[starts[rows] + 8 * depth])
    depths = [*range(8 * SHALLOW_WORDS, last, 8), last]
    while len(rows):
        begins = np.append(True, key[1:] != key[:-1])
        lead = np.maximum.accumulate(np.where(begins, np.arange(len(rows)), 0))
        differs = np.full(len(rows), len(depths))
        for k in reversed(range(len(depths))):
            differs[words[starts[rows] + depths[k]] != words[starts[rows[lead]] + depths[k]]] = k
        branch = np.minimum.reduceat(differs, np.flatnonzero(begins))[np.cumsum(begins) - 1]
        equal = branch == len(depths)
        first[rows[equal]] = rows[lead[equal]]
        rows, key, branch = rows[~equal], key[~equal], branch[~equal]
        if len(rows):
            rows, key = split(rows, key, words[starts[rows] + np.array(depths)[branch]])
    return first


def _sort_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of window starts whose string starts earlier too; anchors arrive one after another."""
    def close(rows: list[tuple]) -> pa.RecordBatch:
        rows.sort(key=lambda row: row[1:4])
        pieces = [row[4] for row in rows]
        data = np.frombuffer(b"".join(pieces), np.uint8)
        n = np.array([len(x) - LENGTH + 1 for x in pieces])
        begin = np.cumsum([0, *[len(x) for x in pieces[:-1]]])
        owner = np.repeat(np.arange(len(rows)), n)
        inner = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        anchors = np.array([row[0] for row in rows], np.int64)
        first = repeated_strings(data, begin[owner] + inner, anchors[owner])
        at = np.array([row[3] for row in rows])[owner] + inner
        ids, tags = np.array([row[1] for row in rows], np.int64), np.array([row[2] for row in rows], np.int64)
        same_place = (ids[owner] == ids[owner[first]]) & (tags[owner] == tags[owner[first]]) & (at == at[first])
        later = np.flatnonzero((first != np.arange(len(first))) & ~same_place)
        cuts = np.append(True, (np.diff(later) != 1) | (owner[later[1:]] != owner[later[:-1]])) if len(later) else np.zeros(0, bool)
        heads = np.flatnonzero(cuts)
        own = owner[later[heads]]
        return pa.RecordBatch.from_arrays(
            [pa.array(ids[own]), pa.array(tags[own]), pa.array(at[later[heads]].astype(np.int64)),
             pa.array(np.diff(np.append(heads, len(later))).astype(np.int32))], [*KEY, "at", "n"])

    held: list[tuple] = []
    for batch in batches:
        for row in zip(*[batch.column(i).to_pylist() for i in range(5)], strict=True):
            if len(held) >= 4096 and row[0] != held[-1][0]:
                yield close(held)
                held = []
            held.append(row)
    if held:
        yield close(held)


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, removed, spans = [], [], []
        for text, runs in zip(batch.column("_text"), batch.column("_runs"), strict=True):
            data = text.as_buffer().to_pybytes()
            if runs.is_valid:
                start = runs.values.field(0).to_numpy()
                end = start + runs.values.field(1).to_numpy() + LENGTH - 1
                edge = np.zeros(len(data) + 1, np.int64)
                np.add.at(edge, start, 1)
                np.add.at(edge, end, -1)
                gone = np.cumsum(edge[:-1]) > 0
                spans.append(int(gone[0]) + int(np.count_nonzero(gone[1:] & ~gone[:-1])))
                removed.append(int(np.count_nonzero(gone)))
                data = np.frombuffer(data, np.uint8)[~gone].tobytes()
            else:
                spans.append(0)
                removed.append(0)
            texts.append(data)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array([len(x) + r for x, r in zip(texts, removed, strict=True)], pa.int64()), pa.array(removed, pa.int64()),
             pa.array(spans, pa.int64()), pa.array(texts, pa.binary())], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def drop_repeated_strings(docs: DataFrame) -> DataFrame:
    """Per document its UTF-8 bytes without those that strings starting earlier cover.

    Returns doc_id, n_bytes, n_removed, n_spans (runs removed) and kept (binary). Earlier
    means a smaller doc_id (null first) or an earlier place in the document. A null text
    counts as empty. Rows that repeat id and text are one document, each with its result.
    """
    documents = keyed(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))).select(
        "doc_id", F.col("text").cast("binary").alias("_text"), *KEY)
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    filed = documents.select(*KEY, "_text").mapInArrow(_file_runs(max(PARTS, size // PART_BYTES)), "part int, settled boolean, runs binary")
    found = stored(filed.repartition("part").sortWithinPartitions("part").mapInArrow(_match_runs, _FOUND), "runs")

    open_runs = found.where("anchor is not null").groupBy(*KEY).agg(F.collect_set(F.struct("anchor", "at", "n")).alias("_runs"))
    pieces = documents.join(open_runs, KEY).select(*KEY, "_text", "_runs").mapInArrow(
        _cut_out, f"anchor long, {ROW_ID} long, {ROW_HASH} long, at long, piece binary")
    sorted_out = pieces.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(
        _sort_suffixes, f"{ROW_ID} long, {ROW_HASH} long, at long, n int")
    covered = found.where("anchor is null").select(*KEY, "at", "n").union(sorted_out).groupBy(*KEY).agg(
        F.collect_list(F.struct("at", "n")).alias("_runs"))
    return documents.join(covered, KEY, "left").select("doc_id", "_text", "_runs").mapInArrow(
        _remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def repeated_strings_report(docs: DataFrame) -> DataFrame:
    """Per document the bytes and runs removed, and a digest of what is left."""
    return drop_repeated_strings(docs).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
