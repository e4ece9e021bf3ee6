"""Finds benchmark items inside documents, edits included, by q-gram filtering.

By the q-gram lemma, an item of m characters that stands in a text with at most e edits
shares at least m - q + 1 - q * e of its q-grams with it, and all of them lie on diagonals
(place in the text minus place in the item) no more than e apart. Diagonals are counted in
bands of e + 1; any such group falls into two neighbouring bands, so bands are judged in
overlapping pairs. Only pairs that reach the bound are aligned, within their diagonals; where
such pairs follow one another, as in texts that repeat themselves, they are aligned as one.
Letter case is ignored. White space of any length counts as one space, and of any other character
that repeats three stay, so that indented code and ruled lines don't match each other everywhere.

Overlapping windows of each item are looked up in the same way, so that a document which
holds only a part of an item is found too. Windows that meet in a text are joined.

The benchmark is read in blocks of bounded size, and each block is compared with every
document in one pass without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GRAM = 8
EDIT_RATE = 0.1
#: Characters of a window and from one window to the next: any 79 characters in a row hold a whole window.
WINDOW, STEP = 64, 16
#: Windows make an index about five times as large as the items alone.
BLOCK_CHARS = 800_000
PIECE_CHARS = 200_000
MATCHES = "item_id long, start long, end long, edits long"
_MIX = np.uint64(0x9E3779B97F4A7C15)

#: Lower case for Latin-1 characters.
_FOLD = np.arange(256, dtype=np.uint32)
for _low, _high in ((0x41, 0x5A), (0xC0, 0xD6), (0xD8, 0xDE)):
    _FOLD[_low:_high + 1] += 0x20


def _characters(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Codes of a text in lower case with repeated characters cut short, and the place of each in the text."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = np.where(codes < 256, _FOLD[codes & 255], codes)
    space = (codes == 32) | (codes - np.uint32(9) < 5)
    places = np.flatnonzero(~space | np.append(True, ~space[:-1])[:len(space)])
    codes = np.where(space, np.uint32(32), codes)[places]
    fourth = np.zeros(len(codes), bool)
    fourth[3:] = (codes[3:] == codes[:-3]) & (codes[2:-1] == codes[:-3]) & (codes[1:-2] == codes[:-3])
    return codes[~fourth], places[~fourth]


def _grams(codes: np.ndarray) -> np.ndarray:
    """For each place, the low bytes of the next eight characters as one number."""
    low = codes.astype(np.uint8)
    return np.ndarray(max(0, len(low) - GRAM + 1), "<u8", low.tobytes(), strides=(1,))


@dataclass
class Index:
    """The q-grams of a block of benchmark items and their windows, sorted, with where each stands.

    ``wholes`` has the item of each entry, and ``offsets`` where in it a window begins; it is
    -1 for the item itself.
    """

    ids: list[int]
    wholes: list[int]
    offsets: list[int]
    items: list[np.ndarray]
    lengths: np.ndarray
    budgets: np.ndarray
    grams: np.ndarray
    first: np.ndarray
    item: np.ndarray
    place: np.ndarray
    seen: np.ndarray
    shift: np.uint64

    @classmethod
    def build(cls, rows: list[tuple[int, str]], edit_rate: float) -> Index:
        kept = [(i, codes) for i, text in rows for codes, _ in [_characters(text.strip())] if len(codes) >= GRAM]
        items, wholes, offsets = [codes for _, codes in kept], list(range(len(kept))), [-1] * len(kept)
        for whole, (_, codes) in enumerate(kept):
            last = len(codes) - WINDOW
            for offset in sorted({*range(0, last, STEP), last}) if last > 0 else ():
                items.append(codes[offset:offset + WINDOW])
                wholes.append(whole)
                offsets.append(offset)
        lengths = np.array([len(x) for x in items], np.int64)
        budgets = np.minimum((edit_rate * lengths).astype(np.int64), (lengths - GRAM) // GRAM)
        parts = [_grams(x) for x in items]
        grams = np.concatenate([np.zeros(0, np.uint64), *parts])
        owner = np.repeat(np.arange(len(items)), [len(x) for x in parts])
        place = np.concatenate([np.zeros(0, np.int64), *[np.arange(len(x)) for x in parts]])
        order = np.argsort(grams, kind="stable")
        unique, first = np.unique(grams[order], return_index=True)
        bits = max(16, int(64 * len(unique)).bit_length())
        seen = np.zeros(1 << bits, bool)
        seen[(unique * _MIX) >> np.uint64(64 - bits)] = True
        return cls([i for i, _ in kept], wholes, offsets, items, lengths, budgets, unique, np.append(first, len(grams)), owner[order], place[order], seen,
                   np.uint64(64 - bits))

    def candidates(self, codes: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """Items with the range of diagonals that share enough of their q-grams, and the fullest one."""
        grams = _grams(codes)
        at = np.flatnonzero(self.seen[(grams * _MIX) >> self.shift])
        if not len(at):
            return
        found = np.searchsorted(self.grams, grams[at])
        found[found == len(self.grams)] = 0
        same = self.grams[found] == grams[at]
        at, found = at[same], found[same]
        times = self.first[found + 1] - self.first[found]
        entry = np.repeat(self.first[found] - np.cumsum(times) + times, times) + np.arange(times.sum())
        item, diagonal = self.item[entry], np.repeat(at, times) - self.place[entry]
        widths = self.budgets + 1
        shift = np.int64(1) << 40
        groups = item * shift + diagonal // widths[item] + (shift >> 1)
        order = np.argsort(groups, kind="stable")
        keys, begins, counts = np.unique(groups[order], return_index=True, return_counts=True)
        owner, band = keys // shift, keys % shift - (shift >> 1)
        follows = np.append(keys[1:] == keys[:-1] + 1, False)
        preceded = np.insert(keys[1:] == keys[:-1] + 1, 0, False)
        both = counts + np.where(follows, np.append(counts[1:], 0), 0)
        enough = self.lengths[owner] - GRAM + 1 - GRAM * self.budgets[owner]
        full = np.flatnonzero((both >= enough) & (follows | ~preceded))
        for run in np.split(full, np.flatnonzero((np.diff(full) != 1) | (np.diff(keys[full]) != 1)) + 1) if len(full) else ():
            k, last = run[0], run[-1]
            one, width = int(owner[k]), int(widths[owner[k]])
            low, high = int(band[k]) * width, int(band[last] + 2) * width
            inside = order[begins[k]:begins[last] + both[last]]
            if len(np.unique(self.place[entry[inside]])) >= enough[k]:
                yield one, low, high, int(np.bincount(diagonal[inside] - low).argmax()) + low

    @staticmethod
    def align(codes: np.ndarray, wanted: np.ndarray, budget: int, low: int, high: int) -> tuple[int, int, int] | None:
        """Best place of what is wanted in the text that starts on these diagonals: start, end, edits."""
        low, high = low - budget, high + budget
        width, one = high - low, np.int64(1) << 40
        padded = np.full(width + len(wanted), np.uint32(0xFFFFFFFF))
        a, b = max(0, low), min(len(codes), low + len(padded))
        if a >= b:
            return None
        padded[a - low:b - low] = codes[a:b]
        steps = np.arange(width, dtype=np.int64) * one
        state, beyond = np.arange(width, dtype=np.int64), np.array([one << 20])  # edits * one + start
        for row, char in enumerate(wanted):
            skipped = np.concatenate((state[1:], beyond)) + one
            state = np.minimum(state + (padded[row:row + width] != char) * one, skipped)
            state = np.minimum.accumulate(state - steps) + steps
        best = int(np.argmin(state // one * one))
        edits, start = int(state[best] // one), int(state[best] % one)
        return (low + start, low + best + len(wanted), edits) if edits <= budget else None

    def search(self, texts: list[str | None]) -> list[tuple[int, int, int, int, int]]:
        """Every item or part of one in every text: number of the text, item id, start, end, edits.

        Long texts are read in pieces that overlap by more than an item, short ones joined,
        with a gap between them that no alignment can bridge.
        """
        gap = "\0\1" * (GRAM + int(max(self.budgets, default=0)))
        overlap = 2 * int(max(self.lengths, default=0))
        found: dict[tuple[int, int, int], tuple[int, int, int, int, int]] = {}
        pieces: list[tuple[int, int, str]] = []

        def flush() -> None:
            codes, places = _characters(gap.join(piece for _, _, piece in pieces))
            starts = np.cumsum([0, *[len(piece) + len(gap) for _, _, piece in pieces]])
            for item, low, high, fullest in self.candidates(codes):
                end = fullest + len(self.items[item])
                exact = fullest >= 0 and np.array_equal(codes[fullest:end], self.items[item])
                if place := (fullest, end, 0) if exact else self.align(codes, self.items[item], int(self.budgets[item]), low, high):
                    place = int(places[max(0, place[0])]), int(places[min(place[1], len(places)) - 1]) + 1, place[2]
                    k = int(np.searchsorted(starts, place[1] - 1, "right")) - 1
                    row, shift = pieces[k][0], pieces[k][1] - int(starts[k])
                    found[row, item, place[1] + shift] = (row, item, max(0, place[0] + shift), place[1] + shift, place[2])
            pieces.clear()

        held = 0
        for row, text in enumerate(texts):
            for offset in range(0, len(text or ""), PIECE_CHARS):
                pieces.append((row, offset, text[offset:offset + PIECE_CHARS + overlap]))
                held += len(pieces[-1][2])
                if held >= PIECE_CHARS:
                    flush()
                    held = 0
        flush()
        return sorted(self._joined(texts, found.values()), key=lambda x: (x[0], x[2], x[3]))

    def _joined(self, texts: list[str | None], found: Iterable[tuple[int, int, int, int, int]]) -> Iterator[tuple[int, int, int, int, int]]:
        """Whole items as they are, and the windows outside them, joined where they overlap in the text."""
        groups: dict[tuple[int, int], tuple[list, list]] = {}
        for row, entry, *place in found:
            groups.setdefault((row, self.wholes[entry]), ([], []))[self.offsets[entry] >= 0].append((*place, self.offsets[entry]))
        for (row, whole), (items, windows) in groups.items():
            yield from ((row, self.ids[whole], *place) for *place, _ in items)
            parts: list[list[tuple[int, int, int, int]]] = []
            for window in sorted(windows):
                if any(window[0] < end and start < window[1] for start, end, *_ in items):
                    continue
                if parts and window[0] < max(end for _, end, *_ in parts[-1]):
                    parts[-1].append(window)
                else:
                    parts.append([window])
            for part in parts:
                start, end, edits = part[0][0], max(x[1] for x in part), sum(x[2] for x in part)
                if edits and len(part) > 1:  # overlapping windows count an edit more than once
                    first, last = min(x[3] for x in part), max(x[3] for x in part) + WINDOW
                    place = self.align(_characters(texts[row][start:end])[0], self.items[whole][first:last], edits, 0, 1)
                    edits = place[2] if place else edits
                yield row, self.ids[whole], start, end, edits


def _indexes(benchmark: DataFrame, edit_rate: float) -> Iterator[Index]:
    items = benchmark.select("item_id", "text").where("text is not null").distinct()
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = -(-total // BLOCK_CHARS) or 1
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        yield Index.build([tuple(row) for row in part.orderBy("item_id", "text").collect()], edit_rate)


def _holds_item(index: Index):
    def holds(texts: pd.Series) -> pd.Series:
        rows = {row for row, *_ in index.search(list(texts))}
        return pd.Series([row in rows for row in range(len(texts))])

    return holds


def find_leaks(docs: DataFrame, benchmark: DataFrame, edit_rate: float = EDIT_RATE) -> DataFrame:
    """A row for each benchmark item, or part of one, found in a document: doc_id, item_id, start, end, edits.

    An item counts when the whole of it or a window of 64 characters stands in the text with
    at most ``edit_rate`` edits a character, letter case and the length of white space aside. Null texts and items
    shorter than eight characters never match; repeated rows are each searched.
    """
    def scan(index: Index):
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                rows = [(batch["doc_id"].iat[row], *match) for row, *match in index.search(list(batch["text"]))]
                yield pd.DataFrame(rows, columns=["doc_id", "item_id", "start", "end", "edits"]).astype({"doc_id": "Int64", "item_id": "Int64"})
        return run

    source, found = docs.select(F.col("doc_id").cast("long"), "text"), None
    for index in _indexes(benchmark, edit_rate):
        part = source.mapInPandas(scan(index), f"doc_id long, {MATCHES}")
        found = part if found is None else found.union(part)
    return found


def drop_leaks(docs: DataFrame, benchmark: DataFrame, edit_rate: float = EDIT_RATE) -> DataFrame:
    """Documents that hold no benchmark item or part of one, all columns unchanged; null texts stay."""
    for index in _indexes(benchmark, edit_rate):
        docs = docs.where(~F.pandas_udf(_holds_item(index), "boolean")(F.col("text")))
    return docs
