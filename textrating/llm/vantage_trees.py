"""Links 64-bit fingerprints that differ in few bits, by vantage-point trees.

Two fingerprints with at most ``2 * r + 1`` differing bits differ in at most r bits of one
half, so each half has a tree of its own with search radius r. A tree has one vantage
point a level and splits at the median distance to it. By the triangle inequality only
fingerprints within r of the median can have a neighbour on the far side; they also query
that side's shard. Every pair is thus found in the shard of one of its two members.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHARD_SIZE = 512
#: Shards with more members are searched in blocks by several tasks.
LARGE_SHARD = 16384
BLOCK = 256


def _vantage_points(levels: int) -> np.ndarray:
    return np.random.default_rng(20).integers(0, 2**32, (2, levels), dtype=np.uint32)


def _halves(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return prints.astype(np.uint32), (prints >> np.uint64(32)).astype(np.uint32)


def _placed(half: np.ndarray, points: np.ndarray, medians: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray, bool]]:
    """(positions, shards, whether they live there) for the members and for the queries of one tree."""
    rows, shard = np.arange(len(half)), np.zeros(len(half), np.int64)
    home, crossed = shard.copy(), np.zeros(len(half), bool)
    for point, median in zip(points, medians, strict=True):
        distance = np.bitwise_count(half ^ point).astype(np.int64)
        side = (distance > median).astype(np.int64)
        home = home * 2 + side
        near, mine = distance[rows], side[rows]
        # Before a query has left its own path it only crosses outwards, so a pair meets once.
        inner = (near > median - radius) & (near <= median)
        outer = (near > median) & (near <= median + radius) & crossed
        over = inner | outer
        rows, shard = np.concatenate([rows, rows[over]]), np.concatenate([shard * 2 + mine, shard[over] * 2 + 1 - mine[over]])
        crossed = np.concatenate([crossed, np.ones(int(over.sum()), bool)])
    yield np.arange(len(half)), home, True
    yield rows[crossed], shard[crossed], False


def _local_links(members: np.ndarray, queries: np.ndarray, most: int) -> np.ndarray:
    """Links that connect whatever lies within ``most`` bits in one shard, without listing every pair."""
    everyone = np.concatenate([members, queries])
    found, dense = [], False
    for start in range(0, len(everyone), BLOCK):
        part = everyone[start:start + BLOCK]
        near = np.bitwise_count(part[:, None] ^ members[None, :]) <= most
        a, b = np.nonzero(near)
        if len(a) > 16 * len(part):
            dense = True
            break
        other = (start + a >= len(members)) | (b > start + a)
        found.append(np.stack([part[a[other]], members[b[other]]], 1))
    if not dense:
        return np.concatenate(found) if found else np.zeros((0, 2), np.uint64)
    # A crowd of near copies: grow each group from one member, and link what joins it once.
    open_members, open_queries, links = members, queries, []
    while len(open_members):
        reached = open_members[:1]
        open_members = open_members[1:]
        while len(reached):
            one, reached = reached[0], reached[1:]
            near = np.bitwise_count(open_members ^ one) <= most
            asked = np.bitwise_count(open_queries ^ one) <= most
            joined = open_members[near]
            others = np.concatenate([joined, open_queries[asked]])
            links.append(np.stack([np.full(len(others), one), others], 1))
            open_members, reached = open_members[~near], np.concatenate([reached, joined])
    return np.concatenate(links)


def near_links(prints: DataFrame, most: int = 3) -> DataFrame:
    """Links (a, b) between distinct fingerprints that connect all those within ``most`` bits.

    ``prints`` has one column ``print`` of distinct, non-null longs. The links join every
    two fingerprints within ``most`` bits through a chain, without listing every pair of a
    crowd. The number of levels follows the number of fingerprints, so shards stay small.
    """
    radius, count = most // 2, prints.count()
    levels = max(0, (count // SHARD_SIZE).bit_length())
    points = _vantage_points(levels)
    halves = [F.col("print").bitwiseAND(F.lit(0xFFFFFFFF)), F.shiftrightunsigned("print", 32)]
    medians = np.zeros((2, levels), np.int64)
    if levels:
        row = prints.agg(*[F.percentile_approx(F.bit_count(halves[h].bitwiseXOR(F.lit(int(points[h, k])))), 0.5)
                           for h in range(2) for k in range(levels)]).first()
        medians = np.array(row, np.int64).reshape(2, levels)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column(0).to_numpy().view(np.uint64)
            for tree, half in enumerate(_halves(own)):
                for rows, shard, lives in _placed(half, points[tree], medians[tree], radius):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(shard * 2 + tree), pa.array(np.full(len(rows), lives)), pa.array(own[rows].view(np.int64))],
                        ["shard", "lives", "print"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Shards arrive one after another; each is searched when the next begins."""
        held: list[tuple[np.ndarray, np.ndarray]] = []
        current = None

        def close() -> Iterator[pa.RecordBatch]:
            lives, own = np.concatenate([x for x, _ in held]), np.concatenate([y for _, y in held])
            links = _local_links(own[lives], own[~lives], most).view(np.int64)
            if len(links):
                yield pa.RecordBatch.from_arrays([pa.array(links[:, 0]), pa.array(links[:, 1])], ["a", "b"])

        for batch in batches:
            shard, own = batch.column(0).to_numpy(), batch.column(2).to_numpy().view(np.uint64)
            lives = batch.column(1).to_numpy(zero_copy_only=False)
            cuts = [0, *(np.flatnonzero(shard[1:] != shard[:-1]) + 1), len(shard)]
            for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                if a == b:
                    continue
                if held and shard[a] != current:
                    yield from close()
                    held = []
                current = shard[a]
                held.append((lives[a:b], own[a:b]))
        if held:
            yield from close()

    placed = prints.select("print").mapInArrow(place, "shard long, lives boolean, print long")
    return _cut_shards(placed).repartition("shard").sortWithinPartitions("shard").mapInArrow(search, "a long, b long")


def _cut_shards(placed: DataFrame, most: int = LARGE_SHARD) -> DataFrame:
    """Cuts large shards into blocks of members that several tasks can search.

    Queries go to every block. A member lives in one and queries those after it, so each pair still meets once.
    """
    sizes = placed.where("lives").groupBy("shard").count().where(F.col("count") > most)
    large = {r.shard: -(-r["count"] // most) for r in sizes.collect()}  # fewer than one for every ``most`` fingerprints
    if not large:
        return placed
    blocks = placed.sparkSession.createDataFrame(list(large.items()), "shard long, blocks long")
    own = F.when(F.col("lives"), F.pmod(F.xxhash64("print"), "blocks")).otherwise(F.lit(-1))
    cut = placed.join(F.broadcast(blocks), "shard").withColumn("own", own).withColumn(
        "block", F.explode(F.sequence(F.greatest("own", F.lit(0)), F.col("blocks") - 1)))
    return placed.join(F.broadcast(blocks), "shard", "left_anti").union(cut.select(
        F.xxhash64("shard", "block").alias("shard"), (F.col("own") == F.col("block")).alias("lives"), "print"))
