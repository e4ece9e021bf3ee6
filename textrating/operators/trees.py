"""Trees and forests on sparse features, grown level by level from histograms.

MLlib's own trainers turn every row into one integer for each feature, zeros included, which
for hashed text takes many times the memory of the features themselves. Here a
row keeps only its non-zero entries. For each level, tasks add up labels by tree node, feature
and bin, Spark gathers the sums of each node, and the best split of every node comes back.
Zeros follow from a node's totals. The result is a stock Spark model.
"""

from __future__ import annotations

import json
import math
import os
import time
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel, TaskContext
from pyspark.ml import classification, regression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textrating.functions.vectors import vector_entries
from textrating.session import work_dir

SAMPLE = 10_000  # rows from which the limits of the bins are taken, as in MLlib
BLOCK_CELLS = 1 << 23  # bytes of one block of rows with every feature's bin
HISTOGRAM_CELLS = 1 << 23  # sums that a task holds at once
PLACES = 1 << 24  # places of features in the sums of nodes that a task holds at once
GATHERED_ROWS = 4096  # rows that are passed down the trees together
ROWS_PER_TASK = 10_000  # fewer rows are not worth another task
MOST_ROWS_PER_TASK = 2_000_000
PASSES_AT_ONCE = 3

BLOCKS = "id long, labels binary, weights binary, sizes binary, cells binary"
SUMS = "node int, totals binary, cells binary, sums binary"
SPLITS = "node int, totals array<double>, feature int, bin int, gain double"
NODE = ("id int, prediction double, impurity double, impurityStats array<double>, rawCount bigint, gain double, leftChild int, "
        "rightChild int, split struct<featureIndex:int,leftCategoriesOrThreshold:array<double>,numCategories:int>")


@dataclass(frozen=True)
class Bins:
    """The limits between each feature's bins; a cell is one bin of one feature."""

    limits: np.ndarray  # by place and feature, infinite where a feature has fewer
    zero: np.ndarray  # the bin of 0, by feature
    start: np.ndarray  # the first cell, by feature
    feature: np.ndarray  # by cell
    bin: np.ndarray  # by cell

    @classmethod
    def between(cls, limits: list[np.ndarray]) -> Bins:
        sizes = np.array([len(x) + 1 if len(x) else 0 for x in limits])
        start = np.cumsum(sizes) - sizes
        feature = np.repeat(np.arange(len(limits)), sizes)
        table = np.full((max(map(len, limits)), len(limits)), np.inf)
        for k, found in enumerate(limits):
            table[:len(found), k] = found
        return cls(table, np.array([np.searchsorted(x, 0.0) for x in limits], dtype=np.uint8), start, feature,
                   (np.arange(len(feature)) - start[feature]).astype(np.uint8))

    def cells(self, features: np.ndarray, values: np.ndarray) -> np.ndarray:
        """The cell of each value, or -1 where it shares the bin of 0 or the feature has one bin."""
        found, above = np.zeros(len(values), dtype=np.int64), np.arange(len(values))
        for row in self.limits:
            above = above[row[features[above]] < values[above]]
            found[above] += 1
        return np.where(found == self.zero[features], -1, self.start[features] + found)


def limits_between(values: np.ndarray, weights: np.ndarray, bins: int) -> np.ndarray:
    """Midpoints between neighbouring values; of too many, those that part the weight most evenly."""
    middle = (values[1:] + values[:-1]) / 2
    if len(middle) < bins:
        return middle
    upto, stride, chosen = np.cumsum(weights), weights.sum() / bins, []
    for k in range(len(middle)):
        target = stride * (len(chosen) + 1)
        if abs(upto[k] - target) < abs(upto[k + 1] - target):
            chosen.append(middle[k])
    return np.array(chosen[:bins - 1])


def find_bins(rows: DataFrame, count: int, width: int, bins: int, seed: int) -> Bins:
    """Bins from the values of all rows or, of very many, a sample, whose size bounds what is collected."""
    fraction = min(1.0, max(SAMPLE, bins * bins) / count)
    sample = rows.sample(fraction, seed) if fraction < 1 else rows
    entries = sample.select("weight", F.explode(vector_entries("features")).alias("e")).where("e.value != 0")
    found = entries.groupBy(F.col("e.index").alias("feature"), F.col("e.value").alias("value")).agg(F.sum("weight").alias("weight")).toPandas()
    feature, value, weight = (found.sort_values(["feature", "value"])[name].to_numpy() for name in ("feature", "value", "weight"))
    total, edges = sample.agg(F.coalesce(F.sum("weight"), F.lit(0.0))).first()[0], np.searchsorted(feature, np.arange(width + 1))
    limits = [np.empty(0)] * width
    for k in np.unique(feature):
        low, high = edges[k:k + 2]
        values, weights = value[low:high], weight[low:high]
        zeros = total - weights.sum()
        if zeros > 1e-9 * total:
            at = np.searchsorted(values, 0.0)
            values, weights = np.insert(values, at, 0.0), np.insert(weights, at, zeros)
        limits[k] = limits_between(values, weights, bins)
    return Bins.between(limits)


def pack(batches: Iterator[pa.RecordBatch], bins: Bins, block: int) -> Iterator[pa.RecordBatch]:
    """Rows as blocks of arrays: labels, weights, how many cells each row has, and the cells."""
    number = TaskContext.get().partitionId() << 40
    for batch in batches:
        for low in range(0, batch.num_rows, block):
            part = batch.slice(low, block)
            labels, weights = (part.column(name).to_numpy(zero_copy_only=False) for name in ("label", "weight"))
            sizes = part.column("indices").value_lengths().to_numpy(zero_copy_only=False)
            cells = bins.cells(*(part.column(name).flatten().to_numpy(zero_copy_only=False) for name in ("indices", "values")))
            owner = np.repeat(np.arange(len(labels)), sizes)[cells >= 0]
            arrays = (labels, weights, np.bincount(owner, minlength=len(labels)).astype(np.int32), cells[cells >= 0].astype(np.int32))
            yield pa.RecordBatch.from_arrays([pa.array([number])] + [pa.array([x.tobytes()]) for x in arrays],
                                             ["id", "labels", "weights", "sizes", "cells"])
            number += 1


def gathered(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[tuple]:
    """Packed blocks joined up to ``most`` rows: their numbers and lengths, then labels, weights, sizes and cells."""
    def joined(blocks: list[tuple]) -> tuple:
        numbers, *arrays = zip(*blocks)
        return (numbers, [len(x) // 8 for x in arrays[0]],
                *(np.frombuffer(b"".join(x), t) for x, t in zip(arrays, (float, float, np.int32, np.int32))))

    waiting, rows = [], 0
    for batch in batches:
        for block in zip(*(batch.column(name).to_pylist() for name in ("id", "labels", "weights", "sizes", "cells"))):
            length = len(block[1]) // 8
            if waiting and rows + length > most:
                yield joined(waiting)
                waiting, rows = [], 0
            waiting.append(block)
            rows += length
    if waiting:
        yield joined(waiting)


@dataclass(frozen=True)
class Level:
    """The forest so far, its nodes numbered throughout, and the nodes to add up in one pass over the rows."""

    bins: Bins
    seed: int
    bootstrap: bool
    classes: int  # 0 for regression
    considered: int  # features for each node
    depth: int
    roots: dict[int, int]  # of the trees in this pass
    feature: np.ndarray
    bin: np.ndarray
    left: np.ndarray  # the right child follows; a leaf leads to itself
    nodes: np.ndarray
    splitting: bool

    def considered_by(self, node: int) -> np.ndarray:
        """Which features a node considers: the same ones in every task."""
        chosen = np.zeros(len(self.bins.zero), dtype=bool)
        draw = np.random.default_rng([self.seed % 2**63, int(node)])
        chosen[draw.choice(len(chosen), self.considered, replace=False, shuffle=False)] = True
        return chosen

    def sums(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Every node's totals, and its sums for each cell of the features it considers."""
        bins, cells_all = self.bins, len(self.bins.feature)
        slot = np.full(len(self.feature), -1)
        slot[self.nodes] = np.arange(len(self.nodes))
        stats, kinds = self.classes or 3, self.classes or 1
        totals = np.zeros((1 + stats) * len(self.nodes))
        # Only the considered features have sums; a cell's place in them is the cell plus its feature's shift.
        some = self.splitting and self.considered < len(bins.zero)
        ends = np.arange(1, len(self.nodes) + 1) * cells_all
        if some:
            widths = np.diff(bins.start, append=cells_all)
            # The last row serves rows that are in none of the nodes.
            shift = np.full((len(self.nodes) + 1, len(bins.zero)), -1 << 30, dtype=np.int32)
            end = 0
            for k, node in enumerate(self.nodes):
                features = np.flatnonzero(self.considered_by(node))
                upto = end + np.cumsum(widths[features])
                shift[k, features] = upto - widths[features] - bins.start[features]
                ends[k] = end = upto[-1]
            shift = shift.ravel()
        # A complex number holds the sums of weights and of labels, so that both take one step.
        sums = np.zeros(int(ends[-1]) * kinds if self.splitting else 0, dtype=float if self.classes else complex)
        # Only features that split a node above need their bins by row.
        used, column = np.unique(self.feature, return_inverse=True)
        column_of = np.full(len(bins.zero), -1)
        column_of[used] = np.arange(len(used))
        column_of = column_of[bins.feature]
        for numbers, lengths, labels, weights, sizes, cells in gathered(batches, min(GATHERED_ROWS, BLOCK_CELLS // len(used))):
            n = len(labels)
            dense = np.tile(bins.zero[used], (n, 1))
            owner, feature = np.repeat(np.arange(n), sizes), bins.feature[cells] if some else None
            columns = column_of[cells]
            kept = np.flatnonzero(columns >= 0)
            dense.ravel()[owner[kept] * len(used) + columns[kept]] = bins.bin[cells[kept]]
            for tree, root in self.roots.items():
                drawn = np.concatenate([np.random.default_rng([self.seed % 2**63, tree, number]).poisson(1.0, length)
                                        for number, length in zip(numbers, lengths)]) if self.bootstrap else np.ones(n, dtype=int)
                rows = np.flatnonzero(drawn)
                node = np.full(len(rows), root)
                for _ in range(self.depth):
                    node = self.left[node] + (dense[rows, column[node]] > self.bin[node])
                at = slot[node]
                rows, at = rows[at >= 0], at[at >= 0]
                count, label = drawn[rows].astype(float), labels[rows]
                weight = count * weights[rows]
                first = at * (1 + stats)
                np.add.at(totals, first, count)
                kind = label.astype(int) if self.classes else np.zeros(len(rows), dtype=int)
                if self.classes:
                    np.add.at(totals, first + 1 + kind, weight)
                    value = weight
                else:
                    for k, x in enumerate((weight, weight * label, weight * label * label)):
                        np.add.at(totals, first + 1 + k, x)
                    value = weight + 1j * (weight * label)
                if some:
                    row = np.full(n, len(self.nodes) * len(bins.zero))
                    row[rows] = at * len(bins.zero)
                    place = shift[np.repeat(row, sizes) + feature] + cells
                    inside = np.flatnonzero(place >= 0)
                    by_row, kind_of = np.zeros(n, dtype=value.dtype), np.zeros(n, dtype=int)
                    by_row[rows], kind_of[rows] = value, kind
                    place, of = place[inside].astype(np.int64), owner[inside]
                    np.add.at(sums, place * kinds + kind_of[of] if self.classes else place, by_row[of])
                elif self.splitting:
                    chosen = np.zeros(n, dtype=bool)
                    chosen[rows] = True
                    place = np.repeat(at * cells_all * kinds + kind, sizes[rows]) + cells[np.repeat(chosen, sizes)].astype(np.int64) * kinds
                    np.add.at(sums, place, np.repeat(value, sizes[rows]))
        totals, sums = totals.reshape(len(self.nodes), -1), sums.reshape(-1, kinds)
        for k in np.flatnonzero(totals[:, 0]):
            filled, values = np.empty(0, dtype=np.int32), sums[:0, 0]
            if self.splitting:
                own = sums[ends[k - 1] if k else 0:ends[k]]
                place, kind = np.nonzero(own)
                cells = np.flatnonzero(self.considered_by(self.nodes[k])[bins.feature])[place] if some else place
                filled, values = (kind * cells_all + cells).astype(np.int32), own[place, kind]
            yield pa.RecordBatch.from_arrays(
                [pa.array([self.nodes[k]], pa.int32())] + [pa.array([x.tobytes()]) for x in (totals[k], filled, values)],
                ["node", "totals", "cells", "sums"])

    def best_split(self, parts: pa.Table) -> pa.Table:
        """The split of one node that lowers its impurity most, the first of equals; bin -1 if none does."""
        bins, cells_all = self.bins, len(self.bins.feature)
        totals = np.sum([np.frombuffer(x) for x in parts.column("totals").to_pylist()], axis=0)
        sums = np.zeros((self.classes or 1) * cells_all, dtype=float if self.classes else complex)
        for cells, values in zip(parts.column("cells").to_pylist(), parts.column("sums").to_pylist()):
            sums[np.frombuffer(cells, np.int32)] += np.frombuffer(values, sums.dtype)
        feature, place, gain = -1, -1, -1.0
        weight, _, impurity = summary(totals[1:], self.classes)
        if sums.any() and impurity > 1e-12:
            by_cell = sums.reshape(-1, cells_all).T if self.classes else np.stack([sums.real, sums.imag], axis=1)
            whole = totals[1:] if self.classes else totals[1:3]
            # Features without entries in this node can't split it.
            some = np.zeros(len(bins.zero), dtype=bool)
            some[bins.feature[by_cell.any(axis=1)]] = True
            kept = np.flatnonzero(some[bins.feature])
            by_cell, of = by_cell[kept], bins.feature[kept]
            starts = np.flatnonzero(np.diff(of, prepend=-1))
            lengths = np.diff(starts, append=len(of))
            by_cell[starts + bins.zero[of[starts]]] += whole - np.add.reduceat(by_cell, starts)
            upto = np.cumsum(by_cell, axis=0)
            left = upto - np.repeat(upto[starts] - by_cell[starts], lengths, axis=0)
            right = whole - left

            def purity(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
                w = x.sum(axis=1) if self.classes else x[:, 0]
                squares = (x * x).sum(axis=1) if self.classes else x[:, 1] ** 2
                return w, squares / np.where(w > 0, w, 1.0)

            (low, a), (high, b) = purity(left), purity(right)
            gains = (a + b - purity(whole[None])[1]) / weight
            gains[(low < 1e-9 * weight) | (high < 1e-9 * weight)] = -1.0
            best = int(np.argmax(gains))
            if gains[best] > 1e-12 * impurity:
                feature, place, gain = int(of[best]), int(bins.bin[kept[best]]), float(gains[best])
        return pa.table({"node": pa.array([parts.column("node")[0].as_py()], pa.int32()), "totals": pa.array([totals.tolist()]),
                         "feature": pa.array([feature], pa.int32()), "bin": pa.array([place], pa.int32()), "gain": pa.array([gain])})


def summary(stats: np.ndarray, classes: int) -> tuple[float, float, float]:
    """Weight, prediction and impurity (Gini or variance) of a node."""
    if classes:
        weight = float(stats.sum())
        return weight, float(np.argmax(stats)), 1.0 - float((stats / weight) @ (stats / weight))
    weight, labels, squares = map(float, stats)
    return weight, labels / weight, max(0.0, (squares - labels * labels / weight) / weight)


@dataclass
class Grown:
    """One node of a grown tree."""

    totals: np.ndarray
    feature: int
    bin: int
    gain: float
    left: int = -1


@dataclass
class BinnedRows:
    """Rows to fit on, packed by bins and cached; any number of models with the same columns, bins and seed can share them."""

    blocks: DataFrame
    bins: Bins
    count: int
    mean: float  # of the labels
    classes: int  # 0 for regression

    def release(self) -> None:
        self.blocks.unpersist()


class HistogramTrees:
    """Fits what a stock tree or forest estimator describes, and returns its stock model."""

    def __init__(self, estimator):
        self.estimator = estimator

    def binned(self, rows: DataFrame) -> BinnedRows:
        """The rows as ``fit`` needs them, computed now; the caller releases them."""
        e, spark = self.estimator, rows.sparkSession
        weight = F.col(e.getWeightCol()).cast("double") if e.isDefined("weightCol") else F.lit(1.0)
        rows = rows.select(F.col(e.getLabelCol()).cast("double").alias("label"), weight.alias("weight"), F.col(e.getFeaturesCol()).alias("features"))
        vector = F.unwrap_udt("features")
        count, mean, top, width = rows.agg(
            F.count(F.lit(1)), F.avg("label"), F.max("label"), F.max(F.coalesce(vector["size"], F.size(vector["values"])))).first()
        if not count:
            raise ValueError("no rows to fit on")
        bins = find_bins(rows, count, width, e.getMaxBins(), e.getSeed())
        block = int(min(4096, max(64, BLOCK_CELLS // width)))
        every = F.sequence(F.lit(0), F.size(vector["values"]) - 1)
        flat = rows.select("label", "weight", F.coalesce(vector["indices"], every).alias("indices"), vector["values"].alias("values"))
        tasks = max(min(spark.sparkContext.defaultParallelism, math.ceil(count / ROWS_PER_TASK)), math.ceil(count / MOST_ROWS_PER_TASK))
        blocks = flat.mapInArrow(lambda batches: pack(batches, bins, block), BLOCKS).repartition(tasks).persist(StorageLevel.MEMORY_AND_DISK)
        blocks.count()
        return BinnedRows(blocks, bins, count, mean, int(top) + 1 if e.getImpurity() == "gini" else 0)

    def fit(self, rows: DataFrame | BinnedRows):
        if isinstance(rows, BinnedRows):
            return self._model(rows.blocks.sparkSession, self._grow(rows), rows.bins, len(rows.bins.zero), rows.classes)
        binned = self.binned(rows)
        try:
            return self.fit(binned)
        finally:
            binned.release()

    def _grow(self, rows: BinnedRows) -> tuple[list[Grown], int]:
        e, bins, classes, width = self.estimator, rows.bins, rows.classes, len(rows.bins.zero)
        forest = e.hasParam("numTrees")
        count = e.getNumTrees() if forest else 1
        considered = width if count == 1 else math.ceil(math.sqrt(width)) if classes else math.ceil(width / 3)
        nodes: list[Grown | None] = [None] * count
        tree_of = list(range(count))
        # Cells are already known by number, so tasks do without the limits between them.
        base = Level(replace(bins, limits=np.empty(0)), e.getSeed(), forest, classes, considered, 0, {}, *[np.empty(0)] * 4, True)
        sums = max(1, len(bins.feature) * considered // width * (classes or 1))
        at_once = max(1, min(HISTOGRAM_CELLS // sums, PLACES // width if considered < width else HISTOGRAM_CELLS))
        frontier = list(range(count))
        for depth in range(e.getMaxDepth() + 1):
            splitting = depth < e.getMaxDepth() and len(bins.feature) > 0
            inner = [node is not None and node.left >= 0 for node in nodes]
            level = replace(
                base, depth=depth, splitting=splitting, feature=np.array([n.feature if i else 0 for n, i in zip(nodes, inner)]),
                bin=np.array([n.bin if i else 255 for n, i in zip(nodes, inner)]), left=np.array([n.left if i else k for k, (n, i) in enumerate(zip(nodes, inner))]))
            step = at_once if splitting else len(frontier)
            # Passes of even size, in the order of the trees, so that each passes few trees' rows down.
            passes = np.array_split(sorted(frontier, key=lambda k: (tree_of[k], k)), math.ceil(len(frontier) / step))

            def split(chosen: np.ndarray) -> list:
                part = replace(level, nodes=chosen, roots={tree_of[k]: tree_of[k] for k in chosen})
                return rows.blocks.mapInArrow(part.sums, SUMS).groupBy("node").applyInArrow(lambda parts: part.best_split(parts), SPLITS).collect()

            with ThreadPoolExecutor(PASSES_AT_ONCE) as pool:
                found = sorted((row for part in pool.map(split, passes) for row in part), key=lambda row: row.node)
            frontier = []
            for row in found:
                nodes[row.node] = Grown(np.array(row.totals), row.feature, row.bin, row.gain)
                if row.bin >= 0:
                    nodes[row.node].left = len(nodes)
                    frontier += [len(nodes), len(nodes) + 1]
                    nodes += [None, None]
                    tree_of += [tree_of[row.node]] * 2
            if not frontier:
                break
        return nodes, count

    def _model(self, spark: SparkSession, trees: tuple[list[Grown], int], bins: Bins, width: int, classes: int):
        """The stock model, loaded from the nodes in the format in which Spark saves its models."""
        nodes, count = trees
        e, module = self.estimator, classification if classes else regression
        kind = "Classification" if classes else "Regression"

        def table(k: int, rows: list) -> int:
            """Adds a node and those below it; two leaves that predict the same become one."""
            node, at = nodes[k], len(rows)
            _, prediction, impurity = summary(node.totals[1:], classes)
            stats = (prediction, impurity, node.totals[1:].tolist(), int(node.totals[0]))
            rows.append(None)
            if node.left >= 0:
                left, right = table(node.left, rows), table(node.left + 1, rows)
                if not (rows[left][6] == rows[right][6] == -1 and rows[left][1] == rows[right][1]):
                    rows[at] = (at, *stats, node.gain, left, right, (node.feature, [float(bins.limits[node.bin, node.feature])], -1))
                    return at
                del rows[at + 1:]
            rows[at] = (at, *stats, -1.0, -1, -1, (-1, [], -1))
            return at

        def metadata(name: str, **more) -> str:
            params = {p.name: v for p, v in e.extractParamMap().items()}
            if "DecisionTree" in name:
                params = {k: v for k, v in params.items() if k not in ("numTrees", "subsamplingRate", "featureSubsetStrategy", "bootstrap")}
            return json.dumps({"class": f"org.apache.spark.ml.{module.__name__.split('.')[-1]}.{name}", "timestamp": int(time.time() * 1000),
                               "sparkVersion": spark.version, "uid": e.uid, "paramMap": params, "defaultParamMap": {}, "numFeatures": width,
                               **({"numClasses": classes} if classes else {}), **more})

        path, found = work_dir(spark, "trees"), []
        for root in range(count):
            rows: list = []
            table(root, rows)
            found += [(root, row) for row in rows]
        tree = f"DecisionTree{kind}Model"
        if e.hasParam("numTrees"):
            name, extra = f"RandomForest{kind}Model", {"numTrees": count}
            data = spark.createDataFrame(found, f"treeID int, nodeData struct<{NODE}>")
            spark.createDataFrame([(k, metadata(tree), 1.0) for k in range(count)], "_1 int, _2 string, _3 double").coalesce(1).write.parquet(
                os.path.join(path, "treesMetadata"))
        else:
            name, extra, data = tree, {}, spark.createDataFrame([row for _, row in found], NODE)
        data.coalesce(1).write.parquet(os.path.join(path, "data"))
        spark.createDataFrame([(metadata(name, **extra),)], "value string").coalesce(1).write.text(os.path.join(path, "metadata"))
        return getattr(module, name).load(path)
