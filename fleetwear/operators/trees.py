"""Regression trees grown side by side from sums per node, feature and bin.

Feature values are cut into at most ``max_bins`` bins once, which leaves a byte of each. A level of all trees is then one pass:
every partition adds up the gaps and weights of its rows, the sums are shuffled by tree, and the best cut of each node comes back.
Up to ``FEW`` rows are instead copied to one partition per tree, which grows it in one go, as passes would take longer than their
work. Gaps and weights are multiples of a small power of two, so their sums are exact and both ways give the same trees.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEW = 100_000  # rows that one task takes whole, about 17 MB
SAMPLE = 10_000  # rows, about, from which the cuts between bins are taken
SHARES = {"all": lambda n: n, "onethird": lambda n: math.ceil(n / 3), "sqrt": lambda n: math.ceil(math.sqrt(n))}
POISSON = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)])


@dataclass
class Block:
    """Some rows: a byte per feature and row, features first, a hash of each row, its label, weight and prediction so far."""

    bins: np.ndarray
    rows: np.ndarray
    label: np.ndarray
    weight: np.ndarray
    total: np.ndarray


@dataclass
class Tree:
    """Nodes in the order of levels: those below node i are 2i + 1, for bins up to ``cut``, and 2i + 2.

    ``feature`` is -1 in leaves; ``sums`` holds rows, weights and weighted gaps of each node."""

    feature: np.ndarray
    cut: np.ndarray
    gain: np.ndarray
    sums: np.ndarray

    @classmethod
    def empty(cls, depth: int) -> Tree:
        size = 2 ** (depth + 1) - 1
        return cls(np.full(size, -1, np.int32), np.zeros(size, np.uint8), np.zeros(size), np.zeros((size, 3)))

    def part(self, level: int, found: tuple[np.ndarray, ...]) -> bool:
        """Cuts the nodes of ``level`` as ``best_cuts`` found; false if none of them can be."""
        feature, cut, gain, below, above = found
        first = 2**level - 1
        own, parted = slice(first, first + len(feature)), np.flatnonzero(feature >= 0)
        self.feature[own], self.cut[own], self.gain[own] = feature, cut, gain
        if level == 0:
            self.sums[0] = below[0] + above[0]
        self.sums[2 * (first + parted) + 1], self.sums[2 * (first + parted) + 2] = below[parted], above[parted]
        return len(parted) > 0

    @property
    def value(self) -> np.ndarray:
        return self.sums[:, 2] / np.where(self.sums[:, 1] > 0, self.sums[:, 1], 1.0)

    def place(self, bins: np.ndarray, levels: int) -> np.ndarray:
        """The node of each row after at most ``levels`` cuts."""
        node, flat, row = np.zeros(bins.shape[1], np.int64), bins.ravel(), np.arange(bins.shape[1])
        for _ in range(levels):
            feature = self.feature[node]
            below = 2 * node + 1 + (flat[np.maximum(feature, 0) * len(row) + row] > self.cut[node])
            node = np.where(feature >= 0, below, node)
        return node


def cuts_between_bins(rows: DataFrame, manifest: list[str], max_bins: int) -> list[np.ndarray]:
    """Per feature, up to ``max_bins`` - 1 values that part a sample of the rows evenly, each halfway between two of its values."""
    known = rows.select(F.xxhash64(*manifest).alias("row"), *manifest)
    every = max(1, rows.count() // SAMPLE)
    sample = known.where(F.pmod("row", F.lit(every)) == 0).drop("row").toPandas()
    cuts = []
    for name in manifest:
        column = np.sort(sample[name].to_numpy(np.float64))
        values = np.unique(column)
        ends = values[:-1] if len(values) <= max_bins else np.unique(column[np.arange(1, max_bins) * len(column) // max_bins])
        after = np.searchsorted(values, ends, "right")
        cuts.append((ends[after < len(values)] + values[after[after < len(values)]]) / 2)
    return cuts


def binned(rows: DataFrame, manifest: list[str], cuts: list[np.ndarray], copies: int = 1) -> RDD:
    """Blocks of rows that have all features of ``manifest``, a label and a weight; nothing is predicted yet.

    They are dealt evenly over the cores, or with several ``copies``, each of these fills a partition of its own."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch.column(name).to_numpy(zero_copy_only=False) for name in manifest]
            bins = np.array([np.searchsorted(c, column) for c, column in zip(cuts, columns)], np.uint8)
            parts = [bins, *(batch.column(name).to_numpy(zero_copy_only=False) for name in ("row", "label", "weight"))]
            yield pa.RecordBatch.from_arrays([pa.array([part.tobytes()], pa.binary()) for part in parts], ["bins", "row", "label", "weight"])

    def block(packed) -> Block:
        label = np.frombuffer(packed["label"])
        return Block(np.frombuffer(packed["bins"], np.uint8).reshape(-1, len(label)), np.frombuffer(packed["row"], np.uint64), label,
                     np.frombuffer(packed["weight"]), np.zeros(len(label)))

    named = rows.select(F.xxhash64(*manifest, "label").alias("row"), F.col("label").cast("double"), F.col("weight").cast("double"),
                        *(F.col(name).cast("double") for name in manifest))
    packed = named.mapInArrow(cut, "bins binary, row binary, label binary, weight binary")
    if copies == 1:
        return packed.repartition(max(2, rows.sparkSession.sparkContext.defaultParallelism)).rdd.map(block)
    return packed.rdd.flatMap(lambda b: [(t, b) for t in range(copies)]).partitionBy(copies, int).map(lambda pair: block(pair[1]))


def drawn(rows: np.ndarray, seed: int) -> np.ndarray:
    """How often each row is drawn when as many are drawn as there are, with replacement: by its hash, so the same in any partition."""
    x = rows ^ np.random.default_rng(seed).integers(0, 2**64, dtype=np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return np.searchsorted(POISSON, (x ^ (x >> np.uint64(31))) / 2.0**64, "right").astype(np.float64)


def best_cuts(sums: np.ndarray, features: np.ndarray, least: int) -> tuple[np.ndarray, ...]:
    """Feature (-1: none), last bin below, gain, and the sums below and above it for each node, from (feature, 3, node, bin) sums."""
    below = np.cumsum(sums, axis=3)
    above = below[..., -1:] - below

    def strength(part: np.ndarray) -> np.ndarray:
        return part[:, 2] ** 2 / np.maximum(part[:, 1], 1e-300)

    whole = below[..., -1:]
    gain = (strength(below) + strength(above) - strength(whole)) / np.maximum(whole[:, 1], 1e-300)
    gain[(below[:, 0] < max(1, least)) | (above[:, 0] < max(1, least))] = 0.0
    nodes, bins = sums.shape[2:]
    gain = gain.transpose(1, 0, 2).reshape(nodes, -1)
    best, node = gain.argmax(axis=1), np.arange(nodes)
    k, at, found = best // bins, best % bins, gain[node, best]
    return np.where(found > 1e-12, features[k], -1), at, found, below[k, :, node, at], above[k, :, node, at]


@dataclass(frozen=True)
class Forest:
    """``count`` trees of at most ``depth`` levels of cuts, with at least ``least`` rows on both sides of a cut.

    Several trees each see rows drawn with replacement. Every level of a tree looks at a ``share`` of the features, drawn anew."""

    count: int
    depth: int
    least: int
    max_bins: int
    n_features: int
    share: str
    seed: int

    def features(self, t: int, level: int) -> np.ndarray:
        few = min(self.n_features, SHARES[self.share](self.n_features))
        return np.sort(np.random.default_rng([self.seed, t, level]).choice(self.n_features, few, False))

    def weighed(self, block: Block, gaps: tuple[np.ndarray, np.ndarray], t: int) -> tuple[np.ndarray, ...]:
        """Bins of a block, and how often tree ``t`` sees each row, that times its weight, and that times its weighted gap."""
        times = drawn(block.rows, self.seed * 1_000 + t) if self.count > 1 else np.ones(len(block.rows))
        return block.bins, times, times * gaps[1], times * gaps[0]

    def add_up(self, sums: np.ndarray, weighed: tuple[np.ndarray, ...], tree: Tree, t: int, level: int) -> None:
        """Adds rows to the (feature, 3, node x bin) ``sums`` of the nodes at ``level``."""
        bins, *weights = weighed
        node = tree.place(bins, level) - (2**level - 1)
        used = np.flatnonzero((node >= 0) & (weights[0] > 0))
        start, (times, pull, pulled) = node[used] * self.max_bins, (w[used] for w in weights)
        plain = np.array_equal(times, pull)
        for k, feature in enumerate(self.features(t, level)):
            at = start + bins[feature][used]
            rows = np.bincount(at, times, sums.shape[2])
            sums[k, 0] += rows
            sums[k, 1] += rows if plain else np.bincount(at, pull, sums.shape[2])
            sums[k, 2] += np.bincount(at, pulled, sums.shape[2])

    def empty(self, t: int, level: int) -> np.ndarray:
        return np.zeros((len(self.features(t, level)), 3, 2**level * self.max_bins))

    def best(self, sums: np.ndarray, t: int, level: int) -> tuple[np.ndarray, ...]:
        return best_cuts(sums.reshape(len(sums), 3, 2**level, self.max_bins), self.features(t, level), self.least)

    def grow(self, blocks: RDD, gaps: Callable[[Block], tuple[np.ndarray, np.ndarray]], copied: bool) -> list[Tree]:
        """The trees, fitted to the weighted gaps and weights that ``gaps`` gives. ``copied``: each partition has all rows."""
        if copied:
            return blocks.mapPartitionsWithIndex(lambda t, part: [self._whole(part, gaps, t)]).collect()
        trees, context = [Tree.empty(self.depth) for _ in range(self.count)], blocks.context
        for level in range(self.depth):
            known = context.broadcast(trees)

            def add_up(part: Iterable[Block]) -> Iterator[tuple[int, np.ndarray]]:
                sums = [self.empty(t, level) for t in range(self.count)]
                for block in part:
                    own = gaps(block)
                    for t, tree in enumerate(known.value):
                        self.add_up(sums[t], self.weighed(block, own, t), tree, t, level)
                yield from enumerate(sums)

            found = blocks.mapPartitions(add_up).reduceByKey(np.add, self.count).map(lambda pair: (pair[0], self.best(pair[1], pair[0], level)))
            parted = [trees[t].part(level, cuts) for t, cuts in found.collect()]
            known.unpersist()
            if not any(parted):
                break
        return trees

    def _whole(self, part: Iterable[Block], gaps: Callable[[Block], tuple[np.ndarray, np.ndarray]], t: int) -> Tree:
        tree, rows = Tree.empty(self.depth), [self.weighed(block, gaps(block), t) for block in part]
        for level in range(self.depth):
            sums = self.empty(t, level)
            for weighed in rows:
                self.add_up(sums, weighed, tree, t, level)
            if not tree.part(level, self.best(sums, t, level)):
                break
        return tree
