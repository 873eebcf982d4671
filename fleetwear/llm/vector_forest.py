"""Near-duplicate embeddings by a forest of random-projection trees.

Each tree splits the vectors again and again along random projections. Vectors near a split go to both sides, so that
close pairs seldom part; several trees make a lost pair unlikely. Splits are fitted per leaf on a bounded sample, every
vector is routed, and leaves that are still too large are split again in the next round, so the depth follows the data.
A leaf of vectors so close together that a split would part links or save little stays whole, whatever its size.
Vectors that share a leaf are compared exactly, large leaves part against part in many tasks. A pair counts in the first
leaf that it shares, so links are summed per vector and never listed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetwear.llm.components import components
from fleetwear.llm.staging import stage

LEAF = 1000  # larger leaves are split where that helps
WORTH = 0.9  # share of a leaf's comparisons that may be left after a split
PART = 8192  # vectors of a leaf in one task, or twice as many from two parts
SAMPLE = 4096  # vectors that the splits of a leaf are fitted on
LEVELS = 7  # of splits per round
ROUNDS = 12  # a leaf that is still too large after these is compared all the same
BLOCK = 2000  # vectors compared at once
ROWS = "tree int, leaf long, node long, copies long, vector array<double>"


def _places(vectors: np.ndarray, tree: int, leaf: int, levels: int) -> np.ndarray:
    """Each vector's place along the leaf's random directions, one for each level of splits."""
    random = np.random.default_rng([tree, leaf & (1 << 63) - 1])
    return vectors @ random.standard_normal((vectors.shape[1], levels))


def _descend(places: np.ndarray, split: Callable[[int, np.ndarray], tuple[float, float]]) -> tuple[np.ndarray, np.ndarray]:
    """Sends rows down all levels. ``split`` gives the band of a split (in heap order) within which rows go both ways, or
    NaN where they stay. Returns the rows and the leaf that each reaches; a row may reach several."""
    reached, stay = [(0, np.arange(len(places)))], []
    for level in range(places.shape[1]):
        below = []
        for k, rows in reached:
            place = places[rows, level]
            low, high = split(k, place)
            if np.isnan(low):
                stay.append((k, rows))
            else:
                below += [(2 * k + 1, rows[place <= high]), (2 * k + 2, rows[place >= low])]
        reached = [(k, rows) for k, rows in below if len(rows)]
    reached += stay
    return np.concatenate([r for _, r in reached]), np.repeat([k for k, _ in reached], [len(r) for _, r in reached])


def _band(place: np.ndarray, spill: float, width: float) -> tuple[float, float]:
    """The band, at least ``width`` wide and around ``spill`` of the rows, that leaves the fewest comparisons on its two
    sides; NaN if none saves enough. A dense group is thus passed by, not cut."""
    at = np.linspace(0.1, 0.9, 17)
    middle, low, high = (np.quantile(place, np.clip(at + x, 0, 1)) for x in (0, -spill / 2, spill / 2))
    low, high = np.minimum(low, middle - width / 2), np.maximum(high, middle + width / 2)
    place = np.sort(place)
    left, right = np.searchsorted(place, high, "right"), len(place) - np.searchsorted(place, low, "left")
    work = (left / len(place)) ** 2 + (right / len(place)) ** 2
    best = work.argmin()
    return (low[best], high[best]) if work[best] <= WORTH else (np.nan, np.nan)


def _fit(spill: float, width: float) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def fit(sample: pd.DataFrame) -> pd.DataFrame:
        tree, leaf, rows = (int(sample[c].iloc[0]) for c in ("tree", "leaf", "rows"))
        levels = int(min(LEVELS, np.ceil(np.log(rows / LEAF) / -np.log(0.5 + spill / 2))))
        bands = np.full((2**levels - 1, 2), np.nan)

        def split(k: int, place: np.ndarray) -> tuple[float, float]:
            if len(place) * rows > LEAF * len(sample):
                bands[k] = _band(place, spill, width)
            return tuple(bands[k])

        _descend(_places(np.stack(sample["vector"].to_list()), tree, leaf, levels), split)
        return pd.DataFrame({"tree": [tree], "leaf": [leaf], "bands": [bands.ravel()], "whole": [bool(np.isnan(bands[0, 0]))]})

    return fit


def _route(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for (tree, leaf), rows in batch.groupby(["tree", "leaf"]):
            bands = rows["bands"].iloc[0].reshape(-1, 2)
            levels = (len(bands) + 1).bit_length() - 1
            places = _places(np.stack(rows["vector"].to_list()), int(tree), int(leaf), levels)
            at, to = _descend(places, lambda k, _: tuple(bands[k]))
            yield rows.iloc[at].drop(columns="bands").assign(leaf=(leaf * 1_000_003 + to).astype("int64"))


def _met(earlier: np.ndarray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Whether rows ``x`` and ``y`` share one of their earlier leaves, for each pair."""
    sides = [(np.repeat(np.arange(len(k)), [len(e) for e in earlier[k]]), np.concatenate(earlier[k])) for k in (x, y)]
    common = np.intersect1d(sides[0][1], sides[1][1])
    marks = []
    for (row, leaf), k in zip(sides, (x, y)):
        shared = np.isin(leaf, common)
        marks.append(np.zeros((len(k), len(common)), np.float32))
        marks[-1][row[shared], np.searchsorted(common, leaf[shared])] = 1
    return marks[0] @ marks[1].T > 0


def _joined(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Stars with the same connected components as the graph between rows and columns: (row, column) and (row, row)
    edges, as many as there are rows and columns."""
    left, stars = linked.any(axis=1), []
    while left.any():
        first = left.argmax()
        columns, before = linked[first], 0
        while columns.sum() > before:
            before = columns.sum()
            rows = linked[:, columns].any(axis=1)
            columns = linked[rows].any(axis=0)
        left &= ~rows
        rows, columns = np.flatnonzero(rows), np.flatnonzero(columns)
        stars.append((np.full(len(columns), first), columns, np.full(len(rows), first), rows))
    return tuple(np.concatenate(x) for x in zip(*stars))


def _compare(threshold: float) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def compare(leaf: pd.DataFrame) -> pd.DataFrame:
        leaf = leaf.sort_values("part")
        vectors = np.stack(leaf["vector"].to_list())
        node, copies, earlier = (leaf[c].to_numpy() for c in ("node", "copies", "earlier"))
        # Of two parts, each row of the first meets each of the second; a single part meets itself.
        second = int((leaf["part"] == leaf["part"].iloc[0]).sum()) if leaf["i"].iloc[0] != leaf["j"].iloc[0] else 0
        near, edges = np.zeros(len(leaf), np.int64), [(node[:0], node[:0])]
        for a in range(0, second or len(leaf), BLOCK):
            end = min(a + BLOCK, second or len(leaf))
            for b in range(second or a, len(leaf), BLOCK):
                linked = vectors[a:end] @ vectors[b:b + BLOCK].T >= threshold
                if a == b:
                    linked = np.triu(linked, 1)
                x, y = np.flatnonzero(linked.any(axis=1)), np.flatnonzero(linked.any(axis=0))
                if not len(x):
                    continue
                linked = linked[np.ix_(x, y)]
                x, y = x + a, y + b
                if linked.sum() <= 2 * (len(x) + len(y)):
                    row, column = np.nonzero(linked)
                    edges.append((node[x[row]], node[y[column]]))
                else:
                    row, column, top, other = _joined(linked)
                    edges += [(node[x[row]], node[y[column]]), (node[x[top]], node[x[other]])]
                new = linked & ~_met(earlier, x, y)
                near[x] += new @ copies[y]
                near[y] += copies[x] @ new
        a, b = (np.concatenate(e) for e in zip(*edges))
        some = near > 0
        return pd.DataFrame({"a": np.concatenate([node[some], a]), "b": np.concatenate([node[some], b]),
                             "near": np.concatenate([near[some], np.zeros(len(a), np.int64)])})

    return compare


def close_links(nodes: DataFrame, threshold: float, trees: int, spill: float) -> DataFrame:
    """Links between ``nodes`` (node, copies, vector of length 1) with at least that cosine, as rows (a, b, near).

    The sum of ``near`` over a node's rows as ``a`` counts the copies of the nodes linked to it. Edges (a, b) join the
    nodes of each connected component, not always directly linked ones.
    """
    # Vectors of different sizes start in different leaves and never meet.
    rows = nodes.select(F.explode(F.sequence(F.lit(1), F.lit(trees))).alias("tree"), F.size("vector").cast("long").alias("leaf"),
                        "node", "copies", "vector")
    width = max(0.0, 2 - 2 * threshold) ** 0.5  # distance of vectors that are just linked
    done = []
    for step in range(ROUNDS + 1):
        sizes = stage(rows.groupBy("tree", "leaf").agg(F.count("*").alias("rows")), "leaves")
        large = sizes.filter(F.col("rows") > LEAF)
        if step == ROUNDS or large.isEmpty():
            done.append(rows.select("tree", "leaf", "node"))
            break
        # A little more than the sample passes by its hash, so that only this is shuffled and sorted.
        place = F.xxhash64("tree", "node")
        few = rows.join(large, ["tree", "leaf"]).filter(place / 2.0**64 + 0.5 < 1.1 * SAMPLE / F.col("rows"))
        by_hash = Window.partitionBy("tree", "leaf").orderBy(place, "node")
        sample = few.withColumn("n", F.row_number().over(by_hash)).filter(F.col("n") <= SAMPLE)
        bands = stage(sample.select("tree", "leaf", "rows", "vector").groupBy("tree", "leaf").applyInPandas(
            _fit(spill, width), "tree int, leaf long, bands array<double>, whole boolean"), "bands")
        split = bands.filter("NOT whole").drop("whole")
        done.append(rows.join(split, ["tree", "leaf"], "left_anti").select("tree", "leaf", "node"))
        rows = stage(rows.join(split, ["tree", "leaf"]).select("tree", "leaf", "node", "copies", "vector", "bands")
                     .mapInPandas(_route, ROWS), "routed")
    places = done[0]
    for more in done[1:]:
        places = places.unionByName(more)
    places = stage(places.select("node", F.xxhash64("tree", "leaf").alias("leaf")), "places")
    parts = places.groupBy("leaf").agg(F.ceil(F.count("*") / PART).alias("parts")).filter("parts > 1")
    met = places.groupBy("node").agg(F.collect_list("leaf").alias("leaves"))
    members = nodes.join(met, "node").select("*", F.explode("leaves").alias("leaf")).join(parts, "leaf", "left").select(
        "leaf", "node", "copies", "vector", F.expr("filter(leaves, x -> x < leaf)").alias("earlier"),
        F.coalesce("parts", F.lit(1)).alias("parts")).withColumn("part", F.expr("pmod(xxhash64(node), parts)"))
    dealt = members.select("*", F.explode(F.expr("sequence(0, parts - 1)")).alias("other")).select(
        "leaf", F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j"), "part", "node", "copies",
        "vector", "earlier")
    return dealt.groupBy("leaf", "i", "j").applyInPandas(_compare(threshold), "a long, b long, near long")


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.95, trees: int = 4, spill: float = 0.2) -> DataFrame:
    """Groups of vectors (vec_id, embedding) linked by a cosine of at least ``threshold``.

    One row per vector: vec_id, n_links (other vectors linked directly), component_id (the smallest vec_id reachable)
    and kept (whether that is its own). Equal vectors are compared as one and linked to each other. Null, empty and
    zero vectors and those with null or non-finite components link with nothing. Other columns are ignored. Links
    are exact where found; a few close to the threshold may be missed.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    norm = F.expr("sqrt(aggregate(embedding, 0D, (s, x) -> s + x * x))")
    fine = F.expr("coalesce(forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity')), false)")
    usable = rows.filter(fine).withColumn("norm", norm).filter((F.col("norm") > 0) & (F.col("norm") < float("inf")))
    nodes = stage(usable.groupBy("embedding", "norm").agg(F.min("vec_id").alias("least"), F.count("*").alias("copies"))
                  .withColumn("node", F.monotonically_increasing_id()), "nodes")
    unit = nodes.select("node", "copies", F.expr("transform(embedding, x -> x / norm)").alias("vector"))
    links = stage(close_links(unit, threshold, trees, spill), "links")
    linked = links.groupBy(F.col("a").alias("node")).agg(F.sum("near").alias("near"))
    whole = nodes.select("node", "embedding", "least", "copies").join(linked, "node", "left").join(
        components(links.filter("a <> b").select("a", "b")), "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = whole.groupBy("component").agg(F.min("least").alias("component_id"))
    labels = stage(whole.join(least, "component").select(
        "embedding", "component_id", (F.col("copies") - 1 + F.coalesce("near", F.lit(0))).alias("n_links")), "labels")
    component = F.coalesce("component_id", "vec_id")
    return rows.join(labels, "embedding", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"), component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"))
