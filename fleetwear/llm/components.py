"""Connected components of a large graph by alternating stars.

Each step hangs the neighbours of every node on their smallest common neighbour, first the larger ones, then the
smaller ones; the graph shrinks to one star per component in a number of rounds that grows with the logarithm of
its longest path. Nothing but a count and a checksum of the edges reaches the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwear.llm.staging import stage


def _forests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Replaces the edges of each batch by as many stars as it has components."""
    for batch in batches:
        root: dict[int, int] = {}

        def find(x: int) -> int:
            top = x
            while root.setdefault(top, top) != top:
                top = root[top]
            while root[x] != top:
                root[x], x = top, root[x]
            return top

        for a, b in zip(batch["a"].tolist(), batch["b"].tolist()):
            a, b = find(a), find(b)
            root[max(a, b)] = min(a, b)
        pairs = [(x, find(x)) for x in root]
        yield pd.DataFrame([p for p in pairs if p[0] != p[1]], columns=["a", "b"], dtype="int64")


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """``edges`` (a, b) with a > b. Hangs each node's larger (or smaller) neighbours on its smallest neighbour."""
    near = edges.select(F.col("a").alias("u"), F.col("b").alias("v"))
    if larger:
        near = near.union(edges.select("b", "a"))
    # Written first: a join can split the neighbours of a busy node only where both sides are plain tables.
    least = stage(near.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("low")), "least")
    joined = near.join(least, "u")
    if larger:
        out = joined.filter("v > u").select(F.col("v").alias("a"), F.col("low").alias("b"))
    else:
        out = joined.filter("v > low").select(F.col("v").alias("a"), F.col("low").alias("b")).union(
            least.select("u", "low"))
    return stage(out.filter("a > b").distinct(), "edges")


def components(edges: DataFrame) -> DataFrame:
    """Nodes (node, component) of the graph with ``edges`` (a, b), whole numbers in any order and repeated at will.

    A component is named by its smallest node. Nodes without an edge to another do not appear.
    """
    low, high = F.least("a", "b"), F.greatest("a", "b")
    start = edges.select(high.alias("a"), low.alias("b")).filter("a > b").mapInPandas(_forests, "a long, b long")
    now, before = stage(start.distinct(), "edges"), None
    while True:
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                now.select("b", "b").distinct())
        before = state
        now = _star(_star(now, larger=True), larger=False)
