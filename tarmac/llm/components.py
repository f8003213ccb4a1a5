"""Connected components of a graph too large for one machine."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.session import stored


def local_roots(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nodes of the edges a-b, and for each the smallest node it is connected with."""
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = at[: len(a)], at[len(a) :]
    root = np.arange(len(nodes))
    while len(a):
        high, low = np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
        open_ = high != low
        a, b = a[open_], b[open_]
        np.minimum.at(root, high[open_], low[open_])
        while (root[root] != root).any():
            root = root[root]
    return nodes, nodes[root]


class Forest:
    """Gathers edges in little memory: of many, it keeps those that connect the same nodes."""

    LIMIT = 1 << 18

    def __init__(self):
        self.parts, self.held = [(np.zeros(0, np.int64), np.zeros(0, np.int64))], 0

    def add(self, a: np.ndarray, b: np.ndarray) -> None:
        self.parts.append((a, b))
        self.held += len(a)
        if self.held > self.LIMIT:
            self.parts = [self.edges()]
            self.held = 0

    def edges(self) -> tuple[np.ndarray, np.ndarray]:
        nodes, roots = local_roots(*(np.concatenate(x) for x in zip(*self.parts)))
        apart = nodes != roots
        return nodes[apart], roots[apart]


#: Edges that one task can finish, 16 MB.
SMALL = 1_000_000


def contract(edges: DataFrame) -> DataFrame:
    """As few edges as connect the same nodes within each partition: each node with its smallest."""

    def run(batches):
        forest = Forest()
        for batch in batches:
            forest.add(batch.column(0).to_numpy(), batch.column(1).to_numpy())
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in forest.edges()], names=["a", "b"])

    return edges.mapInArrow(run, "a long, b long")


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for each node of the edges (a, b) but the smallest of its component.

    Nodes are not null. Large and small stars alternate: first each node's
    greater neighbours, then its lesser ones are tied to its smallest neighbour,
    until nothing changes, which takes a number of rounds that grows as the
    logarithm of the graph. Smallest neighbours are written down before edges
    are joined with them, so that a node with very many edges is dealt out over
    several tasks. Once few edges are left, counted, one task ends the work.
    """
    edges = stored(contract(edges.select("a", "b")), "edges")
    if edges.count() <= SMALL:
        return stored(contract(edges.repartition(1)), "components").select(F.col("a").alias("node"), F.col("b").alias("component"))
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = stored(both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low")), "smallest")
        large = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = stored(large.distinct(), "edges")
        low = stored(large.groupBy("a").agg(F.min("b").alias("low")), "smallest")
        small = large.join(low, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = stored(small.unionByName(low.select("a", F.col("low").alias("b"))).distinct(), "edges")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = now
