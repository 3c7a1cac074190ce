"""Connected components of links between documents, by repeated contraction to stars."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taglab.llm.common import written


class Forest:
    """Union-find over the positions 0 to n - 1; the root of a tree is its smallest position."""

    def __init__(self, n: int):
        self.parent = np.arange(n)

    def roots(self) -> np.ndarray:
        """The root of every position."""
        while True:
            above = self.parent[self.parent]
            if (above == self.parent).all():
                return self.parent
            self.parent = above

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        """Join a[i] with b[i], for all i."""
        while len(a):
            roots = self.roots()
            a, b = roots[a], roots[b]
            apart = a != b
            a, b = np.minimum(a, b)[apart], np.maximum(a, b)[apart]
            np.minimum.at(self.parent, b, a)


def are_stars(edges: DataFrame) -> bool:
    """Whether every node of ``edges`` (a > b) is either the centre of a star or tied to one centre only."""
    above = edges.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down"))
    ends = above.union(edges.select("b", F.lit(0), F.lit(1))).groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return ends.where("up > 0 and up + down > 1").isEmpty()


def components(links: DataFrame) -> DataFrame:
    """node and component (the smallest node it is connected with) for every node of ``links`` (a, b).

    Each round ties all neighbours of a node to the smallest one, first the
    larger neighbours and then the smaller ones, until only stars are left.  The
    rounds grow with the logarithm of the longest path.  A node with very many
    links is no burden, as only its smallest neighbour is looked up.
    """
    edges = written(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct(), "links")
    while not are_stars(edges):
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").select(F.greatest("b", "low").alias("a"), F.col("low").alias("b")).where("a != b")
        edges = written(small.union(lowest).distinct(), "links")
    nodes = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.union(edges.select("b", "b").distinct())
