"""Connected components of a table of links, by alternating star contractions."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regionrisk.llm.frames import saved


def components(links: DataFrame) -> DataFrame:
    """(node, root) for each node of ``links`` (a, b): root is the smallest node that it is connected to.

    Each round links every node's larger neighbours to its smallest one (large star), then
    does so with its smaller neighbours (small star).  Rounds grow with the logarithm of
    the table; each is written to shared storage.  Nodes without links are not in the result.
    """
    edges = saved(_ordered(links), "links")
    mark = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = _ordered(both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")))
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a")
        edges = saved(_ordered(small.select(F.col("b").alias("a"), F.col("m").alias("b")).union(least)), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == mark:
            stars = edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
            return stars.union(edges.select("b", "b")).distinct()
        mark = now


def _ordered(links: DataFrame) -> DataFrame:
    """Distinct links with the larger node in ``a``, without loops."""
    return links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def local_roots(rows: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each of ``rows`` row numbers the smallest one that the pairs ``left``, ``right`` connect it to."""
    root = np.arange(rows)
    while True:
        a, b = root[left], root[right]
        apart = a != b
        if not apart.any():
            return root
        left, right = left[apart], right[apart]
        np.minimum.at(root, np.maximum(a, b)[apart], np.minimum(a, b)[apart])
        while (root[root] != root).any():
            root = root[root]
