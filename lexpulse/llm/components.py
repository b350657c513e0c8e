"""Connected components of a large link table."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexpulse.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links(a, b)``; linked nodes share a root.

    Nodes must be evenly spread keys such as digests. In each round every node
    joins its smallest neighbour and links between joined nodes disappear, so
    the number of nodes falls by a constant factor. Only sums over a node's
    links are shuffled, combined within tasks first: a node with very many links
    is no hot spot. Without links the result is empty.
    """
    links = stored(_ordered(links), "links")
    steps = []
    while not links.isEmpty():
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        step = stored(both.groupBy("a").agg(F.least("a", F.min("b")).alias("to")), "step")
        steps.append(step)
        left = step.select("a", F.col("to").alias("x"))
        right = step.select(F.col("a").alias("b"), F.col("to").alias("y"))
        moved = links.join(left, "a").join(right, "b").select(F.col("x").alias("a"), F.col("y").alias("b"))
        links = stored(_ordered(moved), "links")
    if not steps:
        return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    roots = steps[0].select(F.col("a").alias("node"), F.col("to").alias("root"))
    for step in steps[1:]:
        roots = roots.join(step, roots["root"] == step["a"], "left").select(
            "node", F.coalesce("to", "root").alias("root")
        )
    return roots


def _ordered(links: DataFrame) -> DataFrame:
    """Each link once, smaller node first, without links from a node to itself."""
    return links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def spanning(i: np.ndarray, j: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the same rows as all links ``i``-``j`` do, one less than the rows in each group."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[i], root[j])
        new = root.copy()
        np.minimum.at(new, root[i], low)
        np.minimum.at(new, root[j], low)
        new = new[new]
        if (new == root).all():
            break
        root = new[root]
    joined = np.flatnonzero(root != np.arange(n))
    return joined, root[joined]
