"""Connected components: over a whole edge table with Spark, and inside one block with numpy."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.workspace import staged


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (u, v) that links to a smaller one.

    ``component`` is the smallest node reachable; that smallest node itself and
    nodes without links have no row. Each round hangs a node's neighbours under
    the smallest of them (first the larger neighbours, then the smaller ones),
    so long chains shorten by half at least. Rounds are written to the shared
    folder: the lineage stays short and a lost executor costs one round. A node
    with very many links is reduced to its minimum before the shuffle.
    """
    pairs = staged(
        edges.select(F.greatest("u", "v").alias("node"), F.least("u", "v").alias("near")).where("node > near").distinct(),
        "links",
    )
    before = None
    while True:
        mark = pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "near"))).first()
        if mark == before:
            return pairs.withColumnRenamed("near", "component")
        before = mark
        both = pairs.union(pairs.select(F.col("near").alias("node"), F.col("node").alias("near")))
        low = both.groupBy("node").agg(F.min("near").alias("low")).select("node", F.least("node", "low").alias("low"))
        large = (
            both.where("near > node").join(low, "node").select(F.col("near").alias("node"), F.col("low").alias("near")).distinct()
        )
        low = large.groupBy("node").agg(F.min("near").alias("low"))
        small = large.join(low, "node").where("near > low").select(F.col("near").alias("node"), F.col("low").alias("near"))
        pairs = staged(small.union(low.select("node", F.col("low").alias("near"))).distinct(), "links")


def merge_links(low: np.ndarray, u: np.ndarray, v: np.ndarray) -> np.ndarray:
    """Add the links u[i]-v[i] to ``low``, which holds the smallest node reachable from each node."""
    while len(u):
        a, b = low[u], low[v]
        apart = a != b
        u, v, a, b = u[apart], v[apart], a[apart], b[apart]
        np.minimum.at(low, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(low, low[low]):
            low = low[low]
    return low
