"""Connected components of a link table, by alternating large and small stars."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vinoscope.session import materialize


def merge_roots(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the trees of linked positions in place, until each position points at its lowest."""
    while len(a):
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        apart = low != high
        a, b = a[apart], b[apart]
        np.minimum.at(root, high[apart], low[apart])
        while True:
            above = root[root]
            if (above == root).all():
                break
            root[:] = above


def _toward_lowest(pairs: DataFrame, whole: bool) -> DataFrame:
    """Link the neighbours of each node to its lowest neighbour.

    ``pairs``: ``u, v``. With ``whole`` each node's larger neighbours move and the node itself
    competes for lowest; otherwise all its neighbours, which are smaller, and the node move.
    """
    lowest = pairs.groupBy(F.col("u").alias("hub")).agg(F.min("v").alias("low"))
    joined = pairs.join(lowest, F.col("u") == F.col("hub"))
    if whole:
        moved = joined.filter(F.col("v") > F.col("u")).select(
            F.col("v").alias("u"), F.least("u", "low").alias("v"))
    else:
        moved = joined.select(F.explode(F.array(F.col("u"), F.col("v"))).alias("u"), F.col("low").alias("v"))
    return moved.filter(F.col("u") != F.col("v")).distinct()


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """Component of every linked node: ``node`` and ``component``, the smallest node it reaches.

    ``links`` holds integer node ids in the columns ``left`` and ``right``, in any direction and with
    repeats. The smallest node of a component has no row of its own. Links with a
    NULL end are ignored. Each round halves the longest paths at least and ends in a
    checkpoint; only the count and a hash of the links reach Spark's driver.
    """
    a, b = F.col(left).cast("long"), F.col(right).cast("long")
    pairs = materialize(links.filter(a != b).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct())
    state = None
    while True:
        new = pairs.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first()
        if new == state or not new[0]:
            return pairs.select(F.col("u").alias("node"), F.col("v").alias("component"))
        state = new
        both = pairs.union(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
        pairs = materialize(_toward_lowest(_toward_lowest(both, whole=True), whole=False))
