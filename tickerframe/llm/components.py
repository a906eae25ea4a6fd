"""Distributed connected components for graphs that need not fit on a single machine."""

from itertools import count

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerframe.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each connected ``node`` and the ``root`` of its component, given edges between numeric ids ``a`` and ``b``.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): every node merges into the node with the lowest hash
    among itself and its neighbours. The hash changes every iteration, so even long paths converge in logarithmically
    many iterations. Candidates are aggregated map-side, and each iteration is materialized in the shared directory.
    """
    edges = materialize(edges.select("a", "b").filter(F.col("a") != F.col("b")))
    roots = edges.select(F.col("a").alias("node"), F.col("b").alias("root")).limit(0)
    for step in count():
        if edges.isEmpty():
            return roots
        endpoints = edges.select(F.explode(F.array("a", "b")).alias("node"), "a", "b")
        candidate = F.when(
            F.xxhash64("a", F.lit(step)) < F.xxhash64("b", F.lit(step)), F.col("a")
        ).otherwise(F.col("b"))
        node_mapping = materialize(
            endpoints.groupBy("node").agg(
                F.min_by(candidate, F.xxhash64(candidate, F.lit(step))).alias("root")
            )
        )
        roots = (
            materialize(_relabel_nodes(roots, "root", node_mapping))
            if step
            else node_mapping
        )
        contracted = _relabel_nodes(
            _relabel_nodes(edges, "a", node_mapping), "b", node_mapping
        ).filter(F.col("a") != F.col("b"))
        edges = materialize(
            contracted.select(
                F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
            ).distinct()
        )


def union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union index pairs in place within a task. ``roots`` maps each index to the smallest index in its component."""
    while (is_unmerged := roots[left] != roots[right]).any():
        left = left[is_unmerged]
        right = right[is_unmerged]
        endpoint_roots = roots[left], roots[right]
        np.minimum.at(roots, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while not np.array_equal(compressed := roots[roots], roots):
            roots[:] = compressed


def _relabel_nodes(df: DataFrame, column: str, node_mapping: DataFrame) -> DataFrame:
    labels = node_mapping.select(
        F.col("node").alias(column), F.col("root").alias("merged")
    )
    return (
        df.join(labels, column, "left")
        .withColumn(column, F.coalesce("merged", column))
        .drop("merged")
    )
