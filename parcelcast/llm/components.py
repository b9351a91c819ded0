"""Distributed connected components for graphs that do not fit on a single machine."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelcast.llm.documents import salted_left_join
from parcelcast.scratch import materialize, release


def contract_local_components(edges: np.ndarray) -> np.ndarray:
    """Reduce a task's edges to a spanning forest that links each non-root node to the minimum node of its component.

    Edge arrays have shape (2, num_edges).
    """
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return np.stack([nodes, nodes[parent]])[:, nodes != nodes[parent]]


def _min_lower_neighbors(edges: DataFrame, node_col: str) -> DataFrame:
    return edges.groupBy(F.col("high").alias(node_col)).agg(F.min("low").alias("least"))


def _contract_stars(edges: DataFrame) -> DataFrame:
    """Run one large-star and one small-star step (Kiveris et al., 2014). Neither increases the edge count."""
    large_star = salted_left_join(
        edges, _min_lower_neighbors(edges, "low"), ["low"], F.col("high")
    )
    large_star = materialize(
        large_star.select("high", F.coalesce("least", "low").alias("low"))
    )
    min_neighbors = _min_lower_neighbors(large_star, "high")
    siblings = salted_left_join(
        large_star, min_neighbors, ["high"], F.col("low")
    ).filter(F.col("low") != F.col("least"))
    contracted = materialize(
        min_neighbors.union(siblings.select("low", "least"))
        .toDF("high", "low")
        .distinct()
    )
    release(edges, large_star)
    return contracted


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    return (
        endpoints.groupBy("node")
        .agg(((F.max("is_high") > 0) & (F.count("*") > 1)).alias("open"))
        .filter("open")
        .isEmpty()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-root `node` with its `root`, the minimum node of its connected component.

    `edges` has two node columns. Each step is materialized, so losing an executor costs at most that step.
    """
    endpoint_cols = edges.columns
    edges = edges.select(
        F.greatest(*endpoint_cols).alias("high"), F.least(*endpoint_cols).alias("low")
    )
    edges = materialize(edges.filter(F.col("high") != F.col("low")).distinct())
    while not _is_star_forest(edges):
        edges = _contract_stars(edges)
    return edges.toDF("node", "root")
