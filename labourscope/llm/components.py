"""Distributed connected components for graphs too large for a single machine."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labourscope.llm.steps import broadcast_if_small, store


def connected_components(input_edges: DataFrame, scratch_dir: str) -> DataFrame:
    """Given edges (`one`, `other`), map each `node` to its `root`, its component's smallest node.

    Roots themselves are omitted. Each iteration hooks a node's smaller neighbours to the smallest
    of them and halves path lengths by pointer jumping, until every component is a star. The edge
    count never grows, and a hub's edges are aggregated and joined, never collected into a list.
    """
    edges = input_edges.filter("one != other").selectExpr(
        "greatest(one, other) AS node", "least(one, other) AS root"
    )
    edges = store(edges, scratch_dir)
    while True:
        parents = broadcast_if_small(
            store(edges.groupBy("node").agg(F.min("root").alias("parent")), scratch_dir)
        )
        hooked_edges = edges.join(parents, "node").selectExpr(
            "IF(root = parent, node, root) AS node",
            "parent AS root",
            "root != parent AS moved",
        )
        compressed_edges = hooked_edges.join(
            parents.toDF("root", "above"), "root", "left"
        ).selectExpr(
            "node",
            "coalesce(above, root) AS root",
            "moved OR above IS NOT NULL AS moved",
        )
        edges = store(
            compressed_edges.groupBy("node", "root").agg(F.max("moved").alias("moved")),
            scratch_dir,
        )
        if not edges.agg(F.max("moved")).first()[0]:
            return edges.drop("moved")


def union_nodes(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> None:
    """Run union-find on edges within one task, updating the node-to-root array `roots` in place."""
    while len(src):
        src, dst = roots[src], roots[dst]
        roots_differ = src != dst
        src, dst = src[roots_differ], dst[roots_differ]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents
