"""Distributed connected components for graphs of any size."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, least, lit

from tillcast.operators.joins import join_lookup
from tillcast.sources.scratch import materialize


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for each non-root node of a two-column edge list. A root is its component's minimum node.

    In each iteration, every node selects its smallest neighbour as its parent, shortcuts to its grandparent, and
    rewires its other edges to the parents of their endpoints (Liu and Tarjan, 2019). The edge count never grows, and
    the number of iterations is polylogarithmic. Each iteration is materialized, and the joins salt the roots of very
    large components to handle skew.
    """
    edges = _materialize_edges(
        input_edges.toDF("a", "b").withColumn("moved", lit(True))
    )
    while not edges.filter("moved").isEmpty():
        parents = materialize(edges.groupBy("node").agg(F.min("root").alias("parent")))
        with_parent = join_lookup(edges, parents, "node", spread_by="root")
        with_both_parents = join_lookup(
            with_parent, parents.toDF("root", "above"), "root", spread_by="node"
        )
        edges = _materialize_edges(
            with_both_parents.selectExpr(
                "if(root = parent, node, parent) AS a",
                "coalesce(above, root) AS b",
                "root != parent OR above IS NOT NULL AS moved",
            )
        )
    return edges.drop("moved")


def _materialize_edges(edges: DataFrame) -> DataFrame:
    endpoints = greatest("a", "b").alias("node"), least("a", "b").alias("root")
    return materialize(
        edges.filter("a != b").groupBy(*endpoints).agg(F.max("moved").alias("moved"))
    )


def build_spanning_forest(edges: np.ndarray) -> np.ndarray:
    """Reduce a ``(2, n)`` array of edges to at most one edge per node, preserving connectivity. Runs inside a task."""
    nodes, endpoints = np.unique(edges.ravel(), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    node_indices = np.arange(len(nodes))
    roots = node_indices.copy()
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return np.stack([nodes, nodes[roots]])[:, roots != node_indices]
