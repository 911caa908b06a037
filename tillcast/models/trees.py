"""Fitted gradient-boosted trees, persisted in MLlib's format so that MLlib's GBT models can also load them."""

import json
import math
import time
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from tillcast.models.histograms import TreeStep

_GBT_REGRESSOR_CLASS = "org.apache.spark.ml.regression.GBTRegressionModel"
_GBT_CLASSIFIER_CLASS = "org.apache.spark.ml.classification.GBTClassificationModel"
_TREE_MODEL_CLASS = "org.apache.spark.ml.regression.DecisionTreeRegressionModel"
_NODE_SCHEMA = """treeID int, nodeData struct<
    id: int, prediction: double, impurity: double, impurityStats: array<double>, rawCount: bigint, gain: double,
    leftChild: int, rightChild: int,
    split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>>"""


@dataclass(frozen=True)
class Node:
    """A tree node with its mean target and example count. Internal nodes also have a split and its per-example gain."""

    value: float
    cover: float
    feature: int | None = None
    threshold: float | None = None
    gain: float = 0.0


@dataclass(frozen=True)
class Tree:
    """A decision tree, with its nodes keyed by heap index and its weight in the ensemble."""

    nodes: dict[int, Node]
    weight: float

    def step(self, edges: Sequence[np.ndarray] | None = None) -> TreeStep:
        """Convert the tree to a ``TreeStep`` for scoring raw feature values, or bin indices if ``edges`` is given."""
        splits = {
            n: (node.feature, node.threshold)
            for n, node in self.nodes.items()
            if node.feature is not None
        }
        if edges is not None:
            splits = {
                n: (feature, int(edges[feature].searchsorted(threshold)))
                for n, (feature, threshold) in splits.items()
            }
        depth = max(self.nodes).bit_length() - 1
        outputs = np.zeros(2**depth)
        for n in self.nodes.keys() - splits:
            outputs[(n << (depth + 1 - n.bit_length())) - 2**depth] = (
                self.weight * self.nodes[n].value
            )
        return splits, depth, outputs

    def records(self) -> Iterator[tuple]:
        """Yield the ``nodeData`` record for each node. Within-node variance is not computed and is stored as NaN."""
        node_ids = {n: node_id for node_id, n in enumerate(sorted(self.nodes))}
        for n, node in self.nodes.items():
            impurity_stats = [node.cover, node.cover * node.value, math.nan]
            if node.feature is None:
                split = (-1.0, -1, -1, (-1, [], -1))
            else:
                split = (
                    node.gain,
                    node_ids[2 * n],
                    node_ids[2 * n + 1],
                    (node.feature, [node.threshold], -1),
                )
            yield node_ids[n], node.value, math.nan, impurity_stats, int(
                node.cover
            ), *split


@dataclass(frozen=True)
class Ensemble:
    """A tree ensemble whose score is the weighted sum of tree outputs. A classifier's score is half the log-odds."""

    trees: tuple[Tree, ...]
    feature_count: int
    is_classifier: bool

    def steps(self) -> list[TreeStep]:
        return [tree.step() for tree in self.trees]

    def tested_features(self) -> list[int]:
        return sorted(
            {node.feature for tree in self.trees for node in tree.nodes.values()}
            - {None}
        )

    def importances(self) -> list[float]:
        gains = [0.0] * self.feature_count
        for tree in self.trees:
            for node in tree.nodes.values():
                if node.feature is not None:
                    gains[node.feature] += node.gain * node.cover
        return [gain / (sum(gains) or 1.0) for gain in gains]

    def save(self, spark: SparkSession, path: str) -> None:
        def build_metadata(model_class: str, uid: str, **extra_fields: int) -> str:
            save_info = {
                "timestamp": int(1000 * time.time()),
                "sparkVersion": spark.version,
            }
            parameters = {"paramMap": {"impurity": "variance"}, "defaultParamMap": {}}
            return json.dumps(
                {
                    "class": model_class,
                    "uid": uid,
                    **save_info,
                    **parameters,
                    **extra_fields,
                }
            )

        model_class = (
            _GBT_CLASSIFIER_CLASS if self.is_classifier else _GBT_REGRESSOR_CLASS
        )
        metadata = build_metadata(
            model_class,
            "trees",
            numFeatures=self.feature_count,
            numTrees=len(self.trees),
        )
        weights = [
            (n, build_metadata(_TREE_MODEL_CLASS, f"tree_{n}"), float(tree.weight))
            for n, tree in enumerate(self.trees)
        ]
        nodes = [
            (n, record)
            for n, tree in enumerate(self.trees)
            for record in tree.records()
        ]
        spark.createDataFrame([(metadata,)], "value string").repartition(1).write.text(
            f"{path}/metadata"
        )
        spark.createDataFrame(weights, "_1 int, _2 string, _3 double").write.parquet(
            f"{path}/treesMetadata"
        )
        spark.createDataFrame(nodes, _NODE_SCHEMA).write.parquet(f"{path}/data")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Ensemble":
        metadata = json.loads(spark.read.text(f"{path}/metadata").first().value)
        node_rows = {
            (row.tree, row.node): row for row in read_nodes(spark, path).collect()
        }

        def build_subtree(tree_id: int, node_id: int, n: int) -> dict[int, Node]:
            row = node_rows[tree_id, node_id]
            if row.low_child < 0:
                return {n: Node(row.value, row.cover)}
            node = Node(row.value, row.cover, row.feature, row.threshold, row.gain)
            return {
                n: node,
                **build_subtree(tree_id, row.low_child, 2 * n),
                **build_subtree(tree_id, row.high_child, 2 * n + 1),
            }

        trees = tuple(
            Tree(build_subtree(i, 0, 1), node_rows[i, 0].weight)
            for i in range(metadata["numTrees"])
        )
        return cls(
            trees, metadata["numFeatures"], metadata["class"] == _GBT_CLASSIFIER_CLASS
        )


def read_nodes(spark: SparkSession, path: str) -> DataFrame:
    """Read the trees saved at ``path`` as one row per node, joined with the tree's weight."""
    weights = (
        spark.read.parquet(f"{path}/treesMetadata")
        .toDF("tree", "metadata", "weight")
        .drop("metadata")
    )
    nodes = spark.read.parquet(f"{path}/data").selectExpr(
        "treeID AS tree",
        "nodeData.id AS node",
        "nodeData.prediction AS value",
        "nodeData.impurityStats[0] AS cover",
        "nodeData.leftChild AS low_child",
        "nodeData.rightChild AS high_child",
        "nodeData.split.featureIndex AS feature",
        "get(nodeData.split.leftCategoriesOrThreshold, 0) AS threshold",
        "nodeData.gain AS gain",
    )
    return nodes.join(weights, "tree")
