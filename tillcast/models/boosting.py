"""Gradient-boosted trees (Friedman, 2001), fitted sequentially on all examples.

The examples are binned once and cached on the executors in a sparse columnar format that omits each column's most
common value. Each tree level is one Spark job that builds histograms by node and bin; only those reach the driver.
"""

import math
import pickle
from collections.abc import Callable, Iterator, Sequence
from contextlib import closing
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    expr,
    lit,
    pmod,
    posexplode,
    sqrt,
    xxhash64,
)

from tillcast.models.histograms import (
    Histograms,
    Level,
    Splits,
    TreeStep,
    add_tree_scores,
    advance,
    logistic_descent,
    make_blocks,
    merge,
    squared_descent,
    sum_by_bin,
)
from tillcast.models.trees import Ensemble, Node, Tree
from tillcast.sources.scratch import cached, get_shared_folder

# Sentinel for null attributes. It sorts below every category code, so a split can isolate it.
UNKNOWN = -1

# Training rows are distributed across all cores, within these per-task bounds.
_MIN_TASK_ROWS = 200_000
_MAX_TASK_ROWS = 2_500_000

# Approximate number of rows that a map task buffers before partitioning them across the training tasks.
_DEALT_ROWS = 100_000

# Approximate sample size for computing quantile bin edges. The trees are still fitted on all examples.
_BIN_SAMPLE_ROWS = 50_000

# Every pass applies the trees not yet included in the cached scores, at a cost that grows with their leaf count. The
# scores are refreshed once those trees can have this many leaves, and checkpointed after this many refreshes.
_LEAVES_PER_REFRESH = 32
_REFRESHES_PER_CHECKPOINT = 16


@dataclass(frozen=True)
class TreeSettings:
    """Boosting hyperparameters. Trees grow level-wise, up to the depth of the largest full tree within ``max_leaves``."""

    trees: int = 720
    max_leaves: int = 5
    learning_rate: float = 0.05
    max_bins: int = 55
    row_fraction: float = 0.8
    feature_fraction: float = 0.2319
    min_leaf_rows: int = 11
    seed: int = 9

    def __post_init__(self) -> None:
        for name, minimum in {
            "trees": 1,
            "max_leaves": 2,
            "max_bins": 2,
            "min_leaf_rows": 1,
        }.items():
            if getattr(self, name) < minimum:
                raise ValueError(f"{name} must be at least {minimum}")
        for name in ("learning_rate", "row_fraction", "feature_fraction"):
            if not 0 < getattr(self, name) <= 1:
                raise ValueError(f"{name} must lie in (0, 1]")

    @property
    def max_depth(self) -> int:
        return self.max_leaves.bit_length() - 1


@dataclass(frozen=True)
class Loss:
    """A loss function: the first tree's target as SQL, the negative gradient, and the step size at learning rate 1."""

    target: str
    descent: Callable[[np.ndarray, np.ndarray], np.ndarray]
    unit_step: float


# The trees are fitted to twice the residual.
SQUARED_LOSS = Loss("double(label)", squared_descent, unit_step=0.5)
# Labels are 0 or 1, and the output is in log-odds.
LOGISTIC_LOSS = Loss("2d * label - 1", logistic_descent, unit_step=1.0)


def to_numeric_features(features: Sequence[str]) -> list[Column]:
    """Cast features, including category codes, to double and replace nulls with ``UNKNOWN``."""
    return [expr(f"double(coalesce({name}, {UNKNOWN}))") for name in features]


def _to_numpy_arrays(columns: Sequence[pa.Array]) -> list[np.ndarray]:
    return [column.to_numpy() for column in columns]


def score(
    ensemble: Ensemble, df: DataFrame, features: Sequence[str], output_col: str
) -> DataFrame:
    """Add the ensemble's raw prediction as ``output_col``."""
    steps = ensemble.steps()
    scale = 2 if ensemble.is_classifier else 1
    used_features = ensemble.tested_features() or [0]

    def predict_batch(*columns: pa.Array) -> pa.Array:
        return pa.array(
            scale
            * add_tree_scores(
                np.zeros(len(columns[0])),
                steps,
                dict(zip(used_features, _to_numpy_arrays(columns))).get,
            )
        )

    return df.withColumn(
        output_col,
        arrow_udf(predict_batch, "double")(
            *to_numeric_features([features[index] for index in used_features])
        ),
    )


def staged_rmse(
    ensemble: Ensemble, examples: DataFrame, features: Sequence[str]
) -> list[float]:
    """Return the RMSE against ``label`` after each boosting round, or an empty list if there are no examples."""
    steps = ensemble.steps()

    def sum_squared_errors(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums, row_count = np.zeros(len(steps)), 0
        for batch in batches:
            label, *columns = _to_numpy_arrays(batch.columns)
            errors, row_count = -label, row_count + len(label)
            for tree_index, step in enumerate(steps):
                errors = add_tree_scores(errors, [step], columns.__getitem__)
                sums[tree_index] += np.square(errors).sum()
        if row_count:
            yield pa.record_batch(
                {
                    "tree": np.arange(len(sums)),
                    "squares": sums,
                    "rows": np.full(len(sums), row_count),
                }
            )

    numeric_df = examples.select(
        expr(SQUARED_LOSS.target), *to_numeric_features(features)
    )
    errors_by_tree = numeric_df.mapInArrow(
        sum_squared_errors, "tree long, squares double, rows long"
    ).groupBy("tree")
    return [
        rmse
        for _, rmse in sorted(
            errors_by_tree.agg(sqrt(F.sum("squares") / F.sum("rows"))).collect()
        )
    ]


def fit_boosted_trees(
    examples: DataFrame,
    features: Sequence[str],
    settings: TreeSettings,
    loss: Loss = SQUARED_LOSS,
    count: int | None = None,
) -> Ensemble:
    """Fit an ensemble that predicts ``label`` from ``features``, independent of row order and partitioning.

    The first tree acts as the intercept and has full weight. Each later tree is fitted to the residuals of the previous
    ones and scaled by the learning rate. Returns a constant model if there are too few examples to split.
    Pass ``count`` if the row count is available more cheaply than by evaluating ``examples``.
    """
    count = examples.count() if count is None else count
    if count < 2 * settings.min_leaf_rows:
        return Ensemble(
            _constant_trees(examples, loss), len(features), loss is LOGISTIC_LOSS
        )
    num_cores = examples.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        1,
        min(
            count // _MIN_TASK_ROWS,
            num_cores * math.ceil(count / (num_cores * _MAX_TASK_ROWS)),
        ),
    )
    sample_modulus = math.ceil(count / max(_BIN_SAMPLE_ROWS, settings.max_bins**2))
    with cached(
        _build_shuffle_batches(
            examples,
            [expr(loss.target), *to_numeric_features(features)],
            num_partitions,
            sample_modulus,
        )
    ) as shuffle_batches:
        edges = _compute_bin_edges(shuffle_batches, len(features), settings.max_bins)
        blocks = _blocks(shuffle_batches, edges, num_partitions)
    trees, speculative_split = [], {}
    with closing(_TreeGrower(blocks, edges, settings, loss)) as grower:
        for tree_index in range(settings.trees):
            nodes, speculative_split = grower.grow(tree_index, speculative_split)
            trees.append(
                Tree(
                    nodes,
                    settings.learning_rate * loss.unit_step if tree_index else 1.0,
                )
            )
            grower.pending.append(trees[-1].step(edges))
    return Ensemble(tuple(trees), len(features), loss is LOGISTIC_LOSS)


def _constant_trees(examples: DataFrame, loss: Loss) -> tuple[Tree, ...]:
    """Fit five single-leaf trees. Empty input is treated as one example with label 0."""
    mean = (
        examples.selectExpr("coalesce(avg(label), 0d) AS label")
        .selectExpr(loss.target)
        .first()[0]
    )
    trees = [Tree({1: Node(mean, 1.0)}, 1.0)]
    prediction = mean
    for _ in range(4):
        leaf_value = float(loss.descent(mean, prediction))
        trees.append(Tree({1: Node(leaf_value, 1.0)}, 0.5))
        prediction += 0.5 * leaf_value
    return tuple(trees)


def _coalesce_batches(
    batches: Iterator[pa.RecordBatch], min_rows: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive ``batches`` to at least ``min_rows`` rows each. The last batch may be smaller."""
    buffer, buffered_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_rows += len(batch)
        if buffered_rows >= min_rows:
            yield pa.concat_batches(buffer)
            buffer, buffered_rows = [], 0
    if buffered_rows:
        yield pa.concat_batches(buffer)


def _build_shuffle_batches(
    examples: DataFrame,
    numeric_cols: Sequence[Column],
    num_partitions: int,
    sample_modulus: int,
) -> DataFrame:
    """Serialize ``numeric_cols`` (label first) into compressed batches, each with its target partition in ``task``.

    ``place`` is a hash of all of an example's columns, including its keys. It determines the partition and whether
    the example's features are also sampled into ``picked``, which is used to compute the bin edges.
    """
    num_columns = len(numeric_cols)

    def serialize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _coalesce_batches(batches, _DEALT_ROWS):
            row_hashes, partition_ids, flat_values = _to_numpy_arrays(
                [batch["place"], batch["task"], batch["numbers"].flatten()]
            )
            sort_order = partition_ids.argsort()
            values = flat_values.reshape(-1, num_columns)
            for row_indices in np.split(
                sort_order, np.flatnonzero(np.diff(partition_ids[sort_order])) + 1
            ):
                record = {
                    "task": partition_ids[row_indices[0]],
                    "places": row_hashes[row_indices].tobytes(),
                    "columns": pa.compress(
                        values.take(row_indices, axis=0).T.tobytes(),
                        "zstd",
                        asbytes=True,
                    ),
                    "picked": values[
                        row_indices[row_hashes[row_indices] % sample_modulus == 0], 1:
                    ].ravel(),
                }
                yield pa.RecordBatch.from_pylist([record])

    row_hash = xxhash64(*examples.columns)
    # mapInArrow is faster with one array column than with the equivalent scalar columns.
    hashed_df = examples.select(
        row_hash.alias("place"),
        pmod(F.hash(row_hash), lit(num_partitions)).alias("task"),
        array(*numeric_cols).alias("numbers"),
    )
    return hashed_df.mapInArrow(
        serialize_batches,
        "task int, places binary, columns binary, picked array<double>",
    )


def _compute_bin_edges(
    shuffle_batches: DataFrame, num_features: int, max_bins: int
) -> list[np.ndarray]:
    """Return each feature's midpoints between distinct sampled values, reduced to approximate quantiles if too many."""
    sample_df = shuffle_batches.select(posexplode("picked"))
    value_counts = (
        sample_df.groupBy(col("pos") % num_features, "col")
        .count()
        .toArrow()
        .sort_by("col")
    )
    feature_indices, all_values, counts = _to_numpy_arrays(value_counts.columns)
    edges = []
    for feature in range(num_features):
        values = all_values[feature_indices == feature]
        cumulative_counts = counts[feature_indices == feature].cumsum()
        midpoints = (values[:-1] + values[1:]) / 2
        if len(values) > max_bins:
            selected_indices = []
            for index, quantile in enumerate(
                (cumulative_counts[:-1] + cumulative_counts[1:])
                / 2
                / cumulative_counts[-1]
            ):
                if quantile * max_bins > len(selected_indices) + 1:
                    selected_indices.append(index)
            midpoints = midpoints[selected_indices]
        edges.append(midpoints)
    return edges


def _blocks(
    shuffle_batches: DataFrame, edges: Sequence[np.ndarray], num_partitions: int
) -> RDD:
    """Return blocks of binned examples, partitioned and sorted by row hash (``place``)."""

    def deserialize_batch(places: bytes, columns: bytes) -> list[np.ndarray]:
        values = pa.decompress(columns, len(places) * (len(edges) + 1), "zstd")
        return [
            np.frombuffer(places, np.int64),
            *np.frombuffer(values).reshape(len(edges) + 1, -1),
        ]

    def bin_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in make_blocks(
            (
                deserialize_batch(**record)
                for batch in batches
                for record in batch.to_pylist()
            ),
            edges,
        ):
            yield pa.record_batch({"block": [pickle.dumps(block)]})

    get_shared_folder(shuffle_batches.sparkSession)
    serialized_blocks = (
        shuffle_batches.repartitionById(num_partitions, "task")
        .select("places", "columns")
        .mapInArrow(bin_partition, "block binary")
    )
    return serialized_blocks.rdd.map(lambda row: pickle.loads(row.block))


class _TreeGrower:
    """Grows trees on the cached blocks. ``pending`` lists the trees not yet included in the cached scores."""

    def __init__(
        self,
        blocks: RDD,
        edges: Sequence[np.ndarray],
        settings: TreeSettings,
        loss: Loss,
    ):
        self.pending: list[TreeStep] = []
        self._edges, self._settings = edges, settings
        self._sum_by_bin = partial(
            sum_by_bin,
            descent=loss.descent,
            widths=[len(feature_edges) + 1 for feature_edges in edges],
            row_fraction=settings.row_fraction,
            seed=settings.seed % 2**64,
        )
        self._blocks = self._keep(blocks, durably=True)
        self._stale: list[RDD] = []

    def close(self) -> None:
        for blocks in (*self._stale, self._blocks):
            blocks.unpersist()

    @staticmethod
    def _keep(blocks: RDD, durably: bool) -> RDD:
        """Persist ``blocks``, checkpointing if ``durably``. The next pass populates the cache without an extra job."""
        blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)
        if durably:
            blocks.checkpoint()
        return blocks

    def _sums(self, *levels: Level) -> list[Histograms]:
        histograms = self._blocks.mapPartitions(
            partial(self._sum_by_bin, steps=self.pending, levels=levels)
        ).reduce(merge)
        while self._stale:
            self._stale.pop().unpersist()
        return histograms

    def _drawn(self, tree_index: int, *node_ids: int) -> list[int]:
        """Return the sorted union of the features sampled for the given nodes of a tree."""
        num_features = len(self._edges)
        sample_size = math.ceil(self._settings.feature_fraction * num_features)
        rngs = [
            np.random.default_rng([self._settings.seed % 2**64, tree_index, node_id])
            for node_id in node_ids
        ]
        return sorted(
            {
                int(feature)
                for rng in rngs
                for feature in rng.permutation(num_features)[:sample_size]
            }
        )

    def grow(
        self, tree_index: int, speculative_split: Splits
    ) -> tuple[dict[int, Node], Splits]:
        """Grow one tree and return its nodes and a speculative root split for the next tree.

        The first pass builds histograms for the children of ``speculative_split``, which sum to the root's histograms.
        The actual root split is always chosen from those; if it matches, its children need no additional pass.
        """
        refresh_interval = max(2, _LEAVES_PER_REFRESH >> self._settings.max_depth)
        if len(self.pending) == refresh_interval:
            self._stale.append(self._blocks)
            updated_blocks = self._blocks.map(partial(advance, steps=self.pending))
            self._blocks, self.pending = (
                self._keep(
                    updated_blocks,
                    tree_index % (refresh_interval * _REFRESHES_PER_CHECKPOINT) == 0,
                ),
                [],
            )
        first_level = (
            tree_index,
            speculative_split,
            len(speculative_split),
            self._drawn(tree_index, *([1, 2, 3] if speculative_split else [1])),
        )
        speculative_histograms, next_root_histograms = self._sums(
            first_level, (tree_index + 1, {}, 0, self._drawn(tree_index + 1, 1))
        )
        histograms = {
            feature: by_node.sum(axis=1, keepdims=True)
            for feature, by_node in speculative_histograms.items()
        }
        nodes = {1: _make_leaf(next(iter(histograms.values())).sum(axis=(1, 2)))}
        splits = {}
        for depth in range(self._settings.max_depth):
            leaf_ids = [node_id for node_id in nodes if node_id >> depth == 1]
            if leaf_ids and depth:
                can_reuse = depth == 1 and splits == speculative_split
                histograms = (
                    speculative_histograms
                    if can_reuse
                    else self._sums(
                        (tree_index, splits, depth, self._drawn(tree_index, *leaf_ids))
                    )[0]
                )
            for node_id in leaf_ids:
                if best_split := self._best_split(
                    histograms, node_id - 2**depth, self._drawn(tree_index, node_id)
                ):
                    gain, feature, split_bin, left_sums, right_sums = best_split
                    splits[node_id] = feature, split_bin
                    threshold = float(self._edges[feature][split_bin])
                    nodes[node_id] = replace(
                        nodes[node_id], feature=feature, threshold=threshold, gain=gain
                    )
                    nodes[2 * node_id], nodes[2 * node_id + 1] = _make_leaf(
                        left_sums
                    ), _make_leaf(right_sums)
        next_root_split = self._best_split(
            next_root_histograms, 0, list(next_root_histograms)
        )
        return nodes, (
            {1: next_root_split[1:3]}
            if next_root_split and self._settings.max_depth > 1
            else {}
        )

    def _best_split(
        self, histograms: Histograms, node_offset: int, features: Sequence[int]
    ) -> tuple | None:
        """Return ``(gain, feature, last left bin, left sums, right sums)`` for the best variance reduction, or None."""
        best_split = None
        for feature in features:
            left_sums = histograms[feature][:, node_offset].cumsum(axis=1)
            right_sums = left_sums[:, -1:] - left_sums
            left_mean, right_mean = (
                sums[1] / sums[0].clip(min=1) for sums in (left_sums, right_sums)
            )
            gains = (
                left_sums[0]
                * right_sums[0]
                * ((left_mean - right_mean) / max(left_sums[0, -1], 1)) ** 2
            )
            # Ignore splits whose means differ only by floating-point error.
            means_differ = abs(left_mean - right_mean) > 1e-10 * (
                abs(left_mean) + abs(right_mean)
            )
            gains *= means_differ & (
                np.minimum(left_sums[0], right_sums[0]) >= self._settings.min_leaf_rows
            )
            split_bin = int(gains.argmax())
            if gains[split_bin] > (best_split[0] if best_split else 0):
                best_split = (
                    float(gains[split_bin]),
                    feature,
                    split_bin,
                    left_sums[:, split_bin],
                    right_sums[:, split_bin],
                )
        return best_split


def _make_leaf(sums: np.ndarray) -> Node:
    count, total = sums.tolist()
    return Node(total / max(count, 1), count)
