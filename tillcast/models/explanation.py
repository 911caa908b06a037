"""Tree SHAP values (Lundberg et al., 2020): each feature's contribution to a pair's forecast relative to the average.

A leaf contributes its value if a row meets the split conditions on its path. For an unknown feature, the conditions
are weighted by the fraction of training rows that met them. This is a product game whose feature count is bounded by
the tree depth, so its Shapley values are precomputed for every bitmask of satisfied conditions, and explaining a row
takes one lookup per leaf.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import arrow_udf, expr, lit


@dataclass(frozen=True)
class _Leaf:
    """A weighted leaf value, with the interval ``(low, high]`` and cover fraction of each feature on its path."""

    value: float
    tests: dict[int, tuple[float, float, float]]

    def mean_payout(self) -> float:
        return self.value * math.prod(
            cover_fraction for _, _, cover_fraction in self.tests.values()
        )

    def shapley_table(self) -> np.ndarray:
        """Return Shapley values indexed by ``[j, bitmask]``; bit j is set if the j-th path feature is in its interval."""
        num_features = len(self.tests)
        cover_fractions = np.array(
            [cover_fraction for _, _, cover_fraction in self.tests.values()]
        )[:, None]
        gains = (
            (np.arange(2**num_features) >> np.arange(num_features)[:, None]) & 1
        ) - cover_fractions
        # Owen's form of the Shapley value: integrate the marginal gain over the probability that other features are known.
        table = np.zeros_like(gains)
        for point, weight in zip(*np.polynomial.legendre.leggauss(num_features)):
            factors = cover_fractions + gains * (point + 1) / 2
            table += weight / 2 * gains * factors.prod(axis=0) / factors
        return self.value * table


def _iter_leaves(nodes: Sequence[Row]) -> Iterator[_Leaf]:
    nodes_by_id = {(node.tree, node.node): node for node in nodes}
    stack = [(node, {}) for node in nodes if node.node == 0]
    while stack:
        node, conditions = stack.pop()
        if node.low_child < 0:
            yield _Leaf(node.weight * node.value, conditions)
            continue
        low, high, cover_fraction = conditions.get(
            node.feature, (-math.inf, math.inf, 1.0)
        )
        child_bounds = {
            node.low_child: (low, min(high, node.threshold)),
            node.high_child: (max(low, node.threshold), high),
        }
        for child_id, bounds in child_bounds.items():
            child = nodes_by_id[node.tree, child_id]
            stack.append(
                (
                    child,
                    {
                        **conditions,
                        node.feature: (
                            *bounds,
                            cover_fraction * child.cover / node.cover,
                        ),
                    },
                )
            )


def with_contributions(
    df: DataFrame, nodes: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Add ``base_value`` and one ``<feature>_effect`` per feature, which together sum to the ensemble's output.

    ``nodes`` comes from ``load_tree_nodes``; its size is bounded by the model's settings. Features must be non-null.
    """
    leaves = list(_iter_leaves(nodes.collect()))
    lookup_tables = [
        (leaf.tests, leaf.shapley_table()) for leaf in leaves if leaf.tests
    ]
    used_features = sorted(
        {feature for conditions, _ in lookup_tables for feature in conditions}
    ) or [0]
    effect_names = [f"{feature}_effect" for feature in features]

    def compute_contributions(*columns: pa.Array) -> pa.Array:
        values = {
            feature: column.to_numpy()
            for feature, column in zip(used_features, columns)
        }
        contributions = {
            feature: np.zeros(len(columns[0])) for feature in used_features
        }
        for conditions, table in lookup_tables:
            bitmask = np.zeros(len(columns[0]), np.min_scalar_type(table.shape[1]))
            for feature, (low, high, _) in reversed(conditions.items()):
                bitmask += bitmask + (
                    (values[feature] > low) & (values[feature] <= high)
                ).view(np.uint8)
            bitmask = bitmask.astype(np.intp)
            for feature, shapley_values in zip(conditions, table):
                contributions[feature] += shapley_values.take(bitmask)
        return pa.StructArray.from_arrays(
            list(contributions.values()),
            [effect_names[feature] for feature in used_features],
        )

    contributions_udf = arrow_udf(
        compute_contributions,
        ", ".join(f"{effect_names[feature]} double" for feature in used_features),
    )
    explained_df = df.withColumn(
        "_effects", contributions_udf(*[features[feature] for feature in used_features])
    )
    base_value = lit(math.fsum(leaf.mean_payout() for leaf in leaves)).alias(
        "base_value"
    )
    effect_cols = [
        expr(f"_effects.{name}" if index in used_features else "0d").alias(name)
        for index, name in enumerate(effect_names)
    ]
    return explained_df.select(*df.columns, base_value, *effect_cols)
