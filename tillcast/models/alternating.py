"""Models fitted by alternating item and shop updates.

They share one execution strategy. The large table is partitioned by item once and cached. Each iteration joins the
small per-shop state to it, updates the items within their partitions, and aggregates the next per-shop state, so the
large table is not shuffled again and partial aggregation handles shop skew. An item has at most one row per shop, or
per shop and month. The state is checkpointed to the shared folder, so a lost executor costs at most a few iterations.
"""

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, coalesce, col, count, lit, try_divide

from tillcast.defaults import FORECAST_COL, LAST_MONTH, MONTH_COL, PAIR_KEYS
from tillcast.operators.history import (
    pivot_and_clip_months,
    filter_sales_history,
    monthly_totals,
    months_through,
    sum_month_columns,
)
from tillcast.operators.joins import join_lookup
from tillcast.operators.sizing import (
    fits_broadcast,
    estimate_grouping_tasks,
    materialize_if_large,
    spread,
    estimate_partition_count,
)
from tillcast.sources.scratch import cached, checkpoint, materialize

_PASSES_PER_CHECKPOINT = 2


def _iterate_state(
    df: DataFrame,
    state: DataFrame,
    join_keys: list[str],
    update_state: Callable[[DataFrame], DataFrame],
    passes: int,
) -> DataFrame:
    """Run ``passes`` iterations that join ``state`` to ``df`` and apply ``update_state`` to get the next state.

    The state's keys and columns never change, so one size check decides whether to broadcast it in all iterations.
    """
    if passes < 0:
        raise ValueError("passes must be at least 1")
    state = materialize(state)
    can_broadcast = fits_broadcast(state)
    num_partitions = estimate_grouping_tasks(df) or estimate_partition_count(df)
    with cached(
        df.repartition(num_partitions, "item_id").sortWithinPartitions("item_id")
    ) as partitioned_df:
        for iteration in range(1, passes + 1):
            if not can_broadcast:
                state = materialize(
                    update_state(
                        join_lookup(
                            partitioned_df,
                            state,
                            join_keys,
                            "inner",
                            spread_by="item_id",
                        )
                    )
                )
                continue
            state = update_state(partitioned_df.join(broadcast(state), join_keys))
            if iteration % _PASSES_PER_CHECKPOINT == 0 and iteration < passes:
                state = checkpoint(state)
        return materialize(state)


def _sum_by(partition_key: str, value_sql: str) -> Column:
    return F.sum(F.expr(value_sql)).over(Window.partitionBy(partition_key))


def reconcile(
    sales: DataFrame, last_month: int = LAST_MONTH, passes: int = 20
) -> DataFrame:
    """Scale twelve-month pair means until they add up to the three-month means of their shops and items.

    Uses iterative proportional fitting. Each forecast is its base value times a shop factor and an item factor. Item
    factors are derived from the shop factors, so only the shop factors are carried between iterations.
    """
    year = months_through(last_month, 12)
    quarter = months_through(last_month, 3)
    pairs = materialize(
        pivot_and_clip_months(filter_sales_history(sales, last_month, year.start), year)
        .select(
            *PAIR_KEYS,
            (sum_month_columns(year) / 12).alias("base_forecast"),
            (sum_month_columns(quarter) / 3).alias("target"),
        )
        .filter("base_forecast > 0")
    )

    def fit_shop_factors(df: DataFrame) -> DataFrame:
        factor_sql = "coalesce(try_divide(sum(target), sum(base_forecast * item_factor)), 0d) AS shop_factor"
        return df.groupBy("shop_id").agg(F.expr(factor_sql))

    def fit_item_factors(df: DataFrame) -> DataFrame:
        factor = try_divide(
            _sum_by("item_id", "target"),
            _sum_by("item_id", "base_forecast * shop_factor"),
        )
        return df.withColumn("item_factor", coalesce(factor, lit(0.0)))

    initial_state = fit_shop_factors(pairs.withColumn("item_factor", lit(1.0)))
    shop_factors = _iterate_state(
        pairs,
        initial_state,
        ["shop_id"],
        lambda df: fit_shop_factors(fit_item_factors(df)),
        passes - 1,
    )
    return fit_item_factors(
        join_lookup(pairs, shop_factors, "shop_id", "inner", spread_by="item_id")
    ).selectExpr(
        *PAIR_KEYS,
        "base_forecast",
        f"base_forecast * shop_factor * item_factor AS {FORECAST_COL}",
    )


def additive_effects(
    sales: DataFrame, last_month: int = LAST_MONTH, passes: int = 10, damping: float = 5
) -> DataFrame:
    """Decompose clipped monthly totals into item, shop and month effects by backfitting.

    ``damping`` is a pseudo-count of zero-effect observations, which shrinks effects estimated from little data.
    The shop and month updates only need sums per shop and month, so each iteration scans the observations once.
    """
    totals = materialize(
        monthly_totals(filter_sales_history(sales, last_month)).drop("units")
    )
    global_mean = totals.agg(avg("clipped_units")).first()[0] or 0.0
    centered_df = totals.select(
        *PAIR_KEYS, MONTH_COL, (col("clipped_units") - global_mean).alias("excess")
    )
    keys = ["shop_id", MONTH_COL]

    def update_effects(df: DataFrame) -> DataFrame:
        item_effect = _sum_by("item_id", "excess - shop_effect - month_effect") / (
            _sum_by("item_id", "1") + damping
        )
        shop_effect = _sum_by("shop_id", "rest - cells * month_effect") / (
            _sum_by("shop_id", "cells") + damping
        )
        month_effect = _sum_by(MONTH_COL, "rest - cells * shop_effect") / (
            _sum_by(MONTH_COL, "cells") + damping
        )
        return (
            df.withColumn("rest", col("excess") - item_effect)
            .groupBy(*keys)
            .agg(
                count("*").alias("cells"),
                F.sum("rest").alias("rest"),
                F.max("month_effect").alias("month_effect"),
            )
            .withColumn("shop_effect", shop_effect)
            .withColumn("month_effect", month_effect)
        )

    initial_state = (
        centered_df.select(*keys)
        .distinct()
        .selectExpr(*keys, "0d AS shop_effect", "0d AS month_effect")
    )
    last_pass_df = join_lookup(
        centered_df,
        _iterate_state(centered_df, initial_state, keys, update_effects, passes - 1),
        keys,
        "inner",
        spread_by="item_id",
    )
    effects = last_pass_df.groupBy(
        lit("item").alias("kind"), col("item_id").alias("member_id")
    ).agg(
        count("*").alias("cells"),
        F.expr(
            f"sum(excess - shop_effect - month_effect) / (count(*) + {damping}) AS effect"
        ),
    )
    final_state = materialize(update_effects(last_pass_df))
    for dimension, key in (("shop", "shop_id"), ("month", MONTH_COL)):
        dimension_effects = final_state.groupBy(
            lit(dimension).alias("kind"), col(key).cast("bigint").alias("member_id")
        ).agg(
            F.sum("cells").alias("cells"), F.max(f"{dimension}_effect").alias("effect")
        )
        effects = effects.unionByName(dimension_effects)
    return effects


def unseen_pair_affinity(
    requests: DataFrame,
    sales: DataFrame,
    last_month: int = LAST_MONTH,
    factors: int = 3,
    decay: float = 0.6,
    passes: int = 4,
) -> DataFrame:
    """Use latent factors to score requests whose shop and item both have sales history, but not as a pair.

    The factors are the leading singular vectors of the shop-by-item log demand matrix, computed by subspace iteration.
    Each month has ``decay`` times the weight of the next. MLlib's ALS would require 32-bit ids and would hold
    all pairs of a shop in one task.
    """
    pairs = materialize(
        monthly_totals(filter_sales_history(sales, last_month))
        .groupBy(*PAIR_KEYS)
        .agg(
            F.expr(
                f"log1p(sum(clipped_units * pow({decay}, {last_month} - {MONTH_COL}))) AS demand"
            )
        )
    )
    factor_indices = range(factors)

    def fit_shop_factors(df: DataFrame) -> DataFrame:
        item_factors = df.withColumns(
            {
                f"item_{k}": _sum_by("item_id", f"demand * shop_{k}")
                for k in factor_indices
            }
        )
        shop_factors = item_factors.groupBy("shop_id").agg(
            *[F.expr(f"sum(demand * item_{k}) AS shop_{k}") for k in factor_indices]
        )
        return _orthonormalize(
            checkpoint(shop_factors), [f"shop_{k}" for k in factor_indices]
        )

    initial_exprs = [
        "1d AS shop_0",
        *[
            f"xxhash64(shop_id, {k}) / pow(2, 63) AS shop_{k}"
            for k in factor_indices[1:]
        ],
    ]
    initial_state = (
        pairs.select("shop_id").distinct().selectExpr("shop_id", *initial_exprs)
    )
    shop_factors = _iterate_state(
        pairs, initial_state, ["shop_id"], fit_shop_factors, passes
    )
    item_factors = materialize(
        join_lookup(pairs, shop_factors, "shop_id", "inner", spread_by="item_id")
        .groupBy("item_id")
        .agg(*[F.expr(f"sum(demand * shop_{k}) AS item_{k}") for k in factor_indices])
    )
    unseen_requests = materialize_if_large(
        join_lookup(
            requests, spread(pairs, PAIR_KEYS), PAIR_KEYS, "left_anti", spread_by="id"
        )
    )
    matched_requests = join_lookup(
        join_lookup(unseen_requests, item_factors, "item_id", "inner", spread_by="id"),
        shop_factors,
        "shop_id",
        "inner",
        spread_by="id",
    )
    return matched_requests.selectExpr(
        "id",
        *PAIR_KEYS,
        f"{' + '.join(f'shop_{k} * item_{k}' for k in factor_indices)} AS score",
    )


def _orthonormalize(df: DataFrame, columns: list[str]) -> DataFrame:
    """Replace ``columns`` with an orthonormal basis of their span, setting redundant dimensions to 0."""
    gram_entries = df.selectExpr(
        *[f"coalesce(sum({a} * {b}), 0d)" for a in columns for b in columns]
    ).first()
    eigenvalues, eigenvectors = np.linalg.eigh(
        np.reshape(gram_entries, (len(columns), len(columns)))
    )
    is_nonzero = eigenvalues > 1e-12 * eigenvalues.max()
    transform = (
        eigenvectors * is_nonzero / np.sqrt(np.where(is_nonzero, eigenvalues, 1.0))
    )
    basis_exprs = [
        " + ".join(f"{weight}d * {column}" for weight, column in zip(weights, columns))
        for weights in transform.T
    ]
    return df.withColumns(
        {column: F.expr(expr) for column, expr in zip(columns, basis_exprs)}
    )
