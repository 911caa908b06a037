"""Empirical prediction intervals for demand, based on historical month-to-month transitions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tillcast.defaults import FORECAST_COL, LAST_MONTH, PAIR_KEYS
from tillcast.operators.baselines import recent_mean
from tillcast.operators.dimensions import null_safe_category_key
from tillcast.operators.history import build_pair_series
from tillcast.operators.joins import join_lookup
from tillcast.operators.ordering import cumulative_window
from tillcast.operators.sizing import materialize_if_large


def compute_transition_intervals(
    requests: DataFrame,
    sales: DataFrame,
    items: DataFrame,
    last_month: int = LAST_MONTH,
    percentiles: Sequence[int] = (10, 50, 90),
) -> DataFrame:
    """Compute exact percentiles of next-month demand per request, given its category and latest monthly total.

    Clipped totals have low cardinality, so the percentiles are derived from cumulative transition counts.
    """
    category_key = null_safe_category_key()
    state_keys = ["category", "level"]
    percentile_exprs = [
        expr(
            f"min(outcome) FILTER (WHERE 100 * reached >= {percentile} * observations) AS p{percentile}"
        )
        for percentile in percentiles
    ]
    intervals = materialize_if_large(
        join_lookup(build_pair_series(sales, last_month), items, "item_id")
        .filter(f"first_month < {last_month}")
        .withColumn("month", expr(f"explode(sequence(first_month, {last_month - 1}))"))
        .groupBy(
            "item_category_id",
            expr("series[month] AS level"),
            expr("series[month + 1] AS outcome"),
        )
        .count()
        .select("*", category_key)
        .withColumn(
            "reached", F.sum("count").over(cumulative_window(state_keys, ["outcome"]))
        )
        .withColumn(
            "observations", F.sum("count").over(Window.partitionBy(*state_keys))
        )
        .groupBy(*state_keys, "observations")
        .agg(*percentile_exprs)
    )
    pairs = join_lookup(recent_mean(sales, 1, last_month), items, "item_id")
    latest_states = pairs.select(
        *PAIR_KEYS, category_key, col(FORECAST_COL).alias("level")
    )
    pair_intervals = join_lookup(
        latest_states, intervals, state_keys, "inner", spread_by="item_id"
    ).drop(*state_keys)
    return (
        join_lookup(requests, pair_intervals, PAIR_KEYS, spread_by="id")
        .drop(*PAIR_KEYS)
        .fillna({"observations": 0})
    )
