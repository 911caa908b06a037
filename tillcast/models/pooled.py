"""Pooled regressor for all requested pairs, including cold-start pairs with no sales history.

The demand regressor only covers pairs with sales and predicts 0 for the rest. It also overestimates low-activity pairs
due to selection bias: in its training data, a pair with no earlier sales always sold in the label month. This model
trains on the requested pairs, with or without sales, and adds item-, shop- and category-level demand features.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, expr

from tillcast.defaults import FORECAST_COL, LAST_MONTH, MONTH_COL, PAIR_KEYS
from tillcast.models.boosting import TreeSettings, fit_boosted_trees, score
from tillcast.operators.history import (
    pivot_and_clip_months,
    filter_sales_history,
    month_column,
    months_through,
)
from tillcast.operators.joins import join_lookup
from tillcast.sources.scratch import materialize

POOLED_TREE_SETTINGS = TreeSettings(
    trees=120, max_leaves=16, feature_fraction=0.4, min_leaf_rows=20
)

_GROUP_KEYS = {
    "item": ["item_id"],
    "shop": ["shop_id"],
    "category": ["item_category_id"],
}
# Lookback windows, in months before the target, for mean demand at each aggregation level.
_WINDOW_MONTHS = (1, 3, 12)

FEATURES = [
    *[
        f"{level}_mean_{window}"
        for level in ("pair", *_GROUP_KEYS)
        for window in _WINDOW_MONTHS
    ],
    "item_age",
]


def build_pooled_examples(
    requests: DataFrame,
    sales: DataFrame,
    items: DataFrame,
    last_month: int = LAST_MONTH,
    label_months: int = 3,
) -> DataFrame:
    """Build one row per requested pair and ``target_month``, for the last ``label_months`` and the forecast month.

    The forecast month has a null ``label``. Group-level features are means over the group's requested pairs. To avoid
    leakage, features only use months before the target month.
    """
    months = months_through(last_month, label_months + max(_WINDOW_MONTHS))
    month_cols = [month_column(month) for month in months]
    totals = pivot_and_clip_months(
        filter_sales_history(sales, last_month, months.start), months
    )
    launches = (
        filter_sales_history(sales, last_month)
        .groupBy("item_id")
        .agg(F.min(MONTH_COL).alias("launch"))
    )
    requested_pairs = join_lookup(
        requests.select(*PAIR_KEYS).dropna().distinct(), totals, PAIR_KEYS
    ).fillna(0, month_cols)
    pairs = materialize(
        join_lookup(join_lookup(requested_pairs, items, "item_id"), launches, "item_id")
    )

    target_months = range(
        months_through(last_month, label_months).start, last_month + 2
    )

    def build_group_mean_expr(target_month: int, window: int) -> str:
        lag_exprs = [
            f"avg({month_column(month)})"
            for month in reversed(months_through(target_month - 1, window))
        ]
        return f"({' + '.join(lag_exprs) or '0d'}) / {window}"

    # Precompute each group's means for all target months, so each pair only needs an array lookup.
    means = array(
        *[
            expr(build_group_mean_expr(month, window))
            for window in _WINDOW_MONTHS
            for month in target_months
        ]
    )
    enriched = pairs.selectExpr(
        *PAIR_KEYS,
        "item_category_id",
        "launch",
        f"array({', '.join(month_cols)}) AS pair",
    )
    for level, keys in _GROUP_KEYS.items():
        group_means = materialize(pairs.groupBy(*keys).agg(means.alias(level)))
        enriched = join_lookup(
            enriched,
            group_means,
            keys,
            spread_by=None if level == "item" else "item_id",
        )

    def build_trailing_mean_expr(level: str, window: int) -> str:
        if level in _GROUP_KEYS:
            offset = (
                _WINDOW_MONTHS.index(window) * len(target_months) - target_months.start
            )
            return f"coalesce(get({level}, target_month + {offset}), 0d) AS {level}_mean_{window}"
        lag_exprs = [
            f"coalesce(get({level}, target_month - {months.start + lag}), 0d)"
            for lag in range(1, window + 1)
        ]
        return f"({' + '.join(lag_exprs)}) / {window} AS {level}_mean_{window}"

    return enriched.withColumn(
        "target_month",
        expr(f"explode(sequence({target_months[0]}, {target_months[-1]}))"),
    ).selectExpr(
        *PAIR_KEYS,
        "target_month",
        *[
            build_trailing_mean_expr(level, window)
            for level in ("pair", *_GROUP_KEYS)
            for window in _WINDOW_MONTHS
        ],
        "if(launch < target_month, target_month - launch, NULL) AS item_age",
        f"get(pair, target_month - {months.start}) AS label",
    )


def fit_predict_pooled(
    examples: DataFrame, settings: TreeSettings = POOLED_TREE_SETTINGS
) -> DataFrame:
    """Train on the labelled rows from ``build_pooled_examples`` and predict ``item_cnt_month`` for the unlabelled rows."""
    model = fit_boosted_trees(examples.filter("label IS NOT NULL"), FEATURES, settings)
    return score(
        model, examples.filter("label IS NULL"), FEATURES, FORECAST_COL
    ).select(*PAIR_KEYS, FORECAST_COL)
