"""Model features for shop-item pairs: attributes and monthly lags relative to a target month."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from tillcast.defaults import CLIP_BOUNDS, FORECAST_COL, LAST_MONTH, PAIR_KEYS
from tillcast.functions.measures import clip_value
from tillcast.operators.dimensions import ATTRIBUTES, Dimensions
from tillcast.operators.history import (
    clip_months,
    filter_sales_history,
    month_column,
    months_through,
    pivot_months,
)
from tillcast.operators.joins import join_lookup


def build_pair_features(
    sales: DataFrame,
    dimensions: Dimensions,
    last_month: int = LAST_MONTH,
    *aggregates: Column,
) -> DataFrame:
    """Return one row per pair in history with unclipped monthly totals, any ``aggregates`` and unencoded attributes.

    Sales are aggregated by pair before the dimensions are joined.
    """
    pairs = pivot_months(
        filter_sales_history(sales, last_month),
        months_through(last_month),
        *aggregates,
        together=["item_id"],
    )
    return dimensions.enrich(pairs)


def build_lag_window(
    features: DataFrame,
    target_month: int,
    lags: int,
    labelled: bool,
    keep: Sequence[str] = ATTRIBUTES,
    bounds: tuple[float, float] = CLIP_BOUNDS,
) -> DataFrame:
    """Return the pair keys, ``keep`` columns and ``lag_<lags>`` .. ``lag_1`` (clipped totals before ``target_month``).

    Set ``labelled`` for a training window, which adds the target month's total as the label. The scoring window for
    the next month has the same feature column names, so one model can read both.
    """
    lag_months = {f"lag_{lag}": target_month - lag for lag in range(lags, 0, -1)}
    select_exprs = [
        f"{month_column(month) if month >= 0 else '0d'} AS {name}"
        for name, month in lag_months.items()
    ]
    available_months = [month for month in lag_months.values() if month >= 0]
    if labelled:
        # Clip the label separately from the lags, so a step that needs only the label reads only that month's column.
        label = (
            clip_value(month_column(target_month), bounds)
            if target_month >= 0
            else lit(0.0)
        )
        features = features.withColumn("_label", label)
        select_exprs.append("_label AS label")
    return clip_months(features, available_months, bounds).selectExpr(
        *PAIR_KEYS, *keep, *select_exprs
    )


def with_forecasts(pairs: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Join ``item_cnt_month`` to the pairs by key, never by row position. Missing forecasts default to 0."""
    return join_lookup(
        pairs, forecasts.select(*PAIR_KEYS, FORECAST_COL), PAIR_KEYS
    ).fillna({FORECAST_COL: 0.0})
