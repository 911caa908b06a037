"""Evaluate forecasts against actual sales."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    expr,
    inline,
    lit,
    sqrt,
    struct,
)

from tillcast.defaults import LAST_MONTH, MONTH_COL, PAIR_KEYS
from tillcast.operators.baselines import rule_forecasts
from tillcast.operators.history import (
    pivot_and_clip_months,
    filter_sales_history,
    month_column,
    build_pair_series,
    union_new_sales,
)


def compute_error_metrics(
    df: DataFrame,
    forecasts: Mapping[str, Column],
    group_cols: Sequence[str] = (),
    count_col: str = "requests",
) -> DataFrame:
    """Compare each named forecast with the ``actual`` column in a single pass over ``df``.

    Return one row per group and ``method``, with the row count in ``count_col``, ``rmse``, ``mae`` and the mean
    forecast and actual values.
    """
    actual = col("actual")
    metrics = [
        struct(
            lit(method).alias("method"),
            count("*").alias(count_col),
            sqrt(avg((forecast - actual) * (forecast - actual))).alias("rmse"),
            avg(F.abs(forecast - actual)).alias("mae"),
            avg(forecast).alias("mean_forecast"),
            avg(actual).alias("mean_actual"),
        )
        for method, forecast in forecasts.items()
    ]
    return (
        df.groupBy(*group_cols)
        .agg(array(*metrics).alias("measures"))
        .select(*group_cols, inline("measures"))
    )


def build_actuals_with_lags(
    sales: DataFrame,
    feed: DataFrame,
    lags: Sequence[int] = (),
    last_month: int = LAST_MONTH,
) -> DataFrame:
    """Return each pair's ``actual`` clipped total for the month after ``last_month``, and ``lag_k`` for each of ``lags``.

    The feed only contributes to ``actual``, because its late-arriving records were not available at forecast time.
    Pairs with no rows in any of these months are omitted, as all their values are 0.
    """
    target = last_month + 1
    months = {"actual": target, **{f"lag_{lag}": target - lag for lag in lags}}
    valid_months = [month for month in months.values() if month >= 0]
    history = filter_sales_history(
        union_new_sales(sales, feed.filter(col(MONTH_COL) == target)), target
    ).filter(col(MONTH_COL).isin(valid_months))
    value_exprs = [
        f"{month_column(month) if month >= 0 else '0d'} AS {name}"
        for name, month in months.items()
    ]
    return pivot_and_clip_months(history, valid_months).selectExpr(
        *PAIR_KEYS, *value_exprs
    )


def backtest_forecast_rules(
    sales: DataFrame, last_month: int = LAST_MONTH, n_months: int = 12
) -> DataFrame:
    """Compute each rule's error metrics for each of the last ``n_months``, over pairs first seen before that month."""
    first_target_expr = f"greatest(first_month + 1, {last_month - n_months + 1})"
    examples = (
        build_pair_series(sales, last_month)
        .filter(f"first_month < {last_month}")
        .withColumn(
            "target_month",
            expr(f"explode(sequence({first_target_expr}, {last_month}))"),
        )
        .withColumn("actual", expr("series[target_month]"))
    )
    forecasts = rule_forecasts(
        lambda lag: f"coalesce(get(series, target_month - {lag}), 0d)"
    )
    return compute_error_metrics(examples, forecasts, ["target_month"], "pairs").select(
        "method", "target_month", "pairs", "rmse", "mae"
    )
