"""Intermediate feature preparation tables, used to trace a forecast back to its source sales."""

from pyspark.sql import DataFrame, SparkSession

from tillcast.defaults import LAST_MONTH, MONTH_COL, PAIR_KEYS
from tillcast.operators.dimensions import ATTRIBUTES
from tillcast.operators.history import (
    pivot_and_clip_months,
    filter_sales_history,
    month_column,
    months_through,
    rename_month_columns,
    pivot_months,
    with_monthly_history,
)
from tillcast.operators.ordering import keep_first
from tillcast.operators.requests import answer
from tillcast.operators.sizing import spread
from tillcast.operators.windows import build_pair_features
from tillcast.plans.retail import Retail
from tillcast.sources.inputs import Source


def first_sales(
    spark: SparkSession, source: Source, last_month: int = LAST_MONTH
) -> DataFrame:
    """Deduplicate the sales history by shop-item pair, keeping the entire first row in file order."""
    return keep_first(
        filter_sales_history(Retail(spark, source).numbered_sales, last_month).drop(
            "units"
        ),
        PAIR_KEYS,
        "row_no",
    )


def observed_months(
    spark: SparkSession, source: Source, last_month: int = LAST_MONTH
) -> DataFrame:
    """Pivot each shop-item pair's monthly totals into feature columns. Months with no rows are null, not 0."""
    months = months_through(last_month)
    sales_by_pair = spread(
        filter_sales_history(Retail(spark, source).sales, last_month), PAIR_KEYS
    ).groupBy(*PAIR_KEYS)
    return rename_month_columns(
        sales_by_pair.pivot(MONTH_COL, list(months)).sum("units"), months
    )


def request_histories(
    spark: SparkSession, source: Source, last_month: int = LAST_MONTH
) -> DataFrame:
    """Join each request to its shop-item pair's monthly totals, filling missing months and unseen pairs with 0."""
    inputs = Retail(spark, source)
    return answer(
        inputs.requests,
        pivot_months(
            filter_sales_history(inputs.sales, last_month),
            months_through(last_month),
            fill=False,
        ),
    )


def clip_monthly_counts(
    spark: SparkSession, source: Source, last_month: int = LAST_MONTH
) -> DataFrame:
    """Return each shop-item pair's monthly totals, clipped to the models' input range."""
    return pivot_and_clip_months(
        filter_sales_history(Retail(spark, source).sales, last_month),
        months_through(last_month),
    )


def join_monthly_history(
    spark: SparkSession, source: Source, last_month: int = LAST_MONTH
) -> DataFrame:
    """Enrich each sale with the category, city and monthly totals of its shop-item pair."""
    inputs = Retail(spark, source)
    sales_df = inputs.numbered_sales
    return with_monthly_history(
        inputs.dimensions.enrich(sales_df, row_id="row_no"), sales_df, last_month
    )


def feature_columns(
    spark: SparkSession, source: Source, last_month: int = LAST_MONTH
) -> DataFrame:
    """Return the pair features without the columns no model uses: names and per-sale date, price and units."""
    inputs = Retail(spark, source)
    month_cols = map(month_column, months_through(last_month))
    return build_pair_features(inputs.sales, inputs.dimensions, last_month).select(
        *PAIR_KEYS, *ATTRIBUTES, *month_cols
    )
