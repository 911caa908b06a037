"""Feature tables for model training and scoring."""

from pyspark.sql import DataFrame, SparkSession

from tillcast.defaults import LAST_MONTH, MONTH_COL, PAIR_KEYS
from tillcast.operators.demand import compute_rolling_stats
from tillcast.operators.dimensions import ATTRIBUTES
from tillcast.operators.encoding import encode, fit_label_encoding
from tillcast.operators.grid import monthly_grid
from tillcast.operators.history import (
    get_first_sales_with_history,
    filter_sales_history,
    month_column,
    months_through,
    pivot_months,
    with_monthly_history,
)
from tillcast.operators.requests import group_demand
from tillcast.operators.windows import build_lag_window
from tillcast.plans.retail import Retail
from tillcast.sources.inputs import Source
from tillcast.sources.locations import Location
from tillcast.sources.schemas import SALE_SCHEMA
from tillcast.sources.scratch import materialize, resolve_output_folder
from tillcast.sources.tables import Table


def monthly_pivot(
    spark: SparkSession, source: Source, last_month: int = LAST_MONTH
) -> DataFrame:
    """Pivot sales history to one row per pair with unclipped units per month, using 0 for months without sales."""
    return pivot_months(
        filter_sales_history(Retail(spark, source).sales, last_month),
        months_through(last_month),
    )


def sales_with_history(
    spark: SparkSession, source: Source, last_month: int = LAST_MONTH
) -> DataFrame:
    """Join each daily sale to its pair's monthly totals, which are null if the pair has no history."""
    sales = Retail(spark, source).numbered_sales
    return with_monthly_history(sales, sales, last_month)


def prepare_features(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    last_month: int = LAST_MONTH,
) -> DataFrame:
    """Build the pair feature table: first sale, category, city and monthly totals, without clipping or encoding.

    Publishes it as ``pairs``, along with the projections ``training`` (without the last month), ``labels`` (the last
    month) and ``scoring`` (without month 0). All four are plain Parquet folders.
    """
    inputs = Retail(spark, source)
    folder = Location(spark, resolve_output_folder(spark, output))
    month_cols = [month_column(month) for month in months_through(last_month)]
    enriched = inputs.dimensions.enrich(
        get_first_sales_with_history(inputs.numbered_sales, last_month)
    )
    base_cols = [*SALE_SCHEMA.names, *ATTRIBUTES]
    pairs = spark.read.parquet(
        folder.publish("pairs", enriched.select(*base_cols, *month_cols).write.parquet)
    )
    folder.publish("training", pairs.select(*base_cols, *month_cols[:-1]).write.parquet)
    folder.publish("labels", pairs.select(*PAIR_KEYS, month_cols[-1]).write.parquet)
    folder.publish("scoring", pairs.select(*base_cols, *month_cols[1:]).write.parquet)
    return pairs


def label_codes(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    last_month: int = LAST_MONTH,
) -> DataFrame:
    """Publish ``label_codes``: the code and pair count for each big category and city that has sales."""
    inputs = Retail(spark, source)
    pairs = inputs.dimensions.enrich(
        filter_sales_history(inputs.sales, last_month).select(*PAIR_KEYS).distinct()
    )
    return (
        Table(spark, f"{resolve_output_folder(spark, output)}/label_codes")
        .replace(fit_label_encoding(pairs))
        .read()
    )


def label_encode(
    spark: SparkSession, source: Source, last_month: int = LAST_MONTH
) -> DataFrame:
    """Return each pair's unclipped monthly totals and category, with its big category and city label-encoded."""
    pairs = Retail(spark, source).stored_pairs(last_month).drop("first_month")
    return encode(pairs, materialize(fit_label_encoding(pairs)))


def training_window(
    spark: SparkSession, source: Source, last_month: int = LAST_MONTH
) -> DataFrame:
    """Build the training set: each pair's encoded attributes and clipped lags, labelled with the last month's total."""
    return build_lag_window(
        label_encode(spark, source, last_month),
        last_month,
        lags=last_month,
        labelled=True,
    )


def scoring_window(
    spark: SparkSession, source: Source, last_month: int = LAST_MONTH
) -> DataFrame:
    """Build the scoring set: the training features shifted forward one month, so ``lag_1`` is the last month."""
    return build_lag_window(
        label_encode(spark, source, last_month),
        last_month + 1,
        lags=last_month,
        labelled=False,
    )


def monthly_grid_lags(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    last_month: int = LAST_MONTH,
) -> DataFrame:
    """Publish ``monthly_grid``, partitioned by month: a labelled row with lags per active shop and active item.

    Unlike the training window, it also includes pairs that have never had a sale.
    """
    table = Table(
        spark,
        f"{resolve_output_folder(spark, output)}/monthly_grid",
        partition_by=MONTH_COL,
    )
    return table.replace(monthly_grid(Retail(spark, source).sales, last_month)).read()


def rolling_demand(
    spark: SparkSession, source: Source, last_month: int = LAST_MONTH
) -> DataFrame:
    """Compute rolling means and the maximum over prior months, and time since the last sale, per pair and month."""
    return compute_rolling_stats(Retail(spark, source).sales, last_month)


def group_demand_features(
    spark: SparkSession, source: Source, last_month: int = LAST_MONTH
) -> DataFrame:
    """Compute last month's mean item, shop, category and city demand per request, to supplement sparse histories."""
    inputs = Retail(spark, source)
    return group_demand(
        inputs.requests,
        inputs.sales,
        inputs.categorised_items,
        inputs.cities,
        last_month,
    )
