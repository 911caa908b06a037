"""Linear, additive, factor and cluster models of demand."""

from pyspark.sql import DataFrame, SparkSession

from tillcast.defaults import LAST_MONTH
from tillcast.models import alternating, linear
from tillcast.models.clusters import life_cycle_clusters
from tillcast.plans.retail import Retail
from tillcast.sources.inputs import Source


def linear_lag_model(
    spark: SparkSession, source: Source, last_month: int = LAST_MONTH, lags: int = 12
) -> DataFrame:
    """Return the coefficients of a ridge regression of monthly demand on its lags, as an interpretable baseline."""
    return linear.lag_regression(Retail(spark, source).sales, last_month, lags)


def forecast_per_category(
    spark: SparkSession, source: Source, last_month: int = LAST_MONTH
) -> DataFrame:
    """Forecast every pair with a model trained only on its category."""
    inputs = Retail(spark, source)
    return linear.category_regressions(
        inputs.sales, inputs.categorised_items, last_month
    )


def reconcile_forecast(
    spark: SparkSession,
    source: Source,
    last_month: int = LAST_MONTH,
    iterations: int = 20,
) -> DataFrame:
    """Iteratively adjust pair forecasts so they sum to both the shop-level and item-level forecasts."""
    return alternating.reconcile(Retail(spark, source).sales, last_month, iterations)


def shop_item_effects(
    spark: SparkSession,
    source: Source,
    last_month: int = LAST_MONTH,
    iterations: int = 10,
) -> DataFrame:
    """Decompose demand into additive shop, item and month effects, so dissimilar shops can be compared."""
    return alternating.additive_effects(
        Retail(spark, source).sales, last_month, iterations
    )


def unseen_pair_scores(
    spark: SparkSession, source: Source, last_month: int = LAST_MONTH, factors: int = 3
) -> DataFrame:
    """Score the requested items that a shop has never sold by how likely they are to sell there."""
    inputs = Retail(spark, source)
    return alternating.unseen_pair_affinity(
        inputs.requests, inputs.sales, last_month, factors
    )


def item_demand_clusters(
    spark: SparkSession, source: Source, last_month: int = LAST_MONTH, clusters: int = 8
) -> DataFrame:
    """Cluster items by their demand pattern over time, so items with similar life cycles can be planned together."""
    return life_cycle_clusters(Retail(spark, source).sales, last_month, clusters)
