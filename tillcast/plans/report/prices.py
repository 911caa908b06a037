"""Reports on price history and price elasticity."""

from pyspark.sql import DataFrame, SparkSession

from tillcast.defaults import LAST_MONTH
from tillcast.operators import prices
from tillcast.plans.retail import Retail
from tillcast.sources.inputs import Source


def item_price_trend(
    spark: SparkSession, source: Source, last_month: int = LAST_MONTH
) -> DataFrame:
    """Compare each item's monthly selling price with its previous and peak prices to identify markdowns."""
    return prices.compute_price_trend(Retail(spark, source).sales, last_month)


def price_spells(
    spark: SparkSession, source: Source, last_month: int = LAST_MONTH
) -> DataFrame:
    """Split each shop-item pair's price history into constant-price periods, with the units sold in each."""
    return prices.find_constant_price_spells(
        Retail(spark, source).numbered_sales, last_month
    )


def price_elasticity(
    spark: SparkSession, source: Source, last_month: int = LAST_MONTH
) -> DataFrame:
    """Estimate the price elasticity of monthly demand per category. The estimate is null if prices never change."""
    inputs = Retail(spark, source)
    return prices.estimate_elasticities(
        inputs.sales, inputs.categorised_items, last_month
    )
