"""Reports on shop growth, closures and similarity."""

from pyspark.sql import DataFrame, SparkSession

from tillcast.defaults import LAST_MONTH
from tillcast.operators import shops
from tillcast.sources.inputs import Inputs, Source


def shop_growth(
    spark: SparkSession, source: Source, last_month: int = LAST_MONTH
) -> DataFrame:
    """Compute year-over-year growth per shop and month, broken down by continuing, added and dropped items."""
    return shops.compute_yoy_growth(Inputs(spark, source).sales, last_month)


def shop_closures(
    spark: SparkSession, source: Source, last_month: int = LAST_MONTH, min_days: int = 7
) -> DataFrame:
    """Detect periods when a shop had no sales, so that closures are not mistaken for zero demand."""
    return shops.detect_closures(Inputs(spark, source).sales, last_month, min_days)


def similar_shops(
    spark: SparkSession, source: Source, last_month: int = LAST_MONTH, top: int = 5
) -> DataFrame:
    """Find each shop's nearest neighbours by item demand, for use as proxies when its history is sparse."""
    return shops.find_similar_shops(Inputs(spark, source).sales, last_month, top=top)
