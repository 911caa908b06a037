"""Reports on demand patterns, seasonality and sales rankings."""

from pyspark.sql import DataFrame, SparkSession

from tillcast.defaults import LAST_MONTH
from tillcast.operators import demand, rankings
from tillcast.plans.retail import Retail
from tillcast.sources.inputs import Source


def demand_patterns(
    spark: SparkSession, source: Source, last_month: int = LAST_MONTH
) -> DataFrame:
    """Classify each shop-item pair's demand as smooth, erratic, intermittent or lumpy to guide model selection."""
    return demand.classify_demand_patterns(Retail(spark, source).sales, last_month)


def launch_curves(
    spark: SparkSession, source: Source, last_month: int = LAST_MONTH
) -> DataFrame:
    """Compute the first-year demand profile of new items, per category."""
    inputs = Retail(spark, source)
    return demand.compute_launch_profiles(
        inputs.sales, inputs.categorised_items, last_month
    )


def category_seasonality(
    spark: SparkSession, source: Source, last_month: int = LAST_MONTH
) -> DataFrame:
    """Compute a seasonal index per big category and calendar month. Each category's twelve indices average 1."""
    inputs = Retail(spark, source)
    return demand.compute_seasonal_indices(inputs.sales, inputs.item_lookup, last_month)


def stockout_gaps(
    spark: SparkSession, source: Source, last_month: int = LAST_MONTH
) -> DataFrame:
    """Detect likely stockouts (zero-sales months for a steadily selling shop-item pair) and estimate lost units."""
    return demand.detect_stockouts(Retail(spark, source).sales, last_month)


def demand_spikes(
    spark: SparkSession, source: Source, last_month: int = LAST_MONTH
) -> DataFrame:
    """Detect days when an item's sales far exceeded its trailing four-week baseline."""
    return demand.detect_spikes(Retail(spark, source).sales, last_month)


def sales_cube(
    spark: SparkSession, source: Source, last_month: int = LAST_MONTH
) -> DataFrame:
    """Aggregate items, units, returns and revenue for every combination of big category, city and month.

    ``rollup_level`` is a bitmask of the rolled-up dimensions: 4 for big category, 2 for city and 1 for month.
    """
    inputs = Retail(spark, source)
    return rankings.build_sales_cube(inputs.sales, inputs.dimensions, last_month)


def best_sellers(
    spark: SparkSession, source: Source, last_month: int = LAST_MONTH, top: int = 10
) -> DataFrame:
    """Return the best-selling items per shop and month, with their previous month's rank."""
    return rankings.rank_top_sellers(Retail(spark, source).sales, last_month, top)


def abc_classes(
    spark: SparkSession, source: Source, last_month: int = LAST_MONTH
) -> DataFrame:
    """Rank all items by trailing twelve-month revenue and classify them as A, B or C."""
    return rankings.classify_items_by_revenue(Retail(spark, source).sales, last_month)
