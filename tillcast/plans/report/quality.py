"""Reports on data quality issues and their impact."""

from pyspark.sql import DataFrame, SparkSession

from tillcast.defaults import LAST_MONTH
from tillcast.operators import quality
from tillcast.operators.requests import coverage
from tillcast.plans.retail import Retail
from tillcast.sources.inputs import Source


def dictionary_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Find untranslated category, sub-category and city terms, and count the sales affected by each."""
    inputs = Retail(spark, source)
    return quality.find_untranslated_terms(
        inputs.sales, inputs.items, inputs.categories, inputs.shops, inputs.dictionaries
    )


def repeated_sales(spark: SparkSession, source: Source) -> DataFrame:
    """Find duplicate sales rows and the excess units they add to the totals."""
    return quality.find_duplicate_rows(Retail(spark, source).numbered_sales)


def sales_outliers(
    spark: SparkSession, source: Source, last_month: int = LAST_MONTH
) -> DataFrame:
    """Detect bulk orders, and prices that differ from the item's median by more than a factor of ten."""
    return quality.detect_outliers(Retail(spark, source).numbered_sales, last_month)


def request_coverage(
    spark: SparkSession, source: Source, last_month: int = LAST_MONTH
) -> DataFrame:
    """Report each request's history coverage and any reason it would fall back to the default forecast of zero."""
    inputs = Retail(spark, source)
    return coverage(inputs.requests, inputs.sales, last_month)


def clip_impact(
    spark: SparkSession, source: Source, last_month: int = LAST_MONTH
) -> DataFrame:
    """Measure the demand removed or added by clipping monthly totals, per category and month."""
    inputs = Retail(spark, source)
    return quality.compute_clipping_impact(
        inputs.sales, inputs.categorised_items, last_month
    )


def late_booking_impact(
    spark: SparkSession, source: Source, last_month: int = LAST_MONTH
) -> DataFrame:
    """Count the monthly totals that late bookings create or change per history month, to guide early retraining."""
    inputs = Retail(spark, source)
    return quality.compute_late_booking_impact(
        inputs.sales, inputs.new_sales, last_month
    )


def feature_drift(
    spark: SparkSession, source: Source, last_month: int = LAST_MONTH
) -> DataFrame:
    """Measure the distribution drift of each lag feature between the training and scoring windows."""
    return quality.compute_lag_drift(Retail(spark, source).sales, last_month)
