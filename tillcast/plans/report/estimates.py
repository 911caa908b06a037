"""Approximate reports computed from bounded-size sketches."""

from pyspark.sql import DataFrame, SparkSession

from tillcast.defaults import LAST_MONTH
from tillcast.operators import sketches
from tillcast.plans.retail import Retail
from tillcast.sources.inputs import Source
from tillcast.sources.scratch import resolve_output_folder
from tillcast.sources.tables import Table


def approx_assortment(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    last_month: int = LAST_MONTH,
) -> DataFrame:
    """Estimate the number of distinct items sold per shop and quarter. A null shop or quarter marks a rollup.

    Writes the sketches to the ``assortment_sketches`` table and derives all totals from it.
    """
    sketch_table = Table(
        spark, f"{resolve_output_folder(spark, output)}/assortment_sketches"
    )
    sketch_table.replace(
        sketches.assortment_sketches(Retail(spark, source).sales, last_month)
    )
    return sketches.estimate_assortment_sizes(sketch_table.read())


def approx_assortment_overlap(
    spark: SparkSession, source: Source, last_month: int = LAST_MONTH
) -> DataFrame:
    """Estimate the Jaccard similarity of the item sets sold by each pair of shops."""
    return sketches.estimate_assortment_overlaps(
        Retail(spark, source).sales, last_month
    )


def approx_sales_quantiles(
    spark: SparkSession, source: Source, last_month: int = LAST_MONTH
) -> DataFrame:
    """Estimate percentiles of prices and monthly totals per category, to set clip bounds and outlier thresholds."""
    inputs = Retail(spark, source)
    return sketches.estimate_sales_quantiles(
        inputs.sales, inputs.categorised_items, last_month
    )
