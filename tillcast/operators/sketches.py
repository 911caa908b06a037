"""Approximate aggregations using mergeable sketches whose size is bounded regardless of sales volume."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    map_from_arrays,
    percentile_approx,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
)

from tillcast.defaults import LAST_MONTH, MONTH_COL
from tillcast.functions.measures import has_valid_price
from tillcast.operators.history import filter_sales_history, monthly_totals
from tillcast.operators.joins import join_lookup
from tillcast.operators.ordering import with_global_running_totals
from tillcast.operators.sizing import estimate_partition_count

# 2^14 registers give distinct counts a standard error of 0.8%.
_HLL_PRECISION = 14
# 2^13 retained hashes give overlap estimates a standard error below 0.01.
_THETA_PRECISION = 13
# The relative rank error of a percentile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000


def assortment_sketches(sales: DataFrame, last_month: int = LAST_MONTH) -> DataFrame:
    """Return the sale count and a HyperLogLog sketch of the items sold per shop and quarter."""
    return (
        filter_sales_history(sales, last_month)
        .filter("units > 0")
        .groupBy("shop_id", expr(f"int({MONTH_COL} DIV 3) AS quarter_no"))
        .agg(
            count("*").alias("sale_rows"),
            hll_sketch_agg("item_id", _HLL_PRECISION).alias("items"),
        )
    )


def estimate_assortment_sizes(sketches: DataFrame) -> DataFrame:
    """Estimate distinct items per shop and quarter, with all subtotals, using only the sketches."""
    return sketches.cube("shop_id", "quarter_no").agg(
        F.sum("sale_rows").alias("sale_rows"),
        hll_sketch_estimate(hll_union_agg("items")).alias("item_estimate"),
    )


def estimate_assortment_overlaps(
    sales: DataFrame, last_month: int = LAST_MONTH
) -> DataFrame:
    """Estimate the Jaccard similarity of the items sold by each pair of shops, using one theta sketch per shop.

    Only the sketches are joined, once per output row, and the comparisons are distributed across all tasks.
    """
    sales_by_shop = (
        filter_sales_history(sales, last_month).filter("units > 0").groupBy("shop_id")
    )
    sketches = sales_by_shop.agg(
        theta_sketch_agg("item_id", _THETA_PRECISION).alias("items")
    )
    indexed_sketches = with_global_running_totals(
        sketches, ["shop_id"], {"place": lit(1)}
    )
    left = indexed_sketches.select("place", "shop_id", "items")
    right = left.toDF(*[f"other_{name}" for name in left.columns])
    shop_pairs = (
        indexed_sketches.filter("place < place_total")
        .selectExpr("place", "explode(sequence(place + 1, place_total)) AS other_place")
        .repartition(estimate_partition_count(sales), "place", "other_place")
    )
    intersection_size = theta_sketch_estimate(
        theta_intersection("items", "other_items")
    )
    union_size = theta_sketch_estimate(
        theta_union("items", "other_items", _THETA_PRECISION + 2)
    )
    return join_lookup(
        join_lookup(shop_pairs, left, "place", "inner"), right, "other_place", "inner"
    ).select(
        "shop_id",
        "other_shop_id",
        least(intersection_size / union_size, lit(1.0)).alias("overlap"),
    )


def estimate_sales_quantiles(
    sales: DataFrame,
    items: DataFrame,
    last_month: int = LAST_MONTH,
    percentiles: Sequence[int] = (1, 25, 50, 75, 95, 99),
) -> DataFrame:
    """Estimate percentiles of valid prices and unclipped monthly totals for each category."""
    history = filter_sales_history(sales, last_month)
    prices = join_lookup(
        history.filter(has_valid_price()), items, "item_id", spread_by="sale_date"
    )
    totals = join_lookup(monthly_totals(history), items, "item_id")

    def aggregate_percentiles(df: DataFrame, column: str, measure: str) -> DataFrame:
        estimates = percentile_approx(
            column, [pct / 100 for pct in percentiles], _QUANTILE_ACCURACY
        )
        return df.groupBy("item_category_id").agg(
            lit(measure).alias("measure"),
            count("*").alias("value_count"),
            estimates.alias("estimates"),
        )

    return (
        aggregate_percentiles(prices, "item_price", "price")
        .unionByName(aggregate_percentiles(totals, "units", "monthly_units"))
        .select(
            "*",
            explode(map_from_arrays(lit(list(percentiles)), "estimates")).alias(
                "pct", "estimate"
            ),
        )
        .select("item_category_id", "measure", "pct", "value_count", "estimate")
    )
