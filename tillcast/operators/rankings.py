"""Sales rollups, top-seller rankings and ABC classification."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    grouping,
    lit,
    row_number,
    when,
)

from tillcast.defaults import LAST_MONTH, MONTH_COL
from tillcast.functions.measures import has_valid_price, total_revenue
from tillcast.operators.dimensions import Dimensions
from tillcast.operators.history import (
    filter_sales_history,
    monthly_totals,
    months_through,
)
from tillcast.operators.joins import join_lookup
from tillcast.operators.ordering import with_global_running_totals
from tillcast.operators.sizing import materialize_if_large, spread
from tillcast.sources.scratch import materialize


def build_sales_cube(
    sales: DataFrame, dimensions: Dimensions, last_month: int = LAST_MONTH
) -> DataFrame:
    """Aggregate item counts, units, returns and revenue by ``big_category``, city and month, with all subtotals.

    Each item has one ``big_category``, so distinct item counts are additive across categories. Only city and month are
    rolled up per item, after pre-aggregation; categories are rolled up from that smaller result. Sales are shuffled
    once, by item: rollup levels are generated with ``explode``, which unlike grouping sets preserves the partitioning.
    """
    sum_exprs = [
        F.sum(name).alias(name) for name in ("units", "returned_units", "revenue")
    ]
    sales_with_city = join_lookup(
        filter_sales_history(sales, last_month),
        dimensions.cities,
        "shop_id",
        spread_by="sale_date",
    )
    item_totals = (
        spread(sales_with_city, ["item_id"])
        .withColumn("returned_units", expr("greatest(0d - units, 0d)"))
        .withColumn(
            "revenue",
            when(has_valid_price(), expr("item_price * units")).otherwise(0.0),
        )
        .groupBy("item_id", "city", MONTH_COL)
        .agg(*sum_exprs)
    )
    keys = ["level", "city", MONTH_COL]
    category_totals = (
        join_lookup(item_totals, dimensions.items, "item_id")
        .withColumn("level", expr("explode(array(0, 1, 2, 3))"))
        .withColumns(
            {
                "city": expr("if(level < 2, city, NULL)"),
                MONTH_COL: expr(f"if(level % 2 = 0, {MONTH_COL}, NULL)"),
            }
        )
        .groupBy("item_id", *keys, "big_category")
        .agg(*sum_exprs)
        .groupBy(*keys, "big_category")
        .agg(count("*").alias("items"), *sum_exprs)
    )
    return (
        category_totals.groupingSets(
            [[*keys, "big_category"], keys], *keys, "big_category"
        )
        .agg(
            grouping("big_category").alias("all_categories"),
            F.sum("items").alias("item_count"),
            *sum_exprs,
        )
        .selectExpr(
            "int(4 * all_categories + level) AS rollup_level",
            "big_category",
            "city",
            MONTH_COL,
            "item_count",
            "units",
            "returned_units",
            "round(revenue, 2) AS revenue",
        )
    )


def rank_top_sellers(
    sales: DataFrame, last_month: int = LAST_MONTH, top: int = 10
) -> DataFrame:
    """Return each shop's ``top`` items per month, with their previous month's rank among all of the shop's items.

    No single task ranks all of a shop's items. Spark applies the top-N limit per partition before the window shuffle,
    and the previous rank is computed as a count: 1 plus the number of items that ranked higher that month.
    """
    keys = ["shop_id", MONTH_COL]
    monthly_sales = materialize_if_large(
        monthly_totals(filter_sales_history(sales, last_month))
        .filter("units > 0")
        .drop("clipped_units")
    )
    rank = row_number().over(
        Window.partitionBy(*keys).orderBy(desc("units"), "item_id")
    )
    top_sellers = materialize(
        monthly_sales.withColumn("sales_rank", rank).filter(f"sales_rank <= {top}")
    )

    previous_sales = monthly_sales.withColumn(MONTH_COL, col(MONTH_COL) + 1)
    rank_thresholds = materialize_if_large(
        join_lookup(
            previous_sales,
            top_sellers.select(*keys, "item_id"),
            [*keys, "item_id"],
            "left_semi",
        )
        .groupBy(*keys)
        .agg(expr("collect_list(struct(item_id AS leader, units AS mark)) AS marks"))
    )
    previous_ranks = (
        join_lookup(previous_sales, rank_thresholds, keys, "inner", spread_by="item_id")
        .selectExpr(*keys, "item_id", "units", "inline(marks)")
        .filter("units > mark OR (units = mark AND item_id <= leader)")
        .groupBy(*keys, col("leader").alias("item_id"))
        .agg(count("*").alias("previous_rank"))
    )
    ranked = top_sellers.join(previous_ranks, [*keys, "item_id"], "left")
    return ranked.select(*keys, "sales_rank", "item_id", "units", "previous_rank")


def classify_items_by_revenue(
    sales: DataFrame, last_month: int = LAST_MONTH, num_months: int = 12
) -> DataFrame:
    """Rank items by recent revenue and assign ABC classes: A covers the first 80% of revenue and B the next 15%."""
    recent_sales = filter_sales_history(
        sales, last_month, months_through(last_month, num_months).start
    )
    revenues = (
        recent_sales.groupBy("item_id")
        .agg(total_revenue().alias("revenue"))
        .filter("revenue > 0")
    )
    # Whole cents sum exactly, so the class boundaries do not depend on summation order.
    revenue_cents = revenues.withColumn("cents", expr("rint(revenue * 100)"))
    measures = {"revenue_rank": lit(1), "covered": col("cents")}
    return with_global_running_totals(
        revenue_cents, [desc("revenue"), "item_id"], measures
    ).selectExpr(
        "item_id",
        "revenue",
        "revenue_rank",
        "covered / covered_total AS cumulative_share",
        """CASE WHEN 5 * (covered - cents) < 4 * covered_total THEN 'A'
                WHEN 20 * (covered - cents) < 19 * covered_total THEN 'B' ELSE 'C' END AS abc_class""",
    )
