"""Monthly shop-item training grid, including pairs with zero sales."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    collect_list,
    collect_set,
    explode,
    expr,
    lit,
    pmod,
    sort_array,
    xxhash64,
)

from tillcast.defaults import LAST_MONTH, MONTH_COL, PAIR_KEYS
from tillcast.operators.history import filter_sales_history, monthly_totals
from tillcast.operators.joins import join_lookup
from tillcast.operators.sizing import estimate_partition_count
from tillcast.sources.scratch import materialize


def monthly_grid(
    sales: DataFrame,
    last_month: int = LAST_MONTH,
    lags: Sequence[int] = (1, 2, 3, 6, 12),
    shops_per_block: int = 128,
) -> DataFrame:
    """Build the Cartesian product of each month's active shops and items, with clipped totals and their ``lags``.

    The grid is much larger than the sales data and mostly zeros, so it is never shuffled. Each item's totals, at most
    one per shop and month, are collected into maps, and the grid rows are exploded in the final step. Shops are hashed
    into blocks of about ``shops_per_block``, because map lookups take time linear in the size of the map.
    """
    history = filter_sales_history(sales, last_month)
    shop_months = materialize(history.select(MONTH_COL, "shop_id").distinct())
    n_blocks = max(
        1, math.ceil(shop_months.select("shop_id").distinct().count() / shops_per_block)
    )
    block_id = pmod(xxhash64("shop_id"), lit(n_blocks)).alias("block")
    active_shops = (
        shop_months.groupBy(MONTH_COL, block_id)
        .agg(sort_array(collect_list("shop_id")).alias("shop_ids"))
        .groupBy(MONTH_COL)
        .agg(expr("collect_list(struct(block, shop_ids)) AS blocks"))
    )
    item_totals = (
        monthly_totals(history)
        # Repartition explicitly: AQE would coalesce partitions based on these compact rows, not their exploded size.
        .repartition(estimate_partition_count(sales), "item_id")
        .groupBy("item_id", MONTH_COL, block_id)
        .agg(
            expr(
                "map_from_entries(collect_list(struct(shop_id, clipped_units))) AS by_shop"
            )
        )
        .groupBy("item_id")
        .agg(
            collect_set(MONTH_COL).alias("months"),
            expr(
                f"map_from_entries(collect_list(struct({MONTH_COL} * {n_blocks} + block, by_shop))) AS totals"
            ),
        )
    )
    offsets = {"label": 0, **{f"lag_{lag}": lag for lag in lags}}
    map_exprs = [
        f"totals[({MONTH_COL} - {lag}) * {n_blocks} + block] AS {name}"
        for name, lag in offsets.items()
    ]
    value_exprs = [
        f"if({MONTH_COL} >= {lag}, coalesce({name}[shop_id], 0d), NULL) AS {name}"
        for name, lag in offsets.items()
    ]
    return (
        join_lookup(
            item_totals.withColumn(MONTH_COL, explode("months")),
            active_shops,
            MONTH_COL,
            "inner",
            spread_by="item_id",
        )
        .selectExpr(MONTH_COL, "item_id", "totals", "inline(blocks)")
        .selectExpr(MONTH_COL, "item_id", "shop_ids", *map_exprs)
        .withColumn("shop_id", explode("shop_ids"))
        .selectExpr(MONTH_COL, *PAIR_KEYS, *value_exprs)
    )
