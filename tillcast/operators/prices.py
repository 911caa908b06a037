"""Price trends, constant-price spells and price elasticity of demand."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    lag,
    lead,
    log,
    max_by,
    min_by,
    try_divide,
)

from tillcast.defaults import LAST_MONTH, MONTH_COL, PAIR_KEYS
from tillcast.functions.measures import has_valid_price
from tillcast.operators.history import parse_sale_dates, filter_sales_history
from tillcast.operators.joins import join_lookup
from tillcast.operators.ordering import cumulative_window
from tillcast.operators.sizing import find_hot_keys


def _filter_paid_sales(sales: DataFrame, last_month: int) -> DataFrame:
    return (
        filter_sales_history(sales, last_month)
        .filter(has_valid_price())
        .filter("units > 0")
    )


def _aggregate_monthly_prices(sales: DataFrame, last_month: int) -> DataFrame:
    return (
        _filter_paid_sales(sales, last_month)
        .groupBy("item_id", MONTH_COL)
        .agg(
            expr("sum(item_price * units) / sum(units) AS avg_price"),
            F.min("item_price").alias("min_price"),
            F.max("item_price").alias("max_price"),
            F.sum("units").alias("units"),
        )
    )


def compute_price_trend(sales: DataFrame, last_month: int = LAST_MONTH) -> DataFrame:
    """Compare each item's unit-weighted monthly price with its previous selling month and its running maximum."""
    item_window = Window.partitionBy("item_id").orderBy(MONTH_COL)
    price = col("avg_price")
    comparisons = {
        "previous_month": lag(MONTH_COL).over(item_window),
        "ratio_to_previous": try_divide(price, lag(price).over(item_window)),
        "ratio_to_peak": try_divide(price, F.max(price).over(item_window)),
    }
    return (
        _aggregate_monthly_prices(sales, last_month)
        .drop("units")
        .withColumns(comparisons)
    )


def estimate_elasticities(
    sales: DataFrame, items: DataFrame, last_month: int = LAST_MONTH
) -> DataFrame:
    """Estimate elasticity per category: regress items' month-over-month log change in units on log change in price."""
    item_window = Window.partitionBy("item_id").orderBy(MONTH_COL)
    log_changes = (
        _aggregate_monthly_prices(sales, last_month)
        .select(
            "item_id",
            (col(MONTH_COL) - lag(MONTH_COL).over(item_window)).alias("months_apart"),
            log(try_divide("avg_price", lag("avg_price").over(item_window))).alias("x"),
            log(try_divide("units", lag("units").over(item_window))).alias("y"),
        )
        .filter("months_apart = 1")
    )
    return (
        join_lookup(log_changes, items, "item_id")
        .groupBy("item_category_id")
        .agg(
            count_distinct("item_id").alias("item_count"),
            count("*").alias("points"),
            expr(
                "if(var_pop(x) >= 1e-9, covar_pop(y, x) / var_pop(x), NULL) AS elasticity"
            ),
        )
    )


def find_constant_price_spells(
    sales: DataFrame, last_month: int = LAST_MONTH, block_rows: int = 250_000
) -> DataFrame:
    """Find each shop-item pair's price spells: maximal runs of sales at one price, ordered by day and ``row_no``.

    Non-skewed pairs use a single window. Skewed pairs are split into blocks of one day and at most ``block_rows`` row
    numbers, which are processed independently and then merged.
    """
    paid_sales = _filter_paid_sales(sales, last_month)
    dated_sales = parse_sale_dates(paid_sales).select(
        *PAIR_KEYS, "row_no", "item_price", "units", col("sale_day").alias("day")
    )
    hot_keys = find_hot_keys(paid_sales, PAIR_KEYS)
    if hot_keys:
        non_skewed, skewed = hot_keys.split(dated_sales)
        blocks = skewed.withColumn(
            "block", expr(f"struct(day, row_no DIV {block_rows} AS part)")
        )
        spells = _find_spells(non_skewed, PAIR_KEYS).unionByName(
            _merge_block_spells(_find_spells(blocks, [*PAIR_KEYS, "block"]))
        )
    else:
        spells = _find_spells(dated_sales, PAIR_KEYS)
    return spells.selectExpr(
        *PAIR_KEYS,
        "int(spell_no) AS spell_no",
        "item_price",
        "first_day",
        "next_day",
        "units",
    )


def _find_spells(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Find price spells per group of ``keys`` (gaps and islands). The windows and aggregation share one shuffle."""
    key_window = Window.partitionBy(*keys).orderBy("day", "row_no")
    return (
        df.withColumn(
            "opens", ~col("item_price").eqNullSafe(lag("item_price").over(key_window))
        )
        .withColumn(
            "spell_no",
            count_if("opens").over(cumulative_window(keys, ["day", "row_no"])),
        )
        .groupBy(*keys, "spell_no")
        .agg(
            F.min("item_price").alias("item_price"),
            F.min("day").alias("first_day"),
            F.sum("units").alias("units"),
        )
        .withColumn(
            "next_day",
            lead("first_day").over(Window.partitionBy(*keys).orderBy("spell_no")),
        )
    )


def _merge_block_spells(block_spells: DataFrame) -> DataFrame:
    """Renumber per-block spells within each shop-item pair, merging those that span a block boundary."""
    pair_window = Window.partitionBy(*PAIR_KEYS).orderBy("block")
    continues_spell = (
        col("first_price").eqNullSafe(lag("last_price").over(pair_window)).cast("int")
    )
    block_offsets = (
        block_spells.groupBy(*PAIR_KEYS, "block")
        .agg(
            count("*").alias("spells"),
            min_by("item_price", "spell_no").alias("first_price"),
            max_by("item_price", "spell_no").alias("last_price"),
        )
        .withColumns(
            {
                "opened": col("spells") - continues_spell,
                "next_block_day": lead("block.day").over(pair_window),
            }
        )
        .withColumn("shift", F.sum("opened").over(pair_window) - col("spells"))
    )
    return (
        block_spells.join(block_offsets, [*PAIR_KEYS, "block"])
        .groupBy(*PAIR_KEYS, expr("spell_no + shift AS spell_no"))
        .agg(
            F.min("item_price").alias("item_price"),
            F.min("first_day").alias("first_day"),
            F.sum("units").alias("units"),
            max_by(coalesce("next_day", "next_block_day"), "block").alias("next_day"),
        )
    )
