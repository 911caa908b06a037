"""Time series analysis of demand for pairs, items and categories."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_set,
    count,
    expr,
    first,
    lead,
    lit,
    unix_date,
    when,
)

from tillcast.defaults import LAST_MONTH, MONTH_COL, PAIR_KEYS
from tillcast.operators.history import (
    parse_sale_dates,
    filter_sales_history,
    monthly_totals,
    months_through,
    build_pair_series,
)
from tillcast.operators.joins import join_lookup
from tillcast.operators.sizing import spread

# Syntetos, Boylan and Croston (2005) cut-offs for average demand interval and squared coefficient of variation.
ADI_CUT, CV2_CUT = 1.32, 0.49


def compute_rolling_stats(sales: DataFrame, last_month: int = LAST_MONTH) -> DataFrame:
    """Compute each pair's clipped monthly total and rolling statistics over prior months, from its first month on.

    Months are exploded from the pair's series after the only shuffle, so months without sales are never shuffled.
    """

    def build_lag_exprs(n_months: int) -> list[str]:
        return [
            f"coalesce(get(series, {MONTH_COL} - {lag}), 0d)"
            for lag in range(1, n_months + 1)
        ]

    def build_mean_expr(n_months: int) -> str:
        return f"try_divide({' + '.join(build_lag_exprs(n_months))}, least({n_months}, {MONTH_COL} - first_month))"

    sale_months = ", ".join(
        f"if(series[{month}] > 0, {month}, NULL)"
        for month in months_through(last_month)
    )
    return (
        build_pair_series(sales, last_month)
        .withColumn("sale_months", expr(f"array({sale_months})"))
        .withColumn(MONTH_COL, expr(f"explode(sequence(first_month, {last_month}))"))
        .selectExpr(
            *PAIR_KEYS,
            MONTH_COL,
            f"series[{MONTH_COL}] AS clipped_units",
            f"{build_mean_expr(3)} AS mean_3",
            f"{build_mean_expr(12)} AS mean_12",
            f"if({MONTH_COL} > first_month, greatest({', '.join(build_lag_exprs(12))}), NULL) AS max_12",
            f"{MONTH_COL} - array_max(slice(sale_months, 1, {MONTH_COL})) AS months_since_sale",
        )
    )


def classify_demand_patterns(
    sales: DataFrame, last_month: int = LAST_MONTH
) -> DataFrame:
    """Classify each pair with sales by average demand interval (``adi``) and demand size variability (``cv2``)."""
    demand_stats = (
        monthly_totals(filter_sales_history(sales, last_month))
        .filter("units > 0")
        .groupBy(*PAIR_KEYS)
        .agg(
            expr("int(count(*)) AS selling_months"),
            expr(f"({last_month + 1} - min({MONTH_COL})) / count(*) AS adi"),
            expr(
                "if(min(units) = max(units), 0d, try_divide(var_pop(units), pow(avg(units), 2))) AS cv2"
            ),
        )
    )
    is_frequent = F.round("adi", 9) < ADI_CUT
    is_stable = F.round("cv2", 9) < CV2_CUT
    pattern = (
        when(is_frequent & is_stable, "smooth")
        .when(is_frequent, "erratic")
        .when(is_stable, "intermittent")
    )
    return demand_stats.withColumn("pattern", pattern.otherwise("lumpy"))


def _aggregate_monthly_item_units(sales: DataFrame, last_month: int) -> DataFrame:
    return (
        filter_sales_history(sales, last_month)
        .groupBy("item_id", MONTH_COL)
        .agg(F.sum("units").alias("units"))
    )


def compute_launch_profiles(
    sales: DataFrame, items: DataFrame, last_month: int = LAST_MONTH, n_months: int = 12
) -> DataFrame:
    """Compute mean units per item by category and months since launch.

    Items with sales in month 0 are excluded because their launch month is unknown.
    """
    launched_items = (
        _aggregate_monthly_item_units(sales, last_month)
        .groupBy("item_id")
        .agg(
            F.min(MONTH_COL).alias("launch"),
            expr(
                f"map_from_entries(collect_list(struct({MONTH_COL}, units))) AS totals"
            ),
        )
        .filter("launch > 0")
    )
    return (
        join_lookup(launched_items, items, "item_id")
        .withColumn(
            "age",
            expr(f"explode(sequence(0, least({n_months - 1}, {last_month} - launch)))"),
        )
        .withColumn("units", expr("coalesce(totals[launch + age], 0d)"))
        .groupBy("item_category_id", "age")
        .agg(
            count("*").alias("item_count"),
            expr("count_if(units > 0) AS selling_items"),
            avg("units").alias("mean_units"),
        )
    )


def compute_seasonal_indices(
    sales: DataFrame, items: DataFrame, last_month: int = LAST_MONTH
) -> DataFrame:
    """Compute mean units per ``big_category`` and calendar month, and their ratio to the twelve-month mean."""
    month_counts = [len(range(offset, last_month + 1, 12)) for offset in range(12)]
    mean_exprs = [
        f"sum(if(pmod({MONTH_COL}, 12) = {offset}, units, 0d)) / {max(n, 1)}"
        for offset, n in enumerate(month_counts)
    ]
    return (
        join_lookup(_aggregate_monthly_item_units(sales, last_month), items, "item_id")
        .groupBy("big_category")
        .agg(expr(f"array({', '.join(mean_exprs)}) AS means"))
        .selectExpr(
            "*",
            "aggregate(means, 0d, (total, mean) -> total + mean) / 12 AS level",
            "posexplode(means)",
        )
        .selectExpr(
            "big_category",
            "pos + 1 AS calendar_month",
            "col AS mean_units",
            "if(level > 1e-9, col / level, NULL) AS seasonal_index",
        )
    )


def detect_stockouts(
    sales: DataFrame, last_month: int = LAST_MONTH, steady_months: int = 3
) -> DataFrame:
    """Find gaps in monthly sales that follow ``steady_months`` consecutive selling months and end with another sale.

    Both windows share one shuffle and run over monthly totals, so an item has at most one row per shop and month.
    """
    pair_window = Window.partitionBy("item_id", "shop_id").orderBy(MONTH_COL)
    month = col(MONTH_COL)
    return (
        monthly_totals(filter_sales_history(sales, last_month))
        .filter("clipped_units > 0")
        .withColumn(
            "item_months", collect_set(MONTH_COL).over(Window.partitionBy("item_id"))
        )
        .withColumns(
            {
                "is_steady": month
                - F.lag(MONTH_COL, steady_months - 1).over(pair_window)
                == steady_months - 1,
                "gap_months": lead(MONTH_COL).over(pair_window) - month - 1,
                "level": avg("clipped_units").over(
                    pair_window.rowsBetween(1 - steady_months, 0)
                ),
            }
        )
        .filter("is_steady AND gap_months > 0")
        .selectExpr(
            *PAIR_KEYS,
            f"{MONTH_COL} + 1 AS first_month",
            "gap_months",
            "gap_months * level AS lost_units",
            f"arrays_overlap(item_months, sequence({MONTH_COL} + 1, {MONTH_COL} + gap_months)) AS sold_elsewhere",
        )
    )


def detect_spikes(
    sales: DataFrame,
    last_month: int = LAST_MONTH,
    lookback_days: int = 28,
    factor: float = 5,
    min_units: float = 5,
) -> DataFrame:
    """Find days when an item sold at least ``min_units`` and more than ``factor`` times its trailing daily mean.

    The mean covers the previous ``lookback_days``. Sales are aggregated to one row per item and day before windowing.
    """
    daily_totals = (
        spread(filter_sales_history(sales, last_month), ["item_id"])
        .groupBy("item_id", "sale_date", "shop_id")
        .agg(F.sum("units").alias("units"))
        .groupBy("item_id", "sale_date")
        .agg(F.sum("units").alias("units"), count("*").alias("shop_count"))
    )
    item_window = Window.partitionBy("item_id").orderBy("day_no")
    return (
        parse_sale_dates(daily_totals)
        .withColumn("day_no", unix_date("sale_day"))
        .withColumns(
            {
                "prior_units": coalesce(
                    F.sum("units").over(item_window.rangeBetween(-lookback_days, -1)),
                    lit(0.0),
                ),
                "age": col("day_no") - first("day_no").over(item_window),
            }
        )
        .filter(
            f"age >= {lookback_days} AND units >= {min_units} AND {lookback_days} * units > {factor} * prior_units"
        )
        .select("item_id", "sale_day", "units", "prior_units", "shop_count")
    )
