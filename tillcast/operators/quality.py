"""Data quality checks on the inputs, and reports on the impact of cleaning and clipping."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    count_if,
    expr,
    floor,
    isnull,
    lit,
    log,
    max_by,
    min_by,
)

from tillcast.defaults import CLIP_BOUNDS, LAST_MONTH, MONTH_COL, PAIR_KEYS
from tillcast.functions.dates import month_number, sale_day
from tillcast.functions.measures import (
    clip_value,
    units_or_zero,
    has_valid_price,
    is_finite,
)
from tillcast.functions.names import extract_big_category, extract_sub_category
from tillcast.operators.dimensions import join_items_to_categories, build_city_lookup
from tillcast.operators.history import (
    filter_sales_history,
    monthly_totals,
    deduplicate_bookings,
    build_pair_series,
)
from tillcast.operators.joins import join_lookup
from tillcast.operators.ordering import with_running_sum_by_key
from tillcast.operators.sizing import find_hot_keys, materialize_if_large
from tillcast.sources.schemas import SALE_SCHEMA

# Inclusive upper bounds of the bins used to measure lag feature drift. Larger values go into an overflow bin.
DRIFT_BIN_EDGES = (0, 1, 2, 5)


def run_input_checks(
    sales: DataFrame,
    requests: DataFrame,
    items: DataFrame,
    categories: DataFrame,
    shops: DataFrame,
    last_month: int = LAST_MONTH,
) -> DataFrame:
    """Return ``(table_name, check_name, bad_rows, total_rows)`` per check. All checks on a table share one scan."""
    sale_checks = {
        "bad_month": expr(
            f"{MONTH_COL} IS NULL OR {MONTH_COL} NOT BETWEEN 0 AND {last_month}"
        ),
        "bad_date": isnull("day"),
        "month_mismatch": month_number(col("day")) != col(MONTH_COL),
        "bad_units": ~is_finite("item_cnt_day"),
        "bad_price": ~has_valid_price(),
    }
    violation_counts = {
        "sales_train": _count_keyed_violations(
            sales.withColumn("day", sale_day()), "row_no", items, shops, sale_checks
        ),
        "forecast_requests": _count_keyed_violations(requests, "id", items, shops, {}),
        "catalog_items": _count_catalog_violations(items, categories),
        "shops": _count_null_names(shops, "shop_name"),
        "item_categories": _count_null_names(categories, "item_category_name"),
    }
    reports = [
        counts.unpivot("total_rows", None, "check_name", "bad_rows")
        .select(
            lit(table_name).alias("table_name"), "check_name", "bad_rows", "total_rows"
        )
        .fillna(0)
        for table_name, counts in violation_counts.items()
    ]
    return reduce(DataFrame.unionByName, reports)


def _build_key_lookup(df: DataFrame, key: str) -> DataFrame:
    return df.select(key).distinct().withColumn("listed", lit(True))


def _count_keyed_violations(
    df: DataFrame,
    id_col: str,
    items: DataFrame,
    shops: DataFrame,
    extra_checks: dict[str, Column],
) -> DataFrame:
    """Count violations per check, pre-aggregating by item so that only one row per item is joined to the catalog."""
    checks = {
        "null_key": expr("shop_id IS NULL OR item_id IS NULL"),
        "unknown_shop": expr("shop_id IS NOT NULL AND listed IS NULL"),
        **extra_checks,
    }
    item_counts = (
        join_lookup(
            df, _build_key_lookup(shops, "shop_id"), "shop_id", spread_by=id_col
        )
        .groupBy("item_id")
        .agg(
            count("*").alias("rows"),
            *[count_if(failed).alias(name) for name, failed in checks.items()],
        )
    )
    return join_lookup(
        item_counts, _build_key_lookup(items, "item_id"), "item_id"
    ).selectExpr(
        "sum(rows) AS total_rows",
        "sum(rows) FILTER (WHERE item_id IS NOT NULL AND listed IS NULL) AS unknown_item",
        *[f"sum({name}) AS {name}" for name in checks],
    )


def _count_catalog_violations(items: DataFrame, categories: DataFrame) -> DataFrame:
    return join_lookup(
        items,
        _build_key_lookup(categories, "item_category_id"),
        "item_category_id",
        spread_by="item_id",
    ).selectExpr(
        "count(*) AS total_rows",
        "count(item_id) - count(DISTINCT item_id) AS repeated_id",
        "count_if(listed IS NULL) AS unknown_category",
    )


def _count_null_names(df: DataFrame, name_col: str) -> DataFrame:
    return df.selectExpr(
        "count(*) AS total_rows", f"count_if({name_col} IS NULL) AS null_name"
    )


def find_untranslated_terms(
    sales: DataFrame,
    items: DataFrame,
    categories: DataFrame,
    shops: DataFrame,
    dictionaries: DataFrame,
) -> DataFrame:
    """Return terms missing from their dictionary, with counts of the affected categories or shops and sales rows."""
    item_counts = sales.groupBy("item_id").agg(count("*").alias("rows"))
    category_counts = (
        join_lookup(
            item_counts, join_items_to_categories(items, categories), "item_id", "inner"
        )
        .groupBy("item_category_id")
        .agg(F.sum("rows").alias("rows"))
    )
    category_terms = (
        categories.join(category_counts, "item_category_id", "left")
        .select(
            "rows",
            extract_big_category().alias("big_category"),
            extract_sub_category().alias("sub_category"),
        )
        .unpivot("rows", None, "dict_name", "term")
    )
    city_terms = (
        build_city_lookup(shops)
        .join(sales.groupBy("shop_id").agg(count("*").alias("rows")), "shop_id", "left")
        .selectExpr("rows", "'city' AS dict_name", "city AS term")
    )
    return (
        category_terms.unionByName(city_terms)
        .filter("term IS NOT NULL")
        .groupBy("dict_name", "term")
        .agg(count("*").alias("sources"), expr("coalesce(sum(rows), 0) AS sale_rows"))
        .join(dictionaries, ["dict_name", "term"], "left_anti")
    )


def find_duplicate_rows(sales: DataFrame) -> DataFrame:
    """Return one row per group of duplicate sales (ignoring ``row_no``), with the surplus units the duplicates add."""
    groups = sales.groupBy(*SALE_SCHEMA.names).agg(
        F.min("row_no").alias("first_row_no"),
        F.max("row_no").alias("last_row_no"),
        count("*").alias("copies"),
    )
    surplus = (col("copies") - 1) * units_or_zero()
    return groups.filter("copies > 1").select(
        "first_row_no",
        "last_row_no",
        *PAIR_KEYS,
        MONTH_COL,
        "copies",
        surplus.alias("surplus_units"),
    )


def compute_median_prices(sales: DataFrame) -> DataFrame:
    """Compute the exact lower median of each item's valid prices from cumulative counts of its distinct prices."""
    priced_sales = sales.filter(has_valid_price())
    price_counts = priced_sales.groupBy("item_id", "item_price").agg(
        count("*").alias("rows")
    )
    price_bucket = floor(log("item_price") * 1000)
    cumulative = with_running_sum_by_key(
        price_counts,
        find_hot_keys(priced_sales, ["item_id"]),
        ["item_price"],
        "rows",
        price_bucket,
    )
    medians = cumulative.filter("2 * running >= total AND 2 * (running - rows) < total")
    return medians.selectExpr("item_id", "item_price AS median_price")


def detect_outliers(
    sales: DataFrame,
    last_month: int = LAST_MONTH,
    max_units: float = CLIP_BOUNDS[1],
    price_factor: float = 10,
) -> DataFrame:
    """Return history rows above ``max_units`` or priced over ``price_factor`` times above or below the item median."""
    history = filter_sales_history(sales, last_month)
    price = col("item_price")
    median = col("median_price")
    is_price_outlier = has_valid_price() & (
        (price > price_factor * median) | (median > price_factor * price)
    )
    return (
        join_lookup(
            history,
            materialize_if_large(compute_median_prices(history)),
            "item_id",
            spread_by="row_no",
        )
        .withColumns(
            {"is_bulk": col("units") > max_units, "is_odd_price": is_price_outlier}
        )
        .filter("is_bulk OR is_odd_price")
        .select(
            "row_no", *PAIR_KEYS, "units", "median_price", "is_bulk", "is_odd_price"
        )
    )


def compute_clipping_impact(
    sales: DataFrame, items: DataFrame, last_month: int = LAST_MONTH
) -> DataFrame:
    """Count monthly totals outside the clip bounds per category and month, with units before and after clipping."""
    return (
        join_lookup(
            monthly_totals(filter_sales_history(sales, last_month)), items, "item_id"
        )
        .groupBy("item_category_id", MONTH_COL)
        .agg(
            count("*").alias("cells"),
            expr("count_if(units > clipped_units) AS cells_above"),
            expr("count_if(units < clipped_units) AS cells_below"),
            F.sum("units").alias("units"),
            F.sum("clipped_units").alias("clipped_units"),
        )
    )


def compute_late_booking_impact(
    sales: DataFrame, feed: DataFrame, last_month: int = LAST_MONTH
) -> DataFrame:
    """Measure how late-arriving sales, booked after the export, change the totals of each history month."""
    exported = filter_sales_history(sales, last_month).selectExpr(
        *PAIR_KEYS, MONTH_COL, "units", "false AS is_late"
    )
    late = filter_sales_history(deduplicate_bookings(feed), last_month).selectExpr(
        *PAIR_KEYS, MONTH_COL, "units", "true AS is_late"
    )
    return (
        exported.unionByName(late)
        .groupBy(*PAIR_KEYS, MONTH_COL)
        .agg(
            expr("sum(if(is_late, 0d, units)) AS units"),
            expr("sum(if(is_late, units, 0d)) AS late_units"),
            count_if("is_late").alias("late_rows"),
            bool_and("is_late").alias("is_new"),
        )
        .withColumn("shift", clip_value("units + late_units") - clip_value("units"))
        .groupBy(MONTH_COL)
        .agg(
            count("*").alias("cells"),
            F.sum("late_rows").alias("late_rows"),
            F.sum("late_units").alias("late_units"),
            count_if("is_new").alias("new_cells"),
            expr("count_if(shift != 0) AS changed_cells"),
            F.sum("shift").alias("clipped_change"),
        )
    )


def compute_lag_drift(sales: DataFrame, last_month: int = LAST_MONTH) -> DataFrame:
    """Compute the population stability index (PSI) of each lag feature between the training and scoring windows.

    The windows overlap in all but one month, so each month is binned once and reused for two adjacent lags.
    """
    bins = range(len(DRIFT_BIN_EDGES) + 1)
    bin_sql = " + ".join(f"int(total > {edge})" for edge in DRIFT_BIN_EDGES)
    shares_sql = ", ".join(
        f"(count_if(bin = {b}) + 1) / (count(*) + {len(bins)})" for b in bins
    )
    monthly_distributions = (
        build_pair_series(sales, last_month)
        .selectExpr("posexplode(series) AS (month, total)")
        .withColumn("bin", expr(bin_sql))
        .groupBy("month")
        .agg(
            expr(f"struct(avg(total) AS mean, array({shares_sql}) AS shares) AS spread")
        )
    )
    psi_sql = " + ".join(
        f"(s.shares[{b}] - t.shares[{b}]) * ln(s.shares[{b}] / t.shares[{b}])"
        for b in bins
    )
    return (
        monthly_distributions.withColumn("shift", expr("explode(array(0, 1))"))
        .groupBy(expr(f"{last_month} + shift - month AS lag_no"))
        .agg(min_by("spread", "month").alias("t"), max_by("spread", "month").alias("s"))
        .filter(f"lag_no BETWEEN 1 AND {last_month}")
        .selectExpr(
            "lag_no",
            "t.mean AS train_mean",
            "s.mean AS score_mean",
            f"{psi_sql} AS psi",
        )
    )
