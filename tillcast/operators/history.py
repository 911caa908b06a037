"""Aggregate daily sales into monthly series, in long format (a row per month) or wide format (a column per month)."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, expr

from tillcast.defaults import CLIP_BOUNDS, LAST_MONTH, MONTH_COL, PAIR_KEYS
from tillcast.functions.dates import sale_day
from tillcast.functions.measures import clip_value, clip_elements, units_or_zero
from tillcast.operators.joins import join_lookup
from tillcast.operators.ordering import keep_first
from tillcast.operators.sizing import apply_sized_grouping
from tillcast.sources.schemas import SALE_SCHEMA

# Above this many columns, clipping each one separately generates a method too large for the JVM to JIT-compile,
# which runs several times slower. The columns are clipped as a single array instead.
_MAX_SEPARATE_CLIPS = 16


def month_column(month: int) -> str:
    return f"item_cnt_month_{month}"


def months_through(last_month: int, num_months: int | None = None) -> range:
    """Return up to ``num_months`` months ending with ``last_month``, or all months from 0 by default."""
    return range(
        0 if num_months is None else max(0, last_month - num_months + 1), last_month + 1
    )


def filter_sales_history(
    sales: DataFrame, last_month: int = LAST_MONTH, first_month: int = 0
) -> DataFrame:
    """Keep sales with non-null shop and item keys and a month in range, and add the cleaned ``units`` column."""
    is_valid = f"shop_id IS NOT NULL AND item_id IS NOT NULL AND {MONTH_COL} BETWEEN {first_month} AND {last_month}"
    return sales.filter(is_valid).withColumn("units", units_or_zero())


def outside_history(sales: DataFrame, last_month: int = LAST_MONTH) -> DataFrame:
    """Return the sales excluded by ``filter_sales_history``, with a ``reason`` column."""
    reasons = {
        "null_key": "shop_id IS NULL OR item_id IS NULL",
        "null_month": f"{MONTH_COL} IS NULL",
        "month_out_of_range": f"{MONTH_COL} NOT BETWEEN 0 AND {last_month}",
    }
    cases = " ".join(
        f"WHEN {condition} THEN '{reason}'" for reason, condition in reasons.items()
    )
    return sales.filter(" OR ".join(reasons.values())).selectExpr(
        "*", f"CASE {cases} END AS reason"
    )


def parse_sale_dates(df: DataFrame) -> DataFrame:
    """Replace the ``sale_date`` string with the parsed date ``sale_day``, dropping rows with invalid dates.

    Valid strings map one-to-one to dates, so callers can group by the string first. The ``explode`` prevents predicate
    pushdown below that aggregation, which would parse the date of every sale twice.
    """
    return (
        df.withColumn("sale_day", explode(array(sale_day())))
        .filter("sale_day IS NOT NULL")
        .drop("sale_date")
    )


def deduplicate_bookings(feed: DataFrame) -> DataFrame:
    """Deduplicate the sales feed on ``sale_no`` to remove redelivered records."""
    return feed.dropDuplicates(["sale_no"])


def union_new_sales(sales: DataFrame, feed: DataFrame) -> DataFrame:
    """Union the exported sales with the deduplicated feed of sales booked since the export."""
    return sales.select(*SALE_SCHEMA.names).unionByName(
        deduplicate_bookings(feed).select(*SALE_SCHEMA.names)
    )


def monthly_totals(history: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate ``history`` by shop-item pair and month into ``units``, ``clipped_units`` and any ``aggregates``."""
    units = F.sum("units").alias("units")
    totals = apply_sized_grouping(
        history,
        ["item_id"],
        lambda df: df.groupBy(*PAIR_KEYS, MONTH_COL).agg(units, *aggregates),
    )
    return totals.withColumn("clipped_units", clip_value("units"))


def build_monthly_sum_exprs(months: Iterable[int], fill: bool = True) -> list[Column]:
    """Build one sum expression per month. Months with no rows yield 0, or null if ``fill`` is false.

    Filtered sums pivot the months in a single shuffle with partial aggregation, whereas ``pivot`` needs two.
    """
    default_sql = "0d" if fill else "NULL"
    return [
        expr(
            f"coalesce(sum(units) FILTER (WHERE {MONTH_COL} = {month}), {default_sql}) AS {month_column(month)}"
        )
        for month in months
    ]


def pivot_months(
    history: DataFrame,
    months: Iterable[int],
    *aggregates: Column,
    fill: bool = True,
    together: Sequence[str] = PAIR_KEYS,
) -> DataFrame:
    """Pivot ``history`` to one row per shop-item pair, with unclipped monthly totals and any ``aggregates``.

    A large result is partitioned by the keys in ``together``, so a join on them does not shuffle the wide rows.
    """
    sum_exprs = build_monthly_sum_exprs(months, fill=fill)
    return apply_sized_grouping(
        history,
        together,
        lambda df: df.groupBy(*PAIR_KEYS).agg(*sum_exprs, *aggregates),
    )


def rename_month_columns(pivoted: DataFrame, months: Iterable[int]) -> DataFrame:
    """Rename the ``DataFrame.pivot`` output columns (``0``, ``1``, ...) to the standard month column names."""
    return pivoted.withColumnsRenamed(
        {str(month): month_column(month) for month in months}
    )


def clip_months(
    wide_df: DataFrame, months: Iterable[int], bounds: tuple[float, float] = CLIP_BOUNDS
) -> DataFrame:
    """Clip monthly totals to ``bounds``. Clipping applies after summing, so daily units of 30 and -15 give 15."""
    month_cols = [month_column(month) for month in months]
    if len(month_cols) <= _MAX_SEPARATE_CLIPS:
        return wide_df.withColumns(
            {name: clip_value(name, bounds) for name in month_cols}
        )
    unpack_exprs = {
        name: f"get(_totals, {index}) AS {name}"
        for index, name in enumerate(month_cols)
    }
    return (
        wide_df.selectExpr("*", f"array({', '.join(month_cols)}) AS _unclipped")
        .withColumn("_totals", clip_elements("_unclipped", bounds))
        .selectExpr(*[unpack_exprs.get(name, f"`{name}`") for name in wide_df.columns])
    )


def pivot_and_clip_months(
    history: DataFrame, months: Sequence[int], *aggregates: Column
) -> DataFrame:
    """Apply ``pivot_months`` and clip each monthly total."""
    return clip_months(pivot_months(history, months, *aggregates), months)


def sum_month_columns(months: Iterable[int]) -> Column:
    """Return the row-wise sum of the given month columns of a wide table."""
    return expr(" + ".join(["0d", *map(month_column, months)]))


def build_pair_series(sales: DataFrame, last_month: int = LAST_MONTH) -> DataFrame:
    """Return each shop-item pair's ``first_month`` and ``series``, an array of clipped monthly totals from month 0."""
    months = months_through(last_month)
    return (
        pivot_months(
            filter_sales_history(sales, last_month),
            months,
            F.min(MONTH_COL).alias("first_month"),
        )
        .selectExpr(
            *PAIR_KEYS,
            "first_month",
            f"array({', '.join(map(month_column, months))}) AS series",
        )
        .withColumn("series", clip_elements("series"))
    )


def with_monthly_history(
    daily_df: DataFrame, sales: DataFrame, last_month: int = LAST_MONTH
) -> DataFrame:
    """Join each shop-item pair's monthly totals from ``sales`` to ``daily_df``. Pairs without history get nulls."""
    months = months_through(last_month)
    joined = join_lookup(
        daily_df,
        pivot_months(filter_sales_history(sales, last_month), months),
        PAIR_KEYS,
        spread_by="row_no",
    )
    return joined.select(*daily_df.columns, *map(month_column, months))


def get_first_sales_with_history(
    sales: DataFrame, last_month: int = LAST_MONTH
) -> DataFrame:
    """Return each shop-item pair's first sale in file order. Monthly total columns are built for that row only."""
    sum_exprs = build_monthly_sum_exprs(months_through(last_month))
    return keep_first(
        filter_sales_history(sales, last_month), PAIR_KEYS, "row_no", *sum_exprs
    ).drop("row_no", "units")
