"""Streaming aggregations of booked sales. Each micro-batch upserts only the changed rows."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, window

from tillcast.defaults import LAST_MONTH, MONTH_COL, PAIR_KEYS
from tillcast.functions.dates import month_number, to_utc_date
from tillcast.functions.measures import units_or_zero
from tillcast.operators.history import filter_sales_history, monthly_totals
from tillcast.operators.joins import join_lookup, prefilter_by_keys
from tillcast.sources.inputs import Inputs, Source
from tillcast.sources.scratch import cached, resolve_output_folder
from tillcast.sources.tables import KeyedTable, Table
from tillcast.streaming.feeds import (
    DEFAULT_BATCHES,
    append_once,
    open_bookings,
    run_available_batches,
    read_table_or_empty,
)

_NEW_PAIRS_SCHEMA = "shop_id bigint, item_id bigint, sale_no bigint, booked_at timestamp, units double, is_new_item boolean"


def _upsert_stream(
    updates_df: DataFrame, key_cols: Sequence[str], output_dir: str, table_name: str
) -> DataFrame:
    table = KeyedTable(updates_df.sparkSession, f"{output_dir}/{table_name}", key_cols)
    run_available_batches(
        updates_df, partial(append_once, table), output_dir, table_name
    )
    return read_table_or_empty(table, updates_df.schema)


def stream_monthly_totals(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    last_month: int = LAST_MONTH,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Upsert monthly row counts and units per shop-item pair into ``booked_totals`` as sales are booked."""
    output_dir = resolve_output_folder(spark, output)
    sales_df = filter_sales_history(
        open_bookings(Inputs(spark, source), output_dir, batches), last_month + 1
    )
    totals_df = monthly_totals(
        sales_df,
        count("*").alias("sale_rows"),
        F.max("booked_at").alias("last_booked_at"),
    )
    updates_df = totals_df.select(
        *PAIR_KEYS, MONTH_COL, "sale_rows", "units", "clipped_units", "last_booked_at"
    )
    return _upsert_stream(
        updates_df, [*PAIR_KEYS, MONTH_COL], output_dir, "booked_totals"
    )


def stream_shop_windows(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Upsert units, returns and late bookings per shop and 7-day sliding window into ``shop_weeks``.

    A window starts at each UTC midnight. A booking is late if its sales month precedes the month it was booked in.
    """
    output_dir = resolve_output_folder(spark, output)
    window_totals_df = (
        open_bookings(Inputs(spark, source), output_dir, batches)
        .filter("shop_id IS NOT NULL")
        .groupBy("shop_id", window("booked_at", "7 days", "1 day"))
        .agg(
            count("*").alias("sale_rows"),
            F.sum(units_or_zero()).alias("units"),
            count_if(units_or_zero() < 0).alias("return_rows"),
            count_if(col(MONTH_COL) < month_number(to_utc_date("booked_at"))).alias(
                "late_rows"
            ),
        )
        .selectExpr(
            "shop_id",
            "window.start AS window_start",
            "sale_rows",
            "units",
            "return_rows",
            "late_rows",
        )
    )
    return _upsert_stream(
        window_totals_df, ["shop_id", "window_start"], output_dir, "shop_weeks"
    )


def stream_new_pairs(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    last_month: int = LAST_MONTH,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Upsert shop-item pairs with new sales but no history (and therefore a zero forecast) into ``new_pairs``.

    A pair's first sale is updated when an earlier one arrives late. Bookings are aggregated before the join with the
    history, so a hot key contributes only one row to that join.
    """
    inputs = Inputs(spark, source)
    output_dir = resolve_output_folder(spark, output)
    known_pairs_table = Table(spark, f"{output_dir}/known_pairs")
    known_items_table = Table(spark, f"{output_dir}/known_items")
    if not known_items_table.exists:
        known_pairs_table.replace(
            filter_sales_history(inputs.sales, last_month).select(*PAIR_KEYS).distinct()
        )
        known_items_table.replace(
            known_pairs_table.read()
            .select("item_id", lit(False).alias("is_new_item"))
            .distinct()
        )
    pair_sales_df = (
        open_bookings(inputs, output_dir, batches)
        .withColumn("units", units_or_zero())
        .filter("shop_id IS NOT NULL AND item_id IS NOT NULL AND units > 0")
        .groupBy(*PAIR_KEYS)
        .agg(
            expr("min(struct(booked_at, sale_no)) AS first"),
            F.sum("units").alias("units"),
        )
    )
    new_pairs_table = KeyedTable(spark, f"{output_dir}/new_pairs", PAIR_KEYS)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as updates_df:
            new_pairs_df = join_lookup(
                updates_df,
                prefilter_by_keys(known_pairs_table.read(), updates_df, PAIR_KEYS),
                PAIR_KEYS,
                "left_anti",
            )
            flagged_df = join_lookup(
                new_pairs_df,
                prefilter_by_keys(known_items_table.read(), updates_df, ["item_id"]),
                "item_id",
            ).selectExpr(
                *PAIR_KEYS,
                "first.sale_no",
                "first.booked_at",
                "units",
                "coalesce(is_new_item, true) AS is_new_item",
            )
            append_once(new_pairs_table, flagged_df, batch_id)

    run_available_batches(pair_sales_df, upsert_batch, output_dir, "new_pairs")
    return read_table_or_empty(new_pairs_table, _NEW_PAIRS_SCHEMA)
