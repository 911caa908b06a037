"""Incremental merges and upserts for existing tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, greatest, lit

from tillcast.defaults import MONTH_COL, PAIR_KEYS
from tillcast.operators.joins import join_lookup, prefilter_by_keys


def filter_new_bookings(feed: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the sales whose ``sale_no`` is not yet in ``ledger``. ``feed`` must already be deduplicated."""
    existing_keys = prefilter_by_keys(
        ledger.select("sale_no").dropna(), feed, ["sale_no"]
    )
    return join_lookup(feed, existing_keys, "sale_no", "left_anti").select(
        *feed.columns
    )


def compute_additive_totals(history: DataFrame, from_feed: bool) -> DataFrame:
    """Aggregate ``history`` into additive monthly totals per pair: row count, feed row count and units."""
    feed_rows = count("*") if from_feed else lit(0).cast("bigint")
    return history.groupBy(*PAIR_KEYS, MONTH_COL).agg(
        count("*").alias("sale_rows"),
        feed_rows.alias("feed_rows"),
        F.sum("units").alias("units"),
    )


def merge_totals(existing_totals: DataFrame, increments: DataFrame) -> DataFrame:
    """Sum two outputs of ``compute_additive_totals`` by pair and month."""
    sum_exprs = [
        F.sum(name).alias(name) for name in ("sale_rows", "feed_rows", "units")
    ]
    return (
        existing_totals.unionByName(increments)
        .groupBy(*PAIR_KEYS, MONTH_COL)
        .agg(*sum_exprs)
    )


def with_origin(totals: DataFrame) -> DataFrame:
    """Label each additive total with an ``origin``: whether the feed left it unchanged, inserted it or updated it."""
    origin = "CASE feed_rows WHEN 0 THEN 'kept' WHEN sale_rows THEN 'inserted' ELSE 'updated' END AS origin"
    return totals.selectExpr(*PAIR_KEYS, MONTH_COL, "sale_rows", "units", origin)


def apply_edits(catalog: DataFrame, edits: DataFrame) -> DataFrame:
    """Upsert ``edits`` into ``catalog`` and report the ``outcome`` for each item.

    In both inputs, ``line_id`` identifies the source line of the item's values, or is null for the initial load. The
    highest ``line_id`` takes precedence, so a redelivered or late-arriving file cannot overwrite a newer edit.
    """
    item_struct = "struct(item_name, item_category_id)"
    current_items = catalog.selectExpr(
        "item_id", f"{item_struct} AS old", "line_id AS old_line"
    )
    latest_edits = edits.groupBy("item_id").agg(
        expr(f"max_by({item_struct}, line_id) AS edit"),
        F.max("line_id").alias("edit_line"),
    )
    return (
        current_items.join(latest_edits, "item_id", "full")
        .withColumn("line_id", greatest("old_line", "edit_line"))
        .withColumn("new", expr("if(line_id = edit_line, edit, old)"))
        .selectExpr(
            "item_id",
            "new.*",
            "line_id",
            "CASE WHEN old IS NULL THEN 'inserted' WHEN old <=> new THEN 'unchanged' ELSE 'updated' END AS outcome",
        )
    )
