"""Order-dependent operations that avoid processing a whole table, or all rows of a hot key, in a single task."""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, min_by, spark_partition_id, struct

from tillcast.operators.sizing import HotKeys, get_shuffle_partitions
from tillcast.sources.scratch import materialize


def cumulative_window(
    keys: Sequence[str], order_by: Sequence[str | Column]
) -> WindowSpec:
    """Return a window partitioned by ``keys`` that spans the first row through the current row."""
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def keep_first(
    df: DataFrame, keys: Sequence[str], order_col: str, *aggregates: Column
) -> DataFrame:
    """Return the row with the lowest ``order_col`` per key, with any ``aggregates`` over all rows of that key.

    ``order_col`` must be unique and non-null in ``df``. This takes one scan and one shuffle. With partial aggregation
    each task shuffles only one row per key, so key skew has no effect.
    """
    value_cols = [name for name in df.columns if name not in keys]
    first_rows = df.groupBy(*keys).agg(
        min_by(struct(*value_cols), order_col).alias("_first"), *aggregates
    )
    return first_rows.select("*", "_first.*").select(
        *df.columns, *first_rows.columns[len(keys) + 1 :]
    )


def with_global_running_totals(
    df: DataFrame, order_by: Sequence[str | Column], measures: Mapping[str, Column]
) -> DataFrame:
    """Add running totals over the whole table. ``order_by`` must be a total order; summing ``lit(1)`` ranks the rows.

    For each ``name`` in ``measures``, the result has the running total as ``name`` and the grand total as
    ``name_total``. The table is range-partitioned and materialized so that a retry cannot change partition boundaries.
    Each partition is then summed independently and offset by the subtotals of the preceding partitions.
    """
    partitioned = materialize(
        df.repartitionByRange(*order_by).withColumn("_range", spark_partition_id())
    )
    per_partition = partitioned.groupBy("_range").agg(
        *[F.sum(value).alias(name) for name, value in measures.items()]
    )
    subtotals = {row["_range"]: row for row in per_partition.collect()}
    columns = {}
    for name, value in measures.items():
        increments = [
            subtotals[i][name] or 0 if i in subtotals else 0
            for i in range(max(subtotals, default=0) + 1)
        ]
        data_type = per_partition.schema[name].dataType.simpleString()
        *offsets, total = (
            f"CAST('{offset}' AS {data_type})"
            for offset in accumulate(increments, initial=0)
        )
        local_running_sum = F.sum(value).over(cumulative_window(["_range"], order_by))
        columns[name] = expr(f"array({', '.join(offsets)})[_range]") + local_running_sum
        columns[f"{name}_total"] = expr(total)
    return partitioned.withColumns(columns).drop("_range")


def with_running_sum_by_key(
    df: DataFrame,
    hot_keys: HotKeys,
    order_by: Sequence[str],
    value_col: str,
    block_expr: Column | None = None,
) -> DataFrame:
    """Add the per-key running sum (``running``) and per-key total (``total``) of ``value_col``.

    Hot keys are summed in blocks, and only the block subtotals are combined. ``block_expr`` must be a non-null,
    order-preserving bucketing of ``order_by``. If omitted, hot key rows are materialized in equal-sized range
    partitions, regardless of their value distribution.
    """

    def with_window_sums(
        input_df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
    ) -> DataFrame:
        running_window = cumulative_window(keys, order_cols)
        full_window = running_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return input_df.withColumns(
            {
                "running": F.sum(value_col).over(running_window),
                "total": F.sum(value_col).over(full_window),
            }
        )

    if not hot_keys:
        return with_window_sums(df, hot_keys.keys, order_by)
    non_skewed, skewed = hot_keys.split(df)
    block_keys = [*hot_keys.keys, "_block"]
    if block_expr is None:
        partitioned = skewed.repartitionByRange(
            get_shuffle_partitions(df), *hot_keys.keys, *order_by
        )
        blocks = materialize(partitioned.withColumn("_block", spark_partition_id()))
    else:
        blocks = skewed.withColumn("_block", block_expr)
    subtotals = with_window_sums(
        blocks.groupBy(*block_keys).agg(F.sum(value_col).alias(value_col)),
        hot_keys.keys,
        ["_block"],
    )
    offsets = subtotals.selectExpr(
        *block_keys, f"running - {value_col} AS _start", "total"
    )
    block_sums = (
        with_window_sums(blocks, block_keys, order_by)
        .drop("total")
        .join(offsets, block_keys)
    )
    return with_window_sums(non_skewed, hot_keys.keys, order_by).unionByName(
        block_sums.withColumn("running", expr("_start + running")).drop(
            "_block", "_start"
        )
    )
