"""Shop analytics: city totals, year-over-year growth, closures and similarity."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, lead, lit, row_number

from tillcast.defaults import LAST_MONTH, MONTH_COL, PAIR_KEYS
from tillcast.operators.dimensions import translate
from tillcast.operators.history import (
    pivot_and_clip_months,
    parse_sale_dates,
    filter_sales_history,
    month_column,
    months_through,
    pivot_months,
    sum_month_columns,
)
from tillcast.operators.joins import join_lookup
from tillcast.operators.sizing import materialize_if_large
from tillcast.sources.scratch import materialize

# Maximum number of cells in a dense block of the item-by-shop matrix, or of its product, within a task.
_BLOCK_CELLS = 4_000_000


def compute_city_totals(
    sales: DataFrame,
    cities: DataFrame,
    dictionaries: DataFrame,
    last_month: int = LAST_MONTH,
) -> DataFrame:
    """Count active shops and sum units per city and month. Cities with the same translation are not merged."""
    shop_months = (
        filter_sales_history(sales, last_month)
        .groupBy("shop_id", MONTH_COL)
        .agg(F.sum("units").alias("units"))
    )
    return (
        join_lookup(
            shop_months,
            translate(cities, dictionaries, "city", into="city_en"),
            "shop_id",
        )
        .groupBy("city", MONTH_COL, "city_en")
        .agg(count("*").alias("shop_count"), F.sum("units").alias("units"))
    )


def compute_yoy_growth(sales: DataFrame, last_month: int = LAST_MONTH) -> DataFrame:
    """Compute each shop's year-over-year change in monthly units, split into continuing, added and dropped items."""
    months = months_through(last_month)
    yoy_units = (
        pivot_months(filter_sales_history(sales, last_month), months, fill=False)
        .selectExpr(
            "shop_id", f"array({', '.join(map(month_column, months))}) AS totals"
        )
        .withColumn(MONTH_COL, explode(lit(list(months[12:])).cast("array<int>")))
        .selectExpr(
            "shop_id",
            MONTH_COL,
            f"totals[{MONTH_COL}] AS now",
            f"totals[{MONTH_COL} - 12] AS ago",
        )
    )
    measures = {
        "units": "now",
        "units_year_ago": "ago",
        "added_units": "if(ago IS NULL, now, NULL)",
        "dropped_units": "if(now IS NULL, ago, NULL)",
        "continuing_change": "now - ago",
    }
    return (
        yoy_units.groupBy("shop_id", MONTH_COL)
        .agg(
            *[
                F.expr(f"coalesce(sum({expr}), 0d) AS {name}")
                for name, expr in measures.items()
            ]
        )
        .withColumn(
            "growth_ratio",
            F.expr("if(units_year_ago > 0, units / units_year_ago, NULL)"),
        )
    )


def detect_closures(
    sales: DataFrame, last_month: int = LAST_MONTH, min_days: int = 7
) -> DataFrame:
    """Find gaps of at least ``min_days`` without sales, between a shop's first sale and the last sale in any shop."""
    shop_days = parse_sale_dates(
        materialize_if_large(
            filter_sales_history(sales, last_month)
            .select("shop_id", "sale_date")
            .distinct()
        )
    )
    next_sale_day = lead("sale_day").over(
        Window.partitionBy("shop_id").orderBy("sale_day")
    )
    return (
        shop_days.withColumns(
            {
                "reopens": next_sale_day,
                "horizon": shop_days.select(F.max("sale_day")).scalar(),
            }
        )
        .selectExpr(
            "shop_id",
            "sale_day + 1 AS first_day",
            "coalesce(reopens - 1, horizon) AS last_day",
            "datediff(coalesce(reopens - 1, horizon), sale_day) AS closed_days",
            "reopens IS NULL AS still_closed",
        )
        .filter(f"closed_days >= {min_days}")
    )


def find_similar_shops(
    sales: DataFrame, last_month: int = LAST_MONTH, num_months: int = 12, top: int = 5
) -> DataFrame:
    """Return the ``top`` most similar shops for each shop, by cosine similarity of recent per-item demand.

    Dot products are computed by matrix multiplication and summed over blocks of items. This avoids a self-join, which
    would emit a row for every item and pair of shops that sell it.
    """
    recent_months = months_through(last_month, num_months)
    item_vectors = (
        pivot_and_clip_months(
            filter_sales_history(sales, last_month, recent_months.start), recent_months
        )
        .select(*PAIR_KEYS, sum_month_columns(recent_months).alias("demand"))
        .filter("demand > 0")
        .repartition("item_id")
        .groupBy("item_id")
        .agg(F.expr("collect_list(struct(shop_id, demand)) AS entries"))
    )
    dot_products = materialize(
        item_vectors.select("entries")
        .mapInArrow(
            _partial_dot_products, "shop_id bigint, other_shop_id bigint, dot double"
        )
        .groupBy("shop_id", "other_shop_id")
        .agg(F.sum("dot").alias("dot"))
    )
    shop_pairs = dot_products.filter("shop_id != other_shop_id")
    for key, norm_col in (("shop_id", "length"), ("other_shop_id", "other_length")):
        norms = dot_products.filter("shop_id = other_shop_id").selectExpr(
            key, f"sqrt(dot) AS {norm_col}"
        )
        shop_pairs = join_lookup(shop_pairs, norms, key, "inner")
    similarity_window = Window.partitionBy("shop_id").orderBy(
        F.round("similarity", 9).desc(), "other_shop_id"
    )
    return (
        shop_pairs.withColumn("similarity", F.expr("dot / (length * other_length)"))
        .withColumn("similarity_rank", row_number().over(similarity_window))
        .filter(f"similarity_rank <= {top}")
        .select("shop_id", "similarity_rank", "other_shop_id", "similarity")
    )


def _partial_dot_products(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the non-zero partial dot products between shops for each block of items."""
    for batch in batches:
        entries = batch.column("entries")
        block_size = max(
            1, _BLOCK_CELLS // max(1, len(entries.flatten().field("shop_id").unique()))
        )
        for item_offset in range(0, len(entries), block_size):
            item_block = entries.slice(item_offset, block_size)
            flat_entries = item_block.flatten()
            shop_ids, shop_indices = np.unique(
                flat_entries.field("shop_id").to_numpy(), return_inverse=True
            )
            matrix = np.zeros((len(item_block), len(shop_ids)))
            matrix[
                np.repeat(np.arange(len(item_block)), item_block.value_lengths()),
                shop_indices,
            ] = flat_entries.field("demand").to_numpy()
            for shop_offset in range(0, len(shop_ids), block_size):
                product = matrix[:, shop_offset : shop_offset + block_size].T @ matrix
                rows, cols = np.nonzero(product)
                yield pa.record_batch(
                    {
                        "shop_id": shop_ids[shop_offset + rows],
                        "other_shop_id": shop_ids[cols],
                        "dot": product[rows, cols],
                    }
                )
