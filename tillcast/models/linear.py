"""Ridge regression from cross-product (Gram) matrices.

Gram matrices are additive, so each task aggregates its own partition and a single pass fits any number of groups of
any size. A group's rows never need to be shuffled to one partition.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, pandas_udf

from tillcast.defaults import FORECAST_COL, LAST_MONTH, MONTH_COL, PAIR_KEYS
from tillcast.functions.measures import clip_value
from tillcast.operators.dimensions import null_safe_category_key
from tillcast.operators.history import (
    pivot_and_clip_months,
    filter_sales_history,
    month_column,
    months_through,
)
from tillcast.operators.joins import join_lookup
from tillcast.sources.scratch import materialize

_GROUPS_PER_FLUSH = 1024


def cross_products(df: DataFrame, group_col: str, columns: Sequence[str]) -> DataFrame:
    """Compute the flattened Gram matrix Z'Z for Z = [1, columns] per integer ``group_col`` value, including null."""
    return (
        df.select(col(group_col).cast("bigint"), *columns)
        .mapInArrow(_partial_products, "member bigint, products array<double>")
        .selectExpr("member", "posexplode(products)")
        .groupBy("member", "pos")
        .agg(F.sum("col").alias("product"))
        .groupBy(col("member").alias(group_col))
        .agg(expr("sort_array(collect_list(struct(pos, product))).product AS products"))
    )


def _partial_products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[int | None, np.ndarray] = {}

    def flush() -> pa.RecordBatch:
        columns = {
            "member": pa.array(list(sums), pa.int64()),
            "products": [total.ravel() for total in sums.values()],
        }
        sums.clear()
        return pa.record_batch(columns)

    for batch in batches:
        groups = batch.column(0).dictionary_encode(null_encoding="encode")
        group_indices = groups.indices.to_numpy()
        design_matrix = np.column_stack(
            [
                np.ones(batch.num_rows),
                *[column.to_numpy() for column in batch.columns[1:]],
            ]
        )
        blocks = np.split(
            design_matrix[np.argsort(group_indices)],
            np.cumsum(np.bincount(group_indices))[:-1],
        )
        for group_key, block in zip(groups.dictionary.to_pylist(), blocks):
            sums[group_key] = sums.get(group_key, 0) + block.T @ block
        if len(sums) >= _GROUPS_PER_FLUSH:
            yield flush()
    if sums:
        yield flush()


def _to_square_matrix(products: Sequence[float]) -> np.ndarray:
    return np.reshape(products, (math.isqrt(len(products)), -1))


def solve_ridge(gram: np.ndarray, penalty: float) -> np.ndarray:
    """Solve for the intercept and weights given Z'Z for Z = [1, features, label]. The intercept is not penalised."""
    penalty_matrix = np.diag([0.0, *[penalty] * (len(gram) - 2)])
    return np.linalg.solve(gram[:-1, :-1] + penalty_matrix, gram[:-1, -1])


def lag_regression(
    sales: DataFrame, last_month: int = LAST_MONTH, lags: int = 12, penalty: float = 1.0
) -> DataFrame:
    """Fit one regression of clipped monthly totals on their ``lags``, over all pairs and months after a pair's first.

    Training examples are never materialized. Each is a slice of a pair's series, so its Gram matrix is a submatrix of
    the series' Gram matrix. Pairs that start in the same month use the same slices, so only one matrix per start month
    is collected to the driver.
    """
    months = months_through(last_month)
    series = pivot_and_clip_months(
        filter_sales_history(sales, last_month),
        months,
        F.min(MONTH_COL).alias("first_month"),
    )
    gram = np.zeros((lags + 2, lags + 2))
    for first_month, products in cross_products(
        series, "first_month", list(map(month_column, months))
    ).collect():
        for target_month in range(max(lags, first_month + 1), last_month + 1):
            indices = [
                0,
                *[1 + target_month - lag for lag in range(1, lags + 1)],
                1 + target_month,
            ]
            gram += _to_square_matrix(products)[np.ix_(indices, indices)]
    n_examples = int(gram[0, 0])
    terms = ["intercept", *[f"lag_{lag}" for lag in range(1, lags + 1)]]
    weights = solve_ridge(gram, penalty).tolist() if n_examples else []
    rows = [(term, weight, n_examples) for term, weight in zip(terms, weights)]
    return sales.sparkSession.createDataFrame(
        rows, "term string, coefficient double, examples bigint"
    )


def category_regressions(
    sales: DataFrame,
    items: DataFrame,
    last_month: int = LAST_MONTH,
    min_pairs: int = 200,
    penalty: float = 100.0,
) -> DataFrame:
    """Forecast each pair with a per-category regression on all lags.

    Categories with fewer than ``min_pairs`` pairs fall back to their mean label.
    """
    months = months_through(last_month)
    pairs = materialize(
        join_lookup(
            pivot_and_clip_months(filter_sales_history(sales, last_month), months),
            items,
            "item_id",
        )
    )

    def fit_category(gram: np.ndarray) -> np.ndarray:
        if gram[0, 0] >= min_pairs:
            return solve_ridge(gram, penalty)
        return np.array([gram[0, -1] / gram[0, 0], *[0.0] * last_month])

    @pandas_udf("array<double>")
    def fit(products: pd.Series) -> pd.Series:
        return products.map(
            lambda flat_gram: fit_category(_to_square_matrix(flat_gram))
        )

    category_key = null_safe_category_key()
    models = materialize(
        cross_products(
            pairs, "item_category_id", list(map(month_column, months))
        ).select(
            category_key,
            expr("bigint(products[0]) AS category_pairs"),
            fit("products").alias("weights"),
        )
    )
    # Shift forward one month to forecast: the weight learned for month m - 1 applies to month m.
    prediction_expr = " + ".join(
        [
            "weights[0]",
            *[f"weights[{month}] * {month_column(month)}" for month in months[1:]],
        ]
    )
    return (
        join_lookup(
            pairs.select("*", category_key),
            models,
            "category",
            "inner",
            spread_by="item_id",
        )
        .withColumn("prediction", expr(prediction_expr))
        .select(
            *PAIR_KEYS,
            "item_category_id",
            "category_pairs",
            clip_value("prediction").alias(FORECAST_COL),
        )
    )
