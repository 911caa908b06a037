"""Clustering of items with similar demand profiles over time."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from tillcast.defaults import LAST_MONTH, MONTH_COL
from tillcast.operators.history import (
    filter_sales_history,
    month_column,
    build_monthly_sum_exprs,
    monthly_totals,
    months_through,
)
from tillcast.operators.joins import join_lookup
from tillcast.operators.sizing import materialize_if_large
from tillcast.sources.scratch import materialize


def life_cycle_clusters(
    sales: DataFrame, last_month: int = LAST_MONTH, num_clusters: int = 8, seed: int = 9
) -> DataFrame:
    """Cluster items by their normalized monthly demand using k-means. Each cluster's id is its lowest item id."""
    months = months_through(last_month)
    shares_sql = ", ".join(f"{month_column(month)} / total_units" for month in months)
    # Each groupBy keeps its hash tables in the item's task, so sum across shops and pivot in a single aggregation.
    profiles = materialize(
        monthly_totals(filter_sales_history(sales, last_month))
        .filter("clipped_units > 0")
        .selectExpr("item_id", MONTH_COL, "clipped_units AS units")
        .groupBy("item_id")
        .agg(F.sum("units").alias("total_units"), *build_monthly_sum_exprs(months))
        .selectExpr("item_id", "total_units", f"array({shares_sql}) AS profile")
        .sortWithinPartitions("item_id")
    )
    features_df = profiles.withColumn("features", array_to_vector(col("profile")))
    if profiles.isEmpty():
        assignments = features_df.withColumn("cluster", lit(0))
    else:
        # The block solver fails if there are fewer distinct profiles than clusters.
        k_means = KMeans(
            k=num_clusters,
            seed=seed,
            maxIter=30,
            tol=1e-3,
            solver="row",
            predictionCol="cluster",
        )
        assignments = k_means.fit(features_df).transform(features_df)
    means_sql = ", ".join(f"avg(profile[{month}])" for month in months)
    centroids = assignments.groupBy("cluster").agg(
        F.min("item_id").alias("cluster_id"), expr(f"array({means_sql}) AS centre")
    )
    distance_sql = "aggregate(zip_with(profile, centre, (a, b) -> (a - b) * (a - b)), 0d, (total, gap) -> total + gap)"
    return join_lookup(
        assignments,
        materialize_if_large(centroids),
        "cluster",
        "inner",
        spread_by="item_id",
    ).selectExpr(
        "item_id", "total_units", "cluster_id", f"{distance_sql} AS squared_distance"
    )
