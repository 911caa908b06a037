"""Label encoding for categorical features. The mapping is stored as a table to keep training and scoring consistent."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, row_number

from tillcast.operators.joins import join_lookup

ENCODED_FEATURES = ("big_category", "city")


def fit_label_encoding(
    pairs: DataFrame, features: Sequence[str] = ENCODED_FEATURES
) -> DataFrame:
    """Return ``(feature, label, code, pairs)`` for each distinct non-null label in ``pairs``.

    A code is the label's zero-based rank in code point order. Only distinct labels are ranked, so each window
    partition is bounded by the number of categories or shops.
    """
    labels = pairs.unpivot([], list(features), "feature", "label").filter(
        "label IS NOT NULL"
    )
    label_counts = labels.groupBy("feature", "label").agg(count("*").alias("pairs"))
    code = row_number().over(Window.partitionBy("feature").orderBy("label")) - 1
    return label_counts.select(
        "feature", "label", code.cast("bigint").alias("code"), "pairs"
    )


def encode(
    pairs: DataFrame, codes: DataFrame, features: Sequence[str] = ENCODED_FEATURES
) -> DataFrame:
    """Replace each label with its code. Null and unseen labels are encoded as null."""
    encoded = pairs
    for feature in features:
        lookup = codes.filter(col("feature") == feature).select(
            col("label").alias(feature), "code"
        )
        encoded = (
            join_lookup(encoded, lookup, feature, spread_by="item_id")
            .drop(feature)
            .withColumnRenamed("code", feature)
        )
    return encoded.select(*pairs.columns)
